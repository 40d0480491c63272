"""Strict parsing of JSON objects from producers that use inconsistent types.

``from_json`` alone is too lenient about syntax (single quotes, NaN, trailing text) and too strict
about types (``"42"`` is not an integer), so there are two ways to parse a message:

* :func:`parse_typed_fields` is the fast path for the common case where fields match their declared types.
* :func:`parse_coerced_fields` accepts any object and coerces its fields where possible.

The latter works on loosely typed (``loose``) values: JSON text in which every string is prefixed with the
marker ``s``, so that ``"1"`` and ``1`` remain distinguishable after parsing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    concat,
    element_at,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    reverse,
    struct,
    substr,
    to_json,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)

from tillstream.functions.numbers import is_finite

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_SENTINEL_FIELD = "_seal"
_SIGNED_DIGITS = r"\A[+-]?\d+\z"
_NUMBER = r"\A-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?\z"
_STRING_BODY = r'((?:[^"\\]++|\\.)*+)'

# Matches the scientific notation the parser introduces when converting a number like 104002175.0 to a string.
_ADDED_EXPONENT = r"\A-?\d\.\d+E(?:-4|[7-9]|1[0-5])\z"


def json_payload(**fields: Column) -> Column:
    """Serialize the fields as a UTF-8 encoded JSON object, including nulls."""
    record = struct(*(value.alias(name) for name, value in fields.items()))
    return to_json(record, {"ignoreNullFields": "false"}).cast("binary")


def parse_typed_fields(payload: Column, field_types: Mapping[str, str]) -> Column:
    """Parse the named fields into a struct; null unless ``payload`` is a single UTF-8 JSON object with matching types.

    Missing fields are null. String fields accept other values as compact JSON. Duplicate keys keep their last value.
    """
    fields_ddl = ", ".join(
        f"`{name}` {dtype}"
        for name, dtype in {**field_types, _SENTINEL_FIELD: "string"}.items()
    )
    return _parse_single_object(_decode_utf8(payload), f"struct<{fields_ddl}>", payload)


def may_need_coercion(value: Column, dtype: str) -> Column:
    """Check whether a value from :func:`parse_typed_fields` may differ from the :func:`parse_coerced_fields` result."""
    if dtype == "string":
        return value.contains("E") & value.rlike(_ADDED_EXPONENT)
    return ~is_finite(value) if dtype == "double" else lit(False)


def parse_coerced_fields(
    payload: Column, field_types: Mapping[str, str], booleans: bool
) -> Column:
    """Return a struct of coerced ``fields`` and the ``first_missing`` field name; null unless ``payload`` is an object.

    Fields that cannot be coerced to their type are null. With ``booleans``, true and false coerce to 1 and 0.
    """
    converters = {
        "string": _to_text,
        "int": partial(_to_integer, booleans=booleans),
        "double": partial(_to_number, booleans=booleans),
    }

    def coerce_fields(loose: Column) -> Column:
        fields = struct(
            *(
                converters[dtype](loose[name]).alias(name)
                for name, dtype in field_types.items()
            )
        )
        first_missing = get(array_except(lit(list(field_types)), map_keys(loose)), 0)
        return when(
            loose.isNotNull(),
            struct(fields.alias("fields"), first_missing.alias("first_missing")),
        )

    return _bind_once(parse_untyped_fields(payload), coerce_fields)


def parse_untyped_fields(payload: Column) -> Column:
    """Map each top-level key to its last loosely typed value; null unless ``payload`` is a single UTF-8 JSON object."""
    marked_json = regexp_replace(_decode_utf8(payload), f'"{_STRING_BODY}"', '"s$1"')
    entries = map_entries(
        _parse_single_object(marked_json, "map<string, string>", payload)
    )
    return _bind_once(reverse(entries), _first_value_per_name)


def parse_lenient_entries(payload: Column) -> Column:
    """Parse fields into (key, variant) entries, allowing single quotes; null unless ``payload`` is a single object."""
    options = {**_STRICT_JSON_OPTIONS, "allowSingleQuotes": "true"}
    is_single_object = _parse_single_object(
        _decode_utf8(payload), "map<string, string>", payload, options
    ).isNotNull()
    return when(
        is_single_object,
        map_entries(from_json(_decode_utf8(payload), "map<string, variant>", options)),
    )


def json_type(loose: Column) -> Column:
    """Return the JSON type of a loosely typed value: string, number, boolean, null, array or object."""
    return (
        when(loose.isNull(), "null")
        .when(loose.startswith("s"), "string")
        .when(loose.startswith("{"), "object")
        .when(loose.startswith("["), "array")
        .when(loose.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _to_text(loose: Column) -> Column:
    """Coerce to a string. Strings and nulls keep their original value; other values become compact JSON."""
    plain_number = regexp_replace(
        loose.try_cast("decimal(38, 21)").cast("string"), r"(?<=\d)0+\z", ""
    )
    return (
        when(loose.startswith("s"), _strip_string_marker(loose))
        .when(loose.rlike(_ADDED_EXPONENT), plain_number)
        .otherwise(regexp_replace(loose, f'"s{_STRING_BODY}"', '"$1"'))
    )


def _to_integer(loose: Column, booleans: bool) -> Column:
    """Coerce a number (truncated toward zero), digit string or, if allowed, boolean to a 32-bit integer; else null."""
    text = _strip_string_marker(loose)
    coerced = when(
        loose.startswith("s") & text.rlike(_SIGNED_DIGITS), text.try_cast("int")
    )
    coerced = coerced.when(
        loose.rlike(_NUMBER), loose.try_cast("double").try_cast("int")
    )
    return coerced.otherwise(_boolean_to_int(loose)) if booleans else coerced


def _to_number(loose: Column, booleans: bool) -> Column:
    """Coerce a number, quoted JSON number or, if allowed, boolean to a finite double; else null."""
    text = when(loose.startswith("s"), _strip_string_marker(loose)).otherwise(loose)
    value = text.try_cast("double")
    coerced = when(text.rlike(_NUMBER) & is_finite(value), value)
    return coerced.otherwise(_boolean_to_int(loose)) if booleans else coerced


def _boolean_to_int(loose: Column) -> Column:
    return when(loose == "true", 1).when(loose == "false", 0)


def _strip_string_marker(marked_string: Column) -> Column:
    return substr(marked_string, lit(2))


def _decode_utf8(payload: Column) -> Column:
    return try_validate_utf8(payload.cast("string"))


def _parse_single_object(
    text: Column,
    schema: str,
    payload: Column,
    options: Mapping[str, str] = _STRICT_JSON_OPTIONS,
) -> Column:
    """Parse ``text`` with a struct or map ``schema``; null unless the entire text is exactly one JSON object.

    The parser ignores anything after the first value, so the text is wrapped in an array with a trailing sentinel it
    cannot contain itself: the hash of its ``payload``. It is a single complete value only if the sentinel comes second.
    """
    sentinel = xxhash64(payload).cast("string")
    wrapped = concat(
        lit('{"wrapped":['),
        text,
        lit(f',{{"{_SENTINEL_FIELD}":"'),
        sentinel,
        lit('"}]}'),
    )
    parsed = from_json(wrapped, f"wrapped array<{schema}>, unparsed string", options)

    def unwrap(result: Column) -> Column:
        is_single_object = result["unparsed"].isNull() & (
            get(result["wrapped"], 1)[_SENTINEL_FIELD] == sentinel
        )
        return when(is_single_object, get(result["wrapped"], 0))

    return _bind_once(parsed, unwrap)


def _first_value_per_name(entries: Column) -> Column:
    def get_first_entry(marked_key: Column) -> Column:
        position = array_position(entries["key"], marked_key).cast("int")
        return struct(
            _strip_string_marker(marked_key), element_at(entries, position)["value"]
        )

    return map_from_entries(transform(array_distinct(entries["key"]), get_first_entry))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often ``func`` references it."""
    return transform(array(value), func)[0]
