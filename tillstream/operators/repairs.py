"""Repair dead letters that have an unambiguous fix so they can be republished."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lower, size, struct, to_json, when

from tillstream.functions.json_values import parse_lenient_entries
from tillstream.operators.decoding import JsonField, decode_strict, get_user_column


def repair_dead_letters(
    dead_letters: DataFrame, fields: Sequence[JsonField]
) -> DataFrame:
    """Return the dead letters that are valid after normalizing single quotes and field name case.

    Each gets a new ``msg_value`` with only the declared fields, and its user as ``msg_key``. Values are never
    inferred: messages are dropped if they are truncated, have trailing content after the JSON object, or have a
    missing, invalid or duplicate field.
    """
    entries = parse_lenient_entries(col("msg_value"))
    names = dict.fromkeys(field.name for field in fields)
    repaired_json = to_json(
        struct(
            *(
                _get_unambiguous_value(col("_entries"), name).alias(name)
                for name in names
            )
        )
    )
    candidates = dead_letters.withColumn("_entries", entries).withColumn(
        "msg_value", repaired_json.cast("binary")
    )
    key = col(get_user_column(fields)).cast("string").cast("binary")
    output_columns = [
        column
        for column in dead_letters.columns
        if column not in ("reason", "field_name", "partition_no")
    ]
    return (
        decode_strict(candidates.select(*output_columns), fields)
        .withColumn("msg_key", key)
        .select(*output_columns)
    )


def _get_unambiguous_value(entries: Column, name: str) -> Column:
    matches = F.filter(entries, lambda entry: lower(entry["key"]) == name.lower())
    return when(size(matches) == 1, get(matches, 0)["value"])
