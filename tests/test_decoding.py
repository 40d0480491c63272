"""Compare JSON, ISO timestamp and Avro decoding with Python's parsers and a per-record reference codec."""

import json
import struct
from random import Random

import pytest
from pyspark.sql.functions import col

from tests import by_hand
from tests.odd_tables import ISO_TIMES, SAMPLE_LINE
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    session_settings,
    stored,
)
from tillstream.functions.times import format_iso_timestamp, parse_iso_millis
from tillstream.operators import decoding
from tillstream.plans.topics import STRICT_TOPICS
from tillstream.schemas import INVOICE_SCHEMA, INVOICE_FIELDS
from tillstream.sources.parquet import read_table


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("table", STRICT_TOPICS)
def test_every_message_is_decoded_or_dead_lettered(spark, odd_dir, table, ansi):
    payload_spec = STRICT_TOPICS[table]
    validated = [
        (message, *by_hand.validate_message(message[-1], payload_spec))
        for message in stored(odd_dir, table)
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        messages_df = read_table(spark, odd_dir, table)
        assert_same_rows(
            decoding.decode_strict(messages_df, payload_spec),
            [(*row, *decoded) for row, decoded, _ in validated if decoded],
        )
        assert_same_rows(
            decoding.dead_letters(messages_df, payload_spec),
            [(*row, *error) for row, _, error in validated if error],
        )


def corrupted_payloads(payload, count):
    """Yield fuzzed payloads with up to three JSON fragments inserted, each replacing up to two bytes."""
    rng = Random(3)
    fragments = [b"", b"null", b"true", b"\\u0041", b"\\n", b",null]}"]
    fragments += [bytes([byte]) for byte in b'{}[]",:\\ -.07\t\xc3']
    for _ in range(count):
        corrupted = payload
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(corrupted))
            corrupted = (
                corrupted[:position]
                + rng.choice(fragments)
                + corrupted[position + rng.randint(0, 2) :]
            )
        yield corrupted


@pytest.mark.parametrize(
    ("table", "sound"),
    [
        ("rule_topic", b'{"blockedUser": 12, "x": [{}]}'),
        (
            "value_topic",
            b'{"userId": "12", "eventType": "a", "value": 1.25, "timestamp": null}',
        ),
        (
            "activity_topic",
            b'{"event_id":1,"user_id":2,"event_type":"","event_time":"2025-01-30T10:20:30.1234+01:30"}',
        ),
    ],
    ids=["rules", "values", "activity"],
)
def test_fuzzed_message_validation_matches_python(spark, table, sound):
    payload_spec = STRICT_TOPICS[table]
    validated = [
        (value, *by_hand.validate_message(value, payload_spec))
        for value in corrupted_payloads(sound, 20_000)
    ]
    messages_df = make_df(
        spark, [(value,) for value, _, _ in validated], "msg_value binary"
    )
    assert_same_rows(
        decoding.decode_strict(messages_df, payload_spec),
        [(value, *decoded) for value, decoded, _ in validated if decoded],
    )
    assert_same_rows(
        decoding.dead_letters(messages_df, payload_spec),
        [(value, *error) for value, _, error in validated if error],
    )


def test_permissive_decoding_keeps_every_json_object(spark, odd_dir):
    json_objects = (
        by_hand.parse_json_object(message[-1])
        for message in stored(odd_dir, "invoice_json_topic")
    )
    expected = [
        [
            by_hand.convert_json_field(
                parsed.get(field.column), field.type, booleans=False
            )
            for field in INVOICE_FIELDS
        ]
        for parsed in json_objects
        if parsed is not None
    ]
    assert [None] * 8 in expected
    assert_same_rows(
        decoding.invoice_lines(read_table(spark, odd_dir, "invoice_json_topic")),
        expected,
    )


@pytest.mark.parametrize(
    ("written", "text"),
    [
        ("104002175.0", "104002175.0"),
        ("0.00025", "0.00025"),
        ('"1.5E7"', "1.5E7"),
        ("12345678.25", "12345678.25"),
    ],
)
def test_numbers_in_string_fields_preserve_notation(spark, written, text):
    messages_df = make_df(
        spark, [(f'{{"invoice_no": {written}}}'.encode(),)], "msg_value binary"
    )
    assert decoding.invoice_lines(messages_df).first().invoice_no == text


def test_double_overflow_is_reported_as_bad_field(spark):
    messages_df = make_df(
        spark,
        [(b'{"userId": 1, "eventType": "", "value": 1e999, "timestamp": ""}',)],
        "msg_value binary",
    )
    assert decoding.dead_letters(messages_df, decoding.VALUE_PAYLOAD).first()[1:] == (
        "bad_field",
        "value",
    )


def test_filters_on_decoded_fields_do_not_reparse_json(spark, odd_dir):
    def count_from_json_calls(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("from_json(")

    events_df = decoding.activity_events(read_table(spark, odd_dir, "activity_topic"))
    assert (
        count_from_json_calls(events_df.filter("user_id > 1 AND event_ts IS NOT NULL"))
        == count_from_json_calls(events_df)
        == 2
    )


def test_iso_timestamp_parsing_matches_python(spark):
    texts = [*ISO_TIMES, "0000-01-01", "0001-01-02", "9999-12-30T23:59:59.999999Z"]
    parsed_df = make_df(spark, zip(texts), "text string").select(
        "text", parse_iso_millis(col("text"))
    )
    assert_same_rows(parsed_df, [(text, by_hand.iso_millis(text)) for text in texts])


def test_iso_format_includes_fractional_seconds_only_when_nonzero(spark):
    instants = [
        timestamp_at(0),
        timestamp_at(0.5),
        timestamp_at(1800.000001),
        by_hand.EPOCH - by_hand.MILLISECOND,
    ]
    formatted_df = make_df(spark, zip(instants), "instant timestamp").select(
        format_iso_timestamp("instant")
    )
    assert_same_rows(
        formatted_df,
        [(instant.isoformat().replace("+00:00", "Z"),) for instant in instants],
    )


def random_lines(count):
    rng = Random(1)

    def random_string():
        return "".join(rng.choices('a"\n\0é€😀', k=rng.choice([0, 1, 5, 40])))

    def random_int():
        return rng.randrange(-(2**31), 2**31) >> rng.randrange(32)

    return [
        (
            random_string(),
            random_string(),
            rng.choice([None, random_string()]),
            random_int(),
            random_string(),
            struct.unpack("d", rng.randbytes(8))[0],
            rng.choice([None, random_int()]),
            random_string(),
        )
        for _ in range(count)
    ]
