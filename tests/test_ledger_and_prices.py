"""Compare the ledger and price check with row-by-row reference implementations."""

import math
import re
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql.functions import col

from tests import by_hand
from tests.support import (
    assert_same_rows,
    query_duckdb,
    make_df,
    stored,
    collect_tuples,
)
from tillstream.functions.times import parse_invoice_time
from tillstream.plans import ingest, ingest_sql, invoices

TIME_FORMATS = {
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
    r"\d\d?/\d\d?/\d{4} \d\d?:\d\d": "%m/%d/%Y %H:%M",
}


def expected_invoice_time(text):
    for pattern, time_format in TIME_FORMATS.items():
        if re.fullmatch(pattern, text or "", re.ASCII):
            with suppress(ValueError):
                return datetime.strptime(text, time_format).replace(tzinfo=UTC)
    return None


def read_avro_lines(data_dir):
    for offset, partition, *_, value in stored(data_dir, "invoice_avro_topic"):
        if value is not None and (line := by_hand.decode_avro_line(value)):
            yield partition, offset, line


def is_valid_price(price):
    return price is not None and 0 < price < math.inf


def test_parses_both_invoice_time_formats(spark):
    texts = [
        "2024-02-29 00:00:59",
        "2/29/2024 0:05",
        "12/01/0001 23:59",
        "2/29/2023 1:00",
        "13/1/2024 1:00",
        None,
    ]
    texts += [
        "1/1/2024 24:00",
        "1/1/2024 1:5",
        "1/1/0000 1:00",
        " 1/1/2024 1:00",
        "1/1/2024 1:00\n",
        "1/1/24 1:00",
    ]
    parsed_df = make_df(spark, zip(texts), "text string").select(
        "text", parse_invoice_time(col("text"))
    )
    assert_same_rows(parsed_df, [(text, expected_invoice_time(text)) for text in texts])


def test_ledger_uses_highest_priority_source_per_invoice(spark, data_dir):
    sources = {
        "invoice_lines": stored(data_dir, "invoice_lines"),
        "invoice_csv": collect_tuples(
            query_duckdb(data_dir, ingest_sql.INVOICE_JSON_END_TO_END)
        ),
        "invoice_avro_topic": [line for _, _, line in read_avro_lines(data_dir)],
        "invoice_json_topic": collect_tuples(
            query_duckdb(data_dir, ingest_sql.INVOICE_JSON_TOPIC_TO_PARQUET)
        ),
    }
    valid_lines = [
        (source, invoice_no, stock_code, description, quantity, timestamp, price, *rest)
        for source, lines in sources.items()
        for invoice_no, stock_code, description, quantity, invoice_date, price, *rest in lines
        if None
        not in (
            invoice_no,
            stock_code,
            quantity,
            price,
            timestamp := expected_invoice_time(invoice_date),
        )
        and math.isfinite(price)
    ]
    source_by_invoice = {line[1]: line[0] for line in valid_lines}
    expected = [line for line in valid_lines if line[0] == source_by_invoice[line[1]]]
    assert_same_rows(invoices.invoice_ledger_job(spark, data_dir), expected)


def test_compares_streamed_prices_with_most_frequent_stored_price(spark, data_dir):
    price_counts = defaultdict(Counter)
    for _, stock_code, _, quantity, _, price, *_ in stored(data_dir, "invoice_lines"):
        if stock_code is not None and (quantity or 0) > 0 and is_valid_price(price):
            price_counts[stock_code][price] += 1
    expected = []
    for (
        partition,
        offset,
        (invoice_no, stock_code, _, _, _, price, *_),
    ) in read_avro_lines(data_dir):
        modal_price = min(
            ((-count, value) for value, count in price_counts[stock_code].items()),
            default=(0, None),
        )[1]
        if modal_price is None or not is_valid_price(price):
            verdict = "unknown_product" if modal_price is None else "unpriced"
        else:
            verdict = (
                "below"
                if price < modal_price
                else "above" if price > modal_price else "usual"
            )
        expected.append(
            (partition, offset, invoice_no, stock_code, price, modal_price, verdict)
        )
    assert_same_rows(ingest.invoice_price_check_stream(spark, data_dir), expected)
