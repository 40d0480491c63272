import re
from collections import defaultdict
from hashlib import sha256
from random import Random

from pyspark.sql.functions import coalesce, length, lit

from tests.llm.corpus import (
    documents,
    query_duckdb,
    id_sort_key,
    edge_case_rows,
    random_text,
)
from tests.support import assert_same_rows, collect_tuples
from tillstream.llm import queries, queries_sql
from tillstream.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), id_sort_key(row[0]))
    ):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, sha256(content.encode()).hexdigest())
        for content, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


def test_query_matches_reference_sql(spark, shop_dir):
    expected = query_duckdb(shop_dir, queries_sql.EXACT_DUPLICATE_GROUPS)
    assert_same_rows(queries.exact_duplicate_groups(spark, shop_dir), expected)


def test_handles_edge_cases_and_groups_spanning_range_partitions(spark):
    rng = Random(1)
    frequent_texts = [
        "the same text",
        "the  same\ttext",
        "thesame text ",
        "The same text",
    ]
    rows = edge_case_rows() + [
        (10 + n, rng.choice([*frequent_texts, *frequent_texts, random_text(rng, 1)]))
        for n in range(600)
    ]
    actual_df = find_exact_duplicates(
        documents(spark, rows), prefer=coalesce(length("text"), lit(0))
    )
    assert_same_rows(actual_df, brute_force(rows))


def test_dedup_keeps_one_full_row_with_smallest_id(spark):
    docs = documents(
        spark,
        [(3, "a  b"), (2, "ab"), (2, "ab"), (None, "a b"), (None, "c"), (None, "d")],
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [(2, "ab"), (None, "c"), (None, "d")]
    )


def test_empty_table(spark):
    assert collect_tuples(find_exact_duplicates(documents(spark, []))) == []
