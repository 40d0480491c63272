from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import documents, query_duckdb, edge_case_rows, random_text
from tests.support import assert_same_rows, collect_tuples
from tillstream.llm import queries, queries_sql
from tillstream.llm.line_dedup import remove_frequent_lines
from tillstream.llm.line_index import build_line_index, with_line_counts
from tillstream.llm.perfect_hash import PerfectHash


def brute_force(rows):
    def normalize(line):
        return line.encode().strip().lower()

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_freq = Counter(
        key for _, lines in doc_lines for key in set(map(normalize, lines))
    )
    for doc_id, lines in doc_lines:
        retained_lines = [
            line
            for line in lines
            if not normalize(line) or doc_freq[normalize(line)] < 10
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("count", [0, 1, 50_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(count):
    high, low = np.random.default_rng(1).integers(0, 2**64, (2, count), np.uint64)
    low[: count // 2] = 7
    perfect_hash = PerfectHash.build(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(count))
    assert 8 * perfect_hash.bitmap.nbytes <= 64 + 4 * count


def test_query_matches_reference_sql(spark, shop_dir):
    assert_same_rows(
        queries.frequent_line_removal(spark, shop_dir),
        query_duckdb(shop_dir, queries_sql.FREQUENT_LINE_REMOVAL),
    )


@pytest.mark.parametrize("resident_bytes", [0, 1 << 20])
def test_frequency_threshold_line_normalization_and_edge_cases(
    spark, tmp_path, resident_bytes
):
    rng = Random(1)
    lines = [
        "Menu",
        " MENU\r",
        "menu ",
        "É",
        "é",
        "",
        " \t",
        *(random_text(rng, 2) for _ in range(40)),
    ]
    rows = edge_case_rows() + [
        (100 + n, "\n".join(rng.choices(lines, k=8))) for n in range(60)
    ]
    rows += [(200, "ten")] * 10 + [(300 + n, "nine\nnine\n") for n in range(9)]
    docs = documents(spark, rows)
    index = build_line_index(docs, str(tmp_path / "index"), shard_lines=300)
    cleaned_df = remove_frequent_lines(docs, index=index, resident_bytes=resident_bytes)
    assert index.shards > 1 and cleaned_df.columns == [
        *docs.columns,
        "n_lines",
        "n_dropped",
    ]
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_lines", "n_dropped"), brute_force(rows)
    )


@pytest.mark.parametrize(
    "resident_bytes", [0, 1000], ids=["probes travel", "frequent lines are resident"]
)
def test_index_over_memory_budget_with_heavily_duplicated_row(
    spark, as_if_huge, resident_bytes
):
    # Use enough rare lines that a short fingerprint would produce false positives.
    rare_line_texts = (
        "\n".join(["menu", *(f"line {n}.{line}" for line in range(10_000))])
        for n in range(40)
    )
    rows = [
        *edge_case_rows(),
        *enumerate(rare_line_texts, 100),
        *[(None, "again\n\nand again")] * 300,
    ]
    cleaned_df = remove_frequent_lines(
        documents(spark, rows), resident_bytes=resident_bytes
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_lines", "n_dropped"), brute_force(rows)
    )


def test_index_prunes_rare_lines_only_when_over_memory_budget(spark, tmp_path):
    docs = documents(spark, [(n, f"menu\n{n}") for n in range(12)])
    assert build_line_index(docs, str(tmp_path / "whole"), needed_from=10).lines == 13
    index = build_line_index(
        docs, str(tmp_path / "frequent"), needed_from=10, resident_bytes=50
    )
    assert index.lines == 1 and index.size <= 50
    assert with_line_counts(docs, index, "found", "doc_id", "text").first().found == [
        12,
        0,
    ]
    with pytest.raises(ValueError, match="no counts below 10"):
        remove_frequent_lines(docs, min_documents=2, index=index)


def test_unindexed_lines_have_zero_count(spark, tmp_path):
    index = build_line_index(
        documents(spark, [(1, "a\nb\nc\nd"), (2, "A")]),
        str(tmp_path / "index"),
        shard_lines=1,
    )
    other_docs = documents(spark, [(1, "\n".join(["a", *map(str, range(200))]))])
    assert (
        with_line_counts(other_docs, index, "found", "doc_id", "text").first().found
        == [2] + [0] * 200
    )


def test_empty_table(spark):
    assert collect_tuples(remove_frequent_lines(documents(spark, []))) == []
