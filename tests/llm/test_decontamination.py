from itertools import combinations
from random import Random

import numpy as np
import pytest
import regex

from tests.llm.corpus import documents, edge_case_rows, random_text, read_documents
from tests.support import assert_same_rows, make_df, stored, collect_tuples
from tillstream.llm import queries
from tillstream.llm.decontamination import (
    Benchmark,
    OverlapRule,
    flag_contamination,
    drop_contaminated,
    find_overlaps,
)

ITEM_SCHEMA = "item_id bigint, text string"


def hash_words(text):
    return np.array(
        [
            hash(word)
            for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
        ],
        np.int64,
    )


def overlaps(doc_hashes, item_hashes):
    """Return whether any alignment of the document and item has enough matching words in a 13-word window."""
    doc_positions, item_positions = (doc_hashes[:, None] == item_hashes).nonzero()
    min_matches = min(11, len(item_hashes))
    match_keys = np.sort((doc_positions - item_positions) * 10**6 + item_positions)
    return (
        len(item_hashes) >= 7
        and len(match_keys) >= min_matches
        and (match_keys[min_matches - 1 :] - match_keys[: 1 - min_matches] < 13).any()
    )


def brute_force(rows, items):
    items = [
        np.array(item_hashes)
        for item_hashes in {tuple(hash_words(text)) for _, text in items}
    ]
    for doc_id, text in rows:
        doc_hashes = hash_words(text)
        overlap_count = sum(overlaps(doc_hashes, item) for item in items)
        yield doc_id, overlap_count > 0, overlap_count


def test_query_matches_brute_force(spark, shop_dir):
    expected = list(
        brute_force(read_documents(shop_dir), stored(shop_dir, "benchmark"))
    )
    assert any(row[1] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, shop_dir), expected)


def test_overlap_allows_at_most_two_substitutions(spark, as_if_huge):
    item = [f"w{number}" for number in range(13)]
    substitutions = [
        replaced for count in range(4) for replaced in combinations(range(13), count)
    ]
    texts = (
        " ".join("other" if n in replaced else word for n, word in enumerate(item))
        for replaced in substitutions
    )
    docs = documents(
        spark,
        [
            (doc_id, "so, " * (doc_id % 3) + text.upper())
            for doc_id, text in enumerate(texts)
        ],
    )
    expected = []
    for doc_id, replaced in enumerate(substitutions):
        match_positions = [
            doc_id % 3 + position for position in range(13) if position not in replaced
        ]
        if len(replaced) <= 2:
            expected.append(
                (
                    doc_id,
                    5,
                    match_positions[0],
                    match_positions[-1],
                    len(match_positions),
                )
            )
    assert_same_rows(
        find_overlaps(
            docs, Benchmark(make_df(spark, [(5, " ".join(item))], ITEM_SCHEMA))
        ),
        expected,
    )


def test_flags_all_documents_sharing_frequent_passage_without_broadcast(
    spark, as_if_huge
):
    rng = Random(2)
    shared_passage = random_text(rng, 12)
    items = [
        (item_id, f"{shared_passage} {random_text(rng, 9)}") for item_id in range(3)
    ] + [(3, random_text(rng, 20))]
    rows = [
        (doc_id, f"{random_text(rng, 5)} {shared_passage}") for doc_id in range(300)
    ]
    rows += [(300, items[3][1]), (301, random_text(rng, 40))]
    actual_df = flag_contamination(
        documents(spark, rows), Benchmark(make_df(spark, items, ITEM_SCHEMA))
    )
    assert_same_rows(actual_df, brute_force(rows, items))


def test_handles_edge_case_documents_and_benchmark_items(spark):
    rng, rows = Random(1), edge_case_rows()
    min_length_text = random_text(rng, 7)
    too_short_text = random_text(rng, 6)
    rows += [
        (20, f"a {min_length_text} b"),
        (21, min_length_text.rpartition(" ")[0]),
        (22, too_short_text),
        (23, min_length_text),
    ]
    items = [
        (1, None),
        (2, ""),
        (None, rows[5][1]),
        (3, min_length_text),
        (4, min_length_text),
        (5, too_short_text),
        (6, rows[11][1][-200:]),
    ]
    docs = documents(spark, rows)
    benchmark = Benchmark(make_df(spark, items, ITEM_SCHEMA))
    expected = list(brute_force(rows, items))
    assert_same_rows(flag_contamination(docs, benchmark), expected)
    cleaned_df = drop_contaminated(docs, benchmark)
    assert cleaned_df.columns == docs.columns
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [row for row, result in zip(rows, expected) if not result[1]],
    )


def test_rejects_masks_that_can_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("######",))


def test_empty_tables(spark):
    text = random_text(Random(1), 20)
    assert (
        collect_tuples(
            flag_contamination(
                documents(spark, []),
                Benchmark(make_df(spark, [(1, text)], ITEM_SCHEMA)),
            )
        )
        == []
    )
    assert collect_tuples(
        flag_contamination(
            documents(spark, [(1, text)]), Benchmark(make_df(spark, [], ITEM_SCHEMA))
        )
    ) == [(1, False, 0)]
