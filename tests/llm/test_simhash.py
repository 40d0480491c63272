from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import documents, id_sort_key, edge_case_rows, read_documents
from tests.support import assert_same_rows, make_df, collect_tuples
from tillstream.llm import queries
from tillstream.llm.hamming_join import grid_masks, find_spanning_edges
from tillstream.llm.simhash import drop_near_duplicates, find_near_duplicates


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4]
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def pairs_within_distance(nodes, max_distance):
    return (
        (a, b)
        for a in nodes
        for b in nodes
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )


def brute_force(rows):
    doc_fingerprints = [
        (doc_id, simhash(text))
        for doc_id, text in sorted(rows, key=lambda row: id_sort_key(row[0]))
    ]
    nodes = {fingerprint for _, fingerprint in doc_fingerprints}
    components = connected_components(nodes, pairs_within_distance(nodes, 4))
    canonical_ids = {}
    return [
        (doc_id, fingerprint, canonical_ids.setdefault(components[fingerprint], doc_id))
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_query_matches_brute_force(spark, shop_dir):
    expected = [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in brute_force(read_documents(shop_dir))
    ]
    assert_same_rows(queries.simhash_components(spark, shop_dir), expected)


@pytest.mark.parametrize(
    ("distance", "segment_bits", "tile_rows"), [(4, 2, 8192), (4, 2, 5), (3, 8, 40)]
)
def test_hamming_join_preserves_connected_components(
    spark, distance, segment_bits, tile_rows
):
    rng = Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(700):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 6)))
        fingerprints.append(
            rng.choice([fingerprints[2], rng.choice(fingerprints)]) ^ flipped_bits
        )
    signed = set(np.array(fingerprints, np.uint64).view(np.int64).tolist())
    fingerprints_df = make_df(
        spark, [(fingerprint,) for fingerprint in signed], "fingerprint bigint"
    )
    edges = collect_tuples(
        find_spanning_edges(
            fingerprints_df, distance, segment_bits=segment_bits, tile_rows=tile_rows
        )
    )
    assert connected_components(signed, edges) == connected_components(
        signed, pairs_within_distance(signed, distance)
    )


@pytest.mark.parametrize("count", [10, 10**7, 10**10])
def test_at_least_one_grid_mask_excludes_any_four_flipped_bits(count):
    rng, masks = Random(1), grid_masks(count, 4, 2)
    for _ in range(300):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (20, "Two words"),
        (21, "two\tWORDS "),
        (22, "É a b c d"),
        (23, "é a b c d"),
    ]
    expected = brute_force(rows)
    docs = documents(spark, rows)
    assert_same_rows(
        [
            (row[0], row[1] % 2**64, row[2])
            for row in find_near_duplicates(docs).collect()
        ],
        expected,
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    canonical_rows = {
        (canonical_id, fingerprint) for _, fingerprint, canonical_id in expected
    }
    assert_same_rows(
        [(row.doc_id, simhash(row.text)) for row in deduped_df.collect()],
        canonical_rows,
    )


def test_empty_table(spark):
    assert collect_tuples(find_near_duplicates(documents(spark, []))) == []
