import re
import tracemalloc
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    id_sort_key,
    edge_case_rows,
    random_text,
    read_documents,
)
from tests.support import assert_same_rows, collect_tuples
from tillstream.llm import queries
from tillstream.llm.induced_sort import sort_suffixes
from tillstream.llm.spill import ScratchSpace
from tillstream.llm.substring_dedup import remove_repeated_substrings


def brute_force(rows, min_bytes):
    texts = sorted(
        ((doc_id, (text or "").encode()) for doc_id, text in rows),
        key=lambda row: id_sort_key(row[0]),
    )
    first_seen = {}
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if first_seen.setdefault(data[start : start + min_bytes], doc_id) != doc_id:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], deduplicated


@pytest.mark.parametrize("seed", range(12))
def test_suffix_and_lcp_arrays_match_naive_sort(seed):
    rng = Random(seed)
    alphabet = rng.choice([b"a", b"ab", b"ab", b"\0abc\xff"])
    text = bytes(rng.choices(alphabet, k=rng.randint(1, 150))) * rng.choice([1, 3])
    suffix_array, lcp_array = sort_suffixes(
        np.frombuffer(text, np.uint8), ScratchSpace(rng.choice([5, 40, 1000]))
    )
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array.tolist() == expected
    assert lcp_array.tolist() == [
        len(commonprefix([text[a:], text[b:]])) for a, b in pairwise(expected)
    ] + [0]


def test_suffix_sort_peak_memory_is_well_below_output_size():
    text = np.frombuffer(random_text(Random(1), 40_000).encode(), np.uint8)
    tracemalloc.start()
    suffix_array, lcp_array = sort_suffixes(text, ScratchSpace(2048))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < (suffix_array.nbytes + lcp_array.nbytes) / 4
    assert np.array_equal(np.sort(suffix_array), np.arange(len(text)))


def test_query_matches_brute_force(spark, shop_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force(
            read_documents(shop_dir), 50
        )
    ]
    assert_same_rows(queries.repeated_substrings(spark, shop_dir), expected)


@pytest.mark.parametrize(
    ("size", "frequent_anchor"), [(50, 8192), (50, 3), (5, 20), (19, 10)]
)
def test_overlapping_substrings_and_edge_cases_match_brute_force(
    spark, size, frequent_anchor
):
    rng = Random(size)
    source = random_text(rng, 300) + "=" * 400 + "ab" * 200

    def random_fragment():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(1, 130)] * rng.choice([1, 1, 3])

    rows = [
        (
            rng.randrange(100, 400),
            "".join(random_fragment() for _ in range(rng.randrange(5))),
        )
        for _ in range(250)
    ]
    rows += [
        *edge_case_rows(),
        (7, "x" * size),
        (8, "x" * (size - 1)),
        (9, "x" * 3000),
        (6, "=" * 2000),
    ]
    settings = {
        "min_bytes": size,
        "block_bytes": 40_000,
        "frequent_anchor": frequent_anchor,
        "scratch": ScratchSpace(3000),
    }
    actual = remove_repeated_substrings(documents(spark, rows), **settings).collect()
    assert_same_rows(
        [(*row[:2], list(map(tuple, row.spans)), row.kept) for row in actual],
        brute_force(rows, size),
    )


def test_empty_table(spark):
    assert collect_tuples(remove_repeated_substrings(documents(spark, []))) == []
