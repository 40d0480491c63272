"""SimHash near-duplicate detection: connected components of fingerprints within a small Hamming distance."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, nvl, struct
from xxhash import xxh64_intdigest

from tillstream.frames import materialize
from tillstream.llm.batches import map_texts, limit_arrow_batch_size
from tillstream.llm.documents import deduplicate_by_key, row_key, text_bytes
from tillstream.llm.hamming_join import find_spanning_edges
from tillstream.operators.graphs import connected_components
from tillstream.operators.skew import join_lookup

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text_col: str = "text", shingle_words: int = 4) -> Column:
    """Return a text's SimHash as a long: the bits set in more than half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words forms a single shingle, and a
    null or blank text has fingerprint zero.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        text_bytes(text_col),
        "long",
    )


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Null and blank texts are matched like any other. Null ids sort last, and duplicate rows are all
    returned. Other columns are ignored, and empty input returns no rows.
    """
    components = _assign_components(docs, id_col, text_col, shingle_words, max_distance)
    return components.select(
        col("member.id").alias(id_col),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per :func:`find_near_duplicates` component. Preserve all columns."""
    components = _assign_components(docs, id_col, text_col, shingle_words, max_distance)
    keep_flags = components.select(
        "member.key", (col("member.key") == col("first.key")).alias("kept")
    )
    return deduplicate_by_key(docs, row_key(id_col, text_col), keep_flags)


def _assign_components(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Pair each document (``member``) with its component's ``first``. Fingerprints are deduplicated before joining."""
    limit_arrow_batch_size(docs.sparkSession)
    member = struct(
        isnull(id_col).alias("late"),
        col(id_col).alias("id"),
        row_key(id_col, text_col).alias("key"),
    )
    hashed = materialize(
        docs.select(
            member.alias("member"),
            fingerprint(text_col, shingle_words).alias("fingerprint"),
        )
    )
    nodes = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min("member").alias("first"), count("*").alias("size")
        )
    )
    edges = materialize(find_spanning_edges(nodes, max_distance).distinct())
    roots = connected_components(edges).toDF("fingerprint", "root")
    components = nodes.join(
        roots.union(roots.select("root", "root").distinct()), "fingerprint", "left"
    )
    components = materialize(
        components.filter("root IS NOT NULL OR size > 1").withColumn(
            "root", nvl("root", "fingerprint")
        )
    )
    representatives = materialize(
        components.groupBy("root").agg(F.min("first").alias("first"))
    )
    lookup = materialize(
        join_lookup(
            components.select("fingerprint", "root"), representatives, ["root"]
        ).drop("root")
    )
    return join_lookup(hashed, lookup, ["fingerprint"]).withColumn(
        "first", coalesce("first", "member")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for doc_bits, text in zip(fingerprint_bits, texts.to_numpy(zero_copy_only=False)):
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            hash_bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += hash_bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        doc_bits[:] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))
