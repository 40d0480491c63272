"""Find 64-bit fingerprints within a small Hamming distance, using a range join on their bit counts.

Each fingerprint is split into segments and embedded as a *point* whose coordinates are the segments' bit counts.
Flipping one bit changes one coordinate by one, so Manhattan distance is a lower bound on Hamming distance.

Points within distance r differ in at most r coordinates. The coordinates are therefore grouped, and each way of
omitting r groups defines a grid over the remaining ones. Nearby points share a cell in at least one grid.
Within a cell, candidate pairs are filtered by Manhattan distance and then verified by Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from tillstream.frames import materialize
from tillstream.llm.batches import rebatch_by_key
from tillstream.operators.skew import join_lookup
from tillstream.session import get_parallelism

_BITS = 64
_COMPARISONS_PER_SHUFFLED_ROW = 400
_ROWS_PER_TASK = 4_000_000
_SAMPLES_PER_TILE = 32


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    segment_bits: int = 2,
    tile_rows: int = 8192,
) -> DataFrame:
    """Return edges (``source``, ``target``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must have distinct longs in ``fingerprint`` and is read several times. Each task returns a
    spanning forest rather than every matching pair. Cells with more than ``tile_rows`` points are split into tiles,
    and every pair of tiles is compared in some task. Narrower segments preserve more of the fingerprint in its
    embedding, which makes the cells smaller.
    """
    if (
        segment_bits not in (1, 2, 4, 8)
        or not 0 <= max_distance < _BITS // segment_bits
    ):
        raise ValueError(
            "Segments have 1, 2, 4 or 8 bits, and there must be more of them than max_distance."
        )
    num_points = fingerprints.count()
    grids = grid_masks(num_points, max_distance, segment_bits)
    points = fingerprints.select(
        "fingerprint", _embed(col("fingerprint"), segment_bits).alias("point")
    )
    with_grid = points.select(
        "*", explode(lit(grids).cast("array<long>")).alias("grid")
    )
    cells = with_grid.select(
        *points.columns,
        xxhash64("grid", col("point").bitwiseAND(col("grid"))).alias("cell"),
    )
    num_partitions = max(
        get_parallelism(cells.sparkSession),
        ceil(num_points * len(grids) / _ROWS_PER_TASK),
    )
    sorted_cells = (
        _tile_skewed_cells(cells, tile_rows)
        .repartition(num_partitions, "cell")
        .sortWithinPartitions("cell", bit_count("point"))
    )
    return sorted_cells.mapInArrow(
        partial(_find_cell_edges, max_distance=max_distance), "source long, target long"
    )


def grid_masks(num_points: int, max_distance: int, segment_bits: int) -> list[int]:
    """Return one bitmask per grid that selects its coordinates. Larger inputs get more and finer grids."""
    num_segments = _BITS // segment_bits
    collision_prob = comb(2 * segment_bits, segment_bits) / 4**segment_bits

    def estimate_cost(num_groups: int) -> float:
        expected_cell_size = num_points * collision_prob ** (
            num_segments * (num_groups - max_distance) / num_groups
        )
        return comb(num_groups, max_distance) * (
            _COMPARISONS_PER_SHUFFLED_ROW + expected_cell_size / 2
        )

    num_groups = min(range(max_distance + 1, num_segments + 1), key=estimate_cost)
    segment_masks = [
        (2**segment_bits - 1) << shift for shift in range(0, _BITS, segment_bits)
    ]
    group_masks = [sum(segment_masks[group::num_groups]) for group in range(num_groups)]
    masks = [
        sum(selected)
        for selected in combinations(group_masks, num_groups - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _embed(fingerprint: Column, segment_bits: int) -> Column:
    """Replace each segment with its bit count in unary, so Hamming distance between points is Manhattan distance."""

    def encode_segment(shift: int) -> Column:
        popcount = bit_count(
            shiftrightunsigned(fingerprint, shift).bitwiseAND(2**segment_bits - 1)
        )
        return shiftleft(
            call_function("shiftleft", lit(1).cast("long"), popcount) - 1, shift
        )

    return reduce(
        lambda acc, segment: acc.bitwiseOR(segment),
        map(encode_segment, range(0, _BITS, segment_bits)),
    )


def _tile_skewed_cells(cells: DataFrame, tile_rows: int) -> DataFrame:
    """Split skewed cells into pairs of tiles. Sizes are estimated from a sample; sampling error never loses a match."""
    sample_interval = ceil(tile_rows / _SAMPLES_PER_TILE)
    sampled = cells.filter(
        pmod(F.hash("fingerprint"), lit(sample_interval)) == 0
    ).groupBy("cell")
    skewed_cells = materialize(
        sampled.agg(
            F.ceil(count("*") * sample_interval / tile_rows).alias("tiles")
        ).filter("tiles > 2")
    )
    if skewed_cells.isEmpty():
        return cells
    num_tiles = coalesce("tiles", lit(2))
    tile = pmod(xxhash64("fingerprint"), num_tiles)
    other_tile = pmod(tile + col("step"), num_tiles)
    replicated = join_lookup(cells, skewed_cells, ["cell"]).withColumn(
        "step", explode(sequence(lit(1), num_tiles - 1))
    )
    tile_pair_key = xxhash64(
        "cell", least(tile, other_tile), greatest(tile, other_tile)
    )
    return replicated.select("fingerprint", "point", tile_pair_key.alias("cell"))


def _find_cell_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "cell"):
        fingerprints = batch["fingerprint"].to_numpy()
        cells = batch["cell"].to_numpy()
        bits = fingerprints.view(np.uint64)
        points = batch["point"].to_numpy().view(np.uint64)
        # Each cell is sorted by coordinate sum, so a point's candidates lie in a contiguous range after it.
        sort_keys = np.cumsum(
            cells != np.roll(cells, 1)
        ) * 2 * _BITS + np.bitwise_count(points)
        candidate_counts = np.searchsorted(
            sort_keys, sort_keys + max_distance, "right"
        ) - np.arange(1, len(batch) + 1)
        by_count_desc = np.argsort(-candidate_counts, kind="stable")
        offsets = np.arange(1, candidate_counts.max() + 1)
        left_points = points[by_count_desc]
        roots = np.arange(len(batch))
        for offset, num_active in zip(
            offsets,
            np.searchsorted(-candidate_counts[by_count_desc], -offsets, "right"),
        ):
            left = by_count_desc[:num_active]
            left = left[
                np.bitwise_count(left_points[:num_active] ^ points[offset:][left])
                <= max_distance
            ]
            if len(left):
                left = left[
                    np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
                ]
                roots = _union_components(roots, left, left + offset)
        (non_roots,) = (roots != np.arange(len(batch))).nonzero()
        yield pa.record_batch(
            {
                "source": fingerprints[non_roots],
                "target": fingerprints[roots[non_roots]],
            }
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (unmerged := roots[left] != roots[right]).any():
        left_roots = roots[left[unmerged]]
        right_roots = roots[right[unmerged]]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
