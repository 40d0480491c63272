"""Skew-aware window functions and joins.

Spark processes a window partition, or one key of a shuffle join, in a single task. This module uses a small
sample to detect keys that are too large for one task. The sample only affects partitioning; every row is
processed, and results do not depend on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    get,
    greatest,
    least,
    lit,
    octet_length,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tillstream.frames import join_null_safe, literal_struct_array
from tillstream.session import (
    BROADCAST_BYTES,
    MIN_SLICE_ROWS,
    get_parallelism,
    get_setting,
)

# Limits on the sample and everything derived from it, regardless of input size.
MAX_SLICES = 20_000
SLICES_PER_TASK = 8
SAMPLES_PER_SLICE = 20


class WindowFrame(Enum):
    """The window frame of a running aggregate, relative to the current row."""

    UP_TO_HERE = "the earlier rows and the row itself"
    BEFORE = "the earlier rows"
    AFTER = "the later rows"


@dataclass(frozen=True)
class RunningAggregate:
    """A running ``sum``, ``min`` or ``max`` of ``value``. The result is null if the frame has no values."""

    function: str
    value: Column
    rows: WindowFrame = WindowFrame.UP_TO_HERE

    def aggregate(self, value: Column) -> Column:
        """Return the aggregate expression without a window."""
        return {"sum": F.sum, "min": F.min, "max": F.max}[self.function](value)

    def over(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Return the aggregate over a window partitioned by ``keys`` and ordered by ``order``."""
        # An unbounded following frame is recomputed for every row, so reverse the sort order instead.
        direction = desc if self.rows is WindowFrame.AFTER else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        frame_end = Window.currentRow if self.rows is WindowFrame.UP_TO_HERE else -1
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def combine(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates."""
        if self.function == "sum":
            return coalesce(left + right, left, right)
        return least(left, right) if self.function == "min" else greatest(left, right)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    bulk: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates partitioned by ``keys`` (empty for a global window) and ordered by ``order``.

    The order columns must be non-null numbers, strings or timestamps that uniquely identify a row in its group.
    Large groups are split into contiguous slices. Each slice computes its own window and merges in the partial
    aggregates of the other slices in its frame. There are at most ``2 * MAX_SLICES``, so they are broadcast.

    ``rows`` is shuffled once but scanned several times: cache or materialize it if it is expensive to compute.
    If only a few rows are expensive, pass the rest as ``bulk`` to run skew detection on that subset instead.
    """
    boundaries = _find_slice_boundaries(rows if bulk is None else bulk, keys, order)
    if not boundaries:
        return rows.withColumns(
            {name: agg.over(agg.value, keys, order) for name, agg in aggregates.items()}
        )

    sliced = with_slice(rows, boundaries, _sort_key_columns(rows, keys, order))
    slice_keys = [*keys, "_slice"]
    local_cols = {}
    partial_aggs = []
    carry_cols = []
    combined_cols = {}
    for name, agg in aggregates.items():
        carry_name = f"_carried_{name}"
        local_cols[name] = agg.over(agg.value, slice_keys, order)
        partial_aggs.append(agg.aggregate(agg.value).alias(carry_name))
        # Exclude the current slice, whose rows are already covered by its local window.
        carry_agg = RunningAggregate(
            agg.function,
            agg.value,
            WindowFrame.AFTER if agg.rows is WindowFrame.AFTER else WindowFrame.BEFORE,
        )
        carry_cols.append(
            carry_agg.over(col(carry_name), [*keys, "_group"], ["_slice"]).alias(
                carry_name
            )
        )
        combined_cols[name] = agg.combine(col(name), col(carry_name))

    # Without keys, the few partials form one group. Partitioning by it avoids a warning in every micro-batch.
    group = F.min(_group_hash(keys)).alias("_group")
    partials = (
        sliced.filter(_is_sliced_group(keys, boundaries))
        .groupBy(*slice_keys)
        .agg(group, *partial_aggs)
    )
    carries = partials.select(*slice_keys, *carry_cols)
    joined = join_null_safe(
        sliced.withColumns(local_cols), broadcast(carries), slice_keys, "left"
    )
    return joined.withColumns(combined_cols).select(*rows.columns, *aggregates)


@dataclass(frozen=True, eq=False)
class LookupJoin:
    """A strategy for joining to a lookup table with unique join keys of matching types.

    A lookup within the broadcast threshold is broadcast in full. Otherwise only its hot keys (at most
    ``MAX_SLICES``) are broadcast, and the rest use a shuffle join. Iterative algorithms can reuse a strategy
    as long as the input's join keys stay the same and the lookups do not grow.
    """

    keys: list[str]
    is_small: bool
    is_hot: Column | None

    @classmethod
    def choose(
        cls, rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
    ) -> LookupJoin:
        """Choose a strategy from the lookup's size and, if it is too large to broadcast, the hot keys in ``rows``."""
        is_small = fits_broadcast(lookup)
        return cls(
            list(keys), is_small, None if is_small else find_hot_keys(rows, keys)
        )

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
        """Join ``rows`` to ``lookup``. ``how`` must be inner, left, left_semi or left_anti."""
        if self.is_small:
            return rows.join(broadcast(lookup), self.keys, how)
        if self.is_hot is None:
            return rows.join(lookup, self.keys, how)
        hot_joined = rows.filter(self.is_hot).join(
            broadcast(lookup.filter(self.is_hot)), self.keys, how
        )
        return hot_joined.unionByName(
            rows.filter(~self.is_hot).join(lookup, self.keys, how)
        )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Choose a :class:`LookupJoin` strategy and apply it to a single join."""
    return LookupJoin.choose(rows, lookup, keys).join(rows, lookup, how)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys too frequent in ``rows`` for one task, or None if there are none."""
    boundaries = _find_slice_boundaries(rows, keys, order=())
    return _is_sliced_group(keys, boundaries) if boundaries else None


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan ``rows`` and return whether its estimated size is within ``spark.tillstream.broadcastBytes``."""
    row_bytes = lit(16 + 8 * len(rows.columns))
    for name, dtype in rows.dtypes:
        if dtype.startswith(("string", "binary", "array", "struct", "map")):
            row_bytes += coalesce(octet_length(col(name).cast("string")), lit(0))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= get_setting(
        rows.sparkSession, BROADCAST_BYTES
    )


def with_slice(
    rows: DataFrame, boundaries: Sequence[Row], sort_key: Sequence[Column]
) -> DataFrame:
    """Add ``_slice``, the number of sorted ``boundaries`` less than or equal to each row's ``sort_key``.

    Uses an unrolled binary search with one projection per step. Projections benefit from code generation,
    whereas Spark would interpret a loop over an array, which is several times slower.
    """
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in rows.select(*sort_key).dtypes
    )
    rows = rows.withColumns({"_position": struct(*sort_key), "_slice": lit(0)})
    slice_index = col("_slice")
    for level in reversed(range(len(boundaries).bit_length())):
        midpoints = literal_struct_array(
            [
                boundary.asDict()
                for boundary in boundaries[2**level - 1 :: 2 ** (level + 1)]
            ],
            schema,
        )
        is_upper_half = get(midpoints, slice_index) <= col("_position")
        rows = rows.withColumn(
            "_slice", 2 * slice_index + when(is_upper_half, 1).otherwise(0)
        )
    return rows.drop("_position")


def _group_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys) if keys else lit(0)


def _is_sliced_group(keys: Sequence[str], boundaries: Sequence[Row]) -> Column:
    return _group_hash(keys).isin({boundary[0] for boundary in boundaries})


def _sort_key_columns(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[Column]:
    dtypes = dict(rows.dtypes)
    parts = [
        _group_hash(keys),
        *(
            unix_micros(name) if dtypes[name] == "timestamp" else col(name)
            for name in order
        ),
    ]
    return [part.alias(f"part_{index}") for index, part in enumerate(parts)]


def _find_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[Row]:
    """Return sorted boundaries (group hash, *order) that split each large group into roughly equal slices."""
    spark = rows.sparkSession
    row_count = rows.count()
    num_slices = min(
        row_count // get_setting(spark, MIN_SLICE_ROWS),
        SLICES_PER_TASK * get_parallelism(spark),
        MAX_SLICES,
    )
    if not keys:
        num_slices = min(max(num_slices, get_parallelism(spark)), row_count, MAX_SLICES)
    if num_slices < 2:
        return []
    samples_per_slice = min(SAMPLES_PER_SLICE, row_count // num_slices)
    sort_keys = rows.select(*_sort_key_columns(rows, keys, order))
    sample = sorted(
        sort_keys.sample(num_slices * samples_per_slice / row_count, seed=1).collect()
    )
    groups = (
        list(group) for _, group in groupby(sample, key=lambda sort_key: sort_key[0])
    )
    return [
        boundary
        for group in groups
        for boundary in group[samples_per_slice::samples_per_slice]
    ][:MAX_SLICES]
