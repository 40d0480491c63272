"""Market basket analysis: products that are bought together.

A *basket* is the set of stock codes with a positive quantity under one invoice number. All results are
exact and include every basket, regardless of size. Only baskets of at most ``pair_limit`` codes are
collected into arrays. Larger ones are handled by :mod:`tillstream.operators.large_baskets`.
"""

from __future__ import annotations

from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    xxhash64,
)

from tillstream.frames import materialize, union_all
from tillstream.operators.large_baskets import LargeBasketIndex
from tillstream.operators.skew import (
    SLICES_PER_TASK,
    RunningAggregate,
    join_lookup,
    with_running_aggregates,
)
from tillstream.session import (
    MIN_SLICE_ROWS,
    PAIRS_PER_TASK,
    get_parallelism,
    get_setting,
)


class Baskets:
    """Baskets built from invoice lines, materialized once and reused across analyses.

    ``members`` has one row per basket and stock_code, ``sizes`` holds each basket's size and ``products`` holds
    the basket count per stock_code. ``large_sizes`` holds the sizes above ``pair_limit``, and ``count`` is the
    total number of baskets.
    """

    def __init__(self, lines: DataFrame, pair_limit: int = 512):
        self.pair_limit = pair_limit
        purchases = lines.filter(
            "quantity > 0 AND invoice_no IS NOT NULL AND stock_code IS NOT NULL"
        )
        purchases = purchases.select(col("invoice_no").alias("basket"), "stock_code")
        invoices = materialize(
            purchases.groupBy("basket").agg(count("*").alias("lines"))
        )
        is_long = col("lines") > pair_limit
        self.count, line_count, has_long = invoices.agg(
            count("*"), F.sum("lines"), count_if(is_long) > 0
        ).first()
        self._line_count = line_count or 0
        self.members = materialize(
            _deduplicate_by_basket(purchases, invoices.filter(is_long), pair_limit)
        )
        self.sizes = self.members.groupBy("basket").agg(count("*").alias("size"))
        self.products = self.members.groupBy("stock_code").agg(
            count("*").alias("baskets")
        )
        self.large_sizes = self.sizes.filter(col("size") > pair_limit)
        # A long invoice can still be a small basket after deduplication.
        self.has_large = has_long and not self.large_sizes.isEmpty()

    @cached_property
    def small_members(self) -> DataFrame:
        """The members of baskets with at most ``pair_limit`` codes."""
        if not self.has_large:
            return self.members
        return join_lookup(self.members, self.large_sizes, ["basket"], "left_anti")

    @cached_property
    def large_members(self) -> DataFrame:
        """The members of baskets with more than ``pair_limit`` codes."""
        return materialize(
            join_lookup(self.members, self.large_sizes, ["basket"], "left_semi")
        )

    def pairs(self, min_together: int = 3) -> DataFrame:
        """Return pairs code_a < code_b in at least ``min_together`` baskets, with pair and per-code basket counts.

        A code is shuffled once for each pair that contains it, so codes are encoded as compact integer IDs until
        the pairs are counted.
        """
        if min_together < 2:
            raise ValueError(
                "min_together must be at least 2, or one large basket alone gives all its pairs."
            )
        # Prune products in fewer than min_together baskets, as none of their pairs can qualify.
        products = _index_products(
            materialize(self.products.filter(col("baskets") >= min_together))
        )
        pairs = self._small_basket_pairs(_encode_members(self.small_members, products))
        if self.has_large:
            large_index = LargeBasketIndex(
                materialize(_encode_members(self.large_members, products)),
                strip_width=self.pair_limit,
            )
            pairs = large_index.add_to_pairs(pairs, min_together)
        pairs = materialize(pairs.filter(col("together") >= min_together))
        pairs = pairs.withColumnsRenamed({"code_a": "number_1", "code_b": "number_2"})
        for side in "12":
            product_lookup = products.toDF(
                f"number_{side}", f"code_{side}", f"baskets_{side}"
            )
            pairs = join_lookup(pairs, product_lookup, [f"number_{side}"], "inner")
        return pairs.selectExpr(
            "least(code_1, code_2) AS code_a",
            "greatest(code_1, code_2) AS code_b",
            "together",
            "if(code_1 < code_2, baskets_1, baskets_2) AS baskets_a",
            "if(code_1 < code_2, baskets_2, baskets_1) AS baskets_b",
        )

    def affinity(self, min_together: int = 3) -> DataFrame:
        """Return :meth:`pairs` with ``lift``, the ratio of observed co-occurrence to that expected by chance."""
        marginal_product = col("baskets_a").cast("double") * col("baskets_b")
        return self.pairs(min_together).withColumn(
            "lift", col("together") * float(self.count) / marginal_product
        )

    def neighbour_counts(self) -> DataFrame:
        """Count the other products (``neighbours``) that share a basket with each product."""
        pairs = self._small_basket_pairs(self.small_members)
        partial_counts = [self.members.select("stock_code", lit(0).alias("neighbours"))]
        if self.has_large:
            pairs = self._large.with_shared(pairs).filter(col("shared") == 0)
            partial_counts.append(self._large.neighbour_counts())
        stock_code = explode(array("code_a", "code_b")).alias("stock_code")
        partial_counts.append(pairs.select(stock_code, lit(1).alias("neighbours")))
        return (
            union_all(*partial_counts)
            .groupBy("stock_code")
            .agg(F.sum("neighbours").alias("neighbours"))
        )

    @cached_property
    def _large(self) -> LargeBasketIndex:
        return LargeBasketIndex(self.large_members, strip_width=self.pair_limit)

    def _small_basket_pairs(self, members: DataFrame) -> DataFrame:
        """Count the small baskets (``together``) that contain each pair of products in ``members``.

        Most pairs occur once, so map-side aggregation would not reduce the shuffle. Instead, each product's
        suffix arrays are shuffled to one task and counted there. A task keeps its counts in memory, so there
        is one task per ``spark.tillstream.pairsPerTask`` pairs. Hot keys (best sellers with too many pairs for
        one task) are salted into slices, and their partial counts are then summed.
        """
        spark = members.sparkSession
        pairs_per_task = get_setting(spark, PAIRS_PER_TASK)
        # Collecting arrays sorts all of a task's rows, and one input split of the members can be too large for that.
        partitioned = members.repartition(
            max(get_parallelism(spark), ceil(self._line_count / pairs_per_task)),
            "basket",
        )
        basket_codes = materialize(
            partitioned.groupBy("basket").agg(
                sort_array(collect_list("stock_code")).alias("codes")
            )
        )
        pairs_per_code = materialize(
            _build_pair_suffixes(basket_codes)
            .groupBy("code_a")
            .agg(F.sum("pairs").alias("pairs"))
        )
        total_pairs, max_pairs = (
            value or 0
            for value in pairs_per_code.agg(F.sum("pairs"), F.max("pairs")).first()
        )
        num_partitions = max(get_parallelism(spark), ceil(total_pairs / pairs_per_task))
        pairs_per_slice = max(
            total_pairs // (SLICES_PER_TASK * num_partitions),
            get_setting(spark, MIN_SLICE_ROWS),
        )

        # A basket's suffixes are far larger than its array, so the stage that writes them is also sized by pair count.
        suffixes = _build_pair_suffixes(
            basket_codes.repartition(num_partitions, "basket")
        )
        if max_pairs <= pairs_per_slice:
            return _count_pairs(suffixes, num_partitions, "code_a")
        # There are at most about SLICES_PER_TASK hot keys per task, which is few enough to broadcast.
        num_slices = F.ceil(col("pairs") / pairs_per_slice).alias("slices")
        hot_keys = broadcast(
            pairs_per_code.filter(col("pairs") > pairs_per_slice).select(
                "code_a", num_slices
            )
        )
        unsalted = suffixes.join(hot_keys, "code_a", "left_anti")
        salted = suffixes.join(hot_keys, "code_a").withColumn(
            "slice", pmod(xxhash64("basket"), "slices")
        )
        hot_key_counts = (
            _count_pairs(salted, num_partitions, "code_a", "slice")
            .repartition(num_partitions, "code_a", "code_b")
            .groupBy("code_a", "code_b")
            .agg(F.sum("together").alias("together"))
        )
        return _count_pairs(unsalted, num_partitions, "code_a").unionByName(
            hot_key_counts
        )


def _deduplicate_by_basket(
    purchases: DataFrame, long_invoices: DataFrame, bucket_size: int
) -> DataFrame:
    """Deduplicate ``purchases`` while keeping each basket's rows co-located.

    ``distinct`` would shuffle the invoice number with every code and scatter each basket across files, which
    also makes later aggregations by basket expensive. Only ``long_invoices`` are salted, into buckets of at most
    about ``bucket_size`` codes, so that no task has to hold an entire long invoice.
    """
    salt = pmod(xxhash64("stock_code"), F.ceil(col("lines") / bucket_size))
    return (
        join_lookup(purchases, long_invoices, ["basket"])
        .groupBy("basket", coalesce(salt, lit(0)).alias("part"))
        .agg(collect_set("stock_code").alias("codes"))
        .select("basket", explode("codes").alias("stock_code"))
    )


def _index_products(products: DataFrame) -> DataFrame:
    """Assign each stock_code an integer ID (``number``) in ascending order of ``baskets``.

    A pair is keyed by its lower ID. Best sellers get the highest IDs, so few pairs need salting.
    """
    indexed = with_running_aggregates(
        products, [], ["baskets", "stock_code"], number=RunningAggregate("sum", lit(1))
    )
    id_type = "int" if products.count() < 2**31 else "bigint"
    return materialize(
        indexed.select(col("number").cast(id_type), "stock_code", "baskets")
    )


def _encode_members(members: DataFrame, products: DataFrame) -> DataFrame:
    """Replace each stock_code in ``members`` with its ID from the indexed ``products``, dropping unmatched rows."""
    indexed = join_lookup(
        members, products.select("stock_code", "number"), ["stock_code"], "inner"
    )
    return indexed.select("basket", col("number").alias("stock_code"))


def _build_pair_suffixes(basket_codes: DataFrame) -> DataFrame:
    """Return the suffix (``companions``) after each code_a in a basket's sorted ``codes``, and its length (``pairs``)."""
    return (
        basket_codes.select(
            "basket", "codes", posexplode("codes").alias("place", "code_a")
        )
        .withColumn("pairs", size("codes") - col("place") - 1)
        .filter(col("pairs") > 0)
        .select(
            "basket",
            "code_a",
            "pairs",
            F.slice("codes", col("place") + 2, col("pairs")).alias("companions"),
        )
    )


def _count_pairs(suffixes: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    return (
        suffixes.repartition(num_partitions, *keys)
        .withColumn("code_b", explode("companions"))
        .groupBy(*keys, "code_b")
        .agg(count("*").alias("together"))
    )
