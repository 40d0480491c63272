"""Product co-occurrence counts for baskets that are too large to enumerate every pair.

Two optimizations keep the cost close to the number of lines instead of the number of pairs:

* Products in exactly the same large baskets are equivalent and are processed as one group (the ``bloc`` column).
* The self-join skips each group's largest basket (the ``home`` column). A lookup checks whether another
  group is in that basket, and the basket size gives the number of products in it.

A basket containing the whole catalogue is therefore every group's largest basket and adds no rows to the self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    concat_ws,
    count,
    lit,
    struct,
    xxhash64,
)

from tillstream.frames import materialize, union_all
from tillstream.operators.skew import join_lookup


class LargeBasketIndex:
    """A co-occurrence index of large baskets, built from ``members``: one row per basket and stock_code."""

    def __init__(self, members: DataFrame, strip_width: int):
        # Identify each product group by a 128-bit digest of its set of baskets.
        digest = concat_ws(
            ":", *(bit_xor(xxhash64(lit(seed), "basket")) for seed in (1, 2))
        )
        with_size = join_lookup(
            members,
            members.groupBy("basket").agg(count("*").alias("size")),
            ["basket"],
            "inner",
        )
        self._products = materialize(
            with_size.groupBy("stock_code").agg(
                digest.alias("bloc"),
                F.max(struct("size", "basket"))["basket"].alias("home"),
                F.max("size").alias("home_size"),
            )
        )
        self._presence = materialize(
            join_lookup(members, self._products, ["stock_code"], "inner")
            .groupBy("basket", "bloc", "home")
            .agg(count("*").alias("products"))
        )
        self._meetings = materialize(self._meet_away_from_home(strip_width))

    def with_shared(self, pairs: DataFrame) -> DataFrame:
        """Add ``shared``, the number of large baskets that contain both code_a and code_b."""
        pairs = materialize(pairs)
        products_a = self._products.selectExpr(
            "stock_code AS code_a", "bloc AS bloc_a", "home"
        )
        products_b = self._products.selectExpr("stock_code AS code_b", "bloc AS bloc_b")
        with_groups = join_lookup(
            join_lookup(pairs, products_a, ["code_a"]), products_b, ["code_b"]
        )
        # A pair can share a large basket only if both products are indexed, so other pairs skip the remaining joins.
        is_indexed = col("bloc_a").isNotNull() & col("bloc_b").isNotNull()
        indexed_pairs = materialize(with_groups.filter(is_indexed))
        cooccurrences = self._meetings.select("bloc_a", "bloc_b", "away")
        with_counts = join_lookup(
            self._with_at_home(indexed_pairs), cooccurrences, ["bloc_a", "bloc_b"]
        )
        shared_counts = with_counts.selectExpr(
            *pairs.columns, "coalesce(away, 0) + at_home AS shared"
        )
        return union_all(
            shared_counts,
            with_groups.filter(~is_indexed).selectExpr(*pairs.columns, "0 AS shared"),
        )

    def add_to_pairs(self, pairs: DataFrame, min_support: int) -> DataFrame:
        """Add large-basket counts to ``together``, and include pairs that reach ``min_support`` in large baskets alone.

        ``min_support`` is at least 2, so such a pair co-occurs at least once outside the ``home`` basket. Pairs below
        the threshold are filtered out before the two sets are merged, because the merge holds its pairs in memory.
        """
        updated_pairs = self.with_shared(pairs).withColumn(
            "together", col("together") + col("shared")
        )
        large_pairs = self._with_at_home(self._meetings).withColumn(
            "together", col("away") + col("at_home")
        )
        large_pairs = large_pairs.filter(col("together") >= min_support)
        for side in "ab":
            codes = self._products.selectExpr(
                f"stock_code AS code_{side}", f"bloc AS bloc_{side}"
            )
            large_pairs = large_pairs.hint("rebalance").join(codes, f"bloc_{side}")
        all_pairs = union_all(
            updated_pairs.filter(col("together") >= min_support),
            large_pairs.filter("code_a < code_b"),
        )
        return all_pairs.groupBy("code_a", "code_b").agg(
            F.max("together").alias("together")
        )

    def neighbour_counts(self) -> DataFrame:
        """For each indexed product, count the other products (``neighbours``) that share a large basket with it."""
        extra_neighbours = (
            self._with_at_home(self._meetings)
            .filter(col("at_home") == 0)
            .groupBy(col("bloc_a").alias("bloc"))
            .agg(F.sum("products_b").alias("elsewhere"))
        )
        products = join_lookup(self._products, extra_neighbours, ["bloc"])
        return products.selectExpr(
            "stock_code", "home_size - 1 + coalesce(elsewhere, 0) AS neighbours"
        )

    def _meet_away_from_home(self, strip_width: int) -> DataFrame:
        """Count the baskets shared by bloc_a and bloc_b as ``away``, excluding bloc_a's largest basket."""
        # Salt the join key (``strip``) to spread a basket with many groups across tasks.
        secondary_members = self._presence.filter(col("basket") != col("home"))
        salt_counts = secondary_members.groupBy("basket").agg(
            ceil(count("*") / strip_width).alias("strips")
        )
        salted = join_lookup(
            secondary_members, salt_counts, ["basket"], "inner"
        ).selectExpr(
            "basket", "pmod(xxhash64(bloc), strips) AS strip", "bloc AS bloc_a", "home"
        )
        replicated = join_lookup(
            self._presence, salt_counts, ["basket"], "inner"
        ).selectExpr(
            "basket",
            "explode(sequence(0, strips - 1)) AS strip",
            "bloc AS bloc_b",
            "products AS products_b",
        )
        group_pairs = salted.join(replicated.hint("merge"), ["basket", "strip"])
        return group_pairs.groupBy("bloc_a", "home", "bloc_b", "products_b").agg(
            count("*").alias("away")
        )

    def _with_at_home(self, pairs: DataFrame) -> DataFrame:
        """Add ``at_home``: 1 if the ``home`` basket contains bloc_b, else 0."""
        memberships = self._presence.selectExpr(
            "basket AS home", "bloc AS bloc_b", "1 AS at_home"
        )
        return join_lookup(pairs, memberships, ["home", "bloc_b"]).fillna(0, "at_home")
