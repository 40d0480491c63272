"""Connected components and PageRank on the product graph, where edges link products that share baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from tillstream.frames import cached, materialize
from tillstream.functions.numbers import sum_or_zero
from tillstream.operators.baskets import Baskets
from tillstream.operators.graphs import connected_components
from tillstream.operators.skew import LookupJoin, join_lookup
from tillstream.session import get_parallelism


def find_product_groups(
    baskets: Baskets, min_support: int = 3, max_inverse_jaccard: int = 5
) -> DataFrame:
    """Return each product's group, identified by its smallest stock code (``group_code``), and the ``group_size``.

    Two products are linked if they share at least ``min_support`` baskets and their basket sets have a Jaccard
    similarity of at least ``1 / max_inverse_jaccard``. Groups are the connected components of that graph.
    """
    union_size = col("baskets_a") + col("baskets_b") - col("together")
    edges = baskets.pairs(min_support).filter(
        col("together") * max_inverse_jaccard >= union_size
    )
    roots = connected_components(
        materialize(edges.selectExpr("code_a AS source", "code_b AS target"))
    )
    grouped = baskets.products.join(
        roots.withColumnRenamed("node", "stock_code"), "stock_code", "left"
    ).select("stock_code", coalesce("root", "stock_code").alias("group_code"))
    sizes = roots.groupBy(col("root").alias("group_code")).agg(
        (count("*") + 1).alias("group_size")
    )
    return (
        join_lookup(grouped, sizes, ["group_code"])
        .fillna(1)
        .select("stock_code", "group_code", "group_size")
    )


def compute_page_rank(
    baskets: Baskets, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank ``score``, weighting edges by the number of shared baskets.

    The edge list is never built. Each product's contribution (``offer``) is its score divided by its total weight.
    Contributions are summed per basket (``pot``), and each member receives that sum minus its own contribution.
    An iteration therefore costs one pass over the basket members.
    """
    with_size = join_lookup(baskets.members, baskets.sizes, ["basket"], "inner")
    weights = materialize(
        with_size.groupBy("stock_code").agg(F.sum(col("size") - 1).alias("weight"))
    )
    num_products, num_isolated = weights.agg(
        count("*"), count_if(col("weight") == 0)
    ).first()
    if num_products == 0:
        return weights.select("stock_code", lit(0.0).alias("score"))

    # Isolated products all have the same score, so track it as a single scalar.
    base_score = 1 / num_products
    scores = weights.withColumn("score", lit(base_score))
    product_join = LookupJoin.choose(baskets.members, scores, ["stock_code"])
    basket_join = (
        LookupJoin.choose(baskets.large_members, baskets.large_sizes, ["basket"])
        if baskets.has_large
        else None
    )
    num_partitions = get_parallelism(scores.sparkSession)
    with cached(
        baskets.small_members.repartition(
            num_partitions, "basket"
        ).sortWithinPartitions("basket")
    ) as small_members:
        for _ in range(iterations):
            base_score = (
                1 - damping + damping * num_isolated * base_score
            ) / num_products
            contributions = scores.select(
                "stock_code", "weight", try_divide("score", "weight").alias("offer")
            )
            members = _with_basket_sums_by_window(
                product_join.join(small_members, contributions, "inner")
            )
            if basket_join:
                large_members = product_join.join(
                    baskets.large_members, contributions, "inner"
                )
                members = members.unionByName(
                    _with_basket_sums_by_join(large_members, basket_join)
                )
            score = base_score + damping * sum_or_zero(col("pot") - col("offer"))
            scores = materialize(
                members.groupBy("stock_code", "weight").agg(score.alias("score"))
            )
    return scores.select("stock_code", "score")


def _with_basket_sums_by_window(members: DataFrame) -> DataFrame:
    """Add the contribution sum (``pot``) for small baskets.

    Their members are cached partitioned and sorted by basket, which a broadcast join preserves.
    """
    return members.withColumn("pot", F.sum("offer").over(Window.partitionBy("basket")))


def _with_basket_sums_by_join(members: DataFrame, basket_join: LookupJoin) -> DataFrame:
    """Add the contribution sum (``pot``) for baskets that are too large for one task."""
    return basket_join.join(
        members, members.groupBy("basket").agg(F.sum("offer").alias("pot")), "inner"
    )
