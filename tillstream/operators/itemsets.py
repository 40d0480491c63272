"""Frequent itemset mining with the level-wise Apriori algorithm (Agrawal and Srikant, 1994)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    element_at,
    explode,
    posexplode,
    sort_array,
)

from tillstream.frames import materialize, union_all
from tillstream.operators.baskets import Baskets
from tillstream.operators.skew import join_lookup


def find_frequent_itemsets(
    baskets: Baskets,
    max_size: int = 4,
    min_baskets: int = 3,
    support_divisor: int = 200,
) -> DataFrame:
    """Return the sorted ``codes``, ``baskets`` and ``support`` of every frequent itemset of 2 to ``max_size`` products.

    An itemset is frequent if it occurs in at least ``min_baskets`` baskets and its support is at least
    ``1 / support_divisor``. MLlib's FP-growth cannot limit itemset size, so it would enumerate every subset
    of a large, frequently repeated order.
    """
    threshold = max(
        min_baskets, (baskets.count + support_divisor - 1) // support_divisor
    )
    is_frequent = col("baskets") >= threshold
    frequent_products = baskets.products.filter(is_frequent).select("stock_code")
    frequent_members = join_lookup(
        baskets.members, frequent_products, ["stock_code"], "left_semi"
    )
    pruned = Baskets(
        frequent_members.selectExpr(
            "basket AS invoice_no", "stock_code", "1 AS quantity"
        ),
        baskets.pair_limit,
    )
    levels = [
        materialize(
            pruned.pairs(threshold).selectExpr(
                "array(code_a, code_b) AS codes", "together AS baskets"
            )
        )
    ]

    # At most support_divisor * (mean basket size) products are frequent, which bounds the size of all arrays below.
    basket_items = pruned.members.groupBy("basket").agg(
        collect_list("stock_code").alias("rest")
    )
    basket_items = materialize(basket_items.filter(F.size("rest") > 2).select("rest"))
    occurrences = basket_items.withColumn("code", explode("rest")).select(
        array("code").alias("prefix"), "rest"
    )
    for size in range(2, max_size):
        occurrences = _extend_itemsets(occurrences, levels[-1], size)
        candidates = occurrences.withColumn("code", explode("rest"))
        codes = array_append("prefix", col("code")).alias("codes")
        levels.append(
            materialize(
                candidates.groupBy(codes)
                .agg(count("*").alias("baskets"))
                .filter(is_frequent)
            )
        )
    return union_all(*levels).withColumn("support", col("baskets") / baskets.count)


def _extend_itemsets(
    occurrences: DataFrame, frequent_itemsets: DataFrame, size: int
) -> DataFrame:
    """Extend occurrences of itemsets of ``size - 1`` codes to occurrences of ``frequent_itemsets`` of ``size`` codes.

    An occurrence is an itemset (``prefix``) in one basket, with the remaining items (``rest``) that could extend it.
    """
    extensions = frequent_itemsets.groupBy(
        F.slice("codes", 1, size - 1).alias("prefix")
    ).agg(collect_list(element_at("codes", size)).alias("endings"))
    return (
        join_lookup(occurrences, extensions, ["prefix"], "inner")
        .select(
            "prefix", sort_array(array_intersect("rest", "endings")).alias("usable")
        )
        .select("*", posexplode("usable").alias("place", "code"))
        .selectExpr(
            "array_append(prefix, code) AS prefix",
            "slice(usable, place + 2, size(usable)) AS rest",
        )
    )
