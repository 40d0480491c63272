"""Product recommendations based on the purchases of customers in the same cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    datediff,
    lit,
    log,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from tillstream.frames import materialize, replicate_rows
from tillstream.functions.numbers import sum_or_zero
from tillstream.operators.sales import invoice_day
from tillstream.operators.skew import (
    LookupJoin,
    RunningAggregate,
    join_lookup,
    with_running_aggregates,
)


def split_purchases(
    lines: DataFrame, holdout_days: int = 60
) -> tuple[DataFrame, DataFrame]:
    """Split the dated purchases of known customers into a training history and a holdout of the last days."""
    valid_lines = lines.filter(
        "quantity > 0 AND customer_id IS NOT NULL AND stock_code IS NOT NULL"
    )
    day = invoice_day().alias("day")
    purchases = materialize(
        valid_lines.select("invoice_no", "customer_id", "stock_code", "quantity", day)
    )
    last_day = lit(purchases.agg(F.max("day")).first()[0]).cast("date")
    is_history = datediff(last_day, "day") >= holdout_days
    return purchases.filter(is_history), purchases.filter(~is_history)


def recommend(
    history: DataFrame, top_k: int = 10, num_clusters: int = 12, num_iterations: int = 3
) -> DataFrame:
    """Return each customer's ``top_k`` products not yet purchased, with their rank (``place``) and ``score``.

    Customers are clustered by purchase history, using a mixture of product distributions refined over
    ``num_iterations``. A product's score is its share of the purchases in the customer's cluster (``taste``).
    Each cluster has one ranking of the whole catalogue, so a customer needs only its first ``owns + top_k``
    entries, which avoids a cross join.
    """
    purchases = materialize(history.select("customer_id", "stock_code").distinct())
    # Initialise with MinHash: customers with similar purchases are likely to share their minimum product hash.
    initial_cluster = (
        pmod(F.min(xxhash64("stock_code")), lit(num_clusters))
        .cast("int")
        .alias("taste")
    )
    customers = materialize(
        purchases.groupBy("customer_id").agg(count("*").alias("owns"), initial_cluster)
    )
    customer_join = LookupJoin.choose(purchases, customers, ["customer_id"])
    for _ in range(num_iterations):
        customers = materialize(
            _ClusterProductCounts(
                customer_join.join(purchases, customers), num_clusters
            ).best_fits()
        )

    rankings = _ClusterProductCounts(
        customer_join.join(purchases, customers), num_clusters
    ).rankings()
    candidate_ranks = replicate_rows(
        customers.withColumn("needed", col("owns") + top_k), "needed", "rank"
    )
    candidates = join_lookup(candidate_ranks, rankings, ["taste", "rank"], "inner")
    unpurchased = materialize(
        candidates.join(purchases, ["customer_id", "stock_code"], "left_anti")
    )
    ranked = with_running_aggregates(
        unpurchased, ["customer_id"], ["rank"], place=RunningAggregate("sum", lit(1))
    )
    position = col("place").cast("int")
    return ranked.filter(position <= top_k).select(
        "customer_id", position, "stock_code", "score"
    )


class _ClusterProductCounts:
    """Buyer counts per product and cluster, built from purchases labelled with the customer's cluster (``taste``)."""

    def __init__(self, purchases: DataFrame, num_clusters: int):
        self._purchases = purchases
        buyers = array(
            *(count_if(col("taste") == cluster) for cluster in range(num_clusters))
        ).alias("buyers")
        self._products = materialize(
            purchases.groupBy("stock_code").agg(buyers, count("*").alias("all_buyers"))
        )
        sizes = (sum_or_zero(col("buyers")[cluster]) for cluster in range(num_clusters))
        self._catalogue, *self._sizes = self._products.agg(count("*"), *sizes).first()

    def best_fits(self) -> DataFrame:
        """Assign each customer to the cluster that maximises the leave-one-out likelihood of their purchases."""
        shares = (
            self._share(cluster, col("taste") == cluster)
            for cluster in range(len(self._sizes))
        )
        # Decimal sums are order-independent, which keeps cluster assignments deterministic across reruns.
        log_likelihoods = (
            F.sum(log(share).cast("decimal(8, 5)")).alias("fit") for share in shares
        )
        fits = (
            struct(fit, lit(cluster).alias("taste"))
            for cluster, fit in enumerate(log_likelihoods)
        )
        per_customer = join_lookup(
            self._purchases, self._products, ["stock_code"]
        ).groupBy("customer_id", "owns")
        return per_customer.agg(array_max(array(*fits))["taste"].alias("taste"))

    def rankings(self) -> DataFrame:
        """Return the ``score`` and ``rank`` of every product in every cluster (``taste``)."""
        scores = posexplode(array(*map(self._share, range(len(self._sizes))))).alias(
            "taste", "score"
        )
        scored = self._products.select("stock_code", scores).withColumn(
            "rarity", -col("score")
        )
        ranked = with_running_aggregates(
            scored,
            ["taste"],
            ["rarity", "stock_code"],
            rank=RunningAggregate("sum", lit(1)),
        )
        return materialize(ranked.drop("rarity"))

    def _share(self, cluster: int, is_member: Column | None = None) -> Column:
        """Return a product's share of a cluster's purchases, smoothed toward its global share to stabilise small clusters."""
        buyers = col("buyers")[cluster]
        size = lit(self._sizes[cluster])
        if is_member is not None:
            buyers = buyers - is_member.cast("int")
            size = size - is_member.cast("int") * col("owns")
        prior_weight = float(self._catalogue)
        return (
            buyers + prior_weight * col("all_buyers") / max(sum(self._sizes), 1)
        ) / (size + max(prior_weight, 1.0))
