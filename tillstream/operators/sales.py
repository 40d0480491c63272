"""Reports on stored invoice lines: revenue, best sellers, customer value, retention and returns.

A *sale* is a line with a positive quantity and a finite, positive price. Lines are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    expr,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    months_between,
    row_number,
    struct,
    trunc,
    when,
)

from tillstream.frames import evaluate_once, materialize, union_all
from tillstream.functions.numbers import is_finite, sum_or_zero
from tillstream.functions.times import local_epoch_seconds, parse_shop_time, utc_date
from tillstream.operators.skew import (
    WindowFrame,
    RunningAggregate,
    join_lookup,
    with_running_aggregates,
)

# 2^14 registers: about 0.8% standard error in at most 8 KB.
HLL_LG_CONFIG_K = 14


def invoice_day() -> Column:
    """Parse invoice_date to a date, or null if it is not a valid timestamp in the expected format."""
    return parse_shop_time(col("invoice_date")).cast("date")


def line_amount() -> Column:
    """Return a line's quantity multiplied by its unit price."""
    return col("quantity") * col("unit_price")


def filter_sales(lines: DataFrame) -> DataFrame:
    """Return the lines with a positive quantity and a valid price."""
    return lines.filter((col("quantity") > 0) & _has_valid_price())


def filter_customer_sales(lines: DataFrame) -> DataFrame:
    """Return the sales that have a customer and a valid date, adding ``invoice_day``."""
    sales = (
        filter_sales(lines)
        .filter(col("customer_id").isNotNull())
        .withColumn("invoice_day", invoice_day())
    )
    return evaluate_once(sales, ["invoice_day"]).filter(col("invoice_day").isNotNull())


def compute_invoice_totals(lines: DataFrame) -> DataFrame:
    """Compute the line count, unpriced line count, net amount and minimum customer_id per invoice.

    Also supports streaming DataFrames.
    """
    amount = when(is_finite("unit_price"), line_amount())
    return (
        lines.filter(col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(
            count("*").alias("line_count"),
            count_if(amount.isNull()).alias("unpriced_lines"),
            F.round(sum_or_zero(amount), 4).alias("net_amount"),
            F.min("customer_id").alias("customer_id"),
        )
    )


def compute_daily_revenue(lines: DataFrame) -> DataFrame:
    """Aggregate lines, invoices, and sold and returned amounts by day and country. Undated lines have a null day."""
    return (
        lines.filter((col("quantity") != 0) & _has_valid_price())
        .groupBy(invoice_day().alias("invoice_day"), "country")
        .agg(
            count("*").alias("line_count"),
            count_distinct("invoice_no").alias("invoices"),
            sum_or_zero(when(col("quantity") > 0, line_amount())).alias("sold_amount"),
            sum_or_zero(when(col("quantity") < 0, -line_amount())).alias(
                "returned_amount"
            ),
        )
    )


def compute_daily_completeness(lines: DataFrame) -> DataFrame:
    """Compute late-arrival metrics per invoice day. A line is late if its ``broker_ts`` is on a later UTC day."""
    days_late = datediff(utc_date("broker_ts"), "invoice_day")
    return (
        lines.withColumn("invoice_day", invoice_day())
        .filter(col("invoice_day").isNotNull())
        .groupBy("invoice_day")
        .agg(
            count("*").alias("line_count"),
            count_if(days_late > 0).alias("late_lines"),
            sum_or_zero(when(days_late > 0, line_amount())).alias("late_amount"),
            greatest(F.max(days_late), lit(0)).alias("complete_after_days"),
        )
    )


def find_top_products(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each country's top products by units sold, with their most frequent description across all countries."""
    sales = filter_sales(lines).filter("country IS NOT NULL AND stock_code IS NOT NULL")
    rank_window = Window.partitionBy("country").orderBy(desc("units"), "stock_code")
    top_products = (
        sales.groupBy("country", "stock_code")
        .agg(
            F.sum("quantity").alias("units"), F.sum(line_amount()).alias("sold_amount")
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
    )
    descriptions = (
        sales.filter(col("description").isNotNull())
        .groupBy("stock_code", "description")
        .agg((-count("*")).alias("rarity"))
        .groupBy("stock_code")
        .agg(F.min(struct("rarity", "description"))["description"].alias("description"))
    )
    return top_products.join(descriptions, "stock_code", "left").select(
        "country", "place", "stock_code", "description", "units", "sold_amount"
    )


def compute_rfm_metrics(lines: DataFrame) -> DataFrame:
    """Compute ``recency_days``, distinct ``invoices`` and ``sold_amount`` per customer.

    Recency is relative to the latest sale across all customers.
    """
    customers = materialize(
        filter_customer_sales(lines)
        .filter(col("invoice_no").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("invoice_day").alias("last_day"),
            count_distinct("invoice_no").alias("invoices"),
            F.sum(line_amount()).alias("sold_amount"),
        )
    )
    recency = datediff(customers.agg(F.max("last_day")).scalar(), "last_day")
    return customers.select(
        "customer_id", recency.alias("recency_days"), "invoices", "sold_amount"
    )


def compute_rfm_scores(lines: DataFrame, num_quantiles: int = 5) -> DataFrame:
    """Score each customer's recency, frequency and monetary value by the share of customers ranked strictly lower."""
    customers = compute_rfm_metrics(lines).withColumn(
        "sold_amount", F.round("sold_amount", 4)
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("invoices"),
        "m_score": col("sold_amount"),
    }
    histogram = materialize(
        customers.select(
            *(metric.cast("double").alias(score) for score, metric in metrics.items())
        )
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    ranked = with_running_aggregates(
        histogram,
        ["score"],
        ["merit"],
        worse=RunningAggregate("sum", col("count"), WindowFrame.BEFORE),
    )
    # Only the lower bound of each quantile is needed, so this collects just a few rows per score.
    quantile = expr(
        f"int(1 + {num_quantiles} * coalesce(worse, 0) div {customers.count()})"
    ).alias("grade")
    thresholds = (
        ranked.groupBy("score", quantile).agg(F.min("merit").alias("merit")).collect()
    )

    def assign_quantile(score: str) -> Column:
        candidates = (
            when(metrics[score] >= row.merit, row.grade)
            for row in thresholds
            if row.score == score
        )
        return array_max(array(lit(1), *candidates))

    return customers.withColumns({score: assign_quantile(score) for score in metrics})


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention rate for each cohort, defined by month of first purchase."""
    active = (
        filter_customer_sales(lines)
        .select("customer_id", trunc("invoice_day", "month").alias("month"))
        .distinct()
    )
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    return (
        active.withColumn("cohort_month", cohort)
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def match_returns(lines: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of that product at or before it, if any (an as-of join)."""
    join_keys = ["customer_id", "stock_code"]
    epoch_seconds = local_epoch_seconds(parse_shop_time(col("invoice_date"))).alias(
        "at"
    )
    valid_lines = lines.select(
        "invoice_no", *join_keys, "quantity", epoch_seconds
    ).dropna()
    returns = materialize(valid_lines.filter(col("quantity") < 0))
    # Only keys with a return are needed. Aggregate their lines per timestamp before sorting.
    candidates = join_lookup(
        valid_lines, returns.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    timeline = materialize(
        candidates.groupBy(*join_keys, "at").agg(
            F.max(when(col("quantity") > 0, col("invoice_no"))).alias("bought_on"),
            bool_or(col("quantity") < 0).alias("returned"),
        )
    )
    purchase = when(col("bought_on").isNotNull(), struct("at", "bought_on"))
    matches = with_running_aggregates(
        timeline, join_keys, ["at"], sale=RunningAggregate("max", purchase)
    ).filter("returned")
    days = floor(col("at") / 86_400) - floor(col("sale.at") / 86_400)
    sale_columns = col("sale.bought_on").alias("sale_invoice_no"), days.cast(
        "int"
    ).alias("days_since_sale")
    return join_lookup(
        returns,
        materialize(matches.select(*join_keys, "at", *sale_columns)),
        [*join_keys, "at"],
    ).select(
        "invoice_no",
        "stock_code",
        "customer_id",
        "quantity",
        "sale_invoice_no",
        "days_since_sale",
    )


def build_daily_customer_sketches(lines: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of customers for each day with a sale."""
    sketch = hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("sketch")
    return filter_customer_sales(lines).groupBy("invoice_day").agg(sketch)


def estimate_rolling_customers(
    sketches: DataFrame, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct customers from daily sketches over trailing windows of ``spans`` days ending on each day."""
    expanded_sketches = (
        sketches.withColumn("span_days", lit(span)).withColumn(
            "age", expr(f"explode(sequence(0, {span - 1}))")
        )
        for span in spans
    )
    return (
        union_all(*expanded_sketches)
        .groupBy(date_add("invoice_day", "age").alias("invoice_day"), "span_days")
        .agg(
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"),
            F.min("age").alias("age"),
        )
        .filter(col("age") == 0)
        .drop("age")
    )


def _has_valid_price() -> Column:
    return (col("unit_price") > 0) & is_finite("unit_price")
