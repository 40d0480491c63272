"""Sales, customer and market basket reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, size

from tillstream.operators import sales
from tillstream.operators.baskets import Baskets
from tillstream.operators.itemsets import find_frequent_itemsets
from tillstream.operators.product_graph import compute_page_rank, find_product_groups
from tillstream.plans.workspace import Workspace
from tillstream.sources.parquet import read_table


def daily_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and returns by day and country."""
    return sales.compute_daily_revenue(_read_invoice_lines(spark, data_dir))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units sold in each country, with their most frequent description."""
    return sales.find_top_products(_read_invoice_lines(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return sales.compute_rfm_scores(_read_invoice_lines(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by month of first purchase."""
    return sales.compute_cohort_retention(_read_invoice_lines(spark, data_dir))


def return_to_sale_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each returned line to the customer's latest purchase of that product as of the return."""
    return sales.match_returns(_read_invoice_lines(spark, data_dir))


def approx_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 1-, 7- and 28-day active customers from compact, persisted daily sketches."""
    sketches = sales.build_daily_customer_sketches(_read_invoice_lines(spark, data_dir))
    return sales.estimate_rolling_customers(
        Workspace(spark, "active-customers").store("daily_sketches", sketches)
    )


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for product pairs that co-occur in at least three baskets."""
    return Baskets(_read_invoice_lines(spark, data_dir)).affinity()


def product_copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the graph of frequently co-purchased products."""
    return find_product_groups(Baskets(_read_invoice_lines(spark, data_dir)))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's degree and PageRank in the co-purchase graph."""
    baskets = Baskets(_read_invoice_lines(spark, data_dir))
    return baskets.neighbour_counts().join(
        compute_page_rank(baskets, iterations=20), "stock_code"
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of two to four products as bundle candidates."""
    itemsets = find_frequent_itemsets(
        Baskets(_read_invoice_lines(spark, data_dir)), max_size=4
    )
    code_columns = (
        get("codes", index).alias(f"code_{index + 1}") for index in range(4)
    )
    return itemsets.select(
        *code_columns, size("codes").alias("set_size"), "baskets", "support"
    )


def _read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")
