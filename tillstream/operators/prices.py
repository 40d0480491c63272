"""Compute each product's modal price and classify invoice line prices against it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, struct, when

from tillstream.functions.numbers import is_finite


def compute_modal_prices(lines: DataFrame) -> DataFrame:
    """Return the most frequent sale price per stock_code as ``usual_price``, breaking ties by lowest price."""
    sales = lines.filter(
        (col("quantity") > 0) & _has_valid_price() & col("stock_code").isNotNull()
    )
    modal_price = min_by("unit_price", struct(-col("count"), "unit_price")).alias(
        "usual_price"
    )
    return (
        sales.groupBy("stock_code", "unit_price")
        .count()
        .groupBy("stock_code")
        .agg(modal_price)
    )


def classify_price() -> Column:
    """Return the first matching price class: unknown_product, unpriced, below, above or usual."""
    price = col("unit_price")
    modal_price = col("usual_price")
    return (
        when(modal_price.isNull(), "unknown_product")
        .when(~_has_valid_price(), "unpriced")
        .when(price < modal_price, "below")
        .when(price > modal_price, "above")
        .otherwise("usual")
    )


def _has_valid_price() -> Column:
    price = col("unit_price")
    return price.isNotNull() & is_finite(price) & (price > 0)
