"""Plans that train models on the stored tables. Supervised models make out-of-sample predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.models.block_risk import score_users
from tillstream.models.customer_segments import segment_customers
from tillstream.models.purchase_propensity import score_holdout_events
from tillstream.models.recommendations import recommend, split_purchases
from tillstream.models.traffic_forecast import backtest
from tillstream.sources.parquet import read_table


def purchase_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier events and score later ones with the probability of a purchase within five minutes."""
    return score_holdout_events(read_table(spark, data_dir, "activity_log"))


def block_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on user behaviour labelled by past block rules and score each user's risk of being blocked."""
    return score_users(
        read_table(spark, data_dir, "value_log"),
        read_table(spark, data_dir, "rule_log"),
    )


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest next-minute event count forecasts per event type against actuals over the last hour of data."""
    return backtest(read_table(spark, data_dir, "activity_log"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return segment_customers(read_table(spark, data_dir, "invoice_lines"))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products each customer has not bought, holding out the last 60 days from training."""
    train_df, _ = split_purchases(read_table(spark, data_dir, "invoice_lines"))
    return recommend(train_df)
