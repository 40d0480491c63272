"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, lit, log1p, stddev_pop, struct

from tillstream.frames import materialize
from tillstream.operators.sales import compute_rfm_metrics

_RFM_FEATURES = ("recency_days", "invoices", "sold_amount")


def segment_customers(
    invoice_lines: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return each customer's RFM metrics and ``segment``, using k-means on the standardised log metrics."""
    customers = materialize(compute_rfm_metrics(invoice_lines))
    log_features = [log1p(feature) for feature in _RFM_FEATURES]
    stats = customers.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_features)
    ).first()
    scaled_features = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(log_features, stats)
        if stddev
    ]
    if not scaled_features:
        return customers.withColumn("segment", lit(0))
    features_df = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
