"""Corpus preprocessing pipeline: remove toxic text, boilerplate, near-duplicates and contamination, then tokenize.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the labels
and benchmark tables. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, struct, when

from tillstream.frames import materialize
from tillstream.llm.decontamination import Benchmark, drop_contaminated
from tillstream.llm.line_dedup import remove_frequent_lines
from tillstream.llm.queries import (
    TOXICITY_THRESHOLD,
    fit_and_score_toxicity,
    read_corpus_table,
    compute_token_digests,
)
from tillstream.llm.simhash import drop_near_duplicates


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a toxicity score below 0.7, regardless of ID. Null text is scored as an empty string."""
    return docs.filter(fit_and_score_toxicity(docs, sf_dir) < TOXICITY_THRESHOLD)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more rows. Keep all rows and update ``n_chars`` where the text changes."""
    cleaned_df = remove_frequent_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return cleaned_df.select(
        inline(array(when(col("n_dropped") > 0, row).otherwise(col("row"))))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest ID. Null and blank texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(
        docs, Benchmark(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed token IDs, a token count and round-trip checksums for each row. Null text yields no tokens."""
    return compute_token_digests(docs, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents", spread=True)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
