"""Predefined queries that run the corpus operators on a data directory. Each covers every row of its input table.

The directory holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations`` as ``<table>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha1,
    sha2,
    size,
    when,
)

from tillstream.frames import materialize
from tillstream.llm.bpe import Tokenizer, encode
from tillstream.llm.chat import format_conversations
from tillstream.llm.decontamination import Benchmark, flag_contamination
from tillstream.llm.exact_dedup import find_exact_duplicates
from tillstream.llm.line_dedup import remove_frequent_lines
from tillstream.llm.quality import fit_quality, score_quality
from tillstream.llm.simhash import find_near_duplicates
from tillstream.llm.substring_dedup import remove_repeated_substrings
from tillstream.llm.toxicity import fit_toxicity, score_toxicity
from tillstream.llm.warc import (
    PAGE_ID_FIELD,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tillstream.session import new_work_dir
from tillstream.sources.parquet import repartition_single_file, table_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str, spread: bool = False
) -> DataFrame:
    """Read a table from ``data_dir``. Set ``spread`` to repartition a single-file table before heavy per-row work."""
    path = table_path(data_dir, table)
    df = spark.read.parquet(path)
    return repartition_single_file(df, path) if spread else df


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the duplicate to keep, ignoring whitespace. Prefer the longest, then the smallest id."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_exact_duplicates(docs, prefer=coalesce(length("text"), lit(0)))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's payload metadata."""
    path = new_work_dir(spark, "warc")
    write_archives(read_corpus_table(spark, data_dir, "pages"), path)
    page_id = col("headers")[PAGE_ID_FIELD].cast("long")
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = read_archives(spark, path).withColumns(
        {"page_id": page_id, "stored_with": page_id, **payload_cols}
    )
    records = materialize(
        records.drop("headers", "payload", "archive", "offset", "url")
    )
    refers_to = when(col("record_type") == "revisit", col("stored_with"))
    pages = resolve_revisits(records, ["stored_with", *payload_cols])
    return pages.select(
        "page_id", *payload_cols, "record_type", refers_to.alias("refers_to")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on the labels from four of five folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _fold(5) == 0
    model = fit_quality(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    docs = read_corpus_table(spark, data_dir, "documents", spread=True)
    return _build_predictions(
        docs, held_out, score_quality(model)["score"], QUALITY_THRESHOLD
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a hash of the remaining text."""
    removed_bytes = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate component id."""
    components = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents", spread=True)
    )
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; see :func:`compute_token_digests`."""
    return compute_token_digests(
        read_corpus_table(spark, data_dir, "documents", spread=True)
    )


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation that is not a prefix of a longer one as ChatML."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained on the labels from two of three folds."""
    docs = read_corpus_table(spark, data_dir, "documents", spread=True)
    return _build_predictions(
        docs, _fold(3) == 1, fit_and_score_toxicity(docs, data_dir), TOXICITY_THRESHOLD
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document shares 11 of 13 consecutive words with a benchmark item."""
    docs = read_corpus_table(spark, data_dir, "documents", spread=True)
    return flag_contamination(
        docs, Benchmark(read_corpus_table(spark, data_dir, "benchmark"))
    )


def frequent_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents; return line counts and a hash of the remaining text."""
    cleaned = remove_frequent_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def fit_and_score_toxicity(docs: DataFrame, data_dir: str) -> Column:
    """Fit a toxicity model on ``docs`` and the labels that are not held out, and return its score column."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return score_toxicity(fit_toxicity(docs, labels.filter(_fold(3) != 1)))


def load_default_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, defaulting to the TOKENIZER_DIR environment variable."""
    return Tokenizer.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def compute_token_digests(docs: DataFrame, keep_ids: bool = False) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    tokens = encode(docs, load_default_tokenizer(), round_trip=True)
    digests = [
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
    return tokens.select(
        "doc_id", "n_tokens", *digests, *(["token_ids"] if keep_ids else [])
    )


def _fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _build_predictions(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
