"""Line-level deduplication: remove boilerplate lines that occur in many documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    get,
    length,
    lit,
    size,
    split,
)

from tillstream.llm.documents import unique_column_name
from tillstream.llm.line_index import (
    MAX_RESIDENT_BYTES,
    LineIndex,
    build_line_index,
    with_line_counts,
)
from tillstream.session import new_work_dir


def remove_frequent_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    min_documents: int = 10,
    min_characters: int = 1,
    index: LineIndex | None = None,
    resident_bytes: int = MAX_RESIDENT_BYTES,
) -> DataFrame:
    """Remove lines that occur in at least ``min_documents`` rows, and add ``n_lines`` and ``n_dropped`` columns.

    Lines shorter than ``min_characters`` after trimming are always kept. Counts come from ``index``, which is built
    from ``docs`` if not provided. A task loads at most ``resident_bytes`` of it; this limit affects the query plan
    but not the result.

    A null or empty text counts as one empty line and yields an empty string, as does a text whose lines are all
    removed. Every row counts as a document, regardless of its id. Existing ``n_lines`` and ``n_dropped`` columns are
    overwritten and all other columns are preserved. Empty input returns no rows.
    """
    if index is None:
        path = new_work_dir(docs.sparkSession, "line-index")
        index = build_line_index(
            docs,
            path,
            text_col,
            needed_from=min_documents,
            resident_bytes=resident_bytes,
        )
    if index.min_count > max(min_documents, 1):
        raise ValueError(
            f"The index has no counts below {index.min_count}, and min_documents is {min_documents}."
        )
    counts_col = unique_column_name(docs, "line_counts")
    kept_lines_col = unique_column_name(docs, "kept_lines")
    lines = split(coalesce(col(text_col).cast("string"), lit("")), "\n")

    def should_keep(line: Column, position: Column) -> Column:
        is_short = length(btrim(line, lit(" \t\v\f\r"))) < min_characters
        return (get(counts_col, position) < min_documents) | is_short

    with_counts = with_line_counts(
        docs, index, counts_col, id_col, text_col, resident_bytes
    )
    output_cols = {
        text_col: array_join(kept_lines_col, "\n"),
        "n_lines": size(counts_col).cast("long"),
    }
    output_cols["n_dropped"] = output_cols["n_lines"] - size(kept_lines_col)
    return (
        with_counts.withColumn(kept_lines_col, F.filter(lines, should_keep))
        .withColumns(output_cols)
        .drop(counts_col, kept_lines_col)
    )
