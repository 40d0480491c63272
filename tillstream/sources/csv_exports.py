"""Read invoice CSV exports from files or from an archive table with one row per raw record.

Both sources produce one row per record with ``file_name``, ``record_text``, a ``well_shaped`` flag
and eight string fields. Headers and empty records are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    decode,
    get,
    lit,
    monotonically_increasing_id,
    replace,
    size,
    sort_array,
    struct,
    url_decode,
    url_encode,
    when,
)

from tillstream.frames import evaluate_once, materialize
from tillstream.functions.csv_cells import (
    ENCODING,
    closes_record,
    has_unambiguous_boundary,
    has_unclosed_quote,
    split_cells,
    unquote,
    strip_carriage_return,
)
from tillstream.functions.numbers import floor_div
from tillstream.operators.skew import (
    WindowFrame,
    RunningAggregate,
    with_running_aggregates,
)
from tillstream.schemas import INVOICE_COLUMNS, INVOICE_FIELDS
from tillstream.sources.folders import Folder

HEADER = tuple(field.title for field in INVOICE_FIELDS)

# Marks a directory in which each export is a subdirectory of part files instead of a single file.
_RESTORED = "_restored"


def read_exports(
    spark: SparkSession, path: str, single_line: bool = False
) -> DataFrame:
    """Read records from a CSV file, a directory of CSV files, or the output of :func:`restore_exports`.

    Files are read line by line, so large files are split across tasks. A line with an unclosed quote is merged with
    the following lines if they complete a correctly quoted record; otherwise only that line is flagged as malformed.
    Set ``single_line`` if no field contains a line break, which avoids a shuffle.
    """
    folder = Folder(spark, path).require("invoice CSV exports")
    schema = "value string"
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    if folder.exists(_RESTORED) and folder.names():
        schema = f"{schema}, export string"
        file_name = coalesce(url_decode("export"), lit(""))
    lines = (
        spark.read.schema(schema)
        .text(folder.path, lineSep="\n")
        .select(
            file_name.alias("file_name"),
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            decode(col("value").cast("binary"), ENCODING).alias("text"),
        )
    )
    records = lines if single_line else _join_quoted_lines(lines)
    return _parse_csv_records(
        records.select(
            "file_name", strip_carriage_return(col("text")).alias("record_text")
        )
    )


def split_archived_records(archive_df: DataFrame) -> DataFrame:
    """Parse the records of an archive table, keeping its file_name, record_no and raw_record columns."""
    return _parse_csv_records(
        archive_df.withColumn("record_text", decode("raw_record", ENCODING))
    )


def restore_exports(
    archive_df: DataFrame, path: str, run_length: int = 100_000
) -> DataFrame:
    """Write an archive table back to CSV files and return the records that cannot be written safely.

    Each export becomes a subdirectory. Large exports are split across files in chunks of ``run_length`` records,
    so they can be written and read in parallel.

    A record with an unclosed quote or an unquoted line break would have an ambiguous boundary in a file. These
    records are skipped and returned instead, with the same schema as :func:`read_exports`.
    """
    text = decode("raw_record", ENCODING)
    (
        archive_df.filter(has_unambiguous_boundary(text))
        .repartition("file_name", floor_div(col("record_no"), run_length))
        .withColumn("export", url_encode("file_name"))
        .sortWithinPartitions("export", "record_no")
        .select("export", col("raw_record").cast("string"))
        .write.partitionBy("export")
        .text(path)
    )
    Folder(archive_df.sparkSession, path).create(_RESTORED)
    return split_archived_records(
        archive_df.filter(~has_unambiguous_boundary(text))
    ).drop("record_no", "raw_record")


def _parse_csv_records(records: DataFrame) -> DataFrame:
    field_cols = {
        column: unquote(get("_cells", index))
        for index, column in enumerate(INVOICE_COLUMNS)
    }
    return (
        evaluate_once(records, ["record_text"])
        .filter(~col("record_text").isin("", ",".join(HEADER)))
        .withColumn("_cells", split_cells(col("record_text")))
        .withColumns(
            {"well_shaped": size("_cells").eqNullSafe(len(HEADER)), **field_cols}
        )
        .drop("_cells")
    )


def _join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Reassemble multiline records and return the ``file_name`` and ``text`` of every record.

    A *boundary* is a line that would close or invalidate an open quoted field. A multiline record runs from a
    boundary that opens a quote to the next boundary, provided that one closes it. Because a line may qualify as
    both opening and closing, boundaries form short chains, which are paired off starting from the first.
    """
    order_cols = ["split", "line_no"]
    text = col("text")
    opens = col("opens")
    closes = col("closes")
    numbered_df = lines.withColumn("line_no", monotonically_increasing_id())
    is_boundary = closes.isNotNull()
    position = struct(*order_cols)
    boundary = when(is_boundary, struct(*order_cols, opens, closes))
    annotated_df = with_running_aggregates(
        materialize(
            numbered_df.withColumns(
                {"opens": has_unclosed_quote(text), "closes": closes_record(text)}
            )
        ),
        ["file"],
        order_cols,
        before=RunningAggregate("max", boundary, WindowFrame.BEFORE),
        after=RunningAggregate("min", boundary, WindowFrame.AFTER),
        chain_from=RunningAggregate("max", when(~closes, position)),
        chain_after=RunningAggregate(
            "max", when(is_boundary & ~opens, position), WindowFrame.BEFORE
        ),
    )
    prev_opens = col("before.opens").eqNullSafe(True)
    next_closes = col("after.closes").eqNullSafe(True)
    is_chained = when(
        is_boundary, (closes & prev_opens) | (opens & next_closes)
    ).otherwise(prev_opens & next_closes)

    chain_keys = ["file_name", "file", "chain_from", "chain_after"]
    chain_window = Window.partitionBy(*chain_keys).orderBy(*order_cols)
    merged_df = (
        annotated_df.filter(is_chained)
        .withColumn(
            "begins",
            (count(closes).over(chain_window) - is_boundary.cast("int")) % 2 == 0,
        )
        .withColumn("record", count_if("begins").over(chain_window))
        .groupBy(*chain_keys, "record")
        .agg(
            array_join(
                sort_array(collect_list(struct(*order_cols, text)))["text"], "\n"
            ).alias("text")
        )
    )
    return (
        annotated_df.filter(~is_chained)
        .select("file_name", text)
        .union(merged_df.select("file_name", text))
    )
