"""Small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df, stored

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "row_key",
    "content",
    "count",
    "score",
    "words",
    "block",
    "line_counts",
    "_slice",
    "row",
)


def random_text(rng: Random, num_words: int) -> str:
    syllables = [
        "ba",
        "ne",
        "tri",
        "ko",
        "lum",
        "sé",
        "ar",
        "vi",
        "do",
        "ßen",
        "ul",
        "che",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to test for column name collisions."""
    return make_df(spark, rows, "doc_id bigint, text string").withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty and very long text; null, negative and duplicate IDs; and duplicate rows."""
    rng = Random(7)
    text_a = random_text(rng, 60)
    text_b = random_text(rng, 60)
    long_text = "\n".join(random_text(rng, 40) for _ in range(1500))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (4, text_a),
        (4, text_a),
        (5, text_b),
        (5, random_text(rng, 30)),
        (None, text_b),
        (None, None),
        (None, random_text(rng, 30)),
        (-(2**40), "😀 Ünï\x00code ΑΣ 日本語 \x1c"),
        (2**40, long_text),
    ]


def read_documents(data_dir: str) -> list[tuple[int, str]]:
    return [row[:2] for row in stored(data_dir, "documents")]


def id_sort_key(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders IDs ascending, nulls last."""
    return doc_id is None, doc_id or 0


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(conn.sql(sql))
