"""Streaming SQL queries either match batch semantics or are rejected."""

import pytest

from tests.support import ParquetStreamSource, assert_same_rows
from tillstream.sources.tables import AppendTable
from tillstream.streaming.ingest import SqlInsertJob, SqlSummaryJob
from tillstream.streaming.job import RunSettings


@pytest.fixture
def inbox(spark, tmp_path):
    return ParquetStreamSource(spark, tmp_path / "in", "key string, n int")


@pytest.mark.parametrize(
    "query",
    [
        "SELECT DISTINCT n FROM source",
        "SELECT max(n) FROM source",
        "SELECT n FROM source LIMIT 1",
        "SELECT rank() OVER (ORDER BY n) FROM source",
        "SELECT n FROM source WHERE n > (SELECT avg(n) FROM source)",
        "SELECT a.n FROM source a JOIN source b USING (key)",
        "WITH once AS (SELECT n FROM source UNION SELECT 1) SELECT * FROM once",
    ],
)
def test_insert_rejects_cross_row_queries(spark, tmp_path, inbox, query):
    target = AppendTable(spark, str(tmp_path / "out"), "n int")
    settings = RunSettings(str(tmp_path / "checkpoint"))
    with pytest.raises(ValueError, match="spans rows"):
        SqlInsertJob(
            "source", {"target": target}, [f"INSERT INTO target {query}"], settings
        ).run(inbox.stream())
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


@pytest.mark.parametrize(
    "query",
    [
        "SELECT n FROM source",
        "SELECT count(*) FROM source WHERE rand() < 0.5",
        "SELECT key, max(current_date()) FROM source GROUP BY key",
        "SELECT max(r) FROM (SELECT rank() OVER (ORDER BY n) AS r FROM source)",
        "SELECT count(*) FROM range(3)",
    ],
)
def test_summary_rejects_unsupported_streaming_queries(spark, tmp_path, inbox, query):
    job = SqlSummaryJob(
        spark,
        str(tmp_path / "out"),
        RunSettings(str(tmp_path / "checkpoint")),
        query,
        "source",
    )
    with pytest.raises(ValueError, match="The statement"):
        job.run(inbox.stream())
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_summary_aggregates_all_batches_and_is_idempotent_on_replay(
    spark, tmp_path, inbox
):
    def run_summary(rows):
        query = "SELECT key, sum(n), count(DISTINCT n) AS kinds, 'count(distinct n)' AS text FROM source GROUP BY key"
        settings = RunSettings(str(tmp_path / "checkpoint"))
        SqlSummaryJob(spark, str(tmp_path / "out"), settings, query, "source").run(
            inbox.add(rows)
        )
        return spark.read.parquet(str(tmp_path / "out"))

    assert_same_rows(
        run_summary([("a", 1), ("a", 2)]), [("a", 3, 2, "count(distinct n)")]
    )
    # Simulate a crash between the write and the checkpoint commit.
    for commit in (tmp_path / "checkpoint" / "commits").iterdir():
        commit.unlink()
    assert_same_rows(
        run_summary([("a", 2), (None, None)]).drop("text"),
        [("a", 5, 2), (None, None, 0)],
    )
