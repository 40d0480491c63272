"""Reject SQL whose streaming result would differ from its batch result over the same data."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, udf

# Logical plan operators whose output depends on more than one input row.
_CROSS_ROW_OPERATORS = {
    "Aggregate",
    "Deduplicate",
    "Distinct",
    "Except",
    "GlobalLimit",
    "Intersect",
    "Offset",
    "Sample",
    "Window",
}


def require_row_wise(
    statement: str, source_view: str, stream: DataFrame, udf_names: Iterable[str] = ()
) -> None:
    """Raise unless ``statement`` processes each row of ``source_view`` independently, so it can run per micro-batch."""
    session = stream.sparkSession.newSession()
    placeholder_stream = session.readStream.format("rate").load()
    columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in stream.schema
    )
    placeholder_stream.select(*columns).createTempView(source_view)
    for name in udf_names:
        session.udf.register(name, udf(str, "string"))
    # Spark has no public API to analyse an INSERT without running it.
    session_state = session._jsparkSession.sessionState()
    for node in _iter_streaming_nodes(
        session_state.analyzer().execute(session_state.sqlParser().parsePlan(statement))
    ):
        if node.nodeName() in _CROSS_ROW_OPERATORS or _has_unsupported_join_or_subquery(
            node
        ):
            raise ValueError(
                f"The statement spans rows ({node.nodeName()}), so batches would change its result."
            )


def require_complete_mode_support(df: DataFrame) -> None:
    """Raise unless ``df`` is a deterministic streaming aggregation that Spark supports in complete output mode."""
    plan = df._jdf.queryExecution().analyzed()
    jvm_sql = df.sparkSession._jvm.org.apache.spark.sql
    if not df.isStreaming:
        raise ValueError("The statement does not read the stream.")
    if not plan.deterministic() or plan.containsPattern(
        jvm_sql.catalyst.trees.TreePattern.CURRENT_LIKE()
    ):
        raise ValueError(
            "The statement depends on chance or on the clock, so batches would change its result."
        )
    try:
        jvm_sql.catalyst.analysis.UnsupportedOperationChecker.checkForStreaming(
            plan, jvm_sql.streaming.OutputMode.Complete()
        )
    except AnalysisException as error:
        raise ValueError(
            f"The statement cannot be kept current over a stream: {str(error).splitlines()[0]}"
        ) from error


def _iter_streaming_nodes(plan) -> Iterator:
    for child in _scala_seq_to_list(plan.children()):
        yield from _iter_streaming_nodes(child)
    if plan.isStreaming() or any(
        subquery.isStreaming() for subquery in _scala_seq_to_list(plan.subqueries())
    ):
        yield plan


def _has_unsupported_join_or_subquery(node) -> bool:
    """Return whether the node has a streaming subquery or is a join other than a stream-static lookup."""
    if any(
        subquery.isStreaming() for subquery in _scala_seq_to_list(node.subqueries())
    ):
        return True
    if node.nodeName() != "Join":
        return False
    join_type = node.joinType().toString()
    if node.left().isStreaming():
        return (
            node.right().isStreaming()
            or "RightOuter" in join_type
            or "FullOuter" in join_type
        )
    return "Left" in join_type or "FullOuter" in join_type


def _scala_seq_to_list(sequence) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]
