"""Convert logged conversations into training text.

A chat service often logs the whole conversation again after every turn. To deduplicate these logs, each turn gets a
rolling hash of the conversation prefix ending at it. If the hash of a final turn matches that of a non-final turn,
its conversation is a prefix of a longer one, and an anti-join drops it. Only the remaining conversations are rendered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    base64,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    floor,
    isnull,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillstream.frames import materialize
from tillstream.llm.documents import sanitize_text
from tillstream.operators.skew import (
    WindowFrame,
    RunningAggregate,
    join_lookup,
    with_running_aggregates,
)

_TURN_ORDER_COLUMNS = ["unnumbered", "turn", "digest"]
# The rolling hash is two independent running sums of 64-bit hashes of each turn's content and position.
_HASH_COLUMNS = ["hash_0", "hash_1"]
_DIGEST_BYTES = 12


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: ``opening``, role, ``after_role``, text and ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    learnt_role: str = "assistant"


@dataclass(frozen=True)
class TurnColumns:
    """Column names for a table with one row per turn. ``turn`` is the integer sort key within a conversation."""

    conversation: str = "conv_id"
    turn: str = "turn"
    role: str = "role"
    text: str = "text"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    columns: TurnColumns = TurnColumns(),
    *,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render each conversation that is not a prefix of another, keeping the smallest id among duplicates.

    Each row has the conversation id, ``part``, ``n_turns``, ``text`` and ``learnt_spans``: the character offsets
    (``start``, ``stop``) of each ``learnt_role`` message, including its closing delimiter. To bound row size, turns
    beyond ``turns_per_part`` continue in parts 1, 2 and so on. Text is never truncated or escaped.

    Turns are compared by role, text and position, not by turn number. Duplicate rows count once. Distinct turns with
    the same number are ordered by content hash, and turns with a null number sort last. A null role becomes
    ``unknown``, null text is treated as empty, and turns with a null conversation id are dropped. Other columns are
    ignored, and empty input returns no rows.
    """
    messages = _prepare_messages(turns, columns)
    prefix_hashes = materialize(_compute_prefix_hashes(messages))
    overflow_parts = prefix_hashes.filter(col("position") > turns_per_part).select(
        "id",
        *_TURN_ORDER_COLUMNS,
        floor((col("position") - 1) / turns_per_part).alias("part"),
    )
    deduplicated = join_lookup(
        messages, materialize(_find_superseded_ids(prefix_hashes)), ["id"], "left_anti"
    )
    with_parts = join_lookup(
        deduplicated, overflow_parts, ["id", *_TURN_ORDER_COLUMNS]
    ).fillna({"part": 0})
    return _render(with_parts, template).withColumnRenamed("id", columns.conversation)


def _prepare_messages(turns: DataFrame, columns: TurnColumns) -> DataFrame:
    messages = turns.filter(col(columns.conversation).isNotNull()).select(
        col(columns.conversation).alias("id"),
        isnull(columns.turn).cast("int").alias("unnumbered"),
        coalesce(col(columns.turn).cast("long"), lit(0)).alias("turn"),
        coalesce(col(columns.role).cast("string"), lit("unknown")).alias("role"),
        sanitize_text(columns.text).alias("text"),
    )
    digest = unhex(sha2(concat_ws(":", F.length("role"), "role", "text"), 256))
    return messages.withColumn("digest", base64(substring(digest, 1, _DIGEST_BYTES)))


def _compute_prefix_hashes(messages: DataFrame) -> DataFrame:
    """Return each distinct turn's ``position``, ``is_last`` flag and rolling prefix hash, without its text."""
    turns = materialize(messages.select("id", *_TURN_ORDER_COLUMNS).distinct())
    counts = {
        "position": RunningAggregate("sum", lit(1)),
        "later": RunningAggregate("sum", lit(1), WindowFrame.AFTER),
    }
    turn_hashes = {
        name: xxhash64(lit(name), "position", "digest").cast("decimal(20, 0)")
        for name in _HASH_COLUMNS
    }
    sums = {
        name: RunningAggregate("sum", turn_hash)
        for name, turn_hash in turn_hashes.items()
    }
    with_sums = with_running_aggregates(
        with_running_aggregates(turns, ["id"], _TURN_ORDER_COLUMNS, **counts),
        ["id"],
        _TURN_ORDER_COLUMNS,
        bulk=turns,
        **sums,
    )
    hashes = (xxhash64(name).alias(name) for name in _HASH_COLUMNS)
    return with_sums.select(
        *turns.columns, "position", isnull("later").alias("is_last"), *hashes
    )


def _find_superseded_ids(prefix_hashes: DataFrame) -> DataFrame:
    """Return the ``id`` of each conversation that is a prefix of a longer one or duplicates one with a smaller id."""
    conversations = prefix_hashes.filter("is_last")
    prefixes = prefix_hashes.filter("NOT is_last").select(*_HASH_COLUMNS).distinct()
    deduplicated = conversations.groupBy(*_HASH_COLUMNS).agg(F.min("id").alias("id"))
    return conversations.select("id").join(
        deduplicated.join(prefixes, _HASH_COLUMNS, "left_anti"), "id", "left_anti"
    )


def _render(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    turn = struct(
        *_TURN_ORDER_COLUMNS,
        concat(lit(template.opening), "role", lit(template.after_role)).alias("head"),
        concat("text", lit(template.closing)).alias("body"),
        (col("role") == template.learnt_role).alias("is_learnt"),
    )
    parts = messages.groupBy("id", "part").agg(
        sort_array(collect_set(turn)).alias("turns")
    )
    return parts.select(
        "id",
        "part",
        size("turns").alias("n_turns"),
        array_join(
            transform("turns", lambda turn: concat(turn.head, turn.body)), ""
        ).alias("text"),
        _loss_spans(col("turns")).alias("learnt_spans"),
    )


def _loss_spans(turns: Column) -> Column:
    def make_accumulator(length: Column, spans: Column) -> Column:
        return struct(length.alias("length"), spans.alias("spans"))

    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn.head)
        stop = start + F.length(turn.body)
        with_span = array_append(
            acc.spans, struct(start.alias("start"), stop.alias("stop"))
        )
        return make_accumulator(
            stop, when(turn.is_learnt, with_span).otherwise(acc.spans)
        )

    initial = make_accumulator(
        lit(0), array().cast("array<struct<start: int, stop: int>>")
    )
    return aggregate(turns, initial, add_turn, lambda acc: acc.spans)
