"""All conversations written out here are made up for the tests."""

from collections import defaultdict
from random import Random

from pyspark.sql.functions import lit

from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.support import assert_same_rows, make_df, stored, collect_tuples
from tillstream.llm import queries
from tillstream.llm.chat import ChatTemplate, format_conversations

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BRACKET_TEMPLATE = ChatTemplate("[", ":", "]", "bot")


def brute_force(rows, turns_per_part=1024):
    chats = defaultdict(list)
    for conv_id, _, role, text in sorted(set(rows)):
        chats[conv_id].append(f"<|im_start|>{role}\n{text}<|im_end|>\n")
    for conv_id, turns in chats.items():
        candidates = (
            other
            for other_id, other in chats.items()
            if (len(other), -other_id) > (len(turns), -conv_id)
        )
        if not any(other[: len(turns)] == turns for other in candidates):
            for part, start in enumerate(range(0, len(turns), turns_per_part)):
                part_turns = turns[start : start + turns_per_part]
                yield conv_id, part, len(part_turns), "".join(part_turns)


def test_query_matches_brute_force(spark, shop_dir):
    actual_df = queries.maximal_chats(spark, shop_dir).drop("learnt_spans")
    assert_same_rows(actual_df, brute_force(stored(shop_dir, "conversations")))


def test_handles_prefixes_branches_duplicates_and_long_conversation(spark, as_if_huge):
    rng = Random(1)
    chats = [rng.choices("ab", k=rng.randint(1, 6)) for _ in range(80)] + [
        ["c"] * 150,
        ["c"] * 149,
    ]
    rows = [
        (conv_id, 10 * turn + conv_id, ("user", "assistant")[turn % 2], text)
        for conv_id, chat in enumerate(chats)
        for turn, text in enumerate(chat)
    ]
    actual_df = format_conversations(
        make_df(spark, rows + rows[::7], TURN_SCHEMA), turns_per_part=40
    )
    assert_same_rows(actual_df.drop("learnt_spans"), brute_force(rows, 40))


def test_text_and_loss_spans_for_edge_case_rows(spark):
    long_text = "😀" * 200_000
    rows = [
        (1, None, "bot", "last"),
        (1, 5, None, None),
        (1, -1, "bot", long_text),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (2, 0, "a", "x"),
        (2, 0, "a", "y"),
        (3, 0, "a", "y"),
        (3, 0, "a", "x"),
        (4, 0, "b", "x"),
    ]
    turns_df = make_df(spark, rows, TURN_SCHEMA).withColumns(
        {name: lit(0) for name in (*CONFLICTING_COLUMNS, "digest", "part")}
    )
    first, tied, other_role = (
        format_conversations(turns_df, BRACKET_TEMPLATE).orderBy("conv_id").collect()
    )
    assert first.text == f"[bot:{long_text}][unknown:][bot:last]"
    assert [first.text[start:stop] for start, stop in first.learnt_spans] == [
        f"{long_text}]",
        "last]",
    ]
    assert tied.conv_id == 2 and tied.text in ("[a:x][a:y]", "[a:y][a:x]")
    assert (other_role.text, other_role.learnt_spans) == ("[b:x]", [])


def test_empty_table(spark):
    assert collect_tuples(format_conversations(make_df(spark, [], TURN_SCHEMA))) == []
