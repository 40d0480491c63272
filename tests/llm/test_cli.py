"""Commands are chained through their output folders. All texts and chat turns here are made up for the tests."""

import os
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import random_text
from tests.support import make_arrow_table
from tillstream.llm import cli
from tillstream.llm.queries import RANK_FILE


@pytest.fixture
def store(tmp_path):
    def write_table(name, rows, schema):
        pq.write_table(make_arrow_table(rows, schema), tmp_path / name)
        return tmp_path / name

    return write_table


@pytest.fixture
def command(spark, tmp_path):
    def run_command(name, input_path, *options):
        cli.run(
            spark,
            cli.parse(
                [
                    name,
                    *map(
                        str,
                        ["--input", input_path, "--output", tmp_path / name, *options],
                    ),
                ]
            ),
        )
        return tmp_path / name

    return run_command


def read_texts(folder):
    return {row["doc_id"]: row["text"] for row in pq.read_table(folder).to_pylist()}


def test_cleaning_commands_remove_duplicates_and_contamination(store, command):
    text_a, text_b, text_c, leaked_text = (
        random_text(Random(seed), 40) for seed in range(4)
    )
    near_duplicate = text_b.replace("b", "B").replace(" ", "\t")
    rows = {
        1: f"{text_a}\nHome",
        2: f" {text_a}\nHome",
        3: f"{text_b}\nhome",
        4: near_duplicate,
        5: text_c + text_a,
        6: leaked_text,
    }
    output_dir = command(
        "exact-dedup", store("docs", rows.items(), "doc_id bigint, text string")
    )
    assert read_texts(output_dir).keys() == rows.keys() - {2}
    output_dir = command(
        "near-dedup", command("line-dedup", output_dir, "--min-documents", 2)
    )
    output_dir = command(
        "decontaminate",
        output_dir,
        "--benchmark",
        store("items", [(1, leaked_text)], "item_id bigint, text string"),
    )
    assert read_texts(command("substring-dedup", output_dir)) == {
        1: text_a,
        3: text_b,
        5: text_c,
    }


def test_filters_drop_low_quality_and_toxic_documents(store, command):
    clean = {doc_id: random_text(Random(doc_id), 40) for doc_id in range(60)}
    spam = dict.fromkeys(range(100, 120), "BUY$$$ NOW### " * 20)
    toxic = {
        doc_id: f"{random_text(Random(doc_id), 40)} idiot, pathetic scum"
        for doc_id in range(200, 220)
    }
    rows = clean | spam | toxic
    label_rows = [
        (doc_id, int(doc_id not in spam), int(doc_id in toxic)) for doc_id in rows
    ]
    labels_path = store("labels", label_rows, "doc_id bigint, quality int, toxic int")
    filtered_dir = command(
        "filter-quality",
        store("docs", rows.items(), "doc_id bigint, text string"),
        "--labels",
        labels_path,
    )
    assert read_texts(filtered_dir) == clean | toxic
    assert (
        read_texts(command("filter-toxicity", filtered_dir, "--labels", labels_path))
        == clean
    )


def test_formatted_chats_round_trip_through_tokenizer(store, command):
    turns = [
        (1, 0, "user", "Hi"),
        (2, 0, "user", "Hi"),
        (2, 1, "assistant", "Grüß dich"),
    ]
    chats_dir = command(
        "format-chats",
        store("turns", turns, "conv_id bigint, turn int, role string, text string"),
    )
    (text,) = pq.read_table(chats_dir)["text"].to_pylist()
    ranks_path = Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
    tokens_dir = command(
        "encode",
        store("docs", [(2, text)], "doc_id bigint, text string"),
        "--ranks",
        ranks_path,
    )
    assert "Grüß dich" in text and read_texts(
        command("decode", tokens_dir, "--ranks", ranks_path)
    ) == {2: text}


def test_warc_round_trips_and_rejects_existing_output(store, command):
    pages_path = store(
        "pages",
        [(1, "http://a.example/", "<p>é</p>")],
        "page_id bigint, url string, html string",
    )
    (record,) = pq.read_table(
        command("read-warc", command("write-warc", pages_path))
    ).to_pylist()
    assert (record["url"], record["payload"].decode()) == (
        "http://a.example/",
        "<p>é</p>",
    )
    with pytest.raises(FileExistsError):
        command("write-warc", pages_path)
