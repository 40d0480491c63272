from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import documents, edge_case_rows, random_text, read_documents
from tests.support import make_arrow_table
from tillstream.frames import materialize
from tillstream.llm import queries
from tillstream.llm.bpe import decode

LEAKED_TEXT = random_text(Random(99), 30)


@pytest.fixture
def side_tables(tmp_path):
    pq.write_table(
        make_arrow_table([(100, 0)], "doc_id bigint, toxic int"),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        make_arrow_table([(1, LEAKED_TEXT)], "item_id bigint, text string"),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def collect_stage_outputs(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, data_dir))
    return results


def test_each_stage_removes_only_expected_content(spark, side_tables):
    rng = Random(1)
    clean = {100 + n: random_text(rng, 50) for n in range(150)}
    # The toxic text is synthetic test data.
    toxic = {300 + n: f"{random_text(rng, 40)} idiot, pathetic scum" for n in range(25)}
    with_footer = {
        doc_id: f"{clean[doc_id]}\nAll rights reserved" for doc_id in range(100, 112)
    }
    duplicate_and_leak = {
        400: clean[100].replace("b", "B"),
        401: f"{random_text(rng, 90)} {LEAKED_TEXT}",
    }
    rows = [
        *(clean | toxic | with_footer | duplicate_and_leak).items(),
        *edge_case_rows(),
    ]
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    results = collect_stage_outputs(spark, docs, side_tables)
    assert all(result.dtypes == docs.dtypes for result in list(results.values())[:-1])

    ids_by_stage = {
        name: {row.doc_id for row in result.collect()}
        for name, result in results.items()
    }
    assert {doc_id for doc_id, _ in rows} - ids_by_stage["toxicity"] == set(toxic)
    assert ids_by_stage["line_dedup"] == ids_by_stage["toxicity"]
    assert results["line_dedup"].filter("NOT n_chars <=> length(text)").isEmpty()
    assert ids_by_stage["line_dedup"] - ids_by_stage["simhash_near_dedup"] == {
        2,
        3,
        400,
    }
    assert ids_by_stage["simhash_near_dedup"] - ids_by_stage["decontamination"] == {401}
    decoded = decode(results["bpe"], queries.load_default_tokenizer()).collect()
    assert {row.doc_id: row.text for row in decoded if row.doc_id in clean} == clean
    assert [row.doc_id for row in decoded].count(4) == 1


def test_empty_table(spark, side_tables):
    assert (
        collect_stage_outputs(spark, documents(spark, []), side_tables)["bpe"].collect()
        == []
    )


def test_runs_end_to_end_on_stored_documents(spark, shop_dir):
    ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, shop_dir).select("doc_id").collect()
    ]
    assert 0.6 < len(set(ids)) / len(read_documents(shop_dir)) < 0.95 and len(
        set(ids)
    ) == len(ids)
