"""Tests for toxicity scoring. All abusive text is synthetic test data."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, lit

from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support import make_df, stored, collect_tuples
from tillstream.llm import queries
from tillstream.llm.label_model import UNLABELLED, LabelModel
from tillstream.llm.lexicon_mining import mine_lexicon
from tillstream.llm.toxicity import fit_toxicity, score_toxicity
from tillstream.llm.training import SampleSize, draw_sample
from tillstream.llm.voters import LabellingFunctionSet


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    true_labels = rng.random(50_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None], [0.8, 0.6, 0.7, 0.5], [0.02, 0.05, 0.1, 0.2]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack(
        [votes, votes[:, 3] ^ (rng.random(len(true_labels)) < 0.02)]
    ).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), UNLABELLED))
    assert model.accuracies == pytest.approx(
        true_labels @ votes / votes.sum(axis=0), abs=0.08
    )
    assert model.correlations[3, 4] > 0.9 and abs(model.correlations[0, 1]) < 0.15


def test_labelling_functions_fire_on_matching_text():
    lf_set = LabellingFunctionSet()
    texts = pa.array(
        ["", "a classic trashcan", "«IDIOTS»,scum", "Shut up, you are a liar"]
    )
    vote_masks = lf_set.ballots(texts).tolist()
    fired_lfs = [
        {name for bit, name in enumerate(lf_set.names) if mask >> bit & 1}
        for mask in vote_masks
    ]
    summary_lfs = {"repeated", "dense"}
    assert fired_lfs == [
        set(),
        set(),
        {"insults", "dehumanising"} | summary_lfs,
        {"dismissal", "name_calling"} | summary_lfs,
    ]


def test_held_out_accuracy(spark, large_shop_dir):
    labels = {row[0]: row[2] for row in stored(large_shop_dir, "labels")}
    rows = [
        row
        for row in queries.toxicity_scores(spark, large_shop_dir).collect()
        if row.held_out
    ]
    assert (
        np.mean([row.predicted for row in rows if labels.get(row.doc_id) == 1]) > 0.93
    )
    assert (
        np.mean([row.predicted for row in rows if labels.get(row.doc_id) == 0]) < 0.01
    )


@pytest.mark.parametrize("share", [1 / 10, 1 / 3], ids=["tenth", "third"])
def test_duplicates_of_long_toxic_text_do_not_degrade_multilingual_recall(
    spark, large_shop_dir, share
):
    docs_df, labels_df = (
        spark.read.parquet(f"{large_shop_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    # A long, synthetic toxic document.
    toxic_text = random_text(Random(1), 4000) + " you pathetic idiot" * 100
    duplicates_df = spark.range(-round(docs_df.count() * share / (1 - share)), 0).toDF(
        "doc_id"
    )
    duplicates_df = duplicates_df.withColumns(
        {"text": lit(toxic_text), "toxic": lit(1)}
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(
        docs_df.select("doc_id", "text").union(duplicates_df.drop("toxic")),
        labels_df.select("doc_id", "toxic")
        .union(duplicates_df.drop("text"))
        .filter(~is_held_out),
    )
    non_english_df = docs_df.filter(
        is_held_out & col("lang").isin("fr", "de", "es")
    ).join(labels_df, "doc_id")
    scored = collect_tuples(non_english_df.select("toxic", score_toxicity(model)))
    recall, false_positive_rate = (
        np.mean([score >= 0.7 for label, score in scored if label == target])
        for target in (1, 0)
    )
    assert recall > 0.85 and false_positive_rate < 0.01


def test_term_is_mined_despite_many_higher_ranked_terms(spark):
    toxic_filler, benign_filler = (
        " ".join(map(str, range(start, start + 2100))) for start in (1000, 5000)
    )
    texts = (
        [(1, toxic_filler)] * 20
        + [(1, "snarfle")] * 15
        + [(0, benign_filler)] * 40
        + [(0, "hello")] * 100
    )
    sample_df = make_df(
        spark,
        [(n, *row) for n, row in enumerate(texts)],
        "draw bigint, label int, text string",
    )
    assert mine_lexicon(sample_df) == ["snarfle"]


def test_duplicate_texts_do_not_exhaust_sample_budget(spark):
    rng = Random(1)
    rows = [
        (n, random_text(rng, 30) + " snarfle" * 3 * (n % 5 == 0)) for n in range(200)
    ]
    docs_df = documents(
        spark, rows + [(n, "shut up, you idiot") for n in range(200, 10_000)]
    )
    label_rows = [(n, int(n % 5 == 0 or n >= 200)) for n in range(50, 10_000)]
    model = fit_toxicity(
        docs_df,
        make_df(spark, label_rows, "doc_id bigint, toxic int"),
        sample=SampleSize(documents=250),
    )
    scores = model.scores(pa.array([text for _, text in rows])).to_numpy()
    assert np.flatnonzero(scores >= 0.7).tolist() == list(range(0, 200, 5))


def test_trains_on_weak_labels_only_and_scores_edge_case_rows(spark):
    rng = Random(1)
    toxic_terms = ["idiot", "scum", "pathetic", "shut up", "bastard"]
    rows = [
        (
            100 + n,
            f"{random_text(rng, 40)} {' '.join(rng.sample(toxic_terms, 3 * (n % 5 == 0)))}",
        )
        for n in range(300)
    ]
    docs_df = documents(spark, rows + edge_case_rows())
    scored = collect_tuples(
        docs_df.select("doc_id", score_toxicity(fit_toxicity(docs_df)))
    )
    assert {doc_id for doc_id, score in scored if score >= 0.7} == set(
        range(100, 400, 5)
    )
    assert dict(scored)[1] == dict(scored)[2]


def test_duplicate_ids_do_not_exhaust_sample_budget(spark):
    rows = [(n, 0) for n in range(20)] * 30 + [(None, 0)] * 30 + [(20, 0), (20, 1)]
    eligible_df = make_df(spark, rows, "id bigint, label int")
    sample_df = draw_sample(
        eligible_df.selectExpr("id", "'text' AS text"),
        eligible_df,
        SampleSize(documents=300),
    )
    assert sorted(row.id for row in sample_df.collect()) == list(range(20))


def test_handles_skewed_doc_ids_and_narrower_label_id_type(spark, as_if_huge):
    rng = Random(1)
    rows = [
        (n, random_text(rng, 30) + " snarfle" * 3 * (n % 5 == 0)) for n in range(200)
    ] + [(1, "hello")] * 200
    docs_df = documents(spark, rows)
    labels_df = make_df(
        spark, [(n, int(n % 5 == 0)) for n in range(150)], "doc_id int, toxic int"
    )
    scored = collect_tuples(
        docs_df.select("doc_id", score_toxicity(fit_toxicity(docs_df, labels_df)))
    )
    assert {doc_id for doc_id, score in scored if score >= 0.7} == set(range(0, 200, 5))


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
def test_handles_null_duplicate_and_conflicting_labels(spark, rows):
    docs_df = documents(spark, rows)
    label_rows = [(1, 1), (2, 0), (3, None), (4, 0), (4, 0), (5, 0), (5, 1), (None, 1)]
    labels_df = make_df(spark, label_rows, "doc_id bigint, toxic int")
    scores = collect_tuples(
        docs_df.select(score_toxicity(fit_toxicity(docs_df, labels_df)))
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score, in scores)
