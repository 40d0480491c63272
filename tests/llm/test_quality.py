import tracemalloc
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import documents, edge_case_rows, read_documents
from tests.support import make_df, stored
from tillstream.llm import queries
from tillstream.llm.crf import LinearChainCRF
from tillstream.llm.quality import (
    QualityModel,
    _line_features,
    _add_context_features,
    fit_quality,
    score_quality,
)
from tillstream.llm.training import SampleSize, draw_sample

LABEL_SCHEMA = "doc_id bigint, quality int"


def enumerate_marginals(unary_scores, transition_weight):
    paths = np.array(list(product([0, 1], repeat=len(unary_scores))))
    weights = np.exp(
        paths @ unary_scores
        + transition_weight * (paths[:, 1:] == paths[:, :-1]).sum(axis=1)
    )
    return weights @ paths / weights.sum()


def test_marginals_and_gradient_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 1, 6, 2])
    features = rng.normal(size=(12, 3))
    labels = rng.integers(0, 2, 12)
    params = rng.normal(size=4)
    unary_scores = features @ params[:-1]
    expected = [
        enumerate_marginals(unary_scores[start:stop], params[-1])
        for start, stop in pairwise([0, 3, 4, 10, 12])
    ]
    assert LinearChainCRF(params[:-1], params[-1]).marginals(
        features, lengths
    ) == pytest.approx(np.concatenate(expected))

    def loss_and_grad(weights):
        return LinearChainCRF(weights[:-1], weights[-1]).surprise(
            features, labels, lengths
        )

    numerical_grad = [
        (loss_and_grad(params + step)[0] - loss_and_grad(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(4)
    ]
    assert loss_and_grad(params)[1] == pytest.approx(numerical_grad, abs=1e-5)


def test_marginals_are_numerically_stable_on_million_line_chain():
    unary_scores = np.random.default_rng(1).normal(size=1_000_000)
    # Fixing one line's label makes the later marginals independent of all earlier lines.
    unary_scores[-9] = 300
    marginals = LinearChainCRF(np.ones(1), 3.0).marginals(
        unary_scores[:, None], np.array([len(unary_scores)])
    )
    assert marginals[-9:] == pytest.approx(
        enumerate_marginals(unary_scores[-9:], 3.0), abs=1e-12
    )


def test_long_uniform_chain_has_constant_interior_marginals():
    marginals = LinearChainCRF(np.ones(1), 1.0).smooth(
        np.full(100_000, 0.2), np.array([100_000])
    )
    assert np.ptp(marginals[100:-100]) < 1e-12 < marginals[100] - marginals[0]


def test_blockwise_scoring_uses_training_features_and_bounded_memory():
    rng = Random(1)
    line_counts = np.array([1, 300_000, 2, 40])
    doc_lines = [
        rng.choices(["", "A line.", "$$ 1", "so so"], k=count) for count in line_counts
    ]
    features = _add_context_features(
        _line_features(pa.array(doc_lines).flatten()), line_counts
    )
    crf = LinearChainCRF(np.random.default_rng(1).normal(size=features.shape[1]), 0.7)
    tracemalloc.start()
    scores = QualityModel(crf).assess(pa.array(map("\n".join, doc_lines)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.allclose(
        scores.field("line_scores").flatten(),
        crf.marginals(features, line_counts),
        rtol=0,
        atol=1e-12,
    )
    assert peak_bytes < 100 * line_counts.sum()


def test_held_out_accuracy(spark, shop_dir):
    labels = {row[0]: row[1] for row in stored(shop_dir, "labels")}
    rows = queries.quality_scores(spark, shop_dir).collect()
    assert len(rows) == len(read_documents(shop_dir))
    for label in (0, 1):
        held_out = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) > 0.9


def test_classifies_mixed_quality_lines_and_scores_edge_case_rows(spark, shop_dir):
    model = fit_quality(
        *(
            queries.read_corpus_table(spark, shop_dir, table)
            for table in ("documents", "labels")
        )
    )
    high_quality_ids = {row[0] for row in stored(shop_dir, "labels") if row[1] == 1}
    lines = (
        line
        for doc_id, text in read_documents(shop_dir)
        if doc_id in high_quality_ids
        for line in text.split("\n")
    )
    # The spam lines are synthetic test data.
    mixed_lines = [line for line in lines if len(line) > 200][:5] + [
        "BUY$$$ NOW### " * 20
    ] * 5
    rows = [(99, "\n".join(mixed_lines)), *edge_case_rows()]
    mixed_result, *edge_results = (
        row[0] for row in documents(spark, rows).select(score_quality(model)).collect()
    )
    assert min(mixed_result.line_scores[:4]) > 0.5 > max(mixed_result.line_scores[6:])
    assert mixed_result.score == pytest.approx(
        np.average(
            mixed_result.line_scores, weights=[len(line) + 1 for line in mixed_lines]
        )
    )
    assert edge_results[0] == edge_results[1] and all(
        0 <= row.score <= 1 for row in edge_results
    )


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
def test_scores_default_to_one_half_without_usable_labels(spark, rows):
    docs = documents(spark, rows)
    model = fit_quality(
        docs, make_df(spark, [(4, 0), (4, 1), (5, None), (None, 1)], LABEL_SCHEMA)
    )
    assert [
        row[0] for row in docs.select(score_quality(model)["score"]).collect()
    ] == pytest.approx([0.5] * len(rows))


def test_sample_respects_document_and_byte_limits(spark):
    docs = spark.range(500).withColumn("text", lit("x" * 36))
    assert draw_sample(docs, docs.select("id"), SampleSize(documents=70)).count() == 70
    assert (
        draw_sample(docs, docs.select("id"), SampleSize(text_bytes=3000)).count() == 30
    )
