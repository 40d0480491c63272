"""Mine lexicons from labelled texts for languages and slang that the built-in lists do not cover."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    broadcast,
    col,
    concat,
    explode,
    explode_outer,
    left,
    lit,
    log,
    lower,
    size,
    split,
    when,
)

from tillstream.frames import materialize
from tillstream.llm.training import SparseMatrix, minimise
from tillstream.llm.voters import WORD_BREAK, compute_hit_weight

_STEM_LENGTHS = range(4, 8)
_MIN_TOXIC_COUNT = 3
_MIN_ODDS_RATIO = 4
_MIN_LLR_SCORE = 9.0
_L1_PENALTY = 0.2
_L2_PENALTY = 0.2
_MIN_WEIGHT = 1.0


def mine_lexicon(sample: DataFrame) -> list[str]:
    """Return the words and stems that predict ``label`` 1 in a bounded ``sample``, by descending weight.

    A likelihood-ratio test selects candidates. A sparse logistic regression over all of them then drops those that
    merely co-occur with stronger predictors, such as the ordinary words of a toxic text with many near-duplicates.
    """
    tokenized = sample.select(
        "draw",
        "label",
        array_remove(split(lower("text"), WORD_BREAK), "").alias("words"),
    )
    words = tokenized.select(
        "draw",
        "label",
        size("words").alias("length"),
        explode_outer("words").alias("word"),
    )
    words = materialize(words.groupBy(*words.columns).count())
    terms = _drop_redundant_stems(_find_candidate_terms(words))
    if not terms:
        return []
    vocabulary = pa.table(
        {"term": terms, "column": np.arange(len(terms), dtype=np.int32)}
    )
    hits = words.select(
        "draw", "length", "count", explode(_word_and_stems()).alias("term")
    )
    hits = hits.join(broadcast(sample.sparkSession.createDataFrame(vocabulary)), "term")
    hits = (
        hits.groupBy("draw", "length", "column")
        .agg(F.sum("count").cast("int").alias("count"))
        .toArrow()
    )
    hits = hits.sort_by([("draw", "ascending"), ("column", "ascending")])
    docs = sample.select("draw", "label").toArrow().sort_by("draw")
    features = SparseMatrix(
        len(docs),
        np.searchsorted(docs["draw"].to_numpy(), hits["draw"].to_numpy()),
        hits["column"].to_numpy().astype(np.int64),
        hits["count"].to_numpy() * compute_hit_weight(hits["length"].to_numpy()),
    )
    weights = _fit_elastic_net(features, docs["label"].to_numpy(), len(terms))
    return [
        terms[index]
        for index in np.argsort(-weights, kind="stable")
        if weights[index] >= _MIN_WEIGHT
    ]


def _word_and_stems() -> Column:
    stems = (
        when(F.length("word") >= n, concat(left("word", lit(n)), lit("*")))
        for n in _STEM_LENGTHS
    )
    return array("word", *stems)


def _find_candidate_terms(words: DataFrame) -> dict[str, int]:
    """Return the terms that are strongly overrepresented in toxic texts, mapped to their toxic counts."""
    prior = words.agg(avg("label")).first()[0]
    if prior in (None, 0, 1):
        return {}
    per_word = words.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
    )
    per_term = (
        per_word.withColumn("term", explode(_word_and_stems()))
        .filter("term IS NOT NULL")
        .groupBy("term")
    )
    per_term = per_term.agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic = col("toxic")
    clean = col("clean") + 1e-9
    llr_score = toxic * log(toxic / (toxic + clean) / prior) + clean * log(
        clean / (toxic + clean) / (1 - prior)
    )
    is_overrepresented = (toxic >= _MIN_TOXIC_COUNT) & (
        toxic * (1 - prior) >= _MIN_ODDS_RATIO * prior * clean
    )
    candidates = (
        per_term.filter(is_overrepresented & (llr_score >= _MIN_LLR_SCORE))
        .select("term", "toxic")
        .toArrow()
    )
    return dict(zip(candidates["term"].to_pylist(), candidates["toxic"].to_pylist()))


def _drop_redundant_stems(term_counts: dict[str, int]) -> list[str]:
    """Return the sorted terms, dropping stems whose matches come almost entirely from one more specific term."""
    redundant = {
        stem
        for term, count in term_counts.items()
        for stem in (f"{term.rstrip('*')[:length]}*" for length in _STEM_LENGTHS)
        if stem != term and count >= 0.95 * term_counts.get(stem, 0)
    }
    return sorted(term_counts.keys() - redundant)


def _fit_elastic_net(
    features: SparseMatrix, labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Fit elastic-net logistic regression weights, parameterised as squares to keep them non-negative."""

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1] ** 2
        loss, gradient = features.logistic_loss(np.append(weights, params[-1]), labels)
        gradient[:-1] = (
            2 * params[:-1] * (gradient[:-1] + _L1_PENALTY + 2 * _L2_PENALTY * weights)
        )
        return (
            loss + _L1_PENALTY * weights.sum() + _L2_PENALTY * weights @ weights,
            gradient,
        )

    return (
        minimise(loss_and_gradient, np.append(np.ones(num_features), -3.0), steps=300)[
            :-1
        ]
        ** 2
    )
