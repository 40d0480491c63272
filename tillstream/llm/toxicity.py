"""A toxicity classifier trained with weak supervision.

Labelling functions (lexicons and patterns) vote on every document. A generative label model turns the votes into
posterior labels, which train a linear classifier over hashed word features. Ground-truth labels are optional: they
are used to mine additional lexicons and anchor the label model.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from xxhash import xxh32_intdigest

from tillstream.frames import materialize
from tillstream.llm.batches import map_texts, limit_arrow_batch_size
from tillstream.llm.documents import sanitize_text
from tillstream.llm.label_model import UNLABELLED, LabelModel
from tillstream.llm.lexicon_mining import mine_lexicon
from tillstream.llm.training import (
    SampleSize,
    SparseMatrix,
    draw_sample,
    resolve_labels,
    minimise,
    sigmoid,
)
from tillstream.llm.voters import (
    LabellingFunctionSet,
    compute_hit_weight,
    extract_lowercase_words,
)
from tillstream.operators.skew import join_lookup

_NUM_MINED_LEXICONS = 4
_NUM_WORD_FEATURES = 1 << 18
_WORD_SCALE = 0.1
_REG_PARAM = 0.05
_FEATURE_LIST_TYPE = "array<struct<column: int, value: float>>"


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """The labelling functions, fitted label model and classifier weights."""

    panel: LabellingFunctionSet
    label_model: LabelModel
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            sigmoid(_extract_features(texts, self.panel).times(self.weights))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    *,
    panel: LabellingFunctionSet = LabellingFunctionSet(),
    sample: SampleSize = SampleSize(),
) -> ToxicityModel:
    """Fit the label model on the votes for all ``docs``; mine lexicons and fit the classifier on one ``sample`` each.

    Documents are deduplicated by text and label before sampling, so duplicates cannot dominate a sample.
    Null or conflicting labels are treated as unlabelled. Empty input produces a model that scores everything 0.5.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
    digest = xxhash64("text")
    if labels is None:
        known_labels = texts.select("id", lit(0).alias("label")).limit(0)
    else:
        known_labels = resolve_labels(texts, labels, id_col, label_col)
        labelled = (
            texts.groupBy("id")
            .agg(F.min(digest).alias("digest"))
            .join(known_labels, "id")
        )
        panel = _with_mined_lexicons(
            panel,
            mine_lexicon(draw_sample(texts, _deduplicate_texts(labelled), sample)),
        )
    vote_mask = map_texts(panel.ballots, col("text"), "long")
    votes = materialize(
        texts.select("id", digest.alias("digest"), vote_mask.alias("ballot"))
    )
    votes = materialize(
        join_lookup(votes, known_labels, ["id"]).fillna({"label": UNLABELLED})
    )

    counts = votes.groupBy("ballot", "label").count().toArrow()
    counts = counts.sort_by([("ballot", "ascending"), ("label", "ascending")])
    label_model = LabelModel.fit(
        _unpack_votes(counts, panel),
        counts["count"].to_numpy(),
        counts["label"].to_numpy(),
    )

    features_col = map_texts(
        partial(_extract_feature_lists, panel=panel), col("text"), _FEATURE_LIST_TYPE
    ).alias("features")
    sampled = draw_sample(texts, _deduplicate_texts(votes), sample)
    rows = (
        sampled.select("draw", "ballot", "label", features_col)
        .toArrow()
        .sort_by("draw")
    )
    targets = label_model.posterior(
        _unpack_votes(rows, panel), rows["label"].to_numpy()
    )
    return ToxicityModel(
        panel,
        label_model,
        _fit_classifier(rows["features"].combine_chunks(), targets, panel),
    )


def score_toxicity(model: ToxicityModel, text_col: str = "text") -> Column:
    """Return the probability that the whole text is toxic. It depends only on the text; null is treated as empty."""
    return map_texts(model.scores, sanitize_text(text_col), "double")


def _deduplicate_texts(df: DataFrame) -> DataFrame:
    """Deduplicate rows that share a text ``digest`` and differ only in ``id``, keeping the smallest id."""
    return materialize(
        df.groupBy(*df.drop("id").columns).agg(F.min("id").alias("id")).drop("digest")
    )


def _with_mined_lexicons(
    panel: LabellingFunctionSet, terms: list[str]
) -> LabellingFunctionSet:
    terms = panel.unlisted(terms)
    mined = {
        f"mined_{i}": terms[i::_NUM_MINED_LEXICONS]
        for i in range(min(_NUM_MINED_LEXICONS, len(terms)))
    }
    return replace(panel, lexicons={**panel.lexicons, **mined})


def _unpack_votes(rows: pa.Table, panel: LabellingFunctionSet) -> np.ndarray:
    return rows["ballot"].to_numpy()[:, None] >> np.arange(len(panel.names)) & 1


def _extract_features(texts: pa.Array, panel: LabellingFunctionSet) -> SparseMatrix:
    """Build a sparse matrix of log-scaled hashed word counts, followed by weighted labelling function hits."""
    words = extract_lowercase_words(texts)
    weight = compute_hit_weight(np.bincount(words.rows, minlength=len(texts)))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    buckets = (
        np.fromiter(map(xxh32_intdigest, vocab_bytes), np.int64, len(vocab_bytes))
        % _NUM_WORD_FEATURES
    )
    pairs, counts = np.unique(
        words.rows * _NUM_WORD_FEATURES + buckets[words.codes], return_counts=True
    )
    rows, columns = np.divmod(pairs, _NUM_WORD_FEATURES)
    hits = np.log1p(panel.hits(texts, words) * weight[:, None])
    hit_rows, hit_columns = hits.nonzero()
    return SparseMatrix(
        len(texts),
        np.concatenate([rows, hit_rows]),
        np.concatenate([columns, _NUM_WORD_FEATURES + hit_columns]),
        np.concatenate(
            [np.log1p(counts) * weight[rows] * _WORD_SCALE, hits[hit_rows, hit_columns]]
        ),
    )


def _extract_feature_lists(texts: pa.Array, panel: LabellingFunctionSet) -> pa.Array:
    _, rows, columns, values = _extract_features(texts, panel)
    order = rows.argsort(kind="stable")
    fields = {
        "column": columns[order].astype(np.int32),
        "value": values[order].astype(np.float32),
    }
    offsets = pa.array(
        np.searchsorted(rows[order], np.arange(len(texts) + 1)), pa.int32()
    )
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def _fit_classifier(
    features: pa.Array, targets: np.ndarray, panel: LabellingFunctionSet
) -> np.ndarray:
    columns, values = (field.to_numpy() for field in features.flatten().flatten())
    matrix = SparseMatrix(
        len(features),
        pc.list_parent_indices(features).to_numpy(),
        columns.astype(np.int64),
        values,
    )

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = matrix.logistic_loss(weights, targets)
        return (
            value + _REG_PARAM * weights @ weights,
            gradient + 2 * _REG_PARAM * weights,
        )

    return minimise(loss, np.zeros(_NUM_WORD_FEATURES + len(panel.names) + 1), steps=40)
