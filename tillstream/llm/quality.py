"""Document quality scoring based on line-level labels.

A conditional random field (CRF) labels each line good or bad using its own features and those of its two neighbours.
A document's quality score is the length-weighted mean of its lines' probabilities of being good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillstream.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    map_texts,
    limit_arrow_batch_size,
)
from tillstream.llm.crf import LinearChainCRF
from tillstream.llm.documents import sanitize_text
from tillstream.llm.training import SampleSize, draw_sample, resolve_labels

# Each pattern yields one feature: the fraction of a line's words that match it.
_WORD_SHAPE_PATTERNS = {
    "upper case": r"^[^\p{Ll}]*\p{Lu}[^\p{Ll}]*$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "no letter or digit": r"^[^\pL\pN]+$",
    "has a symbol": r"[\pS#%&*@_\\{}]",
    "has a digit": r"\pN",
    "short": r"^\pL{1,3}\pP?$",
    "ends a clause": r"[.,;:!?]$",
}
_SENTENCE_END = r"[.!?。！？][\"'»”)]*\s*$"
_NUM_LINE_FEATURES = len(_WORD_SHAPE_PATTERNS) + 8
_LINES_PER_BATCH = 1 << 15


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A fitted CRF model that scores lines and documents for quality."""

    field: LinearChainCRF

    def assess(self, texts: pa.Array) -> pa.Array:
        """Return each text's overall ``score`` and its individual ``line_scores``."""
        lines = pc.split_pattern(texts, "\n")
        line_counts = pc.list_value_length(lines).to_numpy()
        flat_lines = lines.flatten()
        good_probs = self.field.smooth(
            self._evidence(flat_lines, line_counts), line_counts
        )
        weights = pc.utf8_length(flat_lines).to_numpy() + 1.0
        offsets = lengths_to_offsets(line_counts)
        scores = np.add.reduceat(good_probs * weights, offsets[:-1]) / np.add.reduceat(
            weights, offsets[:-1]
        )
        line_scores = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), good_probs
        )
        return pa.StructArray.from_arrays(
            [scores.clip(0, 1), line_scores], ["score", "line_scores"]
        )

    def _evidence(self, lines: pa.Array, line_counts: np.ndarray) -> np.ndarray:
        """Compute emission scores from each line and its neighbours, batching feature extraction to limit memory."""
        weights = self.field.weights.reshape(3, _NUM_LINE_FEATURES)
        batches = (
            lines[start : start + _LINES_PER_BATCH]
            for start in range(0, len(lines), _LINES_PER_BATCH)
        )
        for_current, for_next, for_previous = np.hstack(
            [weights @ _line_features(batch).T for batch in batches]
        )
        return (
            for_current
            + _lag_values(for_next, line_counts)
            + _lead_values(for_previous, line_counts)
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    *,
    sample: SampleSize = SampleSize(),
) -> QualityModel:
    """Fit a model on at most ``sample`` labelled documents. Lines inherit their document's label (1 good, 0 bad).

    Every third document is appended to the previous one's sequence, so the CRF also sees label transitions.
    Null or conflicting labels are ignored. With no labels, the model scores every text 0.5.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
    labelled = resolve_labels(texts, labels, id_col, label_col)
    features_col = map_texts(_features_by_document, col("text"), "array<float>").alias(
        "lines"
    )
    rows = (
        draw_sample(texts, labelled, sample)
        .select("draw", "label", features_col)
        .toArrow()
        .sort_by("draw")
    )
    line_counts = pc.list_value_length(rows["lines"]).to_numpy() // _NUM_LINE_FEATURES
    features = pc.list_flatten(rows["lines"]).to_numpy().reshape(-1, _NUM_LINE_FEATURES)
    seq_lengths = np.add.reduceat(
        line_counts, np.flatnonzero(np.arange(len(line_counts)) % 3 != 2)
    )
    line_labels = rows["label"].to_numpy().repeat(line_counts)
    return QualityModel(
        LinearChainCRF.fit(
            _add_context_features(features, seq_lengths), line_labels, seq_lengths
        )
    )


def score_quality(model: QualityModel, text_col: str = "text") -> Column:
    """Return a struct column with the ``score`` (0 to 1) and ``line_scores``. Scores depend only on the text.

    Each line is weighted by its character count plus one, so a null or empty text scores as a single blank line.
    """
    return_type = "struct<score: double, line_scores: array<double>>"
    return map_texts(model.assess, sanitize_text(text_col), return_type)


def _features_by_document(texts: pa.Array) -> pa.Array:
    lines = pc.split_pattern(texts, "\n")
    offsets = (
        lengths_to_offsets(pc.list_value_length(lines).to_numpy()) * _NUM_LINE_FEATURES
    )
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), _line_features(lines.flatten()).ravel()
    )


def _line_features(lines: pa.Array) -> np.ndarray:
    """Return one feature vector per line. Features are structural rather than lexical, so they suit any language."""
    vocabulary, word_ids, line_ids = TokenizedTexts.of_lists(
        pc.utf8_split_whitespace(lines)
    )
    n_words = np.bincount(line_ids, minlength=len(lines))

    def mean_per_word(
        line_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(line_indices, weights, len(lines)) / (n_words + 1)

    shapes = [
        mean_per_word(line_ids[_matches(vocabulary, pattern)[word_ids]])
        for pattern in _WORD_SHAPE_PATTERNS.values()
    ]
    pairs = line_ids * len(vocabulary) + word_ids
    adjacent_repeats, repeats = (
        mean_per_word(line_ids[1:][np.diff(keys) == 0])
        for keys in (pairs, np.sort(pairs))
    )
    word_length = (
        np.log1p(
            mean_per_word(line_ids, pc.utf8_length(vocabulary).to_numpy()[word_ids])
        )
        / 2
    )
    line_length = np.log1p(pc.utf8_length(lines).to_numpy()) / 6
    stats = [
        adjacent_repeats,
        repeats,
        word_length,
        line_length,
        np.log1p(n_words) / 4,
        n_words == 0,
        _matches(lines, _SENTENCE_END),
    ]
    return np.column_stack([*shapes, *stats, np.ones(len(lines))]).astype(np.float32)


def _matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


def _add_context_features(features: np.ndarray, seq_lengths: np.ndarray) -> np.ndarray:
    """Append the previous and next line's features to each line, zero-padded at sequence boundaries."""
    return np.hstack(
        [
            features,
            _lag_values(features, seq_lengths),
            _lead_values(features, seq_lengths),
        ],
        dtype=float,
    )


def _lag_values(values: np.ndarray, seq_lengths: np.ndarray) -> np.ndarray:
    shifted = np.roll(values, 1, axis=0)
    shifted[lengths_to_offsets(seq_lengths)[:-1]] = 0
    return shifted


def _lead_values(values: np.ndarray, seq_lengths: np.ndarray) -> np.ndarray:
    return _lag_values(values[::-1], seq_lengths[::-1])[::-1]
