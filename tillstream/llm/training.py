"""Utilities for training small models on a size-bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    regexp_count,
    struct,
    xxhash64,
)

from tillstream.frames import materialize

_LINE_OVERHEAD_BYTES = 64
_MIN_DOCUMENTS = 16


@dataclass(frozen=True)
class SampleSize:
    """Size limits for a training sample. Each line counts as 64 extra bytes to account for per-line features."""

    documents: int = 10_000
    text_bytes: int = 40 << 20


def draw_sample(texts: DataFrame, eligible: DataFrame, limits: SampleSize) -> DataFrame:
    """Sample rows of ``eligible`` by a hash of ``id`` and join each to its full ``text`` from ``texts``.

    The sample is deduplicated by id. Null ids, ids with conflicting ``eligible`` rows and texts larger than
    1/16 of the byte limit are excluded. The ``draw`` column provides a deterministic sort order.
    """
    # Pre-filter to the lowest hashes so that no single task has to merge the top rows of every partition.
    fraction = (2 * limits.documents + 100) / max(eligible.count(), 1)
    candidates = eligible.withColumn("draw", xxhash64("id")).filter(
        col("draw") / 2.0**64 + 0.5 <= fraction
    )
    row = struct(*candidates.columns)
    per_id = (
        candidates.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.min(row).alias("least"), F.max(row).alias("most"))
    )
    selected = (
        per_id.filter("least = most")
        .select("least.*")
        .orderBy("draw")
        .limit(limits.documents)
    )
    sample = (
        texts.join(broadcast(selected), "id")
        .groupBy(*selected.columns)
        .agg(F.min("text").alias("text"))
    )
    cost = octet_length("text") + _LINE_OVERHEAD_BYTES * (
        regexp_count("text", lit("\n")).cast("long") + 1
    )
    sample = materialize(
        sample.withColumn("cost", cost).filter(
            col("cost") <= limits.text_bytes // _MIN_DOCUMENTS
        )
    )
    costs = sorted(sample.select("draw", "cost").collect())
    running_totals = accumulate(row.cost for row in costs)
    over_limit = [
        row.draw
        for row, total in zip(costs, running_totals)
        if total > limits.text_bytes
    ]
    return (sample.filter(col("draw") < over_limit[0]) if over_limit else sample).drop(
        "cost"
    )


def resolve_labels(
    texts: DataFrame, labels: DataFrame, id_col: str, label_col: str
) -> DataFrame:
    """Return one 0/1 ``label`` per labelled ``id`` in ``texts``, dropping nulls and ids with conflicting labels."""
    label = col(label_col).cast("int") > 0
    per_id = labels.groupBy(col(id_col).alias("id")).agg(
        F.min(label).alias("least"), F.max(label).alias("most")
    )
    consistent_labels = per_id.filter("least = most").select(
        "id", col("most").cast("int").alias("label")
    )
    return materialize(texts.select("id").distinct().join(consistent_labels, "id"))


class SparseMatrix(NamedTuple):
    """A sparse matrix with ``count`` rows, in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each row. The last weight is the intercept."""
        return (
            np.bincount(self.rows, self.values * weights[self.columns], self.count)
            + weights[-1]
        )

    def logistic_loss(
        self, weights: np.ndarray, targets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the cross-entropy loss and its gradient for ``targets`` between 0 and 1."""
        logits = self.times(weights)
        errors = sigmoid(logits) - targets
        gradient = np.bincount(
            self.columns, self.values * errors[self.rows], len(weights)
        ).astype(float)
        gradient[-1] = errors.sum()
        return np.sum(np.logaddexp(0, logits) - targets * logits), gradient


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    steps: int = 100,
    history_size: int = 8,
) -> np.ndarray:
    """Minimise ``loss_fn`` using L-BFGS with backtracking line search. ``loss_fn`` returns ``(loss, gradient)``."""
    x, (loss, gradient) = x0, loss_fn(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=history_size)
    for _ in range(steps):
        direction = -_compute_lbfgs_step(gradient, history)
        step_size = 1.0
        slope = gradient @ direction
        if -slope < 1e-6 * max(1.0, abs(loss)):
            break
        while (trial := loss_fn(x + step_size * direction))[
            0
        ] > loss + 1e-4 * step_size * slope and step_size > 1e-9:
            step_size /= 2
        delta_x = step_size * direction
        delta_grad = trial[1] - gradient
        if delta_x @ delta_grad > 1e-12:
            history.append((delta_x, delta_grad))
        x, (loss, gradient) = x + delta_x, trial
    return x


def _compute_lbfgs_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    step, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ step / (delta_x @ delta_grad))
        step -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    step *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for delta_x, delta_grad in history:
        step += delta_x * (alphas.pop() - delta_grad @ step / (delta_x @ delta_grad))
    return step
