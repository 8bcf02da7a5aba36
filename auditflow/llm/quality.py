"""Quality scores learned from preference pairs (Bradley-Terry ranking).

A text's strength is a linear function of features of its characters, words
and lines.  The weights maximise the likelihood that, of a good and a poor
document, the good one is stronger: logistic loss on the difference of their
features.  The cut between good and poor is a quantile of the strengths.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.llm.shared import saved, whole_texts

ACCEPT = 0.7

# Classes of UTF-8 bytes whose shares are features.
BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" ",
    b"\n",
    b".,",
    b"!?;:'\"()-",
    b"#$%&*@^~_=+<>|\\/{}[]`",
    bytes(range(128, 256)),
)
_CLASS_OF = np.full(256, len(BYTE_CLASSES))
for _i, _members in enumerate(BYTE_CLASSES):
    _CLASS_OF[list(_members)] = _i


def text_features(text: str | None) -> list[float]:
    """Features of a whole text; a null text counts as empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(_CLASS_OF, np.bincount(np.frombuffer(raw, np.uint8), minlength=256), len(BYTE_CLASSES) + 1)
    words, lines = raw.split(), raw.split(b"\n")
    kinds = Counter(words)
    n = max(1, len(words))
    return [
        *np.sqrt(counts / max(1, len(raw))).tolist(),
        np.log1p(len(words)),
        np.log1p(len(kinds)),
        len(kinds) / n,
        max(kinds.values(), default=0) / n,
        len(raw) / n if len(raw) < 40 * n else 40.0,
        len(set(lines)) / len(lines),
    ]


class QualityModel:
    """Standardised features, their squares and the learned weights."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, weights: np.ndarray, cut: float):
        self.mean, self.spread, self.weights, self.cut = mean, spread, weights, cut

    def expand(self, features: np.ndarray) -> np.ndarray:
        z = np.clip((features - self.mean) / self.spread, -8, 8)
        return np.hstack([z, z * z])

    def strength(self, features: np.ndarray) -> np.ndarray:
        return self.expand(features) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Strength on a scale from 0 to 1 on which the cut lies at ``ACCEPT``."""
        margin = np.clip(self.strength(features) - self.cut, -500, 500)
        return 1 / (1 + np.exp(-margin) * (1 - ACCEPT) / ACCEPT)


class Comparisons:
    """All labelled documents in small groups of good and poor ones, stored as
    one row per group.

    Each group has about ``FEW`` documents of the rarer label and at most about
    ``MANY`` of the other.  Where that takes more groups than the rarer label
    can fill, its documents stand in ``times`` groups each.
    """

    FEW, MANY = 512, 4096

    def __init__(self, labelled: DataFrame, counts: dict[int, int]):
        self.counts = counts
        rare = min(counts, key=lambda x: (counts[x], x))
        cells = -(-counts[rare] // self.FEW)
        copies = -(-counts[1 - rare] // (cells * self.MANY))
        self.times = {rare: copies, 1 - rare: 1}
        mix = F.xxhash64("id", "f")
        every = F.sequence(F.lit(0), F.lit(copies - 1))
        parts = F.when(F.col("label") == rare, every).otherwise(F.array(F.pmod(F.shiftright(mix, 32), F.lit(copies)).cast("int")))
        dealt = labelled.select("label", "f", F.pmod(mix, F.lit(cells)).alias("cell"), F.explode(parts).alias("part"))
        # Sorted, so that every run adds up the same numbers in the same order.
        sides = [F.sort_array(F.collect_list(F.when(F.col("label") == x, F.col("f")))).alias(name) for x, name in ((1, "good"), (0, "poor"))]
        self.groups = saved(dealt.groupBy("cell", "part").agg(*sides), "comparisons")

    def total(self, figures: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of ``figures(good, poor)`` over all groups, where both are
        matrices with one row of features per document."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = 0
            for batch in batches:
                for i in range(len(batch)):
                    sides = [batch.column(c)[i].values for c in (0, 1)]
                    found = found + figures(*(s.flatten().to_numpy().reshape(len(s), -1) for s in sides))
            if np.ndim(found):
                yield pa.RecordBatch.from_arrays([pa.array([found.tolist()], pa.list_(pa.float64()))], ["found"])

        parts = self.groups.select("good", "poor").mapInArrow(add, "found array<double>")
        return np.sum([r[0] for r in parts.collect()], axis=0)


def preference_weights(compared: Comparisons, model: QualityModel, pairs_per_document: int, seed: int, ridge: float = 1.0,
                       steps: int = 25) -> np.ndarray:
    """Weights under which good documents beat poor ones, by Newton's method.
    Every document meets ``pairs_per_document`` of the other label in its
    group, those of the smaller side as many more as there are."""
    size = 2 * len(model.mean)
    weights = np.zeros(size)

    def slope_and_curve(good: np.ndarray, poor: np.ndarray) -> np.ndarray:
        found = np.zeros((size + 1, size))
        if len(good) and len(poor):
            good, poor, rng = model.expand(good), model.expand(poor), np.random.default_rng(seed)
            for _ in range(pairs_per_document):
                n = max(len(good), len(poor))
                gap = good[np.resize(rng.permutation(len(good)), n)] - poor[np.resize(rng.permutation(len(poor)), n)]
                win = 1 / (1 + np.exp(-np.clip(gap @ weights, -30, 30)))
                found[0] += gap.T @ (1 - win)
                found[1:] += (gap * (win * (1 - win))[:, None]).T @ gap
        return found.ravel()

    for _ in range(steps):
        found = compared.total(slope_and_curve).reshape(size + 1, size)
        step = np.linalg.solve(found[1:] + ridge * np.eye(size), found[0] - ridge * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def strength_cut(compared: Comparisons, model: QualityModel, bins: int = 4096) -> float:
    """The middle between two neighbours in the order of all strengths, below
    which lie as many documents as are poor.  Both are found by counting the
    documents in ever narrower bins."""
    ranks, times = (compared.counts[0], compared.counts[0] + 1), compared.times
    reach = 64 * np.abs(model.weights).sum() + 1  # expanded features are at most 64
    low, width = np.array([-reach, -reach]), 2 * reach

    def binned(good: np.ndarray, poor: np.ndarray) -> np.ndarray:
        found = np.zeros((2, bins + 2))
        for label, side in ((1, good), (0, poor)):
            if len(side):
                strength = model.strength(side)
                for k in (0, 1):
                    at = np.clip(np.floor((strength - low[k]) / width), -1, bins).astype(int) + 1
                    found[k] += np.bincount(at, minlength=bins + 2) / times[label]
        return found.ravel()

    for _ in range(4):
        width = width / bins
        upto = np.cumsum(compared.total(binned).reshape(2, -1), axis=1)
        low = low + width * np.array([np.searchsorted(upto[k], ranks[k] - 0.5) - 1 for k in (0, 1)])
    return float(low.mean())


def fit_quality_model(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id",
                      pairs_per_document: int = 8, seed: int = 7) -> QualityModel | None:
    """Learn from every document that ``labels`` marks (1 good, 0 poor).  None
    unless both labels occur."""
    marks = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("marked"), F.col(label).cast("int").alias("label"))
    # Features first: the texts stay in place, however many labels there are.
    features = docs.select(F.col(key).alias("id"), features_of(F.col(text)).alias("f"))
    labelled = saved(features.join(marks, F.col("id") == F.col("marked")).select("id", "label", "f"), "labelled-features")
    counts = {r[0]: r[1] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    compared = Comparisons(labelled, counts)
    times = compared.times

    def moments(good: np.ndarray, poor: np.ndarray) -> np.ndarray:
        return sum(np.append(x.sum(axis=0), (x * x).sum(axis=0)) / times[k] for k, x in ((1, good), (0, poor)) if len(x))

    mean, square = np.split(compared.total(moments) / sum(counts.values()), 2)
    model = QualityModel(mean, np.sqrt(np.maximum(square - mean * mean, 0)) + 1e-6, np.zeros(0), 0.0)
    model.weights = preference_weights(compared, model, pairs_per_document, seed)
    model.cut = strength_cut(compared, model)
    return model


def features_of(text: Column) -> Column:
    """Column with the features of the whole text."""

    @F.arrow_udf("array<double>")
    def features(column: pa.Array) -> pa.Array:
        return pa.array([text_features(t) for t in whole_texts(column)], pa.list_(pa.float64()))

    return features(text)


def quality_score(texts: DataFrame, model: QualityModel | None, text: str = "text") -> Column:
    """Column with the quality of the whole text from 0 to 1; at least
    ``ACCEPT`` for texts above the cut.  Without a model every text has the
    score 1, so nothing is rejected."""
    if model is None:
        return F.lit(1.0)
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        features = np.array([text_features(t) for t in whole_texts(column)], dtype=float)
        return pa.array(shared.value.score(features) if len(features) else [], pa.float64())

    return score(F.col(text))
