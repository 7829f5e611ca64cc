"""Text quality by a generalised additive model with pairwise interactions.

Each feature has a lookup table over its bins, and so has each chosen pair of
features. Shallow trees, boosted in turn over one table after the other, learn
the entries; a score is the sum of one entry from every table.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

FEATURES = [
    "log words", "mean word length", "symbols", "capitals", "digits", "beyond ASCII", "full stops",
    "distinct words", "commonest word", "words repeated at once", "words without letters", "short words",
    "distinct lines", "log words a line",
]
_BYTE = np.arange(256)
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_LOWER = (_BYTE >= 97) & (_BYTE <= 122)
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
_SPACE = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))
_BEYOND = _BYTE >= 128


def text_features(text: str | None) -> list[float]:
    """The features of one whole text, in the order of ``FEATURES``."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    words = data.split()
    n, marks = max(1, len(words)), max(1, int(counts[~_SPACE].sum()))
    upper, lower, digits, beyond = (int(counts[k].sum()) for k in (_UPPER, _LOWER, _DIGIT, _BEYOND))
    seen = Counter(words)
    lines = data.splitlines() or [b""]
    return [
        np.log1p(len(words)),
        marks / n,
        (marks - upper - lower - digits - beyond) / marks,
        upper / max(1, upper + lower),
        digits / marks,
        beyond / marks,
        int(counts[46]) / n,
        len(seen) / n,
        max(seen.values(), default=0) / n,
        sum(map(eq, words, words[1:])) / n,
        sum(c for w, c in seen.items() if len(w) < 4 and not w.isalnum() and w[0] < 128) / n,
        sum(c for w, c in seen.items() if len(w) < 4) / n,
        len(set(lines)) / len(lines),
        np.log1p(len(words) / len(lines)),
    ]


def _fit(g: np.ndarray, w: np.ndarray, ridge: float) -> np.ndarray:
    return g**2 / (w + ridge)


def _cut_fits(g: np.ndarray, w: np.ndarray, deeper: bool, ridge: float) -> np.ndarray:
    """How well each cut across the first axis fits; ``deeper``, with the best cut
    of either side across the second axis, which finds pure interactions."""
    low = [np.cumsum(x, axis=0)[:-1] for x in (g, w)]
    high = [x.sum(axis=0) - y for x, y in zip((g, w), low)]
    if not deeper:
        return sum(_fit(*(x.sum(axis=tuple(range(1, x.ndim))) for x in side), ridge) for side in (low, high))
    first = [[np.cumsum(x, axis=1) for x in side] for side in (low, high)]
    return sum((_fit(a, b, ridge) + _fit(a[:, -1:] - a, b[:, -1:] - b, ridge)).max(axis=1) for a, b in first)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int, ridge: float) -> tuple[np.ndarray, float]:
    """Leaf value of every cell, and the gain, of a small tree over a table.

    The table has one axis for each feature; each cut runs across one axis.
    """
    g, w = gradient.sum(), weight.sum()
    flat, best = np.full(gradient.shape, g / (w + ridge)), (_fit(g, w, ridge) + 1e-9, 0, 0)
    for axis in range(gradient.ndim) if depth else ():
        turned = (np.moveaxis(x, axis, 0) for x in (gradient, weight))
        fits = _cut_fits(*turned, deeper=depth > 1 and gradient.ndim == 2, ridge=ridge)
        if len(fits) and fits.max() > best[0]:
            best = (float(fits.max()), axis, int(fits.argmax()) + 1)
    _, axis, cut = best
    if not cut:
        return flat, 0.0
    gain = -_fit(g, w, ridge)
    for part in (slice(None, cut), slice(cut, None)):
        side = tuple(part if i == axis else slice(None) for i in range(gradient.ndim))
        flat[side], more = _tree(gradient[side], weight[side], depth - 1, ridge)
        gain += more + _fit(gradient[side].sum(), weight[side].sum(), ridge)
    return flat, float(gain)


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges of each feature, and a table for each tuple of features."""

    edges: list[np.ndarray]
    base: float
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, f, side="right") for e, f in zip(self.edges, features.T)], axis=1)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins = self.bins(features)
        total = np.full(len(bins), self.base)
        for of, table in self.tables.items():
            total += table[tuple(bins[:, i] for i in of)]
        return 1 / (1 + np.exp(-total))


def fit_additive(
    features: np.ndarray,
    labels: np.ndarray,
    bins: int = 32,
    rounds: int = 150,
    pairs: int = 6,
    rate: float = 0.1,
    depth: int = 2,
    ridge: float = 5.0,
) -> AdditiveModel:
    """Boosts single features in turn, then the ``pairs`` that gain most beside them."""
    if len(set(labels.tolist())) < 2:
        base = 0.0 if not len(labels) else 10.0 if labels[0] else -10.0
        return AdditiveModel([np.zeros(0)] * len(FEATURES), base, {})
    inner = np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(f, inner)) for f in features.T]
    share = labels.mean()
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), {})
    binned = model.bins(features)
    total = np.full(len(labels), model.base)

    def sums(of: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        shape = tuple(len(edges[i]) + 1 for i in of)
        cell = np.ravel_multi_index(tuple(binned[:, i] for i in of), shape)
        size = int(np.prod(shape))
        return (
            np.bincount(cell, labels - p, size).reshape(shape),
            np.bincount(cell, p * (1 - p), size).reshape(shape),
        )

    def boost(group: list[tuple[int, ...]]) -> None:
        nonlocal total
        for of in group:
            model.tables[of] = np.zeros(tuple(len(edges[i]) + 1 for i in of))
        for _ in range(rounds):
            for of in group:
                step = rate * _tree(*sums(of), depth, ridge)[0]
                model.tables[of] += step
                total = total + step[tuple(binned[:, i] for i in of)]

    boost([(i,) for i in range(features.shape[1])])
    gains = {of: _tree(*sums(of), depth, ridge)[1] for of in combinations(range(features.shape[1]), 2)}
    boost(sorted(gains, key=lambda of: -gains[of])[:pairs])
    return model


def fit_quality(texts: list[tuple[str, int]]) -> AdditiveModel:
    """Fits the model to (text, label) pairs, where label 1 means good quality."""
    features = np.array([text_features(t) for t, _ in texts]).reshape(-1, len(FEATURES))
    return fit_additive(features, np.array([y for _, y in texts], dtype=np.float64))


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """Probability that a text has good quality; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features = np.array([text_features(t.as_py()) for t in texts]).reshape(-1, len(FEATURES))
        return pa.array(model.probability(features))

    return score.asNondeterministic()(text)
