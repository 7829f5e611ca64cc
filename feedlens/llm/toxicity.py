"""Toxic texts by compression: which of two dictionaries shortens their words more.

One zstandard dictionary is trained on words typical of toxic texts, one on
ordinary words. Each window of a text, a word repeated to a few bytes, is
compressed with both. Windows that the toxic dictionary shortens by more than the threshold for
their length are hits, and a calibrated curve turns the hits into a score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

NO_LETTER = re.compile(rb"[^a-z\x80-\xff]+")
LEVEL = 19
LONGEST = 20
#: Least bytes of a window.
FILL = 16
GAINS = range(1, 16)
#: Threshold of lengths at which gains don't tell the texts apart.
NEVER = 99
#: Compared windows that a worker keeps.
KEPT = 300_000


def windows(text: str | None) -> list[bytes]:
    """Words of a text: letters A-Z in lower case and bytes of other scripts."""
    return NO_LETTER.sub(b" ", (text or "").lower().encode("utf-8", "surrogatepass")).split()


def _filled(word: bytes) -> bytes:
    # Very short inputs are stored as they are; further copies cost little and let the first one count.
    return b" " + (word + b" ") * max(2, -(-FILL // (len(word) + 1)))


@lru_cache(maxsize=2)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0
    )
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary), compression_params=parameters
    )


class Gains(dict):
    """Bytes that the toxic dictionary saves on a word beyond the ordinary one."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        super().__init__()
        self._toxic, self._ordinary = _compressor(toxic), _compressor(ordinary)

    def __missing__(self, word: bytes) -> int:
        window = _filled(word)
        gain = len(self._ordinary.compress(window)) - len(self._toxic.compress(window))
        if len(self) < KEPT:
            self[word] = gain
        return gain


@lru_cache(maxsize=1)
def _gains(toxic: bytes, ordinary: bytes) -> Gains:
    """One table for all tasks of a Python worker."""
    return Gains(toxic, ordinary)


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, a threshold for each word length, and the score's curve."""

    toxic: bytes
    ordinary: bytes
    thresholds: list[int]
    curve: tuple[float, float, float] = field(default=(0.0, 0.0, 0.0))

    def hits(self, text: str | None) -> tuple[int, int]:
        """Number of windows over their thresholds, and of all windows."""
        if not self.toxic:
            return 0, 0
        gains, thresholds, words = _gains(self.toxic, self.ordinary), self.thresholds, windows(text)
        usable = ((w, thresholds[min(len(w), LONGEST)]) for w in words)
        return sum(least < NEVER and gains[w] >= least for w, least in usable), len(words)

    def probability(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(_measures(*self.hits(text)) @ np.array(self.curve)))))


def _measures(hits: int, n: int) -> np.ndarray:
    """What the score's curve weighs: a constant, and the share and number of hits."""
    return np.array([1.0, np.log((hits + 0.05) / (n + 10)), np.log1p(hits)])


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, rounds: int = 50) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method with shortened steps."""
    loss = lambda w: np.logaddexp(0, x @ w).sum() - y @ (x @ w) + ridge / 2 * w @ w
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-(x @ weights)))
        slope = x.T @ (y - p) - ridge * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1]), slope)
        while np.abs(step).max() > 1e-6 and loss(weights + step) > loss(weights):
            step = step / 2
        weights = weights + step
    return weights


def fit_toxicity(
    texts: list[tuple[str, int]], size: int = 4096, typical: float = 10.0, precision: float = 30.0, contexts: int = 5
) -> ToxicityModel:
    """Fits dictionaries, thresholds and curve to (text, label) pairs, 1 is toxic.

    Words count once for each word that they follow, so that copies of a text add
    nothing. Toxic samples follow at least ``contexts`` words in toxic texts and
    are ``typical`` times as frequent there. A threshold is the least gain at
    which hits are ``precision`` times as frequent in toxic texts. Without enough
    toxic texts to train a dictionary no text is toxic.
    """
    numbers: dict[bytes, int] = {b"": 0}
    coded = [
        np.fromiter((numbers.setdefault(w, len(numbers)) for w in windows(text)), dtype=np.int64) for text, _ in texts
    ]
    words, labels = list(numbers), np.array([label for _, label in texts], dtype=np.int64)
    counts, follows, n = [], [], []
    for label in (0, 1):
        own = [c for c, y in zip(coded, labels) if y == label] + [np.zeros(0, dtype=np.int64)]
        pairs = np.unique(np.concatenate([(np.r_[0, c[:-1]][: len(c)] << 32) | c for c in own]))
        counts.append(np.bincount(np.concatenate(own), minlength=len(words)))
        follows.append(np.bincount(pairs & 0xFFFFFFFF, minlength=len(words)))
        n.append(max(1, len(pairs)))
    ratio = (follows[1] / n[1]) / ((follows[0] + 0.5) / n[0])
    toxic = sorted((words[i], follows[1][i]) for i in np.flatnonzero((follows[1] >= contexts) & (ratio >= typical)))
    common = np.argsort(-follows[0], kind="stable")[:20_000]
    ordinary = [words[i] for i in common if ratio[i] < 2 and follows[0][i]]
    try:
        trained = [
            zstandard.train_dictionary(size, samples).as_bytes()
            for samples in (
                [_filled(w) for w, c in toxic for _ in range(min(c, 20))],
                [_filled(w) for w in ordinary],
            )
        ]
    except (zstandard.ZstdError, ValueError):  # too few samples
        return ToxicityModel(b"", b"", [], (-10.0, 0.0, 0.0))
    gains = _gains(*trained)
    gain = np.array([0, *(gains[w] for w in words[1:])])
    length = np.minimum([len(w) for w in words], LONGEST)
    reached = np.zeros((2, LONGEST + 1, len(GAINS)))
    for label in (0, 1):
        for column, least in enumerate(GAINS):
            reached[label, :, column] = np.bincount(length, counts[label] * (gain >= least), LONGEST + 1)
    total = [max(1, c.sum()) for c in counts]
    enough = reached[1] / total[1] >= precision * (reached[0] + 1) / total[0]
    thresholds = [GAINS[int(e.argmax())] if e.any() else NEVER for e in enough]
    hit = gain >= np.array(thresholds)[length]
    measures = np.array([_measures(int(hit[c].sum()), len(c)) for c in coded])
    return ToxicityModel(*trained, thresholds, tuple(_logistic(measures, labels.astype(np.float64)).tolist()))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.probability(t.as_py()) for t in texts], pa.float64())

    return score.asNondeterministic()(text)
