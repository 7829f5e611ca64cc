"""Languages of documents as a mixture, by expectation-maximisation.

Character trigrams give the likelihood of each word in every known language. A
document's words are a mixture of a few of those languages; their shares are
estimated by expectation-maximisation, and a language joins the set only if the
likelihood gains more than the penalty for another share.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Trigrams are hashed to so many numbers.
TRIGRAMS = 1 << 16
UNDETERMINED = "und"
RESULT = "struct<lang_pred: string, score: double, languages: array<string>, shares: array<double>, gain: double>"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def word_trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all trigrams in a text's words, and where each word starts.

    Words are runs of letters in lower case, with a blank before and after; each
    letter is the middle of one trigram.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    is_letter = _letters()[codes]
    padded = np.zeros(len(codes) + 2, dtype=np.uint32)
    padded[1:-1] = codes * is_letter
    middle = np.flatnonzero(is_letter)
    mixed = padded[middle] * np.uint32(0x9E3779B1) + padded[middle + 1] * np.uint32(0x85EBCA77)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE3D) + padded[middle + 2] * np.uint32(0x27D4EB2F)
    mixed = (mixed ^ (mixed >> np.uint32(13))) * np.uint32(0x165667B1)
    return (mixed >> np.uint32(16)).astype(np.int64), np.flatnonzero(padded[middle] == 0)


def mixture(likelihood: np.ndarray, rounds: int = 50, close: float = 1e-3) -> tuple[np.ndarray, float]:
    """Shares of the columns that make the rows likeliest, and the log-likelihood."""
    shares = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(rounds):
        parts = likelihood * shares
        parts /= parts.sum(axis=1, keepdims=True)
        before, shares = shares, parts.mean(axis=0)
        if np.abs(shares - before).max() < close:
            break
    return shares, float(np.log(likelihood @ shares).sum())


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of trigrams (rows) in each language (columns)."""

    languages: tuple[str, ...]
    log_probability: np.ndarray

    def shares(self, text: str | None, penalty: float = 1.0) -> list[tuple[str, float]]:
        """The document's languages with their shares, largest first.

        Starting from the likeliest language, the one that would explain the
        words best beside those chosen joins as long as the log-likelihood grows
        by more than ``penalty`` * log(words). No letters: no languages.
        """
        return self.explain(text, penalty)[0]

    def explain(self, text: str | None, penalty: float = 1.0) -> tuple[list[tuple[str, float]], float | None]:
        """The shares, and how much likelier they make the text than chance would.

        The gain is the mean log-likelihood of a letter over that of trigrams
        drawn at random, all languages together. It is zero if no language was
        learned and None without letters.
        """
        trigrams, starts = word_trigrams(text)
        if not len(starts) or not self.languages:
            return [], 0.0 if len(starts) else None
        words = np.add.reduceat(self.log_probability[trigrams], starts, axis=0).astype(np.float64)
        best = words.max(axis=1, keepdims=True)
        # No word may weigh more than e**20 for a language, or one odd word could decide.
        relative = np.maximum(words - best, -20.0)
        likelihood = np.exp(relative)
        chosen = [int(relative.sum(axis=0).argmax())]
        shares, score = np.ones(1), float(relative[:, chosen[0]].sum())
        while len(chosen) < len(self.languages):
            covered = relative[:, chosen].max(axis=1)
            gains = np.maximum(relative - covered[:, None], 0).sum(axis=0)
            new = int(gains.argmax())
            # A mixture never explains the words better than the best language of each.
            if gains[new] <= penalty * math.log(len(words) + 1):
                break
            wider, reached = mixture(likelihood[:, [*chosen, new]])
            if reached - score <= penalty * math.log(len(words) + 1):
                break
            chosen, shares, score = [*chosen, new], wider, reached
        found = [(self.languages[i], float(s)) for i, s in zip(chosen, shares)]
        gain = (float(best.sum()) + score) / len(trigrams) + math.log(TRIGRAMS)
        return sorted(found, key=lambda x: (-x[1], x[0])), gain


def fit_languages(docs: DataFrame, most_docs: int = 1000, seed: int = 5) -> LanguageModel:
    """Trigram model of every language in ``docs`` (doc_id, text, lang).

    A random sample of about ``most_docs`` documents a language is enough and
    bounds the work; a language with fewer gives all. Null languages are left out.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel((), np.zeros((TRIGRAMS, 0), dtype=np.float32))
    chance = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) / 1_000_000
    wanted = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, most_docs / n)]), F.col("lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[str, np.ndarray] = {}
            for text, lang in zip(batch["text"], batch["lang"]):
                found = np.bincount(word_trigrams(text.as_py())[0], minlength=TRIGRAMS)
                sums[lang.as_py()] = sums.get(lang.as_py(), 0) + found
            for lang, total in sums.items():
                there = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(there), pa.string()), pa.array(there), pa.array(total[there])],
                    names=["lang", "trigram", "n"],
                )

    sampled = known.where(chance < wanted).select("text", "lang").mapInArrow(count, "lang string, trigram long, n long")
    table = sampled.groupBy("lang", "trigram").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(counts))
    seen = np.zeros((TRIGRAMS, len(languages)))
    seen[table["trigram"].to_numpy(), [languages.index(x) for x in table["lang"]]] = table["n"].to_numpy()
    smooth = seen + 0.1
    return LanguageModel(languages, np.log(smooth / smooth.sum(axis=0)).astype(np.float32))


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """Struct of lang_pred, score (its share), all languages with shares, and gain.

    A text that is null or has no letter is undetermined with score zero.
    """

    @F.arrow_udf(RESULT)
    def predict(texts: pa.Array) -> pa.Array:
        explained = [model.explain(t.as_py()) for t in texts]
        found = [f for f, _ in explained]
        return pa.StructArray.from_arrays(
            [
                pa.array([f[0][0] if f else UNDETERMINED for f in found], pa.string()),
                pa.array([min(1.0, f[0][1]) if f else 0.0 for f in found], pa.float64()),
                pa.array([[x for x, _ in f] for f in found], pa.list_(pa.string())),
                pa.array([[s for _, s in f] for f in found], pa.list_(pa.float64())),
                pa.array([gain for _, gain in explained], pa.float64()),
            ],
            names=["lang_pred", "score", "languages", "shares", "gain"],
        )

    # Else filters on the result would run the model a second time.
    return predict.asNondeterministic()(text)
