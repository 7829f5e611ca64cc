import hashlib
import re
import zlib
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from feedlens.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def buckets_of(text, most_words, buckets):
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i : i + n]) for n in range(1, most_words + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


def test_checksums_of_spans_equal_zlib():
    draw = np.random.default_rng(1)
    data = draw.integers(0, 256, 3000, dtype=np.uint8)
    lengths = np.r_[1:200, 1000, 2999, 64, 128, 65]
    starts = np.array([draw.integers(0, 3000 - n + 1) for n in lengths])
    found = importance.span_checksums(data, starts, lengths)
    assert found.tolist() == [zlib.crc32(data[s : s + n].tobytes()) for s, n in zip(starts, lengths)]


@pytest.mark.parametrize("most_words,percent,least_words", [(1, 10, 20), (3, 35, 5), (2, 100, 0)])
def test_equals_a_plain_version(spark, most_words, percent, least_words):
    draw = np.random.default_rng(percent)
    vocabulary = [f"w{i}" for i in range(60)] + ["Ünïcode", "漢字", "MiXed", "x" * 500]
    text = lambda n: " ,\n".join(draw.choice(vocabulary, n, p=None))
    docs = [(i, text(int(draw.integers(0, 60)))) for i in range(300)]
    docs += [(i + 1000, docs[i][1]) for i in range(30)] + [(5000, None), (5001, ""), (5002, "!! ?"), (5003, "z" * 3_000_000)]
    target = ["w1 w2 w3 mixed"] * 20 + [None, "new words"]
    frame = spark.createDataFrame([(i, t, 9) for i, t in docs], "doc_id long, text string, score int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    rows = importance.resampled_to_target(
        frame, wanted, most_words=most_words, buckets=97, least_words=least_words, percent=percent
    ).collect()

    found = {i: buckets_of(t, most_words, 97) for i, t in docs}
    corpus = Counter(b for _, bs in found.values() for b in bs)
    like = Counter(b for t in target for b in buckets_of(t, most_words, 97)[1])
    s, t = sum(corpus.values()) + 97, sum(like.values()) + 97
    gain = [floor(1000 * log((like[b] + 1) * s / ((corpus[b] + 1) * t))) for b in range(97)]
    expected = {}
    for i, (words, bs) in found.items():
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in bs) // len(bs) if bs else 0
        expected[i] = [len(bs), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296)))]
    able = sorted((i for i, (words, _) in found.items() if words >= least_words), key=lambda i: (-expected[i][2], i))
    rank = {i: n for n, i in enumerate(able[: len(able) * percent // 100], 1)}
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in rows} == {
        i: [*e, rank.get(i)] for i, e in expected.items()
    }


def test_draws_more_documents_like_the_target(spark):
    docs = spark.createDataFrame(
        [(i, ("salt pepper onion " if i % 10 == 0 else "bolt screw nail ") * 10) for i in range(2000)], "doc_id long, text string"
    )
    target = spark.createDataFrame([("pepper and onion",)] * 100, "text string")
    drawn = importance.resampled_to_target(docs, target).where("rank is not null").collect()
    assert len(drawn) == 200
    assert sum(r.doc_id % 10 == 0 for r in drawn) > 150


def test_odd_rows_have_stated_results(spark, documents):
    target = spark.createDataFrame([], "text string")
    rows = importance.resampled_to_target(documents, target, least_words=1, percent=50).collect()
    assert len(rows) == documents.count()
    assert all(r.weight == 0 and r.rank is None for r in rows if r.doc_id in (4, 5, 6))
    ranks = sorted(r.rank for r in rows if r.rank)
    assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) == 5
    assert importance.resampled_to_target(documents.where("false"), documents).count() == 0
