"""Operators on single texts: language, licences, token totals, quality, toxicity."""

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm import language, licences, quality, samples, token_counts, toxicity

# Invented syllables stand for languages.
SYLLABLES = {"aa": "ka lo mi tu ra se".split(), "bb": "sch ung ver keit lich ein".split(), "cc": "ción os ñe ar la do".split()}


def prose(draw, lang, words):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randrange(1, 4))) for _ in range(words))


def test_languages_of_mixed_texts(spark, documents):
    draw = random.Random(1)
    rows = [(i, prose(draw, lang, 60), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 30)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ("aa", "bb", "cc")
    for lang in SYLLABLES:
        assert model.shares(prose(draw, lang, 30))[0][0] == lang
    mixed = dict(model.shares(prose(draw, "aa", 60) + " " + prose(draw, "bb", 40)))
    assert set(mixed) == {"aa", "bb"} and abs(mixed["aa"] - 0.6) < 0.1
    found = documents.select("doc_id", language.predicted_language(model, F.col("text")).alias("p")).collect()
    assert len(found) == documents.count()
    for r in found:
        if r.doc_id in (4, 5, 6, 12):
            assert (r.p.lang_pred, r.p.score) == ("und", 0.0)
        else:
            assert r.p.lang_pred in SYLLABLES and 0 < r.p.score <= 1
    nothing = language.fit_languages(documents.limit(0))
    assert nothing.shares("text") == []


def plain_scan(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    places, labels = [], set()
    for phrase, label in licences.BASE_PHRASES.items():
        parts = phrase.split()
        for i in range(len(words) - len(parts) + 1):
            if words[i : i + len(parts)] == parts:
                places.append(i)
                labels.add(label)
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


@pytest.mark.parametrize("text", [
    "", "no licence", "Released under the MIT License.", "CC BY-NC cc_by nc CC BY\nNC", "under the mit licenseé",
    "xunder the mit license; Under/the MIT license é Apache License, Version 2.0 under the mit license under the mit license",
])
def test_licence_phrases_match_plain_search(text):
    assert licences.scan(text)[:5] == plain_scan(text)


def test_licence_scan_takes_time_in_proportion_to_the_text():
    phrases = "Under the MIT License, cc by nc. " * 400_000
    started = time.monotonic()
    assert licences.scan(phrases)[:4] == (2_800_000, 800_000, 0, 2_799_997)
    assert time.monotonic() - started < 30


def test_licence_expressions():
    assert licences.postfix("(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0 */") == [
        "MIT", "Apache-2.0", "or", "GPL-2.0-only", "Classpath-exception-2.0", "with", "and"]
    assert licences.evaluate("MIT OR GPL-3.0") == ({"mit", "gpl"}, 1.0)
    assert licences.evaluate("MIT AND GPL-3.0") == ({"mit", "gpl"}, 0.4)
    assert licences.evaluate("GPL-2.0 WITH Classpath-exception-2.0") == ({"gpl"}, 0.7)
    for broken in ("", ")", "(", "AND", "MIT AND", "(MIT", "MIT)", "MIT MIT"):
        assert licences.evaluate(broken)[0] <= {"mit"}
    assert licences.scan("# SPDX-License-Identifier: MIT OR GPL-2.0\ncode")[5:] == ("gpl,mit", 1.0)


def test_licence_scan_of_odd_rows(documents):
    rows = documents.select("doc_id", licences.licence_scan(F.col("text")).alias("f")).collect()
    assert len(rows) == documents.count()
    assert {r.doc_id: r.f.n_words for r in rows}[4] == 0


def test_token_totals_follow_changes(spark, documents, tmp_path):
    before = token_counts.counted_documents(documents)
    table = str(tmp_path / "totals")
    totals = lambda: sorted(map(tuple, token_counts.token_totals(spark, table).collect()), key=str)
    plain = lambda counts: sorted(map(tuple, counts.groupBy(*token_counts.KEYS).agg(F.count("*"), F.sum("tokens")).collect()), key=str)
    for _ in range(2):  # the second commit replaces the first
        token_counts.commit_batch(token_counts.count_changes(None, before), table, "one")
        assert totals() == plain(before)
    changed = documents.where("doc_id != 7").withColumn("text", F.concat("text", F.lit(" more"))).withColumn(
        "source", F.when(F.col("doc_id") == 1, "elsewhere").otherwise(F.col("source")))
    after = token_counts.counted_documents(changed)
    for _ in range(2):
        token_counts.commit_batch(token_counts.count_changes(before, after), table, "two")
        assert totals() == plain(after)
    token_counts.commit_batch(token_counts.count_changes(after, None), table, "three")
    assert totals() == []


def test_quality_model_learns_single_features_and_pairs():
    draw = np.random.default_rng(4)
    x = draw.uniform(size=(4000, len(quality.FEATURES)))
    wanted = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)) | (x[:, 2] > 0.9)
    model = quality.fit_additive(x[:3000], wanted[:3000].astype(float))
    assert ((model.probability(x[3000:]) >= 0.5) == wanted[3000:]).mean() > 0.95
    assert any(len(of) == 2 for of in model.tables)


def test_quality_of_odd_rows(spark, documents):
    draw = random.Random(6)
    good = [(prose(draw, "aa", 50), 1) for _ in range(80)]
    model = quality.fit_quality(good + [("$$$ ".join(t.split()), 0) for t, _ in good])
    assert model.probability(np.array([quality.text_features(good[0][0])]))[0] > 0.5
    rows = documents.select(quality.quality_score(model, F.col("text")).alias("s")).collect()
    assert len(rows) == documents.count() and all(0 <= r.s <= 1 for r in rows)
    assert 0 <= quality.fit_quality([]).probability(np.zeros((1, len(quality.FEATURES))))[0] <= 1


def test_toxic_words_are_found_by_compression(documents):
    # Made-up words stand for insults.
    draw = random.Random(7)
    bad = ["zorgwump", "plixdreg", "quavnub", "frotzik", "drubwex"]

    def text(toxic):
        words = prose(draw, draw.choice(list(SYLLABLES)), 80).split()
        for _ in range(5 if toxic else 0):
            words.insert(draw.randrange(len(words)), draw.choice(bad))
        return " ".join(words)

    labelled = [(text(i % 3 == 0), int(i % 3 == 0)) for i in range(600)]
    model = toxicity.fit_toxicity(labelled[:450])
    assert np.mean([(model.probability(t) >= 0.5) == y for t, y in labelled[450:]]) > 0.95
    for m in (model, toxicity.fit_toxicity([])):
        rows = documents.select(toxicity.toxicity_score(m, F.col("text")).alias("s")).collect()
        assert len(rows) == documents.count() and all(0 <= r.s < 0.5 for r in rows)


def test_labelled_texts_are_bounded(spark):
    docs = spark.range(50).selectExpr("id as doc_id", "if(id = 3, null, string(id)) as text")
    labels = spark.range(60).selectExpr("id as doc_id", "if(id = 4, null, id % 2) as good")
    assert len(samples.labelled_texts(docs, labels, "good", 10)) <= 10
    every = samples.labelled_texts(docs, labels, "good", 100)
    assert sorted(every) == sorted((str(i), i % 2) for i in range(50) if i not in (3, 4))
