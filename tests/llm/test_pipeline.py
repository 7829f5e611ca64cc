import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string"


def test_texts_in_several_languages_stay(spark):
    """The languages and texts are made up: each has letters of its own."""
    draw = random.Random(6)
    letters = {"aa": "abcde", "bb": "fghij", "cc": "klmno"}
    prose = lambda lang, words: " ".join("".join(draw.choices(letters[lang], k=5)) for _ in range(words))
    rows = [(i, prose(lang, 40), lang, "s") for i, lang in enumerate(["aa", "bb", "cc"] * 30)]
    rows += [(100, " ".join(prose(lang, 40) for lang in letters), None, "s"), (101, "12 34 !", None, "s"), (102, None, None, "s")]
    rows += [(103, " ".join("".join(draw.choices("pqrstuvwxyz", k=5)) for _ in range(40)), None, "s")]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {*range(90), 100}
    unlabelled = docs.selectExpr("doc_id", "text", "cast(null as string) as lang", "source")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, unlabelled, "").collect()}
    assert kept == {*range(90), 100, 103}


def test_stages_treat_each_row_on_its_own(spark, documents):
    """Null and repeated ids: copies go, different texts with one id stay."""
    more = [(10, "Some short text here", None, "s0", 7, "own"), (None, "A text of its own without an id", None, "s1", 7, "own")]
    docs = documents.union(spark.createDataFrame(more, documents.schema))
    rows = lambda frame: sorted(((r.doc_id, r.text or "") for r in frame.collect()), key=str)
    exact = rows(corpus_pipeline.drop_exact_copies(spark, docs, ""))
    assert sorted(i or 0 for i, _ in exact) == [0, 2, 3, 6, 7, 8, 9, 10, 11, 12]
    assert {t[:6] for i, t in exact if i in (None, 10)} == {"A text", "Größe "}
    near = rows(corpus_pipeline.drop_near_copies(spark, docs, ""))
    assert [t for i, t in near if i is None] == [more[1][1]]
    assert [t[:5] for i, t in near if i == 10] == ["Größe"]
    assert {1, 4, 7} <= {i for i, _ in near} and not {2, 5, 6, 9} & {i for i, _ in near}


def test_mix_repeats_rows_at_most_twice(spark):
    rows = [(None if i % 2 else 5, f"text {i} " + "word " * 40, "en", f"s{i % 3}") for i in range(60)]
    mixed = corpus_pipeline.mix_to_weights(spark, spark.createDataFrame(rows, DOCUMENTS), "").collect()
    copies = [sum(r.text == text for r in mixed) for _, text, *_ in rows]
    assert max(copies) == 2 and 60 <= len(mixed) <= 120
    assert any(r.doc_id is None for r in mixed)


def test_a_column_named_like_the_key_is_a_column_like_others(spark, scratch):
    rows = [(i, "The same text in six rows" if i < 6 else "Another text", "en", "s", 100 - i, "x") for i in range(7)]
    docs = spark.createDataFrame(rows, DOCUMENTS + ", row_key int, _row_key string")
    for stage, kept in ((corpus_pipeline.drop_exact_copies, 2), (corpus_pipeline.drop_near_copies, 2), (corpus_pipeline.keep_known_languages, 7)):
        found = stage(spark, docs, "")
        assert found.count() == kept and found.columns[:6] == docs.columns
        assert all(r.row_key == 100 - r.doc_id for r in found.collect())
    # The keys of the stage before are known again after reading.
    found.write.parquet(f"{scratch}/kept")
    again = corpus_pipeline.drop_exact_copies(spark, spark.read.parquet(f"{scratch}/kept"), "")
    assert again.count() == 2 and again.columns == found.columns


def test_an_empty_table_goes_through_all_stages(spark, scratch):
    docs = spark.createDataFrame([], DOCUMENTS)
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
