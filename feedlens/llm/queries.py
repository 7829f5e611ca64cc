"""Jobs over a folder of tables: ``job(spark, source_dir)`` returns a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import (
    exact_dedup,
    importance,
    language,
    licences,
    lines,
    mixing,
    packing,
    quality,
    simhash,
    token_counts,
    toxicity,
    vectors,
)
from feedlens.llm.samples import held_out, labelled_texts
from feedlens.session import shared_dir


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main language of every document and its share, from the text alone.

    A quarter of the documents, chosen by a checksum of the id, is held out from
    learning to measure accuracy."""
    docs = _table(spark, source_dir, "documents")
    out = held_out(F.col("doc_id"), folds=4, fold=2)
    model = language.fit_languages(docs.where(~out))
    found = docs.select("doc_id", out.alias("held_out"), language.predicted_language(model, F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", "p.lang_pred", "p.score", "p.languages", "p.shares")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    pieces = packing.packed_sequences(_table(spark, source_dir, "documents"))
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / packing.ID_BYTES).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def exact_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that are equal apart from white space, and which stays."""
    return exact_dedup.exact_duplicates(_table(spark, source_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash of every document and its group of near-duplicates."""
    found = simhash.near_duplicates(_table(spark, source_dir, "documents"), shingle_words=4, max_distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_sources(_table(spark, source_dir, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and components of embeddings with a cosine of at least 0.95."""
    return vectors.near_duplicate_vectors(_table(spark, source_dir, "embeddings"), least_cosine=0.95)


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices and tags in every document."""
    docs = _table(spark, source_dir, "documents")
    return docs.select("doc_id", licences.licence_scan(F.col("text")).alias("found")).select("doc_id", "found.*")


def corpus_token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer.

    The documents enter a new table of totals as one batch of inserts."""
    table = f"{shared_dir(spark)}/token-totals-{uuid.uuid4().hex}"
    counts = token_counts.counted_documents(_table(spark, source_dir, "documents"))
    token_counts.commit_batches([("documents", None, counts)], table)
    return token_counts.token_totals(spark, table)


def document_quality(spark: SparkSession, source_dir: str, most_labels: int = 6000) -> DataFrame:
    """Probability that each document is of good quality.

    The model learns from up to ``most_labels`` labelled documents; a third of
    all, chosen by a checksum of the id, is held out to measure accuracy."""
    docs, out = _table(spark, source_dir, "documents"), held_out(F.col("doc_id"), folds=3, fold=1)
    model = quality.fit_quality(
        labelled_texts(docs, _table(spark, source_dir, "labels").where(~out), "quality", most_labels)
    )
    scored = docs.select("doc_id", out.alias("held_out"), quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, source_dir: str, most_labels: int = 6000) -> DataFrame:
    """Probability that each document is toxic.

    The model learns from up to ``most_labels`` labelled documents; a fifth of
    all, chosen by a checksum of the id, is held out to measure accuracy."""
    docs, out = _table(spark, source_dir, "documents"), held_out(F.col("doc_id"), folds=5, fold=0)
    model = toxicity.fit_toxicity(
        labelled_texts(docs, _table(spark, source_dir, "labels").where(~out), "toxic", most_labels)
    )
    scored = docs.select("doc_id", out.alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of the longer documents, drawn for their likeness to the benchmark's texts."""
    docs, benchmark = _table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark")
    return importance.resampled_to_target(docs, benchmark, buckets=10_000, least_words=20, percent=10, seed=2024)


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that each document loses to earlier documents, and a checksum of those it keeps."""
    found = lines.without_repeated_lines(_table(spark, source_dir, "documents"), least_points=10)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
