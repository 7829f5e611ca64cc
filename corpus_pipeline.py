"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as
``stage(spark, docs, source_dir)``, and is written as Parquet before the next.
All but the last return documents with the columns they were given and a key of
each row's own: ids may be null or repeated, so stages drop and repeat rows by that
key. The key's column is known by its metadata, which Parquet keeps, so columns of
the documents may have any name. Empty tables go through all stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import exact_dedup, language, mixing, packing, simhash
from feedlens.session import reliable_checkpoint, shared_dir

KEY_METADATA = "corpus_row_key"


def _key_of(docs: DataFrame) -> str | None:
    """The column with the rows' keys, if an earlier stage added one."""
    return next((f.name for f in docs.schema if f.metadata.get(KEY_METADATA)), None)


def _with_new_key(docs: DataFrame) -> DataFrame:
    taken, name = {c.lower() for c in docs.columns}, "row_key"
    while name in taken:
        name = f"_{name}"
    return docs.withColumn(name, F.monotonically_increasing_id()).withMetadata(name, {KEY_METADATA: True})


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents and the column of their keys; new keys are stored, since they may
    differ when computed again."""
    if _key_of(docs) is None:
        docs = reliable_checkpoint(_with_new_key(docs))
    return docs, _key_of(docs)


def _by_id(key: str) -> Column:
    """Puts rows in order of their ids, null last, and then of their keys."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(key).alias("key"))


def _only(docs: DataFrame, key: str, kept: DataFrame) -> DataFrame:
    """Documents whose key is the single column of ``kept``; the table of keys is the one hashed."""
    return docs.join(kept.toDF(key).hint("shuffle_hash"), key, "left_semi").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops texts without letters and those that no mixture of known languages explains.

    Without any language labels, all texts with letters stay."""
    model = language.fit_languages(docs)
    found = docs.withColumn("_language", language.predicted_language(model, F.col("text")))
    known = found.where("_language.gain >= 0").select(*docs.columns)
    # The stage's result is written before any other stage reads the keys.
    return known if _key_of(docs) else _with_new_key(known)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    docs, key = _keyed(docs)
    found = exact_dedup.exact_duplicates(docs.select(_by_id(key).alias("row"), "text"), id_column="row")
    return _only(docs, key, found.where("kept").select("doc_id.key"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the first document of each group of near-duplicates."""
    docs, key = _keyed(docs)
    found = simhash.near_duplicates(docs, id_column=key, shingle_words=4, max_distance=4)
    members = found.select(F.col("doc_id").alias(key), "component_id").join(docs.select(key, "doc_id"), key)
    firsts = members.groupBy("component_id").agg(F.min(_by_id(key)).alias("first"))
    return _only(docs, key, firsts.select("first.key"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops and repeats documents so that sources have their target weights.

    A document of which the mix takes at least half comes once, one of which it
    takes at least one and a half comes twice."""
    docs, key = _keyed(docs)
    mix = mixing.mix_sources(docs, weights=(5, 2, 1), share=1.5, most=2.0, also=(key,))
    copies = mix.select(key, F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int").alias("_copies"))
    taken = copies.where("_copies > 0").hint("shuffle_hash")
    return docs.join(taken, key).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of up to 2048.

    Null and empty texts are one end token; a repeated row is packed each time."""
    return packing.packed_sequences(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents; each is kept in a new shared folder."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
