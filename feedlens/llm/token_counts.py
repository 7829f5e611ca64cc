"""Token totals by source, language and tokenizer, kept up to date by changes.

Inserted, deleted and recounted documents become signed rows. Their sums are
added to a table under the id of the batch that brought them, so totals are a
sum over batches, and a batch that is committed again replaces itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.packing import ID_BYTES, word_ids

KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def counted_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id, source, lang, tokenizer and tokens of every document.

    ``tokenizer`` is a file of the tokenizers library, by default
    word_bpe_49k.json in the folder that TOKENIZER_DIR names; its name is the
    tokenizer's version. Null texts have no tokens.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode = word_ids(path).of
        return pa.array([len(encode(t.as_py())) // ID_BYTES for t in texts], pa.int64())

    name = os.path.splitext(os.path.basename(path))[0]
    return docs.select("doc_id", "source", "lang", F.lit(name).alias("tokenizer"), count("text").alias("tokens"))


def count_changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Signed rows that lead from the counts ``before`` to those ``after``.

    Both are as :func:`counted_documents` returns them; None stands for no
    documents. A document that moved or was recounted leaves its old totals and
    joins the new ones. Unchanged documents cancel out.
    """
    signed = [
        side.select(*KEYS, F.lit(sign).alias("documents"), (F.col("tokens") * sign).alias("tokens"))
        for side, sign in ((before, -1), (after, 1))
        if side is not None
    ]
    return signed[0] if len(signed) == 1 else signed[0].union(signed[1])


def commit_batch(changes: DataFrame, table: str, batch: str) -> None:
    """Adds one batch's changes to the table of totals.

    Repeating a batch, after a failure or by mistake, replaces its rows and
    leaves the totals as they were. A batch that changes nothing leaves a row of
    zeros, so that a repeat can still replace an earlier form of it.
    """
    sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    nothing = changes.sparkSession.createDataFrame([(None, None, None, 0, 0)], TOTALS)
    rows = sums.union(nothing).withColumn("batch", F.lit(batch))
    rows.write.partitionBy("batch").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(table)


def commit_batches(batches: Iterable[tuple[str, DataFrame | None, DataFrame | None]], table: str) -> None:
    """Commits batches of (id, counts before, counts after) one after the other."""
    for batch, before, after in batches:
        commit_batch(count_changes(before, after), table, batch)


def token_totals(spark: SparkSession, table: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer over all batches."""
    sums = spark.read.schema(f"{TOTALS}, batch string").parquet(table).groupBy(*KEYS)
    totals = sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents != 0 or tokens != 0")
