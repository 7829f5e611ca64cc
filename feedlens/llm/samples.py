"""Bounded samples to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models must not learn from."""
    return F.pmod(F.coalesce(F.crc32(doc_id.cast("string")), F.lit(0)), F.lit(folds)) == fold


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int, seed: int = 3) -> list[tuple[str, int]]:
    """Up to ``most`` (text, label) pairs, drawn at random over all labelled rows.

    ``docs`` has doc_id and text, ``labels`` doc_id and the label. Only the
    chosen ids, at most ``most``, are broadcast, and only their texts leave Spark.
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where("doc_id is not null and label is not null")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "label")
        .limit(most)
    )
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    return [(r.text, r.label) for r in rows.orderBy("doc_id", "label", "text").collect()]
