"""Exact duplicates by counting quotient filters and comparison of the texts.

Each partition puts the 64-bit fingerprints of its texts into a counting
quotient filter: the leading bits, the quotient, choose a run, and the run
holds the sorted remainders with their counts. Runs of one quotient merge
without loss. Only texts whose fingerprint counts more than one are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.groups import look_up
from feedlens.session import reliable_checkpoint

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
#: Places in the map of repeated fingerprints for each of them.
PLACES = 8
RUN = "quotient long, remainders array<long>, counts array<long>"


def without_whitespace(text: Column) -> Column:
    """The text without its ASCII white space; null counts as empty."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), ASCII_WHITESPACE, F.coalesce(text, F.lit("")))


def _run(quotient: int, remainders: np.ndarray, counts: np.ndarray) -> dict:
    distinct, where = np.unique(remainders, return_inverse=True)
    return {
        "quotient": quotient,
        "remainders": distinct,
        "counts": np.bincount(where, weights=counts).astype(np.int64),
    }


def _as_batch(rows: list[dict]) -> pa.RecordBatch:
    longs = pa.list_(pa.int64())
    return pa.RecordBatch.from_arrays(
        [
            pa.array([r["quotient"] for r in rows], pa.int64()),
            pa.array([r["remainders"] for r in rows], longs),
            pa.array([r["counts"] for r in rows], longs),
        ],
        names=["quotient", "remainders", "counts"],
    )


def quotient_filter(fingerprints: DataFrame, quotient_bits: int) -> DataFrame:
    """One merged counting quotient filter of a single column of fingerprints.

    A row is one run: its quotient, sorted remainders and their counts. With
    ``quotient_bits`` q a run holds about 1 / 2**q of all distinct fingerprints.
    """
    shift = np.uint64(64 - quotient_bits)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.sort(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            if not len(values):
                continue
            quotients = values >> shift if quotient_bits else np.zeros_like(values)
            remainders = (values & ((np.uint64(1) << shift) - np.uint64(1)) if quotient_bits else values).view(np.int64)
            starts = np.flatnonzero(np.r_[True, quotients[1:] != quotients[:-1]])
            ends = np.r_[starts[1:], len(values)]
            yield _as_batch([_run(int(quotients[s]), remainders[s:e], np.ones(e - s)) for s, e in zip(starts, ends)])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quotient, parts = None, []
        for batch in batches:
            for q, r, c in zip(*batch.columns):
                if q.as_py() != quotient and parts:
                    yield _as_batch([_run(quotient, *map(np.concatenate, zip(*parts)))])
                    parts = []
                quotient = q.as_py()
                parts.append((r.values.to_numpy(), c.values.to_numpy()))
        if parts:
            yield _as_batch([_run(quotient, *map(np.concatenate, zip(*parts)))])

    return (
        fingerprints.mapInArrow(build, RUN)
        .repartition("quotient")
        .sortWithinPartitions("quotient")
        .mapInArrow(merge, RUN)
    )


def repeated_fingerprints(filter_runs: DataFrame, quotient_bits: int) -> DataFrame:
    """The fingerprints that the filter counts more than once."""
    entry = F.explode(F.arrays_zip("remainders", "counts"))
    high = F.shiftleft("quotient", 64 - quotient_bits) if quotient_bits else F.lit(0)
    return (
        filter_runs.select("quotient", entry.alias("e"))
        .where("e.counts > 1")
        .select(high.bitwiseOR(F.col("e.remainders")).alias("fingerprint"))
    )


def _maybe_repeated(hashed: DataFrame, repeated: DataFrame, bits: int) -> DataFrame:
    """Rows of ``hashed`` whose fingerprint may be in ``repeated``, and all that are.

    The repeated fingerprints set bits in a map of 2**``bits`` bits, so what is
    broadcast stays under 2**``bits`` / 8 bytes however many they are.
    """
    slot = lambda: F.pmod("fingerprint", F.lit(1 << bits))
    bitmaps = (
        repeated.select(slot().alias("slot"))
        .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap"))
    )
    position = F.bitmap_bit_position(slot())
    byte = F.expr("conv(hex(substring(bitmap, cast(position div 8 as int) + 1, 1)), 16, 10)").cast("int")
    return (
        hashed.withColumn("bucket", F.bitmap_bucket_number(slot()))
        .withColumn("position", position)
        .join(F.broadcast(bitmaps), "bucket")
        .where(byte.bitwiseAND(F.expr("shiftleft(1, cast(position % 8 as int))")) != 0)
        .drop("bucket", "position", "bitmap")
    )


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    run_rows: int = 1_000_000,
    map_bits: int = 29,
) -> DataFrame:
    """Groups documents whose texts are equal apart from ASCII white space.

    One row per document: doc_id, keep_id (of the group's longest original text,
    then the smallest id), group_size, kept, text_sha256. Null texts count as
    empty. Rows that share an id and are the ones to keep are all kept; null ids
    come after all others. An empty table gives an empty one.

    ``run_rows`` is the mean size of a run of the filter. Texts with repeated fingerprints
    are picked with a broadcast map of 2**``map_bits`` bits at most (64 MB); where more
    fingerprints repeat than it can tell apart, the texts are read in several passes.
    """
    bare = without_whitespace(F.col(text_column))
    texts = docs.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.char_length(text_column), F.lit(0)).cast("long").alias("points"),
        bare.alias("bare"),
    ).withColumn("fingerprint", F.xxhash64("bare"))
    hashed = reliable_checkpoint(
        texts.select("doc_id", "points", "fingerprint", F.sha2("bare", 256).alias("text_sha256"))
    )
    bits = min(30, max(0, (hashed.count() // run_rows).bit_length()))
    repeated = reliable_checkpoint(repeated_fingerprints(quotient_filter(hashed.select("fingerprint"), bits), bits))
    places = PLACES * repeated.count()
    passes = max(1, -(-places >> map_bits))
    own_pass = F.pmod(F.xxhash64("fingerprint"), F.lit(passes))
    picked = [
        _maybe_repeated(texts.where(own_pass == n), repeated.where(own_pass == n), min(map_bits, places.bit_length()))
        for n in range(passes)
    ]
    # The texts themselves are the grouping key, so equal means equal in every byte.
    equal = reliable_checkpoint(
        reduce(DataFrame.union, picked)
        .groupBy("fingerprint", "bare")
        .agg(F.count("*").alias("group_size"), F.max("points").alias("longest"))
        .where("group_size > 1")
        .select("fingerprint", F.sha2("bare", 256).alias("text_sha256"), "group_size", "longest")
    )
    key = ["fingerprint", "text_sha256"]
    groups = (
        look_up(hashed, equal, key, "group_size")
        .groupBy(*key, "group_size")
        .agg(F.min(F.when(F.col("points") == F.col("longest"), F.col("doc_id"))).alias("keep_id"))
    )
    groups = reliable_checkpoint(groups)
    own = F.col("group_size").isNull()
    return (
        look_up(hashed, groups, key, "group_size", "left")
        .withColumn("keep_id", F.when(own, F.col("doc_id")).otherwise(F.col("keep_id")))
        .select(
            "doc_id",
            "keep_id",
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )
