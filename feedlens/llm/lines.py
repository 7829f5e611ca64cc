"""Drops lines that other documents hold already.

Hashes of all lines are ordered over the cluster by hash, document and position,
and read as a stream: the first document of each hash keeps its lines. What comes
back for a document is a compressed bitmap of the lines it keeps, not its text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.session import reliable_checkpoint

BLANKS = b" \t\n\x0b\x0c\r"
#: UTF-8 takes at most so many bytes for a code point.
POINT_BYTES = 4


def line_hashes(text: str, least_points: int) -> Iterator[tuple[int, bytes]]:
    """Position and 128-bit hash of each line of ``least_points`` code points or more.

    Blanks at both ends and the case of A-Z make no difference."""
    for place, line in enumerate(text.encode("utf-8", "surrogatepass").split(b"\n")):
        key = line.strip(BLANKS).lower()
        if len(key) >= least_points and (
            len(key) >= POINT_BYTES * least_points or len(key.decode("utf-8", "surrogatepass")) >= least_points
        ):
            yield place, xxhash.xxh3_128_digest(key)


def _hashed_lines(docs: DataFrame, least_points: int) -> DataFrame:
    """high, low, doc_id, version and place of the lines of (doc_id, version, text)."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, digests = [], [], []
            for row, text in enumerate(batch.column("text")):
                for place, digest in line_hashes(text.as_py() or "", least_points):
                    rows.append(row)
                    places.append(place)
                    digests.append(digest)
            halves = np.frombuffer(b"".join(digests), dtype=">i8").astype(np.int64).reshape(-1, 2)
            own = batch.select(["doc_id", "version"]).take(pa.array(rows, pa.int64()))
            arrays = [pa.array(halves[:, 0]), pa.array(halves[:, 1]), *own.columns, pa.array(places, pa.int32())]
            yield pa.RecordBatch.from_arrays(arrays, ["high", "low", "doc_id", "version", "place"])

    return docs.mapInArrow(split, f"high long, low long, doc_id {kind}, version long, place int")


def _changes(column: pa.Array) -> np.ndarray:
    """Whether each value but the first differs from the one before; nulls are equal."""
    now, before = column.slice(1), column.slice(0, len(column) - 1)
    same = pc.or_(pc.fill_null(pc.equal(now, before), False), pc.and_(pc.is_null(now), pc.is_null(before)))
    return ~same.to_numpy(zero_copy_only=False)


def later_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of one ordered partition that an earlier document holds.

    Where the first hash of the partition may have begun in an earlier one, the lines
    of its first document carry their hash and wait for the decision. The last row
    holds the last hash and no place.
    """
    before, in_first, in_leading = None, True, True
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if before is None else pa.concat_batches([before, batch])
        new_hash = np.r_[False, _changes(rows.column("high")) | _changes(rows.column("low"))]
        new_doc = np.r_[False, _changes(rows.column("doc_id")) | _changes(rows.column("version"))] & ~new_hash
        documents = np.cumsum(new_doc)
        # Documents seen when the row's hash began.
        at_start = np.maximum.accumulate(np.where(new_hash, documents, 0 if in_first else -1))
        first = documents == at_start
        leading = in_leading & (np.cumsum(new_hash) == 0)
        told = ~first | leading
        if before is not None:
            told[0] = False
        found = rows.filter(pa.array(told))
        sure = pa.array(~(first & leading)[told])
        hashes = [pc.if_else(sure, pa.scalar(None, pa.int64()), found.column(c)) for c in ("high", "low")]
        yield pa.RecordBatch.from_arrays([*hashes, *found.columns[2:]], names=rows.schema.names)
        before, in_first, in_leading = rows.slice(rows.num_rows - 1), bool(first[-1]), bool(leading[-1])
    if before is not None:
        end = [pa.nulls(1, f.type) if f.name == "place" else before.column(f.name) for f in before.schema]
        yield pa.RecordBatch.from_arrays(end, names=before.schema.names)


def _bitmaps(places: Column) -> Column:
    @F.arrow_udf("binary")
    def packed(dropped: pa.Array) -> pa.Array:
        maps = []
        for one in dropped:
            at = one.values.to_numpy(zero_copy_only=False)
            keep = np.ones(8 * (int(at.max()) // 8 + 1), dtype=bool)
            keep[at] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        return pa.array(maps, pa.binary())

    return packed(places)


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """doc_id, text and a checksum of the text, which tells rows with one id apart."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("version"))


def line_bitmaps(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_points: int = 10
) -> DataFrame:
    """Which lines documents keep: doc_id, version, n_dropped and keep.

    A line that several documents hold stays in the one with the smallest id only,
    there as often as it occurs. Lines of fewer than ``least_points`` code points stay
    everywhere. ``keep`` is a compressed bitmap with a bit for each line, at least up to
    the last one dropped; documents that keep all lines have no row. Null ids come after all
    others. Rows with the same id are ordered by ``version``, a checksum of the text,
    and those with the same text too are one document.
    """
    order = ["high", "low", F.asc_nulls_last("doc_id"), "version"]
    hashed = _hashed_lines(_texts(docs, id_column, text_column), least_points)
    ordered = hashed.repartitionByRange(*order).sortWithinPartitions(*order, "place")
    numbered = ordered.withColumn("part", F.spark_partition_id())
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in numbered.schema)
    marks = reliable_checkpoint(numbered.mapInArrow(later_lines, schema))
    # One row per partition at most.
    ends = marks.where("place is null").groupBy("high", "low").agg(F.min("part").alias("since"))
    dropped = (
        marks.where("place is not null")
        .join(F.broadcast(ends), ["high", "low"], "left")
        .where("high is null or since < part")
    )
    grouped = dropped.groupBy("doc_id", "version").agg(F.collect_set("place").alias("places"))
    return grouped.select("doc_id", "version", F.size("places").alias("n_dropped"), _bitmaps(F.col("places")).alias("keep"))


def kept_lines(text: str, keep: bytes) -> str:
    """The text without the lines that the bitmap drops."""
    lines = text.split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), dtype=np.uint8))[: len(lines)]
    known = len(bits)
    return "\n".join([*compress(lines[:known], bits.tolist()), *lines[known:]])


def without_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_points: int = 10
) -> DataFrame:
    """One row per document: doc_id, n_lines (before), n_dropped and text (the lines kept).

    See :func:`line_bitmaps`. Null and empty texts have one empty line, which stays;
    a text that loses every line becomes empty. An empty table gives an empty one.
    """

    @F.arrow_udf("string")
    def applied(texts: pa.Array, keep: pa.Array) -> pa.Array:
        pairs = zip(texts, keep)
        return pa.array([kept_lines(t.as_py(), k.as_py()) if k.is_valid else None for t, k in pairs], pa.string())

    texts = _texts(docs, id_column, text_column)
    maps = line_bitmaps(docs, id_column, text_column, least_points).select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "n_dropped", "keep"
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    # Only texts that lose lines go through Python.
    changed = applied(F.when(F.col("keep").isNotNull(), F.col("text")), F.col("keep"))
    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    return texts.join(maps.hint("shuffle_hash"), same, "left").select(
        "doc_id",
        (breaks + 1).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.coalesce(changed, "text").alias("text"),
    )
