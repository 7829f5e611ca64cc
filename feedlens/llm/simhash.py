"""Near-duplicates by SimHash fingerprints, found with balls of half the radius.

Two fingerprints that differ in few bits have a common neighbour half-way.
Every fingerprint therefore emits all its variants within half the distance;
fingerprints that meet on a variant are compared and linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.groups import connected_components, in_cells, into_cells, join_sets, runs
from feedlens.session import reliable_checkpoint

SEED = 42
#: Rows of bits that are added at once in single bytes without overflow.
BYTE_ROWS = 255


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, zero without words.

    A-Z become lower case and words end at ASCII white space. Bit i is set if it
    is set in over half of the shingles' hashes, repeats included.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends[:-1]]
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s : e - 1], SEED) for s, e in zip(starts, ends[last:])], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    full = np.zeros((-(-len(bits) // BYTE_ROWS) * BYTE_ROWS, 64), dtype=np.uint8)
    full[: len(bits)] = bits
    sums = full.view("<u8").reshape(-1, BYTE_ROWS, 8).sum(axis=1, dtype="<u8").view(np.uint8).reshape(-1, 64)
    ones = sums.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_simhash(docs: DataFrame, text_column: str, shingle_words: int, into: str = "simhash") -> DataFrame:
    """Adds the SimHash of a text column as a long with the same 64 bits."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        values = np.fromiter((simhash(t.as_py(), shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pa.array(values.view(np.int64))

    return docs.withColumn(into, hashed(F.col(text_column)))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def ball_masks(bits: int, offset: int, radius: int) -> list[int]:
    """Masks that flip up to ``radius`` of ``bits`` bits from ``offset`` on."""
    places = range(offset, offset + bits)
    return [_signed(sum(1 << i for i in c)) for n in range(radius + 1) for c in combinations(places, n)]


def _link_cell(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions, and for each the smallest position of those it is linked with."""
    prints, lowest = prints.view(np.uint64), np.arange(len(prints))
    for start in range(0, len(prints), 256):
        near = np.bitwise_count(prints[start : start + 256, None] ^ prints[None, :]) <= distance
        a, b = np.nonzero(near)
        join_sets(lowest, a + start, b)
    return np.flatnonzero(lowest != np.arange(len(prints))), lowest


def simhash_groups(
    fingerprints: DataFrame, max_distance: int, bands: int = 2, cell_rows: int = 4096
) -> DataFrame:
    """Component of every row of (doc_id, simhash): the smallest doc_id reachable
    over fingerprints that differ in ``max_distance`` bits or fewer.

    Of ``bands`` equal slices of the 64 bits, one holds at most 1 / ``bands`` of
    the differing bits. Every distinct fingerprint emits, for each slice, the
    ball of half that many flipped bits; linked fingerprints always meet there,
    and all that meet are compared in full. ``bands=1`` takes the whole
    fingerprint as the slice, with far more variants for fewer chance meetings.
    Equal fingerprints count as one until the end. A null doc_id gets null.
    """
    width, within = 64 // bands, max_distance // bands
    distinct = fingerprints.where("doc_id is not null").groupBy("simhash").agg(F.min("doc_id").alias("doc_id"))
    slices = []
    for band in range(bands):
        slice_mask = F.lit(_signed(((1 << width) - 1) << (band * width)))
        flips = F.array(*[F.lit(m) for m in ball_masks(width, band * width, (within + 1) // 2)])
        flipped = distinct.withColumn("flip", F.explode(flips))
        variant = F.col("simhash").bitwiseAND(slice_mask).bitwiseXOR(F.col("flip"))
        slices.append(flipped.select(F.lit(band).alias("band"), variant.alias("variant"), "simhash", "doc_id"))
    variants = slices[0]
    for other in slices[1:]:
        variants = variants.union(other)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, waiting = [], [], 0
        for *_, prints, ids in runs(batches, 4):
            moved, lowest = _link_cell(prints, max_distance)
            if len(moved):
                a.append(ids[moved])
                b.append(ids[lowest[moved]])
                waiting += len(moved)
            if waiting > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])
                a, b, waiting = [], [], 0
        if waiting:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    cells = into_cells(variants, ["band", "variant"], "simhash", cell_rows)
    sorted_cells = in_cells(cells, ["band", "variant"]).select("band", "variant", "low", "high", "simhash", "doc_id")
    components = connected_components(sorted_cells.mapInArrow(link, "a long, b long"))
    named = (
        distinct.join(components, F.col("doc_id") == F.col("node"), "left")
        .select("simhash", F.coalesce("component", "doc_id").alias("component_id"))
    )
    return fingerprints.join(named, "simhash", "left").select(
        "doc_id", "simhash", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """One row per document: doc_id, simhash, component_id. Null and empty texts
    have fingerprint zero and are near-duplicates of each other."""
    prints = with_simhash(docs.select(F.col(id_column).alias("doc_id"), text_column), text_column, shingle_words)
    return simhash_groups(reliable_checkpoint(prints.select("doc_id", "simhash")), max_distance)
