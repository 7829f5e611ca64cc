"""Draws the documents that resemble a target collection.

Words and word sequences are features. A feature falls into a bucket by its
CRC-32, and a bucket gains weight if it is more common in the target than in the
corpus. Documents are drawn by their mean gain and seeded noise, which samples
without replacement in proportion to how much likelier the target makes them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.licences import WORD_BYTES
from feedlens.session import reliable_checkpoint

#: Bytes of a feature that the position table covers at once.
REACH = 64
#: Blocks of up to REACH bytes looked up together, and bytes of text gathered for that.
BLOCKS, GATHERED = 1 << 14, 1 << 20


def _position_table() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds to a checksum by its distance from the end, at ``distance * 256 + byte``,
    and what the checksum's start value adds by length."""
    zeros = [zlib.crc32(bytes(n)) for n in range(REACH + 1)]
    parts = [zlib.crc32(bytes([b]) + bytes(d)) ^ zeros[d + 1] for d in range(REACH) for b in range(256)]
    return np.array(parts, dtype=np.uint32), np.array(zeros, dtype=np.uint32) ^ np.uint32(0xFFFFFFFF)


PARTS, STARTS = _position_table()


def _moved(state: int) -> int:
    """A checksum's state after REACH more zero bytes."""
    return int(
        PARTS[(REACH - 1) * 256 + (state & 255)]
        ^ PARTS[(REACH - 2) * 256 + (state >> 8 & 255)]
        ^ PARTS[(REACH - 3) * 256 + (state >> 16 & 255)]
        ^ PARTS[(REACH - 4) * 256 + (state >> 24)]
    )


def span_checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of many non-empty spans of ``data`` (bytes), which may overlap.

    Each byte's part comes from the position table and the parts of a span are
    combined by exclusive or. A span longer than the table is cut into blocks from
    its end, and the state after each block moves on over the next.
    """
    blocks = -(-lengths // REACH)
    first = np.cumsum(blocks) - blocks
    span = np.repeat(np.arange(len(lengths)), blocks)
    after = (blocks + first)[span] - 1 - np.arange(len(span))
    ends = (starts + lengths)[span] - after * REACH
    sizes = ends - np.maximum(starts[span], ends - REACH)
    parts = np.empty(len(span), dtype=np.uint32)
    for low in range(0, len(span), BLOCKS):
        end, size = ends[low : low + BLOCKS], sizes[low : low + BLOCKS]
        heads = np.cumsum(size) - size
        distance = np.repeat(heads + size, size) - np.arange(size.sum()) - 1
        byte = data[np.repeat(end, size) - distance - 1]
        parts[low : low + BLOCKS] = np.bitwise_xor.reduceat(PARTS[distance * 256 + byte], heads)
    found = parts[first] ^ STARTS[sizes[first]]
    for i in np.flatnonzero(blocks > 1).tolist():
        state = int(found[i])
        for part in parts[first[i] + 1 : first[i] + blocks[i]].tolist():
            state = _moved(state) ^ part
        found[i] = state
    return found ^ np.uint32(0xFFFFFFFF)


def _gathered(texts: pa.Array) -> Iterator[tuple[bytes, list[int]]]:
    """The words of some texts with one space between them, and the words of each text."""
    lines, counts, size = [], [], 0
    for text in texts:
        words = (text.as_py() or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
        counts.append(len(words))
        if words:
            lines.append(b" ".join(words))
            size += len(lines[-1])
        if size >= GATHERED:
            yield b" ".join(lines), counts
            lines, counts, size = [], [], 0
    if counts:
        yield b" ".join(lines), counts


def text_features(texts: pa.Array, buckets: int, most_words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts at a time: words of each, and the text and bucket of every feature.

    Words are letters, digits and characters beyond ASCII, with A-Z in lower case;
    features are all runs of up to ``most_words`` of them, joined by one space.
    """
    for line, counts in _gathered(texts):
        counts = np.array(counts)
        owner, data = np.repeat(np.arange(len(counts)), counts), np.frombuffer(line, dtype=np.uint8)
        spaces = np.flatnonzero(data == 32)
        starts, ends = np.r_[0, spaces + 1], np.r_[spaces, len(data)]
        of, found = [], []
        for more in range(min(most_words, len(owner))):
            last = np.arange(more, len(owner))
            last = last[owner[last] == owner[last - more]]
            if len(last):
                sums = span_checksums(data, starts[last - more], ends[last] - starts[last - more])
                of.append(owner[last])
                found.append((sums % np.uint32(buckets)).astype(np.int64))
        none = np.zeros(0, dtype=np.int64)
        yield counts, np.concatenate(of or [none]), np.concatenate(found or [none])


def bucket_counts(texts: DataFrame, buckets: int, most_words: int) -> np.ndarray:
    """Features in each bucket over a single column of texts; every task adds up its own first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, found in text_features(batch.column(0), buckets, most_words):
                total += np.bincount(found, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "features"])

    counts = np.zeros(buckets, dtype=np.int64)
    sums = texts.mapInArrow(count, "bucket long, features long").groupBy("bucket").agg(F.sum("features"))
    for bucket, features in sums.collect():
        counts[bucket] = features
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratios = [(t + 1.0) * all_corpus / ((s + 1.0) * all_target) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([floor(1000 * log(r)) for r in ratios], dtype=np.int64)


def _weighted(docs: DataFrame, gains: np.ndarray, most_words: int) -> DataFrame:
    """doc_id, words, n_features and weight of (doc_id, text)."""

    @F.arrow_udf("struct<words: bigint, n_features: bigint, weight: bigint>")
    def weigh(texts: pa.Array) -> pa.Array:
        columns: list[list[np.ndarray]] = [[], [], []]
        for words, of, found in text_features(texts, len(gains), most_words):
            features = np.bincount(of, minlength=len(words))
            # Sums of whole numbers below 2**53 are exact in doubles.
            total = np.bincount(of, weights=gains[found], minlength=len(words)).astype(np.int64)
            for column, values in zip(columns, (words, features, total // np.maximum(features, 1))):
                column.append(values)
        joined = [pa.array(np.concatenate(c) if c else [], pa.int64()) for c in columns]
        return pa.StructArray.from_arrays(joined, names=["words", "n_features", "weight"])

    return docs.select("doc_id", weigh.asNondeterministic()("text").alias("w")).select("doc_id", "w.*")


def ranked_draw(scored: DataFrame, eligible: str, percent: int) -> DataFrame:
    """Adds ``rank`` to the highest ``percent`` of the eligible rows by ``score``, null elsewhere.

    Equal scores go by ``doc_id``, null last. Scores are whole numbers within some
    hundred thousand of zero, so the count of rows at each score is a small table.
    Rows are ordered only among those with the same score, which noise spreads.
    """
    counts = dict(scored.where(eligible).groupBy("score").count().collect())
    drawn, before, starts = sum(counts.values()) * percent // 100, 0, []
    for score in sorted(counts, reverse=True):
        if before >= drawn:
            break
        starts.append((score, before))
        before += counts[score]
    if not starts:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    high = F.expr(eligible) & (F.col("score") >= starts[-1][0])
    above = F.broadcast(scored.sparkSession.createDataFrame(starts, "score long, _above long"))
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id")))
    top = scored.where(high).join(above, "score").withColumn("rank", F.col("_above") + place)
    top = top.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).select(*scored.columns, "rank")
    return top.union(scored.where(~high).withColumn("rank", F.lit(None).cast("long")))


def resampled_to_target(
    docs: DataFrame,
    target: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    target_column: str = "text",
    most_words: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
    percent: int = 10,
    seed: int = 2024,
) -> DataFrame:
    """Draws ``percent`` of the documents of ``least_words`` words or more.

    One row per document: doc_id, n_features, weight, score and rank (1 is the
    first one drawn, null those not drawn). Null and empty texts have no features,
    weight 0, and are drawn only if ``least_words`` is 0. Rows that share an id get
    the same noise, null ids that of an empty id. An empty table gives an empty one,
    and without target texts all words count as equally rare in the target.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    corpus = bucket_counts(texts.select("text"), buckets, most_words)
    gains = bucket_gains(corpus, bucket_counts(target.select(target_column), buckets, most_words))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    scored = _weighted(texts, gains, most_words).withColumn("score", F.col("weight") + noise)
    ranked = ranked_draw(reliable_checkpoint(scored), f"words >= {int(least_words)}", percent)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
