"""A Merkle tree over a dataset, with a witness for every row.

Each row's digest is a leaf. Three nodes at a time become the digest of their
digests, first within a source and then over the sources, up to one root. A
row's witness holds the siblings on its way to the root, so a copy of the row can
be checked against the root alone.

Leaves are appended in order to blocks that end on whole subtrees. Nodes wait in
open subtrees with the witnesses below them, and each completed run of siblings
extends those witnesses. The blocks' roots are then appended to further blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import reliable_checkpoint

#: Nodes that become one.
RUN = 3
DIGEST = 32
#: Rows that leave Python together.
BATCH = 4096


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields: each ``-`` if null, else its bytes' number, ``:`` and the value."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def joined_digest(digests: list[bytes]) -> bytes:
    """SHA-256 of some digests written as hexadecimal text, one after the other."""
    return sha256(b"".join(digests).hex().encode()).digest()


class OpenSubtrees:
    """Appends leaves to a tree of ``height`` levels and keeps their witnesses.

    A witness is a sequence of steps, one per level: the node's place among its
    siblings, their number, and their digests from left to right.
    """

    def __init__(self, height: int) -> None:
        self.waiting: list[list[tuple[bytes, int, int]]] = [[] for _ in range(height)]
        self.witnesses: list[list[bytes]] = []
        self.root = b""

    def append(self, leaf: bytes) -> None:
        self.witnesses.append([])
        self._place(0, leaf, len(self.witnesses) - 1, len(self.witnesses))

    def finish(self) -> bytes:
        """Completes what is still open, and returns the root."""
        for level, run in enumerate(self.waiting):
            if run:
                self._complete(level)
        return self.root

    def _place(self, level: int, digest: bytes, first: int, end: int) -> None:
        if level == len(self.waiting):
            self.root = digest
            return
        self.waiting[level].append((digest, first, end))
        if len(self.waiting[level]) == RUN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run = self.waiting[level][:]
        self.waiting[level].clear()
        digests = [digest for digest, *_ in run]
        for place, (_, first, end) in enumerate(run):
            step = bytes([place, len(run) - 1]) + b"".join(digests[:place] + digests[place + 1 :])
            for witness in self.witnesses[first:end]:
                witness.append(step)
        self._place(level + 1, joined_digest(digests), run[0][1], run[-1][2])


def steps(witness: bytes) -> Iterator[tuple[int, list[bytes]]]:
    """Each level's place among the siblings and their digests."""
    at = 0
    while at < len(witness):
        place, siblings = witness[at], witness[at + 1]
        at += 2
        yield place, [witness[at + i * DIGEST : at + (i + 1) * DIGEST] for i in range(siblings)]
        at += siblings * DIGEST


def folded(leaf: bytes, witness: bytes) -> bytes:
    """The root that a leaf and its witness lead to."""
    for place, siblings in steps(witness):
        leaf = joined_digest([*siblings[:place], leaf, *siblings[place:]])
    return leaf


def _levels(nodes: int) -> int:
    """Levels from so many nodes to one."""
    height = 0
    while RUN**height < nodes:
        height += 1
    return height


def in_order(rows: DataFrame, tree: str, *order: str | Column) -> DataFrame:
    """Adds ``place``, counted from 0 in each tree, and the tree's ``size``.

    Rows are laid out over the cluster in order; a table with the number of each
    tree's rows in each partition gives the place where a partition begins.
    """
    laid = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    laid = reliable_checkpoint(
        laid.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row"))
    )
    here = laid.groupBy(tree, "_part").agg(F.count("*").alias("_rows"), F.min("_row").alias("_first"))
    whole = Window.partitionBy(tree)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = here.select(
        tree,
        "_part",
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias("size"),
    )
    placed = laid.join(begins, [tree, "_part"]).withColumn("place", F.col("_row") + F.col("_shift"))
    return placed.drop("_part", "_row", "_shift")


def _block_witnesses(nodes: DataFrame, levels: int) -> DataFrame:
    """Adds ``steps``, each node's witness up to its block's root, and ``top``, that root,
    in the first row of a block. ``nodes`` has tree, place, size and digest."""
    block_rows = RUN**levels

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, witnesses, tops, block = [], [], [], None

        def close() -> None:
            root = block.finish()
            tops.extend([root, *[None] * (len(block.witnesses) - 1)])
            witnesses.extend(b"".join(w) for w in block.witnesses)

        def taken() -> pa.RecordBatch:
            whole = pa.concat_batches(rows)
            arrays = [*whole.columns, pa.array(witnesses, pa.binary()), pa.array(tops, pa.binary())]
            rows.clear(), witnesses.clear(), tops.clear()
            return pa.RecordBatch.from_arrays(arrays, names=[*whole.schema.names, "steps", "top"])

        for batch in batches:
            places = batch.column("place").to_numpy()
            # Blocks are whole and start at multiples of their size.
            cuts = np.union1d(np.flatnonzero(places % block_rows == 0), [0, len(places)])
            for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                if places[start] % block_rows == 0:
                    if block is not None:
                        close()
                        if len(witnesses) >= BATCH:
                            yield taken()
                    block = OpenSubtrees(min(levels, _levels(batch.column("size")[start].as_py())))
                part = batch.slice(start, end - start)
                rows.append(part)
                for digest in part.column("digest"):
                    block.append(digest.as_py())
        if block is not None:
            close()
            yield taken()

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    block = F.floor(F.col("place") / block_rows)
    dealt = nodes.repartition("tree", block).sortWithinPartitions("tree", "place")
    return dealt.mapInArrow(grow, f"{schema}, steps binary, top binary")


def witnessed(nodes: DataFrame, levels: int = 7) -> DataFrame:
    """Adds ``witness``, up to the root of the node's tree, and that ``root``.

    ``nodes`` has tree, place (from 0), size (of the tree) and digest, and may have
    other columns. No task holds more than a block of 3 ** ``levels`` nodes.
    """
    block_rows = RUN**levels
    grown = reliable_checkpoint(_block_witnesses(nodes, levels))
    tops = grown.where("top is not null").select(
        "tree",
        F.floor(F.col("place") / block_rows).alias("place"),
        F.ceil(F.col("size") / block_rows).alias("size"),
        F.col("top").alias("digest"),
    )
    if (grown.agg(F.max("size")).first()[0] or 0) > block_rows:
        above = witnessed(tops, levels)
    else:
        above = tops.select("tree", "place", F.lit(b"").alias("witness"), F.col("digest").alias("root"))
    above = above.select("tree", F.col("place").alias("_block"), F.col("witness").alias("_more"), "root")
    joined = grown.withColumn("_block", F.floor(F.col("place") / block_rows)).join(above, ["tree", "_block"])
    return joined.withColumn("witness", F.concat("steps", "_more")).drop("_block", "_more", "steps", "top")


def merkle_manifest(
    docs: DataFrame,
    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
    source_column: str = "source",
    id_column: str = "doc_id",
    also: tuple[str, ...] = (),
    levels: int = 7,
) -> DataFrame:
    """One row per document: doc_id, leaf, subroot (of its source), root, witness
    and the columns in ``also``. Digests are binary.

    Within a source, documents are in the order of their ids, null first, and then of
    their leaves; sources are in the order of their bytes, null first. Null fields
    differ from empty ones. An empty table gives an empty one.
    """
    leaves = docs.select(
        # A null source comes before an empty one.
        F.coalesce(F.concat(F.lit("="), F.col(source_column)), F.lit("")).alias("tree"),
        F.col(id_column).alias("doc_id"),
        row_digest(*[F.col(f) for f in fields]).alias("digest"),
        *also,
    )
    # Stored first, so that laying them out in order does not hash all texts twice.
    rows = witnessed(in_order(reliable_checkpoint(leaves), "tree", "doc_id", "digest"), levels)
    roots = rows.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("digest"))
    sources = reliable_checkpoint(witnessed(in_order(roots, "tree", "source"), levels))
    upper = sources.select(
        F.col("source").alias("tree"), F.col("witness").alias("_more"), F.col("root").alias("_all")
    )
    return rows.join(upper, "tree").select(
        "doc_id",
        F.col("digest").alias("leaf"),
        F.col("root").alias("subroot"),
        F.col("_all").alias("root"),
        F.concat("witness", "_more").alias("witness"),
        *also,
    )


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that each leaf leads to; it is the manifest's only if the row is unchanged."""

    @F.arrow_udf("binary")
    def fold(leaves: pa.Array, witnesses: pa.Array) -> pa.Array:
        pairs = zip(leaves.to_pylist(), witnesses.to_pylist())
        return pa.array([folded(leaf, witness) for leaf, witness in pairs], pa.binary())

    return fold(leaf, witness)


def proof_digest(witness: Column) -> Column:
    """SHA-256 over all siblings of a witness, from the lowest level up."""

    @F.arrow_udf("binary")
    def digest(witnesses: pa.Array) -> pa.Array:
        siblings = ([s for _, level in steps(w) for s in level] for w in witnesses.to_pylist())
        return pa.array([joined_digest(s) for s in siblings], pa.binary())

    return digest(witness)


def checked_copies(docs: DataFrame, copy_column: str, text_column: str = "text", **options) -> DataFrame:
    """Checks copies of the texts against the manifest of the documents.

    ``copy_column`` holds each document's text as it is elsewhere. One row per document,
    with digests in hexadecimal: doc_id, leaf, subroot, root, proof_sha256 (of its
    siblings), folded_root (where the copy leads) and verified.
    """
    fields = options.pop("fields", ("doc_id", "source", "lang", "n_chars", "text"))
    copied = row_digest(*[F.col(copy_column if f == text_column else f) for f in fields])
    found = merkle_manifest(docs.withColumn("_copied", copied), fields, also=("_copied",), **options)
    reached = found.withColumn("_reached", folded_root(F.col("_copied"), F.col("witness")))
    text = lambda c: F.lower(F.hex(c))
    return reached.select(
        "doc_id",
        text("leaf").alias("leaf"),
        text("subroot").alias("subroot"),
        text("root").alias("root"),
        text(proof_digest(F.col("witness"))).alias("proof_sha256"),
        text("_reached").alias("folded_root"),
        (F.col("_reached") == F.col("root")).alias("verified"),
    )
