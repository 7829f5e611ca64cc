"""Comparing the members of groups with each other, and joining what links them.

Groups are cut into cells of bounded size, cells reach Python sorted and in
Arrow batches, and the links found in a cell leave it as one row per member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import reliable_checkpoint


def into_cells(rows: DataFrame, group: list[str], member: str, limit: int) -> DataFrame:
    """Deals the rows of each group of two or more to cells that hold all pairs.

    A group of up to ``limit`` rows is one cell. A larger one is cut into parts
    by a hash of ``member``, with a cell for every two parts, so that each pair
    of rows meets in a cell of about 2 * ``limit`` rows at most. Adds ``part``
    and the cell's two parts, ``low`` and ``high``. Groups of one are left out.
    """
    counted = rows.withColumn("_size", F.count("*").over(Window.partitionBy(*group))).where("_size > 1")
    parts = F.ceil(F.col("_size") / F.lit(limit)).cast("int")
    dealt = counted.withColumn("_parts", parts).withColumn(
        "part", F.pmod(F.xxhash64(member), F.col("_parts")).cast("int")
    )
    return (
        dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .withColumn("low", F.least("part", "_other"))
        .withColumn("high", F.greatest("part", "_other"))
        .drop("_size", "_parts", "_other")
    )


def in_cells(cells: DataFrame, group: list[str]) -> DataFrame:
    """Brings the rows of each cell together, one cell after the other."""
    keys = [*group, "low", "high"]
    return cells.repartition(*keys).sortWithinPartitions(*keys)


def _column(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
    return values.to_numpy(zero_copy_only=False)


def runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[np.ndarray]]:
    """The columns of each run of rows that agree in the first ``keys`` columns."""
    held: list[np.ndarray] | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [_column(c) for c in batch.columns]
        if held is not None:
            columns = [np.concatenate(pair) for pair in zip(held, columns)]
        changes = np.zeros(len(columns[0]) - 1, dtype=bool)
        for key in columns[:keys]:
            changes |= key[1:] != key[:-1]
        starts = [0, *(np.flatnonzero(changes) + 1).tolist()]
        for start, end in zip(starts, starts[1:]):
            yield [c[start:end] for c in columns]
        held = [c[starts[-1] :] for c in columns]
    if held is not None:
        yield held


def join_sets(lowest: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the sets of positions ``a[i]`` and ``b[i]`` in place.

    ``lowest`` holds for every position the smallest position of its set.
    """
    while True:
        low, high = np.minimum(lowest[a], lowest[b]), np.maximum(lowest[a], lowest[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(lowest, high[apart], low[apart])
        while not np.array_equal(lowest, lowest[lowest]):
            lowest[:] = lowest[lowest]


def look_up(
    rows: DataFrame, found: DataFrame, key: list[str], count: str, how: str = "inner", most_common: int = 1000
) -> DataFrame:
    """Joins each row with the one row of ``found`` that has its key.

    ``count`` is the column of ``found`` with the number of rows for a key. The
    ``most_common`` keys are broadcast, as many rows and no more; so of the keys that are
    shuffled, none has more than one in ``most_common`` of all rows. Both inputs are read
    repeatedly and should be stored.
    """
    top = F.broadcast(found.orderBy(F.desc(count), *key).limit(most_common))
    rest = rows.join(F.broadcast(top.select(*key)), key, "left_anti")
    return rows.join(top, key).unionByName(rest.join(found, key, how))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (columns a, b of type long).

    A component's name is its smallest node. Every step hangs a node and its
    neighbours on the smallest of them, until each component is a star; the number of
    steps grows with the logarithm of the longest chain. Each step ends in a reliable
    checkpoint.
    """

    def hang(edges: DataFrame) -> DataFrame:
        # Stored apart from the join, so that Spark can split a node with very many neighbours.
        smallest = reliable_checkpoint(edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m")))
        moved = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return moved.union(smallest.select("a", F.col("m").alias("b"))).where("a > b").distinct()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    # The first step reads the links several times, and finding them is most of the work.
    edges = reliable_checkpoint(edges)
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = reliable_checkpoint(hang(hang(both)))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
