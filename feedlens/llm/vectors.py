"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree cuts the vectors in two again and again, each time by their place
along a random direction. Vectors near a cut go to both sides. Vectors that
share a leaf of any tree are compared, and links join them to components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.groups import connected_components, in_cells, into_cells, join_sets, runs
from feedlens.session import reliable_checkpoint


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cut_of(cut: np.ndarray, node: np.ndarray, level: int) -> np.ndarray:
    """The cut of each node, or of its ancestor if the level has fewer cuts than nodes."""
    return cut[node >> (level - (len(cut).bit_length() - 1))]


@dataclass(frozen=True)
class Forest:
    """Random-projection trees. ``directions`` has one row for each tree and level.

    ``cuts[t][level]`` holds, for every node of the level, the places between
    which vectors go to both sides. Below the last fitted level a node uses the cut of
    its ancestor there, along the deeper level's direction.
    """

    directions: np.ndarray
    cuts: list[list[np.ndarray]]

    def leaves(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``units`` and their leaves; a row has at least one in each tree."""
        rows, leaves = [], []
        for tree, levels in enumerate(self.cuts):
            row, node = np.arange(len(units)), np.zeros(len(units), dtype=np.int64)
            for level, cut in enumerate(levels):
                place = units @ self.directions[tree, level]
                low, high = _cut_of(cut, node, level).T
                left, right = place[row] <= high, place[row] >= low
                row, node = np.r_[row[left], row[right]], np.r_[2 * node[left], 2 * node[right] + 1]
            rows.append(row)
            leaves.append((tree << 48) + node)
        return np.concatenate(rows), np.concatenate(leaves)

    def together(self, units: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Whether ``units[i]`` and ``others[i]`` share a node, by tree, depth and i."""
        met = np.zeros((len(self.cuts), len(self.cuts[0]) + 1, len(units)), dtype=bool)
        for tree, levels in enumerate(self.cuts):
            row, node = np.arange(len(units)), np.zeros(len(units), dtype=np.int64)
            met[tree, 0] = True
            for level, cut in enumerate(levels):
                places = units @ self.directions[tree, level], others @ self.directions[tree, level]
                low, high = _cut_of(cut, node, level).T
                left, right = np.maximum(*places)[row] <= high, np.minimum(*places)[row] >= low
                row, node = np.r_[row[left], row[right]], np.r_[2 * node[left], 2 * node[right] + 1]
                met[tree, level + 1, row] = True
        return met

    def cut_off(self, levels: int) -> Forest:
        """The same trees with their first ``levels`` levels only."""
        return Forest(self.directions[:, : max(1, levels)], [own[:levels] for own in self.cuts])

    def beside(self, other: Forest) -> Forest:
        return Forest(np.concatenate([self.directions, other.directions]), self.cuts + other.cuts)


def grow_forest(
    sample: np.ndarray, levels: int, trees: int, spill: float, seed: int, least: int = 32, near: float = 0.0
) -> Forest:
    """Fits the cuts to the medians of a sample of unit vectors.

    The share ``spill`` of a node's vectors, those nearest to its median, goes
    to both sides. Nodes with fewer than ``least`` sampled vectors end the
    fitted levels; deeper ones cut the vectors of these nodes along new directions, so
    tight clusters are divided too. A node stays whole where two of its vectors typically lie
    within ``near`` of each other: a cut would part neighbours, not strangers.
    """
    draw = np.random.default_rng(seed)
    directions = draw.standard_normal((trees, max(1, levels), sample.shape[1]))
    share = [0.5 - spill / 2, 0.5 + spill / 2]
    cuts = []
    for tree in range(trees):
        node, fitted, own = np.zeros(len(sample), dtype=np.int64), 0, []
        for level in range(levels):
            place = sample @ directions[tree, level]
            cut = np.tile(np.quantile(place, share), (1 << fitted, 1))
            members = np.bincount(node, minlength=1 << fitted)
            ordered, starts, some = place[np.lexsort((place, node))], np.cumsum(members) - members, members > 0
            for side, part in enumerate(share):
                cut[some, side] = ordered[(starts + np.rint(part * (members - 1)).astype(np.int64))[some]]
            mean, square = (np.bincount(node, x, 1 << fitted) / np.maximum(members, 1) for x in (place, place**2))
            cut[some & (2 * (square - mean**2) < near**2)] = np.inf
            own.append(cut)
            if len(sample) >> (fitted + 1) >= least:
                node, fitted = 2 * node + (place > cut[node].mean(axis=1)), fitted + 1
        cuts.append(own)
    return Forest(directions, cuts)


def _partners(units: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    """For each unit vector another one at exactly the given cosine, on the way to a third,
    so that partners lie where the vectors do."""
    aside = np.roll(units, 1, axis=0) + 1e-6 * np.random.default_rng(seed).standard_normal(units.shape)
    aside -= (aside * units).sum(axis=1, keepdims=True) * units
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    return cosine * units + np.sqrt(1 - cosine**2) * aside


def fit_forest(
    sample: np.ndarray,
    rows: int,
    levels: int,
    trees: int,
    spill: float,
    least_cosine: float,
    seed: int,
    cell_rows: int = 2000,
    least_met: float = 0.999,
) -> Forest:
    """A forest in which the share ``least_met`` of pairs at ``least_cosine`` meet.

    The closer together the vectors lie, the more cuts part near pairs. The share
    is measured on sampled vectors and partners made for them. There are at
    least ``trees`` trees, and more until enough pairs meet. The depth, at most
    ``levels``, and the overlap, at most ``spill``, are those with the least work for
    ``rows`` vectors: deep trees have small leaves, but more of them are needed, and a
    wide overlap at every level makes their leaves large again. If the trees planned
    for a depth fall short, it gives way, down to one leaf that holds all.
    """
    near = float(np.sqrt(max(0.0, 2 - 2 * least_cosine)))
    grow = lambda number, overlap: grow_forest(sample, levels, trees, overlap, seed + number, near=near)
    # Cuts suit the vectors they were fitted to, so others tell how many pairs meet.
    units, sample = (sample[: len(sample) // 4], sample[len(sample) // 4 :]) if len(sample) >= 400 else (sample, sample)
    others = _partners(units, least_cosine, seed)

    def trees_for(met: np.ndarray, depth: int) -> int:
        missed = 1 - met[:trees, depth].mean()
        return trees if missed <= 0 else max(trees, int(np.ceil(np.log(1 - least_met) / np.log(min(missed, 1 - 1e-6)))))

    def work(forest: Forest, met: np.ndarray, depth: int) -> float:
        row, leaf = forest.cut_off(depth).leaves(units)
        sizes = np.unique(leaf, return_counts=True)[1]
        # A sampled vector stands for many, but is no mate of its own.
        mates = (sizes * (sizes - 1)).sum() / sizes.sum() * rows / len(units)
        return trees_for(met, depth) * len(row) / trees * (cell_rows + mates)

    plans = []
    for overlap in (spill, spill / 2, spill / 4):
        forest = grow(0, overlap)
        met = forest.together(units, others)
        least, depth = min((work(forest, met, d), -d) for d in range(levels + 1))
        plans.append((least, len(plans), overlap, -depth, forest, met))
    *_, overlap, depth, forest, met = min(plans)
    while met[:, depth].any(axis=0).mean() < least_met:
        if len(forest.cuts) < 2 * trees_for(met, depth):
            more = grow(len(forest.cuts), overlap)
            forest, met = forest.beside(more), np.concatenate([met, more.together(units, others)])
        else:
            depth -= 1
    return forest.cut_off(depth) if depth else grow_forest(sample, 0, 1, spill, seed)


def _valid(vector, dimension: int):
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (F.size(vector) == dimension) & finite & F.exists(vector, lambda x: x != 0)


def near_duplicate_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    least_cosine: float = 0.95,
    trees: int = 6,
    spill: float = 0.12,
    leaf_rows: int = 1000,
    sample_rows: int = 20_000,
    cell_rows: int = 2000,
    seed: int = 13,
) -> DataFrame:
    """Links vectors with a cosine of at least ``least_cosine``.

    One row per vector: vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable), kept (the two are equal). The trees
    find the components; all vectors of a component are then compared, so a
    link that no leaf held still counts. There are at least ``trees`` trees, and
    more where the vectors lie close together. Cuts are fitted to at most about
    ``sample_rows`` vectors; all vectors are indexed. Vectors that are null,
    zero, not finite, or of another length than most link with nothing.
    """
    rows = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    common = rows.where("size(vector) > 0").groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    alone = rows.select(
        "vec_id",
        F.lit(0).cast("long").alias("n_links"),
        F.col("vec_id").alias("component_id"),
        F.col("vec_id").isNotNull().alias("kept"),
    )
    if common is None:
        return alone
    # Copies of one vector go through the forest as one.
    distinct = reliable_checkpoint(
        rows.where(_valid(F.col("vector"), common.d) & F.col("vec_id").isNotNull())
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    n = distinct.count()
    if not n:
        return alone
    chance = F.pmod(F.xxhash64(F.lit(seed), "node"), F.lit(1 << 30)) / (1 << 30)
    sampled = distinct.where(chance < sample_rows / n).select("vector").toPandas()["vector"]
    sample = _units(np.stack(sampled)) if len(sampled) else np.zeros((1, common.d))
    levels = (n // leaf_rows).bit_length()
    forest = fit_forest(sample, n, levels, trees, spill, least_cosine, seed, cell_rows)

    @F.arrow_udf("array<long>")
    def leaves_of(batch: pa.Array) -> pa.Array:
        units = _units(batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1))
        row, leaf = forest.leaves(units)
        order = np.argsort(row, kind="stable")
        ends = np.cumsum(np.bincount(row, minlength=len(batch)))
        return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(leaf[order]))

    def similar(units: np.ndarray, others: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        for start in range(0, len(units), 512):
            yield start, units[start : start + 512] @ others.T >= least_cosine

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, nodes, values in runs(batches, 3):
            units, lowest = _units(values), np.arange(len(nodes))
            for start, near in similar(units, units):
                a, b = np.nonzero(near)
                join_sets(lowest, a + start, b)
            moved = np.flatnonzero(lowest != np.arange(len(nodes)))
            if len(moved):
                yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[lowest[moved]])], ["a", "b"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, low, high, part, nodes, copies, values in runs(batches, 3):
            units, links = _units(values), np.zeros(len(nodes), dtype=np.int64)
            for start, near in similar(units, units):
                at = slice(start, start + len(near))
                near[np.arange(len(near)), np.arange(start, start + len(near))] = False
                if low[0] != high[0]:  # pairs within a part meet in the part's own cell
                    near &= part[at, None] != part[None, :]
                links[at] = near @ copies
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links)], ["node", "links"])

    # Each vector meets the others of its leaves once per leaf.
    in_leaves = distinct.select(F.explode(leaves_of("vector")).alias("leaf"), "node", "vector")
    cells = in_cells(into_cells(in_leaves, ["leaf"], "node", cell_rows), ["leaf"])
    linked = cells.select("leaf", "low", "high", "node", "vector").mapInArrow(link, "a long, b long")
    components = connected_components(linked)
    members = distinct.join(components, "node").select("component", "node", "copies", "vector")
    meeting = in_cells(into_cells(members, ["component"], "node", cell_rows), ["component"])
    links = (
        meeting.select("component", "low", "high", "part", "node", "copies", "vector")
        .mapInArrow(count, "node long, links long")
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    known = distinct.join(components, "node", "left").join(links, "node", "left")
    known = known.select("vector", "copies", "links", F.coalesce("component", "node").alias("component_id"))
    found = rows.where("vec_id is not null").join(known, "vector", "left")
    return found.select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id")).union(alone.where("vec_id is null"))
