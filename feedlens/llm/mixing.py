"""Mixing sources to target weights by Sainte-Lague apportionment.

Blocks of equal size are dealt to sources, and within each source to its
shards, by highest quotients. Each shard then takes its whole number of blocks
from a seeded place on in its documents, which lie in seeded random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.frames import with_single_row
from feedlens.session import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Adds ``target`` to one row per source (source, source_size).

    Sources in order, null last, have the given weights in turn. They share
    ``share`` of all sizes by weight; none gets over ``most`` times its size, and
    what that leaves over is shared anew. A source is capped as long as its size
    per weight is under the level that the others would reach, so one pass over
    the sources in that order finds all capped ones.
    """
    # Sorting puts strings in order of their UTF-8 bytes, which is that of code points.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(place, F.lit(len(weights))) + 1))
    limits = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levelled = limits.withColumn("level", left / weights_left)
    free = F.col("limit") > F.col("level") * F.col("weight")
    return levelled.withColumn("level", F.max(F.when(free, F.col("level"))).over(every)).select(
        "source",
        "source_size",
        F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.col("limit")).alias("target"),
    )


def apportion(parties: DataFrame, votes: str, seats: str, within: list[str], into: str) -> DataFrame:
    """Deals ``seats`` to parties by the highest quotients votes / (1, 3, 5, ...).

    ``seats`` is a column with one value for all parties that agree in
    ``within``. Most seats follow from a quotient that certainly wins; the rest,
    at most one for each party on average, are dealt by rank. Parties without
    votes get none. Ties fall by the order of a hash, the same in every run.
    """
    group = Window.partitionBy(*within)
    voting = parties.where(F.col(votes) > 0)
    n, total = F.count("*").over(group), F.sum(votes).over(group)
    # Every quotient of at least ``sure`` wins: fewer than ``seats`` reach it.
    sure = F.when(2 * F.col(seats) > n, 2 * total / (2 * F.col(seats) - n))
    counted = voting.withColumn("_n", n).withColumn("_total", total).withColumn("_sure", sure)
    won = counted.withColumn("_won", F.coalesce(F.floor(F.col(votes) / F.col("_sure") + 0.5), F.lit(0)))
    open_seats = F.col(seats) - F.sum("_won").over(group)
    most = F.ceil(F.col("_n") * F.col(votes) / F.col("_total")) + 1
    bids = won.withColumn("_open", open_seats).withColumn("_next", F.explode(F.sequence(F.lit(1), most)))
    quotient = F.col(votes) / (2 * (F.col("_won") + F.col("_next")) - 1)
    columns = parties.columns
    rank = F.row_number().over(group.orderBy(quotient.desc(), F.xxhash64(*columns), "_next"))
    dealt = bids.withColumn("_rank", rank).groupBy(*columns).agg(
        (F.first("_won") + F.count_if(F.col("_rank") <= F.col("_open"))).cast("long").alias(into)
    )
    return dealt.union(parties.where(F.coalesce(F.col(votes), F.lit(0)) <= 0).withColumn(into, F.lit(0).cast("long")))


def _overlap(start: Column, end: Column, low: Column, high: Column) -> Column:
    return F.greatest(F.lit(0.0), F.least(end, high) - F.greatest(start, low))


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 32,
    shard_rows: int = 20_000,
    seed: int = 7,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """How many words of every document the mix takes, repeats counted.

    Returns doc_id, size, source_size, target, taken, and the columns ``also``,
    which tell apart documents that share an id. Sizes are words between
    ASCII white space, null texts have none. A null source is a source of its
    own. Shards hold ``shard_rows`` documents of all sources together on average.
    """
    # Texts are read once; all that follows works on their sizes.
    rows = reliable_checkpoint(
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.col(source_column).alias("source"),
            word_count(F.col(text_column)).alias("size"),
            *also,
        )
    )
    counts = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"))
    shards = F.greatest(F.lit(1), F.ceil(F.sum("_rows") / F.lit(shard_rows))).alias("_shards")
    order = F.xxhash64(F.lit(seed), "doc_id")
    dealt = (
        with_single_row(rows, counts.agg(shards))
        .withColumn("shard", F.pmod(order, F.col("_shards")))
        .drop("_shards")
        # A null source gets a key that joins; "s" keeps it apart from a real one.
        .withColumn("key", F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")))
    )
    cells = (
        dealt.groupBy("key", "shard")
        .agg(F.sum("size").alias("cell_size"))
        .withColumn("blocks", F.greatest(F.lit(1), F.round(F.col("cell_size") / block_words)).cast("long"))
        .withColumn("votes", F.when(F.col("cell_size") > 0, F.col("blocks")).otherwise(0))
    )
    targets = capped_targets(counts.select("source", "source_size"), weights, share, most).withColumn(
        "key", F.coalesce(F.concat(F.lit("s"), "source"), F.lit(""))
    )
    total = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    sources = apportion(
        targets.select("key", "source_size", "target").withColumn("house", total), "target", "house", [], "seats"
    )
    quotas = apportion(
        cells.join(sources.drop("house"), "key"), "votes", "seats", ["key"], "quota"
    ).withColumn("quota", F.least(F.col("quota"), (most * F.col("blocks")).cast("long")))
    line = Window.partitionBy("key", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size", *also)
    lined = dealt.withColumn("end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    start = F.col("end") - F.col("size")
    # From block ``first`` on, ``part`` blocks are taken once more than the others; they may run past the end.
    length = F.col("cell_size") / F.col("blocks")
    first = F.pmod(F.xxhash64(F.lit(seed + 2), "key", "shard"), F.col("blocks"))
    low, high = F.ceil(first * length), F.ceil((first + F.pmod("quota", "blocks")) * length)
    turned = _overlap(start, F.col("end"), low, high) + _overlap(
        start + F.col("cell_size"), F.col("end") + F.col("cell_size"), low, high
    )
    taken = F.floor(F.col("quota") / F.col("blocks")) * F.col("size") + turned
    return lined.join(quotas, ["key", "shard"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.when(F.col("size") > 0, taken).otherwise(0).cast("long").alias("taken"),
        *also,
    )
