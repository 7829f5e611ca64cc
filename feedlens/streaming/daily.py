"""Structured Streaming forms of the daily tables.

All jobs read event files as they land (in arrival order) and keep a
partitioned table current, late rows included. Each micro-batch is handled in
``foreachBatch``:

1. the batch's counts (or pieces of sessions) are added to the latest earlier state of each day it
   touches and stored as that day's state as of this batch, so a batch reads one
   state per touched day, however many batches came before;
2. the touched days of the output table are computed from their new states, and
   only those day partitions are replaced.

A batch replayed after a failure starts from the same earlier states and
overwrites its own, so it is never counted twice. Progress is the stream's
checkpoint; a restart resumes after the last committed batch. A stream with a new
checkpoint reads all files again and starts from states of its own. No watermark
drops late rows: a row counts on its event day whenever it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.dates import utc_date
from feedlens.operators import activity as A
from feedlens.operators import product as P
from feedlens.operators import sessions
from feedlens.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA, SLICE_SCHEMA
from feedlens.sources.tables import (
    ensure_slice_table,
    ensure_table,
    overwrite_partitions,
    path_exists,
)

FEED_DAILY_COLUMNS = ["event_date", "dau", "views", "likes"]
SESSION_COLUMNS = ["user_id", "session_start", "session_end", "events", "views", "likes", "messages"]


def _landing_stream(spark: SparkSession, path: str, schema, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", int(files_per_batch))
        .parquet(path)
        .withColumn("event_date", utc_date("event_time"))
    )


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The identity of a stream, which restarts from its checkpoint keep."""
    return spark.read.json(f"{checkpoint}/metadata").first()["id"]


class _DayStates:
    """Mergeable counts per event day as of the last two batches that changed it.

    A batch's state takes the place of the older one, so a day has two states at
    most, and the one before a batch's own is there for its replay."""

    def __init__(self, path: str, sums: list[str]):
        self.path, self.sums = path, sums
        #: Of each day seen by this run, the batch that each of its two places holds.
        self.held: dict[str, dict[int, int]] = {}

    def _folder(self, day: str, place: int) -> str:
        return f"{self.path}/event_date={day}/place={place}"

    def _read(self, spark: SparkSession, folders: list[str], schema) -> DataFrame:
        return spark.read.schema(schema).option("basePath", self.path).parquet(*folders)

    def _look_up(self, spark: SparkSession, days: list[str]) -> None:
        """Finds out which batches an earlier run left for these days."""
        new = [d for d in days if d not in self.held]
        self.held |= {d: {} for d in new}
        there = [f for d in new for f in (self._folder(d, 0), self._folder(d, 1)) if path_exists(spark, f)]
        if there:
            stored = self._read(spark, there, "batch_id long, event_date string, place int")
            for day, place, batch in stored.groupBy("event_date", "place").agg(F.max("batch_id")).collect():
                self.held[day][place] = batch

    def merged(self, rows: DataFrame) -> DataFrame:
        """Earlier and new rows brought together: one row per key."""
        keys = [c for c in rows.columns if c not in self.sums]
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in self.sums])

    def add(self, counts: DataFrame, days: list[str], batch_id: int) -> DataFrame:
        """Adds a batch's ``counts`` of ``days``; returns these days' new states.

        Keys may repeat in ``counts``: one aggregation brings them and the earlier
        states together, so a batch's rows are shuffled once."""
        spark, schema = counts.sparkSession, counts.schema
        self._look_up(spark, days)
        earlier, places = [], {}
        for day in days:
            before = {batch: place for place, batch in self.held[day].items() if batch < batch_id}
            latest = before[max(before)] if before else 1
            if before:
                earlier.append(self._folder(day, latest))
            places[day] = 1 - latest
        if earlier:
            counts = counts.unionByName(self._read(spark, earlier, schema).select(*schema.names))
        state = self.merged(counts)
        # Few files for each day, and more than one task for a large day.
        state = state.hint("rebalance", "event_date")
        second = F.col("event_date").cast("string").isin([d for d in days if places[d]])
        placed = state.withColumn("batch_id", F.lit(batch_id)).withColumn("place", second.cast("int"))
        overwrite_partitions(placed, self.path, ["event_date", "place"])
        for day in days:
            self.held[day][places[day]] = batch_id
        return self._read(spark, [self._folder(d, places[d]) for d in days], schema).select(*schema.names)


class _DaySessions(_DayStates):
    """Each day's sessions as of the last two batches that changed it."""

    def merged(self, rows: DataFrame) -> DataFrame:
        return sessions.merge_sessions(rows)


def _states_of(spark: SparkSession, table: str, checkpoint: str, sums: list[str]) -> _DayStates:
    return _DayStates(f"{table}/_states/{_stream_id(spark, checkpoint)}", sums)


def _touched(batch: DataFrame) -> list[str]:
    """Event days of a batch's rows, as text; reads only their times."""
    days = batch.where("event_date IS NOT NULL").select(F.col("event_date").cast("string").alias("day"))
    return sorted(r["day"] for r in days.distinct().collect())


def _one_if(action: str):
    """1 for a row with exactly this action, else 0."""
    return F.when(F.col("action") == action, 1).otherwise(0).cast("long")


def _run(query_builder, trigger_once: bool):
    writer = query_builder.trigger(availableNow=True) if trigger_once else query_builder
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def feed_daily_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    files_per_batch: int = 64,
    until_caught_up: bool = True,
):
    """Streaming feed counters per event day: DAU, views and likes.

    A day's state holds counts per user, far smaller than the events. With
    ``until_caught_up`` the query processes what has landed and stops; otherwise it
    keeps running and the handle is returned.
    """
    states = None
    out_schema = "event_date date, dau long, views long, likes long"
    ensure_table(spark, table, spark.createDataFrame([], out_schema).schema, ["event_date"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        nonlocal states
        days = _touched(batch)
        if not days:
            return
        states = states or _states_of(batch.sparkSession, table, checkpoint, ["views", "likes"])
        counts = batch.where("event_date IS NOT NULL").select(
            "event_date", "user_id", _one_if("view").alias("views"), _one_if("like").alias("likes")
        )
        totals = (
            states.add(counts, days, batch_id)
            .groupBy("event_date")
            .agg(F.count("*").alias("dau"), F.sum("views").alias("views"), F.sum("likes").alias("likes"))
        )
        overwrite_partitions(totals.select(*FEED_DAILY_COLUMNS), table, ["event_date"])

    stream = _landing_stream(spark, landing, FEED_SCHEMA, files_per_batch)
    builder = (
        stream.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
    return _run(builder, until_caught_up)


def read_feed_daily(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*FEED_DAILY_COLUMNS)


def slice_stream(
    spark: SparkSession,
    feed_landing: str,
    message_landing: str,
    table: str,
    checkpoint: str,
    files_per_batch: int = 64,
    until_caught_up: bool = True,
):
    """Streaming slice table: feed and message files read as one stream; each
    touched day's slices are recomputed from its state and replace that day's
    partition.

    A day's state holds feed views and likes per user key, and messages per
    (sender key, receiver), so distinct counts stay exact.
    """
    states = None
    ensure_slice_table(spark, table)
    feed = _landing_stream(spark, feed_landing, FEED_SCHEMA, files_per_batch).select(
        F.lit("feed").alias("kind"),
        "event_date",
        "user_id",
        F.lit(None).cast("long").alias("receiver_id"),
        "action",
        "gender",
        "age",
        "os",
    )
    messages = _landing_stream(spark, message_landing, MESSAGE_SCHEMA, files_per_batch).select(
        F.lit("message").alias("kind"),
        "event_date",
        "user_id",
        "receiver_id",
        F.lit(None).cast("string").alias("action"),
        "gender",
        "age",
        "os",
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        nonlocal states
        days = _touched(batch)
        if not days:
            return
        states = states or _states_of(batch.sparkSession, table, checkpoint, ["views", "likes", "n"])
        # One aggregation covers both kinds: feed rows carry no receiver, so
        # they group per user key; message rows group per (key, receiver).
        counts = batch.where("event_date IS NOT NULL").select(
            "kind",
            *A.USER_KEYS,
            "receiver_id",
            _one_if("view").alias("views"),
            _one_if("like").alias("likes"),
            F.lit(1).cast("long").alias("n"),
        )
        state = states.add(counts, days, batch_id)
        fresh = A.slices_from_partials(
            state.where(F.col("kind") == "feed").select(*A.USER_KEYS, "views", "likes"),
            state.where(F.col("kind") == "message").select(*A.USER_KEYS, "receiver_id", "n"),
        )
        overwrite_partitions(fresh.select(*SLICE_SCHEMA.fieldNames()), table, ["event_date"])

    builder = (
        feed.unionByName(messages)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
    return _run(builder, until_caught_up)


def session_stream(
    spark: SparkSession,
    feed_landing: str,
    message_landing: str,
    table: str,
    checkpoint: str,
    files_per_batch: int = 64,
    until_caught_up: bool = True,
):
    """Streaming table of sessions: each user's visits with their length and actions.

    A day's state is its sessions so far, which new events extend or join; the day's
    partition is then replaced, so no earlier version of a session remains. Read the
    table with :func:`read_sessions`.
    """
    states = None
    out_schema = "user_id long, event_date date, session_start timestamp, session_end timestamp, "
    out_schema += "events long, views long, likes long, messages long"
    ensure_table(spark, table, spark.createDataFrame([], out_schema).schema, ["event_date"])
    feed = _landing_stream(spark, feed_landing, FEED_SCHEMA, files_per_batch)
    messages = _landing_stream(spark, message_landing, MESSAGE_SCHEMA, files_per_batch)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        nonlocal states
        days = _touched(batch)
        if not days:
            return
        if states is None:
            identity = _stream_id(batch.sparkSession, checkpoint)
            states = _DaySessions(f"{table}/_states/{identity}", [])
        parts = sessions.session_parts(batch.where("event_date IS NOT NULL"))
        overwrite_partitions(states.add(parts, days, batch_id), table, ["event_date"])

    builder = (
        P.app_events(feed, messages)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
    return _run(builder, until_caught_up)


def read_sessions(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*SESSION_COLUMNS)
