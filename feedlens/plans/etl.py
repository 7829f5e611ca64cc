"""Daily slice table jobs: per-user counters, slices and their loads.

The slice table holds, per UTC day, the feed and messenger counters summed by
gender, by OS and by age. It is a Parquet table partitioned by ``event_date``;
every load replaces whole day partitions, so reruns and catch-up runs never
duplicate a day.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.dates import as_date, as_instant, days_between, in_days, utc_date
from feedlens.operators import activity as A
from feedlens.operators import validation
from feedlens.plans import sqltext as Q
from feedlens.session import reliable_checkpoint, table_location
from feedlens.sources.events import read_feed, read_messages, read_profiles
from feedlens.sources.schemas import SLICE_SCHEMA
from feedlens.sources.tables import (
    ensure_slice_table,
    finished_run,
    overwrite_partitions,
    path_exists,
    read_slices,
    replace_partitions,
)

RUN_DATE = "2025-05-01"
SPAN_START, SPAN_END = "2025-03-01", "2025-04-30"
SLICE_COLUMNS = SLICE_SCHEMA.fieldNames()


def feed_user_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, user and row attributes: views and likes, all history."""
    return A.feed_user_daily(read_feed(spark, source_dir))


def messages_sent_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, sender and sender attributes: messages sent, distinct receivers."""
    return A.messages_sent_daily(read_messages(spark, source_dir))


def messages_received_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and receiver: messages received and distinct senders."""
    return A.messages_received_daily(read_messages(spark, source_dir))


def messenger_user_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sent counts per sender key with the user's received counts that day."""
    return A.messenger_user_daily(read_messages(spark, source_dir))


def messenger_user_daily_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """As :func:`messenger_user_daily`, keeping receivers who sent nothing."""
    return A.messenger_user_daily_full(
        read_messages(spark, source_dir), read_profiles(spark, source_dir)
    )


def user_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed and messenger counters side by side per user, day and attributes."""
    return A.user_daily(read_feed(spark, source_dir), read_messages(spark, source_dir))


def dimension_slices(spark: SparkSession, source_dir: str) -> DataFrame:
    """All days' counters summed by gender, by OS and by age."""
    return A.slices(read_feed(spark, source_dir), read_messages(spark, source_dir))


def slices_for_days(spark, source_dir, start, end, inserted_before=None) -> DataFrame:
    """Slice rows of the UTC days start..end, optionally only from rows
    inserted before ``inserted_before``."""
    feed = read_feed(spark, source_dir, start, end)
    messages = read_messages(spark, source_dir, start, end)
    if inserted_before is not None:
        cut = F.lit(as_instant(inserted_before))
        feed = feed.where(F.col("inserted_at") < cut)
        messages = messages.where(F.col("inserted_at") < cut)
    return A.slices(feed, messages).select(*SLICE_COLUMNS)


def daily_slice_etl(
    spark: SparkSession, source_dir: str, run_date=RUN_DATE, table: str | None = None
) -> DataFrame:
    """Daily job: yesterday's slices written as that day's partition.

    Creates the table if missing and replaces only yesterday's partition, so a
    rerun leaves the table unchanged. Returns the day's rows as stored.
    """
    day = as_date(run_date) - dt.timedelta(days=1)
    path = table or table_location(spark, source_dir, "daily_slices")
    ensure_slice_table(spark, path)
    replace_partitions(slices_for_days(spark, source_dir, day, day), path, "event_date", [day])
    return read_slices(spark, path).where(F.col("event_date") == F.lit(day))


PROGRESS = "run string, day date, closed boolean"


def _progress_path(path: str, start, end) -> str:
    key = hashlib.sha1(f"{as_date(start)}:{as_date(end)}:runs".encode()).hexdigest()[:12]
    return f"{path}/_progress/{key}"


def _open_run(spark: SparkSession, progress: str) -> tuple[str, set[dt.date]]:
    """The run that was stopped before its end, with the days it finished, or a new run."""
    if path_exists(spark, progress):
        runs = spark.read.schema(PROGRESS).parquet(progress).groupBy("run")
        # One value per finished day of the range: bounded by the range length.
        stopped = runs.agg(F.max("closed").alias("closed"), F.collect_set("day").alias("days")).where("not closed")
        last = stopped.orderBy(F.desc("run")).first()
        if last:
            return last["run"], set(last["days"])
    return validation.new_run_id(), set()


def daily_slice_backfill(
    spark: SparkSession,
    source_dir: str,
    start_date=SPAN_START,
    end_date=SPAN_END,
    table: str | None = None,
    days_per_job: int = 7,
) -> DataFrame:
    """Rebuilds the slice table for a range of days, resumable.

    Days are processed in chunks; each chunk is one Spark job that replaces its
    days' partitions, after which the days are recorded as finished. A call
    after a stopped one skips the days that one finished; a chunk interrupted
    before its record is replaced again, so no day is duplicated or lost. A call
    after a completed one rebuilds all days. Partitions outside the range are
    not touched.
    """
    path = table or table_location(spark, source_dir, "daily_slices")
    ensure_slice_table(spark, path)
    progress = _progress_path(path, start_date, end_date)
    run, done = _open_run(spark, progress)

    def record(days: list, closed: bool) -> None:
        rows = spark.createDataFrame([(run, d, closed) for d in days], PROGRESS)
        rows.coalesce(1).write.mode("append").parquet(progress)

    todo = [d for d in days_between(start_date, end_date) if d not in done]
    for i in range(0, len(todo), max(1, days_per_job)):
        chunk = todo[i : i + days_per_job]
        rows = slices_for_days(spark, source_dir, chunk[0], chunk[-1]).where(
            F.col("event_date").isin(chunk)
        )
        replace_partitions(rows, path, "event_date", chunk)
        record(chunk, closed=False)
    record([None], closed=True)
    lo, hi = as_date(start_date), as_date(end_date)
    return read_slices(spark, path).where(F.col("event_date").between(F.lit(lo), F.lit(hi)))


def _cutoff_path(path: str) -> str:
    return f"{path}/_state/cutoff_seconds"


def recorded_cutoff(spark: SparkSession, path: str):
    """The cutoff reached by the previous refresh of the table, or None."""
    state = _cutoff_path(path)
    if not path_exists(spark, state):
        return None
    # Seconds since 1970 don't depend on the time zone of the driver.
    row = spark.read.parquet(state).agg(F.max("seconds").alias("s")).first()
    return dt.datetime.fromtimestamp(row["s"], dt.timezone.utc) if row and row["s"] is not None else None


def record_cutoff(spark: SparkSession, path: str, cutoff) -> None:
    seconds = as_instant(cutoff).timestamp()
    spark.createDataFrame([(seconds,)], "seconds double").write.mode("append").parquet(_cutoff_path(path))


def rebuild_slices_as_of(
    spark: SparkSession, source_dir: str, path: str, cutoff, start=None, end=None
) -> None:
    """Rebuild every day, or those from ``start`` to ``end``, from rows inserted before ``cutoff`` and
    record the cutoff; the starting point of incremental refreshes."""
    ensure_slice_table(spark, path)
    overwrite_partitions(slices_for_days(spark, source_dir, start, end, cutoff), path, ["event_date"])
    record_cutoff(spark, path, cutoff)


def touched_days(feed: DataFrame, messages: DataFrame, prev_cutoff, cutoff) -> DataFrame:
    """UTC days of rows that arrived in [prev_cutoff, cutoff)."""
    lo, hi = F.lit(as_instant(prev_cutoff)), F.lit(as_instant(cutoff))

    def days(df):
        arrived = (F.col("inserted_at") >= lo) & (F.col("inserted_at") < hi)
        return df.where(arrived).select(utc_date("event_time").alias("event_date"))

    return days(feed).unionByName(days(messages)).distinct()


def late_row_slice_refresh(
    spark: SparkSession,
    source_dir: str,
    prev_cutoff="2025-04-28 00:00:00",
    cutoff="2025-05-01 00:00:00",
    table: str | None = None,
) -> DataFrame:
    """Rewrites only the days that received rows since the previous cutoff.

    The table must hold slices as of ``prev_cutoff`` (see
    :func:`rebuild_slices_as_of`). Touched days are recomputed from all rows
    inserted before ``cutoff`` and their partitions replaced; the cutoff is
    recorded for the next run. Running twice with the same cutoffs changes
    nothing. Returns the touched days' rows.
    """
    path = table or table_location(spark, source_dir, "daily_slices_refreshed")
    previous = recorded_cutoff(spark, path)
    if previous is not None and previous < as_instant(prev_cutoff):
        raise ValueError(
            f"table was refreshed up to {previous}, before the given previous cutoff {prev_cutoff}"
        )
    if previous is not None and previous > as_instant(cutoff):
        raise ValueError(f"table was refreshed up to {previous}; cutoff {cutoff} would take rows out again")
    feed, messages = read_feed(spark, source_dir), read_messages(spark, source_dir)
    # At most one row per day of history.
    days = sorted(r["event_date"] for r in touched_days(feed, messages, prev_cutoff, cutoff).collect())
    ensure_slice_table(spark, path)
    if days:
        cut = F.lit(as_instant(cutoff))
        f = feed.where(F.col("event_date").isin(days) & (F.col("inserted_at") < cut))
        m = messages.where(F.col("event_date").isin(days) & (F.col("inserted_at") < cut))
        f = f.where(in_days("event_time", days[0], days[-1]))
        m = m.where(in_days("event_time", days[0], days[-1]))
        replace_partitions(A.slices(f, m).select(*SLICE_COLUMNS), path, "event_date", days)
    record_cutoff(spark, path, cutoff)
    return read_slices(spark, path).where(F.col("event_date").isin(days))


def slice_table_audit(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Compares the slice table with the events, reports per day what is wrong or
    missing, and rebuilds the wrong days.

    Right days are left as they are, so a second run finds nothing and writes
    nothing. Days that only the table has are emptied and not reported."""
    path = table or table_location(spark, source_dir, "daily_slices")
    ensure_slice_table(spark, path)
    # Both the comparison and the repair need the right rows.
    right = reliable_checkpoint(A.slices(read_feed(spark, source_dir), read_messages(spark, source_dir)))
    # The report describes the table before the repair.
    report = reliable_checkpoint(A.compare_slices(right, read_slices(spark, path)))
    # At most one value per day of history.
    wrong = [r["event_date"] for r in report.where("wrong_slices > 0").select("event_date").collect()]
    if wrong:
        rebuilt = right.where(F.col("event_date").isin(wrong)).select(*SLICE_COLUMNS)
        replace_partitions(rebuilt, path, "event_date", wrong)
    return report.where("slices > 0")


def write_daily_partition(slices: DataFrame, table: str, day) -> DataFrame:
    """Write one day's slice rows into the table, replacing that day's rows.

    Without rows the day ends up empty. Returns the table's rows for the day.
    """
    spark, day = slices.sparkSession, as_date(day)
    ensure_slice_table(spark, table)
    rows = slices.select(*SLICE_COLUMNS).where(F.col("event_date") == F.lit(day))
    replace_partitions(rows, table, "event_date", [day])
    return read_slices(spark, table).where(F.col("event_date") == F.lit(day))


def feed_quarantine(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Validate feed rows; write the clean feed and the quarantine in place of
    the last run's; return the rejected rows with reasons."""
    path = table or table_location(spark, source_dir, "feed_validation")
    checked = validation.check_feed(read_feed(spark, source_dir).drop("event_date"))
    validation.write_checked(checked, path)
    return validation.read_rejected(spark, path, "feed")


def read_clean_feed(
    spark: SparkSession, source_dir: str, start_date=SPAN_START, end_date=SPAN_END, table: str | None = None
) -> DataFrame:
    """The validated feed on UTC days ``start_date``..``end_date``, with ``event_date``.

    Reads what the latest finished validation stored; validates first if there is none."""
    path = table or table_location(spark, source_dir, "feed_validation")
    if finished_run(spark, path) is None:
        feed_quarantine(spark, source_dir, path)
    clean = validation.read_clean(spark, path, "feed")
    return clean.where(in_days("event_time", start_date, end_date)).withColumn("event_date", utc_date("event_time"))


READ_CLEAN_FEED_SQL = f"""
SELECT *, {Q.utc_day('event_time')} AS event_date FROM feed_actions
WHERE user_id IS NOT NULL AND action IN ('view', 'like')
  AND {Q.utc_day('event_time')} BETWEEN DATE '{SPAN_START}' AND DATE '{SPAN_END}'
"""


def feed_deduplicated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed events counted once: repeated deliveries of an action become one row.

    Rows with the same user, post, action and time are deliveries of one event.
    The first one received gives the other columns; ``deliveries`` counts all."""
    feed = read_feed(spark, source_dir).drop("event_date")
    key = ["user_id", "post_id", "action", "event_time"]
    others = ["gender", "age", "country", "city", "os", "source", "exp_group"]
    first = F.min(F.struct("inserted_at", *others)).alias("first")
    events = feed.groupBy(*key).agg(first, F.count("*").alias("deliveries"))
    return events.select(*key, *[f"first.{c}" for c in others], "first.inserted_at", "deliveries")


def message_quarantine(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Validate message rows; write clean messages and the quarantine in place
    of the last run's; return the rejected rows with reasons."""
    path = table or table_location(spark, source_dir, "message_validation")
    checked = validation.check_messages(read_messages(spark, source_dir).drop("event_date"))
    validation.write_checked(checked, path)
    return validation.read_rejected(spark, path, "messages")


# Reference SQL (DuckDB) for the per-user and slice tables.


def _user_daily_sql(where: str = "TRUE") -> str:
    day = Q.utc_day("event_time")
    return f"""
WITH f AS (
  SELECT {day} AS event_date, user_id, gender, age, os,
    CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
    CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
  FROM feed_actions WHERE {where} GROUP BY ALL
), s AS (
  SELECT {day} AS event_date, user_id, gender, age, os,
    CAST(count(receiver_id) AS BIGINT) AS messages_sent,
    CAST(count(DISTINCT receiver_id) AS BIGINT) AS users_sent
  FROM message_actions WHERE {where} GROUP BY ALL
), r AS (
  SELECT {day} AS event_date, receiver_id,
    CAST(count(*) AS BIGINT) AS messages_received,
    CAST(count(DISTINCT user_id) AS BIGINT) AS users_received
  FROM message_actions WHERE {where} AND receiver_id IS NOT NULL GROUP BY ALL
), m AS (
  SELECT s.*, coalesce(r.messages_received, 0) AS messages_received,
    coalesce(r.users_received, 0) AS users_received
  FROM s LEFT JOIN r ON s.event_date = r.event_date AND s.user_id = r.receiver_id
), u AS (
  SELECT event_date, user_id, gender, age, os,
    CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
    CAST(sum(messages_received) AS BIGINT) AS messages_received,
    CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
    CAST(sum(users_received) AS BIGINT) AS users_received,
    CAST(sum(users_sent) AS BIGINT) AS users_sent
  FROM (
    SELECT event_date, user_id, gender, age, os, views, likes,
      0 AS messages_received, 0 AS messages_sent, 0 AS users_received, 0 AS users_sent FROM f
    UNION ALL
    SELECT event_date, user_id, gender, age, os, 0, 0,
      messages_received, messages_sent, users_received, users_sent FROM m
  ) x GROUP BY ALL
)"""


def slices_sql(where: str = "TRUE") -> str:
    """Slice rows of the events that meet a condition."""
    parts = [
        f"SELECT event_date, '{d}' AS dimension, CAST({d} AS VARCHAR) AS dimension_value, "
        "CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes, "
        "CAST(sum(messages_received) AS BIGINT) AS messages_received, "
        "CAST(sum(messages_sent) AS BIGINT) AS messages_sent, "
        "CAST(sum(users_received) AS BIGINT) AS users_received, "
        "CAST(sum(users_sent) AS BIGINT) AS users_sent "
        f"FROM u GROUP BY event_date, {d}"
        for d in A.SLICE_DIMS
    ]
    return _user_daily_sql(where) + "\n" + "\nUNION ALL\n".join(parts)


_DAY = Q.utc_day("event_time")

FEED_USER_DAILY_SQL = f"""
SELECT {_DAY} AS event_date, user_id, gender, age, os,
  CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
  CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views
FROM feed_actions GROUP BY ALL
"""

MESSAGES_SENT_DAILY_SQL = f"""
SELECT {_DAY} AS event_date, user_id, gender, age, os,
  CAST(count(receiver_id) AS BIGINT) AS messages_sent,
  CAST(count(DISTINCT receiver_id) AS BIGINT) AS users_sent
FROM message_actions GROUP BY ALL
"""

MESSAGES_RECEIVED_DAILY_SQL = f"""
SELECT {_DAY} AS event_date, receiver_id,
  CAST(count(*) AS BIGINT) AS messages_received,
  CAST(count(DISTINCT user_id) AS BIGINT) AS users_received
FROM message_actions WHERE receiver_id IS NOT NULL GROUP BY ALL
"""

MESSENGER_USER_DAILY_SQL = (
    _user_daily_sql()
    + """
SELECT event_date, user_id, gender, age, os, messages_sent, users_sent,
  messages_received, users_received FROM m
"""
)

MESSENGER_USER_DAILY_FULL_SQL = (
    _user_daily_sql()
    + """
SELECT event_date, user_id, gender, age, os, messages_sent, users_sent,
  messages_received, users_received FROM m
UNION ALL
SELECT r.event_date, r.receiver_id, p.gender, p.age, p.os, 0, 0, r.messages_received, r.users_received
FROM r LEFT JOIN user_profiles p ON p.user_id = r.receiver_id
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.event_date = r.event_date AND s.user_id = r.receiver_id)
"""
)

USER_DAILY_SQL = _user_daily_sql() + "\nSELECT * FROM u"

DIMENSION_SLICES_SQL = slices_sql()

DAILY_SLICE_ETL_SQL = slices_sql(Q.in_days("event_time", "2025-04-30", "2025-04-30"))

DAILY_SLICE_BACKFILL_SQL = slices_sql(Q.in_days("event_time", SPAN_START, SPAN_END))

LATE_ROW_SLICE_REFRESH_SQL = (
    _user_daily_sql(
        "inserted_at < TIMESTAMPTZ '2025-05-01 00:00:00+00' AND "
        f"{_DAY} IN (SELECT {_DAY} FROM feed_actions WHERE inserted_at >= TIMESTAMPTZ '2025-04-28 00:00:00+00' "
        "AND inserted_at < TIMESTAMPTZ '2025-05-01 00:00:00+00' UNION SELECT "
        f"{_DAY} FROM message_actions WHERE inserted_at >= TIMESTAMPTZ '2025-04-28 00:00:00+00' "
        "AND inserted_at < TIMESTAMPTZ '2025-05-01 00:00:00+00')"
    )
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT event_date, '{d}' AS dimension, CAST({d} AS VARCHAR) AS dimension_value, "
        "CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes, "
        "CAST(sum(messages_received) AS BIGINT) AS messages_received, "
        "CAST(sum(messages_sent) AS BIGINT) AS messages_sent, "
        "CAST(sum(users_received) AS BIGINT) AS users_received, "
        "CAST(sum(users_sent) AS BIGINT) AS users_sent "
        f"FROM u GROUP BY event_date, {d}"
        for d in A.SLICE_DIMS
    )
)

FEED_QUARANTINE_SQL = f"""
SELECT {Q.FEED_COLUMNS}, CASE WHEN user_id IS NULL OR event_time IS NULL THEN 'missing_key' ELSE 'bad_action' END AS reason
FROM feed_actions
WHERE user_id IS NULL OR event_time IS NULL OR action IS NULL OR action NOT IN ('view', 'like')
"""

MESSAGE_QUARANTINE_SQL = f"""
SELECT {Q.MESSAGE_COLUMNS}, CASE WHEN user_id IS NULL OR event_time IS NULL THEN 'missing_key' ELSE 'no_receiver' END AS reason
FROM message_actions
WHERE user_id IS NULL OR event_time IS NULL OR receiver_id IS NULL
"""
