"""Loads into partitioned tables: reruns, resumes, refreshes and streams."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from feedlens.operators import validation
from feedlens.plans import etl
from feedlens.sources import tables
from feedlens.sources.events import read_table
from feedlens.sources.schemas import FEED_SCHEMA
from feedlens.streaming import daily
from tests.conftest import data_dir
from tests.measure import task_memory
from tests.stores import START, feed_row, message_row, write_store


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is None, str(v)) for v in t])


def test_daily_etl_rerun_leaves_table_unchanged(spark, scratch):
    source = data_dir("sf0.01")
    table = os.path.join(scratch, "slices")
    first = _rows(etl.daily_slice_etl(spark, source, "2025-04-20", table))
    etl.daily_slice_etl(spark, source, "2025-04-21", table)
    second = _rows(etl.daily_slice_etl(spark, source, "2025-04-20", table))
    assert first == second
    whole = tables.read_slices(spark, table)
    assert whole.select("event_date").distinct().count() == 2
    assert whole.where(F.col("event_date") == dt.date(2025, 4, 19)).count() == len(first)


def test_backfill_resumes_after_a_stop(spark, scratch, monkeypatch):
    source = data_dir("sf0.01")
    clean = os.path.join(scratch, "clean")
    expected = _rows(etl.daily_slice_backfill(spark, source, "2025-04-01", "2025-04-20", clean, 5))

    crashed = os.path.join(scratch, "crashed")
    real = etl.replace_partitions
    calls = {"n": 0}

    def failing(df, path, column, values):
        calls["n"] += 1
        if calls["n"] == 3:
            raise RuntimeError("stopped mid-run")
        return real(df, path, column, values)

    monkeypatch.setattr(etl, "replace_partitions", failing)
    with pytest.raises(RuntimeError):
        etl.daily_slice_backfill(spark, source, "2025-04-01", "2025-04-20", crashed, 5)
    monkeypatch.setattr(etl, "replace_partitions", real)
    resumed = _rows(etl.daily_slice_backfill(spark, source, "2025-04-01", "2025-04-20", crashed, 5))
    assert resumed == expected


def test_backfill_keeps_days_outside_the_range(spark, scratch):
    source = data_dir("sf0.01")
    table = os.path.join(scratch, "slices")
    outside = _rows(etl.daily_slice_etl(spark, source, "2025-03-02", table))
    etl.daily_slice_backfill(spark, source, "2025-03-10", "2025-03-12", table)
    kept = tables.read_slices(spark, table).where(F.col("event_date") == dt.date(2025, 3, 1))
    assert _rows(kept) == outside


def test_write_partition_replaces_only_its_day(spark, scratch):
    source = data_dir("sf0.01")
    table = os.path.join(scratch, "slices")
    day = etl.slices_for_days(spark, source, "2025-04-30", "2025-04-30")
    other = etl.slices_for_days(spark, source, "2025-04-29", "2025-04-29")
    tables.ensure_slice_table(spark, table)
    other.unionByName(day).unionByName(day).write.mode("append").partitionBy("event_date").parquet(table)
    once = _rows(etl.write_daily_partition(day, table, "2025-04-30"))
    twice = _rows(etl.write_daily_partition(day, table, "2025-04-30"))
    assert once == twice == _rows(day)
    kept = tables.read_slices(spark, table).where(F.col("event_date") == dt.date(2025, 4, 29))
    assert _rows(kept) == _rows(other)


def test_late_row_refresh_is_idempotent_and_matches_full_rebuild(spark, scratch):
    source = data_dir("odd")
    table = os.path.join(scratch, "slices")
    etl.rebuild_slices_as_of(spark, source, table, "2025-04-28 00:00:00")
    first = _rows(etl.late_row_slice_refresh(spark, source, "2025-04-28 00:00:00", "2025-05-01 00:00:00", table))
    second = _rows(etl.late_row_slice_refresh(spark, source, "2025-04-28 00:00:00", "2025-05-01 00:00:00", table))
    assert first == second and first
    full = os.path.join(scratch, "full")
    etl.rebuild_slices_as_of(spark, source, full, "2025-05-01 00:00:00")
    assert _rows(tables.read_slices(spark, table)) == _rows(tables.read_slices(spark, full))
    with pytest.raises(ValueError):
        etl.late_row_slice_refresh(spark, source, "2025-06-01 00:00:00", "2025-06-02 00:00:00", table)


def test_feed_stream_survives_a_restart(spark, scratch):
    t0 = dt.datetime(2025, 3, 1, 10, tzinfo=dt.timezone.utc)

    def row(user, action, event_h, inserted_h):
        return (
            user, 1, action, t0 + dt.timedelta(hours=event_h), 0, 30, "Russia", "x", "iOS",
            "ads", 1, t0 + dt.timedelta(hours=inserted_h),
        )

    # Made-up arrivals: a repeated row, a row two days late, an odd action.
    batches = [
        [row(1, "view", 0, 0), row(1, "view", 0, 0), row(2, "like", 1, 1)],
        [row(3, "view", 30, 30), row(1, "View", 31, 31)],
        [row(2, "view", 2, 50), row(4, "like", 31, 52)],
    ]
    landing = os.path.join(scratch, "landing")
    table = os.path.join(scratch, "table")
    ckpt = os.path.join(scratch, "ckpt")
    for i, b in enumerate(batches[:2]):
        spark.createDataFrame(b, FEED_SCHEMA).coalesce(1).write.parquet(f"{landing}/part={i}")
    daily.feed_daily_stream(spark, landing, table, ckpt)
    spark.createDataFrame(batches[2], FEED_SCHEMA).coalesce(1).write.parquet(f"{landing}/part=2")
    daily.feed_daily_stream(spark, landing, table, ckpt)
    got = {r["event_date"]: (r["dau"], r["views"], r["likes"]) for r in daily.read_feed_daily(spark, table).collect()}
    assert got == {dt.date(2025, 3, 1): (2, 3, 1), dt.date(2025, 3, 2): (3, 1, 1)}


def test_replayed_batch_is_counted_once(spark, scratch):
    path = os.path.join(scratch, "states")

    def add(states, batch_id, user, views):
        schema = "event_date date, user_id long, views long"
        counts = spark.createDataFrame([(dt.date(2025, 3, 1), user, views)], schema)
        rows = states.add(counts, ["2025-03-01"], batch_id).collect()
        return sorted((r["user_id"], r["views"]) for r in rows)

    states = daily._DayStates(path, ["views"])
    assert add(states, 0, 7, 2) == [(7, 2)]
    assert add(states, 1, 7, 3) == [(7, 5)]
    assert add(states, 1, 7, 3) == [(7, 5)]
    # A run that starts later finds the states of the earlier one, and replays its last batch.
    assert add(daily._DayStates(path, ["views"]), 1, 7, 3) == [(7, 5)]
    for batch_id in (4, 5, 9):
        assert add(daily._DayStates(path, ["views"]), batch_id, 8, 1)[0] == (7, 5)
    assert add(daily._DayStates(path, ["views"]), 9, 8, 1) == [(7, 5), (8, 3)]
    # Two states of a day stay, however many runs there were.
    assert sorted(os.listdir(f"{path}/event_date=2025-03-01")) == ["place=0", "place=1"]


def test_new_checkpoint_on_an_old_table_counts_everything_again(spark, scratch):
    at = dt.datetime(2025, 3, 1, 10, tzinfo=dt.timezone.utc)
    view = lambda user: (user, 1, "view", at, 0, 30, "Russia", "x", "iOS", "ads", 1, at)
    landing, table = os.path.join(scratch, "landing"), os.path.join(scratch, "table")
    for part, users in enumerate(([1, 2], [3], [4, 5])):
        spark.createDataFrame([view(u) for u in users], FEED_SCHEMA).coalesce(1).write.parquet(f"{landing}/part={part}")
    for checkpoint in ("first", "second", "second"):
        daily.feed_daily_stream(spark, landing, table, os.path.join(scratch, checkpoint), files_per_batch=1)
        assert [(r["dau"], r["views"]) for r in daily.read_feed_daily(spark, table).collect()] == [(5, 5)]


def test_late_events_extend_and_join_streamed_sessions(spark, scratch):
    minute, midnight = 60, 12 * 3600
    # Made-up arrivals; user 1 has visits at 0 and 35 minutes until a late like joins them.
    arrivals = [
        ([feed_row(1, "view"), feed_row(1, "view"), feed_row(1, "View", 35 * minute), feed_row(2, "view", midnight - 1)], [message_row(3, 1)]),
        ([feed_row(1, "like", 15 * minute), feed_row(2, "like", midnight)], [message_row(3, 1, 20 * minute)]),
        ([], [message_row(3, 2, -21 * minute), message_row(1, 3, 60 * minute)]),
    ]
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    for feed, messages in arrivals:
        write_store(spark, scratch, feed, messages)
        # Each call goes on from the saved progress of the last one.
        landing = [f"{scratch}/{name}.parquet" for name in ("feed_actions", "message_actions")]
        daily.session_stream(spark, *landing, table, checkpoint, files_per_batch=1)
    found = daily.read_sessions(spark, table)
    at = lambda c: ((F.unix_seconds(c) - int(START.timestamp())) / minute).alias(c)
    rows = found.select("user_id", at("session_start"), at("session_end"), "events", "views", "likes", "messages")
    assert sorted(map(tuple, rows.collect())) == [
        (1, 0, 35, 4, 2, 1, 0),
        (1, 60, 60, 1, 0, 0, 1),
        (2, 720 - 1 / 60, 720 - 1 / 60, 1, 1, 0, 0),
        (2, 720, 720, 1, 0, 1, 0),
        (3, -21, -21, 1, 0, 0, 1),
        (3, 0, 20, 2, 0, 0, 2),
    ]


def test_slice_stream_restart_matches_batch_slices(spark, scratch):
    from feedlens.operators import activity as A
    from feedlens.sources.events import read_feed, read_messages

    source = data_dir("odd")
    cuts = ["2025-03-20 00:00:00", "2025-04-15 00:00:00"]

    def land(name, folder, part, lo, hi):
        rows = read_table(spark, source, name)
        if lo:
            rows = rows.where(F.col("inserted_at") >= F.lit(lo).cast("timestamp"))
        if hi:
            rows = rows.where(F.col("inserted_at") < F.lit(hi).cast("timestamp"))
        rows.coalesce(1).write.parquet(os.path.join(scratch, folder, f"part={part}"))

    bounds = [(None, cuts[0]), (cuts[0], cuts[1]), (cuts[1], None)]
    table, ckpt = os.path.join(scratch, "slices"), os.path.join(scratch, "ckpt")
    feed_dir, msg_dir = os.path.join(scratch, "feed"), os.path.join(scratch, "messages")
    for part, (lo, hi) in enumerate(bounds[:2]):
        land("feed_actions", "feed", part, lo, hi)
        land("message_actions", "messages", part, lo, hi)
    daily.slice_stream(spark, feed_dir, msg_dir, table, ckpt)
    lo, hi = bounds[2]
    land("feed_actions", "feed", 2, lo, hi)
    land("message_actions", "messages", 2, lo, hi)
    daily.slice_stream(spark, feed_dir, msg_dir, table, ckpt)
    want = A.slices(read_feed(spark, source), read_messages(spark, source))
    assert _rows(tables.read_slices(spark, table)) == _rows(want.select(*tables.read_slices(spark, table).columns))


def test_days_without_events_end_up_empty(spark, scratch):
    source = data_dir("sf0.01")
    table = os.path.join(scratch, "slices")
    stale = etl.slices_for_days(spark, source, "2025-04-30", "2025-04-30")
    moved = stale.withColumn("event_date", F.lit(dt.date(2025, 6, 1)))
    tables.ensure_slice_table(spark, table)
    moved.write.mode("append").partitionBy("event_date").parquet(table)
    assert etl.daily_slice_etl(spark, source, "2025-06-02", table).count() == 0
    etl.write_daily_partition(moved, table, "2025-06-01")
    assert etl.write_daily_partition(moved.limit(0), table, "2025-06-01").count() == 0


def test_completed_backfill_rebuilds_when_called_again(spark, scratch):
    source = data_dir("sf0.01")
    table = os.path.join(scratch, "slices")
    first = _rows(etl.daily_slice_backfill(spark, source, "2025-04-01", "2025-04-03", table))
    again = etl.slices_for_days(spark, source, "2025-04-02", "2025-04-02")
    again.write.mode("append").partitionBy("event_date").parquet(table)  # a day loaded twice
    assert _rows(etl.daily_slice_backfill(spark, source, "2025-04-01", "2025-04-03", table)) == first


def test_refresh_refuses_an_older_cutoff(spark, scratch):
    table = os.path.join(scratch, "slices")
    etl.record_cutoff(spark, table, "2025-05-01 00:00:00")
    assert etl.recorded_cutoff(spark, table) == dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    with pytest.raises(ValueError):
        etl.late_row_slice_refresh(spark, data_dir("odd"), "2025-04-20 00:00:00", "2025-04-25 00:00:00", table)


@pytest.mark.parametrize("kind", ["feed", "messages"])
def test_clean_and_rejected_rows_are_the_input_after_every_run(spark, scratch, kind):
    job = {"feed": etl.feed_quarantine, "messages": etl.message_quarantine}[kind]
    stored = read_table(spark, data_dir("odd"), {"feed": "feed_actions", "messages": "message_actions"}[kind])
    path = os.path.join(scratch, "validated")
    for _ in range(2):
        rejected = job(spark, data_dir("odd"), path)
        clean = validation.read_clean(spark, path, kind)
        assert _rows(clean.union(rejected.drop("reason"))) == _rows(stored)


def test_failed_validation_changes_nothing_that_readers_see(spark, scratch):
    source, path = data_dir("odd"), os.path.join(scratch, "validated")
    feed = read_table(spark, source, "feed_actions")
    failing = validation.check_feed(feed).withColumn("os", F.raise_error(F.lit("stopped")).cast("string"))
    good = feed.where("user_id is not null and event_time is not null and action in ('view', 'like')")
    with pytest.raises(Exception, match="stopped"):
        validation.write_checked(failing, path)
    # The first run failed, so reading validates.
    assert etl.read_clean_feed(spark, source, table=path).count() == good.count()
    with pytest.raises(Exception, match="stopped"):
        validation.write_checked(failing, path)
    assert etl.read_clean_feed(spark, source, table=path).count() == good.count()
    assert validation.read_rejected(spark, path, "feed").count() == feed.count() - good.count()


def test_input_without_bad_rows_leaves_an_empty_quarantine(spark, scratch):
    path = os.path.join(scratch, "validated")
    feed = read_table(spark, data_dir("odd"), "feed_actions")
    validation.write_checked(validation.check_feed(feed), path)
    good = feed.where("user_id is not null and event_time is not null and action in ('view', 'like')")
    validation.write_checked(validation.check_feed(good), path)
    assert validation.read_rejected(spark, path, "feed").count() == 0
    assert validation.read_clean(spark, path, "feed").count() == good.count()


def test_deliveries_of_one_event_become_one_row(spark):
    feed = read_table(spark, data_dir("odd"), "feed_actions")
    events = etl.feed_deduplicated(spark, data_dir("odd")).collect()
    assert sum(r["deliveries"] for r in events) == feed.count()
    assert len(events) == feed.select("user_id", "post_id", "action", "event_time").distinct().count()


def test_validation_holds_no_rows_in_memory(spark, scratch):
    rows = [feed_row(user, ("view", "like", "View")[user % 3]) for user in range(30)]
    feed, path = spark.createDataFrame(rows, FEED_SCHEMA), os.path.join(scratch, "validated")
    with task_memory(spark) as used:
        validation.write_checked(validation.check_feed(feed), path)
    assert used and max(used) == 0
    assert validation.read_clean(spark, path, "feed").count() == 20
    assert validation.read_rejected(spark, path, "feed").count() == 10


def test_first_read_of_the_clean_feed_holds_no_rows_in_memory(spark, scratch):
    rows = [feed_row(user, ("view", "like", "View")[user % 3]) for user in range(30)]
    store = write_store(spark, os.path.join(scratch, "store"), rows)
    with task_memory(spark) as used:
        clean = etl.read_clean_feed(spark, store, table=os.path.join(scratch, "validated"))
        clean.write.parquet(os.path.join(scratch, "read"))
    assert used and max(used) == 0
    assert clean.count() == 20


def test_repeated_message_pairs_count_each_receiver_once(spark):
    from feedlens.operators import activity as A

    day = dt.date(2025, 3, 1)
    rows = [(day, 1, 0, 30, "iOS", 2, 1), (day, 1, 0, 30, "iOS", 2, 3), (day, 2, 0, 30, "iOS", 1, 1)]
    schema = "event_date date, user_id long, gender int, age int, os string, receiver_id long, n long"
    found = A.messenger_from_pairs(spark.createDataFrame(rows, schema)).orderBy("user_id")
    counters = ["user_id", "messages_sent", "users_sent", "messages_received", "users_received"]
    assert [tuple(r) for r in found.select(*counters).collect()] == [(1, 4, 1, 1, 1), (2, 1, 1, 4, 1)]
