"""Rolling reach, stays, session paths and the posts before messages."""

import datetime as dt
import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from feedlens.operators import carry
from feedlens.operators.product import app_events
from feedlens.plans import behaviour
from feedlens.sources.events import read_feed, read_messages
from tests.conftest import data_dir
from tests.stores import START, feed_row, message_row, write_store

DAY = 86400


def test_rolling_users_are_within_three_percent(spark, scratch):
    source = data_dir("sf0.01")
    active = app_events(read_feed(spark, source), read_messages(spark, source)).select("user_id", "event_date").distinct().collect()
    rows = behaviour.rolling_active_users(spark, source, f"{scratch}/users").collect()
    assert len(rows) == 61
    for row in rows:
        for days in (1, 7, 28):
            exact = len({r.user_id for r in active if 0 <= (row.event_date - r.event_date).days < days})
            assert abs(row[f"active_{days}d"] - exact) <= 0.03 * exact


def test_later_runs_read_new_files_only(spark, scratch):
    store, table = f"{scratch}/store", f"{scratch}/users"
    write_store(spark, store, [feed_row(u, "view", u * DAY) for u in range(5)], [message_row(1, 2, 3 * DAY)])
    counts = lambda: [tuple(r)[1:4] for r in behaviour.rolling_active_users(spark, store, table).orderBy("event_date").collect()]
    assert counts() == [(1, 1, 1), (1, 2, 2), (1, 3, 3), (2, 4, 4), (1, 5, 5)]
    # Rows of a file that was summarized can't be read any more; its footer and time stay.
    old = glob.glob(f"{store}/feed_actions.parquet/*.parquet")[0]
    times = os.stat(old)
    with open(old, "r+b") as file:
        file.seek(4)
        file.write(b"\0" * 60)
    os.utime(old, ns=(times.st_atime_ns, times.st_mtime_ns))
    # A late row of an earlier day, a repeated user and a day after one without events.
    write_store(spark, store, [feed_row(7, "view", DAY), feed_row(4, "like", 4 * DAY), feed_row(9, "view", 6 * DAY)])
    assert counts() == [(1, 1, 1), (2, 3, 3), (1, 4, 4), (2, 5, 5), (1, 6, 6), (0, 6, 6), (1, 7, 7)]


def test_changed_files_are_summarized_again(spark, scratch):
    store, table = f"{scratch}/store", f"{scratch}/users"
    write_store(spark, store, [feed_row(u, "view") for u in range(5)])
    assert behaviour.rolling_active_users(spark, store, table).first()["active_1d"] == 5
    feed = spark.createDataFrame([feed_row(u, "view") for u in range(3)], read_feed(spark, store).drop("event_date").schema)
    feed.coalesce(1).write.mode("overwrite").parquet(f"{store}/feed_actions.parquet")
    assert behaviour.rolling_active_users(spark, store, table).first()["active_1d"] == 3


@pytest.mark.parametrize("slot", [60, 3600])
def test_last_post_equals_a_search(spark, slot):
    draw = random.Random(slot)
    views = [(draw.randrange(4), draw.randrange(9), draw.randrange(0, 9000, 7)) for _ in range(300)]
    sent = [(draw.randrange(6), 50 + i, draw.randrange(0, 20000, 7)) for i in range(200)]
    at = lambda s: START + dt.timedelta(seconds=s)
    feed = spark.createDataFrame([(u, p, "view", at(s)) for u, p, s in views] + [(0, 99, "like", at(1))], "user_id long, post_id long, action string, event_time timestamp")
    messages = spark.createDataFrame([(u, r, at(s)) for u, r, s in sent], "user_id long, receiver_id long, event_time timestamp")
    found = {r.receiver_id: (r.post_id, r.minutes_since_view) for r in carry.last_post_viewed(feed, messages).collect()}
    for user, receiver, time in sent:
        earlier = [(s, -p) for u, p, s in views if u == user and s <= time]
        want = (-max(earlier)[1], (time - max(earlier)[0]) / 60) if earlier else (None, None)
        assert found[receiver] == pytest.approx(want) if earlier else found[receiver] == want


def test_survival_of_users_who_left_and_who_are_still_active(spark, scratch):
    # Stays of 1 and 3 days that ended, and of 2 and 3 days that go on.
    stays = {1: (0, 0), 2: (39, 40), 3: (2, 4), 4: (38, 40)}
    feed = [feed_row(u, "view", day * DAY) for u, days in stays.items() for day in days]
    write_store(spark, scratch, feed, user_profiles=[])
    rows = behaviour.user_survival(spark, scratch).orderBy("span_days").collect()
    assert [(r.span_days, r.at_risk, r.left_users, r.active_users) for r in rows] == [(1, 4, 1, 0), (2, 3, 0, 1), (3, 2, 1, 1)]
    assert [r.survival for r in rows] == pytest.approx([0.75, 0.75, 0.375])


def test_contributions_add_up_to_the_change(spark):
    rows = behaviour.ctr_change_drivers(spark, data_dir("odd"))
    sums = rows.groupBy("event_date", "dimension").agg(F.sum("contribution").alias("s"), F.max("ctr_change").alias("c")).collect()
    assert sums and all(r.s == pytest.approx(r.c, abs=1e-9) for r in sums)
