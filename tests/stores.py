"""Small event stores made up for tests."""

from __future__ import annotations

import datetime as dt

from feedlens.sources.schemas import TABLE_SCHEMAS

START = dt.datetime(2025, 3, 8, 12, tzinfo=dt.timezone.utc)


def feed_row(user, action, seconds=0, post=1, group=1, os="iOS"):
    at = START + dt.timedelta(seconds=seconds)
    return (user, post, action, at, 0, 30, "Russia", "x", os, "ads", group, at)


def message_row(user, receiver, seconds=0, group=1):
    at = START + dt.timedelta(seconds=seconds)
    return (user, receiver, at, "ads", group, 0, 30, "Russia", "x", "iOS", at)


def write_store(spark, folder, feed=(), messages=(), **tables):
    """Writes the given rows, in one file for each table."""
    for name, rows in {"feed_actions": feed, "message_actions": messages, **tables}.items():
        frame = spark.createDataFrame(list(rows), TABLE_SCHEMAS[name])
        frame.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return folder


def units_rows(likes_by_group, views=20, seconds=0):
    """Feed rows that give each group users with these numbers of likes."""
    rows = []
    for group, likes in likes_by_group.items():
        for i, n in enumerate(likes):
            user = group * 1000 + i
            rows += [feed_row(user, "view", seconds, group=group)] * views + [feed_row(user, "like", seconds, group=group)] * n
    return rows


