"""Product metrics of the feed and the whole app: audience, involvement,
product mix and activity, per day or over all history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.dates import as_date, in_days, utc_date
from feedlens.functions.numeric import percent, ratio, round_half_even
from feedlens.operators.frames import with_single_row
from feedlens.operators.ranking import interpolated_quantiles


def _is(action: str):
    return F.col("action") == action


def feed_day_over_day(feed: DataFrame, run_date) -> DataFrame:
    """Yesterday's DAU, likes, views and CTR in percent, each also as a percent
    of the day before (100 = flat). The CTR ratio divides yesterday's rounded
    CTR by the previous day's unrounded one. One scan of the two days."""
    d = as_date(run_date) - dt.timedelta(days=1)
    p = d - dt.timedelta(days=1)
    rows = feed.where(in_days("event_time", p, d))
    per_user = rows.groupBy("event_date", "user_id").agg(
        F.count_if(_is("like")).alias("l"), F.count_if(_is("view")).alias("v")
    )
    on_d = F.col("event_date") == F.lit(d)
    on_p = F.col("event_date") == F.lit(p)
    totals = per_user.agg(
        F.count_if(on_d).alias("dau"),
        F.coalesce(F.sum(F.when(on_d, F.col("l"))), F.lit(0)).cast("long").alias("likes"),
        F.coalesce(F.sum(F.when(on_d, F.col("v"))), F.lit(0)).cast("long").alias("views"),
        F.count_if(on_p).alias("_dau_p"),
        F.coalesce(F.sum(F.when(on_p, F.col("l"))), F.lit(0)).alias("_likes_p"),
        F.coalesce(F.sum(F.when(on_p, F.col("v"))), F.lit(0)).alias("_views_p"),
    )
    ctr = percent("likes", "views")
    prev_ctr = ratio("_likes_p", "_views_p") * F.lit(100.0)
    return totals.select(
        F.lit(d).alias("report_date"),
        F.col("dau").cast("long").alias("dau"),
        "likes",
        "views",
        ctr.alias("ctr"),
        percent("dau", "_dau_p").alias("dau_ratio"),
        percent("likes", "_likes_p").alias("likes_ratio"),
        percent("views", "_views_p").alias("views_ratio"),
        round_half_even(ratio(ctr, prev_ctr) * F.lit(100.0), 2).alias("ctr_ratio"),
    )


def last_week(df: DataFrame, run_date) -> DataFrame:
    end = as_date(run_date) - dt.timedelta(days=1)
    return df.where(in_days("event_time", end - dt.timedelta(days=6), end))


def feed_weekly(feed: DataFrame, run_date) -> DataFrame:
    """Per day of the week before ``run_date``: DAU, likes, views, CTR in percent."""
    return (
        last_week(feed, run_date)
        .groupBy("event_date")
        .agg(
            F.count_distinct("user_id").alias("dau"),
            F.count_if(_is("like")).cast("long").alias("likes"),
            F.count_if(_is("view")).cast("long").alias("views"),
        )
        .withColumn("ctr", percent("likes", "views"))
    )


def audience_daily(feed: DataFrame, run_date) -> DataFrame:
    """:func:`feed_weekly` plus likes and views per active feed user."""
    weekly = feed_weekly(feed, run_date)
    return weekly.select(
        "event_date",
        "dau",
        "likes",
        "views",
        round_half_even(ratio("likes", "dau"), 2).alias("likes_per_user"),
        round_half_even(ratio("views", "dau"), 2).alias("views_per_user"),
        "ctr",
    )


def group_daily(feed: DataFrame) -> DataFrame:
    """Per group and UTC day: active users, likes, views and pooled CTR."""
    return (
        feed.groupBy("exp_group", "event_date")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count_if(_is("like")).cast("long").alias("likes"),
            F.count_if(_is("view")).cast("long").alias("views"),
        )
        .withColumn("ctr", ratio("likes", "views"))
    )


def approx_daily_dau(feed: DataFrame, rsd: float = 0.0075) -> DataFrame:
    """Per UTC day: DAU by HyperLogLog++ (relative standard deviation ``rsd``)
    with exact views and likes. Sketches merge map-side, so the shuffle holds
    one fixed-size sketch per day and partition instead of user ids."""
    return feed.groupBy("event_date").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("dau_approx"),
        F.count_if(_is("view")).cast("long").alias("views"),
        F.count_if(_is("like")).cast("long").alias("likes"),
    )


def app_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Every feed action and every message as (user, time, day, product, action).

    Messages carry the literal action 'message'; feed actions are kept as
    stored. Requires ``event_date`` on both inputs.
    """
    f = feed.select(
        "user_id", "event_time", "event_date", F.lit("feed").alias("product"), "action"
    )
    m = messages.select(
        "user_id",
        "event_time",
        "event_date",
        F.lit("messenger").alias("product"),
        F.lit("message").alias("action"),
    )
    return f.unionByName(m)


def user_involvement(events: DataFrame) -> DataFrame:
    """Per user over all history: first and last use, days spanned, active
    days and their ratio. Events are first reduced to (user, day)."""
    daily = events.groupBy("user_id", "event_date").agg(
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last")
    )
    per_user = daily.groupBy("user_id").agg(
        F.min("_first").alias("first_use"),
        F.max("_last").alias("last_use"),
        F.count(F.lit(1)).alias("active_days"),
    )
    span = (F.datediff(utc_date("last_use"), utc_date("first_use")) + 1).cast("int")
    return per_user.select(
        "user_id",
        "first_use",
        "last_use",
        span.alias("span_days"),
        "active_days",
        (F.col("active_days") / span).cast("double").alias("involvement"),
    )


def involvement_summary(involvement: DataFrame) -> DataFrame:
    """Users, superactive users (involvement exactly 1) with their percent, and
    the exact median involvement rounded to two decimals.

    The median ranks distinct involvement values (ratios of day counts, a few
    thousand at most), not users."""
    counts = involvement.agg(
        F.count(F.lit(1)).alias("all_users"),
        F.count_if(F.col("involvement") == 1.0).alias("superactive"),
    )
    median = interpolated_quantiles(involvement, [], "involvement", {"median": 0.5})
    return with_single_row(counts, median.select("median")).select(
        "all_users",
        "superactive",
        percent("superactive", "all_users").alias("superactive_pct"),
        round_half_even("median", 2).alias("median_involvement"),
    )


def approx_involvement_summary(involvement: DataFrame, accuracy: int = 10000) -> DataFrame:
    """:func:`involvement_summary` with a sketch-based, unrounded median whose
    rank error is at most ``1 / accuracy`` of the users."""
    return involvement.agg(
        F.count(F.lit(1)).alias("all_users"),
        F.count_if(F.col("involvement") == 1.0).alias("superactive"),
        F.percentile_approx("involvement", 0.5, accuracy).alias("median_involvement"),
    ).select(
        "all_users",
        "superactive",
        percent("superactive", "all_users").alias("superactive_pct"),
        "median_involvement",
    )


def product_mix_daily(events: DataFrame, run_date) -> DataFrame:
    """For the two days before ``run_date``: app users, actions per user, and
    users of both products or of the messenger only (by views, not likes)."""
    d = as_date(run_date) - dt.timedelta(days=1)
    rows = events.where(in_days("event_time", d - dt.timedelta(days=1), d))
    is_feed = F.col("product") == "feed"
    per_user = rows.groupBy("event_date", "user_id").agg(
        F.count_if(is_feed & _is("like")).alias("likes"),
        F.count_if(is_feed & _is("view")).alias("views"),
        F.count_if(F.col("product") == "messenger").alias("messages"),
    )
    both = (F.col("messages") > 0) & (F.col("views") > 0)
    only = (F.col("messages") > 0) & (F.col("views") == 0)
    daily = per_user.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum(F.col("likes") + F.col("views") + F.col("messages")).cast("long").alias("all_actions"),
        F.count_if(both).alias("feed_and_messenger"),
        F.count_if(only).alias("messenger_only"),
    )
    return daily.select(
        "event_date",
        "users",
        "all_actions",
        round_half_even(ratio("all_actions", "users"), 2).alias("actions_per_user"),
        "feed_and_messenger",
        percent("feed_and_messenger", "users").alias("feed_and_messenger_pct"),
        "messenger_only",
        percent("messenger_only", "users").alias("messenger_only_pct"),
    )


def activity_daily(sessionized: DataFrame, gap_minutes: float = 20.0) -> DataFrame:
    """Per day: sessions, active users, time in app and messages, in total and
    per active user. Time counts gaps below ``gap_minutes``; the per-user time
    is in hours."""
    # Gaps are summed as whole microseconds, so the total does not depend on
    # the order of addition and rounds the same way on every run.
    micros = F.round(F.col("gap_minutes") * F.lit(6e7)).cast("long")
    counted = F.when(F.col("gap_minutes") < F.lit(float(gap_minutes)), micros)
    daily = sessionized.groupBy("event_date").agg(
        F.count_if("session_start").alias("sessions"),
        F.count_distinct("user_id").alias("active_users"),
        (F.coalesce(F.sum(counted), F.lit(0)).cast("double") / F.lit(6e7)).alias("_minutes"),
        F.count_if(F.col("product") == "messenger").alias("messages"),
    )
    return daily.select(
        "event_date",
        "sessions",
        "active_users",
        round_half_even(ratio("sessions", "active_users"), 2).alias("sessions_per_user"),
        round_half_even("_minutes", 1).alias("time_in_minutes"),
        round_half_even(ratio("_minutes", "active_users") / F.lit(60.0), 2).alias(
            "time_in_hours_per_user"
        ),
        "messages",
        round_half_even(ratio("messages", "active_users"), 2).alias("messages_per_user"),
    )
