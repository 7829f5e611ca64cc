"""Morning reports: one row of message text each, plus their chart series.

The text is assembled from Column expressions, so the report is one small
Spark result; the chart series are written as a table for the charting
side, one long row per point.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.dates import as_date
from feedlens.functions.numeric import decimal_text, integer_text
from feedlens.operators import product as P
from feedlens.operators.sessions import sessionize
from feedlens.plans import product as PP
from feedlens.session import table_location
from feedlens.sources.events import read_feed, read_messages
from feedlens.sources.tables import overwrite_partitions

RUN_DATE = "2025-05-01"
SERIES_COLUMNS = ["report", "panel", "metric", "event_date", "label", "value", "is_recent"]


def _series(frame: DataFrame, report: str, panels: dict[str, list[str]], label_fmt: str) -> DataFrame:
    """Unpivots daily metric columns into long chart rows and flags each
    metric's three most recent points."""
    # One fan-out for all panels: the metrics are aggregated once.
    points = [
        F.struct(F.lit(panel).alias("panel"), F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for panel, metrics in panels.items()
        for m in metrics
    ]
    out = frame.select("event_date", F.explode(F.array(*points)).alias("p")).select(
        F.lit(report).alias("report"),
        "p.panel",
        "p.metric",
        "event_date",
        F.date_format("event_date", label_fmt).alias("label"),
        "p.value",
    )
    # A week of points per metric: the window sees at most seven rows per key.
    recent = Window.partitionBy("report", "panel", "metric").orderBy(F.col("event_date").desc())
    return out.withColumn("is_recent", F.row_number().over(recent) <= 3)


def feed_series(feed: DataFrame, run_date) -> DataFrame:
    weekly = P.feed_weekly(feed, run_date)
    return _series(
        weekly,
        "feed",
        {"dau": ["dau"], "ctr": ["ctr"], "likes": ["likes"], "views": ["views"]},
        "dd-MM",
    )


def app_series(feed: DataFrame, events: DataFrame, run_date) -> DataFrame:
    audience = P.audience_daily(feed, run_date)
    app = _series(
        audience,
        "app",
        {
            "counts": ["likes", "views"],
            "dau": ["dau"],
            "per_user": ["likes_per_user", "views_per_user"],
            "ctr": ["ctr"],
        },
        "dd.MM.yy",
    )
    activity = P.activity_daily(sessionize(P.last_week(events, run_date), "dashboard"))
    act = _series(
        activity,
        "activity",
        {
            "absolute": ["sessions", "time_in_minutes", "messages"],
            "per_user": ["sessions_per_user", "time_in_hours_per_user", "messages_per_user"],
        },
        "dd.MM.yy",
    )
    return app.unionByName(act)


def report_series(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Chart data of both reports as (report, panel, metric, event_date, label,
    value, is_recent): the feed's DAU, CTR, likes and views; the app's counts,
    DAU, per-user counts and CTR; sessions, time and messages."""
    start = as_date(run_date) - dt.timedelta(days=7)
    end = as_date(run_date) - dt.timedelta(days=1)
    feed = read_feed(spark, source_dir, start, end)
    events = P.app_events(feed, read_messages(spark, source_dir, start, end))
    return feed_series(feed, run_date).unionByName(app_series(feed, events, run_date)).select(
        *SERIES_COLUMNS
    )


def _write_series(series: DataFrame, path: str, run_date) -> None:
    tagged = series.withColumn("run_date", F.lit(as_date(run_date)))
    overwrite_partitions(tagged, path, ["run_date"])


def feed_report(
    spark: SparkSession, source_dir: str, run_date=RUN_DATE, series_table: str | None = None
) -> DataFrame:
    """The morning feed message for ``run_date`` and its seven-day chart series.

    The series (DAU, likes, views, CTR per day) is written to
    ``series_table`` partitioned by run date; the text row is returned.
    """
    d = as_date(run_date) - dt.timedelta(days=1)
    feed = read_feed(spark, source_dir, d - dt.timedelta(days=6), d)
    path = series_table or table_location(spark, source_dir, "feed_report_series")
    _write_series(feed_series(feed, run_date), path, run_date)
    dod = P.feed_day_over_day(feed, run_date)
    lines = [
        F.concat(F.lit("On "), F.date_format("report_date", "yyyy-MM-dd")),
        F.concat(
            F.lit("There were "), integer_text("dau"), F.lit(" active users ("),
            decimal_text("dau_ratio"), F.lit("% of the previous day)."),
        ),
        F.concat(
            F.lit("Users liked "), integer_text("likes"), F.lit(" posts ("),
            decimal_text("likes_ratio"), F.lit("% of the previous day)."),
        ),
        F.concat(
            F.lit("Users viewed "), integer_text("views"), F.lit(" posts ("),
            decimal_text("views_ratio"), F.lit("% of the previous day)."),
        ),
        F.concat(
            F.lit("CTR was "), decimal_text("ctr"), F.lit(" ("),
            decimal_text("ctr_ratio"), F.lit("% of the previous day)."),
        ),
    ]
    return dod.select("report_date", F.concat_ws("\n\n", *lines).alias("text"))


def app_report(
    spark: SparkSession, source_dir: str, run_date=RUN_DATE, series_table: str | None = None
) -> DataFrame:
    """The morning whole-app message for ``run_date`` and its chart series.

    Text: superactive share and median involvement over all history, then
    yesterday's product mix, chosen by date (NULL numbers when yesterday had
    no events). The app and activity series are written to ``series_table``.
    """
    d = as_date(run_date) - dt.timedelta(days=1)
    feed, messages = read_feed(spark, source_dir), read_messages(spark, source_dir)
    events = P.app_events(feed, messages)
    path = series_table or table_location(spark, source_dir, "app_report_series")
    week_feed = P.last_week(feed, run_date)
    _write_series(app_series(week_feed, P.last_week(events, run_date), run_date), path, run_date)
    summary = P.involvement_summary(P.user_involvement(events))
    mix = P.product_mix_daily(events, run_date).where(F.col("event_date") == F.lit(d))
    day = summary.withColumn("report_date", F.lit(d)).join(
        F.broadcast(mix.withColumnRenamed("event_date", "report_date")), "report_date", "left"
    )
    lines = [
        F.concat(decimal_text("superactive_pct"), F.lit("% of the total number of users are active every day.")),
        F.concat(F.lit("Median engagement is "), decimal_text("median_involvement"), F.lit(".")),
        F.concat(F.lit("On "), F.date_format("report_date", "yyyy-MM-dd")),
        F.concat(decimal_text("feed_and_messenger_pct"), F.lit("% of the total users used the feed and messenger.")),
        F.concat(decimal_text("messenger_only_pct"), F.lit("% of the total users used the messenger only.")),
        F.concat(decimal_text("actions_per_user"), F.lit(" actions per user.")),
    ]
    return day.select("report_date", F.concat_ws("\n\n", *lines).alias("text"))


def _text_sql(expr: str) -> str:
    """Shortest text of a value rounded to at most two decimals; NULL as 'null'."""
    trimmed = f"regexp_replace(printf('%.2f', {expr}), '0+$', '')"
    return (
        f"coalesce(CASE WHEN {trimmed} LIKE '%.' THEN {trimmed} || '0' ELSE {trimmed} END, 'null')"
    )


def _int_sql(expr: str) -> str:
    return f"coalesce(CAST({expr} AS VARCHAR), 'null')"


FEED_REPORT_SQL = f"""
SELECT report_date,
  'On ' || strftime(report_date, '%Y-%m-%d') || chr(10) || chr(10) ||
  'There were ' || {_int_sql('dau')} || ' active users (' || {_text_sql('dau_ratio')} || '% of the previous day).' || chr(10) || chr(10) ||
  'Users liked ' || {_int_sql('likes')} || ' posts (' || {_text_sql('likes_ratio')} || '% of the previous day).' || chr(10) || chr(10) ||
  'Users viewed ' || {_int_sql('views')} || ' posts (' || {_text_sql('views_ratio')} || '% of the previous day).' || chr(10) || chr(10) ||
  'CTR was ' || {_text_sql('ctr')} || ' (' || {_text_sql('ctr_ratio')} || '% of the previous day).' AS text
FROM ({PP.FEED_DAY_OVER_DAY_SQL}) d
"""

APP_REPORT_SQL = f"""
SELECT DATE '2025-04-30' AS report_date,
  {_text_sql('s.superactive_pct')} || '% of the total number of users are active every day.' || chr(10) || chr(10) ||
  'Median engagement is ' || {_text_sql('s.median_involvement')} || '.' || chr(10) || chr(10) ||
  'On 2025-04-30' || chr(10) || chr(10) ||
  {_text_sql('m.feed_and_messenger_pct')} || '% of the total users used the feed and messenger.' || chr(10) || chr(10) ||
  {_text_sql('m.messenger_only_pct')} || '% of the total users used the messenger only.' || chr(10) || chr(10) ||
  {_text_sql('m.actions_per_user')} || ' actions per user.' AS text
FROM ({PP.INVOLVEMENT_SUMMARY_SQL}) s
LEFT JOIN ({PP.PRODUCT_MIX_DAILY_SQL}) m ON m.event_date = DATE '2025-04-30'
"""
