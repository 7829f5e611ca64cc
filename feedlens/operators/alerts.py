"""Hourly metrics of the app and the range usual for each hour of the day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.dates import utc_midnight
from feedlens.functions.numeric import ratio

HOURLY_METRICS = ["feed_users", "message_users", "views", "likes", "ctr", "messages"]
TOLERANCE = 1e-9


def _hour(ts: dt.datetime) -> int:
    return int(ts.timestamp()) // 3600


def hourly_metrics(events: DataFrame, first_hour: int, last_hour: int) -> DataFrame:
    """Per hour since 1970 from ``first_hour`` to ``last_hour``: users, views,
    likes, CTR and messages. An hour without events counts 0."""
    is_feed = F.col("product") == "feed"
    hour = F.floor(F.unix_seconds("event_time") / F.lit(3600)).alias("hour")
    per_user = events.groupBy(hour, "user_id").agg(
        F.count_if(is_feed).alias("feed_rows"),
        F.count_if(is_feed & (F.col("action") == "view")).alias("views"),
        F.count_if(is_feed & (F.col("action") == "like")).alias("likes"),
        F.count_if(~is_feed).alias("messages"),
    )
    counts = per_user.groupBy("hour").agg(
        F.count_if(F.col("feed_rows") > 0).alias("feed_users"),
        F.count_if(F.col("messages") > 0).alias("message_users"),
        *[F.sum(c).alias(c) for c in ("views", "likes", "messages")],
    )
    hours = events.sparkSession.range(first_hour, last_hour + 1).withColumnRenamed("id", "hour")
    return hours.join(counts, "hour", "left").na.fill(0).withColumn("ctr", ratio("likes", "views"))


def metric_alerts(events: DataFrame, start, end, days: int = 7) -> DataFrame:
    """Flags hourly metrics outside 1.5 interquartile ranges of the quartiles of
    the same hour and its two neighbours on the ``days`` days before.

    ``events`` must reach back to ``days`` days and an hour before ``start``."""
    first, last = _hour(utc_midnight(start)), _hour(utc_midnight(end)) + 23
    hourly = hourly_metrics(events, first - 24 * days - 1, last)
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in HOURLY_METRICS])
    values = hourly.select("hour", F.explode(pairs).alias("m")).select("hour", "m.*")
    # Each value goes to the hours it is a comparison for, and to its own as
    # offset 0: rows are hours of the range, however many events there are.
    offsets = [0] + [24 * day + near for day in range(1, days + 1) for near in (-1, 0, 1)]
    spread = values.select("metric", "value", "hour", F.explode(F.array(*map(F.lit, offsets))).alias("offset"))
    usual = F.when(F.col("offset") > 0, F.col("value"))
    ranges = (
        spread.groupBy("metric", (F.col("hour") + F.col("offset")).alias("hour"))
        .agg(
            F.max(F.when(F.col("offset") == 0, F.col("value"))).alias("value"),
            F.percentile(usual, F.array(F.lit(0.25), F.lit(0.75))).alias("q"),
        )
        .where(F.col("hour").between(first, last))
    )
    reach = 1.5 * (F.col("q")[1] - F.col("q")[0])
    outside = (F.col("value") < F.col("low") - TOLERANCE) | (F.col("value") > F.col("high") + TOLERANCE)
    known = F.col("value").isNotNull() & F.col("low").isNotNull()
    return ranges.select(
        "metric",
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
        "value",
        (F.col("q")[0] - reach).alias("low"),
        (F.col("q")[1] + reach).alias("high"),
    ).withColumn("alert", F.coalesce(known & outside, F.lit(False)))
