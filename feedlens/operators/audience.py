"""How the audience grows and stays: weekly changes and registration cohorts.

Both work on (user, period) pairs. Events are reduced to those before anything
else, so a very active user counts as one row per period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.dates import as_date, in_days, utc_date
from feedlens.functions.numeric import ratio


def growth_weekly(events: DataFrame) -> DataFrame:
    """Per week from the first to the last with events: active users, split into
    new, retained and returned ones, and the users lost since the week before.

    A user's active week marks them as lost in the week after it, unless they are
    active then too."""
    weeks = events.select("user_id", F.trunc("event_date", "week").alias("week_start")).distinct()
    # At most one row per week of history for each user.
    own = Window.partitionBy("user_id").orderBy("week_start")
    before, after = F.lag("week_start").over(own), F.lead("week_start").over(own)
    following = F.date_add("week_start", 7)
    kind = (
        F.when(before.isNull(), "new")
        .when(before == F.date_sub("week_start", 7), "retained")
        .otherwise("returned")
    )
    active = F.struct("week_start", kind.alias("kind"))
    lost = F.struct(following.alias("week_start"), F.lit("lost").alias("kind"))
    stays = F.coalesce(after == following, F.lit(False))
    changes = weeks.select(F.when(stays, F.array(active)).otherwise(F.array(active, lost)).alias("c"))
    counts = (
        changes.select(F.explode("c").alias("c"))
        .groupBy("c.week_start")
        .agg(
            F.count_if(F.col("c.kind") != "lost").alias("active_users"),
            *[F.count_if(F.col("c.kind") == k).alias(f"{k}_users") for k in ("new", "retained", "returned", "lost")],
        )
    )
    span = counts.where("active_users > 0").agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    calendar = span.select(F.explode(F.expr("sequence(lo, hi, interval 7 days)")).alias("week_start"))
    return calendar.join(counts, "week_start", "left").na.fill(0)


def retention_cohorts(profiles: DataFrame, events: DataFrame, start, end) -> DataFrame:
    """Per registration day, source and number of days since: how many of the
    cohort's users were active. Days run to ``end``; those without activity count 0."""
    last = F.lit(as_date(end))
    members = profiles.where(in_days("registered_at", start, end)).select(
        "user_id", "source", utc_date("registered_at").alias("cohort_date")
    )
    cohorts = members.groupBy("cohort_date", "source").agg(F.count("*").alias("cohort_users"))
    days = F.explode(F.sequence(F.lit(0), F.datediff(last, "cohort_date"))).alias("day_n")
    active_days = events.where(in_days("event_time", start, end)).select("user_id", "event_date").distinct()
    active = (
        active_days.join(members, "user_id")
        .where("event_date >= cohort_date")
        .groupBy("cohort_date", "source", F.datediff("event_date", "cohort_date").alias("day_n"))
        .agg(F.count("*").alias("active_users"))
    )
    key = ["cohort_date", "source", "day_n"]
    return (
        cohorts.select("cohort_date", "source", days, "cohort_users")
        .join(active, key, "left")
        .select(*key, "cohort_users", F.coalesce("active_users", F.lit(0)).alias("active_users"))
        .withColumn("retention", ratio("active_users", "cohort_users"))
    )
