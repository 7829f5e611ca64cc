"""The latest value before each event, for users with any number of events.

A window over a user's whole history would put all events of one user in one
task. Events are split by time slot instead: the latest value is looked up inside
the slot, and before its first one it is the last value of an earlier slot, taken
from a summary with one row per user and slot.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def carried_forward(
    events: DataFrame, by: Iterable[str], value: str, into: str, slot_seconds: int = 3600
) -> DataFrame:
    """Adds ``into``: the latest non-NULL ``value`` among the events of the same
    ``by`` key (not NULL) that are not later than the event itself.

    Of several values at one time the smallest counts."""
    by = list(by)
    rows = events.withColumn("_slot", F.floor(F.unix_seconds("event_time") / F.lit(slot_seconds)))
    # Values come before other events of their time, the smallest of them last.
    order = ["event_time", F.col(value).isNull(), F.desc(value)]
    in_slot = Window.partitionBy(*by, "_slot").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    known = F.col(value).isNotNull()
    at_time = rows.where(known).groupBy(*by, "_slot", "event_time").agg(F.min(value).alias("_value"))
    last = at_time.groupBy(*by, "_slot").agg(F.max_by("_value", "event_time").alias("_value"))
    # Slots without values need the earlier ones too.
    slots = rows.groupBy(*by, "_slot").agg(F.lit(1).alias("_there")).join(last, [*by, "_slot"], "left")
    earlier = Window.partitionBy(*by).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    before = slots.select(*by, "_slot", F.last("_value", ignorenulls=True).over(earlier).alias("_before"))
    here = rows.withColumn("_here", F.last(value, ignorenulls=True).over(in_slot))
    return here.join(before, [*by, "_slot"]).withColumn(into, F.coalesce("_here", "_before")).drop("_slot", "_here", "_before")


def last_post_viewed(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Every message with the post that its sender had viewed last, up to the same second.

    ``viewed_at``, ``post_id`` and ``minutes_since_view`` are NULL without a view. Of
    several posts viewed in one second the smallest id counts."""
    # Repeated views of one second are one row.
    views = feed.where(F.col("action") == "view").groupBy("user_id", "event_time").agg(F.min("post_id").alias("post_id"))
    view = F.struct(F.col("event_time").alias("viewed_at"), "post_id")
    rows = messages.select("user_id", "receiver_id", "event_time", F.lit(True).alias("is_message")).unionByName(
        views.select("user_id", "event_time", F.lit(False).alias("is_message"), view.alias("view")), allowMissingColumns=True
    )
    minutes = (F.unix_micros("event_time") - F.unix_micros("seen.viewed_at")) / F.lit(6e7)
    return carried_forward(rows, ["user_id"], "view", "seen").where("is_message").select(
        "user_id", "receiver_id", "event_time", "seen.post_id", "seen.viewed_at", minutes.alias("minutes_since_view")
    )
