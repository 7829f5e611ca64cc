"""Per-user daily counters of the feed and the messenger, and their slices.

Keys carry the attributes as stored on the event rows (gender, age, OS), with
NULL matching NULL, so a user who changes OS during a day has two rows. Both
sides are reduced to one row per key before they meet, and the final
combination is a union followed by one aggregation rather than a full outer
join on nullable keys.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.sources.schemas import SLICE_COUNTERS

USER_KEYS = ["event_date", "user_id", "gender", "age", "os"]
SLICE_DIMS = ("gender", "os", "age")
_MESSENGER = ["messages_sent", "users_sent", "messages_received", "users_received"]


def feed_user_daily(feed: DataFrame) -> DataFrame:
    """Per day, user and row attributes: views and likes (exact action names)."""
    return feed.groupBy(*USER_KEYS).agg(
        F.count_if(F.col("action") == "like").cast("long").alias("likes"),
        F.count_if(F.col("action") == "view").cast("long").alias("views"),
    )


def messages_sent_daily(messages: DataFrame) -> DataFrame:
    """Per day, sender and sender attributes: messages with a receiver and
    distinct receivers. A key whose rows all lack a receiver has 0 and 0."""
    return messages.groupBy(*USER_KEYS).agg(
        F.count("receiver_id").alias("messages_sent"),
        F.count_distinct("receiver_id").alias("users_sent"),
    )


def messages_received_daily(messages: DataFrame) -> DataFrame:
    """Per day and receiver: messages received and distinct senders."""
    return (
        messages.where(F.col("receiver_id").isNotNull())
        .groupBy("event_date", "receiver_id")
        .agg(
            F.count(F.lit(1)).alias("messages_received"),
            F.count_distinct("user_id").alias("users_received"),
        )
    )


def _received_as_user(messages: DataFrame) -> DataFrame:
    return messages_received_daily(messages).withColumnRenamed("receiver_id", "user_id")


def message_pairs(messages: DataFrame) -> DataFrame:
    """Messages counted per (sender key, receiver): ``n`` rows each.

    Pairs keep both distinct counts exact when partial counts from several
    inputs are added up later (a receiver written to in two batches is still
    one receiver), so they are the mergeable form of the messenger side.
    """
    return messages.groupBy(*USER_KEYS, "receiver_id").agg(F.count(F.lit(1)).alias("n"))


def messenger_from_pairs(pairs: DataFrame) -> DataFrame:
    """:func:`messenger_user_daily` computed from message pairs.

    A pair may come in several rows (partial counts from several inputs): their
    ``n`` add up, and each receiver or sender counts once.
    """
    with_receiver = F.col("receiver_id").isNotNull()
    sent = pairs.groupBy(*USER_KEYS).agg(
        F.coalesce(F.sum(F.when(with_receiver, F.col("n"))), F.lit(0)).cast("long").alias("messages_sent"),
        F.count_distinct("receiver_id").alias("users_sent"),
    )
    received = (
        pairs.where(with_receiver)
        .groupBy("event_date", "receiver_id")
        .agg(
            F.sum("n").cast("long").alias("messages_received"),
            F.count_distinct("user_id").alias("users_received"),
        )
        .withColumnRenamed("receiver_id", "user_id")
    )
    joined = sent.join(received, ["event_date", "user_id"], "left")
    return joined.select(
        *USER_KEYS,
        "messages_sent",
        "users_sent",
        F.coalesce("messages_received", F.lit(0)).cast("long").alias("messages_received"),
        F.coalesce("users_received", F.lit(0)).cast("long").alias("users_received"),
    )


def messenger_user_daily(messages: DataFrame) -> DataFrame:
    """Sent counts of each sender key with the same user's received counts of
    that day (matched on day and user only). Users who only received that day
    have no row."""
    return messenger_from_pairs(message_pairs(messages))


def messenger_user_daily_full(messages: DataFrame, profiles: DataFrame) -> DataFrame:
    """:func:`messenger_user_daily` plus one row per receiver and day without
    any sent row that day, with attributes from the profile table (NULL when
    the user has no profile) and zero sent counts."""
    base = messenger_user_daily(messages)
    senders = messages.select("event_date", "user_id").distinct()
    silent = _received_as_user(messages).join(senders, ["event_date", "user_id"], "left_anti")
    attrs = profiles.select("user_id", "gender", "age", "os")
    extra = silent.join(attrs, "user_id", "left").select(
        *USER_KEYS,
        F.lit(0).cast("long").alias("messages_sent"),
        F.lit(0).cast("long").alias("users_sent"),
        F.col("messages_received").cast("long"),
        F.col("users_received").cast("long"),
    )
    return base.unionByName(extra)


def user_daily_from_counts(feed_counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Feed counts per user key (views, likes) and message pairs combined into
    the per-user daily table: a union of both sides and one aggregation, which
    matches NULL keys the way a null-safe outer join would. Feed counts may
    repeat a key (partials from several inputs); the aggregation adds them."""
    zero = F.lit(0).cast("long")
    feed_side = feed_counts.select(
        *USER_KEYS, "views", "likes", *[zero.alias(c) for c in _MESSENGER]
    )
    msg_side = messenger_from_pairs(pairs).select(
        *USER_KEYS, zero.alias("views"), zero.alias("likes"), *_MESSENGER
    )
    return (
        feed_side.unionByName(msg_side)
        .groupBy(*USER_KEYS)
        .agg(*[F.sum(c).cast("long").alias(c) for c in SLICE_COUNTERS])
    )


def user_daily(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Feed and messenger counters per (day, user, gender, age, os), zero where
    a side lacks the key."""
    return user_daily_from_counts(feed_user_daily(feed), message_pairs(messages))


def dimension_slices(daily: DataFrame, dims: Iterable[str] = SLICE_DIMS) -> DataFrame:
    """Sums the six counters per day and value of each dimension.

    The value is the attribute as text ('0', '27', 'iOS'); NULL forms its own
    row. users_sent and users_received are sums of per-user counts.
    """
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(d).alias("dimension"),
                    F.col(d).cast("string").alias("dimension_value"),
                )
                for d in dims
            ]
        )
    )
    long = daily.select("event_date", *SLICE_COUNTERS, pairs.alias("p")).select(
        "event_date", "p.dimension", "p.dimension_value", *SLICE_COUNTERS
    )
    return long.groupBy("event_date", "dimension", "dimension_value").agg(
        *[F.sum(c).cast("long").alias(c) for c in SLICE_COUNTERS]
    )


def slices(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Slice rows for every day present in the given events."""
    return dimension_slices(user_daily(feed, messages))


def slices_from_partials(feed_partials: DataFrame, pair_partials: DataFrame) -> DataFrame:
    """Slice rows from partial counts staged by several inputs: feed counts
    per user key (views, likes) and message pairs (n), possibly repeated
    across inputs. The per-user aggregations add them up and keep distinct
    counts exact, so the pairs need no shuffle of their own before."""
    return dimension_slices(user_daily_from_counts(feed_partials, pair_partials))


def compare_slices(right: DataFrame, stored: DataFrame) -> DataFrame:
    """Per day: right slices, stored ones that differ, lack or are in excess, and
    the views, likes and messages that the stored ones miss."""
    sides = right.withColumn("_right", F.lit(1)).unionByName(stored.withColumn("_right", F.lit(0)))
    is_right = F.col("_right") == 1

    def gap(counter):
        return F.coalesce(F.sum(F.when(is_right, F.col(counter)).otherwise(-F.col(counter))), F.lit(0))

    # Grouping also pairs the slices whose value is NULL.
    pairs = sides.groupBy("event_date", "dimension", "dimension_value").agg(
        F.count_if(is_right).alias("_n_right"),
        F.count_if(~is_right).alias("_n_stored"),
        *[gap(c).alias(c) for c in SLICE_COUNTERS],
    )
    differs = F.col("_n_right") != F.col("_n_stored")
    for counter in SLICE_COUNTERS:
        differs = differs | (F.col(counter) != 0)
    by_gender = F.col("dimension") == "gender"
    missing = {"missing_views": "views", "missing_likes": "likes", "missing_messages": "messages_sent"}
    return pairs.groupBy("event_date").agg(
        F.sum("_n_right").alias("slices"),
        F.count_if(differs).alias("wrong_slices"),
        *[F.coalesce(F.sum(F.when(by_gender, F.col(c))), F.lit(0)).alias(name) for name, c in missing.items()],
    )
