"""Experiment units and the per-unit metric transforms used by the tests.

A unit is one (exp_group, user_id) pair with its likes, views and CTR over a
date window. Units come from one aggregation of the feed; the event scan is
filtered by window and groups at the Parquet level.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.dates import in_days
from feedlens.functions.numeric import ratio
from feedlens.functions.randomness import bucket_of
from feedlens.operators.ranking import order_statistics

SEGMENT_DIMS = ("gender", "age", "country", "os", "source")
BALANCE_DIMS = ("country", "os", "source", "gender")


def _window_rows(feed: DataFrame, start, end, groups: Iterable[int] | None) -> DataFrame:
    rows = feed.where(in_days("event_time", start, end))
    if groups is not None:
        rows = rows.where(F.col("exp_group").isin([int(g) for g in groups]))
    return rows


def _ctr_aggs() -> list:
    return [
        F.count_if(F.col("action") == "like").cast("long").alias("likes"),
        F.count_if(F.col("action") == "view").cast("long").alias("views"),
    ]


def user_ctr(feed: DataFrame, start, end, groups: Iterable[int] | None = None) -> DataFrame:
    """Per (exp_group, user_id) in the window: likes, views, ctr = likes / views.

    Only actions spelled exactly 'like' or 'view' count; other rows still make
    their unit (0, 0, NULL). Repeated rows count each time.
    """
    return (
        _window_rows(feed, start, end, groups)
        .groupBy("exp_group", "user_id")
        .agg(*_ctr_aggs())
        .withColumn("ctr", ratio("likes", "views"))
    )


def user_ctr_by_segment(
    feed: DataFrame,
    start,
    end,
    groups: Iterable[int] | None = None,
    dims: Iterable[str] = SEGMENT_DIMS,
) -> DataFrame:
    """:func:`user_ctr` keyed also by the attributes stored on the rows.

    NULL matches NULL and text is compared exactly, so a user whose attributes
    change inside the window has one unit per combination.
    """
    dims = list(dims)
    return (
        _window_rows(feed, start, end, groups)
        .groupBy("exp_group", "user_id", *dims)
        .agg(*_ctr_aggs())
        .withColumn("ctr", ratio("likes", "views"))
    )


def group_sizes(units: DataFrame) -> DataFrame:
    """Units per group, units with NULL ctr included."""
    return units.groupBy("exp_group").agg(F.count(F.lit(1)).alias("users"))


def dimension_pairs(dims: Iterable[str]):
    """One (dimension, dimension_value) struct per dimension, the value as text."""
    return F.explode(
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


def split_balance(
    feed: DataFrame,
    start,
    end,
    groups: Iterable[int] | None = None,
    dims: Iterable[str] = BALANCE_DIMS,
) -> DataFrame:
    """Distinct users per group and value of each dimension, any action.

    Rows are first reduced to distinct (group, user, attributes), so a very
    active user fans out a few rows, not every event.
    """
    dims = list(dims)
    pairs = (
        _window_rows(feed, start, end, groups)
        .select("exp_group", "user_id", *dims)
        .distinct()
        .select("exp_group", "user_id", dimension_pairs(dims).alias("p"))
        .select("exp_group", "user_id", "p.dimension", "p.dimension_value")
    )
    return (
        pairs.distinct()
        .groupBy("exp_group", "dimension", "dimension_value")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def balance_difference(
    balance: DataFrame, a: int, b: int, dimension: str = "country"
) -> DataFrame:
    """Per value of one dimension: users of groups a and b and their relative
    difference in percent of their mean; NULL when a side lacks the value."""
    rows = balance.where(
        (F.col("dimension") == dimension) & F.col("exp_group").isin(int(a), int(b))
    )
    wide = rows.groupBy("dimension_value").agg(
        F.max(F.when(F.col("exp_group") == int(a), F.col("users"))).alias("users_a"),
        F.max(F.when(F.col("exp_group") == int(b), F.col("users"))).alias("users_b"),
    )
    diff = (F.col("users_a") - F.col("users_b")) / (
        (F.col("users_a") + F.col("users_b")) / F.lit(2.0)
    ) * F.lit(100.0)
    return wide.select(
        F.col("dimension_value").alias(dimension),
        "users_a",
        "users_b",
        diff.cast("double").alias("diff_pct"),
    )


def global_ctr(units: DataFrame) -> DataFrame:
    """Per group: summed likes and views and their ratio."""
    return (
        units.groupBy("exp_group")
        .agg(
            F.sum("likes").cast("long").alias("likes"),
            F.sum("views").cast("long").alias("views"),
        )
        .withColumn("global_ctr", ratio("likes", "views"))
    )


def smoothed_ctr(units: DataFrame, alpha: float = 5.0) -> DataFrame:
    """CTR smoothed toward the unit's own group's global CTR g:
    ``(likes + alpha * g) / (views + alpha)``."""
    # One row per experiment group (a design constant, a handful of groups);
    # a shuffle join on so few keys would put whole groups in single tasks.
    g = global_ctr(units).select("exp_group", F.col("global_ctr").alias("_g"))
    smoothed = (F.col("likes") + F.lit(float(alpha)) * F.col("_g")) / (
        F.col("views") + F.lit(float(alpha))
    )
    return (
        units.join(F.broadcast(g), "exp_group", "left")
        .withColumn("smoothed_ctr", smoothed.cast("double"))
        .drop("_g")
    )


def control_ctr(units: DataFrame, control: int) -> DataFrame:
    """One row: the control group's total likes over total views, as ``_g``."""
    return (
        units.where(F.col("exp_group") == int(control))
        .agg(ratio(F.sum("likes"), F.sum("views")).alias("_g"))
        .withColumn("_control", F.lit(int(control)))
    )


def linearized_likes(units: DataFrame, control: int, treatment: int) -> DataFrame:
    """``likes - g * views`` for units of both groups, g the control's global CTR."""
    pair = units.where(F.col("exp_group").isin(int(control), int(treatment)))
    g = control_ctr(pair, control)
    # ``g`` is a single row; the join on the constant control id broadcasts it.
    return (
        pair.withColumn("_control", F.lit(int(control)))
        .join(F.broadcast(g), "_control", "left")
        .withColumn(
            "linearized",
            (F.col("likes") - F.col("_g") * F.col("views")).cast("double"),
        )
        .drop("_control", "_g")
    )


def bucket_ctr(units: DataFrame, buckets: int = 50, quantile: float = 0.9) -> DataFrame:
    """Per (exp_group, bucket): users, pooled CTR and an exact high quantile.

    Each user_id lands in one bucket by a hash of the id alone. ``ctr_p90`` is
    the element at zero-based position floor(q n) of the bucket's n non-null
    CTRs in ascending order (for 1..10 and q = 0.9 that is 10).
    """
    tagged = units.withColumn("bucket", bucket_of("user_id", buckets))
    pooled = tagged.groupBy("exp_group", "bucket").agg(
        F.count(F.lit(1)).alias("users"),
        ratio(F.sum("likes"), F.sum("views")).alias("bucket_ctr"),
    )
    high = order_statistics(
        tagged,
        ["exp_group", "bucket"],
        "ctr",
        {"ctr_p90": lambda n: F.floor(n * F.lit(float(quantile)))},
    ).drop("n")
    return pooled.join(high, ["exp_group", "bucket"], "left").select(
        "exp_group", "bucket", "users", "bucket_ctr", "ctr_p90"
    )


def ratio_moments(units: DataFrame, by: Iterable[str]) -> DataFrame:
    """Per ``by`` key, what tests of CTR and of linearized likes need, from one aggregation.

    ``n``, summed, mean and (co)variances of ``likes`` and ``views`` over all units;
    ``n_ctr``, ``mean_ctr`` and ``var_ctr`` over units with a CTR.
    """
    likes, views = F.col("likes").cast("double"), F.col("views").cast("double")
    return units.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("likes").alias("likes"),
        F.sum("views").alias("views"),
        F.avg("likes").alias("mean_likes"),
        F.avg("views").alias("mean_views"),
        F.var_samp(likes).alias("var_likes"),
        F.var_samp(views).alias("var_views"),
        F.covar_samp(likes, views).alias("covar"),
        F.count("ctr").alias("n_ctr"),
        F.avg("ctr").alias("mean_ctr"),
        F.var_samp("ctr").alias("var_ctr"),
    )


def linearized_variance(moments: str, rate: Column) -> Column:
    """Sample variance of ``likes - rate * views`` from the struct column ``moments``."""
    m = lambda name: F.col(f"{moments}.{name}")
    # Rounding must not leave a variance below zero.
    return F.greatest(m("var_likes") - 2 * rate * m("covar") + rate * rate * m("var_views"), F.lit(0.0))
