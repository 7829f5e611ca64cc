"""Distribution summaries of a per-unit metric: the data behind the charts.

Histograms share their bin edges across all groups; quantiles are exact
(computed over distinct values with counts) or sketch-based for metrics with
very many distinct values.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.numeric import ratio
from feedlens.operators.frames import with_single_row
from feedlens.operators.ranking import interpolated_quantiles


def histogram(df: DataFrame, value: str, bins: int, by: Iterable[str] = ()) -> DataFrame:
    """Equal-width counts of non-null ``value`` per ``by`` key and bin.

    Edges come from the min and max over all rows, shared by every key; the
    maximum falls in the last bin, and when min = max everything is in bin 0.
    Every key present gets all ``bins`` rows, empty bins with 0 units.
    """
    by = list(by)
    present = df.where(F.col(value).isNotNull())
    edges = present.agg(
        F.min(value).cast("double").alias("_lo"), F.max(value).cast("double").alias("_hi")
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    pos = F.floor((F.col(value) - F.col("_lo")) / F.col("_w")).cast("int")
    binned = with_single_row(present, edges).select(
        *by,
        F.when(F.col("_hi") == F.col("_lo"), F.lit(0))
        .otherwise(F.least(pos, F.lit(bins - 1)))
        .alias("bin"),
    )
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("units"))
    if by:
        keys = present.select(*by).distinct()
        frame = keys.select(*by, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    else:
        frame = edges.select(F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    # Keys may be NULL (a segment of users without the attribute): match null-safely.
    c = counts.select(*[F.col(k).alias(f"_c_{k}") for k in by], F.col("bin").alias("_c_bin"), "units")
    cond = F.col("bin") == F.col("_c_bin")
    for k in by:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_c_{k}"))
    filled = frame.join(c, cond, "left")
    return with_single_row(filled, edges).select(
        *by,
        "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_start"),
        (F.col("_lo") + F.col("bin") * F.col("_w") + F.col("_w")).alias("bin_end"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
    )


def metric_summary(df: DataFrame, value: str, by: Iterable[str] = ("exp_group",)) -> DataFrame:
    """Per key: n non-null values, their mean and exact median."""
    by = list(by)
    base = df.groupBy(*by).agg(
        F.count(value).alias("n"), F.avg(F.col(value).cast("double")).alias("mean")
    )
    med = interpolated_quantiles(df, by, value, {"median": 0.5}).drop("n")
    return base.join(med, by, "left")


def _whiskers(df: DataFrame, value: str, by: list[str], quartiles: DataFrame) -> DataFrame:
    """Whiskers at the furthest values within 1.5 IQR of the quartiles and the
    count of values beyond them, from per-value counts."""
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, F.col(value).cast("double").alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    # One row per output group (the summary itself); a shuffle join on a few
    # group keys would put whole groups in single tasks.
    q = quartiles.withColumn("iqr", F.col("q3") - F.col("q1"))
    joined = counted.join(F.broadcast(q), by)
    low_fence = F.col("q1") - F.lit(1.5) * F.col("iqr")
    high_fence = F.col("q3") + F.lit(1.5) * F.col("iqr")
    w = joined.groupBy(*by).agg(
        F.min(F.when(F.col("_v") >= low_fence, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= high_fence, F.col("_v"))).alias("whisker_high"),
    )
    beyond = joined.join(F.broadcast(w), by).groupBy(*by).agg(
        F.coalesce(
            F.sum(
                F.when(
                    (F.col("_v") < F.col("whisker_low")) | (F.col("_v") > F.col("whisker_high")),
                    F.col("_c"),
                )
            ),
            F.lit(0),
        )
        .cast("long")
        .alias("outliers")
    )
    return q.join(w, by).join(beyond, by).select(
        *by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def box_stats(df: DataFrame, value: str, by: Iterable[str] = ("exp_group",)) -> DataFrame:
    """Box-plot figures: interpolated quartiles, whiskers, outlier count."""
    by = list(by)
    quartiles = interpolated_quantiles(df, by, value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return _whiskers(df, value, by, quartiles)


# The sketch returns the value at rank ceil(q n). Just above the lower quartile, that
# is always the whole rank nearest to its exact position, (n - 1) q + 1.
SKETCH_QUARTILES = [0.25 + 1e-9, 0.5, 0.75]


def approx_box_stats(
    df: DataFrame, value: str, by: Iterable[str] = ("exp_group",), accuracy: int = 10000
) -> DataFrame:
    """:func:`box_stats` with sketch quartiles (rank error at most n / accuracy);
    whiskers and outliers follow exactly from the returned quartiles."""
    by = list(by)
    quartiles = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(F.col(value).cast("double"), SKETCH_QUARTILES, accuracy).alias("_q"),
        )
        .select(*by, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))])
    )
    return _whiskers(df, value, by, quartiles)


def likes_views_density(units: DataFrame) -> DataFrame:
    """Units per (group, likes, views) pair, with that pair's CTR."""
    return (
        units.groupBy("exp_group", "likes", "views")
        .agg(F.count(F.lit(1)).alias("users"))
        .withColumn("ctr", ratio("likes", "views"))
    )


def raw_vs_smoothed(smoothed: DataFrame) -> DataFrame:
    """Two rows per unit under a ``method`` label: 'raw' CTR and 'smoothed' CTR."""
    pairs = F.explode(
        F.array(
            F.struct(F.lit("raw").alias("method"), F.col("ctr").alias("value")),
            F.struct(F.lit("smoothed").alias("method"), F.col("smoothed_ctr").alias("value")),
        )
    )
    return smoothed.select("exp_group", "user_id", pairs.alias("p")).select(
        "exp_group", "user_id", "p.method", "p.value"
    )
