"""Chart data of the A/B analysis: distributions of user CTR by group and segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import distributions as D
from feedlens.operators import units as U
from feedlens.plans import sqltext as Q
from feedlens.plans.experiments import AB_END, AB_START, SEGMENT_TEST_DIMS
from feedlens.sources.events import read_feed


def _units(spark, source_dir, start, end, groups) -> DataFrame:
    return U.user_ctr(read_feed(spark, source_dir), start, end, groups)


def histogram(
    spark: SparkSession,
    source_dir: str,
    start_date=AB_START,
    end_date=AB_END,
    groups=(1, 2),
    bins: int = 40,
) -> DataFrame:
    """Equal-width histogram of user CTR per group, edges shared by the groups."""
    units = _units(spark, source_dir, start_date, end_date, groups)
    return D.histogram(units, "ctr", bins, ["exp_group"])


def metric_summary(
    spark: SparkSession, source_dir: str, start_date=AB_START, end_date=AB_END, groups=(1, 2)
) -> DataFrame:
    """Per group: units with a CTR, mean and exact median CTR."""
    units = _units(spark, source_dir, start_date, end_date, groups)
    return D.metric_summary(units, "ctr").select(
        "exp_group", "n", F.col("mean").alias("mean_ctr"), F.col("median").alias("median_ctr")
    )


def box_stats(
    spark: SparkSession, source_dir: str, start_date=AB_START, end_date=AB_END, groups=(1, 2)
) -> DataFrame:
    """Box-plot figures of user CTR per group."""
    return D.box_stats(_units(spark, source_dir, start_date, end_date, groups), "ctr")


def approx_box_stats(
    spark: SparkSession, source_dir: str, start_date=AB_START, end_date=AB_END, groups=(1, 2)
) -> DataFrame:
    """Box-plot figures of user CTR per group with sketch quartiles."""
    return D.approx_box_stats(_units(spark, source_dir, start_date, end_date, groups), "ctr")


def likes_views_density(
    spark: SparkSession, source_dir: str, start_date=AB_START, end_date=AB_END, groups=(1, 2)
) -> DataFrame:
    """How many units of each group have each pair of likes and views."""
    return D.likes_views_density(_units(spark, source_dir, start_date, end_date, groups))


def raw_vs_smoothed(
    spark: SparkSession,
    source_dir: str,
    start_date=AB_START,
    end_date=AB_END,
    groups=(1, 2),
    alpha: float = 5.0,
) -> DataFrame:
    """Raw and smoothed user CTR stacked under a method label."""
    units = _units(spark, source_dir, start_date, end_date, groups)
    return D.raw_vs_smoothed(U.smoothed_ctr(units, alpha))


def segment_ctr_histogram(
    spark: SparkSession,
    source_dir: str,
    start_date=AB_START,
    end_date=AB_END,
    group: int = 2,
    bins: int = 40,
    dims=SEGMENT_TEST_DIMS,
) -> DataFrame:
    """Histogram of treatment-group user CTR split by OS, source, country and
    gender; edges shared by all segments."""
    seg = U.user_ctr_by_segment(read_feed(spark, source_dir), start_date, end_date, [group])
    long = seg.where(F.col("ctr").isNotNull()).select(
        "ctr", U.dimension_pairs(dims).alias("p")
    ).select("p.dimension", "p.dimension_value", "ctr")
    return D.histogram(long, "ctr", bins, ["dimension", "dimension_value"])


# Reference SQL (DuckDB).

_U12 = Q.user_ctr_cte(AB_START, AB_END, (1, 2))


def _histogram_sql(units: str, keys: str, bins: int = 40) -> str:
    return f"""
WITH u AS (SELECT * FROM {units} x WHERE ctr IS NOT NULL),
s AS (SELECT CAST(min(ctr) AS DOUBLE) AS lo, CAST(max(ctr) AS DOUBLE) AS hi,
             (CAST(max(ctr) AS DOUBLE) - CAST(min(ctr) AS DOUBLE)) / {bins} AS w FROM u),
b AS (
  SELECT {keys}, CASE WHEN s.hi = s.lo THEN 0
    ELSE least(CAST(floor((ctr - s.lo) / s.w) AS INTEGER), {bins - 1}) END AS bin
  FROM u CROSS JOIN s
),
c AS (SELECT {keys}, bin, count(*) AS n FROM b GROUP BY ALL),
f AS (SELECT DISTINCT {keys} FROM u)
SELECT {', '.join('f.' + k.strip() for k in keys.split(','))}, r.bin,
  s.lo + r.bin * s.w AS bin_start, s.lo + r.bin * s.w + s.w AS bin_end,
  CAST(coalesce(c.n, 0) AS BIGINT) AS units
FROM f CROSS JOIN range(0, {bins}) r(bin) CROSS JOIN s
LEFT JOIN c ON {' AND '.join(f'c.{k.strip()} IS NOT DISTINCT FROM f.{k.strip()}' for k in keys.split(','))} AND c.bin = r.bin
"""


HISTOGRAM_SQL = _histogram_sql(_U12, "exp_group")

METRIC_SUMMARY_SQL = f"""
SELECT exp_group, CAST(count(ctr) AS BIGINT) AS n, avg(ctr) AS mean_ctr, median(ctr) AS median_ctr
FROM {_U12} u GROUP BY exp_group
"""

BOX_STATS_SQL = f"""
WITH u AS (SELECT * FROM {_U12} x WHERE ctr IS NOT NULL),
q AS (
  SELECT exp_group, CAST(count(*) AS BIGINT) AS n,
    quantile_cont(ctr, 0.25) AS q1, quantile_cont(ctr, 0.5) AS median, quantile_cont(ctr, 0.75) AS q3
  FROM u GROUP BY exp_group
),
w AS (
  SELECT q.exp_group,
    min(ctr) FILTER (WHERE ctr >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
    max(ctr) FILTER (WHERE ctr <= q3 + 1.5 * (q3 - q1)) AS whisker_high
  FROM u JOIN q USING (exp_group) GROUP BY q.exp_group
)
SELECT q.exp_group, q.n, q.q1, q.median, q.q3, w.whisker_low, w.whisker_high,
  CAST((SELECT count(*) FROM u WHERE u.exp_group = q.exp_group
        AND (u.ctr < w.whisker_low OR u.ctr > w.whisker_high)) AS BIGINT) AS outliers
FROM q JOIN w USING (exp_group)
"""

LIKES_VIEWS_DENSITY_SQL = f"""
SELECT exp_group, likes, views, CAST(count(*) AS BIGINT) AS users,
  CAST(likes AS DOUBLE) / NULLIF(views, 0) AS ctr
FROM {_U12} u GROUP BY exp_group, likes, views
"""

RAW_VS_SMOOTHED_SQL = f"""
WITH u AS {_U12},
g AS (SELECT exp_group, CAST(sum(likes) AS DOUBLE) / NULLIF(sum(views), 0) AS g FROM u GROUP BY exp_group),
s AS (SELECT u.*, (likes + 5 * g.g) / (views + 5) AS smoothed FROM u JOIN g USING (exp_group))
SELECT exp_group, user_id, 'raw' AS method, ctr AS value FROM s
UNION ALL
SELECT exp_group, user_id, 'smoothed', smoothed FROM s
"""


def _segment_long_sql() -> str:
    parts = []
    for d in SEGMENT_TEST_DIMS:
        parts.append(
            f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS dimension_value, ctr "
            f"FROM {Q.user_ctr_cte(AB_START, AB_END, (2,)).replace('GROUP BY exp_group, user_id', 'GROUP BY exp_group, user_id, gender, age, country, os, source').replace('SELECT exp_group, user_id,', 'SELECT exp_group, user_id, gender, age, country, os, source,')} x"
        )
    return "(" + "\nUNION ALL\n".join(parts) + ")"


SEGMENT_CTR_HISTOGRAM_SQL = _histogram_sql(_segment_long_sql(), "dimension, dimension_value")
