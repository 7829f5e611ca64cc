"""Jobs that plan CTR tests, watch them while they run, and sharpen their result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.dates import as_date, in_days, utc_date
from feedlens.functions.numeric import ratio
from feedlens.functions.stats import normal_two_sided
from feedlens.operators import hypothesis, monitoring
from feedlens.plans import sqltext as Q
from feedlens.plans.experiments import AA_END, AA_START, AB_END, AB_START, plan_units_daily
from feedlens.sources.events import read_feed, read_plan

DURATION_START, DURATION_DAYS = "2025-04-01", 30
# Normal quantiles of a two-sided test at 0.05 and of power 0.8, added.
DETECTABLE = 2.801585


def sequential_ctr_monitor(spark: SparkSession, source_dir: str, alpha: float = 0.05) -> DataFrame:
    """Each day's CTR test of all data so far, for every planned test, with the
    bound that keeps the error of looking daily at ``alpha``."""
    plan = read_plan(spark, source_dir).where("metric = 'ctr' AND start_date <= end_date")
    daily = plan_units_daily(read_feed(spark, source_dir), plan, "control_group", "end_date")
    unit = ["test_id", "exp_group", "control_group", "user_id"]
    side = F.when(F.col("exp_group") == F.col("control_group"), 0).otherwise(1)
    units = monitoring.ctr_so_far(daily, unit, "end_date").withColumn("_side", side)
    tests = hypothesis.welch_t_test(units, "ctr", 0, 1, by=["test_id", "event_date"], group_col="_side")

    looks = (F.datediff("end_date", "start_date") + 1).alias("looks")
    # One value per different length of a test, in days.
    lengths = [r["looks"] for r in plan.select(looks).distinct().collect()]
    bounds = [(n, k, z) for n in lengths for k, z in enumerate(monitoring.stopping_bounds(n, alpha))]
    days = F.posexplode(F.sequence("start_date", "end_date")).alias("look", "event_date")
    calendar = plan.select("test_id", looks, days).join(
        spark.createDataFrame(bounds, "looks int, look int, boundary double"), ["looks", "look"]
    )
    return calendar.join(tests, ["test_id", "event_date"], "left").select(
        "test_id",
        "event_date",
        F.coalesce("n_a", F.lit(0)).alias("n_control"),
        F.coalesce("n_b", F.lit(0)).alias("n_treatment"),
        F.col("mean_a").alias("mean_control"),
        F.col("mean_b").alias("mean_treatment"),
        "p_value",
        "boundary",
        F.coalesce(F.col("p_value") < normal_two_sided("boundary"), F.lit(False)).alias("reject"),
    )


# The daily tests alone: the bounds come from a recursion that SQL can't state.
DAILY_CUMULATIVE_TESTS_SQL = f"""
WITH d AS (
  SELECT *, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS event_date
  FROM experiment_plan WHERE metric = 'ctr'
), u AS (
  SELECT test_id, d.event_date, CASE WHEN f.exp_group = control_group THEN 0 ELSE 1 END AS exp_group, user_id,
    CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
  FROM d JOIN feed_actions f ON f.exp_group IN (control_group, treatment_group)
    AND {Q.utc_day('f.event_time')} BETWEEN start_date AND d.event_date
  GROUP BY ALL
), w AS ({Q.welch_select(Q.moments_select('u', 'ctr', 0, 1, keys='test_id, event_date'), keys='test_id, event_date')})
SELECT test_id, event_date, coalesce(n_a, 0) AS n_control, coalesce(n_b, 0) AS n_treatment,
  mean_a AS mean_control, mean_b AS mean_treatment, p_value
FROM d LEFT JOIN w USING (test_id, event_date)
"""


def cuped_ctr_test(
    spark: SparkSession,
    source_dir: str,
    start_date=AB_START,
    end_date=AB_END,
    pre_start=AA_START,
    pre_end=AA_END,
    pairs=((0, 3), (1, 2)),
    alpha: float = 0.05,
) -> DataFrame:
    """Welch tests of CTR less what each user's CTR before the test explains.

    One aggregation counts both periods; ``pairs`` lists (control, treatment)."""
    during, before = in_days("event_time", start_date, end_date), in_days("event_time", pre_start, pre_end)
    feed = read_feed(spark, source_dir).where(during | before)
    counts = feed.groupBy("user_id", "exp_group").agg(
        *[
            F.count_if(period & (F.col("action") == action)).alias(f"{name}_{action}s")
            for name, period in (("pre", before), ("test", during))
            for action in ("like", "view")
        ]
    )
    # A user's earlier rows count whatever group they carry.
    history = counts.groupBy("user_id").agg(ratio(F.sum("pre_likes"), F.sum("pre_views")).alias("pre_ctr"))
    asked = spark.createDataFrame([(int(c), int(t)) for c, t in pairs], "control_group int, treatment_group int")
    key = asked.columns
    sides = F.explode(F.array(*[F.struct(F.col(k).alias("exp_group"), F.lit(i).alias("_side")) for i, k in enumerate(key)]))
    groups = asked.select(*key, sides.alias("s")).select(*key, "s.*")
    units = (
        counts.where("test_views > 0")
        .join(F.broadcast(groups), "exp_group")
        .join(history, "user_id")
        .select(*key, "_side", ratio("test_likes", "test_views").alias("ctr"), "pre_ctr")
    )
    adjusted = monitoring.adjusted_by_covariate(units, key, "ctr", "pre_ctr")
    # theta and variance_ratio are the same for all units of a pair.
    tests = hypothesis.welch_t_test(adjusted, "adjusted", 0, 1, by=[*key, "theta", "variance_ratio"], group_col="_side", alpha=alpha)
    return asked.join(tests, key, "left").select(
        *key,
        F.coalesce("n_a", F.lit(0)).alias("n_control"),
        F.coalesce("n_b", F.lit(0)).alias("n_treatment"),
        F.coalesce("theta", F.lit(0.0)).alias("theta"),
        "variance_ratio",
        F.col("mean_a").alias("mean_control"),
        F.col("mean_b").alias("mean_treatment"),
        "t",
        "df",
        "p_value",
        F.coalesce("reject", F.lit(False)).alias("reject"),
    )


_PAIR = "control_group, treatment_group"

CUPED_CTR_TEST_SQL = f"""
WITH p(control_group, treatment_group) AS (VALUES (0, 3), (1, 2)),
h AS (
  SELECT user_id, CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS x
  FROM feed_actions WHERE {Q.in_days('event_time', AA_START, AA_END)} GROUP BY user_id
), u AS (
  SELECT {_PAIR}, CASE WHEN exp_group = control_group THEN 0 ELSE 1 END AS exp_group, ctr AS y, x
  FROM {Q.user_ctr_cte(AB_START, AB_END)} c JOIN p ON exp_group IN ({_PAIR}) LEFT JOIN h USING (user_id)
  WHERE ctr IS NOT NULL
), f AS (
  SELECT {_PAIR}, avg(x) AS m, CASE WHEN min(x) < max(x) THEN covar_pop(x, y) / var_pop(x) ELSE 0 END AS theta
  FROM u WHERE x IS NOT NULL GROUP BY ALL
), a AS (
  SELECT u.*, coalesce(f.theta, 0) AS theta, coalesce(y - f.theta * (x - m), y) AS adjusted
  FROM u LEFT JOIN f USING ({_PAIR})
), v AS (
  SELECT {_PAIR}, any_value(theta) AS theta,
    CASE WHEN min(y) < max(y) THEN var_pop(adjusted) / var_pop(y) END AS variance_ratio
  FROM a GROUP BY ALL
), w AS ({Q.welch_select(Q.moments_select('a', 'adjusted', 0, 1, keys=_PAIR), keys=_PAIR)})
SELECT {_PAIR}, coalesce(n_a, 0) AS n_control, coalesce(n_b, 0) AS n_treatment, coalesce(theta, 0) AS theta,
  variance_ratio, mean_a AS mean_control, mean_b AS mean_treatment, t, df, p_value,
  coalesce(p_value < 0.05, false) AS reject
FROM p LEFT JOIN v USING ({_PAIR}) LEFT JOIN w USING ({_PAIR})
"""


def test_duration_plan(
    spark: SparkSession, source_dir: str, start_date=DURATION_START, max_days: int = DURATION_DAYS
) -> DataFrame:
    """Users reached and smallest detectable lift of CTR in percent, per group and
    number of days that a test may run."""
    first = as_date(start_date)
    last = first + dt.timedelta(days=max_days - 1)
    daily = (
        read_feed(spark, source_dir, first, last)
        .groupBy("exp_group", "user_id", utc_date("event_time").alias("event_date"))
        .agg(
            F.count_if(F.col("action") == "like").alias("likes"),
            F.count_if(F.col("action") == "view").alias("views"),
        )
        .withColumn("last_day", F.lit(last))
    )
    reached = (
        monitoring.ctr_so_far(daily, ["exp_group", "user_id"], "last_day")
        .groupBy("exp_group", (F.datediff("event_date", F.lit(first)) + 1).alias("days"))
        .agg(F.count("ctr").alias("n"), F.avg("ctr").alias("mean_ctr"), F.stddev_samp("ctr").alias("sd_ctr"))
    )
    # A group that starts late has rows without users for the days before.
    lengths = F.explode(F.sequence(F.lit(1), F.lit(int(max_days)))).alias("days")
    lift = F.try_divide(F.lit(100 * DETECTABLE) * F.col("sd_ctr") * F.sqrt(2 / F.col("n")), "mean_ctr")
    return (
        reached.select("exp_group").distinct().select("exp_group", lengths)
        .join(reached, ["exp_group", "days"], "left")
        .na.fill(0, ["n"])
        .withColumn("mde_pct", F.when(F.col("n") > 1, lift))
    )


_DURATION_END = (dt.date.fromisoformat(DURATION_START) + dt.timedelta(days=DURATION_DAYS - 1)).isoformat()

TEST_DURATION_PLAN_SQL = f"""
WITH f AS (
  SELECT *, date_diff('day', DATE '{DURATION_START}', {Q.utc_day('event_time')}) + 1 AS day
  FROM feed_actions WHERE {Q.in_days('event_time', DURATION_START, _DURATION_END)}
), g AS (SELECT exp_group, unnest(range(1, {DURATION_DAYS + 1})) AS days FROM (SELECT DISTINCT exp_group FROM f) x),
u AS (
  SELECT exp_group, days, user_id,
    CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
  FROM g JOIN f USING (exp_group) WHERE day <= days GROUP BY ALL
), s AS (
  SELECT exp_group, days, count(ctr) AS n, avg(ctr) AS mean_ctr, stddev_samp(ctr) AS sd_ctr
  FROM g LEFT JOIN u USING (exp_group, days) GROUP BY ALL
)
SELECT *, CASE WHEN n > 1 AND mean_ctr != 0 THEN 100 * {DETECTABLE} * sd_ctr * sqrt(2.0 / n) / mean_ctr END AS mde_pct FROM s
"""
