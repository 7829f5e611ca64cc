"""Deeper looks at all tests of the experiment plan at once.

All tests share one scan of the events: rows are counted per user and day first,
and only those counts meet the plan's windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.dates import in_days, utc_date
from feedlens.functions.numeric import ratio
from feedlens.functions.stats import normal_two_sided
from feedlens.operators import hypothesis, units as U
from feedlens.operators.contacts import contact_exposure as exposure
from feedlens.plans import sqltext as Q
from feedlens.plans.experiments import (
    EXPERIMENT_UNITS_SNAPSHOT_SQL,
    PLAN_SALT,
    SEGMENT_TEST_DIMS,
    plan_units,
    plan_units_daily,
    test_sides,
)
from feedlens.sources.events import read_feed, read_messages, read_plan, read_profiles

#: Half the width of a 95% interval in standard errors.
NORMAL_95 = 1.959964


def _in_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows of the days that the plan spans."""
    span = plan.agg(F.min("start_date").alias("lo"), F.max("end_date").alias("hi")).first()
    return rows.where(in_days("event_time", span["lo"], span["hi"])) if span["lo"] else rows.limit(0)


def segment_rank_tests(
    spark: SparkSession, source_dir: str, alpha: float = 0.05, dims: tuple[str, ...] = SEGMENT_TEST_DIMS
) -> DataFrame:
    """Mann-Whitney tests of user CTR inside each segment of every planned CTR test.

    For metrics too skewed to compare means. Segments are values of OS, source, country
    and gender on the events; p-values are adjusted within a test."""
    plan = read_plan(spark, source_dir).where("metric = 'ctr'")
    counts = plan_units_daily(read_feed(spark, source_dir), plan, "control_group", dims=dims)
    side = F.when(F.col("exp_group") == F.col("control_group"), 0).otherwise(1).alias("side")
    sums = [F.sum("likes").alias("likes"), F.sum("views").alias("views")]
    # Days are added up before a user's rows fan out to their segments.
    users = counts.groupBy("test_id", side, "user_id", *dims).agg(*sums)
    pairs = users.select("test_id", "side", "user_id", "likes", "views", U.dimension_pairs(dims).alias("p"))
    units = (
        pairs.groupBy("test_id", "p.dimension", "p.dimension_value", "side", "user_id")
        .agg(*sums)
        .withColumn("ctr", ratio("likes", "views"))
    )
    keys = ["test_id", "dimension", "dimension_value"]
    tests = hypothesis.mann_whitney(units, "ctr", 0, 1, group_col="side", by=keys)
    u1 = F.when((F.col("n_a") > 0) & (F.col("n_b") > 0), F.col("u1")).otherwise(F.lit(0.0))
    return hypothesis.fdr_adjust(tests, alpha=alpha, by=["test_id"]).select(
        *keys,
        F.col("n_a").alias("n_control"),
        F.col("n_b").alias("n_treatment"),
        u1.alias("u1"),
        "z",
        "p_value",
        "p_adjusted",
        "reject",
    )


def _segments_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT p.test_id, '{d}' AS dimension, CAST({d} AS VARCHAR) AS dimension_value, "
        "CASE WHEN exp_group = control_group THEN 0 ELSE 1 END AS side, user_id, "
        "CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS v "
        "FROM feed_actions f JOIN experiment_plan p ON p.metric = 'ctr' AND exp_group IN (control_group, treatment_group) "
        f"AND {Q.utc_day('event_time')} BETWEEN start_date AND end_date GROUP BY ALL"
        for d in SEGMENT_TEST_DIMS
    )


SEGMENT_RANK_TESTS_SQL = f"""
WITH u AS ({_segments_sql()}),
r AS (
  SELECT *, count(*) OVER (PARTITION BY test_id, dimension, dimension_value, v) AS c,
    rank() OVER (PARTITION BY test_id, dimension, dimension_value ORDER BY v NULLS LAST) + (c - 1) / 2 AS r
  FROM u
), sides AS (
  SELECT test_id, dimension, dimension_value, count(v) FILTER (side = 0) AS na, count(v) FILTER (side = 1) AS nb,
    sum(r) FILTER (side = 0 AND v IS NOT NULL) AS r1, sum(CAST(c AS DOUBLE) * c - 1) FILTER (v IS NOT NULL) AS ties
  FROM r GROUP BY ALL
), z AS (
  SELECT *, CASE WHEN na > 0 AND nb > 0 THEN r1 - CAST(na AS DOUBLE) * (na + 1) / 2 ELSE 0 END AS u1,
    CASE WHEN na > 0 AND nb > 0 THEN
      sqrt(greatest(CAST(na AS DOUBLE) * nb / 12 * (na + nb + 1 - ties / (CAST(na + nb AS DOUBLE) * (na + nb - 1))), 0)) END AS sd
  FROM sides
), t AS (
  SELECT *, CASE WHEN sd > 1e-6 THEN (abs(u1 - CAST(na AS DOUBLE) * nb / 2) - 0.5) / sd END AS z FROM z
), p AS (SELECT *, {Q.normal_p('z')} AS p_value FROM t),
j AS (
  SELECT *, count(p_value) OVER (PARTITION BY test_id) AS m, row_number() OVER (PARTITION BY test_id ORDER BY p_value NULLS LAST) AS j FROM p
), a AS (
  SELECT *, CASE WHEN p_value IS NOT NULL THEN least(1.0, min(p_value * m / j) OVER (
    PARTITION BY test_id ORDER BY j DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) END AS p_adjusted FROM j
)
SELECT test_id, dimension, dimension_value, na AS n_control, nb AS n_treatment, u1, z, p_value, p_adjusted,
  coalesce(p_adjusted < 0.05, false) AS reject
FROM a
"""


def ctr_confidence_intervals(spark: SparkSession, source_dir: str, alpha: float = 0.05) -> DataFrame:
    """Group CTRs of every planned test and their difference with 95% intervals.

    The user is the unit: the standard error of likes / views follows from the
    variances and the covariance of users' likes and views (delta method), so no
    resampling is needed."""
    plan = read_plan(spark, source_dir).select("test_id", "control_group", "treatment_group")
    moments = U.ratio_moments(plan_units(read_feed(spark, source_dir), plan_windows(spark, source_dir)), ["test_id", "exp_group"])

    def rate(side: str) -> Column:
        return ratio(f"{side}.likes", f"{side}.views")

    def error(side: str) -> Column:
        spread = F.col(f"{side}.n") * U.linearized_variance(side, rate(side))
        return F.when(F.col(f"{side}.n") >= 2, ratio(F.sqrt(spread), f"{side}.views"))

    found = test_sides(plan, moments).select(
        "test_id",
        rate("a").alias("ctr_control"),
        error("a").alias("se_control"),
        rate("b").alias("ctr_treatment"),
        error("b").alias("se_treatment"),
    )
    found = found.withColumn("difference", F.col("ctr_treatment") - F.col("ctr_control"))
    d = F.sqrt(F.pow("se_control", F.lit(2.0)) + F.pow("se_treatment", F.lit(2.0)))
    z = F.when(d >= 1e-12, F.abs("difference") / d)
    return (
        found.withColumn("low", F.col("difference") - NORMAL_95 * d)
        .withColumn("high", F.col("difference") + NORMAL_95 * d)
        .withColumn("p_value", normal_two_sided(z))
        .withColumn("reject", F.coalesce(F.col("p_value") < alpha, F.lit(False)))
    )


def plan_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_plan(spark, source_dir).select("test_id", "start_date", "end_date", "control_group", "treatment_group")


CTR_CONFIDENCE_INTERVALS_SQL = f"""
WITH u AS ({EXPERIMENT_UNITS_SNAPSHOT_SQL}),
g AS (
  SELECT *, CAST(sum(likes) OVER k AS DOUBLE) / NULLIF(sum(views) OVER k, 0) AS c, sum(views) OVER k AS v, count(*) OVER k AS n
  FROM u WINDOW k AS (PARTITION BY test_id, exp_group)
), s AS (
  SELECT test_id, exp_group, any_value(c) AS ctr,
    CASE WHEN any_value(n) > 1 THEN sqrt(any_value(n) / (any_value(n) - 1) * sum((likes - c * views) ** 2)) / NULLIF(any_value(v), 0) END AS se
  FROM g GROUP BY test_id, exp_group
), d AS (
  SELECT p.test_id, a.ctr AS ctr_control, a.se AS se_control, b.ctr AS ctr_treatment, b.se AS se_treatment,
    b.ctr - a.ctr AS difference, sqrt(a.se ** 2 + b.se ** 2) AS d
  FROM experiment_plan p LEFT JOIN s a ON a.test_id = p.test_id AND a.exp_group = p.control_group
  LEFT JOIN s b ON b.test_id = p.test_id AND b.exp_group = p.treatment_group
), z AS (SELECT *, CASE WHEN d >= 1e-12 THEN abs(difference) / d END AS z FROM d)
SELECT * EXCLUDE (d, z), difference - {NORMAL_95} * d AS low, difference + {NORMAL_95} * d AS high,
  {Q.normal_p('z')} AS p_value, coalesce({Q.normal_p('z')} < 0.05, false) AS reject
FROM z
"""


def contact_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where tests leak: per test and user, the share of messenger contacts in the other group."""
    plan = plan_windows(spark, source_dir)
    messages = _in_plan(read_messages(spark, source_dir), plan)
    return exposure(messages, read_profiles(spark, source_dir), plan)


CONTACT_EXPOSURE_SQL = f"""
WITH e AS (
  SELECT DISTINCT test_id, user_id, receiver_id FROM message_actions m JOIN experiment_plan p
    ON {Q.utc_day('event_time')} BETWEEN start_date AND end_date
  WHERE receiver_id IS NOT NULL AND receiver_id <> user_id
), c AS (SELECT test_id, user_id, receiver_id AS contact FROM e UNION SELECT test_id, receiver_id, user_id FROM e)
SELECT c.test_id, c.user_id, u.exp_group, count(*) AS contacts,
  count(*) FILTER (o.exp_group = CASE WHEN u.exp_group = control_group THEN treatment_group ELSE control_group END) AS exposed_contacts,
  CAST(exposed_contacts AS DOUBLE) / count(*) AS exposed_share
FROM c JOIN user_profiles u ON u.user_id = c.user_id JOIN experiment_plan p ON p.test_id = c.test_id
LEFT JOIN user_profiles o ON o.user_id = c.contact
WHERE u.exp_group IN (control_group, treatment_group)
GROUP BY c.test_id, c.user_id, u.exp_group
"""


def influential_users(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The users whose removal would change their group's CTR most, per planned test.

    Shows whether a verdict hangs on a few accounts. Influences less than about 1e-12
    apart go by user and group."""
    plan = plan_windows(spark, source_dir)
    units = plan_units(read_feed(spark, source_dir), plan)
    totals = units.groupBy("test_id", "exp_group").agg(F.sum("likes").alias("likes"), F.sum("views").alias("views"))
    # Two rows for each planned test.
    sides = F.broadcast(test_sides(plan.select("test_id", "control_group", "treatment_group"), totals))
    treated = F.col("exp_group") == F.col("treatment_group")
    own = lambda c: F.when(treated, F.col(f"b.{c}")).otherwise(F.col(f"a.{c}"))
    rate, other = ratio(own("likes"), own("views")), F.when(treated, ratio("a.likes", "a.views")).otherwise(ratio("b.likes", "b.views"))
    without = ratio(own("likes") - F.col("likes"), own("views") - F.col("views"))
    sign = F.when(treated, 1.0).otherwise(-1.0)
    swayed = units.join(sides, "test_id").select(
        "test_id",
        "exp_group",
        "user_id",
        "likes",
        "views",
        (rate - without).alias("influence"),
        (sign * (rate - other)).alias("difference"),
        (sign * (without - other)).alias("difference_without"),
    )
    order = Window.partitionBy("test_id").orderBy(F.desc(F.round(F.abs("influence"), 12)), "user_id", "exp_group")
    # Spark keeps only the first rows of each task before it brings a test's together.
    ranked = swayed.where("influence is not null").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(
        "test_id", "rank", "exp_group", "user_id", "likes", "views", "influence", "difference", "difference_without"
    )


INFLUENTIAL_USERS_SQL = f"""
WITH u AS ({EXPERIMENT_UNITS_SNAPSHOT_SQL}),
g AS (SELECT test_id, exp_group, CAST(sum(likes) AS DOUBLE) AS l, sum(views) AS v FROM u GROUP BY ALL),
i AS (
  SELECT u.*, g.l / NULLIF(g.v, 0) AS c, (g.l - likes) / NULLIF(g.v - views, 0) AS w, o.l / NULLIF(o.v, 0) AS other,
    CASE WHEN u.exp_group = treatment_group THEN 1 ELSE -1 END AS sign
  FROM u JOIN experiment_plan p USING (test_id) JOIN g ON g.test_id = u.test_id AND g.exp_group = u.exp_group
  LEFT JOIN g o ON o.test_id = u.test_id
    AND o.exp_group = CASE WHEN u.exp_group = treatment_group THEN control_group ELSE treatment_group END
)
SELECT test_id, CAST(row_number() OVER k AS INT) AS rank, exp_group, user_id, likes, views, c - w AS influence,
  sign * (c - other) AS difference, sign * (w - other) AS difference_without
FROM i WHERE c - w IS NOT NULL
WINDOW k AS (PARTITION BY test_id ORDER BY round(abs(c - w), 12) DESC, user_id, exp_group)
QUALIFY rank <= 10
"""

SCORES = ("active", "active_days", "views", "likes", "messages")


def experiment_scorecard(spark: SparkSession, source_dir: str, alpha: float = 0.05) -> DataFrame:
    """Effect of every planned test on activity, views, likes and messages.

    Counts everyone whose profile is in one of the test's groups and who registered by
    its end, also those who never acted: they add to the number of units and not to
    the sums, so only active users are aggregated."""
    plan, profiles = plan_windows(spark, source_dir), read_profiles(spark, source_dir)
    feed = _in_plan(read_feed(spark, source_dir), plan)
    messages = _in_plan(read_messages(spark, source_dir), plan)
    counted = feed.select(
        "user_id",
        "event_date",
        (F.col("action") == "view").cast("long").alias("views"),
        (F.col("action") == "like").cast("long").alias("likes"),
        F.lit(0).cast("long").alias("messages"),
    ).union(messages.select("user_id", "event_date", F.lit(0).cast("long"), F.lit(0).cast("long"), F.lit(1).cast("long")))
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("views", "likes", "messages")]
    people = profiles.select("user_id", "exp_group", utc_date("registered_at").alias("registered"))
    daily = counted.groupBy("user_id", "event_date").agg(*totals).join(people, "user_id")
    days = (
        plan.select("*", F.explode(F.array_distinct(F.array("control_group", "treatment_group"))).alias("exp_group"))
        .select("test_id", "exp_group", "end_date", F.explode(F.sequence("start_date", "end_date")).alias("event_date"))
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(PLAN_SALT - 1))))
    )
    salted = daily.withColumn("_salt", F.pmod(F.xxhash64("user_id"), F.lit(PLAN_SALT)).cast("int"))
    users = (
        salted.join(days, ["exp_group", "event_date", "_salt"])
        .where("registered <= end_date")
        .groupBy("test_id", "exp_group", "user_id")
        .agg(F.count(F.lit(1)).alias("active_days"), *totals)
        .withColumn("active", F.lit(1))
    )
    squares = [F.sum(F.col(c).cast("double") * F.col(c)).alias(f"sq_{c}") for c in SCORES]
    sums = users.groupBy("test_id", "exp_group").agg(*[F.sum(c).cast("double").alias(f"sum_{c}") for c in SCORES], *squares)
    # Users by day of registration: as few rows as days and groups.
    joined = people.groupBy("exp_group", "registered").agg(F.count(F.lit(1)).alias("n"))
    sizes = (
        plan.select("test_id", "end_date", F.explode(F.array_distinct(F.array("control_group", "treatment_group"))).alias("exp_group"))
        .join(joined, "exp_group")
        .where("registered <= end_date")
        .groupBy("test_id", "exp_group")
        .agg(F.sum("n").alias("n"))
    )
    sides = test_sides(plan, sizes.join(sums, ["test_id", "exp_group"], "left"))
    one = sides.select("test_id", "a", "b", F.explode(F.array(*map(F.lit, SCORES))).alias("metric"))

    def picked(side: str, kind: str) -> Column:
        options = [F.when(F.col("metric") == c, F.col(f"{side}.{kind}_{c}")) for c in SCORES]
        return F.when(F.col(f"{side}.n").isNotNull(), F.coalesce(*options, F.lit(0.0)))

    for side in ("a", "b"):
        n, total = F.col(f"{side}.n"), picked(side, "sum")
        one = one.withColumn(f"n_{side}", F.coalesce(n, F.lit(0))).withColumn(f"mean_{side}", total / n)
        spread = F.greatest(picked(side, "sq") - total * total / n, F.lit(0.0))
        one = one.withColumn(f"var_{side}", F.when(n > 1, spread / (n - 1)))
    tests = hypothesis.welch_from_moments(one)
    lift = ratio(100 * (F.col("mean_b") - F.col("mean_a")), "mean_a")
    return hypothesis.fdr_adjust(tests, alpha=alpha, by=["test_id"]).select(
        "test_id",
        "metric",
        F.col("n_a").alias("n_control"),
        F.col("n_b").alias("n_treatment"),
        F.col("mean_a").alias("mean_control"),
        F.col("mean_b").alias("mean_treatment"),
        lift.alias("lift_pct"),
        "t",
        "df",
        "p_value",
        "p_adjusted",
        "reject",
    )


_SCORES_LONG = "\nUNION ALL\n".join(
    f"SELECT test_id, '{c}' AS metric, side AS exp_group, CAST({c} AS DOUBLE) AS v FROM u" for c in SCORES
)

EXPERIMENT_SCORECARD_SQL = f"""
WITH e AS (
  SELECT user_id, {Q.utc_day('event_time')} AS d, CAST(action = 'view' AS INT) AS v, CAST(action = 'like' AS INT) AS l, 0 AS m FROM feed_actions
  UNION ALL SELECT user_id, {Q.utc_day('event_time')}, 0, 0, 1 FROM message_actions
), u AS (
  SELECT p.test_id, CASE WHEN r.exp_group = control_group THEN 0 ELSE 1 END AS side, r.user_id,
    count(DISTINCT d) AS active_days, CAST(count(d) > 0 AS INT) AS active,
    coalesce(sum(v), 0) AS views, coalesce(sum(l), 0) AS likes, coalesce(sum(m), 0) AS messages
  FROM experiment_plan p JOIN user_profiles r ON r.exp_group IN (control_group, treatment_group)
    AND {Q.utc_day('registered_at')} <= end_date
  LEFT JOIN e ON e.user_id = r.user_id AND d BETWEEN start_date AND end_date
  GROUP BY ALL
), x AS ({_SCORES_LONG}),
w AS ({Q.welch_select(Q.moments_select('x', 'v', 0, 1, keys='test_id, metric'), keys='test_id, metric')}),
j AS (
  SELECT *, count(p_value) OVER (PARTITION BY test_id) AS m, row_number() OVER (PARTITION BY test_id ORDER BY p_value NULLS LAST) AS j FROM w
), a AS (
  SELECT *, CASE WHEN p_value IS NOT NULL THEN least(1.0, min(p_value * m / j) OVER (
    PARTITION BY test_id ORDER BY j DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) END AS p_adjusted FROM j
)
SELECT test_id, metric, n_a AS n_control, n_b AS n_treatment, mean_a AS mean_control, mean_b AS mean_treatment,
  100 * (mean_b - mean_a) / NULLIF(mean_a, 0) AS lift_pct, t, df, p_value, p_adjusted, coalesce(p_adjusted < 0.05, false) AS reject
FROM a
"""
