"""Experiment analysis jobs over an event store folder.

Each job reads the store's tables under their declared schemas and returns a
DataFrame; window, groups and test parameters default to the analysis the
team runs (A/A split check on groups 2 and 3 in the first week of March, A/B
ranking test of groups 1 and 2 in the second week).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.dates import in_days, utc_date
from feedlens.functions.numeric import ratio
from feedlens.operators import hypothesis, units as U
from feedlens.plans import sqltext as Q
from feedlens.session import table_location
from feedlens.sources.events import read_feed, read_plan

AB_START, AB_END = "2025-03-08", "2025-03-14"
AA_START, AA_END = "2025-03-01", "2025-03-07"


def _units(spark, source_dir, start, end, groups=None) -> DataFrame:
    return U.user_ctr(read_feed(spark, source_dir), start, end, groups)


def user_ctr(
    spark: SparkSession, source_dir: str, start_date=AB_START, end_date=AB_END, groups=None
) -> DataFrame:
    """Experiment units: per group and user, likes, views and CTR in the window."""
    return _units(spark, source_dir, start_date, end_date, groups)


USER_CTR_SQL = f"SELECT * FROM {Q.user_ctr_cte(AB_START, AB_END)} u"


def user_ctr_by_segment(
    spark: SparkSession, source_dir: str, start_date=AB_START, end_date=AB_END, groups=None
) -> DataFrame:
    """Units split by the gender, age, country, OS and source stored on the rows."""
    return U.user_ctr_by_segment(read_feed(spark, source_dir), start_date, end_date, groups)


USER_CTR_BY_SEGMENT_SQL = f"""
SELECT exp_group, user_id, gender, age, country, os, source,
  CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
  CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
  CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions
WHERE {Q.in_days('event_time', AB_START, AB_END)}
GROUP BY exp_group, user_id, gender, age, country, os, source
"""


def group_sizes(
    spark: SparkSession, source_dir: str, start_date=AB_START, end_date=AB_END
) -> DataFrame:
    """Number of units in each group for the window."""
    return U.group_sizes(_units(spark, source_dir, start_date, end_date))


GROUP_SIZES_SQL = f"""
SELECT exp_group, CAST(count(*) AS BIGINT) AS users
FROM {Q.user_ctr_cte(AB_START, AB_END)} u GROUP BY exp_group
"""


def split_balance(
    spark: SparkSession, source_dir: str, start_date=AA_START, end_date=AA_END, groups=(2, 3)
) -> DataFrame:
    """Distinct users of each group by country, OS, traffic source and gender."""
    return U.split_balance(read_feed(spark, source_dir), start_date, end_date, groups)


def _balance_sql() -> str:
    parts = []
    for d in U.BALANCE_DIMS:
        parts.append(
            f"SELECT exp_group, '{d}' AS dimension, CAST({d} AS VARCHAR) AS dimension_value, "
            f"CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM feed_actions "
            f"WHERE {Q.in_days('event_time', AA_START, AA_END)} AND exp_group IN (2, 3) "
            f"GROUP BY exp_group, {d}"
        )
    return "\nUNION ALL\n".join(parts)


SPLIT_BALANCE_SQL = _balance_sql()


def balance_difference(
    spark: SparkSession,
    source_dir: str,
    start_date=AA_START,
    end_date=AA_END,
    a: int = 2,
    b: int = 3,
) -> DataFrame:
    """Per country, the users of groups a and b and their difference in percent."""
    balance = U.split_balance(read_feed(spark, source_dir), start_date, end_date, (a, b), ("country",))
    return U.balance_difference(balance, a, b, "country")


BALANCE_DIFFERENCE_SQL = f"""
WITH s AS (
  SELECT exp_group, country, CAST(count(DISTINCT user_id) AS BIGINT) AS users
  FROM feed_actions
  WHERE {Q.in_days('event_time', AA_START, AA_END)} AND exp_group IN (2, 3)
  GROUP BY exp_group, country
), w AS (
  SELECT country,
    max(users) FILTER (WHERE exp_group = 2) AS users_a,
    max(users) FILTER (WHERE exp_group = 3) AS users_b
  FROM s GROUP BY country
)
SELECT country, users_a, users_b,
  (users_a - users_b) / ((users_a + users_b) / 2.0) * 100 AS diff_pct
FROM w
"""


def global_ctr(
    spark: SparkSession, source_dir: str, start_date=AB_START, end_date=AB_END
) -> DataFrame:
    """Per group: summed likes and views and their ratio."""
    return U.global_ctr(_units(spark, source_dir, start_date, end_date))


GLOBAL_CTR_SQL = f"""
SELECT exp_group, CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(views) AS BIGINT) AS views,
  CAST(sum(likes) AS DOUBLE) / NULLIF(sum(views), 0) AS global_ctr
FROM {Q.user_ctr_cte(AB_START, AB_END)} u GROUP BY exp_group
"""


def smoothed_ctr(
    spark: SparkSession, source_dir: str, start_date=AB_START, end_date=AB_END, alpha: float = 5.0
) -> DataFrame:
    """Units with CTR smoothed toward their own group's global CTR."""
    return U.smoothed_ctr(_units(spark, source_dir, start_date, end_date), alpha)


SMOOTHED_CTR_SQL = f"""
WITH u AS {Q.user_ctr_cte(AB_START, AB_END)},
g AS (SELECT exp_group, CAST(sum(likes) AS DOUBLE) / NULLIF(sum(views), 0) AS g FROM u GROUP BY exp_group)
SELECT u.exp_group, user_id, likes, views, ctr, (likes + 5 * g.g) / (views + 5) AS smoothed_ctr
FROM u JOIN g USING (exp_group)
"""


def linearized_likes(
    spark: SparkSession,
    source_dir: str,
    start_date=AB_START,
    end_date=AB_END,
    control: int = 1,
    treatment: int = 2,
) -> DataFrame:
    """Units of control and treatment with likes linearized by the control's CTR."""
    units = _units(spark, source_dir, start_date, end_date, (control, treatment))
    return U.linearized_likes(units, control, treatment).select(
        "exp_group", "user_id", "likes", "views", "linearized"
    )


LINEARIZED_LIKES_SQL = f"""
WITH u AS {Q.user_ctr_cte(AB_START, AB_END, (1, 2))},
g AS (SELECT CAST(sum(likes) AS DOUBLE) / NULLIF(sum(views), 0) AS g FROM u WHERE exp_group = 1)
SELECT exp_group, user_id, likes, views, likes - g.g * views AS linearized FROM u, g
"""


def bucket_ctr(
    spark: SparkSession,
    source_dir: str,
    start_date=AB_START,
    end_date=AB_END,
    groups=(1, 2),
    buckets: int = 50,
) -> DataFrame:
    """Per group and hash bucket of users: users, pooled CTR, exact 0.9 quantile."""
    return U.bucket_ctr(_units(spark, source_dir, start_date, end_date, groups), buckets)


def welch_t_test(
    spark: SparkSession,
    source_dir: str,
    start_date=AB_START,
    end_date=AB_END,
    a: int = 1,
    b: int = 2,
    alpha: float = 0.05,
) -> DataFrame:
    """Welch t-test of user CTR, control a against treatment b."""
    units = _units(spark, source_dir, start_date, end_date, (a, b))
    return hypothesis.welch_t_test(units, "ctr", a, b, alpha=alpha)


WELCH_T_TEST_SQL = (
    "SELECT *, coalesce(p_value < 0.05, false) AS reject FROM ("
    + Q.welch_select(Q.moments_select(Q.user_ctr_cte(AB_START, AB_END, (1, 2)), "ctr", 1, 2))
    + ") x"
)


def student_t_test(
    spark: SparkSession,
    source_dir: str,
    start_date=AA_START,
    end_date=AA_END,
    a: int = 2,
    b: int = 3,
    alpha: float = 0.05,
) -> DataFrame:
    """Pooled-variance Student t-test of user CTR between two groups."""
    units = _units(spark, source_dir, start_date, end_date, (a, b))
    return hypothesis.student_t_test(units, "ctr", a, b, alpha=alpha)


STUDENT_T_TEST_SQL = f"""
WITH m AS {Q.moments_select(Q.user_ctr_cte(AA_START, AA_END, (2, 3)), 'ctr', 2, 3)},
s AS (
  SELECT *, CAST(n_a + n_b - 2 AS DOUBLE) AS dof,
    (CASE WHEN n_a > 1 THEN (n_a - 1) * var_a ELSE 0 END
     + CASE WHEN n_b > 1 THEN (n_b - 1) * var_b ELSE 0 END) / NULLIF(n_a + n_b - 2, 0) AS s2
  FROM m
), t AS (
  SELECT n_a, n_b, mean_a, mean_b,
    CASE WHEN dof < 1 OR s2 = 0 OR n_a < 1 OR n_b < 1 THEN NULL
         ELSE (mean_a - mean_b) / sqrt(s2 * (1.0 / n_a + 1.0 / n_b)) END AS t,
    CASE WHEN dof < 1 OR s2 = 0 OR n_a < 1 OR n_b < 1 THEN NULL ELSE dof END AS df
  FROM s
)
SELECT *, coalesce(p_value < 0.05, false) AS reject FROM (
  SELECT n_a, n_b, mean_a, mean_b, t, df, {Q.student_t_p('t', 'df')} AS p_value FROM t
) x
"""


def mann_whitney(
    spark: SparkSession,
    source_dir: str,
    start_date=AB_START,
    end_date=AB_END,
    a: int = 1,
    b: int = 2,
    alpha: float = 0.05,
) -> DataFrame:
    """Mann-Whitney rank-sum test of user CTR, control a against treatment b."""
    units = _units(spark, source_dir, start_date, end_date, (a, b))
    return hypothesis.mann_whitney(units, "ctr", a, b, alpha=alpha)


MANN_WHITNEY_SQL = f"""
WITH u AS {Q.user_ctr_cte(AB_START, AB_END, (1, 2))},
v AS (
  SELECT ctr AS v, CAST(count_if(exp_group = 1) AS DOUBLE) AS ca,
    CAST(count_if(exp_group = 2) AS DOUBLE) AS cb
  FROM u WHERE ctr IS NOT NULL GROUP BY ctr
), r AS (
  SELECT *, ca + cb AS c, sum(ca + cb) OVER (ORDER BY v) AS cum FROM v
), s AS (
  SELECT sum(ca) AS na, sum(cb) AS nb, sum(ca * (cum - (c - 1) / 2)) AS r1,
    sum(c * c * c - c) AS ties FROM r
), z AS (
  SELECT CAST(na AS BIGINT) AS n_a, CAST(nb AS BIGINT) AS n_b, r1 - na * (na + 1) / 2 AS u1,
    CASE WHEN na < 1 OR nb < 1 THEN NULL
         ELSE sqrt(na * nb / 12 * (na + nb + 1 - ties / ((na + nb) * (na + nb - 1)))) END AS sd,
    na, nb
  FROM s
), zz AS (
  SELECT n_a, n_b, u1,
    CASE WHEN sd IS NULL OR sd <= 0 THEN NULL ELSE (abs(u1 - na * nb / 2) - 0.5) / sd END AS z
  FROM z
)
SELECT *, coalesce(p_value < 0.05, false) AS reject FROM (
  SELECT n_a, n_b, u1, z, {Q.normal_p('z')} AS p_value FROM zz
) x
"""


SEGMENT_TEST_DIMS = ("os", "source", "country", "gender")


def segment_units(feed: DataFrame, start, end, a: int, b: int, dims=SEGMENT_TEST_DIMS) -> DataFrame:
    """Units per (dimension, value): likes and views counted over the rows
    carrying that value only; one pass over the window's rows."""
    # Counted per user and attributes first, so that only those rows fan out.
    counts = U.user_ctr_by_segment(feed, start, end, (a, b), dims)
    pairs = counts.select("exp_group", "user_id", "likes", "views", U.dimension_pairs(dims).alias("p"))
    return (
        pairs.groupBy("p.dimension", "p.dimension_value", "exp_group", "user_id")
        .agg(F.sum("likes").alias("likes"), F.sum("views").alias("views"))
        .withColumn("ctr", ratio("likes", "views"))
    )


def segment_ctr_tests(
    spark: SparkSession,
    source_dir: str,
    start_date=AB_START,
    end_date=AB_END,
    a: int = 1,
    b: int = 2,
) -> DataFrame:
    """Welch tests of user CTR, control against treatment, inside each segment
    of OS, source, country and gender. All segments share one aggregation."""
    seg = segment_units(read_feed(spark, source_dir), start_date, end_date, a, b)
    tests = hypothesis.welch_t_test(seg, "ctr", a, b, by=["dimension", "dimension_value"])
    return tests.select(
        "dimension",
        "dimension_value",
        F.col("n_a").alias("n_control"),
        F.col("n_b").alias("n_treatment"),
        F.col("mean_a").alias("mean_control"),
        F.col("mean_b").alias("mean_treatment"),
        "t",
        "df",
        "p_value",
    )


def _segment_units_sql() -> str:
    parts = []
    for d in SEGMENT_TEST_DIMS:
        parts.append(
            f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS dimension_value, exp_group, user_id, "
            f"CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr "
            f"FROM feed_actions WHERE {Q.in_days('event_time', AB_START, AB_END)} "
            f"AND exp_group IN (1, 2) GROUP BY exp_group, user_id, {d}"
        )
    return "(" + "\nUNION ALL\n".join(parts) + ")"


_SEGMENT_TESTS_BODY = Q.welch_select(
    Q.moments_select(_segment_units_sql(), "ctr", 1, 2, keys="dimension, dimension_value"),
    keys="dimension, dimension_value",
)

SEGMENT_CTR_TESTS_SQL = f"""
SELECT dimension, dimension_value, n_a AS n_control, n_b AS n_treatment,
  mean_a AS mean_control, mean_b AS mean_treatment, t, df, p_value
FROM ({_SEGMENT_TESTS_BODY}) x
"""


def fdr_adjust(
    spark: SparkSession,
    source_dir: str,
    start_date=AB_START,
    end_date=AB_END,
    a: int = 1,
    b: int = 2,
    alpha: float = 0.05,
) -> DataFrame:
    """Benjamini-Hochberg adjustment across the per-segment CTR tests."""
    tests = segment_ctr_tests(spark, source_dir, start_date, end_date, a, b)
    tested = tests.where(F.col("p_value").isNotNull()).select(
        "dimension", "dimension_value", "p_value"
    )
    return hypothesis.fdr_adjust(tested, "p_value", alpha).select(
        "dimension", "dimension_value", "p_value", "p_adjusted", "reject"
    )


FDR_ADJUST_SQL = f"""
WITH t AS (
  SELECT dimension, dimension_value, p_value FROM ({_SEGMENT_TESTS_BODY}) x WHERE p_value IS NOT NULL
), r AS (
  SELECT *, count(*) OVER () AS m, row_number() OVER (ORDER BY p_value) AS j FROM t
), a AS (
  SELECT dimension, dimension_value, p_value,
    least(1.0, min(p_value * m / j) OVER (ORDER BY j DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS p_adjusted
  FROM r
)
SELECT *, p_adjusted < 0.05 AS reject FROM a
"""


def linearization_report(
    spark: SparkSession,
    source_dir: str,
    start_date=AB_START,
    end_date=AB_END,
    pairs=((0, 3), (1, 2)),
    alpha: float = 0.05,
) -> DataFrame:
    """Welch tests of raw CTR beside linearized likes for each (control, treatment) pair.

    Units are aggregated once for all groups of all pairs; every pair and
    metric becomes a ``by`` key of a single test aggregation.
    """
    groups = sorted({g for p in pairs for g in p})
    units = _units(spark, source_dir, start_date, end_date, groups)
    # One row per group, and one per side of a pair: both bounded by ``pairs``.
    totals = units.groupBy(F.col("exp_group").alias("control_group")).agg(
        ratio(F.sum("likes"), F.sum("views")).alias("_control_ctr")
    )
    sides = spark.createDataFrame(
        [(int(c), int(t), side, int(g)) for c, t in pairs for side, g in enumerate((c, t))],
        "control_group int, treatment_group int, _side int, exp_group int",
    )
    per_pair = (
        units.join(F.broadcast(sides), "exp_group")
        .join(F.broadcast(totals), "control_group", "left")
        .withColumn("linearized", F.col("likes") - F.col("_control_ctr") * F.col("views"))
    )
    long = per_pair.select(
        "control_group",
        "treatment_group",
        "_side",
        F.explode(
            F.array(
                F.struct(F.lit("ctr").alias("metric"), F.col("ctr").alias("value")),
                F.struct(
                    F.lit("linearized_likes").alias("metric"),
                    F.col("linearized").alias("value"),
                ),
            )
        ).alias("m"),
    ).select("control_group", "treatment_group", "_side", "m.metric", "m.value")
    tests = hypothesis.welch_t_test(
        long, "value", 0, 1, by=["control_group", "treatment_group", "metric"],
        group_col="_side", alpha=alpha,
    )
    # A pair without any units still has its two rows.
    keys = [(int(c), int(t), m) for c, t in pairs for m in ("ctr", "linearized_likes")]
    asked = spark.createDataFrame(keys, "control_group int, treatment_group int, metric string")
    tests = asked.join(tests, ["control_group", "treatment_group", "metric"], "left")
    return tests.select(
        "control_group",
        "treatment_group",
        "metric",
        F.coalesce("n_a", F.lit(0)).alias("n_control"),
        F.coalesce("n_b", F.lit(0)).alias("n_treatment"),
        F.col("mean_a").alias("mean_control"),
        F.col("mean_b").alias("mean_treatment"),
        "t",
        "df",
        "p_value",
        F.coalesce("reject", F.lit(False)).alias("reject"),
    )


def _linearization_sql() -> str:
    parts = []
    for c, t in ((0, 3), (1, 2)):
        u = Q.user_ctr_cte(AB_START, AB_END, (c, t))
        parts.append(
            f"""SELECT {c} AS control_group, {t} AS treatment_group, m.metric,
  CASE WHEN exp_group = {c} THEN 0 ELSE 1 END AS exp_group, v.value
FROM (SELECT u.*, likes - g.g * views AS linearized FROM {u} u,
      (SELECT CAST(sum(likes) AS DOUBLE) / NULLIF(sum(views), 0) AS g FROM {u} c WHERE exp_group = {c}) g) x,
  (SELECT 'ctr' AS metric UNION ALL SELECT 'linearized_likes') m(metric),
  LATERAL (SELECT CASE WHEN m.metric = 'ctr' THEN x.ctr ELSE x.linearized END AS value) v(value)"""
        )
    long = "(" + "\nUNION ALL\n".join(parts) + ")"
    keys = "control_group, treatment_group, metric"
    body = Q.welch_select(Q.moments_select(long, "value", 0, 1, keys=keys), keys=keys)
    return f"""
SELECT control_group, treatment_group, metric, n_a AS n_control, n_b AS n_treatment,
  mean_a AS mean_control, mean_b AS mean_treatment, t, df, p_value,
  coalesce(p_value < 0.05, false) AS reject
FROM ({body}) x
"""


LINEARIZATION_REPORT_SQL = _linearization_sql()


# A handful of groups and days key the join with the plan, so each key is spread
# over this many values of a hash of the user.
PLAN_SALT = 64


def plan_units_daily(feed: DataFrame, plan: DataFrame, *carried: str, dims: tuple[str, ...] = ()) -> DataFrame:
    """Likes and views of every planned test per (test_id, exp_group, user_id) and
    day, for its window and its two groups, with the ``carried`` columns of the plan.
    ``dims`` are columns of the events that split the counts further.

    Events are first counted per group, user and day. The plan is expanded to one
    row per (test, group, day) of its windows and for each of ``PLAN_SALT`` salt
    values, and joined to those counts, so no group's day lands in a single task.
    All tests share one scan, filtered to the plan's overall span.
    """
    span = plan.agg(F.min("start_date").alias("lo"), F.max("end_date").alias("hi")).first()
    if span is None or span["lo"] is None:
        rows = feed.limit(0)
    else:
        rows = feed.where(in_days("event_time", span["lo"], span["hi"]))
    groups = F.explode(F.array("control_group", "treatment_group")).alias("exp_group")
    plan_days = (
        plan.select("*", groups)
        .select("test_id", "exp_group", *carried, F.explode(F.sequence("start_date", "end_date")).alias("event_date"))
        .distinct()
    )
    daily = (
        rows.groupBy("exp_group", "user_id", *dims, utc_date("event_time").alias("event_date"))
        .agg(
            F.count_if(F.col("action") == "like").alias("likes"),
            F.count_if(F.col("action") == "view").alias("views"),
        )
        .withColumn("_salt", F.pmod(F.xxhash64("user_id"), F.lit(PLAN_SALT)))
    )
    salted_plan = plan_days.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(PLAN_SALT - 1))))
    return daily.join(salted_plan, ["exp_group", "event_date", "_salt"]).drop("_salt")


def test_sides(plan: DataFrame, moments: DataFrame) -> DataFrame:
    """Every planned test with the moments of its two groups as structs ``a`` (control)
    and ``b`` (treatment), null without units.

    ``moments`` has a row for each test and group, as few as the plan."""
    stats = [c for c in moments.columns if c not in ("test_id", "exp_group")]
    side = lambda name: moments.select("test_id", F.col("exp_group").alias(f"{name}_group"), F.struct(*stats).alias(name))
    sides = plan.withColumn("a_group", F.col("control_group")).withColumn("b_group", F.col("treatment_group"))
    return sides.join(side("a"), ["test_id", "a_group"], "left").join(side("b"), ["test_id", "b_group"], "left")


def plan_units(feed: DataFrame, plan: DataFrame) -> DataFrame:
    """Units of every planned test: (test_id, exp_group, user_id) with likes,
    views and CTR over that test's window and its two groups."""
    return (
        plan_units_daily(feed, plan)
        .groupBy("test_id", "exp_group", "user_id")
        .agg(F.sum("likes").cast("long").alias("likes"), F.sum("views").cast("long").alias("views"))
        .withColumn("ctr", ratio("likes", "views"))
    )


def experiment_units_snapshot(
    spark: SparkSession, source_dir: str, table: str | None = None
) -> DataFrame:
    """Computes every planned test's units once and stores them in a table
    partitioned by test_id; a rerun replaces each test's partition, also where a
    test no longer has events."""
    from feedlens.sources.tables import replace_partitions

    feed = read_feed(spark, source_dir)
    plan = read_plan(spark, source_dir)
    path = table or table_location(spark, source_dir, "experiment_units")
    units = plan_units(feed, plan).select(
        "test_id", "exp_group", "user_id", "likes", "views", "ctr"
    )
    # A few files per test, not one from every task; a test's units stay spread.
    spread = units.repartition("test_id", F.pmod(F.xxhash64("user_id"), F.lit(8)))
    tests = [r["test_id"] for r in plan.select("test_id").distinct().collect()]
    replace_partitions(spread, path, "test_id", tests)
    stored = spark.read.parquet(path).withColumn("test_id", F.col("test_id").cast("long"))
    # Only tests of the current plan: partitions of tests dropped from the
    # plan since an earlier run stay on disk but are not part of the answer.
    current = plan.select("test_id").distinct()
    return stored.join(current, "test_id", "left_semi").select(
        "test_id", "exp_group", "user_id", "likes", "views", "ctr"
    )


EXPERIMENT_UNITS_SNAPSHOT_SQL = f"""
SELECT p.test_id, f.exp_group, f.user_id,
  CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
  CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
  CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions f JOIN experiment_plan p
  ON f.exp_group IN (p.control_group, p.treatment_group)
 AND {Q.utc_day('f.event_time')} BETWEEN p.start_date AND p.end_date
GROUP BY p.test_id, f.exp_group, f.user_id
"""


def planned_tests_report(
    spark: SparkSession, source_dir: str, alpha: float = 0.05
) -> DataFrame:
    """Every planned comparison in one pass, with Benjamini-Hochberg across tests.

    Metric 'ctr' is a Welch test of user CTR; metric 'likes' is a Welch test of
    likes linearized by the control's CTR over all units. Units are aggregated once,
    and the variance of linearized likes follows from those of likes and views.
    """
    plan = read_plan(spark, source_dir)
    moments = U.ratio_moments(plan_units(read_feed(spark, source_dir), plan), ["test_id", "exp_group"])
    rate = ratio("a.likes", "a.views")
    by_likes = F.col("metric") == "likes"

    def stats(side: str, name: str) -> list[Column]:
        m = lambda c: F.col(f"{side}.{c}")
        # Without a rate there are no linearized likes.
        n = F.when(by_likes, F.when(rate.isNotNull(), m("n"))).otherwise(m("n_ctr"))
        mean = F.when(by_likes, m("mean_likes") - rate * m("mean_views")).otherwise(m("mean_ctr"))
        var = F.when(by_likes, U.linearized_variance(side, rate)).otherwise(m("var_ctr"))
        return [F.coalesce(n, F.lit(0)).alias(f"n_{name}"), mean.alias(f"mean_{name}"), var.alias(f"var_{name}")]

    sides = test_sides(plan, moments).select("test_id", "test_name", "kind", *stats("a", "a"), *stats("b", "b"))
    named = hypothesis.welch_from_moments(sides).select(
        "test_id",
        "test_name",
        "kind",
        F.col("n_a").alias("n_control"),
        F.col("n_b").alias("n_treatment"),
        F.col("mean_a").alias("mean_control"),
        F.col("mean_b").alias("mean_treatment"),
        "t",
        "df",
        "p_value",
    )
    return hypothesis.fdr_adjust(named, "p_value", alpha).select(
        "test_id",
        "test_name",
        "kind",
        "n_control",
        "n_treatment",
        "mean_control",
        "mean_treatment",
        "t",
        "df",
        "p_value",
        "p_adjusted",
        "reject",
    )


PLANNED_TESTS_REPORT_SQL = f"""
WITH u AS ({EXPERIMENT_UNITS_SNAPSHOT_SQL}),
t AS (SELECT u.*, p.test_name, p.kind, p.metric, p.control_group FROM u JOIN experiment_plan p USING (test_id)),
g AS (SELECT test_id, CAST(sum(likes) AS DOUBLE) / NULLIF(sum(views), 0) AS g FROM t
      WHERE exp_group = control_group GROUP BY test_id),
v AS (
  SELECT t.test_id, CASE WHEN exp_group = control_group THEN 0 ELSE 1 END AS exp_group,
    CASE WHEN metric = 'likes' THEN likes - g.g * views ELSE ctr END AS value
  FROM t LEFT JOIN g USING (test_id)
),
w AS ({Q.welch_select(Q.moments_select('v', 'value', 0, 1, keys='test_id'), keys='test_id')}),
r AS (
  SELECT p.test_id, p.test_name, p.kind, coalesce(w.n_a, 0) AS n_control, coalesce(w.n_b, 0) AS n_treatment,
    w.mean_a AS mean_control, w.mean_b AS mean_treatment, w.t, w.df, w.p_value
  FROM experiment_plan p LEFT JOIN w USING (test_id)
),
ranked AS (
  SELECT *, count(*) OVER () AS m, row_number() OVER (ORDER BY p_value) AS j FROM r WHERE p_value IS NOT NULL
),
adj AS (
  SELECT test_id,
    least(1.0, min(p_value * m / j) OVER (ORDER BY j DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS p_adjusted
  FROM ranked
)
SELECT r.*, adj.p_adjusted, coalesce(adj.p_adjusted < 0.05, false) AS reject
FROM r LEFT JOIN adj USING (test_id)
"""


def group_ctr_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Experiment monitoring: per group and UTC day, users, likes, views, CTR."""
    feed = read_feed(spark, source_dir)
    return (
        feed.groupBy("exp_group", "event_date")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count_if(F.col("action") == "like").cast("long").alias("likes"),
            F.count_if(F.col("action") == "view").cast("long").alias("views"),
        )
        .withColumn("ctr", ratio("likes", "views"))
    )


GROUP_CTR_DAILY_SQL = f"""
SELECT exp_group, {Q.utc_day('event_time')} AS event_date,
  CAST(count(DISTINCT user_id) AS BIGINT) AS users,
  CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
  CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
  CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions GROUP BY 1, 2
"""


SEGMENT_DIMS = ("os", "source")


def ctr_daily_by_segment(spark: SparkSession, source_dir: str, dims=SEGMENT_DIMS) -> DataFrame:
    """Experiment monitoring inside segments: per UTC day, experiment group,
    segment dimension (OS or traffic source) and its value, distinct users,
    likes, views and CTR. Shows whether a treatment's effect holds across
    segments and over time. A NULL attribute is its own segment value; a user
    seen with two values of a dimension on one day counts under both.

    Rows are first reduced per (group, day, user, attribute values) with
    map-side partial aggregation, then each reduced row is fanned out once per
    dimension, so a hot user reaches the second shuffle as a handful of rows.
    """
    feed = read_feed(spark, source_dir)
    per_user = feed.groupBy("exp_group", "event_date", "user_id", *dims).agg(
        F.count_if(F.col("action") == "like").cast("long").alias("likes"),
        F.count_if(F.col("action") == "view").cast("long").alias("views"),
    )
    segments = F.explode(
        F.array(
            *[
                F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dimension_value"))
                for d in dims
            ]
        )
    )
    fanned = per_user.select("exp_group", "event_date", "user_id", "likes", "views", segments.alias("s"))
    return (
        fanned.groupBy("event_date", "exp_group", "s.dimension", "s.dimension_value")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.sum("likes").cast("long").alias("likes"),
            F.sum("views").cast("long").alias("views"),
        )
        .withColumn("ctr", ratio("likes", "views"))
        .select("event_date", "exp_group", "dimension", "dimension_value", "users", "likes", "views", "ctr")
    )


def _segment_ctr_sql(dim: str) -> str:
    return f"""
SELECT {Q.utc_day('event_time')} AS event_date, exp_group, '{dim}' AS dimension,
  CAST({dim} AS VARCHAR) AS dimension_value,
  CAST(count(DISTINCT user_id) AS BIGINT) AS users,
  CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
  CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
  CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions GROUP BY 1, 2, 3, 4"""


CTR_DAILY_BY_SEGMENT_SQL = "\nUNION ALL".join(_segment_ctr_sql(d) for d in SEGMENT_DIMS) + "\n"


def sample_ratio_check(spark: SparkSession, source_dir: str, alpha: float = 0.001) -> DataFrame:
    """Sample-ratio check of every planned test: do the units of control and
    treatment in the test's window match an even split? A mismatch points to
    broken assignment or logging, and the test's verdict should not be trusted.
    """
    plan = read_plan(spark, source_dir)
    units = plan_units(read_feed(spark, source_dir), plan)
    info = plan.select("test_id", "test_name", "control_group", "treatment_group")
    # One row per planned test.
    tagged = units.join(info, "test_id")
    counts = tagged.groupBy("test_id").agg(
        F.count_if(F.col("exp_group") == F.col("control_group")).alias("n_a"),
        F.count_if(F.col("exp_group") == F.col("treatment_group")).alias("n_b"),
    )
    tested = hypothesis.sample_ratio_test(counts, alpha)
    return info.join(tested, "test_id", "left").select(
        "test_id",
        "test_name",
        F.coalesce("n_a", F.lit(0)).alias("n_control"),
        F.coalesce("n_b", F.lit(0)).alias("n_treatment"),
        "chi2",
        "p_value",
        F.coalesce("mismatch", F.lit(False)).alias("mismatch"),
    )


SAMPLE_RATIO_CHECK_SQL = f"""
WITH u AS ({EXPERIMENT_UNITS_SNAPSHOT_SQL}),
c AS (
  SELECT p.test_id, p.test_name,
    CAST(count(u.user_id) FILTER (WHERE u.exp_group = p.control_group) AS BIGINT) AS n_control,
    CAST(count(u.user_id) FILTER (WHERE u.exp_group = p.treatment_group) AS BIGINT) AS n_treatment
  FROM experiment_plan p LEFT JOIN u USING (test_id) GROUP BY p.test_id, p.test_name
), x AS (
  SELECT *, CASE WHEN n_control + n_treatment > 0 THEN
      pow(n_control - (n_control + n_treatment) / 2.0, 2) / ((n_control + n_treatment) / 2.0)
      + pow(n_treatment - (n_control + n_treatment) / 2.0, 2) / ((n_control + n_treatment) / 2.0)
    END AS chi2
  FROM c
)
SELECT *, {Q.normal_p('sqrt(chi2)')} AS p_value, coalesce({Q.normal_p('sqrt(chi2)')} < 0.001, false) AS mismatch FROM x
"""
