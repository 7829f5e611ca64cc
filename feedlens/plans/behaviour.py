"""What users do over time: reach over rolling weeks, stays, paths and their triggers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.dates import utc_date
from feedlens.functions.numeric import ratio
from feedlens.operators import product as P
from feedlens.operators import sessions, units as U
from feedlens.operators.carry import last_post_viewed
from feedlens.plans import sqltext as Q
from feedlens.session import reliable_checkpoint, table_location
from feedlens.sources.events import read_feed, read_messages, read_profiles, read_table, stored_files
from feedlens.sources.tables import finished_run, replacing_run

#: log2 of a sketch's registers: a standard error of 0.4% in 64 KB at most.
SKETCH_SIZE = 16
ROLLING_DAYS = (1, 7, 28)
EVENT_TABLES = ("feed_actions", "message_actions")


def _all_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.app_events(read_feed(spark, source_dir), read_messages(spark, source_dir))


def _merged(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("event_date").agg(F.hll_union_agg("users", F.lit(False)).alias("users"))


def summarize_daily_users(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Brings the table of daily user sketches up to date, and returns it.

    The table records which files it has seen. Only new files are read, and their users
    are merged into the days they belong to; a user merged twice counts once. If a file
    that was seen has changed or is gone, all days are summarized again."""
    files = reliable_checkpoint(
        stored_files(spark, source_dir, EVENT_TABLES[0])
        .withColumn("name", F.lit(EVENT_TABLES[0]))
        .union(stored_files(spark, source_dir, EVENT_TABLES[1]).withColumn("name", F.lit(EVENT_TABLES[1])))
    )
    run = finished_run(spark, table)
    seen = spark.read.parquet(f"{run[1]}/files") if run else files.limit(0)
    grown = run is not None and seen.join(files, files.columns, "left_anti").isEmpty()
    new = files.join(seen, files.columns, "left_anti") if grown else files
    # As many rows as files have arrived since the last run.
    paths = new.collect()
    if run and not paths:
        return spark.read.parquet(f"{run[1]}/days")

    def added(name: str) -> DataFrame:
        rows = read_table(spark, source_dir, name)
        if grown:
            # Spark drops all other files before it reads any.
            rows = rows.where(_file_path().isin([f["path"] for f in paths if f["name"] == name]))
        return rows.select("user_id", utc_date("event_time").alias("event_date"))

    events = added(EVENT_TABLES[0]).union(added(EVENT_TABLES[1]))
    days = events.groupBy("event_date").agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("users"))
    if grown:
        days = _merged(days.union(spark.read.parquet(f"{run[1]}/days")))
    with replacing_run(spark, table) as folder:
        days.write.mode("overwrite").parquet(f"{folder}/days")
        files.write.mode("overwrite").parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/days")


def _file_path():
    """A row's file as file listings write it, not as a URI."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def rolling_active_users(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Active app users of the last 1, 7 and 28 days for every day, within about 1%.

    Each day's users are summarized once, in a sketch that is stored; a rolling count
    merges up to 28 of them. ``stickiness`` is the share of the 28 days' users who were
    active on the day."""
    days = summarize_daily_users(spark, source_dir, table or table_location(spark, source_dir, "daily_users"))
    span = days.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi")).where("lo is not null")
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("event_date"))
    # Every day's sketch counts for the days that look back on it.
    back = F.explode(F.sequence(F.lit(0), F.lit(max(ROLLING_DAYS) - 1))).alias("back")
    seen = days.select("event_date", "users", back).withColumn("event_date", F.date_add("event_date", F.col("back")))
    counts = seen.groupBy("event_date").agg(
        *[
            F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("back") < n, F.col("users")), F.lit(False))).alias(f"active_{n}d")
            for n in ROLLING_DAYS
        ]
    )
    active = [F.coalesce(f"active_{n}d", F.lit(0)).cast("long").alias(f"active_{n}d") for n in ROLLING_DAYS]
    found = calendar.join(counts, "event_date", "left").select("event_date", *active)
    return found.withColumn("stickiness", ratio("active_1d", "active_28d"))


def last_post_before_message(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each message, the post its sender had viewed last: which posts make people write."""
    return last_post_viewed(read_feed(spark, source_dir), read_messages(spark, source_dir))


LAST_POST_BEFORE_MESSAGE_SQL = f"""
WITH v AS (SELECT user_id, event_time, min(post_id) AS post_id FROM feed_actions WHERE action = 'view' GROUP BY ALL)
SELECT m.user_id, receiver_id, {Q.naive_utc('m.event_time')} AS event_time, v.post_id, {Q.naive_utc('v.event_time')} AS viewed_at,
  (epoch(m.event_time) - epoch(v.event_time)) / 60 AS minutes_since_view
FROM message_actions m ASOF LEFT JOIN v ON m.user_id = v.user_id AND m.event_time >= v.event_time
"""


def session_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far sessions get from viewing a post to liking one to writing a message, per day."""
    return sessions.session_funnel(sessions.sessionize(_all_events(spark, source_dir), mode="standard"))


SESSION_FUNNEL_SQL = f"""
WITH e AS (
  SELECT user_id, event_time, {Q.utc_day('event_time')} AS d, action FROM feed_actions
  UNION ALL SELECT user_id, event_time, {Q.utc_day('event_time')}, 'message*' FROM message_actions
), g AS (
  SELECT *, coalesce(epoch(event_time) - epoch(lag(event_time) OVER (PARTITION BY user_id, d ORDER BY event_time)) > 1200, true) AS s FROM e
), k AS (
  SELECT *, max(CASE WHEN s THEN event_time END) OVER (PARTITION BY user_id, d ORDER BY event_time) AS start FROM g
), t1 AS (
  SELECT user_id, d, start, min(event_time) FILTER (action = 'view') AS t1 FROM k GROUP BY ALL
), t2 AS (
  SELECT user_id, d, start, t1, min(event_time) FILTER (action = 'like' AND event_time >= t1) AS t2 FROM k JOIN t1 USING (user_id, d, start) GROUP BY ALL
), t3 AS (
  SELECT user_id, d, start, t1, t2, min(event_time) FILTER (action = 'message*' AND event_time >= t2) AS t3 FROM k JOIN t2 USING (user_id, d, start) GROUP BY ALL
)
SELECT d AS event_date, count(*) AS sessions, count(t1) AS viewed, count(t2) AS liked, count(t3) AS messaged,
  avg((epoch(t3) - epoch(t1)) / 60) AS minutes_to_message
FROM t3 GROUP BY d
"""


def user_survival(spark: SparkSession, source_dir: str, inactive_days: int = 14) -> DataFrame:
    """How long users stay before they leave, by traffic source.

    Users seen in the last ``inactive_days`` are still active: they count as staying for
    as long as they have been seen, and their end is unknown (Kaplan-Meier estimate)."""
    stays = P.user_involvement(_all_events(spark, source_dir)).select("user_id", "span_days", utc_date("last_use").alias("last"))
    stays = reliable_checkpoint(stays)
    last_day = stays.agg(F.max("last")).first()[0]
    left = F.datediff(F.lit(last_day), "last") > inactive_days
    sources = read_profiles(spark, source_dir).select("user_id", "source")
    counts = (
        stays.join(sources, "user_id", "left")
        .groupBy("source", "span_days")
        .agg(F.count_if(left).alias("left_users"), F.count_if(~left).alias("active_users"))
    )
    # One row for each length of stay: as many as the history has days.
    by_length = Window.partitionBy("source").orderBy("span_days")
    longer = by_length.rowsBetween(0, Window.unboundedFollowing)
    found = counts.withColumn("at_risk", F.sum(F.col("left_users") + F.col("active_users")).over(longer))
    stay = F.product(1 - F.col("left_users") / F.col("at_risk")).over(by_length)
    return found.select("source", "span_days", "at_risk", "left_users", "active_users", stay.alias("survival"))


USER_SURVIVAL_SQL = f"""
WITH e AS (
  SELECT user_id, {Q.utc_day('event_time')} AS d FROM feed_actions UNION ALL SELECT user_id, {Q.utc_day('event_time')} FROM message_actions
), u AS (SELECT user_id, max(d) AS last, CAST(max(d) - min(d) + 1 AS INT) AS span_days FROM e GROUP BY user_id),
c AS (
  SELECT p.source, span_days, count(*) FILTER ((SELECT max(d) FROM e) - last > 14) AS l, count(*) AS n
  FROM u LEFT JOIN user_profiles p ON p.user_id = u.user_id GROUP BY ALL
), r AS (SELECT *, sum(n) OVER (PARTITION BY source ORDER BY span_days DESC) AS at_risk FROM c)
SELECT source, span_days, CAST(at_risk AS BIGINT) AS at_risk, l AS left_users, n - l AS active_users,
  product(1 - l / at_risk) OVER (PARTITION BY source ORDER BY span_days) AS survival
FROM r
"""

DRIVER_DIMS = ("os", "source", "country", "gender", "age")


def ctr_change_drivers(spark: SparkSession, source_dir: str, dims: tuple[str, ...] = DRIVER_DIMS) -> DataFrame:
    """Explains each day's change in feed CTR by segments that react differently
    (``rate_effect``) or have grown or shrunk (``mix_effect``).

    Within a day and dimension, the contributions add up to the change."""
    feed = read_feed(spark, source_dir)
    kinds = {"views": "view", "likes": "like"}
    sums = [F.sum(c).alias(c) for c in kinds]
    counted = feed.where(F.col("action").isin(*kinds.values())).groupBy("event_date", *dims).agg(
        *[F.count_if(F.col("action") == kind).alias(c) for c, kind in kinds.items()]
    )
    pairs = counted.select("event_date", *kinds, U.dimension_pairs(dims).alias("p"))
    segments = pairs.groupBy("event_date", "p.dimension", "p.dimension_value").agg(*sums)
    # Each day's counts serve for the day itself and as those before the next.
    now, next_day = F.struct(F.lit(1).alias("at"), "event_date"), F.struct(F.lit(0).alias("at"), F.date_add("event_date", 1).alias("event_date"))
    both = segments.select("dimension", "dimension_value", *kinds, F.explode(F.array(now, next_day)).alias("d"))
    of = lambda c, at: F.coalesce(F.sum(F.when(F.col("d.at") == at, F.col(c))), F.lit(0)).cast("double")
    sides = both.groupBy("d.event_date", "dimension", "dimension_value").agg(
        of("views", 0).alias("v0"), of("likes", 0).alias("l0"), of("views", 1).alias("v1"), of("likes", 1).alias("l1")
    )
    # Days x dimensions x values: small, whatever the number of events.
    day = Window.partitionBy("event_date", "dimension")
    for c in ("v0", "l0", "v1", "l1"):
        sides = sides.withColumn(c.upper().replace("V", "all_v").replace("L", "all_l"), F.sum(c).over(day))
    rows = sides.where("all_v0 > 0 and all_v1 > 0")
    share0, share1 = F.col("v0") / F.col("all_v0"), F.col("v1") / F.col("all_v1")
    rate0, rate1 = F.col("all_l0") / F.col("all_v0"), F.col("all_l1") / F.col("all_v1")
    part = F.col("l1") / F.col("all_v1") - F.col("l0") / F.col("all_v0") - (share1 - share0) * (rate1 + rate0) / 2
    own = F.coalesce((ratio("l1", "v1") - ratio("l0", "v0")) * (share0 + share1) / 2, F.lit(0.0))
    return rows.select(
        "event_date",
        "dimension",
        "dimension_value",
        (rate1 - rate0).alias("ctr_change"),
        part.alias("contribution"),
        own.alias("rate_effect"),
        (part - own).alias("mix_effect"),
    )


_DRIVER_COUNTS = "\nUNION ALL\n".join(
    f"SELECT {Q.utc_day('event_time')} AS d, '{x}' AS dimension, CAST({x} AS VARCHAR) AS dimension_value, "
    "CAST(count(*) FILTER (action = 'view') AS DOUBLE) AS v, CAST(count(*) FILTER (action = 'like') AS DOUBLE) AS l "
    "FROM feed_actions WHERE action IN ('view', 'like') GROUP BY ALL"
    for x in DRIVER_DIMS
)

CTR_CHANGE_DRIVERS_SQL = f"""
WITH s AS ({_DRIVER_COUNTS}),
t AS (SELECT d, sum(v) AS v, sum(l) AS l FROM s WHERE dimension = 'os' GROUP BY d),
k AS (SELECT d, dimension, dimension_value FROM s UNION SELECT d + 1, dimension, dimension_value FROM s),
j AS (
  SELECT k.*, coalesce(a.v, 0) AS v0, coalesce(a.l, 0) AS l0, coalesce(b.v, 0) AS v1, coalesce(b.l, 0) AS l1,
    x.v AS tv0, x.l AS tl0, y.v AS tv1, y.l AS tl1
  FROM k JOIN t x ON x.d = k.d - 1 AND x.v > 0 JOIN t y ON y.d = k.d AND y.v > 0
  LEFT JOIN s a ON a.d = k.d - 1 AND a.dimension = k.dimension AND a.dimension_value IS NOT DISTINCT FROM k.dimension_value
  LEFT JOIN s b ON b.d = k.d AND b.dimension = k.dimension AND b.dimension_value IS NOT DISTINCT FROM k.dimension_value
), c AS (
  SELECT *, l1 / tv1 - l0 / tv0 - (v1 / tv1 - v0 / tv0) * (tl1 / tv1 + tl0 / tv0) / 2 AS contribution,
    CASE WHEN v0 = 0 OR v1 = 0 THEN 0 ELSE (l1 / v1 - l0 / v0) * (v1 / tv1 + v0 / tv0) / 2 END AS rate_effect
  FROM j
)
SELECT CAST(d AS DATE) AS event_date, dimension, dimension_value, tl1 / tv1 - tl0 / tv0 AS ctr_change, contribution, rate_effect,
  contribution - rate_effect AS mix_effect
FROM c
"""
