"""Jobs on the app's audience: growth, retention and hourly alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions.dates import day_before
from feedlens.operators import alerts, audience
from feedlens.operators.product import app_events
from feedlens.plans import sqltext as Q
from feedlens.plans.product import APP_EVENTS_SQL
from feedlens.sources.events import read_feed, read_messages, read_profiles

SPAN_START, SPAN_END = "2025-03-01", "2025-04-30"
ALERT_START = "2025-03-09"


def _events(spark, source_dir, start=None, end=None) -> DataFrame:
    return app_events(read_feed(spark, source_dir, start, end), read_messages(spark, source_dir, start, end))


def audience_growth_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each week's active app users: new, retained, returned, and those lost."""
    return audience.growth_weekly(_events(spark, source_dir))


AUDIENCE_GROWTH_WEEKLY_SQL = f"""
WITH e AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS w FROM ({APP_EVENTS_SQL}) x),
weeks AS (
  SELECT CAST(w AS DATE) AS w
  FROM (SELECT unnest(generate_series(min(w), max(w), INTERVAL 7 DAY)) AS w FROM e) x
)
SELECT w AS week_start,
  (SELECT count(*) FROM e WHERE e.w = weeks.w) AS active_users,
  (SELECT count(*) FROM (SELECT user_id, min(w) AS f FROM e GROUP BY 1) m WHERE m.f = weeks.w) AS new_users,
  (SELECT count(*) FROM e JOIN e b USING (user_id) WHERE e.w = weeks.w AND b.w = weeks.w - 7) AS retained_users,
  (SELECT count(DISTINCT e.user_id) FROM e JOIN e b USING (user_id) WHERE e.w = weeks.w AND b.w < weeks.w - 7
     AND NOT EXISTS (SELECT 1 FROM e c WHERE c.user_id = e.user_id AND c.w = weeks.w - 7)) AS returned_users,
  (SELECT count(*) FROM e WHERE e.w = weeks.w - 7
     AND NOT EXISTS (SELECT 1 FROM e c WHERE c.user_id = e.user_id AND c.w = weeks.w)) AS lost_users
FROM weeks
"""


def retention_cohorts(
    spark: SparkSession, source_dir: str, start_date=SPAN_START, end_date=SPAN_END
) -> DataFrame:
    """Share of newly registered users active on each later day, by registration day and source."""
    events = _events(spark, source_dir, start_date, end_date)
    return audience.retention_cohorts(read_profiles(spark, source_dir), events, start_date, end_date)


RETENTION_COHORTS_SQL = f"""
WITH p AS (
  SELECT user_id, source, {Q.utc_day('registered_at')} AS cohort_date FROM user_profiles
  WHERE {Q.in_days('registered_at', SPAN_START, SPAN_END)}
), e AS (SELECT DISTINCT user_id, event_date FROM ({APP_EVENTS_SQL}) x),
c AS (SELECT cohort_date, source, count(*) AS cohort_users FROM p GROUP BY 1, 2),
d AS (SELECT *, unnest(range(0, date_diff('day', cohort_date, DATE '{SPAN_END}') + 1)) AS day_n FROM c),
a AS (
  SELECT cohort_date, source, date_diff('day', cohort_date, event_date) AS day_n, count(*) AS active_users
  FROM p JOIN e USING (user_id) GROUP BY 1, 2, 3
)
SELECT d.cohort_date, d.source, d.day_n, cohort_users, coalesce(active_users, 0) AS active_users,
  coalesce(active_users, 0) / cohort_users AS retention
FROM d LEFT JOIN a USING (cohort_date, source, day_n)
"""


def hourly_metric_alerts(
    spark: SparkSession, source_dir: str, start_date=ALERT_START, end_date=SPAN_END
) -> DataFrame:
    """Hourly users, views, likes, CTR and messages outside the range usual for the hour of the day."""
    events = _events(spark, source_dir, day_before(start_date, 8), end_date)
    return alerts.metric_alerts(events, start_date, end_date)


def _after(day: str) -> str:
    return (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()


HOURLY_METRIC_ALERTS_SQL = f"""
WITH e AS (SELECT *, date_trunc('hour', event_time) AS h FROM ({APP_EVENTS_SQL}) x),
c AS (
  SELECT h, count(DISTINCT user_id) FILTER (WHERE product = 'feed') AS feed_users,
    count(DISTINCT user_id) FILTER (WHERE product = 'messenger') AS message_users,
    count(*) FILTER (WHERE product = 'feed' AND action = 'view') AS views,
    count(*) FILTER (WHERE product = 'feed' AND action = 'like') AS likes,
    count(*) FILTER (WHERE product = 'messenger') AS messages
  FROM e GROUP BY h
), hours AS (
  SELECT unnest(generate_series(TIMESTAMP '{day_before(ALERT_START, 8)}', TIMESTAMP '{_after(SPAN_END)}' - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS h
), f AS (
  SELECT h, coalesce(feed_users, 0) AS feed_users, coalesce(message_users, 0) AS message_users,
    coalesce(views, 0) AS views, coalesce(likes, 0) AS likes, coalesce(messages, 0) AS messages
  FROM hours LEFT JOIN c USING (h)
), v AS (
  SELECT h, m.metric, CASE m.metric WHEN 'feed_users' THEN feed_users WHEN 'message_users' THEN message_users
    WHEN 'views' THEN views WHEN 'likes' THEN likes WHEN 'messages' THEN messages
    ELSE CAST(likes AS DOUBLE) / NULLIF(views, 0) END AS value
  FROM f, (VALUES ('feed_users'), ('message_users'), ('views'), ('likes'), ('messages'), ('ctr')) m(metric)
), o AS (SELECT d * 24 + n AS back FROM range(1, 8) a(d), range(-1, 2) b(n)),
q AS (
  SELECT v.metric, v.h + to_hours(o.back) AS h, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM v, o GROUP BY 1, 2
), r AS (
  SELECT v.metric, v.h AS hour_start, value, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
  FROM v LEFT JOIN q ON q.metric = v.metric AND q.h = v.h WHERE v.h >= TIMESTAMP '{ALERT_START}'
)
SELECT *, coalesce(value < low - 1e-9 OR value > high + 1e-9, false) AS alert FROM r
"""
