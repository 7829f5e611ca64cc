"""Jobs that read the event store directly: typed scans and ad-hoc SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions.dates import as_date, utc_midnight
from feedlens.plans import sqltext as Q
from feedlens.sources import events

SPAN_START, SPAN_END = "2025-03-01", "2025-04-30"


def read_feed(
    spark: SparkSession, source_dir: str, start_date=SPAN_START, end_date=SPAN_END
) -> DataFrame:
    """Feed events on UTC days ``start_date``..``end_date`` under the declared
    schema, with ``event_date``; repeats and odd values kept as stored."""
    return events.read_feed(spark, source_dir, start_date, end_date)


def read_messages(
    spark: SparkSession, source_dir: str, start_date=SPAN_START, end_date=SPAN_END
) -> DataFrame:
    """Message events on UTC days ``start_date``..``end_date`` under the
    declared schema, with ``event_date``."""
    return events.read_messages(spark, source_dir, start_date, end_date)


UNITS_QUERY = """
SELECT exp_group, user_id,
  count_if(action = 'like') AS likes,
  count_if(action = 'view') AS views,
  try_divide(count_if(action = 'like'), count_if(action = 'view')) AS ctr
FROM {db}.feed_actions
WHERE event_time >= :start AND event_time < :end AND exp_group IN (1, 2)
GROUP BY exp_group, user_id
"""


def read_query(
    spark: SparkSession,
    source_dir: str,
    sql: str = UNITS_QUERY,
    start_date="2025-03-08",
    end_date="2025-03-14",
) -> DataFrame:
    """Runs caller-supplied SQL against the store.

    The store's tables are exposed in a database that replaces the ``{db}``
    placeholder; ``:start`` and ``:end`` are bound as UTC instants bounding the
    given days. The default text is the team's per-user CTR extraction.
    """
    database = events.register_event_store(
        spark, source_dir, ["feed_actions", "message_actions"]
    )
    after = as_date(end_date) + dt.timedelta(days=1)
    args = {"start": utc_midnight(start_date), "end": utc_midnight(after)}
    return events.read_query(spark, sql, database, args)


READ_FEED_SQL = f"""
SELECT {Q.FEED_COLUMNS}, {Q.utc_day('event_time')} AS event_date FROM feed_actions
WHERE {Q.in_days('event_time', SPAN_START, SPAN_END)}
"""

READ_MESSAGES_SQL = f"""
SELECT {Q.MESSAGE_COLUMNS}, {Q.utc_day('event_time')} AS event_date FROM message_actions
WHERE {Q.in_days('event_time', SPAN_START, SPAN_END)}
"""

READ_QUERY_SQL = f"""
SELECT exp_group, user_id,
  CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
  CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
  CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions
WHERE {Q.in_days('event_time', '2025-03-08', '2025-03-14')} AND exp_group IN (1, 2)
GROUP BY exp_group, user_id
"""
