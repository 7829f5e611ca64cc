"""Row validation with a quarantine for rejected rows.

Each row gets a ``reason`` (NULL when clean). The checked rows are written under
``status=clean/`` (the clean table) and ``status=quarantine/`` (the quarantine table).
Both switch together when a run has finished, and a failed run changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA
from feedlens.sources.tables import finished_run, replacing_run

FEED_ACTIONS = ("view", "like")


def check_feed(feed: DataFrame) -> DataFrame:
    """'missing_key' without user or time; else 'bad_action' unless the action
    is exactly 'view' or 'like' (case and blanks matter)."""
    missing = F.col("user_id").isNull() | F.col("event_time").isNull()
    bad = F.col("action").isNull() | ~F.col("action").isin(*FEED_ACTIONS)
    reason = F.when(missing, F.lit("missing_key")).when(bad, F.lit("bad_action"))
    return feed.withColumn("reason", reason)


def check_messages(messages: DataFrame) -> DataFrame:
    """'missing_key' without sender or time; else 'no_receiver' without receiver."""
    missing = F.col("user_id").isNull() | F.col("event_time").isNull()
    reason = F.when(missing, F.lit("missing_key")).when(
        F.col("receiver_id").isNull(), F.lit("no_receiver")
    )
    return messages.withColumn("reason", reason)


def new_run_id() -> str:
    """A fresh, time-ordered identifier for one run of a job."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def write_checked(checked: DataFrame, path: str) -> None:
    """Write clean and rejected rows; from then on they are the ones read.

    Each table is written in a pass of its own, which needs no memory for rows: to
    divide them in one pass, every task would first sort all rows that it read.
    """
    clean = F.col("reason").isNull()
    with replacing_run(checked.sparkSession, path) as folder:
        for status, rows in (("clean", checked.where(clean)), ("quarantine", checked.where(~clean))):
            writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
            writer.parquet(f"{folder}/status={status}")


_SCHEMAS = {"feed": FEED_SCHEMA, "messages": MESSAGE_SCHEMA}


def _stored(spark: SparkSession, path: str, kind: str, status: str) -> DataFrame:
    """Rows of one table of the latest run, read from its root: a table without rows has no folder."""
    run = finished_run(spark, path)
    if run is None:
        raise ValueError(f"no validation run has finished in {path}")
    schema = T.StructType([*_SCHEMAS[kind].fields, T.StructField("reason", T.StringType()), T.StructField("status", T.StringType())])
    return spark.read.schema(schema).parquet(run[1]).where(F.col("status") == status)


def read_clean(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """The clean rows of the latest run, under the table's declared schema."""
    return _stored(spark, path, kind, "clean").select(*_SCHEMAS[kind].fieldNames())


def read_rejected(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """The quarantined rows of the latest run with their reason."""
    return _stored(spark, path, kind, "quarantine").select(*_SCHEMAS[kind].fieldNames(), "reason")
