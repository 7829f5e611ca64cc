"""Typed reads of the event store."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from feedlens.sources import events
from feedlens.sources.events import SchemaMismatch, read_feed, read_query, read_table, register_event_store
from feedlens.sources.schemas import FEED_SCHEMA
from tests.conftest import data_dir


def _feed_rows():
    # A made-up feed row for the test.
    t = dt.datetime(2025, 3, 5, 23, 59, 59, tzinfo=dt.timezone.utc)
    return [(1, 2, "view", t, 0, 30, "Russia", "x", "iOS", "ads", 1, t)]


def test_incompatible_column_type_fails_the_read(spark, scratch):
    df = spark.createDataFrame(_feed_rows(), FEED_SCHEMA).withColumn("age", F.lit("thirty"))
    df.write.parquet(os.path.join(scratch, "feed_actions.parquet"))
    with pytest.raises(Exception):
        read_table(spark, scratch, "feed_actions").collect()


def test_missing_column_fails_before_reading(spark, scratch):
    df = spark.createDataFrame(_feed_rows(), FEED_SCHEMA).drop("inserted_at")
    df.write.parquet(os.path.join(scratch, "feed_actions.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "feed_actions")


def test_column_missing_from_one_of_several_files_fails_the_read(spark, scratch):
    rows = spark.createDataFrame(_feed_rows(), FEED_SCHEMA)
    path = os.path.join(scratch, "feed_actions.parquet")
    rows.write.parquet(path)
    rows.write.mode("append").parquet(path)
    assert read_table(spark, scratch, "feed_actions").count() == 2
    rows.drop("exp_group").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "feed_actions")


def test_files_are_opened_once_while_they_stay_the_same(spark, scratch, monkeypatch):
    rows = spark.createDataFrame(_feed_rows(), FEED_SCHEMA).coalesce(1)
    path = os.path.join(scratch, "feed_actions.parquet")
    rows.write.parquet(path)
    rows.write.mode("append").parquet(path)
    opened, real = [], events._file_columns
    monkeypatch.setattr(events, "_file_columns", lambda spark, files: opened.append(len(files)) or real(spark, files))
    read_table(spark, scratch, "feed_actions")
    read_table(spark, scratch, "feed_actions")
    rows.write.mode("append").parquet(path)
    assert read_table(spark, scratch, "feed_actions").count() == 3
    rows.drop("exp_group").write.mode("append").parquet(path)
    for _ in range(2):
        with pytest.raises(SchemaMismatch, match="exp_group"):
            read_table(spark, scratch, "feed_actions")
    assert opened == [2, 0, 1, 1, 1]


def test_columns_from_folder_names_count_as_there(spark, scratch):
    rows = spark.createDataFrame(_feed_rows() * 2, FEED_SCHEMA).withColumn("exp_group", F.monotonically_increasing_id() % 2)
    rows.repartition(2).write.partitionBy("exp_group", "os").parquet(os.path.join(scratch, "feed_actions.parquet"))
    assert read_table(spark, scratch, "feed_actions").count() == 2


def test_window_is_utc_days_and_pushed_to_the_scan(spark, scratch):
    spark.createDataFrame(_feed_rows(), FEED_SCHEMA).write.parquet(
        os.path.join(scratch, "feed_actions.parquet")
    )
    assert read_feed(spark, scratch, "2025-03-05", "2025-03-05").count() == 1
    assert read_feed(spark, scratch, "2025-03-06", "2025-03-06").count() == 0
    plan = read_feed(spark, data_dir("sf0.001"), "2025-03-05", "2025-03-06")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in plan


def test_read_query_fills_the_database_and_binds_parameters(spark):
    db = register_event_store(spark, data_dir("sf0.001"), ["feed_actions"])
    start = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    n = read_query(
        spark, "SELECT count(*) AS n FROM {db}.feed_actions WHERE event_time >= :start", db, {"start": start}
    ).first()["n"]
    assert n == read_feed(spark, data_dir("sf0.001")).count()
