"""Queries without a fixed answer: approximations within their bounds, report
text and chart series shapes, bootstrap consistency."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.plans import reports, resampling
from feedlens.sources.events import read_feed
from tests.conftest import data_dir


def test_bootstrap_test_agrees_with_its_replicates(spark):
    source = data_dir("sf0.01")
    diffs = [r["diff"] for r in resampling.bootstrap_difference(spark, source, replicates=300).collect()]
    diffs = [d for d in diffs if d is not None]
    got = resampling.bootstrap_test(spark, source, replicates=300).first()
    k = min(sum(d <= 0 for d in diffs), sum(d >= 0 for d in diffs))
    assert got["replicates"] == len(diffs)
    assert got["p_value"] == pytest.approx(min(1.0, 2 * (k + 1) / (len(diffs) + 1)))
    assert got["mean_diff"] == pytest.approx(sum(diffs) / len(diffs))


def test_report_series_has_seven_days_and_three_recent_points(spark):
    series = reports.report_series(spark, data_dir("sf0.01"))
    per_metric = series.groupBy("report", "panel", "metric").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_recent").alias("recent"),
        F.min("event_date").alias("lo"), F.max("event_date").alias("hi"),
    ).collect()
    assert {r["report"] for r in per_metric} == {"feed", "app", "activity"}
    for r in per_metric:
        assert r["n"] == 7 and r["recent"] == 3
        assert (r["lo"], r["hi"]) == (dt.date(2025, 4, 24), dt.date(2025, 4, 30))


def test_feed_report_text_layout(spark, scratch):
    row = reports.feed_report(spark, data_dir("sf0.01"), series_table=scratch + "/series").first()
    lines = row["text"].split("\n\n")
    assert row["report_date"] == dt.date(2025, 4, 30)
    assert lines[0] == "On 2025-04-30"
    assert lines[1].startswith("There were ") and lines[1].endswith("% of the previous day).")
    assert lines[4].startswith("CTR was ")
    assert not row["text"].endswith("\n")
    stored = spark.read.parquet(scratch + "/series")
    assert stored.select("run_date").distinct().count() == 1 and stored.count() == 28
