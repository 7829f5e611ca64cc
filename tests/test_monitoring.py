"""Tests watched while they run, covariate adjustment and the slice table audit."""

import datetime as dt
import os

import numpy as np
import pytest

from feedlens.operators import alerts, audience, monitoring
from feedlens.plans import etl, monitoring as jobs
from feedlens.sources import tables
from tests.compare import check_against_sql
from tests.conftest import data_dir


def test_stopping_bounds_of_five_looks():
    known = [4.87688, 3.35701, 2.68028, 2.28982, 2.03103]
    assert monitoring.stopping_bounds(5) == pytest.approx(known, abs=1e-5)
    assert monitoring.stopping_bounds(1) == pytest.approx([1.959964], abs=1e-6)


def test_stopping_bounds_keep_the_error_of_many_looks():
    bounds = np.array(monitoring.stopping_bounds(10))
    steps = np.random.default_rng(5).standard_normal((200_000, 10))
    z = steps.cumsum(axis=1) / np.sqrt(np.arange(1, 11))
    assert (np.abs(z) >= bounds).any(axis=1).mean() == pytest.approx(0.05, abs=0.002)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_cumulative_tests_match_reference_sql(spark, scale):
    found = jobs.sequential_ctr_monitor(spark, data_dir(scale))
    check_against_sql(found.drop("boundary", "reject"), jobs.DAILY_CUMULATIVE_TESTS_SQL, data_dir(scale))


def test_covariate_explains_all_of_a_value_that_follows_it(spark):
    rows = [(1, 0.1 * i, 0.5 + 0.2 * i) for i in range(5)] + [(1, None, 0.7), (2, 0.3, 0.4), (2, 0.3, 0.6), (3, None, 0.5)]
    units = spark.createDataFrame(rows, "test int, before double, ctr double")
    found = monitoring.adjusted_by_covariate(units, ["test"], "ctr", "before").collect()
    first = [r for r in found if r["test"] == 1]
    assert [r["theta"] for r in first] == pytest.approx([2.0] * 6)
    assert sorted(r["adjusted"] for r in first) == pytest.approx([0.7] + [0.9] * 5)
    # A covariate that doesn't vary explains nothing.
    second = [r for r in found if r["test"] == 2]
    assert [(r["theta"], r["variance_ratio"]) for r in second] == [(0.0, 1.0)] * 2
    assert [(r["theta"], r["variance_ratio"], r["adjusted"]) for r in found if r["test"] == 3] == [(0.0, None, 0.5)]


def test_weekly_growth_counts_weeks_without_anyone(spark):
    days = [(1, "2025-03-03"), (1, "2025-03-09"), (1, "2025-03-10"), (2, "2025-03-05"), (2, "2025-03-31")]
    events = spark.createDataFrame(days, "user_id long, day string").selectExpr("user_id", "date(day) AS event_date")
    found = {r["week_start"].isoformat(): tuple(r)[1:] for r in audience.growth_weekly(events).collect()}
    # active, new, retained, returned, lost
    assert found == {
        "2025-03-03": (2, 2, 0, 0, 0),
        "2025-03-10": (1, 0, 1, 0, 1),
        "2025-03-17": (0, 0, 0, 0, 1),
        "2025-03-24": (0, 0, 0, 0, 0),
        "2025-03-31": (1, 0, 0, 1, 0),
    }


def test_outage_raises_an_alert(spark):
    """Ten views in every hour but one."""
    start = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    quiet = start + dt.timedelta(days=9, hours=12)
    hours = [start + dt.timedelta(hours=h) for h in range(24 * 10)]
    rows = [(u, h, "feed", "view") for h in hours if h != quiet for u in range(10)]
    events = spark.createDataFrame(rows, "user_id long, event_time timestamp, product string, action string")
    found = alerts.metric_alerts(events, "2025-03-10", "2025-03-10").where("alert").collect()
    # CTR is undefined without views, and so raises none.
    assert {(r["metric"], r["value"]) for r in found} == {("feed_users", 0.0), ("views", 0.0)}
    assert {r["hour_start"].hour for r in found} == {12}


def test_audit_repairs_wrong_days_and_leaves_right_ones(spark, scratch):
    source, table = data_dir("sf0.001"), os.path.join(scratch, "slices")
    etl.daily_slice_backfill(spark, source, "2025-03-01", "2025-04-30", table, 61)
    right = sorted(map(str, tables.read_slices(spark, table).collect()))
    day = "event_date = '2025-03-05'"
    twice = tables.read_slices(spark, table).where(day)
    etl.reliable_checkpoint(twice).write.mode("append").partitionBy("event_date").parquet(table)

    def files():
        return {
            os.path.join(d, f): os.path.getmtime(os.path.join(d, f))
            for d, _, names in os.walk(table) for f in names if "event_date=" in d and "2025-03-05" not in d
        }

    before = files()
    first = etl.slice_table_audit(spark, source, table)
    assert [str(r["event_date"]) for r in first.where("wrong_slices > 0").collect()] == ["2025-03-05"]
    assert sorted(map(str, tables.read_slices(spark, table).collect())) == right
    assert files() == before
    again = etl.slice_table_audit(spark, source, table)
    assert again.where("wrong_slices + abs(missing_views) + abs(missing_likes) + abs(missing_messages) > 0").count() == 0
