"""Tests of all planned comparisons, and the A/A and A/B reports on small cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.operators import contacts, hypothesis, units as U
from feedlens.plans import experiments, planned_tests, resampling
from tests.conftest import data_dir
from tests.stores import message_row, units_rows, write_store

PLAN = [(1, "one", "ab", dt.date(2025, 3, 8), dt.date(2025, 3, 9), 1, 2, "ctr")]


def test_rank_tests_by_key_equal_single_ones(spark):
    units = U.user_ctr_by_segment(experiments.read_feed(spark, data_dir("odd")), "2025-03-01", "2025-04-30", (1, 2), ["os", "gender"])
    for ranges in (1, 7):
        together = hypothesis.mann_whitney(units, "ctr", 1, 2, by=["os", "gender"], ranges=ranges).collect()
        assert len(together) == units.select("os", "gender").distinct().count() >= 6
        for row in together:
            same = F.col("os").eqNullSafe(F.lit(row.os)) & F.col("gender").eqNullSafe(F.lit(row.gender))
            assert tuple(row)[2:] == pytest.approx(tuple(hypothesis.mann_whitney(units.where(same), "ctr", 1, 2).first()))


def test_interval_of_a_small_group(spark, scratch):
    rows = [("a", 1, 10), ("b", 2, 10), ("c", 6, 20)]
    units = spark.createDataFrame(rows, "user string, likes long, views long").withColumn("ctr", F.col("likes") / F.col("views"))
    m = U.ratio_moments(units, []).select(F.struct("*").alias("m"))
    row = m.select(F.sqrt(F.col("m.n") * U.linearized_variance("m", F.lit(0.225))) / F.col("m.views")).first()
    assert row[0] == pytest.approx(0.060273, abs=1e-6)


def test_intervals_agree_with_the_bootstrap(spark):
    source = data_dir("sf0.01")
    row = planned_tests.ctr_confidence_intervals(spark, source).where("test_id = 3").first()
    diffs = resampling.bootstrap_difference(spark, source, "2025-03-08", "2025-03-14", 1, 2, 1000)
    spread = diffs.agg(F.stddev("diff")).first()[0]
    # The automated account makes the resampled CTR uneven, so the spreads agree roughly.
    assert (row.high - row.low) / 2 / 1.96 == pytest.approx(spread, rel=0.25)


@pytest.mark.parametrize("hubs", [0, 1, 1000])
def test_exposure_is_the_same_however_many_hubs(spark, hubs):
    # Everyone writes to user 1; users 1 and 2 write to each other twice, 7 has no profile.
    rows = [message_row(u, 1) for u in range(2, 8)] + [message_row(1, 2), message_row(3, 3), message_row(4, None), message_row(5, 4, 3 * 86400)]
    messages = spark.createDataFrame(rows, planned_tests.read_messages(spark, data_dir("sf0.001")).drop("event_date").schema)
    messages = messages.withColumn("event_date", F.to_date("event_time"))
    profiles = spark.createDataFrame([(1, 1), (2, 2), (3, 2), (4, 1), (5, 3), (6, 2)], "user_id long, exp_group int")
    plan = spark.createDataFrame(PLAN, "test_id long, test_name string, kind string, start_date date, end_date date, control_group int, treatment_group int, metric string")
    found = {r.user_id: (r.contacts, r.exposed_contacts) for r in contacts.contact_exposure(messages, profiles, plan, hubs).collect()}
    assert found == {1: (6, 3), 2: (1, 1), 3: (1, 1), 4: (1, 0), 6: (1, 1)}


@pytest.fixture(scope="module")
def small_store(spark, tmp_path_factory):
    """Groups 1 and 2 with CTRs of 1 to 5 and of 2, 4, .. 12 twentieths."""
    folder = str(tmp_path_factory.mktemp("store"))
    return write_store(spark, folder, units_rows({1: [1, 2, 3, 4, 5], 2: [2, 4, 6, 8, 10, 12]}))


def test_report_of_six_methods_on_a_small_case(spark, small_store):
    rows = {r.method: r for r in resampling.ab_ctr_report(spark, small_store, replicates=200, buckets=3).collect()}
    assert list(rows) == ["welch", "mann_whitney", "smoothed_welch", "poisson_bootstrap", "bucket_welch", "bucket_mann_whitney"]
    assert rows["welch"].p_value == pytest.approx(0.049284, abs=1e-6) and rows["welch"].reject
    assert rows["mann_whitney"].p_value == pytest.approx(0.081440, abs=1e-6) and not rows["mann_whitney"].reject
    # With equal views, smoothing moves each group's CTRs towards their mean by a fifth.
    smooth = lambda values: [(v + 5 * sum(values) / len(values) / 20) / 25 for v in values]
    data = [(g, v) for g, values in ((1, smooth([1, 2, 3, 4, 5])), (2, smooth([2, 4, 6, 8, 10, 12]))) for v in values]
    plain = hypothesis.welch_t_test(spark.createDataFrame(data, "exp_group int, v double"), "v", 1, 2).first()
    assert rows["smoothed_welch"].p_value == pytest.approx(plain.p_value)
    # Nearly every resampled difference is above zero.
    assert rows["poisson_bootstrap"].p_value < 0.05 and rows["poisson_bootstrap"].reject


def test_buckets_pool_their_users(spark, small_store):
    rows = {r.exp_group: r for r in experiments.bucket_ctr(spark, small_store, groups=(1, 2), buckets=1).collect()}
    assert (rows[1].users, rows[2].users) == (5, 6)
    assert rows[1].bucket_ctr == pytest.approx(15 / 100) and rows[2].bucket_ctr == pytest.approx(42 / 120)
    assert rows[1].ctr_p90 == pytest.approx(5 / 20) and rows[2].ctr_p90 == pytest.approx(12 / 20)
    # A user's bucket does not depend on the group or on other users.
    split = experiments.bucket_ctr(spark, small_store, groups=(1, 2), buckets=3).groupBy("exp_group").agg(F.sum("users")).collect()
    assert dict(split) == {1: 5, 2: 6}


def test_split_check_draws_whole_groups_when_they_are_as_large_as_the_sample(spark, scratch):
    """Every replicate then repeats one test, whose p-value is clearly above or below 0.05."""
    store = write_store(spark, f"{scratch}/store", units_rows({2: [1, 2, 3, 4, 5], 3: [2, 1, 3, 5, 5], 4: [15, 16, 17, 18, 19]}))
    check = lambda a, b: resampling.aa_check(spark, store, "2025-03-08", "2025-03-08", a, b, 40, 5, report_dir=scratch).first()
    assert tuple(check(2, 3)) == (40, 5, 0.0, 0.0, False)
    assert tuple(check(2, 4)) == (40, 5, 100.0, 100.0, True)
    sizes = spark.read.parquet(f"{scratch}/group_sizes")
    assert sizes.count() == 4 and {r.users for r in sizes.collect()} == {5}
    assert spark.read.parquet(f"{scratch}/pvalue_histogram").agg(F.sum("units")).first()[0] == 80
