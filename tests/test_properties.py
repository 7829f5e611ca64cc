"""Properties checked against brute force on rows the tests build."""

import datetime as dt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.functions.randomness import poisson_weight, uniform
from feedlens.operators import activity as A
from feedlens.operators import distributions as D
from feedlens.operators import hypothesis as H
from feedlens.operators import resampling as R
from feedlens.operators.ranking import dense_index, running_total

UTC = dt.timezone.utc


def test_running_total_matches_cumulative_sum(spark):
    rng = np.random.default_rng(1)
    values = rng.choice(10_000, size=2_000, replace=False)
    df = spark.createDataFrame(
        [(float(v), int(v % 7)) for v in values], "v double, c long"
    ).repartition(5)
    got = {r["v"]: r["c_cum"] for r in running_total(df, "v", ["c"], ranges=8).collect()}
    total = 0
    for v in sorted(values):
        total += int(v % 7)
        assert got[float(v)] == total


def test_dense_index_is_a_rank_per_group(spark):
    rows = [(g, int(u)) for g in (1, 2) for u in np.random.default_rng(g).choice(50_000, 700, replace=False)]
    df = spark.createDataFrame(rows, "exp_group int, user_id long").repartition(7)
    got = dense_index(df, ["exp_group"], "user_id", ranges=6).collect()
    for g in (1, 2):
        ordered = sorted(u for gg, u in rows if gg == g)
        want = {u: i for i, u in enumerate(ordered)}
        assert {r["user_id"]: r["_idx"] for r in got if r["exp_group"] == g} == want


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.integers(0, 40), min_size=3, max_size=25),
    st.lists(st.integers(0, 40), min_size=3, max_size=25),
)
def test_mann_whitney_u_against_pair_count(spark, a, b):
    df = spark.createDataFrame([(1, float(x)) for x in a] + [(2, float(x)) for x in b], "g int, x double")
    r = H.mann_whitney(df, "x", 1, 2, group_col="g").first()
    pairs = sum((x > y) + 0.5 * (x == y) for x in a for y in b)
    assert r["u1"] == pytest.approx(pairs)


def test_benjamini_hochberg_properties(spark):
    ps = list(np.random.default_rng(3).uniform(size=200))
    df = spark.createDataFrame([(i, float(p)) for i, p in enumerate(ps)], "k int, p_value double")
    got = sorted((r["p_value"], r["p_adjusted"]) for r in H.fdr_adjust(df).collect())
    assert all(adj >= p for p, adj in got)
    assert all(got[i][1] <= got[i + 1][1] for i in range(len(got) - 1))


def _units(spark, n_per_group=400):
    # Made-up experiment units: random views and likes for two alike groups.
    rng = np.random.default_rng(7)
    rows = []
    for g in (1, 2):
        for u in range(n_per_group):
            views = int(rng.integers(0, 30))
            likes = int(rng.binomial(views, 0.2)) if views else int(rng.integers(0, 2))
            rows.append((g, 1_000_000 + g * 10_000 + u, likes, views))
    return spark.createDataFrame(rows, "exp_group int, user_id long, likes long, views long").withColumn(
        "ctr", F.try_divide(F.col("likes").cast("double"), F.col("views").cast("double"))
    )


def test_poisson_weights_have_unit_mean_and_variance(spark):
    w = spark.range(200_000).select(poisson_weight(uniform(5, "id")).alias("w"))
    s = w.agg(F.avg("w").alias("m"), F.var_samp("w").alias("v")).first()
    assert s["m"] == pytest.approx(1.0, abs=0.01)
    assert s["v"] == pytest.approx(1.0, abs=0.02)


def test_bootstrap_and_samples_ignore_partitioning(spark):
    units = _units(spark)
    a = R.poisson_bootstrap(units.repartition(1), 50, seed=9).collect()
    b = R.poisson_bootstrap(units.repartition(6, "user_id"), 50, seed=9).collect()
    assert sorted(a) == sorted(b)
    s1 = R.sample_units(units.repartition(2), 37, seed=3).collect()
    s2 = R.sample_units(units.repartition(9), 37, seed=3).collect()
    assert sorted(s1) == sorted(s2)
    assert {g: sum(r["exp_group"] == g for r in s1) for g in (1, 2)} == {1: 37, 2: 37}
    s3 = R.sample_units(units, 37, seed=4).collect()
    assert sorted(s1) != sorted(s3)


def test_bootstrap_centres_on_global_ctr(spark):
    units = _units(spark)
    boot = R.poisson_bootstrap(units, 300, seed=1)
    means = {r["exp_group"]: r["m"] for r in boot.groupBy("exp_group").agg(F.avg("ctr").alias("m")).collect()}
    tot = units.groupBy("exp_group").agg((F.sum("likes") / F.sum("views")).alias("g")).collect()
    for r in tot:
        assert means[r["exp_group"]] == pytest.approx(r["g"], abs=0.01)


def test_resampled_draws_are_exact_distinct_and_seeded(spark):
    units = _units(spark, 120).where(F.col("ctr").isNotNull())
    draws = R.resampled_draws(units, [1, 2], replicates=30, size=25, seed=11)
    per = draws.groupBy("replicate", "exp_group").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("d")
    ).collect()
    assert len(per) == 60 and all(r["n"] == 25 and r["d"] == 25 for r in per)
    again = R.resampled_draws(units.repartition(5), [1, 2], replicates=30, size=25, seed=11)
    assert sorted(draws.select("replicate", "user_id").collect()) == sorted(
        again.select("replicate", "user_id").collect()
    )
    with pytest.raises(R.GroupTooSmall):
        R.resampled_draws(units, [1, 2], replicates=2, size=10_000, seed=1)


def test_aa_pvalues_are_near_uniform_for_alike_groups(spark):
    units = _units(spark, 400)
    p = [r["p_value"] for r in R.aa_resampled_tests(units, 1, 2, replicates=400, size=60, seed=2).collect()]
    assert len(p) == 400
    below = sum(x < 0.05 for x in p) / len(p)
    assert 0.0 < below < 0.15
    assert 0.35 < float(np.mean(p)) < 0.65


def test_histogram_counts_and_edges(spark):
    df = spark.createDataFrame(
        [(1, 0.0), (1, 1.0), (2, 0.5), (2, None), (2, 1.0)], "exp_group int, ctr double"
    )
    h = D.histogram(df, "ctr", 4, ["exp_group"]).collect()
    assert len(h) == 8
    counts = {(r["exp_group"], r["bin"]): r["units"] for r in h}
    assert counts[(1, 0)] == 1 and counts[(1, 3)] == 1 and counts[(2, 2)] == 1 and counts[(2, 3)] == 1
    assert sum(counts.values()) == 4
    flat = spark.createDataFrame([(1, 0.3), (1, 0.3)], "exp_group int, ctr double")
    fh = {r["bin"]: r["units"] for r in D.histogram(flat, "ctr", 3, ["exp_group"]).collect()}
    assert fh == {0: 2, 1: 0, 2: 0}


def test_approx_quartiles_within_rank_tolerance(spark):
    units = _units(spark, 2000).where(F.col("ctr").isNotNull())
    approx = {r["exp_group"]: r for r in D.approx_box_stats(units, "ctr").collect()}
    for g in (1, 2):
        vals = sorted(r["ctr"] for r in units.where(F.col("exp_group") == g).collect())
        n = len(vals)
        for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            target = (n - 1) * q + 1
            ranks = [i + 1 for i, v in enumerate(vals) if v == approx[g][name]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_approx_quartiles_of_a_small_group_take_the_nearest_rank(spark):
    df = spark.createDataFrame([(1, float(i)) for i in range(1, 65)], "exp_group int, ctr double")
    row = D.approx_box_stats(df, "ctr").first()
    # Exact positions are 16.75, 32.5 and 48.25.
    assert (row["q1"], row["q3"]) == (17.0, 48.0) and row["median"] in (32.0, 33.0)


def test_resampled_draws_are_distinct_units_and_ignore_partitioning(spark):
    units = _units(spark, 90).where(F.col("ctr").isNotNull())
    draws = R.resampled_draws(units, [1, 2], 20, 15, seed=5).collect()
    assert sorted(draws) == sorted(R.resampled_draws(units.repartition(5), [1, 2], 20, 15, seed=5).collect())
    assert len({(r["replicate"], r["exp_group"], r["user_id"]) for r in draws}) == len(draws) == 2 * 20 * 15


def test_bootstrap_spreads_units_before_the_replicates(spark):
    plan = R.poisson_bootstrap(_units(spark, 90), 50)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("RepartitionByExpression")


def test_keys_without_metric_values_stay_in_the_tests(spark):
    rows = [("x", 1, 0.5), ("x", 1, 0.7), ("x", 2, 0.1), ("x", 2, 0.2), ("likes only", 1, None), ("likes only", 2, None)]
    from feedlens.operators.hypothesis import welch_t_test

    frame = spark.createDataFrame(rows, "k string, exp_group int, ctr double")
    found = {r["k"]: (r["n_a"], r["n_b"], r["p_value"] is None, r["reject"]) for r in welch_t_test(frame, "ctr", 1, 2, by=["k"]).collect()}
    assert found["likes only"] == (0, 0, True, False) and found["x"][:2] == (2, 2)


def test_slices_from_batch_partials_match_slices_of_all_rows(spark):
    # Made-up events with NULL attributes, messages without a receiver and the
    # same (sender, receiver) pair spread over several arrival batches.
    rng = np.random.default_rng(11)
    day = dt.date(2024, 5, 1)
    genders, oss = [0, 1, None], ["iOS", "Android", None]
    feed_rows, msg_rows = [], []
    for i in range(600):
        u = int(rng.integers(0, 30))
        feed_rows.append((day + dt.timedelta(days=int(rng.integers(0, 3))), u, genders[u % 3], 20 + u % 4,
                          oss[(u + i) % 3], ["view", "like", "share"][int(rng.integers(0, 3))], int(rng.integers(0, 4))))
    for i in range(500):
        u = int(rng.integers(0, 30))
        receiver = None if i % 17 == 0 else int(rng.integers(0, 12))
        msg_rows.append((day + dt.timedelta(days=int(rng.integers(0, 3))), u, genders[u % 3], 20 + u % 4,
                         oss[u % 3], receiver, int(rng.integers(0, 4))))
    feed = spark.createDataFrame(
        feed_rows, "event_date date, user_id long, gender int, age int, os string, action string, batch int")
    messages = spark.createDataFrame(
        msg_rows, "event_date date, user_id long, gender int, age int, os string, receiver_id long, batch int")

    feed_partials = feed.groupBy("batch", *A.USER_KEYS).agg(
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"),
    ).drop("batch")
    pair_partials = messages.groupBy("batch", *A.USER_KEYS, "receiver_id").agg(
        F.count(F.lit(1)).alias("n")).drop("batch")

    got = A.slices_from_partials(feed_partials, pair_partials)
    want = A.slices(feed.drop("batch"), messages.drop("batch"))
    key = ["event_date", "dimension", "dimension_value"]
    assert sorted(map(tuple, got.select(*want.columns).collect()), key=str) == sorted(
        map(tuple, want.collect()), key=str)
    assert got.count() == want.select(*key).distinct().count()
