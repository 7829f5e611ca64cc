"""Small hand-built cases with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.functions.numeric import decimal_text, round_half_even
from feedlens.operators import activity as A
from feedlens.operators import hypothesis as H
from feedlens.operators import product as P
from feedlens.operators import units as U
from feedlens.operators.ranking import order_statistics
from feedlens.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA

UTC = dt.timezone.utc


def two_groups(spark):
    a = [1.0, 2.0, 3.0, 4.0, 5.0]
    b = [2.0, 4.0, 6.0, 8.0, 10.0, 12.0]
    rows = [(1, x) for x in a] + [(2, x) for x in b]
    return spark.createDataFrame(rows, "exp_group int, x double")


def test_welch_example(spark):
    r = H.welch_t_test(two_groups(spark), "x", 1, 2).first()
    assert r["t"] == pytest.approx(-2.376354, abs=1e-6)
    assert r["df"] == pytest.approx(6.972256, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.049284, abs=1e-6)
    assert r["reject"] is True


def test_student_example(spark):
    r = H.student_t_test(two_groups(spark), "x", 1, 2).first()
    assert r["t"] == pytest.approx(-2.215647, abs=1e-6)
    assert r["df"] == 9
    assert r["p_value"] == pytest.approx(0.053946, abs=1e-6)
    assert r["reject"] is False


def test_mann_whitney_example(spark):
    r = H.mann_whitney(two_groups(spark), "x", 1, 2).first()
    assert r["u1"] == 5
    assert r["z"] == pytest.approx(1.742393, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.081440, abs=1e-6)


def test_swapping_groups_flips_t_keeps_p(spark):
    df = two_groups(spark)
    ab = H.welch_t_test(df, "x", 1, 2).first()
    ba = H.welch_t_test(df, "x", 2, 1).first()
    assert ba["t"] == pytest.approx(-ab["t"])
    assert ba["p_value"] == pytest.approx(ab["p_value"])


def test_degenerate_tests_are_null(spark):
    one_side = spark.createDataFrame([(1, 1.0), (2, 2.0), (2, 3.0)], "exp_group int, x double")
    r = H.welch_t_test(one_side, "x", 1, 2).first()
    assert r["t"] is None and r["p_value"] is None and r["reject"] is False
    flat = spark.createDataFrame([(1, 1.0), (1, 1.0), (2, 1.0), (2, 1.0)], "exp_group int, x double")
    assert H.welch_t_test(flat, "x", 1, 2).first()["p_value"] is None
    assert H.student_t_test(flat, "x", 1, 2).first()["p_value"] is None
    assert H.mann_whitney(flat, "x", 1, 2).first()["p_value"] is None


def test_benjamini_hochberg_example(spark):
    df = spark.createDataFrame(
        [("a", 0.01), ("b", 0.04), ("c", 0.03), ("d", 0.2), ("e", None)], "k string, p_value double"
    )
    got = {r["k"]: r["p_adjusted"] for r in H.fdr_adjust(df).collect()}
    assert got["a"] == pytest.approx(0.04)
    assert got["b"] == pytest.approx(0.053333, abs=1e-6)
    assert got["c"] == pytest.approx(0.053333, abs=1e-6)
    assert got["d"] == pytest.approx(0.2)
    assert got["e"] is None


def test_exact_high_quantile_takes_floor_position(spark):
    df = spark.createDataFrame([(1, float(i)) for i in range(1, 11)], "g int, v double")
    r = order_statistics(df, ["g"], "v", {"p90": lambda n: F.floor(n * F.lit(0.9))}).first()
    assert r["p90"] == 10.0


def test_ctr_transforms(spark):
    units = spark.createDataFrame(
        [(1, 10, 0, 5), (1, 11, 4, 15), (2, 20, 4, 10), (2, 21, 1, 0)],
        "exp_group int, user_id long, likes long, views long",
    ).withColumn("ctr", F.try_divide(F.col("likes").cast("double"), F.col("views").cast("double")))
    sm = {r["user_id"]: r["smoothed_ctr"] for r in U.smoothed_ctr(units, 5).collect()}
    assert sm[10] == pytest.approx(0.1)
    assert sm[11] == pytest.approx(0.25)
    assert sm[20] == pytest.approx(0.433333, abs=1e-6)
    assert sm[21] == pytest.approx(0.7)
    lin = {r["user_id"]: r["linearized"] for r in U.linearized_likes(units, 1, 2).collect()}
    assert lin == pytest.approx({10: -1.0, 11: 1.0, 20: 2.0, 21: 1.0})


def _events(spark, times):
    rows = [(1, t, dt.date(t.year, t.month, t.day), "feed", "view") for t in times]
    return spark.createDataFrame(
        rows, "user_id long, event_time timestamp, event_date date, product string, action string"
    )


SESSION_TIMES = [
    dt.datetime(2024, 1, 29, 10, 0, 0, tzinfo=UTC),
    dt.datetime(2024, 1, 29, 10, 0, 0, tzinfo=UTC),
    dt.datetime(2024, 1, 29, 10, 5, 0, tzinfo=UTC),
    dt.datetime(2024, 1, 29, 10, 25, 0, tzinfo=UTC),
    dt.datetime(2024, 1, 29, 10, 45, 1, tzinfo=UTC),
    dt.datetime(2024, 1, 29, 23, 59, 0, tzinfo=UTC),
    dt.datetime(2024, 1, 30, 0, 1, 0, tzinfo=UTC),
]


def test_involvement_case(spark):
    days = {1: [1, 2, 3], 2: [1, 4], 3: [5], 4: [1, 8]}
    times = [(u, dt.datetime(2024, 1, d, 12, tzinfo=UTC)) for u, ds in days.items() for d in ds]
    ev = spark.createDataFrame(
        [(u, t, t.date(), "feed", "view") for u, t in times],
        "user_id long, event_time timestamp, event_date date, product string, action string",
    )
    inv = {r["user_id"]: r["involvement"] for r in P.user_involvement(ev).collect()}
    assert inv == {1: 1.0, 2: 0.5, 3: 1.0, 4: 0.25}
    s = P.involvement_summary(P.user_involvement(ev)).first()
    assert (s["all_users"], s["superactive"], s["superactive_pct"], s["median_involvement"]) == (
        4,
        2,
        50.0,
        0.75,
    )


def test_slices_case(spark):
    # Four made-up users with one day of feed actions and messages.
    t = dt.datetime(2024, 1, 30, 12, tzinfo=UTC)
    attrs = {1: (0, 20, "iOS"), 2: (1, 20, "Android"), 3: (1, 30, "Android"), 4: (0, 30, "iOS")}

    def feed_row(u, action):
        g, a, o = attrs[u]
        return (u, 1, action, t, g, a, "Russia", "x", o, "ads", 1, t)

    def msg_row(u, r):
        g, a, o = attrs[u]
        return (u, r, t, "ads", 1, g, a, "Russia", "x", o, t)

    feed = spark.createDataFrame(
        [feed_row(1, "view"), feed_row(1, "view"), feed_row(1, "like"), feed_row(3, "view")],
        FEED_SCHEMA,
    ).withColumn("event_date", F.lit(t.date()))
    msgs = spark.createDataFrame(
        [msg_row(1, 2), msg_row(1, 2), msg_row(1, 3), msg_row(2, 1), msg_row(2, 4)], MESSAGE_SCHEMA
    ).withColumn("event_date", F.lit(t.date()))
    got = {
        (r["dimension"], r["dimension_value"]): (
            r["views"], r["likes"], r["messages_received"], r["messages_sent"],
            r["users_received"], r["users_sent"],
        )
        for r in A.slices(feed, msgs).collect()
    }
    assert got[("gender", "0")] == (2, 1, 1, 3, 1, 2)
    assert got[("os", "iOS")] == (2, 1, 1, 3, 1, 2)
    assert got[("gender", "1")] == (1, 0, 2, 2, 1, 2)
    assert got[("age", "20")] == (2, 1, 3, 5, 2, 4)
    assert got[("age", "30")] == (1, 0, 0, 0, 0, 0)
    for counter in range(6):
        totals = {
            d: sum(v[counter] for (dd, _), v in got.items() if dd == d) for d in ("gender", "os", "age")
        }
        assert len(set(totals.values())) == 1


def test_half_even_rounding_and_report_text(spark):
    df = spark.createDataFrame([(0.125, 98.0), (101.53, None), (2.5, 0.5)], "x double, y double")
    rows = df.select(
        round_half_even("x", 2).alias("r"), decimal_text("y").alias("t"), decimal_text("x").alias("tx")
    ).collect()
    assert [r["r"] for r in rows] == [0.12, 101.53, 2.5]
    assert [r["t"] for r in rows] == ["98.0", "null", "0.5"]
    assert rows[1]["tx"] == "101.53"
