"""Segments in which a treatment works best, on made-up users."""

import random

import pytest
from pyspark.sql import functions as F

from feedlens.operators import hypothesis, uplift

ATTRIBUTES = ["os", "country", "age"]
SCHEMA = "user_id long, exp_group int, ctr double, os string, country string, age int"


def made_up_units(spark, effect, users=1640, seed=1):
    """Users of two systems, and 40 without a profile; the treatment works on iOS alone."""
    rnd, rows = random.Random(seed), []
    for i in range(users):
        known = i < users - 40
        os = ("iOS", "Android")[i // 2 % 2] if known else None
        group = 1 + i // 4 % 2
        ctr = rnd.betavariate(2, 8) + (effect if group == 2 and os == "iOS" else 0)
        place = (rnd.choice(["Russia", "Cyprus"]), rnd.randint(14, 60)) if known else (None, None)
        rows.append((i, group, ctr, os, *place))
    return spark.createDataFrame([*rows, (users + 1, 1, None, "Linux", "Chad", 99)], SCHEMA)


def segments_of(units):
    return uplift.uplift_segments(units, "ctr", 1, 2, ATTRIBUTES, F.col("user_id") % 2 == 0, {"age": 10})


def members(units, row):
    for c in ATTRIBUTES:
        fits = F.col(c).isin([v for v in row[c] if v is not None])
        units = units.where(F.coalesce(fits, F.lit(None in row[c])))
    return units


def test_planted_segment_is_found_and_judged_on_other_users(spark):
    units = made_up_units(spark, 0.5)
    rows = segments_of(units).collect()
    best = [r for r in rows if r.reject]
    assert len(rows) > 1 and best and all(r.os == ["iOS"] and r.lift == pytest.approx(0.5, abs=0.1) for r in best)
    assert {v for r in rows for v in r.os} == {None, "iOS", "Android"}
    counted = units.where("ctr IS NOT NULL")
    assert sum(members(counted, r).count() for r in rows) == counted.count()
    for r in rows:
        plain = hypothesis.welch_t_test(members(counted, r).where("user_id % 2 = 1"), "ctr", 1, 2).first()
        assert (r.n_control, r.n_treatment) == (plain.n_a, plain.n_b)
        assert r.p_value == pytest.approx(plain.p_value)


def test_users_treated_alike_form_one_segment(spark):
    (row,) = segments_of(made_up_units(spark, 0.0)).collect()
    assert row.os == [None, "Android", "iOS"] and None in row.age and not row.reject


def test_no_units_and_equal_values(spark):
    units = made_up_units(spark, 0.0, 80)
    (row,) = segments_of(units.limit(0)).collect()
    assert (row.os, row.n_control, row.n_treatment, row.p_value, row.reject) == ([], 0, 0, None, False)
    (row,) = segments_of(units.withColumn("ctr", F.lit(0.25))).collect()
    assert (row.lift, row.p_value, row.reject) == (0.0, None, False)
