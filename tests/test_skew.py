"""Skew handling keeps results identical to the plain plans."""

import datetime as dt

from feedlens.operators import units
from feedlens.plans import experiments
from feedlens.sources.events import read_feed, read_plan
from tests.conftest import data_dir


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is None, str(v)) for v in t])


def test_units_of_all_tests_match_those_of_each(spark):
    source = data_dir("odd")
    feed, plan = read_feed(spark, source), read_plan(spark, source)
    together = experiments.plan_units(feed, plan).collect()
    for test in plan.collect():
        groups = (test["control_group"], test["treatment_group"])
        alone = units.user_ctr(feed, test["start_date"], test["end_date"], groups)
        own = [(r["exp_group"], r["user_id"], r["likes"], r["views"]) for r in together if r["test_id"] == test["test_id"]]
        assert sorted(own, key=str) == sorted(map(tuple, alone.select("exp_group", "user_id", "likes", "views").collect()), key=str)
