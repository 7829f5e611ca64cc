"""The command-line runner finds jobs and passes parameters."""

import pytest

from feedlens.__main__ import _value, find_job, parse


def test_finds_jobs_and_parses_parameters():
    from feedlens.plans import etl, experiments

    assert find_job("welch_t_test") is experiments.welch_t_test
    assert find_job("daily_slice_etl") is etl.daily_slice_etl
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    args = parse(["welch_t_test", "--store", "/s", "--set", "a=1", "--set", "start_date=2025-03-08"])
    assert args.job == "welch_t_test" and args.store == "/s"
    assert [_value(v.split("=", 1)[1]) for v in args.set] == [1, "2025-03-08"]
