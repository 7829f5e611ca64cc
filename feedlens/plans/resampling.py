"""Resampling jobs of the experiment analysis: bootstrap, samples, A/A check
and the six-method A/B verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import distributions as D
from feedlens.operators import hypothesis
from feedlens.operators import resampling as R
from feedlens.operators import units as U
from feedlens.operators.validation import new_run_id
from feedlens.plans.experiments import AA_END, AA_START, AB_END, AB_START
from feedlens.session import reliable_checkpoint, table_location
from feedlens.sources.events import read_feed

SEED = 42


def _units(spark, source_dir, start, end, groups) -> DataFrame:
    return U.user_ctr(read_feed(spark, source_dir), start, end, groups)


def poisson_bootstrap(
    spark: SparkSession,
    source_dir: str,
    start_date=AB_START,
    end_date=AB_END,
    groups=(1, 2),
    replicates: int = 2000,
    seed: int = SEED,
) -> DataFrame:
    """Per replicate and group, the CTR under Poisson(1) weights on users."""
    units = _units(spark, source_dir, start_date, end_date, groups)
    return R.poisson_bootstrap(units, replicates, seed)


def bootstrap_difference(
    spark: SparkSession,
    source_dir: str,
    start_date=AB_START,
    end_date=AB_END,
    a: int = 1,
    b: int = 2,
    replicates: int = 2000,
    seed: int = SEED,
) -> DataFrame:
    """Per replicate: treatment CTR minus control CTR."""
    units = _units(spark, source_dir, start_date, end_date, (a, b))
    return R.bootstrap_difference(R.poisson_bootstrap(units, replicates, seed), a, b)


def bootstrap_test(
    spark: SparkSession,
    source_dir: str,
    start_date=AB_START,
    end_date=AB_END,
    a: int = 1,
    b: int = 2,
    replicates: int = 2000,
    seed: int = SEED,
    alpha: float = 0.05,
) -> DataFrame:
    """Bootstrap p-value and decision for the CTR difference."""
    diffs = bootstrap_difference(spark, source_dir, start_date, end_date, a, b, replicates, seed)
    return R.bootstrap_test(diffs, alpha)


def sample_users(
    spark: SparkSession,
    source_dir: str,
    start_date=AA_START,
    end_date=AA_END,
    groups=(2, 3),
    n: int = 500,
    seed: int = SEED,
) -> DataFrame:
    """A seeded fixed-size sample of units with a CTR, per group."""
    units = _units(spark, source_dir, start_date, end_date, groups).where(
        F.col("ctr").isNotNull()
    )
    return R.sample_units(units, n, seed)


def aa_resampled_tests(
    spark: SparkSession,
    source_dir: str,
    start_date=AA_START,
    end_date=AA_END,
    a: int = 2,
    b: int = 3,
    replicates: int = 10000,
    sample_size: int = 500,
    seed: int = SEED,
) -> DataFrame:
    """Student t-tests on many random equal-size samples of two groups treated
    alike; one p-value per replicate. Fails when a group is too small."""
    units = _units(spark, source_dir, start_date, end_date, (a, b))
    return R.aa_resampled_tests(units, a, b, replicates, sample_size, seed)


def aa_check(
    spark: SparkSession,
    source_dir: str,
    start_date=AA_START,
    end_date=AA_END,
    a: int = 2,
    b: int = 3,
    replicates: int = 10000,
    sample_size: int = 500,
    seed: int = SEED,
    alpha: float = 0.05,
    alarm_pct: float = 5.0,
    report_dir: str | None = None,
) -> DataFrame:
    """A/A check of the split.

    Writes the supporting tables under ``report_dir`` (group sizes, split
    balance, country balance difference and a 100-bin histogram of the
    replicate p-values) and returns one row: replicates, sample size, percent
    of raw and adjusted p-values below alpha, and the alarm flag.
    """
    feed = read_feed(spark, source_dir)
    units = reliable_checkpoint(U.user_ctr(feed, start_date, end_date, (a, b)))
    out = report_dir or table_location(spark, source_dir, "aa_check_runs")
    run_id = new_run_id()

    def save(df: DataFrame, name: str) -> None:
        # Each check appends under its own run id; earlier runs stay.
        df.withColumn("run", F.lit(run_id)).write.mode("append").partitionBy("run").parquet(
            f"{out}/{name}"
        )

    balance = U.split_balance(feed, start_date, end_date, (a, b))
    save(U.group_sizes(units), "group_sizes")
    save(balance, "split_balance")
    save(U.balance_difference(balance, a, b, "country"), "balance_difference")
    pvalues = reliable_checkpoint(R.aa_resampled_tests(units, a, b, replicates, sample_size, seed))
    save(D.histogram(pvalues, "p_value", 100), "pvalue_histogram")
    rate = R.false_positive_rate(pvalues, alpha, alarm_pct)
    return rate.select(
        F.col("replicates").cast("long"),
        F.lit(int(sample_size)).alias("sample_size"),
        "pct_raw",
        "pct_adjusted",
        "alarm",
    )


def ab_ctr_report(
    spark: SparkSession,
    source_dir: str,
    start_date=AB_START,
    end_date=AB_END,
    a: int = 1,
    b: int = 2,
    alpha: float = 0.05,
    smoothing: float = 5.0,
    replicates: int = 2000,
    buckets: int = 50,
    seed: int = SEED,
) -> DataFrame:
    """A/B verdict on CTR by six methods, one row per method.

    Units are computed once and checkpointed; every method reads them.
    """
    units = reliable_checkpoint(_units(spark, source_dir, start_date, end_date, (a, b)))

    def row(method: str, tested: DataFrame) -> DataFrame:
        return tested.select(F.lit(method).alias("method"), "p_value")

    smoothed = U.smoothed_ctr(units, smoothing)
    boot = R.bootstrap_test(
        R.bootstrap_difference(R.poisson_bootstrap(units, replicates, seed), a, b), alpha
    )
    bucketed = U.bucket_ctr(units, buckets)
    rows = [
        row("welch", hypothesis.welch_t_test(units, "ctr", a, b)),
        row("mann_whitney", hypothesis.mann_whitney(units, "ctr", a, b)),
        row("smoothed_welch", hypothesis.welch_t_test(smoothed, "smoothed_ctr", a, b)),
        row("poisson_bootstrap", boot),
        row("bucket_welch", hypothesis.welch_t_test(bucketed, "bucket_ctr", a, b)),
        row("bucket_mann_whitney", hypothesis.mann_whitney(bucketed, "bucket_ctr", a, b)),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return hypothesis.significance(out, "p_value", alpha)
