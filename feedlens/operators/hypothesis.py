"""Two-sample tests reduced to sufficient statistics.

A t-test needs only each side's count, mean and sample variance, so a test
over any number of units is one aggregation; ``by`` columns run many tests in
the same pass (one per segment, replicate or planned comparison). Only the
final p-value step, one row per test, calls the distribution functions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.stats import erfc, normal_two_sided, student_t_two_sided
from feedlens.operators.ranking import running_total


def _null():
    return F.lit(None).cast("double")


def two_sample_moments(
    df: DataFrame,
    metric: str,
    a: int,
    b: int,
    by: Iterable[str] = (),
    group_col: str = "exp_group",
) -> DataFrame:
    """Per ``by`` key: n, mean and sample variance of ``metric`` for groups a, b.

    NULL metric values don't count; a key whose metric is always NULL stays, with
    n of zero.
    """
    by = list(by)
    rows = df.where(F.col(group_col).isin(int(a), int(b)))
    x = F.col(metric).cast("double")
    in_a, in_b = F.col(group_col) == int(a), F.col(group_col) == int(b)
    aggs = [
        F.count(F.when(in_a, x)).alias("n_a"),
        F.count(F.when(in_b, x)).alias("n_b"),
        F.avg(F.when(in_a, x)).alias("mean_a"),
        F.avg(F.when(in_b, x)).alias("mean_b"),
        F.var_samp(F.when(in_a, x)).alias("var_a"),
        F.var_samp(F.when(in_b, x)).alias("var_b"),
    ]
    grouped = rows.groupBy(*by) if by else rows.groupBy()
    return grouped.agg(*aggs)


def _decide(p, alpha: float):
    return F.coalesce(p < F.lit(float(alpha)), F.lit(False))


def welch_from_moments(m: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Adds t, df, p_value and reject (Welch) to a frame of two-sample moments."""
    e_a = F.col("var_a") / F.col("n_a")
    e_b = F.col("var_b") / F.col("n_b")
    undefined = (
        (F.col("n_a") < 2)
        | (F.col("n_b") < 2)
        | ((F.col("var_a") == 0) & (F.col("var_b") == 0))
    )
    t = F.when(undefined, _null()).otherwise(
        (F.col("mean_a") - F.col("mean_b")) / F.sqrt(e_a + e_b)
    )
    dof = F.when(undefined, _null()).otherwise(
        F.pow(e_a + e_b, 2)
        / (F.pow(e_a, 2) / (F.col("n_a") - 1) + F.pow(e_b, 2) / (F.col("n_b") - 1))
    )
    out = m.withColumn("t", t).withColumn("df", dof)
    out = out.withColumn("p_value", student_t_two_sided("t", "df"))
    return out.withColumn("reject", _decide(F.col("p_value"), alpha))


def student_from_moments(m: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Adds t, df, p_value and reject (pooled-variance Student) to moments."""

    def spread(n, v):
        return F.when(F.col(n) > 1, (F.col(n) - 1) * F.col(v)).otherwise(F.lit(0.0))

    dof = (F.col("n_a") + F.col("n_b") - 2).cast("double")
    s2 = (spread("n_a", "var_a") + spread("n_b", "var_b")) / dof
    undefined = (dof < 1) | (s2 == 0) | (F.col("n_a") < 1) | (F.col("n_b") < 1)
    t = F.when(undefined, _null()).otherwise(
        (F.col("mean_a") - F.col("mean_b"))
        / F.sqrt(s2 * (F.lit(1.0) / F.col("n_a") + F.lit(1.0) / F.col("n_b")))
    )
    out = m.withColumn("t", t).withColumn("df", F.when(undefined, _null()).otherwise(dof))
    out = out.withColumn("p_value", student_t_two_sided("t", "df"))
    return out.withColumn("reject", _decide(F.col("p_value"), alpha))


_TEST_COLS = ["n_a", "n_b", "mean_a", "mean_b", "t", "df", "p_value", "reject"]


def welch_t_test(
    df: DataFrame,
    metric: str,
    a: int,
    b: int,
    by: Iterable[str] = (),
    group_col: str = "exp_group",
    alpha: float = 0.05,
) -> DataFrame:
    """Two-sided Welch t-test of ``metric`` between groups a and b per ``by`` key."""
    by = list(by)
    m = two_sample_moments(df, metric, a, b, by, group_col)
    return welch_from_moments(m, alpha).select(*by, *_TEST_COLS)


def student_t_test(
    df: DataFrame,
    metric: str,
    a: int,
    b: int,
    by: Iterable[str] = (),
    group_col: str = "exp_group",
    alpha: float = 0.05,
) -> DataFrame:
    """Two-sided pooled-variance Student t-test per ``by`` key."""
    by = list(by)
    m = two_sample_moments(df, metric, a, b, by, group_col)
    return student_from_moments(m, alpha).select(*by, *_TEST_COLS)


def mann_whitney(
    df: DataFrame,
    metric: str,
    a: int,
    b: int,
    group_col: str = "exp_group",
    alpha: float = 0.05,
    ranges: int = 16,
    by: Iterable[str] = (),
) -> DataFrame:
    """Two-sided Mann-Whitney U test, normal approximation with tie and
    continuity corrections, per ``by`` key: n_a, n_b, u1, z, p_value, reject.

    Values are ranked within their key. Rows are first counted per distinct value;
    mid-ranks come from a running total over a key's distinct values that is split
    into value ranges. NULL metric values don't count; a key whose metric is always
    NULL stays, with n of zero.
    """
    by = list(by)
    x = F.col(metric).cast("double")
    side = lambda g: F.count_if((F.col(group_col) == int(g)) & x.isNotNull()).cast("double")
    counted = (
        df.where(F.col(group_col).isin(int(a), int(b)))
        .groupBy(*by, x.alias("_v"))
        .agg(side(a).alias("_ca"), side(b).alias("_cb"))
        .withColumn("_c", F.col("_ca") + F.col("_cb"))
    )
    ranked = running_total(counted, "_v", ["_c"], ranges, by)
    mid = F.col("_c_cum") - (F.col("_c") - 1) / 2
    sums = ranked.groupBy(*by).agg(
        F.coalesce(F.sum("_ca"), F.lit(0.0)).alias("_na"),
        F.coalesce(F.sum("_cb"), F.lit(0.0)).alias("_nb"),
        F.coalesce(F.sum(F.col("_ca") * mid), F.lit(0.0)).alias("_r1"),
        F.coalesce(F.sum(F.pow(F.col("_c"), 3) - F.col("_c")), F.lit(0.0)).alias("_ties"),
    )
    na, nb = F.col("_na"), F.col("_nb")
    total = na + nb
    u1 = F.col("_r1") - na * (na + 1) / 2
    # Tie-corrected variance as one fraction; its numerator is exactly 0 when
    # every value is tied, so the test is undefined rather than float residue.
    spread = (total + 1) * total * (total - 1)
    numerator = spread - F.col("_ties")
    var = na * nb * numerator / (12 * total * (total - 1))
    empty = (na < 1) | (nb < 1) | (numerator <= spread * F.lit(1e-12))
    sd = F.when(empty, _null()).otherwise(F.sqrt(var))
    z = F.when(sd.isNull() | (sd <= 0), _null()).otherwise(
        (F.abs(u1 - na * nb / 2) - 0.5) / sd
    )
    out = sums.select(
        *by,
        na.cast("long").alias("n_a"),
        nb.cast("long").alias("n_b"),
        u1.alias("u1"),
        z.alias("z"),
    )
    out = out.withColumn("p_value", normal_two_sided("z"))
    return out.withColumn("reject", _decide(F.col("p_value"), alpha))


def fdr_adjust(
    df: DataFrame, p_col: str = "p_value", alpha: float = 0.05, by: Iterable[str] = ()
) -> DataFrame:
    """Benjamini-Hochberg adjusted p-values as ``p_adjusted`` and ``reject``.

    A family is the rows of one ``by`` key, or of ``df`` (one per test, so its size
    is set by the analysis, not by event volume); rows with NULL p get NULL and no
    rejection.
    """
    tested = df.where(F.col(p_col).isNotNull())
    untested = df.where(F.col(p_col).isNull())
    whole = Window.partitionBy(*by)
    ascending = whole.orderBy(F.col(p_col).asc())
    ranked = tested.withColumn("_m", F.count(F.lit(1)).over(whole)).withColumn(
        "_j", F.row_number().over(ascending)
    )
    tail = whole.orderBy(F.col("_j").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scaled = F.col(p_col) * F.col("_m") / F.col("_j")
    adjusted = ranked.withColumn(
        "p_adjusted", F.least(F.lit(1.0), F.min(scaled).over(tail))
    ).drop("_m", "_j")
    adjusted = adjusted.withColumn("reject", _decide(F.col("p_adjusted"), alpha))
    nulls = untested.withColumn("p_adjusted", _null()).withColumn("reject", F.lit(False))
    if "reject" in df.columns:
        adjusted = adjusted.drop("reject").withColumn(
            "reject", _decide(F.col("p_adjusted"), alpha)
        )
        nulls = untested.drop("reject").withColumn("p_adjusted", _null()).withColumn(
            "reject", F.lit(False)
        )
    return adjusted.unionByName(nulls)


def significance(df: DataFrame, p_col: str = "p_value", alpha: float = 0.05) -> DataFrame:
    """Adds ``reject`` = p below alpha (false when p is NULL)."""
    return df.withColumn("reject", _decide(F.col(p_col), alpha))


def sample_ratio_test(
    counts: DataFrame, alpha: float = 0.001, share_a: float = 0.5
) -> DataFrame:
    """Chi-square test (1 degree of freedom) that ``n_a`` and ``n_b`` match a
    planned split with share ``share_a`` for side a.

    Adds chi2, p_value and mismatch (p below ``alpha``, a strict level as is
    usual for this guard). P(chi2_1 > x) = erfc(sqrt(x / 2)).
    """
    total = F.col("n_a") + F.col("n_b")
    exp_a = total * F.lit(float(share_a))
    exp_b = total * F.lit(1.0 - float(share_a))
    chi2 = F.when(
        total > 0,
        F.pow(F.col("n_a") - exp_a, 2) / exp_a + F.pow(F.col("n_b") - exp_b, 2) / exp_b,
    )
    out = counts.withColumn("chi2", chi2.cast("double"))
    p = F.when(F.col("chi2").isNull(), _null()).otherwise(
        F.least(F.lit(1.0), erfc(F.sqrt(F.col("chi2") / F.lit(2.0))))
    )
    return out.withColumn("p_value", p).withColumn("mismatch", _decide(F.col("p_value"), alpha))
