"""Seeded resampling: Poisson bootstrap, fixed-size samples and A/A replicates.

Every random draw is a function of (seed, replicate, unit), never of how rows
are partitioned, so a rerun on any cluster layout gives the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.numeric import ratio
from feedlens.functions.randomness import poisson_weight, uniform
from feedlens.operators import hypothesis
from feedlens.operators.ranking import dense_index


class GroupTooSmall(ValueError):
    """A group has fewer units than the requested sample size."""


def poisson_bootstrap(units: DataFrame, replicates: int = 2000, seed: int = 42) -> DataFrame:
    """Per replicate and group: ``sum(w * likes) / sum(w * views)`` with one
    Poisson(1) weight per unit and replicate.

    Replicates are generated next to each unit and summed in the same stage
    (map-side partial aggregation), so only groups x replicates partial sums
    per task are shuffled, however many units there are. Units are small and the
    work on them is ``replicates`` times larger, so they are first spread over
    all shuffle partitions; a given number keeps Spark from merging those.
    """
    partitions = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rep = units.repartition(partitions, "user_id").select(
        "exp_group",
        "user_id",
        "likes",
        "views",
        F.explode(F.sequence(F.lit(1), F.lit(int(replicates)))).alias("replicate"),
    )
    w = poisson_weight(uniform(seed, "replicate", "exp_group", "user_id"))
    return (
        rep.groupBy("replicate", "exp_group")
        .agg(
            F.sum(w * F.col("likes")).alias("_likes"),
            F.sum(w * F.col("views")).alias("_views"),
        )
        .select(
            F.col("replicate").cast("int"),
            "exp_group",
            ratio("_likes", "_views").alias("ctr"),
        )
    )


def bootstrap_difference(boot: DataFrame, a: int, b: int) -> DataFrame:
    """Per replicate: each group's CTR and ``diff = ctr_b - ctr_a``."""
    wide = boot.groupBy("replicate").agg(
        F.max(F.when(F.col("exp_group") == int(a), F.col("ctr"))).alias("ctr_a"),
        F.max(F.when(F.col("exp_group") == int(b), F.col("ctr"))).alias("ctr_b"),
    )
    return wide.withColumn("diff", F.col("ctr_b") - F.col("ctr_a"))


def bootstrap_test(diffs: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Two-sided bootstrap p-value ``min(1, 2 (k + 1) / (n + 1))``, k being the
    smaller count of replicate differences at or below and at or above zero."""
    d = diffs.where(F.col("diff").isNotNull())
    agg = d.agg(
        F.count(F.lit(1)).alias("replicates"),
        F.avg("diff").alias("mean_diff"),
        F.count_if(F.col("diff") <= 0).alias("_le"),
        F.count_if(F.col("diff") >= 0).alias("_ge"),
    )
    k = F.least("_le", "_ge")
    p = F.least(F.lit(1.0), F.lit(2.0) * (k + 1) / (F.col("replicates") + 1))
    return agg.select(
        "replicates",
        "mean_diff",
        p.alias("p_value"),
        F.coalesce(p < F.lit(float(alpha)), F.lit(False)).alias("reject"),
    )


def sample_units(units: DataFrame, n: int, seed: int = 42, by: str = "exp_group") -> DataFrame:
    """Exactly ``min(n, size)`` distinct units per group, uniformly at random.

    Units are ranked by a seeded hash (ties by user id) and the first ``n``
    kept; Spark evaluates the rank limit per partition before the shuffle.
    """
    key = uniform(seed, by, "user_id")
    rank = Window.partitionBy(by).orderBy(key, F.col("user_id"))
    return units.withColumn("_rn", F.row_number().over(rank)).where(F.col("_rn") <= int(n)).drop(
        "_rn"
    )


def _draw_indices(seed: int, size: int):
    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            reps, groups, idx = [], [], []
            for r, g, count in zip(batch["replicate"], batch["exp_group"], batch["_n"]):
                rng = np.random.default_rng([int(seed), int(r), int(g)])
                chosen = rng.choice(int(count), size=size, replace=False)
                reps.append(np.full(size, r, dtype=np.int32))
                groups.append(np.full(size, g, dtype=np.int32))
                idx.append(chosen.astype(np.int64))
            if reps:
                yield pd.DataFrame(
                    {
                        "replicate": np.concatenate(reps),
                        "exp_group": np.concatenate(groups),
                        "_idx": np.concatenate(idx),
                    }
                )

    return draw


def resampled_draws(
    units: DataFrame, groups: list[int], replicates: int, size: int, seed: int
) -> DataFrame:
    """For each replicate and group, ``size`` distinct units drawn without
    replacement, independently of other replicates.

    Units are numbered 0..n-1 per group (ordered by user id); each
    (replicate, group) request draws its positions with a generator seeded by
    (seed, replicate, group). The work is O(replicates x size), independent
    of the number of units, and spread over tasks by replicate.
    """
    pool = units.where(F.col("exp_group").isin(groups))
    counts = {r["exp_group"]: r["n"] for r in pool.groupBy("exp_group").agg(F.count(F.lit(1)).alias("n")).collect()}
    for g in groups:
        if counts.get(g, 0) < size:
            raise GroupTooSmall(f"group {g} has {counts.get(g, 0)} units, fewer than {size}")
    spark = units.sparkSession
    requests = spark.createDataFrame([(int(g), int(counts[g])) for g in groups], "exp_group int, _n long")
    requests = requests.select(
        "exp_group", "_n", F.explode(F.sequence(F.lit(1), F.lit(int(replicates)))).alias("replicate")
    )
    parts = max(1, min(int(replicates), spark.sparkContext.defaultParallelism * 4))
    draws = requests.repartition(parts, "replicate").mapInPandas(
        _draw_indices(seed, size), "replicate int, exp_group int, _idx long"
    )
    indexed = dense_index(pool, ["exp_group"], "user_id").select(*pool.columns, "_idx")
    # The optimizer sizes the draws by their tiny request table, not by the
    # replicates x size rows they become, and would broadcast them. A shuffled
    # hash join builds on the units side of each partition.
    return draws.join(indexed.hint("shuffle_hash"), ["exp_group", "_idx"]).drop("_idx")


def aa_resampled_tests(
    units: DataFrame,
    a: int,
    b: int,
    replicates: int = 10000,
    size: int = 500,
    seed: int = 42,
    metric: str = "ctr",
) -> DataFrame:
    """Per replicate: a pooled-variance Student t-test of ``metric`` between
    ``size``-unit samples of groups a and b (units with a NULL metric excluded)."""
    pool = units.where(F.col(metric).isNotNull())
    drawn = resampled_draws(pool, [int(a), int(b)], replicates, size, seed)
    tests = hypothesis.student_t_test(drawn, metric, a, b, by=["replicate"])
    return tests.select("replicate", "t", "p_value")


def false_positive_rate(
    pvalues: DataFrame, alpha: float = 0.05, alarm_pct: float = 5.0
) -> DataFrame:
    """Percent of raw and Benjamini-Hochberg adjusted p-values below alpha,
    and an alarm when the raw percent reaches ``alarm_pct``."""
    adjusted = hypothesis.fdr_adjust(pvalues, "p_value", alpha)
    agg = adjusted.agg(
        F.count(F.lit(1)).alias("replicates"),
        (F.avg((F.col("p_value") < F.lit(alpha)).cast("double")) * 100).alias("pct_raw"),
        (F.avg((F.col("p_adjusted") < F.lit(alpha)).cast("double")) * 100).alias("pct_adjusted"),
    )
    return agg.withColumn("alarm", F.col("pct_raw") >= F.lit(float(alarm_pct)))
