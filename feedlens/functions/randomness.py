"""Reproducible randomness from hashes.

``rand(seed)`` depends on how rows are partitioned, so a rerun on another
cluster layout would change results. Hashing (seed, replicate, unit) instead
gives the same draw for the same unit wherever it is processed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform(seed: int, *cols) -> Column:
    """A uniform double in [0, 1) determined by ``seed`` and the given columns."""
    h = F.xxhash64(F.lit(int(seed)).cast("long"), *[_col(c) for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def bucket_of(key, buckets: int) -> Column:
    """A bucket 0..buckets-1 from a uniform hash of ``key`` alone."""
    return F.pmod(F.xxhash64(_col(key).cast("long")), F.lit(int(buckets))).cast("int")


def poisson_cdf(mean: float = 1.0, terms: int = 24) -> list[float]:
    """P(X <= k) for k = 0..terms-1 of a Poisson variable with the given mean."""
    out, term, total = [], math.exp(-mean), 0.0
    for k in range(terms):
        if k > 0:
            term *= mean / k
        total += term
        out.append(total)
    return out


def poisson_weight(u, mean: float = 1.0) -> Column:
    """Inverse-CDF draw of a Poisson(mean) count from a uniform column ``u``.

    The count is the number of CDF levels at or below ``u``; the tail beyond
    the last level has probability below the resolution of ``u``.
    """
    u = _col(u)
    levels = [c for c in poisson_cdf(mean) if c < 1.0]
    expr = F.lit(0)
    for level in levels:
        expr = expr + F.when(u >= F.lit(level), F.lit(1)).otherwise(F.lit(0))
    return expr.cast("int")
