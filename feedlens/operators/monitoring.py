"""CTR tests watched while they run: units as of each day, and stopping bounds."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.numeric import ratio


def ctr_so_far(daily: DataFrame, unit: list[str], last_day: str) -> DataFrame:
    """Per unit and day, from its first day with events to ``last_day``: the CTR
    of all its rows up to that day.

    ``daily`` has one row per unit and ``event_date`` with events, with ``likes``
    and ``views``. Each row is repeated up to the unit's next one, so the result
    has at most one row per unit and day of the window."""
    own = Window.partitionBy(*unit).orderBy("event_date")
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.date_sub(F.lead("event_date").over(own), 1), F.col(last_day))
    totals = daily.select(
        "*",
        until.alias("_until"),
        ratio(F.sum("likes").over(so_far), F.sum("views").over(so_far)).alias("ctr"),
    )
    return totals.select(*unit, "ctr", F.explode(F.sequence("event_date", "_until")).alias("event_date"))


def spent_error(k: int, looks: int, alpha: float = 0.05) -> float:
    """Two-sided error that may be spent up to look ``k`` of ``looks``: little at
    first and ``alpha`` at the end (the O'Brien-Fleming-like spending function)."""
    full = _upper_quantile(alpha / 4)
    return 4 * _tail(full / math.sqrt(k / looks))


def _tail(x: float) -> float:
    return math.erfc(x / math.sqrt(2)) / 2


def _solve(probability, target: float) -> float:
    """Where a falling ``probability`` of a bound reaches ``target``."""
    low, high = 0.0, 40.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if probability(middle) > target else (low, middle)
    return (low + high) / 2


def _upper_quantile(p: float) -> float:
    return _solve(_tail, p)


def stopping_bounds(looks: int, alpha: float = 0.05) -> list[float]:
    """Critical |z| at each of ``looks`` equally spaced looks at a running test.

    The sum of k standard normal steps is followed from look to look: its density
    among tests that went on is integrated by Gauss-Legendre quadrature, and each
    bound is where the chance to cross it equals the error newly spent."""
    tails = np.vectorize(_tail, otypes=[float])
    bounds: list[float] = []
    nodes = density = None
    for k in range(1, looks + 1):
        spend = spent_error(k, looks, alpha) - (spent_error(k - 1, looks, alpha) if k > 1 else 0.0)

        def crossing(z: float, k=k) -> float:
            if k == 1:
                return 2 * _tail(z)
            edge = z * math.sqrt(k)
            return float(np.sum(density * (tails(edge - nodes) + tails(edge + nodes))))

        bound = _solve(crossing, spend)
        bounds.append(bound)
        edge = bound * math.sqrt(k)
        x, w = np.polynomial.legendre.leggauss(64 + 8 * math.ceil(edge))
        here = x * edge
        before, mass = (np.zeros(1), np.ones(1)) if k == 1 else (nodes, density)
        steps = np.exp(-((here[:, None] - before[None, :]) ** 2) / 2) / math.sqrt(2 * math.pi)
        nodes, density = here, (steps @ mass) * w * edge
    return bounds


def adjusted_by_covariate(units: DataFrame, by: list[str], value: str, covariate: str) -> DataFrame:
    """Adds ``adjusted``: ``value`` less what the unit's ``covariate`` explains of
    it, and per ``by`` key ``theta`` and ``variance_ratio``.

    theta is the slope of value on covariate over the units that have one; the
    others keep their value. variance_ratio is the share of variance that is left."""
    x, y = F.col(covariate), F.col(value)
    both = units.where(x.isNotNull() & y.isNotNull())
    slope = F.when(F.min(x) < F.max(x), F.covar_pop(x, y) / F.var_pop(x)).otherwise(F.lit(0.0))
    fitted = both.groupBy(*by).agg(F.avg(x).alias("_mean"), slope.alias("theta"))
    # One row per key, as below; the keys are tests, not users.
    known = units.where(y.isNotNull()).join(F.broadcast(fitted), by, "left").na.fill(0.0, ["theta"])
    adjusted = known.withColumn("adjusted", F.coalesce(y - F.col("theta") * (x - F.col("_mean")), y)).drop("_mean")
    left = F.when(F.min(y) < F.max(y), F.least(F.lit(1.0), F.var_pop("adjusted") / F.var_pop(y)))
    return adjusted.join(F.broadcast(adjusted.groupBy(*by).agg(left.alias("variance_ratio"))), by)
