"""Distribution functions for p-values, evaluated in the JVM.

Spark SQL has no incomplete beta or error function, but Spark ships Apache
Commons Math; ``try_reflect`` calls it per row and yields NULL instead of
failing. These expressions are evaluated once per test result row, never per
event, so the reflective call is not on a hot path. Reflection is marked
non-deterministic, so apply these after aggregation, not inside it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def regularized_beta(x, a, b) -> Column:
    """I_x(a, b); NULL when any argument is NULL or the series fails."""
    return F.call_function(
        "try_reflect",
        F.lit(_BETA),
        F.lit("regularizedBeta"),
        _col(x).cast("double"),
        _col(a).cast("double"),
        _col(b).cast("double"),
    ).cast("double")


def erfc(x) -> Column:
    return F.call_function(
        "try_reflect", F.lit(_ERF), F.lit("erfc"), _col(x).cast("double")
    ).cast("double")


def student_t_two_sided(t, df) -> Column:
    """Two-sided tail probability of |t| under Student's t with ``df`` degrees.

    P(|T| >= |t|) = I_x(df / 2, 1 / 2) at x = df / (df + t^2).
    """
    t, df = _col(t), _col(df)
    x = df / (df + t * t)
    p = regularized_beta(x, df / F.lit(2.0), F.lit(0.5))
    undefined = t.isNull() | df.isNull() | (df <= 0) | p.isNull()
    return F.when(undefined, F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))
    )


def normal_two_sided(z) -> Column:
    """``min(1, 2 * P(Z >= z))`` for a standard normal Z; ``erfc(z / sqrt 2)``."""
    z = _col(z)
    # ``least`` skips NULLs, so an undefined z must stay NULL explicitly.
    return F.when(z.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.lit(1.0), erfc(z / F.lit(math.sqrt(2.0))))
    )
