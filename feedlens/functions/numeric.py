"""Numeric and text Column expressions shared by metrics and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or either side is NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_half_even(c, digits: int) -> Column:
    """Round a double half to even at ``digits`` decimals.

    Scaling then ``rint`` rounds the double value itself (0.125 -> 0.12),
    which is how reporting databases round floats; Spark's ``round`` would
    round half up.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def percent(num, den, digits: int = 2) -> Column:
    """``round(num / den * 100, digits)``, half to even; NULL on a zero divisor."""
    return round_half_even(ratio(num, den) * F.lit(100.0), digits)


def decimal_text(c, max_decimals: int = 2) -> Column:
    """Shortest text of a value already rounded to ``max_decimals`` decimals.

    Keeps at least one decimal (98.0, 101.53, 0.5) and prints NULL as 'null'.
    """
    value = _col(c).cast("double")
    fixed = F.format_string(f"%.{max_decimals}f", value)
    trimmed = F.regexp_replace(fixed, r"0+$", "")
    shortest = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(
        trimmed
    )
    return F.when(value.isNull(), F.lit("null")).otherwise(shortest)


def integer_text(c) -> Column:
    return F.coalesce(_col(c).cast("long").cast("string"), F.lit("null"))
