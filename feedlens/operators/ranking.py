"""Exact order statistics and running totals without one task seeing all rows.

Building blocks:

- :func:`order_statistics` compresses a column to (value, count) pairs per
  group before ranking. Metric values such as CTRs repeat heavily, so the
  ranking sees distinct values, not rows.
- :func:`running_total` and :func:`dense_index` compute cumulative sums and
  positions over a global order in parallel: values are cut into ranges at a
  bounded number of sampled cut points, each range is processed on its own,
  and the per-range offsets (one row per group and range) are joined back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.frames import with_single_row


def order_statistics(
    df: DataFrame,
    keys: list[str],
    value: str,
    positions: dict[str, Callable[[Column], Column]],
    ranges: int = 16,
) -> DataFrame:
    """Values at zero-based sorted positions of ``value`` within each key group.

    ``positions`` maps an output column to a function of the group's non-null
    count ``n`` giving a zero-based index; an index outside 0..n-1 gives NULL.
    Output: ``keys``, ``n`` and one column per position. Groups with no
    non-null value are absent. Key columns must not be NULL (experiment
    groups, buckets).

    Rows are first reduced to (keys, value, count). The running count is then
    computed per (keys, value range), with ranges cut at sampled quantiles of
    the value and stitched by per-range offsets, so no task orders all
    distinct values of a group.
    """
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    tagged = with_range_id(counted, value, ranges)
    sizes = tagged.groupBy(*keys, "_range").agg(F.sum("_c").alias("_size"))
    group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *keys,
        "_range",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_size").over(group).alias("_n"),
    )
    running = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # One row per (group, range): output groups x ``ranges`` rows.
    ranked = tagged.join(F.broadcast(offsets), [*keys, "_range"]).withColumn(
        "_cum", F.col("_offset") + F.sum("_c").over(running)
    )
    aggs = [F.max("_n").alias("n")]
    for name, fn in positions.items():
        k = fn(F.col("_n"))
        hit = (k >= F.col("_cum") - F.col("_c")) & (k < F.col("_cum"))
        aggs.append(F.min(F.when(hit, F.col(value))).alias(name))
    grouped = ranked.groupBy(*keys) if keys else ranked.groupBy()
    return grouped.agg(*aggs)


def interpolated_quantiles(
    df: DataFrame, keys: list[str], value: str, quantiles: dict[str, float]
) -> DataFrame:
    """Linear-interpolation quantiles at zero-based position (n - 1) q.

    Output: ``keys``, ``n`` and one column per named quantile.
    """
    positions: dict[str, Callable[[Column], Column]] = {}
    for name, q in quantiles.items():
        positions[f"_{name}_lo"] = lambda n, q=q: F.floor((n - 1) * F.lit(q))
        positions[f"_{name}_hi"] = lambda n, q=q: F.ceil((n - 1) * F.lit(q))
    stats = order_statistics(df, keys, value, positions)
    out = [*(F.col(k) for k in keys), F.col("n")]
    for name, q in quantiles.items():
        pos = (F.col("n") - 1) * F.lit(q)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        out.append((lo + (hi - lo) * frac).alias(name))
    return stats.select(*out)


def range_bounds(df: DataFrame, order_col: str, ranges: int) -> DataFrame:
    """One row, ``_bounds``: up to ``ranges - 1`` sorted, distinct cut points
    of ``order_col`` from a sketch.

    The cut points stay in the plan (no driver round trip); their number is
    bounded by the parameter, not by the data.
    """
    if ranges <= 1:
        return df.sparkSession.range(1).select(F.array().cast("array<double>").alias("_bounds"))
    probs = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    cuts = F.percentile_approx(F.col(order_col).cast("double"), probs, 1000)
    return df.agg(F.array_sort(F.array_distinct(F.coalesce(cuts, F.array().cast("array<double>")))).alias("_bounds"))


def with_range_id(df: DataFrame, order_col: str, ranges: int) -> DataFrame:
    """Adds ``_range``: how many cut points lie below each value, so ranges
    follow the order of ``order_col``."""
    bounds = range_bounds(df, order_col, ranges)
    value = F.col(order_col).cast("double")
    return with_single_row(df, bounds).withColumn(
        "_range", F.size(F.filter(F.col("_bounds"), lambda b: b < value)).cast("int")
    ).drop("_bounds")


def running_total(
    df: DataFrame,
    order_col: str,
    amount_cols: list[str],
    ranges: int = 64,
    by: Iterable[str] = (),
) -> DataFrame:
    """Adds ``<amount>_cum``: the sum of ``amount`` over rows with smaller or
    equal ``order_col``, for a strict total order (``order_col`` unique).

    With ``by`` columns, sums and order are those of each key, and NULL is a key of
    its own. The work is split into ``ranges`` value ranges that are summed in
    parallel, also within a key.
    """
    by = list(by)
    tagged = with_range_id(df, order_col, ranges)
    totals = tagged.groupBy(*by, "_range").agg(*[F.sum(a).alias(f"_t_{a}") for a in amount_cols])
    # One row per key and range (at most ``ranges`` for each key).
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_range").alias("_k"),
        *[F.col(k).alias(f"_k_{k}") for k in by],
        *[F.coalesce(F.sum(f"_t_{a}").over(before), F.lit(0)).alias(f"_o_{a}") for a in amount_cols],
    )
    inside = Window.partitionBy(*by, "_range").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    same = F.col("_range") == F.col("_k")
    for k in by:
        same = same & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    joined = tagged.join(offsets if by else F.broadcast(offsets), same)
    for a in amount_cols:
        joined = joined.withColumn(f"{a}_cum", F.col(f"_o_{a}") + F.sum(a).over(inside))
    return joined.drop("_range", "_k", *[f"_k_{k}" for k in by], *[f"_o_{a}" for a in amount_cols])


def dense_index(df: DataFrame, by: list[str], order_col: str, ranges: int = 64) -> DataFrame:
    """Adds ``_idx``: positions 0..n-1 of the rows of each ``by`` group in
    ascending ``order_col`` (unique within a group).

    Rows are cut into value ranges at sampled cut points; each (group, range)
    is numbered on its own and shifted by the sizes of the group's earlier
    ranges (a table of groups x ranges rows, broadcast back), so no task
    numbers a whole group.
    """
    tagged = with_range_id(df, order_col, ranges)
    sizes = tagged.groupBy(*by, "_range").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *by, "_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy(*by, "_range").orderBy(order_col)
    # One row per (group, range): groups x ``ranges`` rows.
    return (
        tagged.join(F.broadcast(offsets), [*by, "_range"])
        .withColumn("_idx", (F.col("_offset") + F.row_number().over(inside) - 1).cast("long"))
        .drop("_range", "_offset")
    )
