"""Segments of users in which a treatment works best.

A tree of user attributes is grown on one half of the units and judged on the other,
so the effects it reports are not the ones it was chosen for. The growing half is
reduced to counts per combination of attributes once; every level of the tree is one
aggregation of those counts, however many users there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators import hypothesis
from feedlens.session import reliable_checkpoint

SIDES = ("a", "b")


class Split(NamedTuple):
    """Units of ``node`` with one of ``values`` go to node 2n + 1, all others to 2n."""

    node: int
    attribute: str
    values: tuple[str, ...]


def _key(value: Column, width: int | None) -> Column:
    """Text that tells apart an attribute's values, or its bands of ``width``; never NULL."""
    banded = F.floor(value / F.lit(width)) if width else value
    return F.coalesce(F.concat(F.lit("="), banded.cast("string")), F.lit("null"))


def _leaf_of(splits: Mapping[int, Split], keys: Mapping[str, Column], node: int = 1) -> Column:
    if node not in splits:
        return F.lit(node)
    split = splits[node]
    inside = keys[split.attribute].isin(*split.values)
    return F.when(inside, _leaf_of(splits, keys, 2 * node + 1)).otherwise(_leaf_of(splits, keys, 2 * node))


def _leaves(splits: Mapping[int, Split], node: int = 1, path=()) -> Iterator[tuple[int, tuple]]:
    """Each leaf with the splits on its way and whether it lies inside them."""
    if node not in splits:
        yield node, path
        return
    yield from _leaves(splits, 2 * node, (*path, (splits[node], False)))
    yield from _leaves(splits, 2 * node + 1, (*path, (splits[node], True)))


def _level(cells: DataFrame, splits: Mapping[int, Split], attributes: Sequence[str], least_units: int, least_z: float) -> list[Split]:
    """The next splits: per leaf, the attribute whose values differ most in their effect.

    Effects are compared by their weighted spread (Cochran's Q), which allows for the
    number of values; ``least_z`` is the normal score it must reach. Values are then cut
    in order of effect where the two sides differ most. Values with fewer than
    ``least_units`` on a side can't be judged and stay where the effect is weaker.
    """
    sums = [f"{s}_{side}" for side in SIDES for s in ("n", "sum", "squares")]
    value = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes]))
    by_value = (
        cells.select(_leaf_of(splits, {a: F.col(a) for a in attributes}).alias("node"), value.alias("_v"), *sums)
        .groupBy("node", "_v.attribute", "_v.value")
        .agg(*[F.sum(s).alias(s) for s in sums])
        .where((F.col("n_a") >= least_units) & (F.col("n_b") >= least_units))
    )
    # Windows over the values of one attribute in one leaf.
    whole = Window.partitionBy("node", "attribute")
    by_effect = whole.orderBy(F.desc("effect"), "value")
    residual = F.expr("squares_a - sum_a * sum_a / n_a + squares_b - sum_b * sum_b / n_b")
    variance = F.sum(residual).over(whole) / F.sum(F.expr("n_a + n_b - 2")).over(whole)
    # Without any spread inside the values every difference counts.
    variance = F.greatest(variance, F.lit(1e-12))
    effects = (
        by_value.withColumn("effect", F.expr("sum_b / n_b - sum_a / n_a"))
        .withColumn("w", F.expr("n_a * n_b / (n_a + n_b)") / variance)
        .withColumn("w_all", F.sum("w").over(whole))
        .withColumn("mean", F.sum(F.col("w") * F.col("effect")).over(whole) / F.col("w_all"))
        .withColumn("q", F.sum(F.col("w") * F.pow(F.col("effect") - F.col("mean"), 2)).over(whole))
        .withColumn("free", F.count(F.lit(1)).over(whole) - 1)
        .where("free > 0")
    )
    # Normal score of a chi-square value, by Wilson and Hilferty.
    score = F.expr("(pow(q / free, 1 / 3D) - 1 + 2 / (9 * free)) / sqrt(2 / (9 * free))")
    cuts = (
        effects.withColumn("place", F.row_number().over(by_effect))
        .withColumn("w_top", F.sum("w").over(by_effect))
        .withColumn("excess", F.sum(F.col("w") * (F.col("effect") - F.col("mean"))).over(by_effect))
        .withColumn("gain", F.when(F.col("place") <= F.col("free"), F.expr("excess * excess * w_all / (w_top * (w_all - w_top))")))
        .withColumn("cut", F.max_by("place", "gain").over(whole))
        .withColumn("top", F.col("place") <= F.col("cut"))
        .withColumn("score", score)
    )
    weighted = lambda top: F.abs(F.sum(F.when(top, F.col("w") * F.col("effect"))) / F.sum(F.when(top, F.col("w"))))
    found = (
        cuts.groupBy("node", "attribute")
        .agg(
            F.first("score").alias("score"),
            F.sort_array(F.collect_list(F.when(F.col("top"), F.col("value")))).alias("high"),
            F.sort_array(F.collect_list(F.when(~F.col("top"), F.col("value")))).alias("low"),
            (weighted(F.col("top")) >= weighted(~F.col("top"))).alias("high_is_stronger"),
        )
        .where(F.col("score") > F.lit(float(least_z)))
        .select("node", "attribute", "score", F.when(F.col("high_is_stronger"), F.col("high")).otherwise(F.col("low")).alias("values"))
    )
    # At most one row for each leaf and attribute.
    best: dict[int, tuple] = {}
    for r in found.collect():
        best[r["node"]] = max(best.get(r["node"], (-1.0,)), (r["score"], r["attribute"], tuple(r["values"])))
    return [Split(node, attribute, values) for node, (_, attribute, values) in best.items()]


def uplift_segments(
    units: DataFrame,
    metric: str,
    a: int,
    b: int,
    attributes: Sequence[str],
    grows: Column,
    bands: Mapping[str, int] | None = None,
    depth: int = 3,
    least_units: int = 20,
    least_z: float = 2.33,
    alpha: float = 0.05,
) -> DataFrame:
    """Segments that differ in the effect of treatment ``b`` against control ``a``.

    Units for which ``grows`` is true find the segments; a Welch test on all others
    judges each, adjusted over the segments. Per segment: the values it admits of every
    attribute (NULL is a value; each unit belongs to one segment), n, mean, p-value and
    decision. Attributes in ``bands`` are numbers cut only between bands of that width.
    Without a clear difference there is one segment of all units; without units it has
    no values. Units whose metric is NULL don't count.
    """
    width = dict(bands or {})
    x = F.col(metric).cast("double")
    units = reliable_checkpoint(
        units.where(F.col("exp_group").isin(int(a), int(b)) & x.isNotNull()).select(
            "exp_group", x.alias("_x"), F.coalesce(grows, F.lit(False)).alias("_grows"), *attributes
        )
    )
    keys = {c: _key(F.col(c), width.get(c)) for c in attributes}
    on = {"a": F.col("exp_group") == int(a), "b": F.col("exp_group") == int(b)}
    sums = [
        F.sum(F.when(on[side], value).otherwise(0.0)).alias(f"{name}_{side}")
        for side in SIDES
        for name, value in (("n", F.lit(1.0)), ("sum", F.col("_x")), ("squares", F.col("_x") * F.col("_x")))
    ]
    cells = reliable_checkpoint(units.where("_grows").groupBy(*[k.alias(c) for c, k in keys.items()]).agg(*sums))

    splits: dict[int, Split] = {}
    for _ in range(depth):
        new = _level(cells, splits, attributes, least_units, least_z)
        if not new:
            break
        splits |= {s.node: s for s in new}

    judged = units.where("NOT _grows").withColumn("_segment", _leaf_of(splits, keys))
    tests = hypothesis.welch_t_test(judged, "_x", a, b, by=["_segment"], alpha=alpha).drop("reject")

    def admitted(attribute: str, path) -> Column:
        def fits(entry: Column) -> Column:
            key, ok = _key(entry["v"], width.get(attribute)), F.lit(True)
            for split, inside in path:
                if split.attribute == attribute:
                    ok = ok & (key.isin(*split.values) if inside else ~key.isin(*split.values))
            return ok

        return F.transform(F.filter(attribute, fits), lambda entry: entry["v"]).alias(attribute)

    # The distinct values of each attribute, in one row.
    values = units.agg(*[F.array_sort(F.collect_set(F.struct(F.col(c).alias("v")))).alias(c) for c in attributes])
    rows = [F.struct(F.lit(leaf).alias("_segment"), *[admitted(c, path) for c in attributes]) for leaf, path in _leaves(splits)]
    segments = values.select(F.inline(F.array(*rows)))
    return hypothesis.fdr_adjust(segments.join(tests, "_segment", "left"), alpha=alpha).select(
        *attributes,
        F.coalesce("n_a", F.lit(0)).alias("n_control"),
        F.coalesce("n_b", F.lit(0)).alias("n_treatment"),
        F.col("mean_a").alias("mean_control"),
        F.col("mean_b").alias("mean_treatment"),
        (F.col("mean_b") - F.col("mean_a")).alias("lift"),
        "p_value",
        "p_adjusted",
        "reject",
    )
