"""Pieces of DuckDB SQL shared by the reference queries beside each plan.

The reference queries restate what a plan returns in plain SQL over the same
tables, for tests. DuckDB has no Student t or normal distribution function, so
tail probabilities are integrated numerically with Simpson's rule.
"""

from __future__ import annotations

import datetime as dt

SIMPSON_STEPS = 2000


def utc_day(col: str) -> str:
    """UTC calendar day of a timestamptz column."""
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def naive_utc(col: str) -> str:
    """A timestamptz column as a naive UTC timestamp, as Spark returns it."""
    return f"timezone('UTC', {col})"


FEED_COLUMNS = (
    "user_id, post_id, action, timezone('UTC', event_time) AS event_time, gender, age, "
    "country, city, os, source, exp_group, timezone('UTC', inserted_at) AS inserted_at"
)
MESSAGE_COLUMNS = (
    "user_id, receiver_id, timezone('UTC', event_time) AS event_time, source, exp_group, "
    "gender, age, country, city, os, timezone('UTC', inserted_at) AS inserted_at"
)


def in_days(col: str, start: str, end: str) -> str:
    """``col`` on a UTC day from ``start`` to ``end``, both included."""
    after = (dt.date.fromisoformat(end) + dt.timedelta(days=1)).isoformat()
    return (
        f"({col} >= TIMESTAMPTZ '{start} 00:00:00+00' "
        f"AND {col} < TIMESTAMPTZ '{after} 00:00:00+00')"
    )


def _simpson(integrand: str, upper: str) -> str:
    """Simpson's rule over [0, upper]; ``integrand`` names its variable ``@x``."""
    n = SIMPSON_STEPS
    point = f"(s.i * ({upper}) / {n})"
    body = integrand.replace("@x", point)
    weight = f"CASE WHEN s.i = 0 OR s.i = {n} THEN 1 WHEN s.i % 2 = 1 THEN 4 ELSE 2 END"
    return (
        f"(SELECT sum({weight} * {body}) * ({upper}) / {n} / 3 "
        f"FROM range(0, {n + 1}) s(i))"
    )


def student_t_p(t: str, df: str) -> str:
    """Two-sided Student t tail of |t| with ``df`` degrees of freedom.

    p = 1 - 2 C * integral of cos(u)^(df - 1) over [0, atan(|t| / sqrt(df))],
    C = Gamma((df + 1) / 2) / (Gamma(df / 2) sqrt(pi)).
    """
    upper = f"atan(abs({t}) / sqrt({df}))"
    c = f"exp(lgamma(({df} + 1) / 2.0) - lgamma({df} / 2.0)) / sqrt(pi())"
    integral = _simpson(f"pow(cos(@x), {df} - 1)", upper)
    return (
        f"CASE WHEN {t} IS NULL OR {df} IS NULL THEN NULL "
        f"ELSE greatest(0.0, least(1.0, 1 - 2 * {c} * {integral})) END"
    )


def normal_p(z: str) -> str:
    """``min(1, 2 * P(Z >= z))`` for a standard normal Z."""
    integral = _simpson("exp(-@x * @x / 2) / sqrt(2 * pi())", z)
    return (
        f"CASE WHEN {z} IS NULL THEN NULL WHEN {z} <= 0 THEN 1.0 "
        f"ELSE greatest(0.0, least(1.0, 1 - 2 * {integral})) END"
    )


def round_even(expr: str, digits: int) -> str:
    scale = 10**digits
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"


def welch_select(moments: str, keys: str = "") -> str:
    """Welch test columns over a relation with n_a, n_b, mean_a, mean_b, var_a, var_b."""
    lead = f"{keys}, " if keys else ""
    return f"""
SELECT {lead}n_a, n_b, mean_a, mean_b, t, df, {student_t_p('t', 'df')} AS p_value
FROM (
  SELECT *,
    CASE WHEN n_a < 2 OR n_b < 2 OR (var_a = 0 AND var_b = 0) THEN NULL
         ELSE (mean_a - mean_b) / sqrt(var_a / n_a + var_b / n_b) END AS t,
    CASE WHEN n_a < 2 OR n_b < 2 OR (var_a = 0 AND var_b = 0) THEN NULL
         ELSE pow(var_a / n_a + var_b / n_b, 2)
              / (pow(var_a / n_a, 2) / (n_a - 1) + pow(var_b / n_b, 2) / (n_b - 1)) END AS df
  FROM {moments}
) w"""


def moments_select(source: str, metric: str, a: int, b: int, keys: str = "") -> str:
    """n, mean and sample variance per side of ``metric`` (NULLs dropped)."""
    lead = f"{keys}, " if keys else ""
    group = f"GROUP BY {keys}" if keys else ""
    return f"""(
  SELECT {lead}
    count({metric}) FILTER (WHERE exp_group = {a}) AS n_a,
    count({metric}) FILTER (WHERE exp_group = {b}) AS n_b,
    avg({metric}) FILTER (WHERE exp_group = {a}) AS mean_a,
    avg({metric}) FILTER (WHERE exp_group = {b}) AS mean_b,
    var_samp({metric}) FILTER (WHERE exp_group = {a}) AS var_a,
    var_samp({metric}) FILTER (WHERE exp_group = {b}) AS var_b
  FROM {source}
  WHERE {metric} IS NOT NULL AND exp_group IN ({a}, {b})
  {group}
)"""


def user_ctr_cte(start: str, end: str, groups: tuple[int, ...] | None = None) -> str:
    """Experiment units of a window as a parenthesised relation."""
    where = in_days("event_time", start, end)
    if groups:
        where += f" AND exp_group IN ({', '.join(str(g) for g in groups)})"
    return f"""(
  SELECT exp_group, user_id,
    CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
    CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
    CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
  FROM feed_actions
  WHERE {where}
  GROUP BY exp_group, user_id
)"""
