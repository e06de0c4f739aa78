"""Grouped statistical tests built from distributed aggregates.

The per-group sufficient statistics (counts, means, sample variances,
co-moments) come from one hash aggregation with partial aggregation, so a
dominant group costs no more than any other. Only the final per-group rows
reach Python, for the tail probability.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.distributions import chi_square_p_value, t_test_p_value


def welch_t_test(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    in_first: Column,
    in_second: Column,
    names: tuple[str, str],
    min_per_group: int = 2,
) -> DataFrame:
    """Welch's unequal-variance t test of value between two row groups, per key.

    Output: keys, n_<a>, n_<b>, mean_<a>, mean_<b>, t, df, p_value, for keys
    with at least min_per_group observations in each group. t, df and p_value
    are NULL when both sample variances are 0.
    """
    a, b = names
    v = F.col(value).cast("double")
    stats = df.where(v.isNotNull()).groupBy(*keys).agg(
        F.count_if(in_first).alias(f"n_{a}"),
        F.count_if(in_second).alias(f"n_{b}"),
        F.avg(F.when(in_first, v)).alias(f"mean_{a}"),
        F.avg(F.when(in_second, v)).alias(f"mean_{b}"),
        F.var_samp(F.when(in_first, v)).alias("__var_a"),
        F.var_samp(F.when(in_second, v)).alias("__var_b"),
    )
    stats = stats.where((F.col(f"n_{a}") >= min_per_group) & (F.col(f"n_{b}") >= min_per_group))
    se_a = F.col("__var_a") / F.col(f"n_{a}")
    se_b = F.col("__var_b") / F.col(f"n_{b}")
    se2 = se_a + se_b
    t = F.when(se2 > 0, (F.col(f"mean_{a}") - F.col(f"mean_{b}")) / F.sqrt(se2))
    dof = F.when(
        se2 > 0,
        se2 * se2 / (se_a * se_a / (F.col(f"n_{a}") - 1) + se_b * se_b / (F.col(f"n_{b}") - 1)),
    )
    out = stats.withColumn("t", t).withColumn("df", dof)
    out = out.withColumn("p_value", t_test_p_value(F.col("t"), F.col("df")))
    return out.select(*keys, f"n_{a}", f"n_{b}", f"mean_{a}", f"mean_{b}", "t", "df", "p_value")


def chi_square_2x2(
    df: DataFrame,
    keys: Sequence[str],
    row_a: Column,
    row_b: Column,
    outcome: Column,
    names: tuple[str, str],
    outcome_name: str,
) -> DataFrame:
    """Pearson chi-square test of independence of a 2x2 table per key.

    Rows are split by row_a / row_b and by the outcome predicate. Output:
    keys, <a>_entries, <b>_entries, <a>_<outcome>, <b>_<outcome>, chi_square,
    p_value (no continuity correction). Both are NULL when a row or column
    total is 0.
    """
    a, b = names
    counts = df.where(row_a | row_b).groupBy(*keys).agg(
        F.count_if(row_a).alias(f"{a}_entries"),
        F.count_if(row_b).alias(f"{b}_entries"),
        F.count_if(row_a & outcome).alias(f"{a}_{outcome_name}"),
        F.count_if(row_b & outcome).alias(f"{b}_{outcome_name}"),
    )
    na, nb = F.col(f"{a}_entries").cast("double"), F.col(f"{b}_entries").cast("double")
    ya, yb = F.col(f"{a}_{outcome_name}").cast("double"), F.col(f"{b}_{outcome_name}").cast("double")
    total = na + nb
    yes = ya + yb
    no = total - yes
    det = ya * (nb - yb) - yb * (na - ya)
    chi = F.when((na > 0) & (nb > 0) & (yes > 0) & (no > 0), total * det * det / (na * nb * yes * no))
    out = counts.withColumn("chi_square", chi)
    out = out.withColumn("p_value", chi_square_p_value(F.col("chi_square")))
    return out.select(
        *keys, f"{a}_entries", f"{b}_entries", f"{a}_{outcome_name}", f"{b}_{outcome_name}", "chi_square", "p_value"
    )


def correlation_by(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Pearson correlation of x and y per key over rows where both are present.

    Output: keys, n, mean_<x>, mean_<y>, correlation (NULL when n < 2 or a
    variance is 0; clamped to [-1, 1] against rounding).
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    stats = df.where(xs.isNotNull() & ys.isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(xs).alias(f"mean_{x.lower()}"),
        F.avg(ys).alias(f"mean_{y.lower()}"),
        F.var_samp(xs).alias("__vx"),
        F.var_samp(ys).alias("__vy"),
        F.covar_samp(xs, ys).alias("__cxy"),
    )
    # From co-moments rather than corr(), which raises on a zero variance under ANSI.
    r = F.when(
        (F.col("n") >= 2) & (F.col("__vx") > 0) & (F.col("__vy") > 0),
        F.try_divide(F.col("__cxy"), F.sqrt(F.col("__vx") * F.col("__vy"))),
    )
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return stats.select(*keys, "n", f"mean_{x.lower()}", f"mean_{y.lower()}", F.when(r.isNotNull(), clamped).alias("correlation"))
