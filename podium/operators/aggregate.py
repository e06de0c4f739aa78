"""Grouped aggregates, ratios, histograms, sorts and top-k.

Group-bys use Spark's hash aggregation with map-side partial aggregation, so a
hot key (one team holding a third of all rows) is pre-aggregated in every map
task and the shuffle carries one record per key per task. Distinct counts are
rewritten by Catalyst to shuffle on (key, value), which spreads a hot key over
many reducers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(
    df: DataFrame,
    keys: Sequence[str],
    of: str | None = None,
    distinct: bool = False,
    alias: str = "count",
) -> DataFrame:
    """Count per group: rows when `of` is None, else non-NULL (or distinct non-NULL) values.

    NULL keys form groups of their own.
    """
    if of is None:
        measure = F.count(F.lit(1))
    elif distinct:
        measure = F.count_distinct(F.col(of))
    else:
        measure = F.count(F.col(of))
    return df.groupBy(*keys).agg(measure.alias(alias))


def conditional_counts(
    df: DataFrame,
    keys: Sequence[str],
    conditions: Mapping[str, Column],
    distinct_on: Sequence[str] | None = None,
) -> DataFrame:
    """Per group, the number of rows where each predicate is true (NULL is false).

    With distinct_on, rows are first reduced to distinct tuples of those
    columns (which must include the keys).
    """
    base = df.select(*distinct_on).distinct() if distinct_on else df
    return base.groupBy(*keys).agg(*[F.count_if(pred).alias(name) for name, pred in conditions.items()])


def ratio(df: DataFrame, numerator: str, denominator: str, alias: str) -> DataFrame:
    """Add numerator / denominator as double; NULL when the denominator is 0 or NULL."""
    return df.withColumn(alias, F.try_divide(F.col(numerator).cast("double"), F.col(denominator).cast("double")))


def mean_by(df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]) -> DataFrame:
    """Per group, the arithmetic mean of each measure over its non-NULL values."""
    return df.groupBy(*keys).agg(*[F.avg(F.col(c)).cast("double").alias(a) for a, c in measures.items()])


def unpivot_measures(df: DataFrame, measures: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per input row and measure: (keep..., measure, value as double)."""
    return df.select(
        *keep,
        F.inline(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        ),
    )


def histogram(
    df: DataFrame,
    measures: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Binned counts: (measure, by..., bin_start, count) with bins [start, start + width).

    `measures` maps a column to its bin width. NULL values are left out.
    """
    long = unpivot_measures(df, list(measures), by).where(F.col("value").isNotNull())
    width = F.create_map(*[x for m, w in measures.items() for x in (F.lit(m), F.lit(float(w)))])[F.col("measure")]
    binned = long.withColumn("bin_start", (F.floor(F.col("value") / width) * width).cast("double"))
    return binned.groupBy("measure", *by, "bin_start").agg(F.count(F.lit(1)).alias("count"))


def _order(order: Sequence[tuple[str, str]], tie_break: Sequence[str]) -> list[Column]:
    cols = []
    for name, direction in order:
        cols.append(F.col(name).desc_nulls_last() if direction == "desc" else F.col(name).asc_nulls_first())
    cols.extend(F.col(c).asc_nulls_last() for c in tie_break)
    return cols


def sort_by(df: DataFrame, order: Sequence[tuple[str, str]], tie_break: Sequence[str] = ()) -> DataFrame:
    """Total sort: each (column, 'asc'|'desc') in turn, then tie-breakers ascending.

    Descending puts NULLs last and ascending puts them first; tie-breakers
    put NULLs last, so the order is deterministic.
    """
    return df.orderBy(*_order(order, tie_break))


def top_k(
    df: DataFrame,
    k: int,
    order: Sequence[tuple[str, str]],
    tie_break: Sequence[str] = (),
    rank: str | None = "rank",
) -> DataFrame:
    """The first k rows in the given order, with an optional 1-based rank column.

    Planned as a per-partition top-k and a final merge of k rows per
    partition, with no full sort of the input.
    """
    cols = _order(order, tie_break)
    top = df.orderBy(*cols).limit(k)
    if rank is None:
        return top
    ranked = top.withColumn(rank, F.row_number().over(Window.orderBy(*cols)))
    return ranked.select(rank, *df.columns)
