"""Whole-table data-quality profiles.

Each profile is a single aggregation over the table (one scan, one small
result), never one job per column. All take any schema.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.functions.columns import missing_or_equal

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for every named table, in the given order."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_report(df: DataFrame) -> DataFrame:
    """(col_name, data_type, position, non_null) for each column of df."""
    counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(df.schema.fields)])
    rows = [
        F.struct(
            F.lit(f.name).alias("col_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(i + 1).alias("position"),
            F.col(f"c{i}").alias("non_null"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(F.inline(F.array(*rows)))


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None, sentinel: str | None = None) -> DataFrame:
    """One row: per column, rows that are NULL or (as text) equal the sentinel.

    With sentinel None only NULLs count. Numeric columns are compared as text,
    so they never raise and count only NULLs for a text sentinel.
    """
    cols = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.agg(*[F.count_if(missing_or_equal(c, sentinel, types.get(c))).alias(c) for c in cols])


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: the number of NULLs in each column."""
    return missing_counts(df, columns, None)


def distinct_counts(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """One row: exact distinct non-NULL values per column, named alias -> column."""
    return df.agg(*[F.count_distinct(F.col(c)).alias(a) for a, c in columns.items()])


SKETCH_TYPES = (T.IntegerType, T.LongType, T.StringType, T.BinaryType)


def approx_distinct_counts(df: DataFrame, columns: Mapping[str, str], lg_config_k: int = 14, mergers: int = 64) -> DataFrame:
    """One row: HyperLogLog estimates of distinct non-NULL values per column.

    Each task keeps a fixed-size, mergeable sketch per column (2^lg_config_k
    registers; relative standard error about 1.04 / sqrt(2^lg_config_k), 0.8%
    at the default), so memory does not grow with the number of rows or
    distinct values. The tasks' sketches are merged by `mergers` tasks first
    and only theirs by a last one. Columns that can't be sketched as they are
    (for example doubles) count as text.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    values = {a: F.col(c) if isinstance(types.get(c), SKETCH_TYPES) else F.col(c).cast("string") for a, c in columns.items()}
    merger = (F.spark_partition_id() % mergers).alias("merger")
    merged = df.groupBy(merger).agg(*[F.hll_sketch_agg(v, lg_config_k).alias(a) for a, v in values.items()])
    return merged.agg(
        *[F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(a)), F.lit(0)).cast("bigint").alias(a) for a in columns]
    )


def ranges(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """One row: min_<alias> and max_<alias> of each column, compared in its own type."""
    aggs = []
    for alias, c in columns.items():
        aggs.append(F.min(F.col(c)).alias(f"min_{alias}"))
        aggs.append(F.max(F.col(c)).alias(f"max_{alias}"))
    return df.agg(*aggs)


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of df's numeric columns in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def summarize(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: count, mean, sample stddev, min and max of non-NULL values as double.

    One aggregation computes every statistic of every column; the result is
    one row per column (col_name, count, mean, stddev, min, max).
    """
    cols = list(columns or numeric_columns(df))
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"a{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
    stats = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("col_name"),
            F.col(f"n{i}").alias("count"),
            F.col(f"a{i}").alias("mean"),
            # A single value has no sample deviation (Spark would give NaN).
            F.when(F.col(f"n{i}") > 1, F.col(f"s{i}")).alias("stddev"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return stats.select(F.inline(F.array(*rows)))


def partition_profile(df: DataFrame) -> DataFrame:
    """(partitions, rows): how many partitions of df hold rows, and how many rows in all.

    Rows are counted where they lie: only one count per partition moves.
    """
    per_partition = df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("n"))
    return per_partition.agg(
        F.count(F.lit(1)).alias("partitions"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
    )


def quantiles_by(df: DataFrame, value: str, keys: Sequence[str], probabilities: Mapping[str, float]) -> DataFrame:
    """Exact quantiles of value per group, and the count n of non-NULL values.

    The q-quantile is the smallest value with at least q * n values up to it, so it
    occurs in the group. Equal values are counted before the shuffle and only the
    counts are sorted, which suits measures with a bounded number of distinct values.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("times"))
    group = Window.partitionBy(*keys)
    counts = counts.select(
        *keys, value, "times", F.sum("times").over(group).alias("all"), F.sum("times").over(group.orderBy(value)).alias("up_to")
    )
    return counts.groupBy(*keys).agg(
        F.sum("times").alias("n"),
        *[F.min(F.when(F.col("up_to") >= q * F.col("all"), F.col(value))).cast("double").alias(a) for a, q in probabilities.items()],
    )
