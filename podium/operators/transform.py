"""Row-level transforms, lookups and deduplication.

Every function takes a DataFrame and returns a new one, so stages chain with
DataFrame.transform into a single lazy plan that Catalyst optimises as a whole
(projections collapse, filters reach the Parquet scan, unused columns are
pruned).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.columns import first_match, parse_decimal, parse_whole

# Lookups up to this many rows are broadcast to every task, so the large side
# is never shuffled for the join. The bound is checked, never assumed.
DEFAULT_BROADCAST_ROWS = 200_000

# Bits of the map of repeated rows' hashes: 16 MB at most, whatever the size of the table.
_REPEATED_BITS = 1 << 27


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Type text columns strictly; text that does not parse becomes NULL.

    Integral targets accept an optional sign and digits; fractional targets
    accept plain decimals. Column order and all other columns are unchanged.
    """
    exprs = {}
    for name, to in types.items():
        if to in ("tinyint", "smallint", "int", "bigint", "byte", "short", "long"):
            exprs[name] = parse_whole(name, to)
        else:
            exprs[name] = parse_decimal(name, to)
    return df.withColumns(exprs)


def recode(
    df: DataFrame,
    column: str,
    rules: Sequence[tuple[Column, object]],
    source: str | None = None,
) -> DataFrame:
    """Set column to the value of the first true rule, else to source's value.

    Rules are (predicate, value) pairs evaluated on the incoming row, so every
    rule reads the original values even when column and source coincide.
    """
    return df.withColumn(column, first_match(rules, F.col(source or column)))


def project(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Select, order and rename columns."""
    return df.select(*columns)


def where_equal(df: DataFrame, column: str, value: object) -> DataFrame:
    """Rows whose column equals value; NULL never matches."""
    return df.where(F.col(column) == F.lit(value))


def where_present(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is not NULL (an empty string is present)."""
    return df.where(F.col(column).isNotNull())


def where_in(df: DataFrame, column: str, values: Iterable[object]) -> DataFrame:
    """Rows whose column equals one of the listed values exactly."""
    return df.where(F.col(column).isin(list(values)))


def nullify(df: DataFrame, columns: Sequence[str], sentinel: str = "NA") -> DataFrame:
    """Replace a text sentinel by NULL in the given columns only.

    Only exact matches change; other text, the empty string and NULL stay.
    """
    return df.withColumns(
        {c: F.when(F.col(c) == F.lit(sentinel), F.lit(None)).otherwise(F.col(c)) for c in columns}
    )


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when df has no more than max_rows rows.

    Reads at most max_rows + 1 rows, so the check stays cheap however large
    the table is.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark df for broadcast only when its row count is proven to be small.

    When the bound does not hold, df is returned unmarked and Spark plans a
    shuffle join (with adaptive skew handling) instead of shipping a large
    table to every executor.
    """
    if max_rows is not None and has_at_most(df, max_rows):
        return F.broadcast(df)
    return df


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left outer equi-join on shared column names; the key is emitted once.

    Unmatched facts keep NULL attributes and NULL keys never match. A key that
    occurs twice in dim multiplies the matching facts, as SQL's join does.
    The key columns move to the front, followed by the fact's other columns
    and then the lookup's.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return fact.join(checked_broadcast(dim, max_broadcast_rows), keys, "left")


def enrich(
    fact: DataFrame,
    lookups: Sequence[tuple[DataFrame, str | Sequence[str]]],
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Chain left lookups in order: fact to the first, the result to the next."""
    out = fact
    for dim, on in lookups:
        out = lookup(out, dim, on, max_broadcast_rows)
    return out


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of the columns; NULL is a value of its own."""
    return df.select(*columns).distinct()


def dimension(
    df: DataFrame, keys: Sequence[str], attributes: Sequence[str], required: Sequence[str] | None = None
) -> DataFrame:
    """Build a lookup: distinct (keys, attributes) rows where `required` are present.

    `required` defaults to the attributes, so a row without an attribute value
    is not a usable lookup row.
    """
    out = df
    for c in attributes if required is None else required:
        out = out.where(F.col(c).isNotNull())
    return out.select(*keys, *attributes).distinct()


def _mark_repeated(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """df with `__repeated`, false only where no other row is equal in the given columns.

    Equal rows have equal hashes, so only hashes are shuffled to find those that occur more
    than once. df is read more than once and must give the same rows each time.
    """
    place = F.xxhash64(*(F.col(c) for c in columns))
    hashes = df.select(place.alias("__hash")).groupBy("__hash").agg(F.count(F.lit(1)).alias("__copies")).where("__copies > 1")
    at = F.col("__hash").bitwiseAND(_REPEATED_BITS - 1)
    bitmap = hashes.groupBy(F.shiftright(at, 15).alias("__part")).agg(F.bitmap_construct_agg(at.bitwiseAND(32767)).alias("__bits"))

    bit = F.col("__place").bitwiseAND(32767)
    byte = F.substring("__bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))
    # Most bytes are zero, and only the others are worth turning into a number.
    held = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), bit.bitwiseAND(7).cast("int")) == 1
    repeated = F.when(F.col("__bits").isNull() | (byte == F.lit(b"\0")), False).otherwise(held)
    placed = df.withColumn("__place", place.bitwiseAND(_REPEATED_BITS - 1)).withColumn("__part", F.shiftright("__place", 15))
    return placed.join(F.broadcast(bitmap), "__part", "left").select(*df.columns, repeated.alias("__repeated"))


def duplicates(df: DataFrame, columns: Sequence[str] | None = None, count_of: str | None = None) -> DataFrame:
    """One copy of each row that occurs more than once.

    With count_of, only copies with a non-NULL value there are counted, so a
    repeated row whose count_of is NULL is not reported. Rows without a copy are not
    shuffled, and partial aggregation runs before the shuffle, so even a row repeated a
    billion times sends at most one record per map task.
    """
    cols = list(columns or df.columns)
    counted = F.count(F.col(count_of)) if count_of else F.count(F.lit(1))
    return (
        _mark_repeated(df, cols)
        .where("__repeated")
        .groupBy(*cols)
        .agg(counted.alias("__copies"))
        .where(F.col("__copies") > 1)
        .select(*cols)
    )


def deduplicate(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Remove exact duplicates comparing the given (default all) columns.

    NULL equals NULL. Rows without a copy stay where they are; the others are compared in
    full. Map-side partial aggregation collapses repeats before the shuffle, so hot
    repeated rows do not overload one reducer.
    """
    cols = list(columns or df.columns)
    marked = _mark_repeated(df.select(*cols), cols)
    return marked.where("NOT __repeated").select(*cols).union(marked.where("__repeated").select(*cols).distinct())
