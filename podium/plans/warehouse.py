"""The clean table as a warehouse model: stored dimension tables, and entries that refer to them by key.

Keys are given once and kept: a later load adds only combinations that the stored
dimension lacks. So a load that stopped half way is completed by running it again.
Dimensions assume one writer at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium import schemas
from podium.sources.tables import exists, read_table, save_table

#: Key and columns of each dimension table.
DIMENSIONS = {
    "athletes": ("athlete_key", ["ID", "Name", "Sex"]),
    "committees": ("committee_key", ["NOC", "Region", "Notes"]),
    "games": ("games_key", ["Games", "Year", "Season", "City", "Country"]),
    "events": ("event_key", ["Sport", "Event"]),
}
MEASURES = ["Age", "Height", "Weight", "Team", "Medal"]


def _read_dimension(spark: SparkSession, root: str, name: str) -> DataFrame:
    key, columns = DIMENSIONS[name]
    return read_table(spark, f"{root}/{name}", T.StructType([T.StructField(key, T.LongType()), *(schemas.CURATED[c] for c in columns)]))


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Equal in all columns, where NULL equals NULL."""
    return reduce(Column.__and__, (left[c].eqNullSafe(right[c]) for c in columns))


def extend_dimension(clean: DataFrame, root: str, name: str) -> DataFrame:
    """Store the combinations of `clean` that the dimension lacks, and return all of it.

    New keys follow the greatest one stored; they are unique, but not gapless.
    """
    spark, (key, columns) = clean.sparkSession, DIMENSIONS[name]
    found, first = clean.select(*columns).distinct(), 0
    if exists(spark, f"{root}/{name}"):
        stored = _read_dimension(spark, root, name)
        found = found.join(stored, _same(found, stored, columns), "left_anti")
        first = stored.agg(F.coalesce(F.max(key) + 1, F.lit(0))).first()[0]
    found.select((F.monotonically_increasing_id() + first).alias(key), *columns).write.mode("append").parquet(f"{root}/{name}")
    return _read_dimension(spark, root, name)


def store_model(clean: DataFrame, root: str) -> None:
    """Extend the dimension tables under root and replace its table `entries`."""
    entries = clean
    for name, (key, columns) in DIMENSIONS.items():
        dimension = extend_dimension(clean, root, name)
        entries = entries.join(dimension, _same(entries, dimension, columns)).select(key, *(entries[c] for c in entries.columns))
    save_table(entries.select(*(key for key, _ in DIMENSIONS.values()), *MEASURES), f"{root}/entries")


def read_model(spark: SparkSession, root: str) -> DataFrame:
    """The stored entries with their keys and the columns of the clean table."""
    entries = read_table(spark, f"{root}/entries")
    for name, (key, _) in DIMENSIONS.items():
        entries = entries.join(_read_dimension(spark, root, name), key)
    return entries.select(*(key for key, _ in DIMENSIONS.values()), *schemas.CURATED_COLUMNS)
