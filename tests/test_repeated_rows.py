"""Rows without a copy are not moved to find repeated ones."""

import math

from podium.operators.transform import deduplicate, duplicates


def test_rows_without_a_copy_stay_where_they_are(spark):
    df = spark.range(0, 300, 1, 3).selectExpr("id", "concat('n', id % 7) AS name")
    lying = [part for part in deduplicate(df).rdd.glom().collect() if part]
    assert lying == df.rdd.glom().collect()


def test_repeated_rows_with_nulls_and_odd_numbers(spark):
    zero, nan = (0.0, None, "a"), (math.nan, "a", None)
    rows = [zero, (-0.0, None, "a"), nan, nan, (1.0, None, "a"), (1.0, "a", None), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "x double, y string, z string")
    assert sorted(map(repr, map(tuple, deduplicate(df).collect()))) == sorted(map(repr, {zero, nan, *rows[4:7]}))
    assert sorted(map(repr, map(tuple, duplicates(df).collect()))) == sorted(map(repr, {zero, nan, rows[6]}))
