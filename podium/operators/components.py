"""Connected components of a large graph, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.sources.tables import remove_own_folder, scratch_path


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node ties its larger neighbours to the smallest one it knows, itself included."""
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("low"))
    return both.where("b > a").join(lowest, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node ties its smaller neighbours and itself to the smallest of them; a > b in all edges."""
    lowest = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    others = edges.join(lowest, F.col("a") == F.col("node")).where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.union(lowest)


def connected_components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(node, component) for every node of `edges` (columns a and b): the smallest node it reaches.

    Large-star and small-star steps turn each component into a star around its smallest
    node. A step about halves the length of a chain, so the rounds grow with the logarithm
    of the longest one. A node with very many edges is harmless: its neighbours are reduced
    to one smallest before they shuffle. Each round is stored and read again, which keeps
    plans short; only the last one's table stays. Edges with a null or equal ends join nothing.
    `max_rounds` makes a longer search an error.
    """
    spark = edges.sparkSession
    folder, rounds, previous = scratch_path(spark, "components"), 0, None
    current = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        path = f"{folder}-{rounds}"
        current.write.parquet(path)
        current = spark.read.parquet(path)
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if rounds:
            remove_own_folder(spark, f"{folder}-{rounds - 1}")
        if state == previous or not state[0]:
            break
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"components are not complete after {max_rounds} rounds")
        previous, rounds = state, rounds + 1
        current = _small_star(_large_star(current).distinct()).distinct()
    centres = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres.select("node", F.col("node").alias("component")))
