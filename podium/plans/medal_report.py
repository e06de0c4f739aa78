"""A stored medal report per region that follows deliveries of corrected results.

Beside the report lies a summary of each Games: entries and medals per region and medallist.
A delivery replaces the summary of its Games, and the report is added up from the summaries,
so no entries of other Games are read and a withdrawn medal disappears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.plans.curation import curate
from podium.sources.tables import replace_groups, save_table


def summarize_games(clean: DataFrame) -> DataFrame:
    """(Games, Region, winner, entries, medals); winner is the ID of an entry with a medal, or NULL."""
    winner = F.when(F.col("Medal").isNotNull(), F.col("ID")).alias("winner")
    return clean.groupBy("Games", "Region", winner).agg(F.count(F.lit(1)).alias("entries"), F.count("Medal").alias("medals"))


def medal_report(summary: DataFrame) -> DataFrame:
    """Per Region: entries, medals, distinct medallists and the latest Games with a medal."""
    return summary.groupBy("Region").agg(
        F.sum("entries").alias("entries"),
        F.sum("medals").alias("medals"),
        F.count_distinct("winner").alias("medalists"),
        F.max(F.when(F.col("medals") > 0, F.col("Games"))).alias("last_medal_games"),
    )


def apply_results(spark: SparkSession, raw: DataFrame, regions: DataFrame, hosts: DataFrame, root: str) -> DataFrame:
    """Bring the report stored under root up to date with a delivery, and read it again.

    The delivery's rows replace all earlier ones of their Games. The first delivery creates
    the report; applying one again changes nothing, so a run that stopped is repaired by
    another.
    """
    summary, report = f"{root}/summary", f"{root}/report"
    replace_groups(summarize_games(curate(raw, regions, hosts).clean), summary, "Games")
    save_table(medal_report(spark.read.parquet(summary)), report)
    return spark.read.parquet(report)
