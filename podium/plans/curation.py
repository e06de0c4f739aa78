"""Athlete-entry curation: raw entries and two lookups become the clean table.

Stages, each a DataFrame function so the whole chain is one lazy plan:

    typed        text measures typed (Age, Height int; Weight double)
    host dim     distinct (City, Country) pairs with a known Country
    enriched     typed entries left-joined to regions on NOC, hosts on City
    curated      the 18 curated columns, region and country names recoded
    deduplicated exact duplicate curated rows removed
    clean        Medal and Region text 'NA' replaced by NULL

The recode rules are data (predicate, value) handed to a generic operator, so
the operators know nothing about athletes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import schemas
from podium.operators.transform import (
    DEFAULT_BROADCAST_ROWS,
    cast_columns,
    deduplicate,
    dimension,
    enrich,
    nullify,
    project,
    recode,
)
from podium.sources.tables import read_table, spread

# Region recodes as (column, value it must equal, new Region); the first true
# rule wins and all read the enriched row: a committee code missing from the
# lookup, two short region names, and a team whose committee has no region.
REGION_RULES: list[tuple[str, str, str]] = [
    ("NOC", "SGP", "Singapore"),
    ("region", "USA", "United States"),
    ("region", "UK", "United Kingdom"),
    ("Team", "Tuvalu", "Tuvalu"),
]

# Host country recodes: the former name maps to its successor state.
COUNTRY_RULES: list[tuple[str, str, str]] = [
    ("Country", "Yugoslavia", "Serbia"),
]


def equality_rules(rules: list[tuple[str, str, str]]) -> list[tuple[Column, str]]:
    """(column, value, result) triples as (predicate, result) pairs for `recode`."""
    return [(F.col(column) == F.lit(value), result) for column, value, result in rules]


# Columns whose text sentinel 'NA' means "none" in the clean table.
SENTINEL_COLUMNS = ["Medal", "Region"]
SENTINEL = "NA"


def read_inputs(
    spark: SparkSession, source_dir: str, min_partitions: int | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three raw inputs as Parquet tables in source_dir, with declared schemas.

    min_partitions spreads entries that lie in fewer splits, for a feed delivered
    as one large row group; by default they are read as they lie.
    """
    base = source_dir.rstrip("/")
    entries = read_table(spark, f"{base}/athlete_events.parquet", schemas.ATHLETE_EVENTS)
    return (
        entries if min_partitions is None else spread(entries, min_partitions),
        read_table(spark, f"{base}/noc_regions.parquet", schemas.NOC_REGIONS),
        read_table(spark, f"{base}/host_cities.parquet", schemas.HOST_CITIES),
    )


def typed_entries(raw: DataFrame) -> DataFrame:
    """Type the text measures; unparsable text ('NA', '', 'n/a', '25.0' for ints) is NULL."""
    return cast_columns(raw, schemas.MEASURE_TYPES)


def host_dimension(hosts: DataFrame) -> DataFrame:
    """Distinct (City, Country) pairs whose Country is known; values kept as written."""
    return dimension(hosts, ["City"], ["Country"])


def enriched_entries(
    typed: DataFrame,
    regions: DataFrame,
    host_dim: DataFrame,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Typed entries with region and notes (on NOC) and host Country (on City).

    Columns: City, NOC, the other entry columns, region, notes, Country. A City
    with two Countries yields two rows per entry.
    """
    return enrich(
        typed,
        [(regions.select("NOC", "region", "notes"), "NOC"), (host_dim.select("City", "Country"), "City")],
        max_broadcast_rows,
    )


def curated_entries(enriched: DataFrame) -> DataFrame:
    """Project to the 18 curated columns with region and country recodes."""
    recoded = (
        enriched.transform(recode, "Region", equality_rules(REGION_RULES), source="region")
        .transform(recode, "Country", equality_rules(COUNTRY_RULES))
        .withColumnRenamed("notes", "Notes")
    )
    return project(recoded, schemas.CURATED_COLUMNS)


def deduplicated_entries(curated: DataFrame) -> DataFrame:
    """Each distinct curated row once, comparing all 18 columns."""
    return deduplicate(curated, schemas.CURATED_COLUMNS)


def clean_sentinels(df: DataFrame) -> DataFrame:
    """Medal and Region text 'NA' become NULL; every other value stays."""
    return nullify(df, SENTINEL_COLUMNS, SENTINEL)


@dataclass(frozen=True)
class Curation:
    """Every stage of one curation run, as lazy DataFrames over the inputs."""

    raw: DataFrame
    regions: DataFrame
    hosts: DataFrame
    typed: DataFrame
    host_dim: DataFrame
    enriched: DataFrame
    curated: DataFrame
    deduplicated: DataFrame
    clean: DataFrame
    curated_clean: DataFrame


def curate(
    raw: DataFrame,
    regions: DataFrame,
    hosts: DataFrame,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> Curation:
    """Build the whole chain of stages; nothing runs until an action."""
    typed = typed_entries(raw)
    host_dim = host_dimension(hosts)
    enriched = enriched_entries(typed, regions, host_dim, max_broadcast_rows)
    curated = curated_entries(enriched)
    deduplicated = deduplicated_entries(curated)
    return Curation(
        raw=raw,
        regions=regions,
        hosts=hosts,
        typed=typed,
        host_dim=host_dim,
        enriched=enriched,
        curated=curated,
        deduplicated=deduplicated,
        clean=clean_sentinels(deduplicated),
        curated_clean=clean_sentinels(curated),
    )


def curate_source(spark: SparkSession, source_dir: str) -> Curation:
    """Curation stages over the Parquet inputs that source_dir holds now."""
    return curate(*read_inputs(spark, source_dir))
