"""The stored curation job and the shared clean table used by reports.

`run_curation` stores every stage as a Parquet table under one root folder,
each step reading the table the previous step stored, then cleans the
sentinels in the stored curated and deduplicated tables. Every write replaces
its table, and the cleaning is idempotent, so a run that stopped after any
step is repaired by simply running the job again from the start.
"""

from __future__ import annotations

import threading
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import schemas
from podium.operators.transform import DEFAULT_BROADCAST_ROWS
from podium.plans.curation import (
    SENTINEL,
    SENTINEL_COLUMNS,
    Curation,
    clean_sentinels,
    curate,
    curate_source,
    curated_entries,
    deduplicated_entries,
    enriched_entries,
    host_dimension,
    read_inputs,
    typed_entries,
)
from podium.sources.tables import (
    files_version,
    read_table,
    remove_own_folder,
    replace_groups,
    save_named_table,
    save_table,
    scratch_path,
    update_named_table,
    update_table,
)

# Stored tables in the order the job writes them.
STORED_TABLES = ["host_dimension", "enriched", "curated", "deduplicated"]
# Steps in order; a run may stop after any of them.
STEPS = STORED_TABLES + ["clean_curated", "clean_deduplicated"]


def sentinel_updates() -> list:
    """UPDATE statements: Medal = NULL where Medal = 'NA'; Region = NULL where Region = 'NA'."""
    return [({c: F.lit(None).cast("string")}, F.col(c) == F.lit(SENTINEL)) for c in SENTINEL_COLUMNS]


def clean_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Set Medal and Region text 'NA' to NULL in a stored table; a second run changes nothing."""
    return update_table(spark, path, sentinel_updates())


def table_paths(root: str) -> dict[str, str]:
    """Where each stored table of a run under root lives."""
    base = root.rstrip("/")
    return {name: f"{base}/{name}" for name in STORED_TABLES}


def run_curation(
    spark: SparkSession,
    source_dir: str,
    root: str,
    stop_after: str | None = None,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> dict[str, str]:
    """Run the curation job from the start and return the stored tables' paths.

    stop_after names a step to end the run after (for staged runs and restart
    drills); the default runs every step.
    """
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"unknown step {stop_after!r}; steps are {STEPS}")
    raw, regions, hosts = read_inputs(spark, source_dir)
    paths = table_paths(root)

    def done(step: str) -> bool:
        return stop_after == step

    save_table(host_dimension(hosts), paths["host_dimension"])
    if done("host_dimension"):
        return paths
    host_dim = spark.read.parquet(paths["host_dimension"])
    save_table(enriched_entries(typed_entries(raw), regions, host_dim, max_broadcast_rows), paths["enriched"])
    if done("enriched"):
        return paths
    save_table(curated_entries(spark.read.parquet(paths["enriched"])), paths["curated"])
    if done("curated"):
        return paths
    save_table(deduplicated_entries(spark.read.parquet(paths["curated"])), paths["deduplicated"])
    if done("deduplicated"):
        return paths
    clean_stored_table(spark, paths["curated"])
    if done("clean_curated"):
        return paths
    clean_stored_table(spark, paths["deduplicated"])
    return paths


def stored_row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(table_name, rows) of each stored table."""
    out = None
    for name in STORED_TABLES:
        part = spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


def store_named_curation(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Store the stages as catalog tables with files under root, clean two of them, and count all.

    Tables of these names are replaced. `joinedData` keeps its 'NA' texts. Returns
    (table_name, row_count, medal_count, region_count), found by querying each table by
    name; the host table has neither medals nor regions.
    """
    raw, regions, hosts = read_inputs(spark, source_dir)
    base = root.rstrip("/")

    def store(name: str, df: DataFrame) -> DataFrame:
        return save_named_table(df, name, f"{base}/{name}")

    host_dim = store("host_countries", host_dimension(hosts))
    joined = store("joinedData", enriched_entries(typed_entries(raw), regions, host_dim))
    curated = store("final_joined", curated_entries(joined))
    store("final_joined_distinct", deduplicated_entries(curated))
    for name in ("final_joined", "final_joined_distinct"):
        update_named_table(spark, name, sentinel_updates())
    none = "CAST(NULL AS BIGINT)"
    return spark.sql(
        f"SELECT 'host_countries' AS table_name, COUNT(*) AS row_count, {none} AS medal_count, {none} AS region_count FROM host_countries"
        + "".join(
            f" UNION ALL SELECT '{name}', COUNT(*), COUNT(Medal), COUNT(Region) FROM {name}"
            for name in ("joinedData", "final_joined", "final_joined_distinct")
        )
    )


def apply_delivery(
    spark: SparkSession, raw: DataFrame, regions: DataFrame, hosts: DataFrame, path: str
) -> DataFrame:
    """Curate delivered entries and put them into the stored clean table, Games by Games.

    Stored rows of every delivered Games are replaced; other Games stay. The first
    delivery creates the table. Applying a delivery again changes nothing, so a run that
    stopped is repaired by another.
    """
    replace_groups(curate(raw, regions, hosts).clean, path, "Games")
    return read_table(spark, path, schemas.CURATED)


_stored: dict[tuple[str, str], tuple[str, str, str]] = {}
_store_lock = threading.Lock()


def _stored_paths(spark: SparkSession, source_dir: str) -> tuple[str, str]:
    """Paths of the stored curated and deduplicated tables of the inputs as they are now.

    They are written on first use, and again once an input file was added,
    removed or replaced.
    """
    base = source_dir.rstrip("/")
    version = files_version(spark, *(f"{base}/{name}.parquet" for name in ("athlete_events", "noc_regions", "host_cities")))
    key = (spark.sparkContext.applicationId, base)
    with _store_lock:
        found = _stored.get(key)
        if found is None or found[0] != version:
            curated_path, dedup_path = scratch_path(spark, "curated"), scratch_path(spark, "deduplicated")
            save_table(curate_source(spark, source_dir).curated, curated_path)
            save_table(deduplicated_entries(spark.read.parquet(curated_path)), dedup_path)
            _replaced.extend(found[1:] if found else ())
            found = _stored[key] = (version, curated_path, dedup_path)
    return found[1:]


_replaced: list[str] = []


def remove_stored_stages(spark: SparkSession) -> None:
    """Delete the stages that this application has stored; later reports store them anew.

    Call it when no report that was built before is still to run.
    """
    with _store_lock:
        own = [key for key in _stored if key[0] == spark.sparkContext.applicationId]
        for path in [*_replaced, *(path for key in own for path in _stored.pop(key)[1:])]:
            remove_own_folder(spark, path)
        _replaced.clear()


def stored_stages(spark: SparkSession, source_dir: str) -> Curation:
    """Curation stages of source_dir whose curated and deduplicated tables are
    stored once per application.

    Dozens of reports and profiles read these two stages or the cleaned tables
    derived from them. Storing them once under the shared folder means the
    parsing, lookups and the all-column deduplication shuffle run once instead
    of per query, and each query reads only the columns it needs from Parquet.
    The earlier stages stay lazy.
    """
    stages = curate_source(spark, source_dir)
    curated_path, dedup_path = _stored_paths(spark, source_dir)
    curated = spark.read.parquet(curated_path)
    deduplicated = spark.read.parquet(dedup_path)
    return replace(
        stages,
        curated=curated,
        curated_clean=clean_sentinels(curated),
        deduplicated=deduplicated,
        clean=clean_sentinels(deduplicated),
    )


def stored_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean table of source_dir, from the stored deduplicated table."""
    _, dedup_path = _stored_paths(spark, source_dir)
    return clean_sentinels(spark.read.parquet(dedup_path))


def read_stored_curation(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables a completed `run_curation` stored under root.

    After the job, the stored curated and deduplicated tables are already
    cleaned, so 'clean' and 'curated_clean' read them directly; scheduled
    reports can run on these instead of curating again.
    """
    paths = table_paths(root)
    return {
        "host_dimension": spark.read.parquet(paths["host_dimension"]),
        "enriched": spark.read.parquet(paths["enriched"]),
        "curated_clean": spark.read.parquet(paths["curated"]),
        "clean": spark.read.parquet(paths["deduplicated"]),
    }
