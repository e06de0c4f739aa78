"""Data-quality checks of the athlete curation: profiles per stage, lookup
gaps, validation with quarantine, and invariants with pass/fail verdicts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium import schemas
from podium.functions.columns import missing_or_equal, parse_decimal, parse_whole, plain_name
from podium.operators.components import connected_components
from podium.operators.profile import (
    distinct_counts,
    missing_counts,
    null_counts,
    ranges,
    row_counts,
    summarize,
)
from podium.operators.transform import DEFAULT_BROADCAST_ROWS, checked_broadcast, duplicates
from podium.plans import reports
from podium.plans.curation import Curation
from podium.sources.tables import save_table

# Output name -> column of the 14 profiled cardinalities.
DISTINCT_PROFILE_COLUMNS = {
    "IDs": "ID", "Names": "Name", "Sex": "Sex", "Teams": "Team", "NOCs": "NOC",
    "Regions": "Region", "Sports": "Sport", "Events": "Event", "Games": "Games",
    "Cities": "City", "Countries": "Country", "Years": "Year", "Season": "Season",
    "Medals": "Medal",
}


def _staged(stages: dict[str, DataFrame]) -> DataFrame:
    out = None
    for stage, df in stages.items():
        part = df.select(F.lit(stage).alias("stage"), *df.columns)
        out = part if out is None else out.unionByName(part)
    return out


def null_profile(c: Curation) -> DataFrame:
    """NULLs per curated column, for the curated and deduplicated stages."""
    cols = schemas.CURATED_COLUMNS
    return _staged({"curated": null_counts(c.curated, cols), "deduplicated": null_counts(c.deduplicated, cols)})


def empty_profile(c: Curation) -> DataFrame:
    """NULL-or-'' per curated column, for the curated and deduplicated stages."""
    cols = schemas.CURATED_COLUMNS
    return _staged(
        {"curated": missing_counts(c.curated, cols, ""), "deduplicated": missing_counts(c.deduplicated, cols, "")}
    )


def sentinel_profile(c: Curation) -> DataFrame:
    """NULL-or-'NA' per curated column of the deduplicated stage."""
    return _staged({"deduplicated": missing_counts(c.deduplicated, schemas.CURATED_COLUMNS, "NA")})


def medal_nulls_after_cleaning(c: Curation, clean: DataFrame | None = None) -> DataFrame:
    """NULL Medals in the cleaned curated and cleaned deduplicated tables."""
    clean = c.clean if clean is None else clean
    parts = {
        "curated_clean": c.curated_clean.agg(F.count_if(F.col("Medal").isNull()).alias("medal_nulls")),
        "clean": clean.agg(F.count_if(F.col("Medal").isNull()).alias("medal_nulls")),
    }
    return _staged(parts)


def distinct_profile(c: Curation, clean: DataFrame | None = None) -> DataFrame:
    """Exact distinct non-NULL values of 14 columns, with and without deduplication."""
    clean = c.clean if clean is None else clean
    return _staged(
        {
            "curated_clean": distinct_counts(c.curated_clean, DISTINCT_PROFILE_COLUMNS),
            "clean": distinct_counts(clean, DISTINCT_PROFILE_COLUMNS),
        }
    )


def range_profile(clean: DataFrame) -> DataFrame:
    """Numeric min and max of Year, Age, Height and Weight."""
    return ranges(clean, {"year": "Year", "age": "Age", "height": "Height", "weight": "Weight"})


def table_row_counts(c: Curation, clean: DataFrame | None = None) -> DataFrame:
    """Row counts of the inputs and of every curation stage."""
    return row_counts(
        {
            "athlete_events": c.raw,
            "noc_regions": c.regions,
            "host_cities": c.hosts,
            "host_dimension": c.host_dim,
            "enriched": c.enriched,
            "curated": c.curated,
            "deduplicated": c.deduplicated,
            "clean": c.clean if clean is None else clean,
        }
    )


def duplicate_rows(curated: DataFrame) -> DataFrame:
    """One copy of each curated row repeated with a non-NULL ID."""
    return duplicates(curated, schemas.CURATED_COLUMNS, count_of="ID")


def host_city_conflicts(host_dim: DataFrame, raw: DataFrame) -> DataFrame:
    """Cities the host lookup maps to two or more Countries, with the raw entries they touch.

    The conflicts come from the small lookup; the fact side is aggregated by
    City (partial aggregation, one small shuffle) before the join.
    """
    conflicts = (
        host_dim.groupBy("City")
        .agg(F.array_sort(F.collect_set("Country")).alias("countries"))
        .withColumn("country_count", F.size("countries").cast("bigint"))
        .where(F.col("country_count") >= 2)
    )
    per_city = raw.groupBy("City").agg(F.count(F.lit(1)).alias("fact_rows"))
    return conflicts.join(per_city, "City", "left").select(
        "City", "countries", "country_count", F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows")
    )


def unmatched_lookup_keys(
    raw: DataFrame,
    regions: DataFrame,
    host_dim: DataFrame,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Raw NOC and City values that find no lookup row, with the entries affected."""

    def misses(lookup_name: str, key: str, dim: DataFrame) -> DataFrame:
        # Count facts per key first (partial aggregation, one row per key per
        # task), so the anti join sees each distinct key once however hot it is.
        per_key = raw.groupBy(key).agg(F.count(F.lit(1)).alias("fact_rows"))
        keys = checked_broadcast(dim.select(key).distinct(), max_broadcast_rows)
        return per_key.join(keys, key, "left_anti").select(
            F.lit(lookup_name).alias("lookup"), F.col(key).alias("key_value"), "fact_rows"
        )

    return misses("noc_regions", "NOC", regions).unionByName(misses("host_cities", "City", host_dim))


# Validation rules, named as the reasons a row is quarantined for.
def validation_reasons() -> dict[str, F.Column]:
    """Rule name -> predicate that is true when a raw entry breaks the rule."""

    def bad_measure(name: str, parsed: F.Column) -> F.Column:
        c = F.col(name)
        return c.isNotNull() & (c != "NA") & (c != "") & parsed.isNull()

    games_text = F.concat(F.col("Year").cast("string"), F.lit(" "), F.col("Season"))
    return {
        "bad_age": bad_measure("Age", parse_whole("Age")),
        "bad_height": bad_measure("Height", parse_whole("Height")),
        "bad_sex": ~F.coalesce(F.col("Sex").isin("M", "F"), F.lit(False)),
        "bad_weight": bad_measure("Weight", parse_decimal("Weight")),
        "games_mismatch": ~F.coalesce(F.col("Games") == games_text, F.lit(False)),
        "missing_id": F.col("ID").isNull(),
        "missing_noc": F.col("NOC").isNull(),
    }


def with_validation(raw: DataFrame) -> DataFrame:
    """Raw entries plus `reasons`: the names of broken rules, sorted (empty when valid)."""
    reasons = F.array_sort(
        F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in validation_reasons().items()]))
    )
    return raw.withColumn("reasons", reasons)


def entry_validation(raw: DataFrame) -> DataFrame:
    """Rows breaking at least one rule, unchanged, with their sorted reasons."""
    return with_validation(raw).where(F.size("reasons") > 0)


def stage_profile(df: DataFrame, columns: list[str]) -> dict:
    """Row count and per-column NULL, NULL-or-'' and NULL-or-'NA' counts, in one pass."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        aggs += [
            F.count_if(missing_or_equal(c, None)).alias(f"null{i}"),
            F.count_if(missing_or_equal(c, "", types.get(c))).alias(f"empty{i}"),
            F.count_if(missing_or_equal(c, "NA", types.get(c))).alias(f"sentinel{i}"),
        ]
    row = df.agg(*aggs).collect()[0]
    return {
        "rows": row["rows"],
        "null": [row[f"null{i}"] for i in range(len(columns))],
        "empty": [row[f"empty{i}"] for i in range(len(columns))],
        "sentinel": [row[f"sentinel{i}"] for i in range(len(columns))],
    }


def _within(value: float, low: float, high: float) -> bool:
    """low <= value <= high, allowing for the rounding of a floating-point mean."""
    slack = 1e-9 * max(1.0, abs(low), abs(high))
    return low - slack <= value <= high + slack


def curation_invariants(c: Curation, clean: DataFrame, spark) -> DataFrame:
    """One (invariant, holds) row per quality law of the curation stages.

    Each stage is profiled once (one aggregation returning a single row), and
    the laws are then evaluated on those few numbers. Failures are reported
    as holds = false, never raised.
    """
    cols = schemas.CURATED_COLUMNS
    by_event = reports.entries_by_event(clean)
    repart = reports.repartitioned_event_counts(spark, clean)
    # The checks are independent one-row aggregations: submit them together so
    # small jobs overlap instead of queueing one after another.
    work = {
        "raw_rows": lambda: c.raw.count(),
        "enriched_rows": lambda: c.enriched.count(),
        "curated": lambda: stage_profile(c.curated, cols),
        "dedup": lambda: stage_profile(c.deduplicated, cols),
        "clean_medal_nulls": lambda: clean.agg(F.count_if(F.col("Medal").isNull())).collect()[0][0],
        "profiles": lambda: distinct_profile(c, clean).drop("stage").collect(),
        "stats": lambda: summarize(clean, ["Age", "Height", "Weight", "Year"]).collect(),
        "differences": lambda: by_event.exceptAll(repart).unionByName(repart.exceptAll(by_event)).limit(1).count(),
        "leftover_duplicates": lambda: duplicate_rows(c.deduplicated).limit(1).count(),
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {name: pool.submit(fn) for name, fn in work.items()}
        got = {name: f.result() for name, f in futures.items()}
    raw_rows, enriched_rows = got["raw_rows"], got["enriched_rows"]
    curated, dedup = got["curated"], got["dedup"]
    clean_medal_nulls, profiles, stats = got["clean_medal_nulls"], got["profiles"], got["stats"]
    differences, leftover_duplicates = got["differences"], got["leftover_duplicates"]

    medal = cols.index("Medal")
    verdicts = [
        ("joined_equals_facts", enriched_rows == raw_rows),
        ("curated_equals_joined", curated["rows"] == enriched_rows),
        ("dedup_not_larger", dedup["rows"] <= curated["rows"]),
        ("no_duplicates_after_dedup", leftover_duplicates == 0),
        ("empty_ge_null", all(e >= n for p in (curated, dedup) for e, n in zip(p["empty"], p["null"]))),
        ("sentinel_ge_null", all(s >= n for s, n in zip(dedup["sentinel"], dedup["null"]))),
        ("medal_nulls_match", clean_medal_nulls == dedup["sentinel"][medal]),
        ("distinct_profiles_equal", len(profiles) == 2 and tuple(profiles[0]) == tuple(profiles[1])),
        (
            "range_contains_mean",
            all(r["mean"] is None or _within(r["mean"], r["min"], r["max"]) for r in stats),
        ),
        ("repartition_stable", differences == 0),
    ]
    return spark.createDataFrame(verdicts, "invariant string, holds boolean")



def store_validated(raw: DataFrame, path: str) -> None:
    """Write raw entries with their reasons, split into outcome=valid and outcome=quarantined folders.

    Each folder has a pass of its own, as one write into both would sort every task's rows.
    """
    validated = with_validation(raw)
    save_table(validated.where(F.size("reasons") == 0), f"{path}/outcome=valid")
    save_table(validated.where(F.size("reasons") > 0), f"{path}/outcome=quarantined")


def validated_schema(raw_schema: T.StructType) -> T.StructType:
    """Schema of a validated store: the raw columns, reasons and the outcome partition."""
    return T.StructType(
        list(raw_schema.fields)
        + [T.StructField("reasons", T.ArrayType(T.StringType())), T.StructField("outcome", T.StringType())]
    )


def read_quarantine(spark, path: str, raw_schema: T.StructType) -> DataFrame:
    """Quarantined rows (raw columns and reasons) of a validated store."""
    df = spark.read.schema(validated_schema(raw_schema)).parquet(path)
    return df.where(F.col("outcome") == "quarantined").drop("outcome")


def read_valid(spark, path: str, raw_schema: T.StructType) -> DataFrame:
    """Rows of a validated store that broke no rule, raw columns unchanged."""
    df = spark.read.schema(validated_schema(raw_schema)).parquet(path)
    return df.where(F.col("outcome") == "valid").drop("outcome", "reasons")


def athlete_identity_conflicts(clean: DataFrame) -> DataFrame:
    """Athlete IDs recorded under several names or sexes.

    One row per non-NULL ID with two or more distinct non-NULL Names or Sexes:
    the counts, the alphabetically first and last Name (a bounded summary
    rather than the full list) and the number of entries.
    """
    out = clean.where(F.col("ID").isNotNull()).groupBy("ID").agg(
        F.count_distinct(F.col("Name")).alias("names"),
        F.count_distinct(F.col("Sex")).alias("sexes"),
        F.min("Name").alias("first_name"),
        F.max("Name").alias("last_name"),
        F.count(F.lit(1)).alias("entries"),
    )
    return out.where((F.col("names") > 1) | (F.col("sexes") > 1))


def athlete_identity_resolution(clean: DataFrame) -> DataFrame:
    """People recorded under several athlete IDs, with all their IDs.

    Two IDs are one person when they share name and sex and their birth years (Year - Age)
    are at most one apart; chains of such links count. Names are compared without regard
    to case and white space. Each ID is linked to the smallest one of its name, sex and
    birth year, and that to the smallest one of the next year, so the links number no more
    than the IDs' names even where thousands share one.
    """
    known = clean.where("ID IS NOT NULL AND Name IS NOT NULL AND Sex IS NOT NULL AND Year IS NOT NULL AND Age IS NOT NULL")
    person = ["name", "sex", "born"]
    named = known.select("ID", plain_name("Name").alias("name"), F.col("Sex").alias("sex"), (F.col("Year") - F.col("Age")).alias("born")).distinct()
    first = named.groupBy(*person).agg(F.min("ID").alias("first_id"), F.count(F.lit(1)).alias("holders"))
    same_year = named.join(first.where("holders > 1"), person).select(F.col("ID").alias("a"), F.col("first_id").alias("b"))
    by_birth = Window.partitionBy("name", "sex").orderBy("born")
    next_year = first.select(
        F.col("first_id").alias("a"),
        F.when(F.lead("born").over(by_birth) - F.col("born") == 1, F.lead("first_id").over(by_birth)).alias("b"),
    ).where("b IS NOT NULL")
    groups = connected_components(same_year.union(next_year))
    careers = known.groupBy("ID", "NOC").agg(F.min("Year").alias("first_year"), F.max("Year").alias("last_year"))
    return (
        careers.join(groups, careers["ID"] == groups["node"])
        .groupBy(F.col("component").alias("person_id"))
        .agg(
            F.sort_array(F.collect_set("ID")).alias("ids"),
            F.count_distinct("ID").alias("id_count"),
            F.count_distinct("NOC").alias("committees"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
        )
    )
