"""Runnable jobs: each reads the Parquet inputs in a source folder and returns a DataFrame.

Every function takes (spark, source_dir). Stage jobs build their stage from
the raw inputs; reports read the clean table, which is curated once per
application and stored under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import schemas
from podium.functions.columns import composite_key as composite_key_expr
from podium.operators import profile
from podium.operators.transform import distinct_values, where_equal, where_present
from podium.plans import analysis, athletes, histories, quality, ratings, reports, warehouse
from podium.plans.curation import curate_source, read_inputs
from podium.plans.job import (
    clean_stored_table,
    run_curation,
    store_named_curation,
    stored_clean,
    stored_row_counts,
    stored_stages,
)
from podium.sources.tables import read_csv, save_table, scratch_path, stable_path, write_csv

DEFAULT_ATHLETE_ID = 704


# Curation stages -----------------------------------------------------------

def typed_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw entries with Age, Height (int) and Weight (double) typed strictly."""
    return curate_source(spark, source_dir).typed


def host_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (City, Country) host pairs with a known Country."""
    return curate_source(spark, source_dir).host_dim


def enriched_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed entries joined to region and notes, and to host Country."""
    return curate_source(spark, source_dir).enriched


def curated_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 18 curated columns, recoded, duplicates kept."""
    return curate_source(spark, source_dir).curated


def deduplicated_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct curated rows, before sentinel cleaning."""
    return curate_source(spark, source_dir).deduplicated


def clean_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The analysis table: deduplicated rows with Medal and Region 'NA' as NULL."""
    return curate_source(spark, source_dir).clean


def curated_clean_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated rows, duplicates kept, with Medal and Region 'NA' as NULL."""
    return curate_source(spark, source_dir).curated_clean


# Stored tables ---------------------------------------------------------------

def athlete_curation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the stored curation job, replacing its earlier tables; return the stored clean table."""
    paths = run_curation(spark, source_dir, stable_path(spark, "curation", source_dir))
    return spark.read.parquet(paths["deduplicated"])


def stored_sentinel_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the curated table, clean its sentinels in place and read it back."""
    path = scratch_path(spark, "curated")
    save_table(curate_source(spark, source_dir).curated, path)
    return clean_stored_table(spark, path)


def curation_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop the job after the curated table's cleaning, rerun it, count the stored tables."""
    root = scratch_path(spark, "curation")
    run_curation(spark, source_dir, root, stop_after="clean_curated")
    paths = run_curation(spark, source_dir, root)
    return stored_row_counts(spark, paths)


def clean_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the clean table as a headed CSV folder, replacing the last export, and read it back."""
    path = stable_path(spark, "clean-csv", source_dir)
    write_csv(stored_clean(spark, source_dir), path)
    return read_csv(spark, path, schemas.CURATED)


def named_table_curation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the curation's tables by name, clean two of them by name, and count all by name."""
    return store_named_curation(spark, source_dir, stable_path(spark, "named", source_dir))


# Row selections ------------------------------------------------------------

def rows_for_athlete(spark: SparkSession, source_dir: str, athlete_id: int = DEFAULT_ATHLETE_ID) -> DataFrame:
    """Curated rows of one athlete ID, duplicates kept; the filter reaches the scan of the raw entries."""
    return where_equal(curate_source(spark, source_dir).curated, "ID", athlete_id)


def rows_with_sentinel_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated rows whose Region is still the text 'NA'."""
    return where_equal(stored_stages(spark, source_dir).deduplicated, "Region", "NA")


def rows_with_notes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean rows carrying a committee note."""
    return where_present(stored_clean(spark, source_dir), "Notes")


def rows_in_team_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean rows of the ten listed teams."""
    return reports.rows_in_team_list(stored_clean(spark, source_dir))


def measure_by_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    """(measure, value, Sex) for every clean row and measure."""
    return reports.measure_by_sex(stored_clean(spark, source_dir))


def composite_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw entries' ID and NOC with the ID_NOC key."""
    raw, _, _ = read_inputs(spark, source_dir)
    return raw.select("ID", "NOC", composite_key_expr(["ID", "NOC"], "_").alias("ID_NOC"))


def distinct_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct City values written in the raw entries."""
    raw, _, _ = read_inputs(spark, source_dir)
    return distinct_values(raw, ["City"])


def duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """One copy of each curated row repeated with a non-NULL ID."""
    return quality.duplicate_rows(stored_stages(spark, source_dir).curated)


# Profiles and checks ---------------------------------------------------------

def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the inputs and every curation stage."""
    return quality.table_row_counts(stored_stages(spark, source_dir))


def column_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name, type, position and non-NULL count of each clean column."""
    return profile.column_report(stored_clean(spark, source_dir))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs per column, curated and deduplicated."""
    return quality.null_profile(stored_stages(spark, source_dir))


def empty_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL-or-empty per column, curated and deduplicated."""
    return quality.empty_profile(stored_stages(spark, source_dir))


def sentinel_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL-or-'NA' per column of the deduplicated stage."""
    return quality.sentinel_profile(stored_stages(spark, source_dir))


def medal_nulls_after_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL Medals after cleaning, curated and deduplicated."""
    return quality.medal_nulls_after_cleaning(stored_stages(spark, source_dir))


def distinct_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact cardinalities of 14 columns, with and without deduplication."""
    return quality.distinct_profile(stored_stages(spark, source_dir))


def approx_distinct_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog cardinalities of the 14 profiled columns of clean."""
    est = profile.approx_distinct_counts(stored_clean(spark, source_dir), quality.DISTINCT_PROFILE_COLUMNS)
    return est.select(F.lit("clean").alias("stage"), *est.columns)


def range_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Min and max of Year, Age, Height and Weight in clean."""
    return quality.range_profile(stored_clean(spark, source_dir))


def summary_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of each numeric clean column."""
    return profile.summarize(stored_clean(spark, source_dir))


def host_city_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host cities mapped to two or more countries, with the raw entries they touch."""
    c = curate_source(spark, source_dir)
    return quality.host_city_conflicts(c.host_dim, c.raw)


def unmatched_lookup_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw NOC and City values missing from their lookups."""
    c = curate_source(spark, source_dir)
    return quality.unmatched_lookup_keys(c.raw, c.regions, c.host_dim)


def entry_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate raw entries; store valid and quarantined rows; return the quarantine."""
    raw, _, _ = read_inputs(spark, source_dir)
    path = scratch_path(spark, "validation")
    quality.store_validated(raw, path)
    return quality.read_quarantine(spark, path, raw.schema)


def curation_invariants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass/fail verdict for each quality law of the curation."""
    stages = stored_stages(spark, source_dir)
    return quality.curation_invariants(stages, stages.clean, spark)


# Reports ---------------------------------------------------------------------

def shared_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct athlete IDs behind each Name, most shared first."""
    return reports.shared_names(stored_clean(spark, source_dir))


def medals_by_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """Medal rows per Team; teams without medals show 0."""
    return reports.medals_by_team(stored_clean(spark, source_dir))


def top_teams_by_medals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The k teams with most medals, ranked 1..k; ties go to the smaller Team."""
    return reports.top_teams_by_medals(stored_clean(spark, source_dir))


def medal_mix_for_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Medal rows by (Team, Medal) for the listed teams; a NULL-Medal pair shows 0."""
    return reports.medal_mix_for_teams(stored_clean(spark, source_dir))


def medals_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Medal rows per (Year, Medal); both seasons of a year together."""
    return reports.medals_by_year(stored_clean(spark, source_dir))


def sport_sex_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Men and women per Sport over distinct (ID, Name, Sex, Sport) tuples."""
    return reports.sport_sex_split(stored_clean(spark, source_dir))


def sport_sex_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """sport_sex_split with female/male and male/female ratios (NULL on a zero divisor)."""
    return reports.sport_sex_ratio(stored_clean(spark, source_dir))


def medals_by_athlete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Medal rows per (Name, Medal); namesakes merge under one Name."""
    return reports.medals_by_athlete(stored_clean(spark, source_dir))


def teams_by_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-NULL Teams per Games."""
    return reports.teams_by_games(stored_clean(spark, source_dir))


def events_by_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-NULL Events per Games."""
    return reports.events_by_games(stored_clean(spark, source_dir))


def athletes_by_year_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct athlete IDs per (Year, Season)."""
    return reports.athletes_by_year_season(stored_clean(spark, source_dir))


def sports_by_year_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct Sports per (Year, Season)."""
    return reports.sports_by_year_season(stored_clean(spark, source_dir))


def entries_by_year_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with a Sex per (Year, Sex): entries, not people."""
    return reports.entries_by_year_sex(stored_clean(spark, source_dir))


def athletes_by_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct athlete IDs per Sex."""
    return reports.athletes_by_sex(stored_clean(spark, source_dir))


def physique_by_noc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entry-weighted mean Age, Height and Weight per (NOC, Region)."""
    return reports.physique_by_noc(stored_clean(spark, source_dir))


def age_by_region_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean entry Age per (Region, Sex), highest first."""
    return reports.age_by_region_sex(stored_clean(spark, source_dir))


def weight_by_region_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean entry Weight per (Region, Sex), highest first."""
    return reports.weight_by_region_sex(stored_clean(spark, source_dir))


def height_by_region_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean entry Height per (Region, Sex), highest first."""
    return reports.height_by_region_sex(stored_clean(spark, source_dir))


def entries_by_sport_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with a Sex per (Sport, Sex)."""
    return reports.entries_by_sport_sex(stored_clean(spark, source_dir))


def city_games_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-NULL Games per (City, Games) pair: 1 for any named Games."""
    return reports.city_games_pairs(stored_clean(spark, source_dir))


def cities_by_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct host Cities per Games; 2 or more flags a Games held in several cities."""
    return reports.cities_by_games(stored_clean(spark, source_dir))


def entries_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with a Games value per Name (entries, not distinct Games)."""
    return reports.entries_by_name(stored_clean(spark, source_dir))


def entries_by_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per Event."""
    return reports.entries_by_event(stored_clean(spark, source_dir))


def measure_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Binned counts of Age, Height and Weight by Sex; bins are [start, start + width)."""
    return reports.measure_histogram(stored_clean(spark, source_dir))


def medal_table_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold, silver, bronze and total medal rows per Region."""
    return reports.medal_table_by_region(stored_clean(spark, source_dir))


def medals_by_region_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries, athletes, medals and golds per (Region, Year, Season)."""
    return reports.medals_by_region_year(stored_clean(spark, source_dir))


def female_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of women among distinct athletes and among entries per (Year, Season)."""
    return reports.female_share_by_year(stored_clean(spark, source_dir))


def home_games_medals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries and medals per (Games, host Country), and those of home athletes."""
    return reports.home_games_medals(stored_clean(spark, source_dir))


def athlete_careers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per athlete ID: names used, first and last year, Games, entries, medals, golds."""
    return reports.athlete_careers(stored_clean(spark, source_dir))


def games_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per Games with entry, athlete, team, event, sport, city and medal counts."""
    return reports.games_overview(stored_clean(spark, source_dir))


def repartitioned_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event counts via SQL over a four-partition view of clean."""
    return reports.repartitioned_event_counts(spark, stored_clean(spark, source_dir), 4)


def measure_quantiles_by_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartiles of Age, Height and Weight per Sex."""
    return reports.measure_quantiles_by_sex(stored_clean(spark, source_dir))


# Tests and models ----------------------------------------------------------------

def height_sex_welch_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sport, Welch's t test of men's against women's height."""
    return analysis.height_sex_welch_test(stored_clean(spark, source_dir))


def medalist_age_welch_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sport, Welch's t test of medal entries' age against the others'."""
    return analysis.medalist_age_welch_test(stored_clean(spark, source_dir))


def medal_sex_chi_square(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sport, chi-square test of sex against winning a medal."""
    return analysis.medal_sex_chi_square(stored_clean(spark, source_dir))


def height_weight_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sport and sex, the correlation of height and weight."""
    return analysis.height_weight_correlation(stored_clean(spark, source_dir))


def physique_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight (height, weight) clusters of clean entries at a k-means fixed point."""
    return analysis.physique_clusters(stored_clean(spark, source_dir), 8)


def medal_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the medal model on 80% of athletes and score every clean entry."""
    _, scored = analysis.medal_propensity_model(stored_clean(spark, source_dir))
    return scored


def missing_measure_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean entries with missing Height and Weight filled from their group's model."""
    return analysis.missing_measure_imputation(stored_clean(spark, source_dir))


def partition_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-empty partitions and rows of the stored clean table as it lies."""
    return profile.partition_profile(stored_clean(spark, source_dir))


def athlete_identity_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Athlete IDs recorded under several names or sexes in the clean table."""
    return quality.athlete_identity_conflicts(stored_clean(spark, source_dir))


def medal_propensity_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted against observed medal rates per decile of held-out predictions."""
    return analysis.medal_propensity_calibration(stored_clean(spark, source_dir))


def imputation_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out error of the height imputation per sex and sport, with a group-mean baseline."""
    return analysis.imputation_accuracy(stored_clean(spark, source_dir))


def medal_trend_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each region's share of a year's medals and its change since its previous medal year."""
    return reports.medal_trend_by_region(stored_clean(spark, source_dir))


def medals_per_athlete_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Athletes per number of medal rows won, per sex and season."""
    return reports.medals_per_athlete_distribution(stored_clean(spark, source_dir))


def repeat_medalists_by_sport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sport, athletes with medals at two or more Games and their medal-year span."""
    return reports.repeat_medalists_by_sport(stored_clean(spark, source_dir))


def host_advantage_by_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home athletes' medal rate per Games against the same committees' rate at other Games."""
    return reports.host_advantage_by_games(stored_clean(spark, source_dir))


def medal_standings_by_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """The medal table of each Games, with a team's medal counted once."""
    return reports.medal_standings_by_games(stored_clean(spark, source_dir))


def event_programme_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events that were new, returned or were dropped at each Games of a season."""
    return reports.event_programme_changes(stored_clean(spark, source_dir))


def athlete_identity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """People recorded under several athlete IDs."""
    return quality.athlete_identity_resolution(stored_clean(spark, source_dir))


def medal_forecast_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast and actual medals of each region at the latest Games."""
    return analysis.medal_forecast_by_region(stored_clean(spark, source_dir))


def misspelled_athlete_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names one or two letters apart that may belong to one person."""
    return athletes.misspelled_athlete_names(stored_clean(spark, source_dir))


def career_survival_by_sport(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long careers last in each sport, open ones allowed for."""
    return athletes.career_survival_by_sport(stored_clean(spark, source_dir))


def events_entered_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets of events that the same athletes enter at one Games."""
    return athletes.events_entered_together(stored_clean(spark, source_dir))


def column_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the clean table that determine others."""
    return athletes.column_dependencies(stored_clean(spark, source_dir))


def entry_history_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean entries with what was known of athlete and committee in earlier years."""
    return histories.entry_history_features(stored_clean(spark, source_dir))


def implausible_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ages, heights and weights far outside what is usual for the sport and sex."""
    return histories.implausible_measures(stored_clean(spark, source_dir))


def host_country_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """The one host country of every Games city, and which lookup found it."""
    entries, _, hosts = read_inputs(spark, source_dir)
    return histories.host_country_resolution(entries, hosts)


def warehouse_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean entries read back from stored entry and dimension tables, with their keys."""
    root = stable_path(spark, "warehouse", source_dir)
    warehouse.store_model(stored_clean(spark, source_dir), root)
    return warehouse.read_model(spark, root)


def committee_strength_by_sport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings of the committees in each sport, from who beat whom."""
    return ratings.committee_strength_by_sport(stored_clean(spark, source_dir))
