"""Hand-made edge cases of the curation stages and reports."""

from pyspark.sql import functions as F

from podium import schemas
from podium.plans import quality, reports
from podium.plans.curation import curate

RAW_COLUMNS = [f.name for f in schemas.ATHLETE_EVENTS.fields]


def entry(**kw):
    base = dict(
        ID=1, Name="Ana Lo", Sex="F", Age="25", Height="170", Weight="60", Team="Team A", NOC="AAA",
        Games="2000 Summer", Year=2000, Season="Summer", City="Alpha", Sport="Rowing",
        Event="Rowing Women's Eights", Medal="NA",
    )
    base.update(kw)
    return tuple(base[c] for c in RAW_COLUMNS)


def inputs(spark, rows, regions=None, hosts=None):
    raw = spark.createDataFrame(rows, schemas.ATHLETE_EVENTS)
    regions = spark.createDataFrame(
        regions
        if regions is not None
        else [("AAA", "Aland", None), ("USA", "USA", None), ("GBR", "UK", "note"), ("TUV", "NA", "Tuvalu")],
        schemas.NOC_REGIONS,
    )
    hosts = spark.createDataFrame(
        hosts if hosts is not None else [("Alpha", "Aland", "Europe", "I", "-", 2000, "1 May", "2 May")],
        schemas.HOST_CITIES,
    )
    return curate(raw, regions, hosts)


def test_typing_is_strict(spark):
    # Measures written as a raw feed would; values are made up for the test.
    rows = [
        entry(Age=" 25 ", Height="170.0", Weight="72.5"),
        entry(Age="+7", Height="NA", Weight=" 72.5"),
        entry(Age="", Height="1e2", Weight="n/a"),
        entry(Age="25.0", Height="2147483648", Weight="NaN"),
        entry(Age=None, Height="-3", Weight="100"),
    ]
    got = [(r.Age, r.Height, r.Weight) for r in inputs(spark, rows).typed.collect()]
    assert got == [(25, None, 72.5), (7, None, 72.5), (None, None, None), (None, None, None), (None, -3, 100.0)]


def test_null_noc_kept_unmatched(spark):
    c = inputs(spark, [entry(NOC=None)])
    row = c.curated.collect()[0]
    assert row.NOC is None and row.Region is None and row.Notes is None
    assert c.enriched.count() == 1


def test_city_with_two_countries_fans_out(spark):
    hosts = [
        ("Alpha", "Aland", None, None, None, None, None, None),
        ("Alpha", "West Aland", None, None, None, None, None, None),
        ("Alpha", "Aland", None, None, None, None, None, None),
        ("Beta", None, None, None, None, None, None, None),
    ]
    c = inputs(spark, [entry(), entry(City="Beta")], hosts=hosts)
    assert c.host_dim.count() == 2
    assert sorted((r.City, r.Country) for r in c.curated.collect()) == [
        ("Alpha", "Aland"), ("Alpha", "West Aland"), ("Beta", None)
    ]
    counts = {r.table_name: r.row_count for r in quality.table_row_counts(c).collect()}
    assert counts["athlete_events"] == 2 and counts["enriched"] == 3


def test_region_rules_first_match_wins(spark):
    rows = [
        entry(NOC="SGP", Team="Tuvalu"),
        entry(NOC="USA"),
        entry(NOC="GBR"),
        entry(NOC="TUV", Team="Tuvalu"),
        entry(NOC="TUV", Team="Other"),
    ]
    got = [r.Region for r in inputs(spark, rows).curated.collect()]
    assert got == ["Singapore", "United States", "United Kingdom", "Tuvalu", "NA"]


def test_country_recode(spark):
    hosts = [("Alpha", "Yugoslavia", None, None, None, None, None, None)]
    assert inputs(spark, [entry()], hosts=hosts).curated.collect()[0].Country == "Serbia"


def test_na_and_null_medal_rows_both_survive_cleaning(spark):
    c = inputs(spark, [entry(Medal="NA"), entry(Medal=None), entry(Medal="NA")])
    assert c.deduplicated.count() == 2
    clean = c.clean.collect()
    assert len(clean) == 2 and all(r.Medal is None for r in clean)


def test_duplicates_ignore_null_ids(spark):
    c = inputs(spark, [entry(ID=None), entry(ID=None), entry(ID=5), entry(ID=5), entry(ID=6)])
    dups = quality.duplicate_rows(c.curated).collect()
    assert [r.ID for r in dups] == [5]
    assert c.deduplicated.count() == 3
    assert quality.duplicate_rows(c.deduplicated).count() == 0


def test_missing_profiles_overlap(spark):
    rows = [entry(Team=None, Age=None), entry(Team=""), entry(Team="NA"), entry(Team="x", Age="1")]
    c = inputs(spark, rows)
    nulls = quality.null_profile(c).where("stage = 'curated'").collect()[0]
    empties = quality.empty_profile(c).where("stage = 'curated'").collect()[0]
    sentinels = quality.sentinel_profile(c).collect()[0]
    assert (nulls.Team, empties.Team, sentinels.Team) == (1, 2, 2)
    # Integer column holding a value and a NULL: text comparisons count only the NULL.
    assert (nulls.Age, empties.Age, sentinels.Age) == (1, 1, 1)


def test_empty_table_profiles_give_zeros(spark):
    c = inputs(spark, [])
    row = quality.null_profile(c).where("stage = 'curated'").collect()[0]
    assert all(row[col] == 0 for col in schemas.CURATED_COLUMNS)
    assert reports.medals_by_team(c.clean).count() == 0
    assert quality.distinct_profile(c).collect()[0].IDs == 0


def test_weight_range_and_mean(spark):
    c = inputs(spark, [entry(ID=1, Weight="72.5"), entry(ID=2, Weight="100"), entry(ID=3, Weight="NA")])
    r = quality.range_profile(c.clean).collect()[0]
    assert (r.min_weight, r.max_weight) == (72.5, 100.0)
    mean = c.clean.agg(F.avg("Weight")).collect()[0][0]
    assert mean == 86.25


def test_team_without_medals(spark):
    c = inputs(spark, [entry(Team="Kamer", Medal="NA"), entry(Team="Olrahal", Medal="Gold")])
    by_team = {r.Team: r.medal_count for r in reports.medals_by_team(c.clean).collect()}
    assert by_team == {"Kamer": 0, "Olrahal": 1}
    mix = {(r.Team, r.Medal): r.medal_count for r in reports.medal_mix_for_teams(c.clean).collect()}
    assert mix == {("Kamer", None): 0, ("Olrahal", "Gold"): 1}


def test_single_sex_sport_ratio(spark):
    c = inputs(spark, [entry(ID=1, Sport="Synchro"), entry(ID=2, Sport="Synchro")])
    r = reports.sport_sex_ratio(c.clean).collect()[0]
    assert (r.male_count, r.female_count, r.female_male_ratio, r.male_female_ratio) == (0, 2, None, 0.0)


def test_entries_are_not_people(spark):
    rows = [entry(Event=f"Rowing Women's {e}") for e in ("Eights", "Pairs", "Fours")]
    clean = inputs(spark, rows).clean
    assert reports.athletes_by_year_season(clean).collect()[0].athlete_yearly_count == 1
    assert reports.entries_by_year_sex(clean).collect()[0].gender_yearly_count == 3
    assert reports.entries_by_name(clean).collect()[0].games_count == 3


def test_null_mean_sorts_last(spark):
    rows = [entry(NOC="AAA", Age=None), entry(NOC="USA", Age="30")]
    out = reports.age_by_region_sex(inputs(spark, rows).clean).collect()
    assert [r.avg_age for r in out] == [30.0, None]


def test_games_in_two_cities(spark):
    hosts = [
        ("Alpha", "Aland", None, None, None, None, None, None),
        ("Beta", "Bland", None, None, None, None, None, None),
    ]
    clean = inputs(spark, [entry(City="Alpha"), entry(City="Beta", ID=2)], hosts=hosts).clean
    assert [r.game_count for r in reports.city_games_pairs(clean).collect()] == [1, 1]
    assert reports.cities_by_games(clean).collect()[0].city_count == 2


def test_top_k_tie_keeps_smaller_team(spark):
    rows = [entry(ID=i, Team=f"T{i:02d}", Medal="Gold") for i in range(12)]
    top = reports.top_teams_by_medals(inputs(spark, rows).clean).collect()
    assert [r.Team for r in top] == [f"T{i:02d}" for i in range(10)]
    assert [r.rank for r in top] == list(range(1, 11))


def test_top_k_puts_null_team_last(spark):
    rows = [entry(ID=1, Team=None, Medal="Gold"), entry(ID=2, Team="Zed", Medal="Gold")]
    assert [r.Team for r in reports.top_teams_by_medals(inputs(spark, rows).clean).collect()] == ["Zed", None]


def test_summary_single_value_has_no_stddev(spark):
    from podium.operators.profile import summarize

    r = {x.col_name: x for x in summarize(inputs(spark, [entry()]).clean).collect()}
    assert r["Age"].stddev is None and r["Age"]["count"] == 1 and r["Age"].mean == 25.0


def test_composite_key_null_parts(spark):
    from podium.functions.columns import composite_key

    df = spark.createDataFrame([(704, "USA"), (704, ""), (None, "USA"), (5, None)], "ID bigint, NOC string")
    got = [r[0] for r in df.select(composite_key(["ID", "NOC"])).collect()]
    assert got == ["704_USA", "704_", None, None]


def test_entry_validation_reasons(spark):
    from pyspark.sql import functions as F

    rows = [
        entry(),
        entry(ID=None, NOC=None, Sex="m", Age="2x", Height="NA", Weight="n/a"),
        entry(Games="2000 Winter"),
        entry(Year=None),
    ]
    raw = spark.createDataFrame(rows, schemas.ATHLETE_EVENTS)
    got = [r.reasons for r in quality.entry_validation(raw).orderBy(F.col("Games"), F.col("Year")).collect()]
    assert sorted(got) == sorted([
        ["bad_age", "bad_sex", "bad_weight", "missing_id", "missing_noc"],
        ["games_mismatch"],
        ["games_mismatch"],
    ])


def test_curation_invariants_hold(spark):
    c = inputs(spark, [entry(), entry(), entry(ID=2, Medal="Gold")])
    verdicts = {r.invariant: r.holds for r in quality.curation_invariants(c, c.clean, spark).collect()}
    assert len(verdicts) == 10 and all(verdicts.values())


def test_curation_invariants_report_failures(spark):
    hosts = [
        ("Alpha", "Aland", None, None, None, None, None, None),
        ("Alpha", "West Aland", None, None, None, None, None, None),
    ]
    c = inputs(spark, [entry()], hosts=hosts)
    verdicts = {r.invariant: r.holds for r in quality.curation_invariants(c, c.clean, spark).collect()}
    assert verdicts["joined_equals_facts"] is False
    assert verdicts["curated_equals_joined"] is True


def test_host_city_conflicts(spark):
    hosts = [
        ("Alpha", "West Aland", None, None, None, None, None, None),
        ("Alpha", "Aland", None, None, None, None, None, None),
        ("Beta", "Bland", None, None, None, None, None, None),
    ]
    c = inputs(spark, [entry(), entry()], hosts=hosts)
    rows = quality.host_city_conflicts(c.host_dim, c.raw).collect()
    assert [(r.City, r.countries, r.country_count, r.fact_rows) for r in rows] == [
        ("Alpha", ["Aland", "West Aland"], 2, 2)
    ]


def test_unmatched_lookup_keys(spark):
    c = inputs(spark, [entry(NOC="SGP"), entry(NOC=None), entry(City="Lake Alpha"), entry()])
    got = {(r.lookup, r.key_value): r.fact_rows for r in quality.unmatched_lookup_keys(c.raw, c.regions, c.host_dim).collect()}
    assert got == {("noc_regions", "SGP"): 1, ("noc_regions", None): 1, ("host_cities", "Lake Alpha"): 1}


def test_measure_histogram_bins(spark):
    rows = [entry(ID=1, Age="24", Height="170", Weight="60"), entry(ID=2, Age="25", Height=None, Weight="64.5")]
    out = {(r.measure, r.bin_start): r["count"] for r in reports.measure_histogram(inputs(spark, rows).clean).collect()}
    assert out == {("Age", 20.0): 1, ("Age", 25.0): 1, ("Height", 170.0): 1, ("Weight", 60.0): 2}
