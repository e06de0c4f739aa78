"""Descriptive reports over the clean athlete-entry table.

Each report is a function of the clean DataFrame. Counting conventions:
entries are rows (a team event counts once per member row), athletes are
distinct non-NULL IDs, and a NULL key is a group of its own. Reports that
rank or order their groups sort on the measure with the grouping keys as
ascending tie-breakers, so the order is deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.operators.aggregate import (
    conditional_counts,
    count_by,
    histogram,
    mean_by,
    ratio,
    sort_by,
    top_k,
    unpivot_measures,
)
from podium.operators.profile import quantiles_by
from podium.operators.transform import where_in, where_present
from podium.sources.tables import query, redistribute

# The ten teams with the most entries in the athlete feed, the default list of
# the medal-mix report.
DEFAULT_TEAMS = [
    "United States", "Merlun", "Great Britain", "Brunonixdri", "Dridrilun",
    "Olrahal", "Kamer", "Lunselti", "Rosraquisel", "Brutelstanza",
]

MEASURES = ["Age", "Height", "Weight"]
DEFAULT_BIN_WIDTHS = {"Age": 5.0, "Height": 5.0, "Weight": 5.0}


def shared_names(clean: DataFrame) -> DataFrame:
    """Distinct athlete IDs behind each Name, most shared first."""
    out = count_by(clean, ["Name"], of="ID", distinct=True, alias="count")
    return sort_by(out, [("count", "desc")], ["Name"])


def medals_by_team(clean: DataFrame, ordered: bool = True) -> DataFrame:
    """Medal rows per Team; teams without medals show 0."""
    out = count_by(clean, ["Team"], of="Medal", alias="medal_count")
    return sort_by(out, [("medal_count", "desc")], ["Team"]) if ordered else out


def top_teams_by_medals(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k teams with most medals, ranked 1..k; ties go to the smaller Team."""
    return top_k(medals_by_team(clean, ordered=False), k, [("medal_count", "desc")], ["Team"])


def rows_in_team_list(clean: DataFrame, teams: Sequence[str] = DEFAULT_TEAMS) -> DataFrame:
    """Rows whose Team is exactly one of the listed names."""
    return where_in(clean, "Team", teams)


def medal_mix_for_teams(clean: DataFrame, teams: Sequence[str] = DEFAULT_TEAMS) -> DataFrame:
    """Medal rows by (Team, Medal) for the listed teams; a NULL-Medal pair shows 0."""
    out = count_by(rows_in_team_list(clean, teams), ["Team", "Medal"], of="Medal", alias="medal_count")
    return sort_by(out, [("medal_count", "desc")], ["Team", "Medal"])


def medals_by_year(clean: DataFrame) -> DataFrame:
    """Medal rows per (Year, Medal); both seasons of a year together."""
    out = count_by(where_present(clean, "Medal"), ["Year", "Medal"], of="Medal", alias="medal_count")
    return sort_by(out, [("Year", "asc")], ["Medal"])


def sport_sex_split(clean: DataFrame) -> DataFrame:
    """Men and women per Sport over distinct (ID, Name, Sex, Sport) tuples."""
    out = conditional_counts(
        clean,
        ["Sport"],
        {"male_count": F.col("Sex") == "M", "female_count": F.col("Sex") == "F"},
        distinct_on=["ID", "Name", "Sex", "Sport"],
    )
    return sort_by(out, [("male_count", "desc")], ["Sport"])


def sport_sex_ratio(clean: DataFrame) -> DataFrame:
    """sport_sex_split with female/male and male/female ratios (NULL on a zero divisor)."""
    split = sport_sex_split(clean)
    out = ratio(split, "female_count", "male_count", "female_male_ratio")
    return ratio(out, "male_count", "female_count", "male_female_ratio")


def medals_by_athlete(clean: DataFrame) -> DataFrame:
    """Medal rows per (Name, Medal); namesakes merge under one Name."""
    out = count_by(where_present(clean, "Medal"), ["Name", "Medal"], of="Medal", alias="medal_count")
    return sort_by(out, [("medal_count", "desc")], ["Name", "Medal"])


def teams_by_games(clean: DataFrame) -> DataFrame:
    """Distinct non-NULL Teams per Games."""
    out = count_by(clean, ["Games"], of="Team", distinct=True, alias="team_count")
    return sort_by(out, [("team_count", "desc")], ["Games"])


def events_by_games(clean: DataFrame) -> DataFrame:
    """Distinct non-NULL Events per Games."""
    out = count_by(clean, ["Games"], of="Event", distinct=True, alias="event_count")
    return sort_by(out, [("event_count", "desc")], ["Games"])


def athletes_by_year_season(clean: DataFrame) -> DataFrame:
    """Distinct athlete IDs per (Year, Season)."""
    out = count_by(clean, ["Year", "Season"], of="ID", distinct=True, alias="athlete_yearly_count")
    return sort_by(out, [("Year", "asc")], ["Season"])


def sports_by_year_season(clean: DataFrame) -> DataFrame:
    """Distinct Sports per (Year, Season)."""
    out = count_by(clean, ["Year", "Season"], of="Sport", distinct=True, alias="sports_yearly_count")
    return sort_by(out, [("Year", "asc")], ["Season"])


def entries_by_year_sex(clean: DataFrame) -> DataFrame:
    """Rows with a Sex per (Year, Sex): entries, not people."""
    out = count_by(clean, ["Year", "Sex"], of="Sex", alias="gender_yearly_count")
    return sort_by(out, [("Year", "asc")], ["Sex"])


def athletes_by_sex(clean: DataFrame) -> DataFrame:
    """Distinct athlete IDs per Sex."""
    return count_by(clean, ["Sex"], of="ID", distinct=True, alias="gender_count")


def physique_by_noc(clean: DataFrame) -> DataFrame:
    """Entry-weighted mean Age, Height and Weight per (NOC, Region)."""
    return mean_by(clean, ["NOC", "Region"], {"avg_age": "Age", "avg_height": "Height", "avg_weight": "Weight"})


def _measure_by_region_sex(clean: DataFrame, measure: str, alias: str) -> DataFrame:
    out = mean_by(clean, ["Region", "Sex"], {alias: measure})
    return sort_by(out, [(alias, "desc")], ["Region", "Sex"])


def age_by_region_sex(clean: DataFrame) -> DataFrame:
    """Mean entry Age per (Region, Sex), highest first."""
    return _measure_by_region_sex(clean, "Age", "avg_age")


def weight_by_region_sex(clean: DataFrame) -> DataFrame:
    """Mean entry Weight per (Region, Sex), highest first."""
    return _measure_by_region_sex(clean, "Weight", "avg_weight")


def height_by_region_sex(clean: DataFrame) -> DataFrame:
    """Mean entry Height per (Region, Sex), highest first."""
    return _measure_by_region_sex(clean, "Height", "avg_height")


def entries_by_sport_sex(clean: DataFrame) -> DataFrame:
    """Rows with a Sex per (Sport, Sex)."""
    out = count_by(clean, ["Sport", "Sex"], of="Sex", alias="gender_count")
    return sort_by(out, [("gender_count", "desc")], ["Sport", "Sex"])


def city_games_pairs(clean: DataFrame) -> DataFrame:
    """Distinct non-NULL Games per (City, Games) pair: 1 for any named Games."""
    out = count_by(clean, ["City", "Games"], of="Games", distinct=True, alias="game_count")
    return sort_by(out, [("game_count", "desc")], ["City", "Games"])


def cities_by_games(clean: DataFrame) -> DataFrame:
    """Distinct host Cities per Games; 2 or more flags a Games held in several cities."""
    out = count_by(clean, ["Games"], of="City", distinct=True, alias="city_count")
    return sort_by(out, [("city_count", "desc")], ["Games"])


def entries_by_name(clean: DataFrame) -> DataFrame:
    """Rows with a Games value per Name (entries, not distinct Games)."""
    out = count_by(clean, ["Name"], of="Games", alias="games_count")
    return sort_by(out, [("games_count", "asc")], ["Name"])


def entries_by_event(clean: DataFrame) -> DataFrame:
    """Rows per Event."""
    return count_by(clean, ["Event"], alias="count")


def repartitioned_event_counts(spark: SparkSession, clean: DataFrame, partitions: int = 4) -> DataFrame:
    """entries_by_event computed through SQL over a view spread across `partitions`."""
    return query(
        spark,
        "SELECT Event, COUNT(*) AS count FROM clean_entries GROUP BY Event",
        clean_entries=redistribute(clean, partitions),
    )


def measure_by_sex(clean: DataFrame) -> DataFrame:
    """Three rows per clean row: (measure, value as double, Sex); NULLs kept."""
    return unpivot_measures(clean, MEASURES, ["Sex"]).select("measure", "value", "Sex")


def measure_histogram(clean: DataFrame, widths: Mapping[str, float] = DEFAULT_BIN_WIDTHS) -> DataFrame:
    """Binned counts of Age, Height and Weight by Sex; bins are [start, start + width)."""
    return histogram(clean, widths, ["Sex"]).select("measure", "Sex", "bin_start", "count")


def medal_table_by_region(clean: DataFrame) -> DataFrame:
    """Gold, silver, bronze and total medal rows per Region."""
    out = clean.groupBy("Region").agg(
        F.count_if(F.col("Medal") == "Gold").alias("gold"),
        F.count_if(F.col("Medal") == "Silver").alias("silver"),
        F.count_if(F.col("Medal") == "Bronze").alias("bronze"),
        F.count(F.col("Medal")).alias("total"),
    )
    return sort_by(out, [("gold", "desc"), ("total", "desc")], ["Region"])


def medals_by_region_year(clean: DataFrame) -> DataFrame:
    """Entries, athletes, medals and golds per (Region, Year, Season)."""
    out = clean.groupBy("Region", "Year", "Season").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct(F.col("ID")).alias("athletes"),
        F.count(F.col("Medal")).alias("medals"),
        F.count_if(F.col("Medal") == "Gold").alias("golds"),
    )
    return sort_by(out, [("Year", "asc")], ["Season", "Region"])


def female_share_by_year(clean: DataFrame) -> DataFrame:
    """Share of women among distinct athletes and among entries per (Year, Season)."""
    female = F.col("Sex") == "F"
    out = clean.groupBy("Year", "Season").agg(
        F.count_distinct(F.col("ID")).alias("athletes"),
        F.count_distinct(F.when(female, F.col("ID"))).alias("female_athletes"),
        F.count(F.lit(1)).alias("entries"),
        F.count_if(female).alias("female_entries"),
    )
    out = ratio(out, "female_athletes", "athletes", "athlete_share")
    out = ratio(out, "female_entries", "entries", "entry_share")
    return sort_by(out, [("Year", "asc")], ["Season"])


def home_games_medals(clean: DataFrame) -> DataFrame:
    """Entries and medals per (Games, host Country), and those of home athletes.

    An entry is home when its Region equals the host Country exactly.
    """
    home = F.coalesce(F.col("Region") == F.col("Country"), F.lit(False))
    medal = F.col("Medal").isNotNull()
    out = where_present(clean, "Country").groupBy("Games", "Country").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(medal).alias("medals"),
        F.count_if(home).alias("home_entries"),
        F.count_if(home & medal).alias("home_medals"),
    )
    return sort_by(out, [("Games", "asc")], ["Country"])


def athlete_careers(clean: DataFrame) -> DataFrame:
    """Per athlete ID: names used, first and last year, Games, entries, medals, golds."""
    # One row per Name and Games first, so that the distinct counts copy those and not every entry.
    per_games = where_present(clean, "ID").groupBy("ID", "Name", "Games").agg(
        F.min("Year").alias("first_year"),
        F.max("Year").alias("last_year"),
        F.count(F.lit(1)).alias("entries"),
        F.count(F.col("Medal")).alias("medals"),
        F.count_if(F.col("Medal") == "Gold").alias("golds"),
    )
    return per_games.groupBy("ID").agg(
        F.count_distinct(F.col("Name")).alias("names"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.count_distinct(F.col("Games")).alias("games"),
        *(F.sum(c).alias(c) for c in ("entries", "medals", "golds")),
    )


def games_overview(clean: DataFrame) -> DataFrame:
    """One row per Games with entry, athlete, team, event, sport, city and medal counts."""
    out = clean.groupBy("Games").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct(F.col("ID")).alias("athletes"),
        F.count_distinct(F.col("Team")).alias("teams"),
        F.count_distinct(F.col("Event")).alias("events"),
        F.count_distinct(F.col("Sport")).alias("sports"),
        F.count_distinct(F.col("City")).alias("cities"),
        F.count(F.col("Medal")).alias("medals"),
    )
    return sort_by(out, [("Games", "asc")])


def measure_quantiles_by_sex(clean: DataFrame) -> DataFrame:
    """Quartiles (p25, p50, p75) and n of each measure per Sex."""
    long = unpivot_measures(clean, MEASURES, ["Sex"])
    return quantiles_by(long, "value", ["measure", "Sex"], {"p25": 0.25, "p50": 0.5, "p75": 0.75})


def medal_trend_by_region(clean: DataFrame) -> DataFrame:
    """Each region's share of the year's medal rows and its change since the
    region's previous medal year.

    Medal rows are first counted per (Region, Year), so the window functions
    run over one row per region and year, never over entries. Rows without a
    Year are left out; a NULL Region is a region of its own.
    """
    per_year = (
        where_present(where_present(clean, "Medal"), "Year")
        .groupBy("Region", "Year")
        .agg(F.count(F.lit(1)).alias("medals"))
    )
    year_total = F.sum("medals").over(Window.partitionBy("Year"))
    shares = per_year.withColumn("share", F.col("medals") / year_total)
    previous = F.lag("share").over(Window.partitionBy("Region").orderBy("Year"))
    out = shares.withColumn("previous_share", previous).withColumn(
        "share_change", F.col("share") - F.col("previous_share")
    )
    return sort_by(out.select("Region", "Year", "medals", "share", "previous_share", "share_change"),
                   [("Year", "asc")], ["Region"])


def medals_per_athlete_distribution(clean: DataFrame) -> DataFrame:
    """How many athletes won 0, 1, 2, ... medal rows, per Sex and Season.

    Medal rows are first counted per (ID, Sex, Season) for non-NULL IDs, then
    athletes are counted per (Sex, Season, medals). Both steps aggregate on
    the map side before they shuffle.
    """
    per_athlete = (
        where_present(clean, "ID")
        .groupBy("ID", "Sex", "Season")
        .agg(F.count(F.col("Medal")).alias("medals"))
    )
    out = per_athlete.groupBy("Sex", "Season", "medals").agg(F.count(F.lit(1)).alias("athletes"))
    return sort_by(out, [("medals", "asc")], ["Sex", "Season"])


def repeat_medalists_by_sport(clean: DataFrame) -> DataFrame:
    """Per Sport, athletes with medal rows at two or more Games, and the span of
    years between their first and last medal.

    Medal rows are reduced per (Sport, ID) first (distinct Games, first and
    last medal year), then summarised per Sport.
    """
    per_athlete = (
        where_present(where_present(clean, "Medal"), "ID")
        .groupBy("Sport", "ID")
        .agg(
            F.count_distinct(F.col("Games")).alias("medal_games"),
            (F.max("Year") - F.min("Year")).alias("span"),
        )
        .where(F.col("medal_games") >= 2)
    )
    out = per_athlete.groupBy("Sport").agg(
        F.count(F.lit(1)).alias("repeat_medalists"),
        F.avg("span").alias("avg_span_years"),
        F.max("span").alias("max_span_years"),
    )
    return sort_by(out, [("repeat_medalists", "desc")], ["Sport"])


def host_advantage_by_games(clean: DataFrame) -> DataFrame:
    """Medal rate of home athletes per (Games, host Country), against that of the same
    committees at all other Games.

    An entry is home when its Region equals the host Country exactly. One aggregation
    counts entries per Games, Country and committee; both rates come from those counts.
    The rate elsewhere is NULL for committees without entries at other Games.
    """
    medal = F.col("Medal").isNotNull()
    home = F.coalesce(F.col("Region") == F.col("Country"), F.lit(False))
    counts = clean.groupBy("Games", "Country", "NOC").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.col("Medal")).alias("medals"),
        F.count_if(home).alias("home_entries"),
        F.count_if(home & medal).alias("home_medals"),
    )
    ever, here = Window.partitionBy("NOC"), Window.partitionBy("NOC", "Games")
    elsewhere = {
        f"other_{c}": F.when(F.col("NOC").isNotNull(), F.sum(c).over(ever) - F.sum(c).over(here)).otherwise(0)
        for c in ("entries", "medals")
    }
    summed = ["home_entries", "home_medals", "other_entries", "other_medals"]
    out = (
        counts.withColumns(elsewhere)
        .where("home_entries > 0")
        .groupBy("Games", "Country")
        .agg(*[F.sum(c).alias(c) for c in summed])
        .transform(ratio, "home_medals", "home_entries", "home_rate")
        .transform(ratio, "other_medals", "other_entries", "other_rate")
        .withColumn("advantage", F.col("home_rate") - F.col("other_rate"))
    )
    columns = ["home_entries", "home_medals", "home_rate", "other_entries", "other_medals", "other_rate", "advantage"]
    return sort_by(out.select("Games", "Country", *columns), [("Games", "asc")], ["Country"])


def medal_standings_by_games(clean: DataFrame) -> DataFrame:
    """The medal table of each Games: committees ranked by gold, then silver, then bronze.

    All members of a team share one medal. Equal committees share a rank. Rows without a
    committee, or with a Medal of another name, don't count.
    """
    medals = where_in(where_present(clean, "NOC"), "Medal", ["Gold", "Silver", "Bronze"])
    medals = medals.select("Games", "Event", "NOC", "Team", "Medal").distinct()
    table = medals.groupBy("Games", "NOC").agg(
        F.count_if(F.col("Medal") == "Gold").alias("gold"),
        F.count_if(F.col("Medal") == "Silver").alias("silver"),
        F.count_if(F.col("Medal") == "Bronze").alias("bronze"),
        F.count(F.lit(1)).alias("total"),
    )
    standing = Window.partitionBy("Games").orderBy(F.desc("gold"), F.desc("silver"), F.desc("bronze"))
    out = table.select("Games", "NOC", F.rank().over(standing).cast("long").alias("rank"), "gold", "silver", "bronze", "total")
    return sort_by(out, [("Games", "asc"), ("rank", "asc")], ["NOC"])


def event_programme_changes(clean: DataFrame) -> DataFrame:
    """Events that were new, returned or were dropped at each Games of a Season.

    A Games is compared with the one before it in its Season, in order of name, which
    begins with the year. `last_held` is the latest earlier Games that held the event.
    The windows run over one row per Season, Games and Event, never over entries.
    """
    held = clean.select("Season", "Games", "Event").dropna().distinct()
    in_season = Window.partitionBy("Season").orderBy("Games")
    games = held.select("Season", "Games").distinct().select(
        "Season", "Games", F.row_number().over(in_season).alias("number"), F.lead("Games").over(in_season).alias("next_games")
    )
    of_event = Window.partitionBy("Season", "Event").orderBy("Games")
    runs = held.join(games, ["Season", "Games"]).select(
        "*",
        F.lag("Games").over(of_event).alias("last_held"),
        (F.col("number") - F.lag("number").over(of_event)).alias("since"),
        (F.lead("number").over(of_event) - F.col("number")).alias("until"),
    )
    begun = runs.where("number > 1 AND (since IS NULL OR since > 1)").select(
        "Season", "Games", "Event", F.when(F.col("since").isNull(), "new").otherwise("returned").alias("change"), "last_held"
    )
    dropped = runs.where("next_games IS NOT NULL AND (until IS NULL OR until > 1)").select(
        "Season", F.col("next_games").alias("Games"), "Event", F.lit("dropped").alias("change"), F.col("Games").alias("last_held")
    )
    return sort_by(begun.unionByName(dropped), [("Season", "asc"), ("Games", "asc")], ["Event"])
