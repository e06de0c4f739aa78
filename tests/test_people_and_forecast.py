"""Identity resolution, medal forecast and the medal model, against brute force and planted signals."""

import random

from pyspark.sql import functions as F

from podium import schemas
from podium.plans import analysis, jobs, quality
from tests.conftest import data_dir

COLUMNS = schemas.CURATED_COLUMNS


def entry(**values):
    base = dict.fromkeys(COLUMNS) | dict(ID=1, Name="Ana Lo", Sex="F", Age=20, Games="2000 Summer", Year=2000, Season="Summer", NOC="AAA", Sport="Rowing", Event="Eights", City="Alpha")
    return tuple((base | values)[c] for c in COLUMNS)


def people_by_brute_force(rows):
    seen = [(r.ID, " ".join(r.Name.lower().split()), r.Sex, r.Year - r.Age) for r in rows if None not in (r.ID, r.Sex, r.Year, r.Age)]
    group = {i: {i} for i, *_ in seen}
    for i, name, sex, born in set(seen):
        for j, other, other_sex, other_born in set(seen):
            if name == other and sex == other_sex and abs(born - other_born) <= 1 and group[i] is not group[j]:
                group[i] |= group[j]
                for k in group[j]:
                    group[k] = group[i]
    return sorted({tuple(sorted(g)) for g in group.values() if len(g) > 1})


def test_people_match_brute_force(spark):
    draw = random.Random(5)
    names = ["Ana Lo", " ana  lo ", "ANA\u00a0LO", "\u00c9va Ny", "\u00e9va ny", "Eva Ny"]
    rows = [entry(ID=draw.choice([None, *range(1, 60)]), Name=draw.choice(names), Sex=draw.choice("FM"), Age=draw.choice([None, *range(15, 60, 3)])) for _ in range(90)]
    clean = spark.createDataFrame(rows + rows[:10], schemas.CURATED)
    out = quality.athlete_identity_resolution(clean).collect()
    assert sorted(tuple(r.ids) for r in out) == people_by_brute_force(clean.collect())
    assert all(r.person_id == r.ids[0] and r.id_count == len(r.ids) and r.committees == 1 for r in out)


def test_people_of_an_empty_table(spark):
    assert quality.athlete_identity_resolution(spark.createDataFrame([], schemas.CURATED)).count() == 0


def test_forecast_beats_the_previous_games_and_ignores_target_medals(spark):
    clean = jobs.clean_entries(spark, data_dir("sf0.01")).cache()
    rows = analysis.medal_forecast_by_region(clean).collect()
    assert sum(r.actual for r in rows) >= 300
    assert all(r.predicted >= 0 for r in rows)
    assert sum(abs(r.predicted - r.actual) for r in rows) <= 0.9 * sum(abs(r.previous - r.actual) for r in rows)
    latest = clean.agg(F.max("Games")).first()[0]
    hidden = clean.withColumn("Medal", F.when(F.col("Games") == latest, F.lit(None)).otherwise(F.col("Medal")))
    assert {r.Region: r.predicted for r in analysis.medal_forecast_by_region(hidden).collect()} == {r.Region: r.predicted for r in rows}


def test_forecast_without_earlier_games(spark):
    clean = spark.createDataFrame([entry(Region="Aland", Medal="Gold"), entry(ID=2)], schemas.CURATED)
    assert [tuple(r) for r in analysis.medal_forecast_by_region(clean).collect()] == [("Aland", 1, 1, 0, 0.0)]
    assert analysis.medal_forecast_by_region(clean.limit(0)).count() == 0


def test_medal_model_finds_a_planted_signal(spark):
    """Made-up athletes: tall rowers win, others seldom do."""
    draw = random.Random(3)
    rows = []
    for i in range(1500):
        height, sport = draw.randint(150, 200), draw.choice(["Rowing", "Judo"])
        wins = draw.random() < (0.9 if height > 175 and sport == "Rowing" else 0.05)
        rows.append(entry(ID=i, Height=height, Weight=70.0, Sport=sport, Region="Aland", Medal="Gold" if wins else None))
    _, scored = analysis.medal_propensity_model(spark.createDataFrame(rows, schemas.CURATED))
    assert analysis.area_under_roc(scored) > 0.8
