"""Searches over athletes against brute force, on small made-up entries."""

import random

import pytest
from pyspark.sql import functions as F

from podium import schemas
from podium.plans.medal_report import apply_results
from tests.test_people_and_forecast import entry


def table(spark, rows):
    return spark.createDataFrame(rows, schemas.CURATED)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_medal_report_equals_a_recount_after_each_delivery(spark, scratch):
    draw = random.Random(3)
    regions = spark.createDataFrame([("AAA", "Alpha", None), ("BBB", "NA", None)], schemas.NOC_REGIONS)
    hosts = spark.createDataFrame([], schemas.HOST_CITIES)
    columns = schemas.ATHLETE_EVENTS.fieldNames()
    valid = {}
    for delivered in (["", "1996 Summer", "2000 Summer"], ["2000 Summer"], [""], [""]):
        rows = []
        for games in delivered:
            valid[games] = []
            for i in range(40):
                values = dict(ID=draw.choice([None, *range(12)]), Name=str(i), NOC=draw.choice(["AAA", "BBB", "CCC"]), Games=games, Medal=draw.choice(["Gold", "NA", None]))
                valid[games].append(values)
                rows.append(tuple(values.get(c) for c in columns))
        found = apply_results(spark, spark.createDataFrame(rows, schemas.ATHLETE_EVENTS), regions, hosts, scratch)
        expected = {}
        for region, noc in (("Alpha", "AAA"), (None, "BC")):
            own = [v for part in valid.values() for v in part if v["NOC"][0] in noc]
            won = [v for v in own if v["Medal"] == "Gold"]
            expected[region] = (len(own), len(won), len({v["ID"] for v in won} - {None}), max(v["Games"] for v in won))
        assert {r.Region: tuple(r)[1:] for r in found.collect()} == expected
    assert spark.read.parquet(f"{scratch}/summary").where(F.col("Games") == "").count() > 0
