"""Careers of athletes with several names and Games."""

from podium.plans import reports


def test_careers_copy_no_single_entries(spark):
    rows = [(1, "A", 2000, "a", None), (1, "A", 2000, "a", "Gold"), (1, "B", 2004, None, "Silver"), (1, None, None, "b", None), (None, "C", 2000, "a", "Gold")]
    found = reports.athlete_careers(spark.createDataFrame(rows, "ID long, Name string, Year int, Games string, Medal string"))
    assert [tuple(r) for r in found.collect()] == [(1, 2, 2000, 2004, 2, 4, 2, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Expand") < plan.index("partial_min(Year")
