"""Physical plans: lookups broadcast, filters pushed down, no full sort for top-k,
one aggregation per profile, no Python in the hot path of curation and reports."""

import re

import pytest

from podium.operators.transform import checked_broadcast
from podium.plans import jobs, quality, reports
from podium.plans.curation import curate_source
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stages(spark):
    return curate_source(spark, data_dir("sf0.001"))


def test_lookups_are_broadcast_and_facts_not_shuffled(stages):
    text = plan(stages.curated)
    assert text.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in text


def test_broadcast_needs_a_proven_bound(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    assert "ResolvedHint" not in big.join(checked_broadcast(big, 10), "k")._jdf.queryExecution().analyzed().toString()
    hinted = big.join(checked_broadcast(big, 5000), "k")
    assert "BroadcastHashJoin" in plan(hinted)


def test_curation_has_one_shuffle_for_dedup(stages):
    text = plan(stages.clean)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # One exchange for the rows that may have a copy; the others are of hashes and the small host lookup.
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\), ENSURE", text)
    assert len(keys) == text.count("Exchange hashpartitioning")
    names = [re.sub(r"#\d+L?", "", k) for k in keys]
    assert [k.count(",") for k in names if k.startswith("ID, Name")] == [17]
    assert {k for k in names if not k.startswith("ID, Name")} == {"City, Country", "__hash", "_groupingexpression"}


def test_filter_reaches_the_scan(stages):
    text = plan(stages.curated.where("ID = 704"))
    assert "PushedFilters: [IsNotNull(ID), EqualTo(ID,704)]" in text


def test_reports_prune_columns(spark):
    df = jobs.medals_by_team(spark, data_dir("sf0.001"))
    text = plan(df)
    assert "ReadSchema: struct<Team:string,Medal:string>" in text


def test_top_k_has_no_full_sort(spark):
    text = plan(jobs.top_teams_by_medals(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text


def test_profile_is_one_aggregation(stages):
    from podium.operators.profile import null_counts

    text = plan(null_counts(stages.raw))
    assert text.count("HashAggregate") == 2  # partial and final, one pass for all columns


def test_no_python_in_reports(spark):
    clean = jobs.stored_clean(spark, data_dir("sf0.001"))
    for fn in (reports.games_overview, reports.sport_sex_ratio, reports.measure_histogram,
               reports.female_share_by_year, quality.range_profile):
        text = plan(fn(clean))
        assert "Python" not in text, fn.__name__


def test_dedup_pre_aggregates_before_its_shuffle(stages):
    text = plan(stages.deduplicated)
    exchange = text.index("Exchange hashpartitioning(ID")
    # A partial aggregate sits below (after, in the printed tree) the exchange.
    assert "HashAggregate" in text[exchange:]


def test_shuffle_join_fallback_gives_the_same_rows(spark):
    from podium.plans.curation import curate, read_inputs
    from tests.expected_sql import as_multiset

    inputs = read_inputs(spark, data_dir("odd"))
    expected = as_multiset(curate(*inputs).curated.collect())
    # Without our hint Spark would still broadcast these small lookups by size;
    # switch that off here so the shuffle-join path really runs.
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        shuffled = curate(*inputs, max_broadcast_rows=1)
        assert "SortMergeJoin" in plan(shuffled.enriched) or "ShuffledHashJoin" in plan(shuffled.enriched)
        assert as_multiset(shuffled.curated.collect()) == expected
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
