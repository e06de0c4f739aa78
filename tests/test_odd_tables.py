"""Jobs without reference SQL run over the odd tables (NULLs, repeats, repeated keys)
and keep their basic laws."""

import pytest
from pyspark.sql import functions as F

from podium.plans import jobs, quality
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def test_tests_and_correlations(spark, odd):
    for name in ("height_sex_welch_test", "medalist_age_welch_test"):
        rows = getattr(jobs, name)(spark, odd).collect()
        assert rows and all(r.p_value is None or 0.0 <= r.p_value <= 1.0 for r in rows), name
    chi = jobs.medal_sex_chi_square(spark, odd).collect()
    assert all(r.chi_square is None or r.chi_square >= 0 for r in chi)
    corr = jobs.height_weight_correlation(spark, odd).collect()
    assert all(r.correlation is None or -1.0 <= r.correlation <= 1.0 for r in corr)


def test_sketch_profiles(spark, odd):
    approx = jobs.approx_distinct_profile(spark, odd).collect()[0]
    exact = jobs.distinct_profile(spark, odd).where("stage = 'clean'").collect()[0]
    for name in quality.DISTINCT_PROFILE_COLUMNS:
        assert abs(approx[name] - exact[name]) <= max(1, 0.05 * exact[name]), name
    quartiles = jobs.measure_quantiles_by_sex(spark, odd).collect()
    assert all(r.p25 <= r.p50 <= r.p75 and r.n > 0 for r in quartiles)


def test_models_cover_every_entry(spark, odd):
    clean_rows = jobs.clean_entries(spark, odd).count()
    scored = jobs.medal_propensity_model(spark, odd)
    assert scored.count() == clean_rows
    assert scored.where(F.col("medal_probability").isNull()).count() == 0
    filled = jobs.missing_measure_imputation(spark, odd)
    assert filled.count() == clean_rows
    assert filled.where(F.col("height_filled").isNull() | F.col("weight_filled").isNull()).count() == 0


def test_clusters_partition_the_points(spark, odd):
    clusters = jobs.physique_clusters(spark, odd).collect()
    points = jobs.clean_entries(spark, odd).where("Height IS NOT NULL AND Weight IS NOT NULL").count()
    assert len(clusters) == 8 and sum(r.members for r in clusters) == points


def test_stored_jobs_agree_with_lazy_stages(spark, odd):
    from tests.expected_sql import as_multiset

    lazy = jobs.clean_entries(spark, odd).collect()
    assert as_multiset(jobs.athlete_curation(spark, odd).collect()) == as_multiset(lazy)
    counts = {r.table_name: r.rows for r in jobs.curation_restart(spark, odd).collect()}
    assert counts["deduplicated"] == len(lazy)
    assert jobs.entry_validation(spark, odd).count() > 0
