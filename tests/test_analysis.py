"""Tests, models and approximate profiles against brute-force computations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.functions.distributions import chi_square_1df_upper, regularized_beta, t_two_sided
from podium.operators.clustering import kmeans, nearest_centre
from podium.plans import analysis, jobs, quality
from podium.plans.curation import curate_source
from podium.plans.job import stored_clean
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def clean(spark):
    return stored_clean(spark, data_dir("sf0.01"))


def test_distribution_tails_known_values():
    # Textbook values: t = 2.228 with 10 df is the two-sided 5% point,
    # chi-square 3.841 with 1 df is the 5% point.
    assert t_two_sided(2.228138852, 10) == pytest.approx(0.05, abs=1e-7)
    assert t_two_sided(0.0, 5) == pytest.approx(1.0)
    assert t_two_sided(1.0, 1) == pytest.approx(0.5, abs=1e-12)
    assert chi_square_1df_upper(3.841458821) == pytest.approx(0.05, abs=1e-8)
    assert regularized_beta(2.0, 3.0, 0.4) == pytest.approx(0.5248, abs=1e-10)
    assert t_two_sided(None, 3) is None


def _welch(a, b):
    a, b = np.asarray(a, float), np.asarray(b, float)
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(va + vb)
    dof = (va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1))
    return len(a), len(b), a.mean(), b.mean(), t, dof


def test_height_welch_matches_brute_force(spark, clean):
    pdf = clean.where("ID IS NOT NULL AND Height IS NOT NULL AND Sex IN ('M','F')").select(
        "Sport", "ID", "Sex", "Height").toPandas()
    obs = pdf.groupby(["Sport", "ID", "Sex"], as_index=False)["Height"].max()
    got = {r.Sport: r for r in analysis.height_sex_welch_test(clean).collect()}
    expected_sports = 0
    for sport, g in obs.groupby("Sport"):
        m, f = g[g.Sex == "M"].Height.values, g[g.Sex == "F"].Height.values
        if len(m) < 2 or len(f) < 2:
            assert sport not in got
            continue
        expected_sports += 1
        n_m, n_f, mean_m, mean_f, t, dof = _welch(m, f)
        r = got[sport]
        assert (r.n_male, r.n_female) == (n_m, n_f)
        assert r.mean_male == pytest.approx(mean_m) and r.mean_female == pytest.approx(mean_f)
        assert r.t == pytest.approx(t, rel=1e-9) and r.df == pytest.approx(dof, rel=1e-9)
        assert r.p_value == pytest.approx(t_two_sided(t, dof), rel=1e-9, abs=1e-300)
    assert expected_sports == len(got) > 0


def test_medalist_age_welch_matches_brute_force(clean):
    pdf = clean.where("Age IS NOT NULL").select("Sport", "Age", "Medal").toPandas()
    got = {r.Sport: r for r in analysis.medalist_age_welch_test(clean).collect()}
    for sport, g in pdf.groupby("Sport"):
        med, other = g[g.Medal.notna()].Age.values, g[g.Medal.isna()].Age.values
        if len(med) < 2 or len(other) < 2:
            assert sport not in got
            continue
        n_a, n_b, _, _, t, dof = _welch(med, other)
        assert (got[sport].n_medal, got[sport].n_other) == (n_a, n_b)
        assert got[sport].t == pytest.approx(t, rel=1e-9)


def test_welch_zero_variances_give_null(spark):
    df = spark.createDataFrame([("S", 1, "M", 180), ("S", 2, "M", 180), ("S", 3, "F", 170), ("S", 4, "F", 170)],
                               "Sport string, ID bigint, Sex string, Height int")
    r = analysis.height_sex_welch_test(df).collect()[0]
    assert (r.t, r.df, r.p_value) == (None, None, None)


def test_chi_square_matches_brute_force(clean):
    pdf = clean.where("Sex IN ('M','F')").select("Sport", "Sex", "Medal").toPandas()
    got = {r.Sport: r for r in analysis.medal_sex_chi_square(clean).collect()}
    assert set(got) == set(pdf.Sport.unique())
    for sport, g in pdf.groupby("Sport"):
        table = np.array([[((g.Sex == s) & g.Medal.notna()).sum(), ((g.Sex == s) & g.Medal.isna()).sum()]
                          for s in ("M", "F")], float)
        rows, cols, n = table.sum(1), table.sum(0), table.sum()
        r = got[sport]
        if (rows == 0).any() or (cols == 0).any():
            assert r.chi_square is None and r.p_value is None
            continue
        expected = np.outer(rows, cols) / n
        chi = ((table - expected) ** 2 / expected).sum()
        assert r.chi_square == pytest.approx(chi, rel=1e-9)
        assert r.p_value == pytest.approx(math.erfc(math.sqrt(chi / 2)), rel=1e-9)


def test_correlation_bounds_and_values(clean):
    pdf = clean.where("Height IS NOT NULL AND Weight IS NOT NULL").select("Sport", "Sex", "Height", "Weight").toPandas()
    got = {(r.Sport, r.Sex): r for r in analysis.height_weight_correlation(clean).collect()}
    for (sport, sex), g in pdf.groupby(["Sport", "Sex"], dropna=False):
        r = got[(sport, sex)]
        assert r.n == len(g)
        if len(g) >= 2 and g.Height.var() > 0 and g.Weight.var() > 0:
            assert r.correlation == pytest.approx(np.corrcoef(g.Height, g.Weight)[0, 1], rel=1e-9)
            assert -1.0 <= r.correlation <= 1.0
        else:
            assert r.correlation is None


def test_physique_clusters_are_a_fixed_point(spark, clean):
    out = analysis.physique_clusters(clean, 8).orderBy("cluster").collect()
    assert [r.cluster for r in out] == list(range(8))
    centres = [[r.height, r.weight] for r in out]
    points = clean.where("Height IS NOT NULL AND Weight IS NOT NULL").select(
        F.col("Height").cast("double").alias("Height"), F.col("Weight").cast("double").alias("Weight"))
    assigned = points.withColumn("cluster", nearest_centre(["Height", "Weight"], centres))
    stats = {r.cluster: r for r in assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), F.avg("Height").alias("h"), F.avg("Weight").alias("w")).collect()}
    assert sum(r.members for r in out) == points.count()
    for r in out:
        assert stats[r.cluster].n == r.members > 0
        assert stats[r.cluster].h == pytest.approx(r.height, rel=1e-4)
        assert stats[r.cluster].w == pytest.approx(r.weight, rel=1e-4)


def test_nearest_centre_ties_go_to_lower_cluster(spark):
    df = spark.createDataFrame([(0.0, 0.0)], "x double, y double")
    assert df.select(nearest_centre(["x", "y"], [[1.0, 0.0], [-1.0, 0.0]])).collect()[0][0] == 0


def test_fewer_points_than_clusters(spark):
    df = spark.createDataFrame([(170, 60.0), (170, 60.0), (180, 80.0)], "Height int, Weight double")
    out = analysis.physique_clusters(df, 8).collect()
    assert sorted((r.height, r.weight, r.members) for r in out) == [(170.0, 60.0, 2), (180.0, 80.0, 1)]


def test_approx_distinct_within_bounds(spark):
    folder = data_dir("sf0.01")
    approx = jobs.approx_distinct_profile(spark, folder).collect()[0]
    exact = jobs.distinct_profile(spark, folder).where("stage = 'clean'").collect()[0]
    for name in quality.DISTINCT_PROFILE_COLUMNS:
        e, a = exact[name], approx[name]
        assert abs(a - e) <= (1 if e < 20 else 0.05 * e), name


def test_quantiles_within_rank_error(spark, clean):
    from podium.plans.reports import measure_by_sex

    out = jobs.measure_quantiles_by_sex(spark, data_dir("sf0.01")).collect()
    pdf = measure_by_sex(clean).where("value IS NOT NULL").toPandas()
    assert out
    for r in out:
        group = pdf[(pdf.measure == r.measure) & ((pdf.Sex == r.Sex) if r.Sex is not None else pdf.Sex.isna())]
        values = np.sort(group.value.values)
        n = len(values)
        assert r.n == n and r.p25 <= r.p50 <= r.p75
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert v in values
            lo = np.searchsorted(values, v, "left") + 1
            hi = np.searchsorted(values, v, "right")
            assert lo - (0.01 * n + 1) <= q * n <= hi + (0.01 * n + 1)


def test_medal_model_held_out(spark, clean):
    _, scored = analysis.medal_propensity_model(clean)
    assert scored.count() == clean.count()
    test = scored.where("split = 'test'").toPandas()
    train_rate = scored.where("split = 'train'").agg(F.avg("label")).collect()[0][0]
    assert 0.1 < len(test) / clean.count() < 0.3
    p = test.medal_probability.clip(1e-9, 1 - 1e-9)
    model_loss = -(test.label * np.log(p) + (1 - test.label) * np.log(1 - p)).mean()
    base_loss = -(test.label * math.log(train_rate) + (1 - test.label) * math.log(1 - train_rate)).mean()
    # The feed carries little medal signal: the model must at least be calibrated
    # and not worse than predicting the training medal rate for everyone.
    assert model_loss <= base_loss * 1.01
    assert abs(test.medal_probability.mean() - test.label.mean()) < 0.03
    assert analysis.area_under_roc(scored) >= 0.48


def test_imputation_beats_global_mean_on_held_out(spark, clean):
    known = clean.where("Height IS NOT NULL AND Weight IS NOT NULL")
    held = analysis.held_out(known, 0.2, 3)
    masked = held.withColumn("Height", F.when(F.col("split") == "test", F.lit(None)).otherwise(F.col("Height")))
    filled = analysis.missing_measure_imputation(masked.drop("split"))
    truth = held.where("split = 'test'").select("ID", "Name", "Event", "Games", F.col("Height").alias("true_height"))
    joined = filled.join(truth, ["ID", "Name", "Event", "Games"]).where("height_source <> 'observed'")
    pdf = joined.select("true_height", "height_filled").toPandas()
    assert len(pdf) > 100
    mae = (pdf.true_height - pdf.height_filled).abs().mean()
    mean_height = known.agg(F.avg("Height")).collect()[0][0]
    baseline = (pdf.true_height - mean_height).abs().mean()
    assert mae < 0.8 * baseline


def test_imputation_fills_every_row_and_keeps_observed(clean):
    out = analysis.missing_measure_imputation(clean)
    row = out.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("height_filled").isNull()).alias("h_missing"),
        F.count_if(F.col("Height").isNotNull() & (F.col("height_filled") != F.col("Height"))).alias("changed"),
    ).collect()[0]
    assert row.n == clean.count() and row.h_missing == 0 and row.changed == 0


def test_calibration_deciles(clean):
    out = analysis.medal_propensity_calibration(clean).orderBy("bucket").collect()
    _, scored = analysis.medal_propensity_model(clean)
    test_rows = scored.where("split = 'test'").count()
    assert sum(r.entries for r in out) == test_rows
    assert [r.bucket for r in out] == sorted(r.bucket for r in out)
    assert all(0.0 <= r.observed_rate <= 1.0 and 0.0 <= r.mean_predicted <= 1.0 for r in out)
    means = [r.mean_predicted for r in out]
    assert means == sorted(means)


def test_imputation_accuracy_beats_group_mean_overall(clean):
    rows = analysis.imputation_accuracy(clean).collect()
    n = sum(r.n for r in rows)
    imputed = sum(r.n * r.mae_imputed for r in rows) / n
    baseline = sum(r.n * r.mae_group_mean for r in rows if r.mae_group_mean is not None) / n
    assert n > 100 and imputed < baseline


def test_rollup_levels_equal_plain_group_bys(spark):
    from podium.plans.job import stored_clean
    from tests.expected_sql import as_multiset

    clean = stored_clean(spark, data_dir("odd"))
    models = analysis.measure_models(clean, analysis.IMPUTATION_LEVELS)
    base = clean.withColumn("era", (F.floor(F.col("Year") / 20) * 20).cast("int")).withColumns(
        {"h": F.col("Height").cast("double"), "w": F.col("Weight").cast("double")})
    both = F.col("h").isNotNull() & F.col("w").isNotNull()
    for keys in analysis.IMPUTATION_LEVELS:
        direct = base.groupBy(*keys).agg(
            F.count_if(both).alias("n"),
            F.avg(F.when(both, F.col("h"))).alias("mh"),
            F.avg(F.when(both, F.col("w"))).alias("mw"),
            F.covar_samp(F.when(both, F.col("h")), F.when(both, F.col("w"))).alias("chw"),
            F.var_samp(F.when(both, F.col("h"))).alias("vh"),
            F.var_samp(F.when(both, F.col("w"))).alias("vw"),
            F.avg("h").alias("ah"),
            F.avg("w").alias("aw"),
        )
        name = "_".join(keys) or "all"
        assert as_multiset(models[name].collect()) == as_multiset(direct.collect()), name


def test_exactly_k_distinct_points_fill_every_cluster(spark):
    # Eight made-up physiques, some repeated: every cluster must hold one of them.
    pts = [(150 + 10 * i, 50.0 + 7 * i) for i in range(8)]
    rows = [p for i, p in enumerate(pts) for _ in range(i + 1)]
    df = spark.createDataFrame(rows, "Height int, Weight double")
    out = analysis.physique_clusters(df, 8).collect()
    assert len(out) == 8 and all(r.members > 0 for r in out)
    assert sorted((r.height, r.weight, r.members) for r in out) == sorted(
        (float(h), w, i + 1) for i, (h, w) in enumerate(pts))


def test_kmeans_raises_instead_of_returning_an_unfinished_result(spark):
    points = spark.createDataFrame([(float(i), float(i * i % 7)) for i in range(40)], "x double, y double")
    with pytest.raises(RuntimeError):
        kmeans(points, ["x", "y"], 3, max_iter=0)


def test_models_take_tables_without_rows_or_values(spark):
    clean = curate_source(spark, data_dir("sf0.001")).clean
    assert analysis.missing_measure_imputation(clean.limit(0)).count() == 0
    no_height = clean.withColumn("Height", F.lit(None).cast("int"))
    _, scored = analysis.medal_propensity_model(no_height)
    assert scored.count() == clean.count()
