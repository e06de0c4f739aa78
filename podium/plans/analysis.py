"""Hypothesis tests and models over the clean athlete-entry table.

Tests compare groups per sport from distributed sufficient statistics; the
medal model and the measure imputation are Spark ML / DataFrame jobs whose
learned state (coefficients, per-group statistics) is small and bounded by the
number of groups, never by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.clustering import kmeans_table
from podium.operators.stats import chi_square_2x2, correlation_by, welch_t_test
from podium.operators.transform import DEFAULT_BROADCAST_ROWS, checked_broadcast


def height_sex_welch_test(clean: DataFrame) -> DataFrame:
    """Per Sport, Welch's t test of men's against women's height, one value per athlete.

    An athlete (ID, Sex) contributes their largest Height in the sport.
    """
    obs = (
        clean.where(F.col("ID").isNotNull() & F.col("Height").isNotNull() & F.col("Sex").isin("M", "F"))
        .groupBy("Sport", "ID", "Sex")
        .agg(F.max("Height").alias("Height"))
    )
    return welch_t_test(
        obs, ["Sport"], "Height", F.col("Sex") == "M", F.col("Sex") == "F", ("male", "female")
    )


def medalist_age_welch_test(clean: DataFrame) -> DataFrame:
    """Per Sport, Welch's t test of the age of medal entries against the other entries."""
    medal = F.col("Medal").isNotNull()
    return welch_t_test(
        clean.where(F.col("Age").isNotNull()), ["Sport"], "Age", medal, ~medal, ("medal", "other")
    )


def medal_sex_chi_square(clean: DataFrame) -> DataFrame:
    """Per Sport, chi-square test of independence of sex and winning a medal."""
    return chi_square_2x2(
        clean,
        ["Sport"],
        F.col("Sex") == "M",
        F.col("Sex") == "F",
        F.col("Medal").isNotNull(),
        ("male", "female"),
        "medals",
    )


def height_weight_correlation(clean: DataFrame) -> DataFrame:
    """Per (Sport, Sex), Pearson correlation of Height and Weight over entries."""
    return correlation_by(clean, ["Sport", "Sex"], "Height", "Weight")


def physique_clusters(clean: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """k physique clusters of entries by (Height, Weight) at a k-means fixed point."""
    return kmeans_table(clean, ["Height", "Weight"], k, seed)


# Medal propensity --------------------------------------------------------------

MODEL_CATEGORIES = ["Sex", "Sport", "Region"]
MODEL_NUMBERS = ["Age", "Height", "Weight", "Year"]


def held_out(df: DataFrame, test_share: float = 0.2, seed: int = 11) -> DataFrame:
    """Add `split` ('train' or 'test'), decided per athlete ID so one athlete never spans both.

    Rows without an ID are split by their own content. Every row keeps its split
    on every run.
    """
    key = F.coalesce(F.col("ID").cast("string"), F.to_json(F.struct(*df.columns)))
    u = (F.xxhash64(key, F.lit(seed)) % 1_000_000).cast("double") / 1_000_000.0
    return df.withColumn("split", F.when(F.abs(u) < test_share, F.lit("test")).otherwise(F.lit("train")))


def medal_model_pipeline(numbers: list[str] = MODEL_NUMBERS):
    """Spark ML pipeline: indexed and one-hot categories, imputed measures with
    missing flags, and a logistic regression on the medal label."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler

    indexed = [f"{c}_index" for c in MODEL_CATEGORIES]
    onehot = [f"{c}_vec" for c in MODEL_CATEGORIES]
    filled = [f"{c}_filled" for c in numbers]
    flags = [f"{c}_missing" for c in MODEL_NUMBERS]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=MODEL_CATEGORIES, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
            *([Imputer(inputCols=numbers, outputCols=filled, strategy="mean")] if numbers else []),
            VectorAssembler(inputCols=onehot + filled + flags, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01),
        ]
    )


def _model_frame(clean: DataFrame) -> DataFrame:
    out = clean.withColumn("label", F.col("Medal").isNotNull().cast("double"))
    out = out.withColumns({c: F.col(c).cast("double") for c in MODEL_NUMBERS})
    return out.withColumns({f"{c}_missing": F.col(c).isNull().cast("double") for c in MODEL_NUMBERS})


def medal_propensity_model(clean: DataFrame, test_share: float = 0.2, seed: int = 11):
    """Fit the medal model on the training split; return (model, scored entries).

    Scored entries: ID, Name, Sex, Sport, Region, Year, Medal, split, label and
    medal_probability, for every clean entry.
    """
    from pyspark.ml.functions import vector_to_array

    frame = held_out(_model_frame(clean), test_share, seed)
    # The fit makes several passes (indexing, imputation, every optimizer
    # iteration); keep its input in memory for them. A lost block is simply
    # recomputed from the stored table.
    flags = [f"{c}_missing" for c in MODEL_NUMBERS]
    train = frame.where(F.col("split") == "train").select("label", *MODEL_CATEGORIES, *MODEL_NUMBERS, *flags).persist()
    try:
        present = train.agg(*[F.count(c).alias(c) for c in MODEL_NUMBERS]).first()
        model = medal_model_pipeline([c for c in MODEL_NUMBERS if present[c]]).fit(train)
    finally:
        train.unpersist()
    scored = model.transform(frame).withColumn(
        "medal_probability", vector_to_array(F.col("probability"))[1]
    )
    return model, scored.select(
        "ID", "Name", "Sex", "Sport", "Region", F.col("Year").cast("int").alias("Year"), "Medal", "split",
        "label", "medal_probability",
    )


def area_under_roc(scored: DataFrame, split: str = "test") -> float:
    """Area under the ROC curve of medal_probability on one split."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    part = scored.where(F.col("split") == split)
    return BinaryClassificationEvaluator(
        rawPredictionCol="medal_probability", labelCol="label", metricName="areaUnderROC"
    ).evaluate(part)


# Measure imputation -------------------------------------------------------------

ERA_YEARS = 20


def _era(year: F.Column) -> F.Column:
    return (F.floor(year / ERA_YEARS) * ERA_YEARS).cast("int")


def measure_models(clean: DataFrame, levels: list[list[str]]) -> dict[str, DataFrame]:
    """Per level of grouping keys, the statistics that predict one measure from the other.

    For each group: n (rows with both measures), means, the covariance and
    variances over those rows, and the mean of each measure over all rows
    where it is present. The levels must be the prefixes of the first one
    (most specific first, ending with no keys): they are computed together
    as one rollup, in a single pass over the rows, and the small result is
    checkpointed so each level reads it without recomputing.
    """
    finest = levels[0]
    if [lvl for lvl in levels] != [finest[:i] for i in range(len(finest), -1, -1)]:
        raise ValueError("levels must be the prefixes of the first level, longest first")
    base = clean.withColumn("era", _era(F.col("Year"))).withColumns(
        {"h": F.col("Height").cast("double"), "w": F.col("Weight").cast("double")}
    )
    both = F.col("h").isNotNull() & F.col("w").isNotNull()
    rolled = (
        base.rollup(*finest)
        .agg(
            F.grouping_id().alias("__level"),
            F.count_if(both).alias("n"),
            F.avg(F.when(both, F.col("h"))).alias("mh"),
            F.avg(F.when(both, F.col("w"))).alias("mw"),
            F.covar_samp(F.when(both, F.col("h")), F.when(both, F.col("w"))).alias("chw"),
            F.var_samp(F.when(both, F.col("h"))).alias("vh"),
            F.var_samp(F.when(both, F.col("w"))).alias("vw"),
            F.avg("h").alias("ah"),
            F.avg("w").alias("aw"),
        )
        .checkpoint(eager=True)
    )
    out = {}
    for keys in levels:
        # grouping_id sets one bit per rolled-up key, the last key lowest.
        level_id = (1 << (len(finest) - len(keys))) - 1
        name = "_".join(keys) or "all"
        out[name] = rolled.where(F.col("__level") == level_id).select(
            *keys, "n", "mh", "mw", "chw", "vh", "vw", "ah", "aw"
        )
    return out


IMPUTATION_LEVELS = [["Sex", "Sport", "era"], ["Sex", "Sport"], ["Sex"], []]


def missing_measure_imputation(
    clean: DataFrame,
    min_rows: int = 10,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Fill missing Height and Weight of clean entries.

    A missing measure is predicted from the other measure by the least-squares
    line of the most specific group (Sex, Sport, 20-year era; then Sex and
    Sport; then Sex; then all rows) that has at least min_rows rows with both
    measures; when the other measure is missing too, the group's mean is used.
    Output: the clean columns plus height_filled, weight_filled (double) and
    height_source, weight_source ('observed', 'regression' or 'group_mean',
    suffixed by the level used, or NULL when nothing is known).
    """
    models = measure_models(clean, IMPUTATION_LEVELS)
    df = clean.withColumn("era", _era(F.col("Year")))
    h, w = F.col("Height").cast("double"), F.col("Weight").cast("double")
    h_pred, w_pred, h_src, w_src = None, None, None, None
    for i, keys in enumerate(IMPUTATION_LEVELS):
        name = "_".join(keys) or "all"
        stats = ["n", "mh", "mw", "chw", "vh", "vw", "ah", "aw"]
        m = models[name].select(*[F.col(k).alias(f"__key{i}_{k}") for k in keys], *[F.col(c).alias(f"{c}{i}") for c in stats])
        if keys:
            m = checked_broadcast(m, max_broadcast_rows)
            cond = [F.col(k).eqNullSafe(F.col(f"__key{i}_{k}")) for k in keys]
            df = df.join(m, cond, "left").drop(*[f"__key{i}_{k}" for k in keys])
        else:
            # The all-rows level is a single aggregate row: use its values as literals.
            row = m.first()
            df = df.withColumns({f"{c}{i}": F.lit(row and row[f"{c}{i}"]).cast("double") for c in stats})
        ok = F.col(f"n{i}") >= min_rows
        h_reg = F.when(ok & (F.col(f"vw{i}") > 0) & w.isNotNull(),
                       F.col(f"mh{i}") + F.col(f"chw{i}") / F.col(f"vw{i}") * (w - F.col(f"mw{i}")))
        w_reg = F.when(ok & (F.col(f"vh{i}") > 0) & h.isNotNull(),
                       F.col(f"mw{i}") + F.col(f"chw{i}") / F.col(f"vh{i}") * (h - F.col(f"mh{i}")))
        h_mean = F.when(ok & w.isNull(), F.col(f"ah{i}"))
        w_mean = F.when(ok & h.isNull(), F.col(f"aw{i}"))
        level = name
        h_here = F.coalesce(h_reg, h_mean)
        w_here = F.coalesce(w_reg, w_mean)
        h_here_src = F.when(h_reg.isNotNull(), F.lit(f"regression:{level}")).when(h_mean.isNotNull(), F.lit(f"group_mean:{level}"))
        w_here_src = F.when(w_reg.isNotNull(), F.lit(f"regression:{level}")).when(w_mean.isNotNull(), F.lit(f"group_mean:{level}"))
        h_pred = h_here if h_pred is None else F.coalesce(h_pred, h_here)
        w_pred = w_here if w_pred is None else F.coalesce(w_pred, w_here)
        h_src = h_here_src if h_src is None else F.coalesce(h_src, h_here_src)
        w_src = w_here_src if w_src is None else F.coalesce(w_src, w_here_src)
    out = df.withColumns(
        {
            "height_filled": F.coalesce(h, h_pred),
            "weight_filled": F.coalesce(w, w_pred),
            "height_source": F.when(h.isNotNull(), F.lit("observed")).otherwise(h_src),
            "weight_source": F.when(w.isNotNull(), F.lit("observed")).otherwise(w_src),
        }
    )
    return out.select(*clean.columns, "height_filled", "weight_filled", "height_source", "weight_source")


def medal_propensity_calibration(clean: DataFrame, buckets: int = 10, test_share: float = 0.2, seed: int = 11) -> DataFrame:
    """Calibration of the medal model on held-out athletes.

    The held-out entries are split into `buckets` groups of about equal size
    by predicted probability (approximate quantiles); per group: entries,
    mean predicted probability and observed medal rate.
    """
    from pyspark.ml.feature import QuantileDiscretizer

    _, scored = medal_propensity_model(clean, test_share, seed)
    test = scored.where(F.col("split") == "test")
    binned = QuantileDiscretizer(
        numBuckets=buckets, inputCol="medal_probability", outputCol="bucket", relativeError=0.001
    ).fit(test).transform(test)
    return binned.groupBy(F.col("bucket").cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.avg("medal_probability").alias("mean_predicted"),
        F.avg("label").alias("observed_rate"),
    )


def imputation_accuracy(clean: DataFrame, test_share: float = 0.2, seed: int = 3) -> DataFrame:
    """Held-out error of the Height imputation per (Sex, Sport).

    Heights of a held-out share of athletes are hidden and imputed from the
    rest; per group: n held-out entries, the mean absolute error of the
    imputation and of the group's mean Height on the remaining rows.
    """
    known = held_out(clean.where(F.col("Height").isNotNull()), test_share, seed).withColumn("true_height", F.col("Height"))
    train_rows = known.where(F.col("split") == "train")
    hidden = F.when(F.col("split") == "train", F.col("Height"))
    # The imputation keeps extra columns, so each hidden height travels with its row.
    joined = missing_measure_imputation(known.withColumn("Height", hidden)).where(F.col("split") == "test")
    baseline = checked_broadcast(
        train_rows.groupBy("Sex", "Sport").agg(F.avg("Height").alias("group_mean"))
        .withColumnRenamed("Sex", "__sex").withColumnRenamed("Sport", "__sport")
    )
    scored = joined.join(
        baseline, F.col("Sex").eqNullSafe(F.col("__sex")) & F.col("Sport").eqNullSafe(F.col("__sport")), "left"
    )
    return scored.groupBy("Sex", "Sport").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("height_filled") - F.col("true_height"))).alias("mae_imputed"),
        F.avg(F.abs(F.col("group_mean") - F.col("true_height"))).alias("mae_group_mean"),
    )


# Medal forecast -----------------------------------------------------------------

def medal_forecast_by_region(clean: DataFrame, prior_entries: float = 500.0) -> DataFrame:
    """Forecast each Region's medals at the latest Games and compare with what it won.

    A region's medal rate over the earlier Games of the season is drawn towards the rate
    of all regions, as if it had `prior_entries` more entries at that rate, and applied
    to its entries at the latest Games. The medals won there are no input. `previous` is
    what the region won at the Games before; without earlier Games the forecast is 0.
    """
    season = F.substring_index("Games", " ", -1)
    target = clean.agg(F.max("Games").alias("games")).select("games", F.substring_index("games", " ", -1).alias("season")).first()
    past = F.coalesce((season == F.lit(target.season)) & (F.col("Games") < F.lit(target.games)), F.lit(False))
    before = clean.where(past).agg(F.max("Games").alias("games"), F.count(F.lit(1)).alias("entries"), F.count("Medal").alias("medals")).first()
    rate = before.medals / before.entries if before.entries else 0.0
    now, medal = F.col("Games") == F.lit(target.games), F.col("Medal").isNotNull()
    counts = clean.where(F.col("Region").isNotNull()).groupBy("Region").agg(
        F.count_if(now).alias("entries"),
        F.count_if(now & medal).alias("actual"),
        F.count_if((F.col("Games") == F.lit(before.games)) & medal).alias("previous"),
        F.count_if(past).alias("past_entries"),
        F.count_if(past & medal).alias("past_medals"),
    )
    expected = (F.col("past_medals") + prior_entries * rate) / (F.col("past_entries") + prior_entries)
    return counts.where("entries > 0").select("Region", "entries", "actual", "previous", (F.col("entries") * expected).alias("predicted"))
