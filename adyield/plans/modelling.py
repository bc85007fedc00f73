"""Model training, scoring and selection jobs.

Splits and folds are hashes of the ad key ``(jobid, clientid)`` with a seed:
they are reproducible whatever the partitioning, and both rows of an ad with
two occupation codes land on the same side, so no ad leaks from training into
scoring. Coefficients and metrics are model-sized and reach the driver; rows
never do.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adyield.functions.columns import clamp_count, fill_missing, onet_detail
from adyield.operators import evaluate, models, prepare, tuning
from adyield.operators.rollup import AD_KEY
from adyield.plans.features import feature_extract
from adyield.sources.tables import read_table

SEED = 42
GLM_MIN_R2 = 0.75
FOREST_MIN_R2 = 0.7
REG_PARAMS = (0.3, 0.5, 0.7, 0.8, 0.9)

HOLDOUT_SCHEMA = T.StructType(
    [
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("mse", T.DoubleType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


# ---------------------------------------------------------------- preparation

def prepared_ad_extract(extract: DataFrame, numbers: Sequence[str] = ("cpa", "visits", "applications")) -> DataFrame:
    """Ad extract with the model inputs cast to double and NULL/NaN filled with 99999."""
    return prepare.cast_fill(extract, numbers)


def prepared_spend_extract(extract: DataFrame) -> DataFrame:
    """Spend extract as the tuning job uses it: spend, visits (organic) and the
    label applications as filled doubles, plus frequency indices of state and
    city fitted over all rows."""
    cast = prepare.cast_fill(
        extract,
        {"spend": "spend", "visits": "visitsorganic", "applications": "applicationspaid"},
    )
    return prepare.index_categories(cast, {"state": "indexed_location", "city": "indexed_city"})


def _persist(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _model_columns(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Only what a fit and its scoring read: row keys, label and features,
    so nothing else is cached."""
    keys = [c for c in ("jobid", "clientid", "onetcode") if c in df.columns]
    return df.select(*keys, label, *[c for c in features if c not in keys and c != label])


# ---------------------------------------------------------------- holdouts

def _holdout_row(spark, train_rows: int, metrics: DataFrame, min_r2: float, max_rmse: float | None, extra: Mapping | None = None) -> DataFrame:
    m = metrics.first()
    row = {
        "train_rows": int(train_rows),
        "test_rows": int(m["rows"]),
        "rmse": m["rmse"],
        "mse": m["mse"],
        "mae": m["mae"],
        "r2": m["r2"],
    }
    row["passed"] = row["r2"] is not None and row["r2"] > min_r2 and (max_rmse is None or row["rmse"] < max_rmse)
    fields = list(HOLDOUT_SCHEMA.fields)
    if extra:
        row.update(extra)
        fields.insert(2, T.StructField("classes", T.LongType()))
    schema = T.StructType(fields)
    return spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema)


def least_squares_holdout(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    seed: int = SEED,
    min_r2: float = GLM_MIN_R2,
    max_rmse: float | None = None,
) -> DataFrame:
    """Least squares on a keyed ~70/30 split, scored with clamped whole-number predictions.

    It passes with an R^2 above ``min_r2`` and, if given, an RMSE below ``max_rmse``."""
    spark = df.sparkSession
    data = _persist(models.assemble(_model_columns(df, label, features), features))
    try:
        train, test = prepare.split_by_key(data, AD_KEY, seed)
        model = models.least_squares(label).fit(train)
        pred = model.transform(test).withColumn("prediction", clamp_count("prediction"))
        return _holdout_row(spark, train.count(), evaluate.regression_metrics(pred, label), min_r2, max_rmse)
    finally:
        data.unpersist()


def least_squares_holdout_predictions(
    df: DataFrame, label: str, features: Sequence[str], seed: int = SEED
) -> DataFrame:
    """The test rows of ``least_squares_holdout`` with their clamped predictions."""
    train, test = prepare.split_by_key(models.assemble(df, features), AD_KEY, seed)
    cached = _persist(train)
    try:
        model = models.least_squares(label).fit(cached)
    finally:
        cached.unpersist()
    pred = model.transform(test).withColumn("prediction", clamp_count("prediction"))
    return pred.select("jobid", "clientid", "onetcode", label, "prediction", *features)


def forest_holdout_on(
    df: DataFrame,
    label: str = "applications",
    features: Sequence[str] = ("cpa", "visits"),
    seed: int = SEED,
    min_r2: float = FOREST_MIN_R2,
    max_rmse: float | None = None,
) -> DataFrame:
    """Random-forest classifier on a keyed ~70/30 split, unrounded and unclamped.

    ``classes`` reports the largest count plus one; the forest itself is
    trained on the distinct counts (see ``CountClasses``), which gives the
    same trees.
    """
    spark = df.sparkSession
    df = _persist(_model_columns(df, label, features))  # read once, here and by every step below
    classes = prepare.label_classes(df, label)
    counts = prepare.CountClasses(df, label)
    data = _persist(counts.encode(models.assemble(df, features)))
    try:
        train, test = prepare.split_by_key(data, AD_KEY, seed)
        est = models.forest_classifier(counts.CODE, seed=seed)
        pred = est.fit(train).transform(test).withColumn("prediction", counts.decode(F.col("prediction")))
        return _holdout_row(
            spark, train.count(), evaluate.regression_metrics(pred, label), min_r2, max_rmse, {"classes": classes}
        )
    finally:
        data.unpersist()
        df.unpersist()


def glm_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares of paid applications on (cpa, visits), gated at r2 > 0.75."""
    df = prepared_ad_extract(read_table(spark, tables_dir, "ad_extract"))
    return least_squares_holdout(df, "applications", ["cpa", "visits"])


def glm_holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per test row of the least-squares holdout: actual and predicted
    applications with the inputs, the row-level view behind its metrics."""
    df = prepared_ad_extract(read_table(spark, tables_dir, "ad_extract"))
    return least_squares_holdout_predictions(df, "applications", ["cpa", "visits"])


def forest_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest classifier of paid applications on (cpa, visits), gated at r2 > 0.7."""
    df = prepared_ad_extract(read_table(spark, tables_dir, "ad_extract"))
    return forest_holdout_on(df)


def spend_glm_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares on spend, organic visits and both location indices."""
    df = prepared_spend_extract(read_table(spark, tables_dir, "spend_extract"))
    return least_squares_holdout(
        df, "applications", ["spend", "visits", "indexed_location", "indexed_city"]
    )


def model_inputs(feature_rows: DataFrame) -> DataFrame:
    """Feature-extract rows with (cpa, visits, applications) as doubles, NULL/NaN as 99999."""
    return feature_rows.withColumns(
        {c: fill_missing(F.col(c).cast("double")) for c in ("cpa", "visits", "applications")}
    )


def _events_feature_rows(spark, tables_dir) -> DataFrame:
    return model_inputs(feature_extract(spark, tables_dir))


def glm_holdout_on_features(feature_rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Least squares of applications on (cpa, visits) over feature-extract rows, split by ad."""
    return least_squares_holdout(model_inputs(feature_rows), "applications", ["cpa", "visits"], seed)


def glm_on_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end: roll up raw events, split by ad, fit and gate least squares."""
    return glm_holdout_on_features(feature_extract(spark, tables_dir))


def forest_on_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end: roll up raw events, split by ad, fit and gate the forest.

    Returns ``train_rows, test_rows, classes, rmse, mse, mae, r2, passed``.
    Per-ad totals from the raw log have a long tail (one ad may hold a tenth
    of all applications); training on the distinct counts keeps the forest's
    size independent of the largest one.
    """
    return forest_holdout_on(_events_feature_rows(spark, tables_dir))


def model_comparison(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Least squares (clamped) and the forest (unclamped) on one shared split."""
    df = _model_columns(prepared_ad_extract(read_table(spark, tables_dir, "ad_extract")), "applications", ["cpa", "visits"])
    counts = prepare.CountClasses(df, "applications")
    data = _persist(counts.encode(models.assemble(df, ["cpa", "visits"])))
    try:
        train, test = prepare.split_by_key(data, AD_KEY, seed)
        glm = models.least_squares("applications").fit(train)
        forest = models.forest_classifier(counts.CODE, seed=seed).fit(train)
        scored = glm.transform(test).withColumn("prediction", clamp_count("prediction"))
        scored = forest.copy({forest.getParam("predictionCol"): "_forest_code"}).transform(scored)
        scored = scored.withColumn("forest_prediction", counts.decode(F.col("_forest_code")))
        err_g = F.col("applications") - F.col("prediction")
        err_f = F.col("applications") - F.col("forest_prediction")
        m = scored.agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(err_g * err_g).alias("mse_g"),
            F.avg(err_f * err_f).alias("mse_f"),
            F.var_pop("applications").alias("var"),
        ).first()
    finally:
        data.unpersist()

    def rmse(mse):
        return None if mse is None else mse**0.5

    def r2(mse):
        return None if not m["var"] else 1.0 - mse / m["var"]

    rows = [
        ("least_squares", m["n"], rmse(m["mse_g"]), r2(m["mse_g"])),
        ("random_forest", m["n"], rmse(m["mse_f"]), r2(m["mse_f"])),
    ]
    return spark.createDataFrame(rows, "model string, test_rows bigint, rmse double, r2 double")


# ---------------------------------------------------------------- whole-table fits

def glm_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares intercept and coefficients on (cpa, visits) over all rows."""
    df = models.assemble(prepared_ad_extract(read_table(spark, tables_dir, "ad_extract")), ["cpa", "visits"])
    model = models.least_squares("applications").fit(df)
    coefs = models.coefficient_map(model, ["cpa", "visits"])
    return spark.createDataFrame(
        [(float(model.intercept), coefs["cpa"], coefs["visits"], int(model.summary.numInstances))],
        "intercept double, coef_cpa double, coef_visits double, rows bigint",
    )


def glm_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every extract row with least squares fitted on the whole extract."""
    df = prepared_ad_extract(read_table(spark, tables_dir, "ad_extract"))
    model = models.least_squares("applications").fit(models.assemble(df, ["cpa", "visits"]))
    raw = models.linear_prediction(model.intercept, models.coefficient_map(model, ["cpa", "visits"]))
    return df.select(
        "jobid",
        "clientid",
        "onetcode",
        "applications",
        raw.alias("raw_prediction"),
    ).withColumn("prediction", clamp_count("raw_prediction"))


def forest_scoring(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Batch forecast: the forest fitted on all rows scores every row."""
    df = _model_columns(prepared_ad_extract(read_table(spark, tables_dir, "ad_extract")), "applications", ["cpa", "visits"])
    counts = prepare.CountClasses(df, "applications")
    data = counts.encode(models.assemble(df, ["cpa", "visits"]))
    cached = _persist(data)
    try:
        model = models.forest_classifier(counts.CODE, seed=seed).fit(cached)
    finally:
        cached.unpersist()
    return model.transform(data).select(
        "jobid", "clientid", "onetcode", "applications", counts.decode(F.col("prediction")).alias("prediction")
    )


def _spend_numbers(spark, tables_dir) -> DataFrame:
    return prepare.cast_fill(
        read_table(spark, tables_dir, "spend_extract"), ["spend", "visitsorganic", "applicationspaid"]
    )


def ridge_path(spark: SparkSession, tables_dir: str, reg_params: Sequence[float] = REG_PARAMS) -> DataFrame:
    """L2-penalised least squares on (spend, organic visits) at each penalty."""
    df = _persist(models.assemble(_spend_numbers(spark, tables_dir), ["spend", "visitsorganic"]))
    try:
        est = models.least_squares("applicationspaid")
        rows = []
        for reg in reg_params:
            m = est.copy({est.regParam: float(reg)}).fit(df)
            c = m.coefficients.toArray()
            rows.append((float(reg), float(m.intercept), float(c[0]), float(c[1])))
    finally:
        df.unpersist()
    return spark.createDataFrame(rows, "reg_param double, intercept double, coef_spend double, coef_visits double")


def poisson_glm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poisson regression with log link on (spend, organic visits)."""
    df = models.assemble(_spend_numbers(spark, tables_dir), ["spend", "visitsorganic"])
    m = models.glm("applicationspaid", family="poisson", link="log").fit(df)
    c = m.coefficients.toArray()
    s = m.summary
    return spark.createDataFrame(
        [(float(m.intercept), float(c[0]), float(c[1]), int(s.numInstances), float(s.deviance))],
        "intercept double, coef_spend double, coef_visits double, rows bigint, deviance double",
    )


def gamma_glm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gamma regression with log link on rows with a positive label."""
    df = _spend_numbers(spark, tables_dir).filter(F.col("applicationspaid") > 0)
    df = models.assemble(df, ["spend", "visitsorganic"])
    m = models.glm("applicationspaid", family="gamma", link="log").fit(df)
    c = m.coefficients.toArray()
    return spark.createDataFrame(
        [(float(m.intercept), float(c[0]), float(c[1]), int(m.summary.numInstances))],
        "intercept double, coef_spend double, coef_visits double, rows bigint",
    )


# ---------------------------------------------------------------- presplit pair

PRESPLIT_NAMES = {"applications_paid": "_c0", "spend": "_c1", "visits_organic": "_c2", "age": "_c3"}
PRESPLIT_FEATURES = ("visits_organic", "age", "spend")


def _presplit(spark, tables_dir, name) -> DataFrame:
    return prepare.cast_only(read_table(spark, tables_dir, name), PRESPLIT_NAMES).select(*PRESPLIT_NAMES)


def _complete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return df.filter(cond)


def _fit_presplit(spark, tables_dir):
    used = ["applications_paid", *PRESPLIT_FEATURES]
    train = _complete(_presplit(spark, tables_dir, "presplit_train"), used)
    model = models.least_squares("applications_paid").fit(models.assemble(train, PRESPLIT_FEATURES))
    return model, models.coefficient_map(model, PRESPLIT_FEATURES)


def glm_presplit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares on the supplied train extract, scored on the supplied test extract."""
    model, coefs = _fit_presplit(spark, tables_dir)
    used = ["applications_paid", *PRESPLIT_FEATURES]
    test = _complete(_presplit(spark, tables_dir, "presplit_test"), used)
    pred = test.withColumn("prediction", models.linear_prediction(model.intercept, coefs))
    m = evaluate.regression_metrics(pred, "applications_paid").first()
    return spark.createDataFrame(
        [
            (
                float(model.intercept),
                coefs["visits_organic"],
                coefs["age"],
                coefs["spend"],
                int(model.summary.numInstances),
                int(m["rows"]),
                m["mse"],
                m["r2"],
            )
        ],
        "intercept double, coef_visits_organic double, coef_age double, coef_spend double, "
        "train_rows bigint, test_rows bigint, mse double, r2 double",
    )


def presplit_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every supplied test row with the unrounded least-squares prediction."""
    model, coefs = _fit_presplit(spark, tables_dir)
    test = _presplit(spark, tables_dir, "presplit_test")
    return test.select(
        "applications_paid", "spend", "visits_organic", "age",
        models.linear_prediction(model.intercept, coefs).alias("prediction"),
    )


# ---------------------------------------------------------------- searches

SPEND_FEATURE_SETS = {
    1: ("spend", "indexed_city", "visits"),
    2: ("spend", "visits"),
    3: ("spend", "visits", "indexed_location", "indexed_city"),
    4: ("spend", "visits", "indexed_location"),
}
AD_GLM_FEATURE_SETS = {
    1: ("cpa", "visits"),
    2: ("cpa", "age"),
    3: ("cpa", "visits", "indexed_city", "indexed_location", "age"),
    4: ("cpa", "visits", "age", "indexed_location"),
}
FOREST_FEATURE_SETS = {
    1: ("cpa", "visits"),
    2: ("cpa",),
    3: ("cpa", "age", "num_sources"),
    4: ("cpa", "age"),
    5: ("cpa", "indexed_location"),
    6: ("cpa", "indexed_onet"),
}
FOREST_MAX_BINS = (316, 314, 318)
FOREST_NUM_TREES = (18, 19, 20)


def _with_sets(df: DataFrame, sets: Mapping[int, Sequence[str]]) -> DataFrame:
    return models.assemble_feature_sets(df, {f"features{k}": v for k, v in sets.items()})


def _set_columns(sets: Mapping[int, Sequence[str]]) -> dict[str, Sequence[str]]:
    return {f"features{k}": v for k, v in sets.items()}


def _with_folds(df: DataFrame, num_folds: int, seed: int) -> DataFrame:
    return df.withColumn("_fold", prepare.keyed_fold(AD_KEY, num_folds, seed))


def _spend_search_table(spark, tables_dir, num_folds=3, seed=SEED):
    used = sorted({c for cols in SPEND_FEATURE_SETS.values() for c in cols})
    df = _model_columns(prepared_spend_extract(read_table(spark, tables_dir, "spend_extract")), "applications", used)
    return _persist(_with_folds(_with_sets(df, SPEND_FEATURE_SETS), num_folds, seed))


def _spend_search(df, num_folds=3, metric="rmse"):
    est = models.least_squares("applications")
    candidates = [(k, r) for k in SPEND_FEATURE_SETS for r in REG_PARAMS]
    maps = tuning.param_grid(
        est, {"featuresCol": [f"features{k}" for k in SPEND_FEATURE_SETS], "regParam": list(REG_PARAMS)}
    )
    scores = tuning.cross_validated_scores(
        df, est, maps, "applications", "_fold", num_folds, feature_columns=_set_columns(SPEND_FEATURE_SETS), metric=metric
    )
    return est, candidates, maps, scores


def glm_tuned_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (feature set, penalty) candidate with its mean 3-fold RMSE and rank."""
    df = _spend_search_table(spark, tables_dir)
    try:
        _, candidates, _, scores = _spend_search(df)
    finally:
        df.unpersist()
    ranks = tuning.rank_best(scores)
    rows = [(k, float(r), s, rk) for (k, r), s, rk in zip(candidates, scores, ranks)]
    return spark.createDataFrame(rows, "feature_set bigint, reg_param double, mean_rmse double, rank bigint")


def glm_tuned(spark: SparkSession, tables_dir: str, seed: int = SEED, metric: str = "rmse") -> DataFrame:
    """Picks the best candidate by the cross-validated ``metric`` (``rmse``, ``mae`` or
    ``r2``), refits it on all rows and gates it on a 30% sample."""
    df = _spend_search_table(spark, tables_dir, seed=seed)
    try:
        est, candidates, maps, scores = _spend_search(df, metric=metric)
        best = tuning.rank_best(scores, metric).index(1)
        model = est.copy(maps[best]).fit(df)
        _, sample = prepare.split_by_key(df, AD_KEY, seed)
        pred = model.transform(sample).withColumn("prediction", clamp_count("prediction"))
        m = evaluate.regression_metrics(pred, "applications").first()
    finally:
        df.unpersist()
    k, reg = candidates[best]
    r2 = m["r2"]
    return spark.createDataFrame(
        [(k, float(reg), m["rmse"], r2, bool(r2 is not None and r2 > GLM_MIN_R2))],
        "feature_set bigint, reg_param double, rmse double, r2 double, passed boolean",
    )


def glm_feature_search(spark: SparkSession, tables_dir: str, num_folds: int = 4, seed: int = SEED) -> DataFrame:
    """Unpenalised least squares over four feature sets of the ad extract, 4 folds."""
    df = prepared_ad_extract(read_table(spark, tables_dir, "ad_extract"), ("cpa", "age", "visits", "applications", "num_sources"))
    df = prepare.index_categories(df, {"state": "indexed_location", "city": "indexed_city"})
    df = _with_folds(_with_sets(df, AD_GLM_FEATURE_SETS), num_folds, seed)
    est = models.least_squares("applications")
    maps = [{est.featuresCol: f"features{k}"} for k in AD_GLM_FEATURE_SETS]
    scores = tuning.cross_validated_scores(
        df, est, maps, "applications", "_fold", num_folds, feature_columns=_set_columns(AD_GLM_FEATURE_SETS)
    )
    ranks = tuning.rank_best(scores)
    rows = [(k, s, r) for k, s, r in zip(AD_GLM_FEATURE_SETS, scores, ranks)]
    return spark.createDataFrame(rows, "feature_set bigint, mean_rmse double, rank bigint")


def _forest_search_table(spark, tables_dir, num_folds, seed):
    df = prepared_ad_extract(read_table(spark, tables_dir, "ad_extract"), ("cpa", "visits", "applications", "age", "num_sources"))
    df = df.withColumn("onet_detail", onet_detail("onetcode"))
    df = prepare.index_categories(df, {"state": "indexed_location", "onet_detail": "indexed_onet"})
    used = sorted({c for cols in FOREST_FEATURE_SETS.values() for c in cols})
    df = _model_columns(df, "applications", used)
    counts = prepare.CountClasses(df, "applications")
    df = counts.encode(_with_sets(df, FOREST_FEATURE_SETS))
    return _with_folds(df, num_folds, seed), counts


def forest_search(
    spark: SparkSession,
    tables_dir: str,
    num_trees: Sequence[int] | None = None,
    num_folds: int = 3,
    seed: int = SEED,
    parallelism: int = 16,
):
    df, counts = _forest_search_table(spark, tables_dir, num_folds, seed)
    est = models.forest_classifier(counts.CODE, seed=seed)
    trees = list(num_trees) if num_trees else [None]
    candidates = [(k, b, t) for k in FOREST_FEATURE_SETS for b in FOREST_MAX_BINS for t in trees]
    maps = []
    for k, b, t in candidates:
        m = {est.featuresCol: f"features{k}", est.maxBins: b}
        if t is not None:
            m[est.numTrees] = t
        maps.append(m)
    scores = tuning.cross_validated_scores(
        df, est, maps, "applications", "_fold", num_folds, parallelism, decode=counts.decode
    )
    return candidates, scores, tuning.rank_best(scores)


def forest_feature_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest over six feature sets x three bin limits, 3-fold mean RMSE and rank."""
    candidates, scores, ranks = forest_search(spark, tables_dir)
    rows = [(k, b, s, r) for (k, b, _), s, r in zip(candidates, scores, ranks)]
    return spark.createDataFrame(rows, "feature_set bigint, max_bins bigint, mean_rmse double, rank bigint")


def forest_tree_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forest search with the tree-count axis (18, 19, 20) switched on."""
    candidates, scores, ranks = forest_search(spark, tables_dir, FOREST_NUM_TREES)
    rows = [(k, b, t, s, r) for (k, b, t), s, r in zip(candidates, scores, ranks)]
    return spark.createDataFrame(
        rows, "feature_set bigint, max_bins bigint, num_trees bigint, mean_rmse double, rank bigint"
    )


# The optional axes of the least-squares search: family and link, L2 penalty,
# iteration cap, over the ad-extract feature sets.
FAMILY_LINKS = (
    ("gaussian", "identity"),
    ("gaussian", "log"),
    ("poisson", "log"),
    ("poisson", "identity"),
    ("gamma", "log"),
    ("gamma", "identity"),
)
FAMILY_REG_PARAMS = (0.0, 0.025, 0.05, 0.075, 0.1, 0.2, 0.3)
FAMILY_MAX_ITERS = (5, 10, 1)


def glm_family_search(
    spark: SparkSession,
    tables_dir: str,
    num_folds: int = 4,
    seed: int = SEED,
    family_links: Sequence[tuple[str, str]] = FAMILY_LINKS,
    reg_params: Sequence[float] = FAMILY_REG_PARAMS,
    max_iters: Sequence[int] = FAMILY_MAX_ITERS,
) -> DataFrame:
    """Cross-validated GLMs over family/link, penalty, iteration cap and feature set.

    One row per candidate: ``family, link, reg_param, max_iter, feature_set,
    mean_rmse, rank``. A candidate that cannot be fitted on some fold (for
    example an identity link that drives a Poisson mean below zero) keeps a
    NULL ``mean_rmse`` and rank.
    """
    df = prepared_ad_extract(
        read_table(spark, tables_dir, "ad_extract"), ("cpa", "age", "visits", "applications", "num_sources")
    )
    df = prepare.index_categories(df, {"state": "indexed_location", "city": "indexed_city"})
    df = _with_folds(_with_sets(df, AD_GLM_FEATURE_SETS), num_folds, seed)
    est = models.glm("applications")
    candidates = [
        (fam, link, reg, it, k)
        for fam, link in family_links
        for reg in reg_params
        for it in max_iters
        for k in AD_GLM_FEATURE_SETS
    ]
    # Gaussian with identity link is solved directly, without iterations, so
    # candidates differing only in the iteration cap are one fit.
    def fit_key(c):
        fam, link, reg, it, k = c
        return (fam, link, reg, None if (fam, link) == ("gaussian", "identity") else it, k)

    distinct = sorted({fit_key(c) for c in candidates}, key=str)
    maps = []
    for fam, link, reg, it, k in distinct:
        m = {est.family: fam, est.link: link, est.regParam: reg, est.featuresCol: f"features{k}"}
        if it is not None:
            m[est.maxIter] = it
        maps.append(m)
    fitted = tuning.cross_validated_scores(
        df, est, maps, "applications", "_fold", num_folds, tolerate_failures=True,
        feature_columns=_set_columns(AD_GLM_FEATURE_SETS),
    )
    by_key = dict(zip(distinct, fitted))
    scores = [by_key[fit_key(c)] for c in candidates]
    ranks = tuning.rank_best(scores)
    rows = [
        (fam, link, float(reg), it, k, None if s != s else s, r)
        for (fam, link, reg, it, k), s, r in zip(candidates, scores, ranks)
    ]
    return spark.createDataFrame(
        rows,
        "family string, link string, reg_param double, max_iter bigint, feature_set bigint, "
        "mean_rmse double, rank bigint",
    )
