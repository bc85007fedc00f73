"""Taking in text extracts for modelling, and what their job boards tell about applications."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield.functions.columns import clamp_count, finite, to_double
from adyield.operators import evaluate, models, prepare
from adyield.operators.rollup import AD_KEY
from adyield.runtime import fresh_folder, path_exists
from adyield.sources.tables import read_table

REQUIRED = ("applications", "cpa", "visits")
NUMBERS = (*REQUIRED, "age", "num_sources")
INTAKE_COLUMNS = ("jobid", "clientid", "onetcode", *NUMBERS, "bad_columns", "accepted")


def typed(extract: DataFrame) -> DataFrame:
    """The extract with its numbers as doubles, NULL unless the text is a finite number."""
    return extract.withColumns({c: finite(to_double(c)) for c in NUMBERS})


def bad_columns() -> F.Column:
    """Names of the required columns whose text is no finite number, joined by ', '."""
    return F.concat_ws(", ", *(F.when(finite(to_double(c)).isNull(), F.lit(c)) for c in REQUIRED))


def take_in(extract: DataFrame, accepted_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Writes usable rows as a typed table and the others, as read, to a quarantine
    with their ``bad_columns``. Returns both tables; neither path may exist."""
    spark = extract.sparkSession
    for path in (accepted_path, quarantine_path):
        if path_exists(spark, path):
            raise FileExistsError(path)
    marked = extract.withColumn("bad_columns", bad_columns())
    typed(marked.where("bad_columns = ''").drop("bad_columns")).write.parquet(accepted_path)
    marked.where("bad_columns != ''").write.parquet(quarantine_path)
    return spark.read.parquet(accepted_path), spark.read.parquet(quarantine_path)


def extract_intake(
    spark: SparkSession, tables_dir: str, accepted_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Takes in the ad extract; every row comes back once, typed, with what is wrong with it.

    Without paths, both tables go to fresh folders.
    """
    accepted, rejected = take_in(
        read_table(spark, tables_dir, "ad_extract"),
        accepted_path or fresh_folder(spark, "extract-accepted"),
        quarantine_path or fresh_folder(spark, "extract-quarantine"),
    )
    good = accepted.withColumns({"bad_columns": F.lit(""), "accepted": F.lit(True)})
    bad = typed(rejected).withColumn("accepted", F.lit(False))
    return good.select(*INTAKE_COLUMNS).unionByName(bad.select(*INTAKE_COLUMNS))


def board_feature_value(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Least squares on cost per application and visits, without and with one 0/1
    feature per job board, both scored on the same test rows.

    Only the names of the boards reach the driver. Without a usable training row there is no result.
    """
    extract = read_table(spark, tables_dir, "ad_extract").where(bad_columns() == "")
    boards = F.filter(F.transform(F.split("source", ","), lambda b: F.lower(F.trim(b))), lambda b: b != "")
    rows = typed(extract).select(*AD_KEY, *REQUIRED, F.coalesce(boards, F.array().cast("array<string>")).alias("ran_on"))
    names = sorted(r[0] for r in rows.select(F.explode("ran_on")).distinct().collect())
    sets = {"base": ["cpa", "visits"], "boards": ["cpa", "visits"]}
    if names:
        flags = CountVectorizerModel.from_vocabulary(names, inputCol="ran_on", outputCol="flags")
        rows = flags.setBinary(True).transform(rows)
        sets["boards"].append("flags")
    data = models.assemble_feature_sets(rows, sets).select(*AD_KEY, "applications", *sets).persist()
    out = []
    try:
        train, test = prepare.split_by_key(data, AD_KEY, seed)
        for name in sets if not train.isEmpty() else ():
            # Boards that always run together make the normal equations singular; Spark then solves them iteratively.
            model = LinearRegression(labelCol="applications", featuresCol=name).fit(train)
            scored = model.transform(test).withColumn("prediction", clamp_count("prediction"))
            m = evaluate.regression_metrics(scored, "applications").first()
            out.append((name, model.numFeatures, m["rows"], m["rmse"], m["r2"]))
    finally:
        data.unpersist()
    return spark.createDataFrame(out, "model string, features bigint, test_rows bigint, rmse double, r2 double")
