"""Train/test exports for an external trainer, and the staged model suite.

Each row's part comes from a hash of its ad key, so the rows are tagged in a
single pass; the tagged table is checkpointed to the shared folder once and
both CSV folders are written from it, so the input is scanned once and the
two folders always agree with the returned rows.
"""

from __future__ import annotations

import os
import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield.operators import prepare
from adyield.operators.rollup import AD_KEY
from adyield.runtime import fresh_folder, path_exists, shared_root
from adyield.sources.csv import write_csv
from adyield.sources.tables import read_table

SEED = 42
EXPORT_COLUMNS = ("jobid", "clientid", "spend", "age", "visitsorganic", "applicationspaid")
CATEGORICAL = ("state", "city", "onetcode")


def write_split(
    df: DataFrame,
    columns: Sequence[str],
    train_path: str,
    test_path: str,
    seed: int = SEED,
    test_fraction: float = 0.3,
) -> DataFrame:
    """Tags each row 'train' or 'test' (~70/30 by ad), writes both parts as
    headerless CSV folders (failing if a folder exists) and returns the rows
    with their ``part``."""
    tagged = df.select(*columns, prepare.keyed_part(AD_KEY, seed, test_fraction).alias("part"))
    shared_root(df.sparkSession)
    for path in (train_path, test_path):
        if path_exists(df.sparkSession, path):
            raise FileExistsError(f"{path} exists; neither part was written")
    tagged = tagged.checkpoint(eager=True)
    for part, path in (("train", train_path), ("test", test_path)):
        write_csv(tagged.filter(F.col("part") == part).select(*columns), path, header=False)
    return tagged


def _targets(spark, purpose, train_path, test_path):
    if train_path and test_path:
        return train_path, test_path
    root = fresh_folder(spark, purpose)
    return os.path.join(root, "train"), os.path.join(root, "test")


def export_split(
    spark: SparkSession,
    tables_dir: str,
    train_path: str | None = None,
    test_path: str | None = None,
) -> DataFrame:
    """Spend extract without its categorical columns, split and written as CSV."""
    extract = read_table(spark, tables_dir, "spend_extract")
    train_path, test_path = _targets(spark, "export_split", train_path, test_path)
    return write_split(extract.drop(*CATEGORICAL), EXPORT_COLUMNS, train_path, test_path)


def export_indexed(
    spark: SparkSession,
    tables_dir: str,
    train_path: str | None = None,
    test_path: str | None = None,
) -> DataFrame:
    """As ``export_split``, after replacing city and occupation code by frequency ranks."""
    extract = read_table(spark, tables_dir, "spend_extract")
    indexed = prepare.index_categories(extract, {"city": "indexed_city", "onetcode": "indexed_onet"})
    train_path, test_path = _targets(spark, "export_indexed", train_path, test_path)
    return write_split(
        indexed.drop(*CATEGORICAL),
        (*EXPORT_COLUMNS, "indexed_city", "indexed_onet"),
        train_path,
        test_path,
    )


def _folder_written(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path).inputFiles()
    except Exception:
        return False
    return True


def model_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the export, the least-squares holdout and the forest holdout in order.

    One row per stage that ran: ``stage, seq, r2, passed``. A stage that raises
    is reported as failed and stops the run.
    """
    from adyield.plans import modelling

    rows = []

    def export_stage():
        root = fresh_folder(spark, "model_suite")
        train, test = os.path.join(root, "train"), os.path.join(root, "test")
        export_split(spark, tables_dir, train, test)
        return None, _folder_written(spark, train) and _folder_written(spark, test)

    def holdout(job):
        def run():
            r = job(spark, tables_dir).first()
            return r["r2"], bool(r["passed"])

        return run

    stages = [
        ("export_split", export_stage),
        ("glm_holdout", holdout(modelling.glm_holdout)),
        ("forest_holdout", holdout(modelling.forest_holdout)),
    ]
    for seq, (name, run) in enumerate(stages, start=1):
        try:
            r2, passed = run()
        except Exception as error:
            warnings.warn(f"stage {name} failed: {error}")
            rows.append((name, seq, None, False))
            break
        rows.append((name, seq, r2, passed))
    return spark.createDataFrame(rows, "stage string, seq bigint, r2 double, passed boolean")
