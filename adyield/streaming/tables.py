"""Live tables behind stateful streams.

In update mode a streaming aggregation emits, per micro-batch, the current value of
every key that changed. Each batch goes to a folder of its own, named by its
number, so a batch that is replayed after a failure writes the same folder again.
Readers take the newest row of each key.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adyield.runtime import path_exists


def write_changes(changed: DataFrame, batch_id: int, path: str) -> None:
    changed.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))


def current_rows(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key; no rows if no batch has been written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType([*schema.fields]).add("batch", "long")).parquet(path)
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*(c for c in schema.names if c not in keys)), "batch").alias("row"))
    return newest.select(*(c if c in keys else f"row.{c}" for c in schema.names))
