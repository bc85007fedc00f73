"""Table readers.

Tables live as Parquet under a folder given by the caller, one
``<name>.parquet`` per table. Reads use the declared schema where one exists,
so the scan reads only the columns a plan needs and filters push down. Text
extracts may instead be CSV, as ``<name>.csv``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adyield.runtime import path_exists
from adyield.sources.csv import read_csv_header, read_csv_positional
from adyield.sources.schemas import PRESPLIT, TABLE_SCHEMAS, TEXT_EXTRACTS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema.

    A text extract without a Parquet table is read from ``<name>.csv``, a file
    or folder: by column name from its header, the presplit pair by position.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if name in TEXT_EXTRACTS and not path_exists(spark, table_path(tables_dir, name)):
        path = os.path.join(tables_dir, f"{name}.csv")
        if schema is PRESPLIT:
            return read_csv_positional(spark, path, schema.names)
        return read_csv_header(spark, path).select(*schema.names)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
