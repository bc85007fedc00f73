"""CSV sources and sinks for the text extracts.

Extracts are read with every column as text (no schema inference), by header
name or by position. Writes produce a folder of part files and refuse to
overwrite an existing folder. CSV holds no vectors, so vector columns are
rejected before writing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv_header(spark: SparkSession, path: str) -> DataFrame:
    """CSV folder or file with a header row; all columns are strings."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def read_csv_positional(spark: SparkSession, path: str, names: Sequence[str] | None = None) -> DataFrame:
    """Headerless CSV addressed by position (``_c0``, ``_c1``, ...), optionally renamed."""
    schema = None
    if names:
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    reader = spark.read.option("header", False).option("inferSchema", False)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists") -> None:
    """Writes ``df`` as a CSV folder, columns in frame order; fails if ``path`` exists.

    Blanks around values are kept, so text reads back exactly; NULL is
    written as an empty field and '' as a quoted empty string.
    """
    vectors = [f.name for f in df.schema.fields if isinstance(f.dataType, VectorUDT)]
    if vectors:
        raise ValueError(f"CSV cannot hold vector columns: {vectors}")
    (
        df.write.mode(mode)
        .option("header", header)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
