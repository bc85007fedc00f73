"""Streaming reads of the event log.

Events arrive as Parquet files in a folder; the file source takes them in
arrival (modification) order, each file's rows in file order, and records in
its checkpoint which files each micro-batch consumed, so a restart neither
skips nor re-reads a file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adyield.sources.schemas import AD_EVENTS


def event_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str = "ad_events*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The event log as a stream with its declared schema.

    ``file_pattern`` matches event files, or tables stored as folders of files.
    """
    reader = spark.readStream.schema(AD_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(os.path.join(folder, file_pattern))
