"""Written intermediate tables and connected components."""

from __future__ import annotations

import os
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield.runtime import fresh_folder, remove_own, ship_package

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` to the shared folder and reads it back: a lineage cut that
    outlives lost executors and is computed once however often it is read."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Removes tables that ``stored`` wrote and that nothing reads any more."""
    for table in tables:
        remove_own(table.sparkSession, _folders.pop(table))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (integer columns ``a``, ``b``).

    ``root`` is the smallest node of the component. Alternates large-star and
    small-star steps, which rehang each node's neighbours on the smallest one,
    until the links no longer change; the number of steps grows with the
    logarithm of the component size, and each step is a join of links.
    """
    a, b = F.col("a"), F.col("b")

    def settled(edges: DataFrame) -> tuple[DataFrame, tuple]:
        edges = stored(edges.where(a != b).distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return edges, tuple(state)

    edges, state = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = edges.select("a", "b").union(edges.select(b.alias("a"), a.alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), a).alias("low"))
        large = both.join(lowest, "a").where(b > a).select(b.alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(b.alias("a"), F.col("low").alias("b"))
        edges, after = settled(small.union(lowest.select("a", "low")))
        if after == state:
            break
        state = after
    roots = edges.select(b.alias("node"), b.alias("root")).distinct()
    return edges.select(a.alias("node"), b.alias("root")).union(roots)
