"""Turning text extracts into numeric modelling tables.

Category indices are frequency ranks computed as Spark aggregations: counts
per value, one distributed sort, and per-partition offsets. The dictionary
never passes through the driver, and it is joined back to the rows, so the
optimizer can broadcast it when its measured size is small and sort-merge
(with skew splitting) when it is not.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adyield.functions.columns import bucket_hash, fill_missing, to_double

HASH_RANGE = 10000


def cast_fill(df: DataFrame, columns: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Casts text columns to double, NULL for non-numbers, then fills NULL/NaN with 99999.

    ``columns`` maps output name to source column, or lists columns cast in place.
    """
    mapping = columns if isinstance(columns, Mapping) else {c: c for c in columns}
    return df.withColumns({out: fill_missing(to_double(src)) for out, src in mapping.items()})


def cast_only(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Casts text to double (non-numbers become NULL) without any fill."""
    return df.withColumns({out: to_double(src) for out, src in columns.items()})


def global_positions(df: DataFrame, order_cols: Sequence, position_col: str = "_pos") -> DataFrame:
    """Adds each row's 0-based position in a total order, without a one-task window.

    The rows are range-partitioned and sorted, each row gets its partition id
    and a within-partition id, and the result is checkpointed so both uses of
    that partitioning agree. Offsets come from a table with one row per
    partition, which is the only thing broadcast.
    """
    from adyield.runtime import shared_root

    shared_root(df.sparkSession)
    tagged = (
        df.orderBy(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = tagged.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        tagged.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
        .withColumn(position_col, F.col("_offset") + F.col("_mid") - F.col("_first"))
        .drop("_pid", "_mid", "_offset", "_first")
    )


def frequency_ranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Category dictionaries: ``column_name, value, rows, index``.

    For each column, non-NULL values are ranked by descending row count, ties
    by ascending code point, from 0; the NULL value (if any) gets the number
    of distinct non-NULL values. Text is compared exactly.
    """
    # One scan for all columns: each row becomes (column_name, value) pairs.
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    stacked = df.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, value)")
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    # NULL sorts after every value of its column, so its position is the
    # number of distinct non-NULL values, which is its index.
    ranked = global_positions(
        counts,
        [F.col("column_name"), F.col("value").isNull(), F.col("rows").desc(), F.col("value")],
    )
    start = ranked.groupBy("column_name").agg(F.min("_pos").alias("_start"))
    # One row per column, however large the dictionary; joining by it would gather a column in one task.
    return ranked.join(F.broadcast(start), "column_name").select(
        "column_name",
        "value",
        "rows",
        (F.col("_pos") - F.col("_start")).cast("double").alias("index"),
    )


def apply_index(df: DataFrame, dictionary: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Adds one index column per input column using a dictionary of ``frequency_ranks``."""
    out = df
    for src, dst in mapping.items():
        d = dictionary.filter(F.col("column_name") == src).select(
            F.col("value").alias("_v"), F.col("index").alias(dst)
        )
        out = out.join(d, out[src].eqNullSafe(d["_v"]), "left").drop("_v")
    return out


def index_categories(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Frequency-rank indices for several columns, fitted over ``df`` itself."""
    dictionary = frequency_ranks(df, list(mapping))
    return apply_index(df, dictionary, mapping)


def source_terms(df: DataFrame, keys: Sequence[str], col: str = "source", pattern: str = r"(?U)\s+") -> DataFrame:
    """Lower-cased terms per row with their counts.

    ``pattern`` matches what separates terms. By default that is white space, so
    commas stay attached to terms, as the source lists are joined by ', '. With
    ``r"[\\s,]+"`` ``alpha,`` and ``alpha`` are one term.
    """
    terms = df.select(
        *keys, F.explode(F.split(F.lower(F.col(col)), pattern)).alias("term")
    ).filter(F.col("term") != "")
    return terms.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("count"))


def keyed_part(keys: Sequence[str], seed: int = 42, test_fraction: float = 0.3):
    """'test' or 'train' from a hash of the seed and key columns.

    The part of a key never depends on other rows, row order or partitioning.
    """
    h = bucket_hash(seed, *keys) % F.lit(HASH_RANGE)
    return F.when(h < F.lit(int(round(test_fraction * HASH_RANGE))), F.lit("test")).otherwise(
        F.lit("train")
    )


def keyed_fold(keys: Sequence[str], num_folds: int, seed: int = 42):
    """Fold number 0..num_folds-1 from a salted hash of the key columns."""
    return (bucket_hash(f"fold-{seed}", *keys) % F.lit(num_folds)).cast("int")


def split_by_key(df: DataFrame, keys: Sequence[str], seed: int = 42, test_fraction: float = 0.3):
    """Disjoint (train, test) parts; every row of one key lands on one side."""
    tagged = df.withColumn("_part", keyed_part(keys, seed, test_fraction))
    train = tagged.filter(F.col("_part") == "train").drop("_part")
    test = tagged.filter(F.col("_part") == "test").drop("_part")
    return train, test


def label_distribution(df: DataFrame, label: str = "applications") -> DataFrame:
    """Rows and share per distinct label value."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("total"))
    return counts.crossJoin(F.broadcast(total)).select(label, "rows", (F.col("rows") / F.col("total")).alias("share"))


def label_classes(df: DataFrame, label: str) -> int:
    """Truncated maximum label plus one: the class count of a count classifier."""
    top = df.agg(F.max(label).alias("m")).first()["m"]
    return int(top) + 1 if top is not None else 1


class CountClasses:
    """Application counts as classifier classes, numbered by increasing value.

    A forest over count classes only needs the counts that occur: classes
    that never occur add nothing to any impurity or vote, and numbering the
    occurring counts in increasing order keeps every argmax tie resolved the
    same way. So the trees equal those of a classifier with one class per
    integer from 0 to the largest count, while histograms and leaf vectors
    grow with the number of distinct counts instead of the largest count.
    """

    CODE = "_class"

    def __init__(self, df: DataFrame, label: str):
        self.label = label
        self.values = sorted(float(r[0]) for r in df.select(label).distinct().collect())
        self.codes = df.sparkSession.createDataFrame(
            [(v, float(i)) for i, v in enumerate(self.values)], f"`{label}` double, {self.CODE} double"
        )

    @property
    def num_classes(self) -> int:
        return max(len(self.values), 1)

    def encode(self, df: DataFrame) -> DataFrame:
        """Adds the nominal class code; the code table has one row per distinct count."""
        coded = df.join(self.codes, self.label)
        return as_class_label(coded, self.CODE, self.num_classes)

    def decode(self, code) -> F.Column:
        """The count a class code stands for."""
        values = F.array(*[F.lit(v) for v in self.values])
        return F.element_at(values, code.cast("int") + F.lit(1))


def as_class_label(df: DataFrame, label: str, classes: int) -> DataFrame:
    """Marks a count label as nominal with ``classes`` values for Spark ML classifiers."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": int(classes), "name": label}}
    return df.withMetadata(label, meta)
