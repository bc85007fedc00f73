"""Data-quality counts for the event log, the feature table and the extracts.

Each check is one aggregation pass producing one-row counts, reshaped to
rule rows with ``stack``; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adyield.functions.columns import epoch_micros, finite, parses_as_nan, parses_as_number, utc_day
from adyield.operators.rollup import AD_KEY
from adyield.runtime import shared_root

MICROS_PER_HOUR = 3600 * 1_000_000
LATE_AFTER_MICROS = 24 * MICROS_PER_HOUR


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _stack(one_row: DataFrame, names: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return one_row.selectExpr(f"stack({len(names)}, {pairs}) as ({name_col}, {value_col})")


def _lateness_micros():
    return epoch_micros("ingested_at") - epoch_micros("timestamp")


EVENT_RULES = (
    "all",
    "jobid_null",
    "jobid_empty",
    "clientid_null",
    "source_null",
    "medium_null",
    "medium_not_cpa",
    "measure_null",
    "timestamp_null",
    "cost_without_application",
    "negative_cost",
    "late",
    "event_id_repeated",
)


def event_validation(events: DataFrame) -> DataFrame:
    """Rows of the raw event log per data-quality rule (``rule, rows``)."""
    c = F.col
    per_rule = events.agg(
        F.count(F.lit(1)).alias("all"),
        _count_if(c("jobid").isNull()).alias("jobid_null"),
        _count_if(c("jobid") == "").alias("jobid_empty"),
        _count_if(c("clientid").isNull()).alias("clientid_null"),
        _count_if(c("source").isNull()).alias("source_null"),
        _count_if(c("medium").isNull()).alias("medium_null"),
        _count_if(c("medium") != "CPA").alias("medium_not_cpa"),
        _count_if(
            c("visitspaid").isNull() | c("applicationspaid").isNull() | c("bestcost").isNull()
        ).alias("measure_null"),
        _count_if(c("timestamp").isNull()).alias("timestamp_null"),
        _count_if((c("applicationspaid") == 0) & (c("bestcost") > 0)).alias("cost_without_application"),
        _count_if(c("bestcost") < 0).alias("negative_cost"),
        _count_if(_lateness_micros() > LATE_AFTER_MICROS).alias("late"),
    )
    repeated = (
        events.groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("rows"))
        .select(F.lit("event_id_repeated").alias("rule"), "rows")
    )
    return _stack(per_rule, EVENT_RULES[:-1], "rule", "rows").unionByName(repeated)


def late_event_report(events: DataFrame) -> DataFrame:
    """Arrival delay per UTC ingest day, to size watermarks and reprocessing."""
    lateness = _lateness_micros()
    return events.groupBy(utc_day("ingested_at").alias("ingest_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("timestamp").isNull()).alias("null_time_rows"),
        _count_if(lateness > LATE_AFTER_MICROS).alias("late_rows"),
        _count_if(F.col("ingested_at") < F.col("timestamp")).alias("early_rows"),
        (F.max(lateness) / F.lit(float(MICROS_PER_HOUR))).alias("max_lateness_hours"),
    )


def feature_validation(features: DataFrame) -> DataFrame:
    """One row of counts over feature rows (with their ad keys) before modelling."""
    per_ad = features.groupBy(*AD_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("age") < 0).alias("negative_age"),
        _count_if(F.col("age").isNull()).alias("null_age"),
        _count_if(F.col("num_sources") == 0).alias("no_source"),
        _count_if(F.col("state") == "").alias("empty_state"),
        _count_if(F.col("onetcode").isNull()).alias("null_code"),
    )

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return per_ad.agg(
        total("rows").alias("feature_rows"),
        total("negative_age").alias("negative_age"),
        total("null_age").alias("null_age"),
        total("no_source").alias("no_source"),
        total("empty_state").alias("empty_state"),
        total("null_code").alias("null_code"),
        total(F.when(F.col("rows") > 1, F.col("rows"))).alias("fanned_rows"),
    )


def column_parse_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Per text column: rows, NULLs, non-NULL values that do not parse as a
    number ('' included) and values that parse as NaN."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        x = F.col(c)
        aggs += [
            _count_if(x.isNull()).alias(f"{c}__null"),
            _count_if(x.isNotNull() & ~parses_as_number(x)).alias(f"{c}__bad"),
            _count_if(parses_as_nan(x)).alias(f"{c}__nan"),
        ]
    one = df.agg(*aggs)
    rows = ", ".join(
        f"'{c}', `{c}__null`, `{c}__bad`, `{c}__nan`" for c in columns
    )
    stacked = one.selectExpr(
        "_rows",
        f"stack({len(columns)}, {rows}) as (column_name, null_rows, unparsable_rows, nan_rows)",
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("_rows").alias("rows"),
        "null_rows",
        "unparsable_rows",
        "nan_rows",
    )


def extract_validation(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Parse counts for the numeric text columns of several extracts."""
    parts = [column_parse_counts(df, name, cols) for name, (df, cols) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DELIVERY_ORDER = (
    "ingested_at", "jobid", "clientid", "source", "medium", "visitspaid", "visitsorganic",
    "applicationspaid", "applicationstotal", "bestcost", "timestamp",
)


def deduplicated_events(events: DataFrame) -> DataFrame:
    """One whole row per event_id: its latest delivery.

    Deliveries of the same time are compared column by column in
    ``DELIVERY_ORDER``, NULL lowest, and the greatest row stays.
    """
    # Nearly all ids are unique, so merging rows before the shuffle would only sort them once more.
    latest = events.repartition("event_id").groupBy("event_id").agg(F.max(F.struct(*DELIVERY_ORDER)).alias("row"))
    return latest.select(*(c if c == "event_id" else f"row.{c}" for c in events.columns))


def canonical_source(source) -> F.Column:
    """A source text without tracking suffix, outer white space and capitals; NULL if nothing remains."""
    name = F.regexp_replace(F.substring_index(source, "?", 1), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    return F.nullif(F.lower(name), F.lit(""))


def source_normalisation(events: DataFrame) -> DataFrame:
    """``source, canonical, events`` per distinct source text.

    The canonical name has no tracking suffix (from the first '?'), no white
    space at either end and no capitals; NULL if nothing remains.
    """
    counts = events.groupBy("source").agg(F.count("*").alias("events"))
    return counts.select("source", canonical_source("source").alias("canonical"), "events")


def feature_drift(training: DataFrame, current: DataFrame, features: Sequence[str]) -> DataFrame:
    """How far the values of each feature have moved between two sets of rows.

    One row per feature: ``training_rows, current_rows`` (finite values),
    ``training_mean, current_mean``, and ``distance``, the largest difference
    between the two cumulative shares (Kolmogorov-Smirnov). Means and the
    distance are NULL where a set they need has no values.
    """
    names = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in features)

    def values(df: DataFrame, training: int) -> DataFrame:
        stacked = df.selectExpr(f"stack({len(features)}, {names}) AS (feature, value)")
        return stacked.select("feature", finite("value").alias("value"), F.lit(training).alias("t"), F.lit(1 - training).alias("c"))

    counts = (
        values(training, 1).unionByName(values(current, 0)).where(F.col("value").isNotNull())
        .groupBy("feature", "value").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
    )
    # Running totals over a distributed sort: each sorted part sums its own values and adds the totals of the parts before.
    shared_root(training.sparkSession)
    parts = counts.orderBy("feature", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = parts.groupBy("feature", "part").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
    offsets = per_part.select("feature", "part", *(F.coalesce(F.sum(x).over(before), F.lit(0)).alias(f"{x}_before") for x in "tc"))
    totals = parts.groupBy("feature").agg(
        F.sum("t").alias("training_rows"),
        F.sum("c").alias("current_rows"),
        F.try_divide(F.sum(F.col("value") * F.col("t")), F.sum("t")).alias("training_mean"),
        F.try_divide(F.sum(F.col("value") * F.col("c")), F.sum("c")).alias("current_mean"),
    )
    so_far = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = parts.select("feature", "part", *(F.sum(x).over(so_far).alias(x) for x in "tc")).join(offsets, ["feature", "part"])
    shares = running.join(totals, "feature").select(
        "feature",
        F.abs(
            F.try_divide(F.col("t") + F.col("t_before"), F.col("training_rows"))
            - F.try_divide(F.col("c") + F.col("c_before"), F.col("current_rows"))
        ).alias("gap"),
    )
    every = training.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    largest = shares.groupBy("feature").agg(F.max("gap").alias("distance"))
    return every.join(totals, "feature", "left").join(largest, "feature", "left").select(
        "feature",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("training_rows", "current_rows")),
        "training_mean", "current_mean", "distance",
    )
