"""Streaming jobs: billable-event landing, running client totals, hourly
board counts with a 48-hour watermark, and a continuously updated ad feature
table.

Every job reads the event log as a file stream and keeps its progress and
aggregation state in a checkpoint under the session's shared folder, so a
stopped or failed job resumes where it left off without losing or recounting
a delivered row. Stateful jobs keep running totals in Spark's state store and
write the changed ones after each micro-batch; readers take the newest of each
key. An output belongs to one checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adyield.functions.columns import COST_SCALE, distinct_sorted, epoch_micros, join_list, ratio
from adyield.operators.rollup import AD_KEY, FEATURE_COLUMNS, collapse_listings, feature_rows_from_totals, kept_cpa_events
from adyield.runtime import fresh_folder
from adyield.sources.schemas import AD_EVENTS
from adyield.sources.tables import read_table
from adyield.streaming import tables
from adyield.streaming.sources import event_stream

def run_to_end(query) -> None:
    """Waits for a stream started with ``once=True`` to drain its input; re-raises its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _writer(df: DataFrame, checkpoint: str, once: bool, mode: str = "append"):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if once else w


def _maintain(totals: DataFrame, output: str, checkpoint: str, once: bool):
    """Writes the rows of a streaming aggregation that change in each micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        tables.write_changes(batch, batch_id, output)

    return _writer(totals, checkpoint, once, "update").foreachBatch(write).start()


def _schema(spark: SparkSession, state) -> StructType:
    """The columns that ``state`` makes of the event log."""
    return state(spark.createDataFrame([], AD_EVENTS)).schema


# ---------------------------------------------------------------- billable events

BILLABLE_COLUMNS = (
    "event_id", "jobid", "clientid", "source", "timestamp",
    "visitspaid", "applicationspaid", "billable_cost",
)


def land_billable_events(events: DataFrame, output: str, checkpoint: str, once: bool = True):
    """Appends kept CPA events with their billable cost to a Parquet table.

    The file sink commits each micro-batch's files in its own log, so readers
    of ``output`` see every delivered row exactly once.
    """
    kept = kept_cpa_events(events).select(*BILLABLE_COLUMNS)
    return _writer(kept, checkpoint, once).format("parquet").option("path", output).start()


def stream_billable_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands the billable events of the log folder's ``ad_events`` files and returns the table."""
    root = fresh_folder(spark, "stream_billable_events")
    out, ck = os.path.join(root, "table"), os.path.join(root, "checkpoint")
    run_to_end(land_billable_events(event_stream(spark, tables_dir), out, ck))
    return spark.read.parquet(out).select(*BILLABLE_COLUMNS)


# ---------------------------------------------------------------- client totals

def _client_ad_state(events: DataFrame) -> DataFrame:
    """Running totals per (client, ad) of kept CPA events, with the ad's sources."""
    kept = kept_cpa_events(events)
    return kept.groupBy("clientid", "jobid").agg(
        F.collect_set("source").alias("sources"),
        F.count(F.lit(1)).alias("events"),
        F.sum("visitspaid").alias("visits"),
        F.sum("applicationspaid").alias("applications"),
        F.sum("billable_cost").alias("billable_cost"),
    )


def maintain_client_totals(events: DataFrame, output: str, checkpoint: str, once: bool = True):
    """Keeps the totals of each client's ads at ``output`` current; see ``read_client_totals``."""
    return _maintain(_client_ad_state(events), output, checkpoint, once)


def read_client_totals(spark: SparkSession, output: str) -> DataFrame:
    """The current totals per client. Ads are counted and summed here, so a client
    with a third of all ads is summed up partition by partition."""
    ads = tables.current_rows(spark, output, _schema(spark, _client_ad_state), ["clientid", "jobid"])
    totals = ads.groupBy("clientid").agg(
        F.count("*").alias("ads"),
        F.sum("events").alias("events"),
        F.sum("visits").alias("visits"),
        F.sum("applications").alias("applications"),
        (F.sum("billable_cost").cast("double") / F.lit(COST_SCALE)).alias("spend"),
    )
    pairs = ads.select(F.col("clientid").alias("client"), F.explode("sources").alias("source"))
    sources = pairs.groupBy("client").agg(F.count_distinct("source").alias("sources"))
    out = totals.join(sources, totals["clientid"].eqNullSafe(sources["client"]), "left")
    return out.select(
        "clientid", "ads", "events", F.coalesce("sources", F.lit(0)).alias("sources"), "visits", "applications", "spend",
        ratio("spend", "applications").alias("cpa"),
    )


def stream_client_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the event log into running client totals and returns their current rows."""
    root = fresh_folder(spark, "stream_client_spend")
    out = os.path.join(root, "ads")
    run_to_end(maintain_client_totals(event_stream(spark, tables_dir), out, os.path.join(root, "checkpoint")))
    return read_client_totals(spark, out)


# ---------------------------------------------------------------- hourly board counts

LATENESS = "48 hours"


def hourly_source_counts(events: DataFrame) -> DataFrame:
    """Per job board and event-time hour, dropping rows behind the watermark."""
    timed = events.filter(F.col("timestamp").isNotNull()).withWatermark("timestamp", LATENESS)
    counts = timed.groupBy("source", F.window("timestamp", "1 hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("visitspaid").alias("visits"),
        F.sum("applicationspaid").alias("applications"),
    )
    return counts.select(
        "source",
        F.col("window.start").alias("window_start"),
        "events",
        "visits",
        "applications",
    )


def maintain_hourly_counts(events: DataFrame, output: str, checkpoint: str, once: bool = True):
    """Keeps the hourly counts at ``output`` current; see ``read_hourly_counts``."""
    return _maintain(hourly_source_counts(events), output, checkpoint, once)


def read_hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    return tables.current_rows(spark, output, _schema(spark, hourly_source_counts), ["source", "window_start"])


def stream_hourly_source_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the event log into hourly per-board counts and returns the windows held."""
    root = fresh_folder(spark, "stream_hourly_source_visits")
    out = os.path.join(root, "hourly")
    run_to_end(maintain_hourly_counts(event_stream(spark, tables_dir), out, os.path.join(root, "checkpoint")))
    return read_hourly_counts(spark, out)


# ---------------------------------------------------------------- ad features

def _ad_state(events: DataFrame) -> DataFrame:
    """Running per-ad totals of kept CPA events, in the state store."""
    kept = kept_cpa_events(events)
    return kept.groupBy("jobid", "clientid").agg(
        distinct_sorted("source").alias("_sources"),
        F.count(F.lit(1)).alias("events"),
        F.sum("visitspaid").alias("visits"),
        F.sum("visitsorganic").alias("visits_organic"),
        F.sum("applicationspaid").alias("applications"),
        F.sum("billable_cost").alias("billable_cost"),
        F.max(epoch_micros("timestamp")).alias("_latest_micros"),
    )


def _totals_columns(state: DataFrame) -> DataFrame:
    return state.select(
        "jobid",
        "clientid",
        join_list("_sources").alias("sources"),
        F.size("_sources").cast("bigint").alias("num_sources"),
        "events",
        "visits",
        "visits_organic",
        "applications",
        "billable_cost",
        (F.col("_latest_micros") / F.lit(1e6)).alias("latest_epoch"),
    )


def maintain_ad_totals(events: DataFrame, output: str, checkpoint: str, once: bool = True):
    """Keeps the event totals of each ad at ``output`` current; see ``read_feature_table``."""
    return _maintain(_ad_state(events), output, checkpoint, once)


def read_feature_table(spark: SparkSession, output: str, listings: DataFrame) -> DataFrame:
    """The current feature rows: the ads' newest totals with the listing feed as it is now."""
    totals = _totals_columns(tables.current_rows(spark, output, _schema(spark, _ad_state), AD_KEY))
    return feature_rows_from_totals(totals, collapse_listings(listings, ("state", "city"))).select(*FEATURE_COLUMNS)


def ad_features_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the event log into ad totals and returns the feature rows they give."""
    root = fresh_folder(spark, "ad_features_stream")
    out = os.path.join(root, "ads")
    run_to_end(maintain_ad_totals(event_stream(spark, tables_dir), out, os.path.join(root, "checkpoint")))
    return read_feature_table(spark, out, read_table(spark, tables_dir, "job_listings"))
