"""Reports over the raw event log, the listing feed and the extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield.functions.columns import fill_missing, onet_detail, onet_major, onet_prefix, to_double
from adyield.operators import approx, dimension, outlook, prepare, quality, reports, spending
from adyield.plans.features import feature_extract
from adyield.sources.schemas import PRESPLIT_COLUMNS
from adyield.sources.tables import read_table


def _events(spark, tables_dir):
    return read_table(spark, tables_dir, "ad_events")


def source_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job board: ads, events, visits, paid applications, billable spend and cpa of CPA advertising."""
    return reports.source_performance(_events(spark, tables_dir))


def client_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: ads, events, boards, visits, paid applications, billable spend and cpa."""
    return reports.client_performance(_events(spark, tables_dir))


def client_source_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client and board: totals and the board's share of the client's billable spend."""
    return reports.client_source_spend(_events(spark, tables_dir))


def monthly_source_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per board and UTC month: visits, paid applications, billable spend and cpa."""
    return reports.monthly_source_trend(_events(spark, tables_dir))


def daily_ad_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ad and UTC day, over every billing medium: events, visits, applications and cost."""
    return reports.daily_ad_activity(_events(spark, tables_dir))


def hourly_source_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per board and UTC event-time hour: events, paid visits and paid applications."""
    return reports.hourly_source_visits(_events(spark, tables_dir))


def wasted_spend_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ads with CPA cost but no paid application, which the feature rollup drops."""
    return reports.wasted_spend_ads(_events(spark, tables_dir))


def event_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw events counted by data-quality rule before the rollup."""
    return quality.event_validation(_events(spark, tables_dir))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay per UTC ingest day, for sizing watermarks and reprocessing windows."""
    return quality.late_event_report(_events(spark, tables_dir))


def approx_ads_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct ads per board (HyperLogLog), with exact event counts."""
    return approx.approx_ads_per_source(_events(spark, tables_dir))


def approx_active_ads_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct ads active per UTC day, with exact event counts."""
    return approx.approx_active_ads_per_day(_events(spark, tables_dir))


def approx_cpa_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of cpa per client over the feature rows."""
    return approx.approx_quantiles(feature_extract(spark, tables_dir), "clientid", "cpa")


def onet_code_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct occupation code text: its three derived forms."""
    listings = read_table(spark, tables_dir, "job_listings")
    codes = listings.groupBy("onetcode").agg(F.count(F.lit(1)).alias("listing_rows"))
    return codes.select(
        "onetcode",
        "listing_rows",
        onet_detail("onetcode").alias("code_detail"),
        onet_major("onetcode").alias("code_major"),
        onet_prefix("onetcode").alias("code_prefix"),
    )


def category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency-rank dictionaries for state, city and the detailed occupation code."""
    extract = read_table(spark, tables_dir, "ad_extract")
    prepared = extract.select("state", "city", onet_detail("onetcode").alias("onetcode"))
    return prepare.frequency_ranks(prepared, ["state", "city", "onetcode"])


def source_term_counts(spark: SparkSession, tables_dir: str, pattern: str = r"(?U)\s+") -> DataFrame:
    """Lower-case terms of each extract row's board list, with counts; ``pattern`` separates them."""
    extract = read_table(spark, tables_dir, "ad_extract")
    return prepare.source_terms(extract, ["jobid", "clientid", "onetcode"], pattern=pattern)


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share per paid-application count, which sets the forest's classes and balance."""
    extract = read_table(spark, tables_dir, "ad_extract")
    labels = extract.select(fill_missing(to_double("applications")).alias("applications"))
    return prepare.label_distribution(labels, "applications")


def keyed_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Train/test part per extract row, fixed per ad and seed."""
    extract = read_table(spark, tables_dir, "ad_extract")
    return extract.select(
        "jobid", "clientid", "onetcode", prepare.keyed_part(["jobid", "clientid"], seed).alias("part")
    )


EXTRACT_NUMERIC_COLUMNS = {
    "ad_extract": ("num_sources", "visits", "applications", "age", "cpa"),
    "spend_extract": ("spend", "age", "visitsorganic", "applicationspaid"),
    "presplit_train": PRESPLIT_COLUMNS,
    "presplit_test": PRESPLIT_COLUMNS,
}


def extract_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, unparsable and NaN values in the numeric text columns of every extract."""
    tables = {
        name: (read_table(spark, tables_dir, name), cols)
        for name, cols in EXTRACT_NUMERIC_COLUMNS.items()
    }
    return quality.extract_validation(tables)


MODEL_NUMBERS = ("cpa", "age", "visits", "applications", "num_sources")


def modelling_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned numeric table the forest trains on."""
    extract = read_table(spark, tables_dir, "ad_extract")
    prepared = prepare.cast_fill(extract, MODEL_NUMBERS).withColumn(
        "onet_detail", onet_detail("onetcode")
    )
    indexed = prepare.index_categories(
        prepared,
        {"state": "indexed_location", "city": "indexed_city", "onet_detail": "indexed_onet"},
    )
    return indexed.select(
        "jobid",
        "clientid",
        "onetcode",
        "onet_detail",
        *MODEL_NUMBERS,
        "indexed_location",
        "indexed_city",
        "indexed_onet",
    )


def deduplicated_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event log with one row per event, its latest delivery."""
    return quality.deduplicated_events(read_table(spark, tables_dir, "ad_events"))


def source_normalisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical job-board names behind the raw source texts of the event log."""
    return quality.source_normalisation(read_table(spark, tables_dir, "ad_events"))


def repeated_delivery_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client and month: how much repeated deliveries overstate CPA spend."""
    events = _events(spark, tables_dir)
    return reports.repeated_delivery_cost(events, quality.deduplicated_events(events))


def spend_by_listing_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPA spend by state and occupation group, each event under the listing in force at its time."""
    return reports.spend_by_listing_in_force(_events(spark, tables_dir), read_table(spark, tables_dir, "job_listings"))


DRIFT_FEATURES = ("visits", "applications", "age", "cpa")


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far today's features have moved from the extract that models were trained on."""
    training = read_table(spark, tables_dir, "ad_extract").select(*(to_double(c).alias(c) for c in DRIFT_FEATURES))
    return quality.feature_drift(training, feature_extract(spark, tables_dir), DRIFT_FEATURES)


def ad_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ad with its latest state, city and occupation code in one spelling."""
    return dimension.ad_dimension(read_table(spark, tables_dir, "job_listings"))


def first_application_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long ads wait for their first paid application, by occupation group."""
    return outlook.first_application_time(_events(spark, tables_dir), read_table(spark, tables_dir, "job_listings"))


def budget_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each client should divide its weekly budget over its job boards."""
    return outlook.budget_split(_events(spark, tables_dir))


def restated_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far monthly client totals have moved since the month ended."""
    return outlook.restated_totals(_events(spark, tables_dir))


def spend_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client days whose spend leaves its usual level for the weekday."""
    return outlook.spend_anomalies(_events(spark, tables_dir))


def board_start_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many paid applications an ad gains by starting on a further job board."""
    return spending.board_start_effect(_events(spark, tables_dir), read_table(spark, tables_dir, "job_listings"))


def smoothed_cpa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost per application of each client on each board, steady where applications are few."""
    return spending.smoothed_cpa(_events(spark, tables_dir))


def ad_pauses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each ad ran or paused."""
    return spending.ad_pauses(_events(spark, tables_dir))


def spend_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend by client, board and month with all subtotals."""
    return spending.spend_cube(_events(spark, tables_dir))
