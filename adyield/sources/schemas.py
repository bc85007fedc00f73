"""Declared schemas of the input tables.

Reading with a declared schema (instead of inferring one) keeps every job's
plan stable and lets a file stream start without sampling its input.
"""

from pyspark.sql import types as T

AD_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("jobid", T.StringType()),
        T.StructField("clientid", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("visitspaid", T.LongType()),
        T.StructField("visitsorganic", T.LongType()),
        T.StructField("applicationspaid", T.LongType()),
        T.StructField("applicationstotal", T.LongType()),
        T.StructField("bestcost", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

JOB_LISTINGS = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("jobid", T.StringType()),
        T.StructField("clientid", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("onetcode", T.StringType()),
        T.StructField("datecreatedclient", T.TimestampType()),
    ]
)


def _text(names):
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


# Text extracts: every column arrives as a string, exactly as read from CSV.
AD_EXTRACT_COLUMNS = (
    "jobid", "clientid", "source", "num_sources", "state", "city",
    "onetcode", "visits", "applications", "age", "cpa",
)
SPEND_EXTRACT_COLUMNS = (
    "jobid", "clientid", "state", "city", "onetcode", "spend", "age",
    "visitsorganic", "applicationspaid",
)
PRESPLIT_COLUMNS = ("_c0", "_c1", "_c2", "_c3")

AD_EXTRACT = _text(AD_EXTRACT_COLUMNS)
SPEND_EXTRACT = _text(SPEND_EXTRACT_COLUMNS)
PRESPLIT = _text(PRESPLIT_COLUMNS)

TABLE_SCHEMAS = {
    "ad_events": AD_EVENTS,
    "job_listings": JOB_LISTINGS,
    "ad_extract": AD_EXTRACT,
    "spend_extract": SPEND_EXTRACT,
    "presplit_train": PRESPLIT,
    "presplit_test": PRESPLIT,
}

TEXT_EXTRACTS = ("ad_extract", "spend_extract", "presplit_train", "presplit_test")
