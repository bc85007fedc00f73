"""The per-ad feature rollup and its building blocks.

Raw ad events are filtered to billable CPA events, rolled up per ad
``(jobid, clientid)`` *before* the listing join, then joined to the listing
feed collapsed per ``(jobid, clientid, onetcode)``. Aggregating first keeps the
join at ad grain instead of event grain; the listing side is unique on the
output key, so this gives the same rows as joining at event grain.

Skew: one ad may carry a large share of all events. Every aggregation here is
algebraic (count, sum, max, set union) and runs partially on the map side, so
a hot ad reaches the shuffle as one row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.functions.columns import (
    COST_SCALE,
    billable_cost,
    cost_per_application,
    distinct_sorted,
    epoch_micros,
    is_kept_cpa_event,
    join_list,
)

AD_KEY = ("jobid", "clientid")
GROUP_KEY = ("jobid", "clientid", "onetcode")
SECONDS_PER_DAY = 86400.0
MICROS_PER_SECOND = 1e6


def kept_cpa_events(events: DataFrame) -> DataFrame:
    """Events with a non-empty ``jobid`` and medium exactly 'CPA', plus ``billable_cost``."""
    return events.filter(is_kept_cpa_event()).withColumn("billable_cost", billable_cost())


def collapse_listings(listings: DataFrame, attributes: Sequence[str] = ("state", "city")) -> DataFrame:
    """One row per ``(jobid, clientid, onetcode)`` of the listing feed.

    Each attribute becomes its distinct non-NULL values sorted by code point
    and joined by ', ' ('' when there are none). ``created_epoch`` is the mean
    creation time in fractional epoch seconds, weighted by records;
    ``listing_rows`` counts records, repeats included. A NULL code is its own
    group; text is compared exactly.
    """
    aggs = [join_list(distinct_sorted(a)).alias(a) for a in attributes]
    return listings.groupBy(*GROUP_KEY).agg(
        *aggs,
        (F.avg(epoch_micros("datecreatedclient")) / F.lit(MICROS_PER_SECOND)).alias("created_epoch"),
        F.count(F.lit(1)).alias("listing_rows"),
    )


def rollup_ad_events(kept: DataFrame) -> DataFrame:
    """Per-ad totals of kept events.

    Returns ``jobid, clientid, sources, num_sources, events, visits,
    visits_organic, applications, billable_cost, latest_epoch``. Sums and the
    latest time skip NULLs and are NULL when every input is NULL.

    Events are summed per ad and source first, in a plain hash aggregation;
    only those few rows go into the sets of sources.
    """
    by_source = kept.groupBy(*AD_KEY, "source").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("visitspaid").alias("visits"),
        F.sum("visitsorganic").alias("visits_organic"),
        F.sum("applicationspaid").alias("applications"),
        F.sum("billable_cost").alias("billable_cost"),
        F.max(epoch_micros("timestamp")).alias("_latest_micros"),
    )
    sums = ("events", "visits", "visits_organic", "applications", "billable_cost")
    totals = by_source.groupBy(*AD_KEY).agg(
        distinct_sorted("source").alias("_sources"),
        *(F.sum(c).alias(c) for c in sums),
        F.max("_latest_micros").alias("_latest_micros"),
    )
    return totals.select(
        *AD_KEY,
        join_list("_sources").alias("sources"),
        F.size("_sources").cast("bigint").alias("num_sources"),
        "events",
        "visits",
        "visits_organic",
        "applications",
        "billable_cost",
        (F.col("_latest_micros") / F.lit(MICROS_PER_SECOND)).alias("latest_epoch"),
    )


def valid_cpa(c: str = "cpa") -> F.Column:
    """cpa is defined and not 0: neither NULL (no applications or no cost), 0 nor NaN."""
    x = F.col(c)
    return x.isNotNull() & (x != 0) & ~F.isnan(x)


def joined_feature_rows(ad_totals: DataFrame, groups: DataFrame) -> DataFrame:
    """Joins per-ad totals to listing groups and derives age, spend and cpa.

    An ad with several occupation codes yields one full row per code. No row
    is dropped here; see ``valid_cpa``.
    """
    joined = ad_totals.join(groups, list(AD_KEY), "inner")
    return joined.select(
        "jobid",
        "clientid",
        "onetcode",
        F.col("sources").alias("source"),
        "num_sources",
        "state",
        "city",
        "visits",
        F.col("visits_organic").alias("visitsorganic"),
        "applications",
        ((F.col("latest_epoch") - F.col("created_epoch")) / F.lit(SECONDS_PER_DAY)).alias("age"),
        (F.col("billable_cost").cast("double") / F.lit(COST_SCALE)).alias("spend"),
        cost_per_application("billable_cost", "applications").alias("cpa"),
    )


def feature_rows_from_totals(ad_totals: DataFrame, groups: DataFrame) -> DataFrame:
    """Feature rows of ads with a valid cpa."""
    return joined_feature_rows(ad_totals, groups).filter(valid_cpa())


def ad_feature_extract(events: DataFrame, listings: DataFrame) -> DataFrame:
    """The modelling extract: one row per ad and occupation code.

    Columns: ``jobid, clientid, onetcode, source, num_sources, state, city,
    visits, visitsorganic, applications, age, spend, cpa``.

    Two caveats hold for any model trained on it: ``cpa`` has the label in its
    denominator, so a score that uses it is not a true forecast; and ads with
    no paid application are dropped, so models never see a zero label.
    """
    ad_totals = rollup_ad_events(kept_cpa_events(events))
    groups = collapse_listings(listings, ("state", "city"))
    return feature_rows_from_totals(ad_totals, groups)


FEATURE_COLUMNS = ("source", "num_sources", "state", "onetcode", "visits", "applications", "age", "cpa")


def ad_features(events: DataFrame, listings: DataFrame) -> DataFrame:
    """The ad feature table: ``source, num_sources, state, onetcode, visits,
    applications, age, cpa``, one row per ad and occupation code.

    Unused columns of the extract (city, spend, organic visits) are pruned by
    the optimizer, aggregates included.
    """
    return ad_feature_extract(events, listings).select(*FEATURE_COLUMNS)
