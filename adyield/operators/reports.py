"""Reports over the raw event log and the listing feed.

Distinct counts next to sums are written as two explicit aggregation levels:
first per (group, ad) with map-side partial aggregation, then per group. The
first shuffle is keyed by the ad as well as the group, so a hot group (one
job board or client holding a third of all rows) is spread over many tasks,
and the second level only sees one row per ad.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adyield.functions.columns import COST_SCALE, epoch_micros, major_group, ratio, utc_day, utc_month
from adyield.operators.rollup import AD_KEY, GROUP_KEY, collapse_listings, kept_cpa_events
from adyield.runtime import shared_root

MICROS_PER_HOUR = 3600 * 1_000_000

def _spend(cost_col="billable_cost"):
    return F.sum(cost_col).cast("double") / F.lit(COST_SCALE)


def _per_ad_level(kept: DataFrame, group_cols) -> DataFrame:
    return kept.groupBy(*group_cols, *AD_KEY).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("visitspaid").alias("visits"),
        F.sum("applicationspaid").alias("applications"),
        F.sum("billable_cost").alias("billable_cost"),
    )


def source_performance(events: DataFrame) -> DataFrame:
    """Per job board (exact text, NULL its own row): ads, events, visits,
    applications, spend and cost per application of kept CPA events."""
    per_ad = _per_ad_level(kept_cpa_events(events), ["source"])
    out = per_ad.groupBy("source").agg(
        F.count(F.lit(1)).alias("ads"),
        F.sum("events").alias("events"),
        F.sum("visits").alias("visits"),
        F.sum("applications").alias("applications"),
        _spend().alias("spend"),
    )
    return out.withColumn("cpa", ratio("spend", "applications"))


def client_performance(events: DataFrame) -> DataFrame:
    """Per client (NULL its own row): distinct ads, events, distinct sources,
    visits, applications, spend and cost per application."""
    kept = kept_cpa_events(events)
    per_pair = kept.groupBy("clientid", "jobid", "source").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("visitspaid").alias("visits"),
        F.sum("applicationspaid").alias("applications"),
        F.sum("billable_cost").alias("billable_cost"),
    )
    out = per_pair.groupBy("clientid").agg(
        F.count_distinct("jobid").alias("ads"),
        F.sum("events").alias("events"),
        F.count_distinct("source").alias("sources"),
        F.sum("visits").alias("visits"),
        F.sum("applications").alias("applications"),
        _spend().alias("spend"),
    )
    return out.withColumn("cpa", ratio("spend", "applications"))


def client_source_spend(events: DataFrame) -> DataFrame:
    """Per (client, source): totals plus the source's share of the client's spend."""
    shared_root(events.sparkSession)
    kept = kept_cpa_events(events)
    out = kept.groupBy("clientid", "source").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("visitspaid").alias("visits"),
        F.sum("applicationspaid").alias("applications"),
        _spend().alias("spend"),
        F.sum("billable_cost").alias("cost"),
    ).checkpoint()  # small, and read twice; the log isn't
    # Whole-number costs, so that refunds which cancel a client's spend leave a total of exactly 0.
    clients = out.groupBy(F.col("clientid").alias("client")).agg(F.sum("cost").alias("client_cost"))
    joined = out.join(clients, out["clientid"].eqNullSafe(clients["client"]))
    return joined.select(
        "clientid", "source", "events", "visits", "applications", "spend",
        ratio("spend", "applications").alias("cpa"), ratio("cost", "client_cost").alias("spend_share"),
    )


def monthly_source_trend(events: DataFrame) -> DataFrame:
    """Per (source, UTC month) of kept CPA events with a timestamp."""
    kept = kept_cpa_events(events).filter(F.col("timestamp").isNotNull())
    out = kept.groupBy("source", utc_month().alias("month")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("visitspaid").alias("visits"),
        F.sum("applicationspaid").alias("applications"),
        _spend().alias("spend"),
    )
    return out.withColumn("cpa", ratio("spend", "applications"))


def daily_ad_activity(events: DataFrame) -> DataFrame:
    """Per (ad, UTC day), over every billing medium: events, visits,
    applications and cost, refunds included."""
    rows = events.filter(
        F.col("jobid").isNotNull() & (F.col("jobid") != "") & F.col("timestamp").isNotNull()
    )
    return rows.groupBy("jobid", "clientid", utc_day().alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("visitspaid").alias("visits"),
        F.sum("visitsorganic").alias("visits_organic"),
        F.sum("applicationspaid").alias("applications"),
        F.sum("applicationstotal").alias("applications_total"),
        (F.sum("bestcost").cast("double") / F.lit(COST_SCALE)).alias("cost"),
    )


def wasted_spend_ads(events: DataFrame) -> DataFrame:
    """Ads with CPA cost above 0 but no paid application (0 or NULL)."""
    kept = events.filter(
        F.col("jobid").isNotNull() & (F.col("jobid") != "") & (F.col("medium") == "CPA")
    )
    out = kept.groupBy(*AD_KEY).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("applicationspaid").alias("applications"),
        (F.sum("bestcost").cast("double") / F.lit(COST_SCALE)).alias("cost"),
    )
    no_apps = F.col("applications").isNull() | (F.col("applications") == 0)
    return out.filter(no_apps & (F.col("cost") > 0))


def ads_without_listing(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Kept CPA ads with no listing record of equal jobid and clientid.

    Events are rolled up per ad first, so the anti-join runs at ad grain.
    """
    per_ad = kept_cpa_events(events).groupBy(*AD_KEY).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("applicationspaid").alias("applications"),
        F.sum("billable_cost").alias("billable_cost"),
    )
    listed = listings.select(*AD_KEY)
    return per_ad.join(listed, list(AD_KEY), "left_anti")


def listing_groups(listings: DataFrame) -> DataFrame:
    """The listing feed collapsed per ad and occupation code."""
    return collapse_listings(listings, ("state", "city")).select(
        *GROUP_KEY, "state", "city", "created_epoch", "listing_rows"
    )


def ad_code_fanout(listings: DataFrame) -> DataFrame:
    """Ads whose listings carry more than one occupation code or state.

    A NULL code counts as one more code value; NULL states do not count.
    """
    out = listings.groupBy(*AD_KEY).agg(
        (
            F.count_distinct("onetcode")
            + F.max(F.when(F.col("onetcode").isNull(), 1).otherwise(0))
        ).cast("bigint").alias("codes"),
        F.count_distinct("state").alias("states"),
        F.count(F.lit(1)).alias("listing_rows"),
    )
    return out.filter((F.col("codes") > 1) | (F.col("states") > 1))


def top_ads_per_state(features: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` feature rows with the most paid applications per state value.

    ``row_number() <= k`` is planned with a per-partition group limit before
    the shuffle, so a state holding most rows still ships at most ``k`` rows
    per input partition.
    """
    order = Window.partitionBy("state").orderBy(
        F.col("applications").desc(),
        F.col("visits").desc(),
        F.col("jobid").asc(),
        F.col("clientid").asc(),
        F.col("onetcode").asc_nulls_first(),
    )
    ranked = features.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(
        "state",
        F.col("rank").cast("bigint").alias("rank"),
        "jobid",
        "clientid",
        "onetcode",
        "applications",
        "visits",
        "cpa",
    )


def occupation_performance(features: DataFrame) -> DataFrame:
    """Feature rows grouped by the two-digit major group of the occupation code."""
    out = features.groupBy(major_group("onetcode").alias("major_group")).agg(
        F.count(F.lit(1)).alias("feature_rows"),
        F.sum("visits").alias("visits"),
        F.sum("applications").alias("applications"),
        F.sum("spend").alias("spend"),
    )
    return out.withColumn("cpa", ratio("spend", "applications"))


def hourly_source_visits(events: DataFrame) -> DataFrame:
    """Per job board and UTC event-time hour, over every event with a time:
    events, paid visits and paid applications. The batch form of the hourly
    stream, for backfills and for checking a stream's final windows."""
    hour = F.timestamp_micros(
        F.floor(epoch_micros("timestamp") / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)
    )
    timed = events.filter(F.col("timestamp").isNotNull())
    return timed.groupBy("source", hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("visitspaid").alias("visits"),
        F.sum("applicationspaid").alias("applications"),
    )


def repeated_delivery_cost(events: DataFrame, unique_events: DataFrame) -> DataFrame:
    """Billable cost per client and UTC month with and without repeated deliveries.

    ``unique_events`` has one row per event of ``events``. Costs are in
    1/10,000 currency units; NULL clients and months are groups of their own.
    """
    def kept(df: DataFrame, count: str, cost: str) -> DataFrame:
        month = utc_month("timestamp").alias("month")
        return kept_cpa_events(df).select("clientid", month, F.lit(1).alias(count), F.col("billable_cost").alias(cost))

    both = kept(events, "deliveries", "delivered_cost").unionByName(kept(unique_events, "events", "cost"), allowMissingColumns=True)
    sums = ("deliveries", "events", "delivered_cost", "cost")
    out = both.groupBy("clientid", "month").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums))
    return out.withColumn("overstated_cost", F.col("delivered_cost") - F.col("cost"))


def listing_periods(listings: DataFrame) -> DataFrame:
    """The listing in force of each ad over time: ``jobid, clientid, state, onetcode,
    since, until`` (NULL for the latest). Of records created at the same time the
    greatest ``listing_id`` counts."""
    dated = listings.where(F.col("datecreatedclient").isNotNull())
    latest = dated.groupBy(*AD_KEY, F.col("datecreatedclient").alias("since")).agg(
        F.max(F.struct("listing_id", "state", "onetcode")).alias("row")
    )
    until = F.lead("since").over(Window.partitionBy(*AD_KEY).orderBy("since"))
    return latest.select(*AD_KEY, "row.state", "row.onetcode", "since", until.alias("until"))


def spend_by_listing_in_force(events: DataFrame, listings: DataFrame) -> DataFrame:
    """CPA totals by state and occupation group of the listing that was in force at each event.

    Every kept event counts once, also those without a listing (``listed`` is false).
    """
    kept = kept_cpa_events(events).select(*AD_KEY, "timestamp", "visitspaid", "applicationspaid", "billable_cost")
    periods = listing_periods(listings).withColumn("in_force", F.lit(True))
    at = F.col("timestamp")
    met = (
        (kept["jobid"] == periods["jobid"]) & (kept["clientid"] == periods["clientid"])
        & (at >= F.col("since")) & (F.col("until").isNull() | (at < F.col("until")))
    )
    placed = kept.join(periods, met, "left")
    out = placed.groupBy(
        F.coalesce("in_force", F.lit(False)).alias("listed"), "state", major_group("onetcode").alias("major_group")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("visitspaid").alias("visits"),
        F.sum("applicationspaid").alias("applications"),
        _spend().alias("spend"),
    )
    return out.withColumn("cpa", ratio("spend", "applications"))
