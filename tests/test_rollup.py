"""The feature rollup: a hand-computed case and reference-SQL comparisons."""

import datetime as dt

import pytest

from adyield.operators import rollup
from adyield.sources.schemas import AD_EVENTS, JOB_LISTINGS
from compare import rows_match


def _ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


# Made-up ads exercising each rule of the rollup.
EVENTS = [
    ("j1", "c1", "Beta", "CPA", 10, 2, 60000, "2024-01-05 00:00"),
    ("j1", "c1", "Alpha", "CPA", 20, 1, 30000, "2024-01-11 00:00"),
    ("j1", "c1", None, "CPA", 5, 0, 99999, "2024-01-12 00:00"),
    ("j1", "c1", "Gamma", "CPC", 100, 9, 500000, "2024-01-20 00:00"),
    ("j1", "c2", "Alpha", "CPA", 8, 4, 50000, "2024-01-03 12:00"),
    ("j2", "c1", "Alpha", "CPA", 7, 0, 40000, "2024-01-02 00:00"),
    ("j3", "c1", "Alpha", "CPA", 7, 2, 0, "2024-01-02 00:00"),
    ("j4", "c1", "Alpha", "CPA", 7, 2, 40000, "2024-01-02 00:00"),
    ("j5", "c1", "Alpha", "CPA", 3, 3, 10000, "2024-01-02 00:00"),
    ("", "c1", "Alpha", "CPA", 7, 2, 40000, "2024-01-02 00:00"),
]
LISTINGS = [
    ("j1", "c1", "NY", "15-1132.00", "2024-01-01"),
    ("j1", "c1", "NJ", "15-1132.00", "2024-01-03"),
    ("j1", "c2", "CA", "29-1141.00", "2024-01-01"),
    ("j1", "c2", None, None, "2024-01-02"),
    ("j2", "c1", "TX", "41-2031.00", "2024-01-01"),
    ("j3", "c1", "TX", "41-2031.00", "2024-01-01"),
    ("j5", "c1", "TX", "41-2031.00", "2024-01-01"),
    ("", "c1", "TX", "41-2031.00", "2024-01-01"),
]


def _frames(spark):
    ev = spark.createDataFrame(
        [
            (i, j, c, s, m, v, v, a, a, cost, _ts(t), _ts(t))
            for i, (j, c, s, m, v, a, cost, t) in enumerate(EVENTS)
        ],
        AD_EVENTS,
    )
    li = spark.createDataFrame(
        [(i, j, c, "t", st, "x", code, _ts(d)) for i, (j, c, st, code, d) in enumerate(LISTINGS)],
        JOB_LISTINGS,
    )
    return ev, li


def test_hand_computed_features(spark):
    ev, li = _frames(spark)
    got = sorted(
        (r.source, r.num_sources, r.state, r.onetcode, r.visits, r.applications, round(r.age, 6), round(r.cpa, 6))
        for r in rollup.ad_features(ev, li).collect()
    )
    want = sorted(
        [
            ("Alpha, Beta", 2, "NJ, NY", "15-1132.00", 35, 3, 10.0, 3.0),
            ("Alpha", 1, "CA", "29-1141.00", 8, 4, 2.5, 1.25),
            ("Alpha", 1, "", None, 8, 4, 1.5, 1.25),
            ("Alpha", 1, "TX", "41-2031.00", 3, 3, 1.0, 0.333333),
        ],
        key=lambda t: tuple(str(x) for x in t),
    )
    assert sorted(got, key=lambda t: tuple(str(x) for x in t)) == want


def test_aggregating_before_the_join_equals_joining_events(spark):
    """The ad-grain plan returns what an event-grain join would."""
    from pyspark.sql import functions as F

    from adyield.functions.columns import cost_per_application, distinct_sorted, epoch_micros, join_list

    ev, li = _frames(spark)
    kept = rollup.kept_cpa_events(ev)
    groups = rollup.collapse_listings(li, ("state",))
    event_grain = (
        kept.join(groups, ["jobid", "clientid"])
        .groupBy("jobid", "clientid", "onetcode")
        .agg(
            join_list(distinct_sorted("source")).alias("source"),
            F.sum("visitspaid").alias("visits"),
            ((F.max(epoch_micros("timestamp")) / 1e6 - F.avg("created_epoch")) / 86400).alias("age"),
            cost_per_application(F.sum("billable_cost"), F.sum("applicationspaid")).alias("cpa"),
        )
        .filter(rollup.valid_cpa())
        .select("source", "onetcode", "visits", "age", "cpa")
    )
    ad_grain = rollup.ad_features(ev, li).select("source", "onetcode", "visits", "age", "cpa")
    assert rows_match(ad_grain.collect(), event_grain.collect()) is None
