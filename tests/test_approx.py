"""Approximate counts and quantiles stay within their stated error."""

import math

from pyspark.sql import functions as F

from adyield.plans import reports
from adyield.sources.tables import read_table


def _exact(events, group):
    return {
        r[0]: r[1]
        for r in events.groupBy(group)
        .agg(F.count_distinct(F.struct("jobid", "clientid")).alias("n"))
        .collect()
    }


def _within(est, exact):
    return abs(est - exact) <= max(0.05 * exact, 3)


def test_ads_per_source(spark, odd):
    ev = read_table(spark, odd, "ad_events").filter("jobid IS NOT NULL AND jobid <> ''")
    exact = _exact(ev, "source")
    got = {r.source: r for r in reports.approx_ads_per_source(spark, odd).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k].ads, exact[k]) for k in exact)
    counts = {r[0]: r[1] for r in ev.groupBy("source").count().collect()}
    assert all(got[k].events == counts[k] for k in counts)


def test_active_ads_per_day(spark, sf001):
    from adyield.functions.columns import utc_day

    ev = read_table(spark, sf001, "ad_events").filter("jobid IS NOT NULL AND jobid <> '' AND timestamp IS NOT NULL")
    exact = _exact(ev.withColumn("day", utc_day()), "day")
    got = {r.day: r.active_ads for r in reports.approx_active_ads_per_day(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)
