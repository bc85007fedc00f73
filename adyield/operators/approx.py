"""Approximate distinct counts and quantiles.

HyperLogLog++ and the Greenwald-Khanna quantile sketch are mergeable partial
aggregates: each task builds a fixed-size sketch, so the shuffle carries one
sketch per group and task no matter how many rows a group has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.functions.columns import utc_day

# Relative standard deviation of the distinct-count sketch; about 16k registers.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the group's rows.
QUANTILE_ACCURACY = 10000


def _valid_ad_rows(events: DataFrame) -> DataFrame:
    return events.filter(F.col("jobid").isNotNull() & (F.col("jobid") != ""))


def _ad_identity():
    # A struct is never NULL, so an ad with a NULL clientid still counts once.
    return F.struct("jobid", "clientid")


def approx_ads_per_source(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return _valid_ad_rows(events).groupBy("source").agg(
        F.approx_count_distinct(_ad_identity(), rsd).alias("ads"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_active_ads_per_day(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    rows = _valid_ad_rows(events).filter(F.col("timestamp").isNotNull())
    return rows.groupBy(utc_day().alias("day")).agg(
        F.approx_count_distinct(_ad_identity(), rsd).alias("active_ads"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    qs: Sequence[float] = (0.5, 0.9),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per group, one row per q with a value of the group whose rank is near q*n."""
    est = df.groupBy(group).agg(
        F.percentile_approx(value, list(qs), accuracy).alias("_values")
    )
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    zipped = F.arrays_zip(q_arr.alias("q"), F.col("_values").alias("value"))
    return est.select(group, F.inline(zipped))
