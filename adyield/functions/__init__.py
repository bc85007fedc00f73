"""Column expressions shared by the jobs; all are built-in Spark functions."""

from adyield.functions.columns import (
    COST_SCALE,
    FILL_VALUE,
    billable_cost,
    bucket_hash,
    clamp_count,
    cost_per_application,
    distinct_sorted,
    epoch_micros,
    fill_missing,
    is_kept_cpa_event,
    join_list,
    major_group,
    onet_detail,
    onet_major,
    onet_prefix,
    parses_as_nan,
    parses_as_number,
    ratio,
    to_double,
    utc_day,
    utc_month,
)

__all__ = [
    "COST_SCALE",
    "FILL_VALUE",
    "billable_cost",
    "bucket_hash",
    "clamp_count",
    "cost_per_application",
    "distinct_sorted",
    "epoch_micros",
    "fill_missing",
    "is_kept_cpa_event",
    "join_list",
    "major_group",
    "onet_detail",
    "onet_major",
    "onet_prefix",
    "parses_as_nan",
    "parses_as_number",
    "ratio",
    "to_double",
    "utc_day",
    "utc_month",
]
