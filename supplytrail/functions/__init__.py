"""Column functions: keys, month buckets, UTC dates, exact sums, ratios and hashing."""

from supplytrail.functions.columns import (
    EXACT,
    code_key,
    event_key,
    exact,
    exact_sum,
    hours_between,
    is_blank,
    month_bucket,
    month_start,
    peppered_hash,
    safe_ratio,
    trace_key,
    utc_date,
)

__all__ = [
    "EXACT",
    "code_key",
    "event_key",
    "exact",
    "exact_sum",
    "hours_between",
    "is_blank",
    "month_bucket",
    "month_start",
    "peppered_hash",
    "safe_ratio",
    "trace_key",
    "utc_date",
]
