"""Column expressions shared by the jobs (all JVM-side, no Python UDFs)."""

from gapcast.functions.columns import (
    FLAT,
    GAP_DOWN,
    GAP_LABELS,
    GAP_UP,
    file_date,
    gap_label,
    gap_pct,
    iso_weekday,
    nan_to_null,
    parse_day_month_year,
    put_call_ratio,
    round2,
    utc_date,
    vwap,
    weekdays_between,
)

__all__ = [
    "FLAT",
    "GAP_DOWN",
    "GAP_LABELS",
    "GAP_UP",
    "file_date",
    "gap_label",
    "gap_pct",
    "iso_weekday",
    "nan_to_null",
    "parse_day_month_year",
    "put_call_ratio",
    "round2",
    "utc_date",
    "vwap",
    "weekdays_between",
]
