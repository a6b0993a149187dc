"""Column functions shared by the operators (all JVM-side built-ins)."""

from waferline.functions.columns import (
    date_key,
    failure_label,
    floor_at_zero,
    format_iso_timestamp,
    format_percent,
    hour_key,
    hour_start,
    is_failed,
    micros_between,
    parse_run_date,
    parse_timestamp,
    seconds_between,
)

__all__ = [
    "date_key",
    "failure_label",
    "floor_at_zero",
    "format_iso_timestamp",
    "format_percent",
    "hour_key",
    "hour_start",
    "is_failed",
    "micros_between",
    "parse_run_date",
    "parse_timestamp",
    "seconds_between",
]
