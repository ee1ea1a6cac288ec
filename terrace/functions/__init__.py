"""Column expressions shared by the operators. All are built-in Spark expressions."""

from terrace.functions.columns import (
    batch_date,
    full_name,
    normalized,
    null_safe_differs,
    parse_date_flexible,
    parse_date_iso,
    parse_int64,
    utc_date,
)

__all__ = [
    "batch_date",
    "full_name",
    "normalized",
    "null_safe_differs",
    "parse_date_flexible",
    "parse_date_iso",
    "parse_int64",
    "utc_date",
]
