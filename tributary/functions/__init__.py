"""Column functions: text cleansing, value parsing and money arithmetic.

Each function maps Columns to a Column made of native Spark expressions, so it
runs inside whole-stage code generation and never leaves the JVM.
"""

from tributary.functions.money import engagement_rate, round_half_up, virtual_revenue
from tributary.functions.parse import (
    coerce_boolean,
    coerce_numeric,
    coerce_timestamp,
    normalize_metric,
    value_present,
)
from tributary.functions.text import clean_string, strip_trailing_cr, strip_unicode, truncate

__all__ = [
    "clean_string",
    "coerce_boolean",
    "coerce_numeric",
    "coerce_timestamp",
    "engagement_rate",
    "normalize_metric",
    "round_half_up",
    "strip_trailing_cr",
    "strip_unicode",
    "truncate",
    "value_present",
    "virtual_revenue",
]
