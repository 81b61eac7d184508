"""Column expressions used by the jobs: time, text and number handling."""

from kiln.functions.numbers import parse_decimal_text, parse_integer_text, round_half_up
from kiln.functions.text import (
    clean_email,
    collapse_whitespace,
    null_markers,
    phone_digits,
    phone_normalized,
    trim_ws,
)
from kiln.functions.time import (
    iso_instant,
    parse_order_time,
    utc_date,
    utc_month,
    utc_text,
)

__all__ = [
    "clean_email",
    "collapse_whitespace",
    "iso_instant",
    "null_markers",
    "parse_decimal_text",
    "parse_integer_text",
    "parse_order_time",
    "phone_digits",
    "phone_normalized",
    "round_half_up",
    "trim_ws",
    "utc_date",
    "utc_month",
    "utc_text",
]
