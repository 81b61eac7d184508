"""Number parsing and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kiln.functions.text import trim_ws

_INTEGER_TEXT = r"^-?[0-9]+$"
_DECIMAL_TEXT = r"^-?[0-9]+([.,][0-9]{1,2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer_text(text: Column | str, dtype: str = "bigint") -> Column:
    """Trimmed text of an optional minus and digits as an integer, else null."""
    t = trim_ws(_col(text))
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast(dtype))


def parse_decimal_text(text: Column | str, dtype: str = "decimal(14,2)") -> Column:
    """Trimmed money text (``.`` or ``,`` before one or two decimals) as a decimal.

    Anything else (``n/a``, empty, null, thousands separators) gives null;
    values too large for ``dtype`` give null instead of failing the job.
    """
    t = trim_ws(_col(text))
    return F.when(t.rlike(_DECIMAL_TEXT), F.regexp_replace(t, ",", ".").try_cast(dtype))


def round_half_up(value: Column, digits: int, dtype: str) -> Column:
    """Round a decimal half away from zero and fix its type."""
    return F.round(value, digits).cast(dtype)
