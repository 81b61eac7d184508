"""Text cleaning expressions (all JVM-side, Unicode-aware)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates words in names and cities: space, tab, CR, LF,
# no-break space (and the other Unicode space separators).
_WS = r"[\s\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_WS_RUN = _WS + "+"
_EDGE_WS = "^" + _WS + "+|" + _WS + "+$"

# Marker strings that mean "no value" in the order feed (compared trimmed and
# case-insensitively); an empty string is a marker too.
MISSING_MARKERS = ["n/a", "na", "null", "unknown", "-"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove white space (ASCII and Unicode spaces) from both ends."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def collapse_whitespace(c: Column | str) -> Column:
    """Trim and replace each run of white space with a single space."""
    return F.regexp_replace(F.regexp_replace(_col(c), _EDGE_WS, ""), _WS_RUN, " ")


def clean_email(c: Column | str) -> Column:
    """Email trimmed and lower-cased (full Unicode case rules)."""
    return F.lower(trim_ws(c))


def phone_digits(c: Column | str) -> Column:
    """All ASCII digits of a phone text, in order; null when there are none."""
    d = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(F.length(d) > 0, d)


def phone_normalized(c: Column | str) -> Column:
    """``+`` and digits when the trimmed text starts with ``+``, else digits."""
    d = phone_digits(c)
    return F.when(trim_ws(c).startswith("+"), F.concat(F.lit("+"), d)).otherwise(d)


def null_markers(c: Column | str) -> Column:
    """Null for missing-value markers, else the value exactly as it was."""
    col = _col(c)
    t = F.lower(trim_ws(col))
    return F.when((t == "") | t.isin(MISSING_MARKERS), F.lit(None)).otherwise(col)
