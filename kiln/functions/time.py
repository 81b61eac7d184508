"""Time expressions that do not depend on the session time zone.

Every instant in the shop's feeds is UTC.  Spark's ``to_date`` and
``date_format`` follow ``spark.sql.session.timeZone``, so calendar fields are
derived from the epoch value instead, and text is parsed with an explicit UTC
zone.  All of these stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kiln.functions.text import trim_ws

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_text(ts: Column | str) -> Column:
    """Instant as UTC text ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))
    return F.date_format(wall, "yyyy-MM-dd HH:mm:ss.SSSSSS")


# Order time formats accepted by the order feed, in priority order, as a
# whole-text pattern and the (year, month, day, hour, minute, second) groups.
ORDER_TIME_FORMATS = [
    ("yyyy-MM-dd HH:mm:ss", r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$", (1, 2, 3, 4, 5, 6)),
    ("yyyy-MM-dd'T'HH:mm:ss'Z'", r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})Z$", (1, 2, 3, 4, 5, 6)),
    ("dd.MM.yyyy HH:mm", r"^(\d{2})\.(\d{2})\.(\d{4}) (\d{2}):(\d{2})$", (3, 2, 1, 4, 5, None)),
    ("yyyy/MM/dd", r"^(\d{4})/(\d{2})/(\d{2})$", (1, 2, 3, None, None, None)),
]


def _parse_with(text: Column, pattern: str, groups: tuple) -> Column:
    def part(i):
        if i is None:
            return F.lit(0)
        return F.regexp_extract(text, pattern, i).cast("int")

    y, mo, d, h, mi, s = (part(i) for i in groups)
    # Spark takes second 60 for the next minute; no clock time has it.
    return F.when(s < 60, F.try_make_timestamp(y, mo, d, h, mi, s.cast("decimal(8,6)"), F.lit("UTC")))


def parse_order_time(text: Column | str) -> Column:
    """Parse order time text in any of ``ORDER_TIME_FORMATS`` to a UTC instant.

    The text is trimmed and must match a format whole; the first matching
    format wins, so an impossible date in that format (31 April, hour 25)
    gives null rather than trying the next format.
    """
    t = trim_ws(_col(text))
    out = None
    for _, pattern, groups in ORDER_TIME_FORMATS:
        parsed = _parse_with(t, pattern, groups)
        out = F.when(t.rlike(pattern), parsed) if out is None else out.when(t.rlike(pattern), parsed)
    return out


def iso_instant(text: Column | str) -> Column:
    """ISO-8601 UTC text ``yyyy-MM-ddTHH:mm:ss[.fraction]Z`` to an instant, else null."""
    t = _col(text)
    pattern = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)Z$"

    def part(i):
        return F.regexp_extract(t, pattern, i)

    stamp = F.try_make_timestamp(
        part(1).cast("int"),
        part(2).cast("int"),
        part(3).cast("int"),
        part(4).cast("int"),
        part(5).cast("int"),
        part(6).cast("decimal(8,6)"),
        F.lit("UTC"),
    )
    return F.when(t.rlike(pattern) & (part(6).try_cast("double") < 60), stamp)
