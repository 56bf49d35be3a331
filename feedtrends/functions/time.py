"""Time helpers that do not depend on the session time zone.

Grids are computed on epoch microseconds, so a 10-minute or one-day bucket is
the same on every cluster whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def floor_to(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket ``[start, start + seconds)`` holding ``ts``."""
    step = seconds * MICROS
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)).cast("bigint") * step)


def ceil_to(ts: Column, seconds: int) -> Column:
    """End of the bucket ``(end - seconds, end]`` holding ``ts``: a time on the grid keeps itself."""
    step = seconds * MICROS
    us = F.unix_micros(ts)
    return F.timestamp_micros((F.floor((us - 1) / F.lit(step)).cast("bigint") + 1) * step)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400 * MICROS)).cast("int"))


def add_seconds(ts: Column, seconds: Column | int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + (F.lit(seconds) if isinstance(seconds, int) else seconds) * MICROS)


def utc_instant(value: str) -> Column:
    """A literal instant from ``YYYY-MM-DD HH:MM:SS`` text read as UTC."""
    return F.lit(datetime.fromisoformat(value).replace(tzinfo=timezone.utc))


# English month abbreviations, in calendar order.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# 'Mon Mar 02 14:01:08 +0000 2026' and 'Mon, 02 Mar 2026 14:01:08 +0000'.
_FEED_LAYOUT = r"^[A-Za-z]{3} ([A-Za-z]{3}) (\d{1,2}) (\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2}) (\d{4})$"
_MAIL_LAYOUT = r"^[A-Za-z]{3}, (\d{1,2}) ([A-Za-z]{3}) (\d{4}) (\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})$"


def _month_number(name: Column) -> Column:
    pairs = []
    for i, m in enumerate(MONTHS, start=1):
        pairs += [F.lit(m), F.lit(i)]
    return F.create_map(*pairs)[F.lower(name)]


def _instant(year, month, day, hour, minute, second, sign, off_h, off_m) -> Column:
    def part(c):
        return c.cast("int")
    local = F.try_make_timestamp(part(year), month, part(day), part(hour), part(minute),
                                 part(second).cast("decimal(8,6)"), F.lit("UTC"))
    offset_s = (part(off_h) * 3600 + part(off_m) * 60) * F.when(sign == "-", -1).otherwise(1)
    return F.timestamp_micros(F.unix_micros(local) - offset_s.cast("bigint") * MICROS)


def parse_created_at(text: Column) -> Column:
    """The UTC instant of a post's ``created_at`` in either layout; null when it does not parse.

    The weekday is ignored, month names match in any case and the UTC
    offset is applied.
    """
    def g(pattern, i):
        return F.regexp_extract(text, pattern, i)

    feed = _instant(g(_FEED_LAYOUT, 9), _month_number(g(_FEED_LAYOUT, 1)), g(_FEED_LAYOUT, 2),
                    g(_FEED_LAYOUT, 3), g(_FEED_LAYOUT, 4), g(_FEED_LAYOUT, 5),
                    g(_FEED_LAYOUT, 6), g(_FEED_LAYOUT, 7), g(_FEED_LAYOUT, 8))
    mail = _instant(g(_MAIL_LAYOUT, 3), _month_number(g(_MAIL_LAYOUT, 2)), g(_MAIL_LAYOUT, 1),
                    g(_MAIL_LAYOUT, 4), g(_MAIL_LAYOUT, 5), g(_MAIL_LAYOUT, 6),
                    g(_MAIL_LAYOUT, 7), g(_MAIL_LAYOUT, 8), g(_MAIL_LAYOUT, 9))
    return (F.when(text.rlike(_FEED_LAYOUT), feed)
            .when(text.rlike(_MAIL_LAYOUT), mail))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant as ``TIMESTAMP_NTZ``, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def local_time_parts(ts: Column, zone: str) -> dict[str, Column]:
    """ISO 8601 text with offset, date and time of ``ts`` in ``zone``."""
    utc = utc_wall_clock(ts)
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    offset_min = F.timestamp_diff("MINUTE", utc, local)
    sign = F.when(offset_min < 0, "-").otherwise("+")
    mag = F.abs(offset_min)
    offset = F.concat(sign, F.lpad((mag / 60).cast("int").cast("string"), 2, "0"), F.lit(":"),
                      F.lpad((mag % 60).cast("string"), 2, "0"))
    return {
        "local_iso": F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), offset),
        "local_date": F.date_format(local, "yyyy-MM-dd"),
        "local_time": F.date_format(local, "HH:mm:ss"),
    }
