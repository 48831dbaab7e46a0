"""Wall-clock time expressions that do not depend on the session time zone.

Trip pickups are wall-clock times (TIMESTAMP_NTZ). ``weekday``, ``dayofweek``,
``hour``, ``year`` and ``month`` read such values without any zone
conversion, while ``date_format`` goes through the session zone and can shift
a time that falls in a daylight-saving gap. Everything here is therefore
built from the zone-free parts only.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first, as ISO weekdays 1 to 7 name them.
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# A pickup text is valid when, after trimming white space, it reads
# YYYY-MM-DD HH:MM:SS with a space or 'T' in the middle and an optional
# fraction of 1 to 6 digits. Calendar validity is checked by the cast.
WALLCLOCK_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wallclock_text(text: str | Column) -> Column:
    """Parse pickup text to TIMESTAMP_NTZ; anything not strictly valid is NULL.

    The text is trimmed of surrounding white space (tabs and newlines too),
    must match :data:`WALLCLOCK_TEXT_PATTERN`, and must name a real calendar
    moment (``2025-02-30`` or hour 24 give NULL through ``try_cast``).
    """
    trimmed = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    return F.when(
        trimmed.rlike(WALLCLOCK_TEXT_PATTERN),
        trimmed.try_cast("timestamp_ntz"),
    )


def iso_weekday(ts: str | Column) -> Column:
    """ISO weekday of a wall-clock time: 1 = Monday to 7 = Sunday (INT)."""
    return (F.weekday(_col(ts)) + F.lit(1)).cast("int")


def sunday_based_weekday(ts: str | Column) -> Column:
    """Weekday with 0 = Sunday to 6 = Saturday (INT)."""
    return (F.dayofweek(_col(ts)) - F.lit(1)).cast("int")


def wallclock_hour(ts: str | Column) -> Column:
    """Hour of the day, 0 to 23 (INT)."""
    return F.hour(_col(ts)).cast("int")


def year_month_text(ts: str | Column) -> Column:
    """'YYYY-MM' of a wall-clock time, built from zone-free parts."""
    c = _col(ts)
    return F.format_string("%04d-%02d", F.year(c), F.month(c))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from one wall-clock time to another (BIGINT), negative when ``end`` is earlier.

    The times are subtracted as they read; ``timestamp_diff`` would take them
    through the session zone and lose or gain an hour at a clock change.
    """
    gap = _col(end) - _col(start)
    part = lambda unit: F.extract(F.lit(unit), gap)
    minutes = (part("DAY").cast("long") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return minutes * 60_000_000 + (part("SECOND") * 1_000_000).cast("long")


def day_name(run_id: str | Column) -> Column:
    """English day name for an ISO weekday number."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.element_at(names, _col(run_id))


def lit_wallclock(moment: datetime) -> Column:
    """A TIMESTAMP_NTZ literal holding ``moment``'s wall-clock reading.

    ``F.lit(datetime)`` would give a zoned timestamp, so the value is passed
    as text and cast.
    """
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
