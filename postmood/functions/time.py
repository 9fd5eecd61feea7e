"""Column expressions for the posts' zoned date strings and UTC calendar fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed UTC offsets of the zone abbreviations the date strings use. An
# abbreviation keeps its offset whatever the season, so "PST" in summer still
# means UTC-8, the way the strings were written.
ZONE_OFFSETS = {
    "UTC": "+00:00",
    "GMT": "+00:00",
    "EDT": "-04:00",
    "EST": "-05:00",
    "CDT": "-05:00",
    "CST": "-06:00",
    "MDT": "-06:00",
    "MST": "-07:00",
    "PDT": "-07:00",
    "PST": "-08:00",
}

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# 'EEE MMM dd HH:mm:ss zzz yyyy' with single spaces, e.g. 'Sat Jun 05 14:02:09 PDT 2010'.
DATETIME_LAYOUT = (
    r"^(" + "|".join(WEEKDAYS) + r") (" + "|".join(MONTHS) + r") [0-9]{2} "
    r"[0-9]{2}:[0-9]{2}:[0-5][0-9] (" + "|".join(ZONE_OFFSETS) + r") [0-9]{4}\z"
)

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """Parse ``EEE MMM dd HH:mm:ss zzz yyyy`` strings into instants.

    The session's parser policy and time zone are left alone. The weekday is
    checked for shape only and otherwise ignored, the zone abbreviation is
    replaced by its fixed offset, and anything else (NULL, other layouts,
    unknown zones, Feb 30, hour 25) gives NULL instead of failing the row.
    """
    text = _col(c)
    offset = F.lit(None).cast("string")
    zone = F.substring(text, 21, 3)
    cases = None
    for name, value in ZONE_OFFSETS.items():
        cases = (F.when if cases is None else cases.when)(zone == name, F.lit(value))
    offset = cases.otherwise(offset)
    # Built from its fields, the instant does not depend on the session's parser policy.
    month = F.array_position(F.array(*map(F.lit, MONTHS)), F.substring(text, 5, 3))
    day, hour, minute, second, year = (
        F.substring(text, start, length).try_cast("int")
        for start, length in ((9, 2), (12, 2), (15, 2), (18, 2), (25, 4))
    )
    instant = F.try_make_timestamp(year, month.cast("int"), day, hour, minute, second, offset)
    return F.when(text.rlike(DATETIME_LAYOUT), instant)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC."""
    return F.unix_seconds(_col(ts))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of an instant in UTC, whatever the session time zone."""
    return (F.pmod(epoch_seconds(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    secs = epoch_seconds(ts)
    days = ((secs - F.pmod(secs, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)
