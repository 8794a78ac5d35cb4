"""Time conversions that do not depend on the session time zone.

Ticks carry instants; the warehouse stores zone-less wall-clock times. Every
conversion here is arithmetic on microseconds since the epoch, so results are
the same whatever ``spark.sql.session.timeZone`` the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# An ISO-8601 date-time with an optional fraction and a zone offset or Z.
ISO_DATETIME_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
)


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_wall_clock(instant: Column) -> Column:
    """An instant (TIMESTAMP) as its UTC wall-clock time (TIMESTAMP_NTZ)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_ntz())


def instant_of_utc(wall_clock: Column) -> Column:
    """A UTC wall-clock time (TIMESTAMP_NTZ) as the instant it names."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), wall_clock))


def utc_date(instant: Column) -> Column:
    """UTC calendar date of an instant."""
    days = F.floor(F.unix_micros(instant) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def parse_iso_instant(text: Column) -> Column:
    """Strict ISO-8601 date-time text with a zone as an instant, else null.

    The pattern rejects date-only text and missing zones that a plain cast
    would accept; the cast then rejects impossible dates and times.
    """
    return F.when(text.rlike(ISO_DATETIME_PATTERN), text.try_cast("timestamp"))


def iso_utc_text(instant: Column) -> Column:
    """Wire format of an instant: UTC with six fraction digits, or none when zero."""
    wall = utc_wall_clock(instant)
    whole = F.concat(wall_clock_date_text(wall), F.lit("T"), wall_clock_time_text(wall))
    micros = wall_clock_micros(wall)
    fraction = F.when(micros == 0, F.lit("")).otherwise(F.format_string(".%06d", micros))
    return F.when(instant.isNotNull(), F.concat(whole, fraction, F.lit("+00:00")))


def local_wall_clock(utc_wall: Column, zone: str) -> Column:
    """UTC wall-clock time shown in another zone (both zone-less)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def wall_clock_date_text(ts: Column) -> Column:
    """'yyyy-MM-dd' of a zone-less time or date, from its fields (no zone involved); null stays null."""
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d-%02d", F.year(ts), F.month(ts), F.dayofmonth(ts)))


def wall_clock_time_text(ts: Column) -> Column:
    """'HH:mm:ss' of a zone-less time, fraction dropped, from its fields (no zone involved); null stays null."""
    return F.when(ts.isNotNull(), F.format_string("%02d:%02d:%02d", F.hour(ts), F.minute(ts), F.second(ts)))


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds within the second of a zone-less time."""
    return F.pmod(F.timestamp_diff("MICROSECOND", _epoch_ntz(), ts), F.lit(1_000_000))


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the fixed-width bucket (aligned to the epoch) holding a zone-less time; null stays null."""
    width = seconds * 1_000_000
    micros = F.timestamp_diff("MICROSECOND", _epoch_ntz(), ts)
    return F.timestamp_add("MICROSECOND", F.floor(micros / F.lit(width)) * F.lit(width), _epoch_ntz())
