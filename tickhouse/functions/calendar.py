"""Calendar, time-of-day and trading-session attributes of wall-clock times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickhouse.functions.clock import wall_clock_time_text

# English day names, Sunday first (the order of dayofweek 1-7).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
# English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Trading sessions by hour of day: [first hour, last hour], label.
SESSIONS = [
    (0, 11, "Asia Session"),
    (12, 17, "Europe Session"),
    (18, 23, "US Session"),
]


def trading_session(hour: Column) -> Column:
    """Session label of an hour of day (0-23); null outside that range."""
    out = None
    for first, last, label in SESSIONS:
        cond = hour.between(first, last)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def am_pm(hour: Column) -> Column:
    return F.when(hour < 12, F.lit("AM")).when(hour.isNotNull(), F.lit("PM"))


def calendar_columns(day: Column) -> list[Column]:
    """Date-dimension attributes of a date, in the dimension's column order."""
    month = F.month(day)
    return [
        day.alias("full_date"),
        F.dayofmonth(day).alias("day"),
        month.alias("month"),
        F.year(day).alias("year"),
        (F.floor((month - 1) / 3) + 1).cast("int").alias("quarter"),
        F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.dayofweek(day)).alias("day_name"),
        F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), month).alias("month_name"),
        (F.weekday(day) >= 5).alias("is_weekend"),
    ]


def time_of_day_columns(wall_clock: Column) -> list[Column]:
    """Time-dimension attributes of a wall-clock time, fraction dropped."""
    hour = F.hour(wall_clock)
    return [
        wall_clock_time_text(wall_clock).alias("full_time"),
        hour.alias("hour"),
        F.minute(wall_clock).alias("minute"),
        am_pm(hour).alias("am_pm"),
        trading_session(hour).alias("trading_session"),
    ]
