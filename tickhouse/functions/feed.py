"""Shaping of warehouse rows into dashboard feed rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickhouse.functions.clock import wall_clock_date_text, wall_clock_time_text


def zero_fill(change: Column) -> Column:
    """A null price change shows as 0.0 in the feed."""
    return F.coalesce(change.cast("double"), F.lit(0.0))


def feed_time(recorded_at: Column) -> Column:
    """Zone-less fact time as 'yyyy-MM-dd HH:mm:ss' feed text, fraction dropped."""
    return F.concat(wall_clock_date_text(recorded_at), F.lit(" "), wall_clock_time_text(recorded_at))
