"""Calendar fields and trip durations on wall-clock timestamps (no zone).

All expressions take ``TIMESTAMP_NTZ`` columns, so results do not depend on
the session time zone or on daylight-saving changes.
"""

from pyspark.sql import Column, functions as F

# Valid trip durations, in minutes, both bounds included.
TRIP_MINUTES_MIN = 1
TRIP_MINUTES_MAX = 1440

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def start_hour(col="started_at") -> Column:
    """Hour of the day, 0 to 23."""
    return F.hour(_c(col))


def weekday_name(col="started_at") -> Column:
    """Full English day name, such as ``Monday``."""
    return F.date_format(_c(col), "EEEE")


def weekday_number(col="started_at") -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(_c(col)) + 1).cast("int")


def month_label(col="started_at") -> Column:
    """Calendar month as ``YYYY-MM``."""
    return F.date_format(_c(col), "yyyy-MM")


def epoch_seconds(col) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock timestamp."""
    return (_c(col) - F.expr(_EPOCH)).cast("bigint")


def trip_duration_minutes(start="started_at", end="ended_at") -> Column:
    """Second boundaries crossed between start and end, divided by 60.

    ``00:00:00.9`` to ``00:01:00.1`` crosses 60 boundaries and gives 1.0.
    Null when either end is null.
    """
    return (epoch_seconds(end) - epoch_seconds(start)) / F.lit(60.0)


def valid_duration(minutes) -> Column:
    """Null a duration outside [1, 1440] minutes; the row itself is kept."""
    m = _c(minutes)
    return F.when(m.between(TRIP_MINUTES_MIN, TRIP_MINUTES_MAX), m)


def hour_start(col) -> Column:
    """The wall-clock hour a timestamp falls in, as ``TIMESTAMP_NTZ``."""
    secs = epoch_seconds(col)
    return F.expr(_EPOCH) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.floor(secs / 3600) * 3600)
