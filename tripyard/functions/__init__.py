"""Column expressions: station IDs, coordinates, calendar fields, durations, ratios."""

from tripyard.functions.station_ids import normalize_station_id, normalize_station_id_sql
from tripyard.functions.geo import round_coordinate
from tripyard.functions.calendar import (
    start_hour, weekday_name, weekday_number, month_label, epoch_seconds,
    trip_duration_minutes, valid_duration, TRIP_MINUTES_MIN, TRIP_MINUTES_MAX,
)
from tripyard.functions.ratio import safe_ratio

__all__ = [
    "normalize_station_id", "normalize_station_id_sql", "round_coordinate",
    "start_hour", "weekday_name", "weekday_number", "month_label", "epoch_seconds",
    "trip_duration_minutes", "valid_duration", "TRIP_MINUTES_MIN", "TRIP_MINUTES_MAX",
    "safe_ratio",
]
