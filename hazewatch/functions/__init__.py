"""Column -> Column building blocks."""

from hazewatch.functions.keys import date_key, location_key, reading_key, surrogate_key
from hazewatch.functions.scoring import (
    band_color,
    coverage_gate,
    marker_radius,
    prominent_pollutant,
    register_sql_functions,
    rollup_index,
    station_index,
    truncate_or_zero,
)
from hazewatch.functions.values import parse_reading, rounded_reading, snapshot_time

__all__ = [
    "band_color",
    "coverage_gate",
    "date_key",
    "location_key",
    "marker_radius",
    "parse_reading",
    "prominent_pollutant",
    "reading_key",
    "register_sql_functions",
    "rollup_index",
    "rounded_reading",
    "snapshot_time",
    "station_index",
    "surrogate_key",
    "truncate_or_zero",
]
