"""The air-quality specifics in one place: pollutant ids, labels, gate and bands.

Every operator takes its keys and measures as arguments; this object carries
the values the air-quality pipeline passes to them.
"""

from __future__ import annotations

from dataclasses import dataclass

# Location columns of a station, in table order.
LOCATION_COLUMNS = ("country", "state", "city", "station", "latitude", "longitude")

# Snapshot time column carried from the bronze table onwards.
TS = "index_record_ts"


@dataclass(frozen=True)
class Measure:
    column: str  # output column name, e.g. "pm25_avg"
    pollutant_id: str  # lower-cased feed id that feeds it, e.g. "pm2.5"
    label: str  # dominant-pollutant label, e.g. "PM25"


@dataclass(frozen=True)
class AirQualitySpec:
    # The seven measures in scoring order; this order also breaks ties for the
    # dominant pollutant (the earliest wins).
    measures: tuple[Measure, ...] = (
        Measure("pm25_avg", "pm2.5", "PM25"),
        Measure("pm10_avg", "pm10", "PM10"),
        Measure("so2_avg", "so2", "SO2"),
        Measure("no2_avg", "no2", "NO2"),
        Measure("nh3_avg", "nh3", "NH3"),
        Measure("co_avg", "co", "CO"),
        Measure("o3_avg", "ozone", "O3"),
    )
    # Particulate measures: at least one must be above 0 for the index to count.
    particulates: tuple[str, ...] = ("pm25_avg", "pm10_avg")
    # Gas measures: non-NULL, non-zero ones count, capped at gas_cap.
    gas_cap: int = 2
    # The index is published when the coverage gate reaches this value.
    gate_required: int = 3
    # Map colour bands: inclusive upper bound of the index, then RGBA.
    color_bands: tuple[tuple[int | None, tuple[int, int, int, int]], ...] = (
        (50, (0, 228, 0, 160)),
        (100, (255, 255, 0, 160)),
        (150, (255, 126, 0, 160)),
        (200, (255, 0, 0, 160)),
        (300, (143, 63, 151, 160)),
        (None, (126, 0, 35, 160)),
    )
    # Map marker radius: max(radius_floor, radius_per_unit * index).
    radius_floor: int = 2000
    radius_per_unit: int = 150
    # Largest dimension (in rows) that a join may broadcast; above it the
    # join falls back to a shuffle join.
    broadcast_max_rows: int = 1_000_000
    # Calendar hour of the date dimension is one-based in the stored table.
    dim_hour_base: int = 1
    # City-hour means are fractional: the gate and the dominant pollutant look
    # at them rounded to integers when True, unrounded when False. The index
    # itself is always the unrounded mean.
    round_hourly_gate: bool = True

    @property
    def measure_columns(self) -> list[str]:
        return [m.column for m in self.measures]

    @property
    def gases(self) -> list[str]:
        return [c for c in self.measure_columns if c not in self.particulates]

    @property
    def stored_measure_order(self) -> list[str]:
        """Column order of the scored tables: pm10 before pm25, then the rest."""
        cols = self.measure_columns
        return [cols[1], cols[0]] + cols[2:]


DEFAULT_SPEC = AirQualitySpec()
