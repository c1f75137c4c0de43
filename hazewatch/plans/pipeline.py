"""The air-quality flow composed from the operators.

``derive_all`` builds every derived table from bronze rows;
``full_rebuild`` stores them, replacing each table whole. Time-keyed tables
are partitioned by ``measurement_date`` so serving queries and incremental
refreshes touch only the days they need.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazewatch.config import DEFAULT_SPEC, LOCATION_COLUMNS, TS, AirQualitySpec
from hazewatch.operators import dimensional as dimn
from hazewatch.operators import reshape, rollups
from hazewatch.plans.store import TableStore

DATE_PART = "measurement_date"

# Stored tables of the flow, in build order.
DERIVED_TABLES = (
    "clean_readings",
    "station_measures",
    "aqi_wide",
    "dim_date",
    "dim_location",
    "air_quality_fact",
    "city_hour",
    "city_day",
)


def clean_readings(bronze: DataFrame, spec: AirQualitySpec = DEFAULT_SPEC) -> DataFrame:
    """Newest file per snapshot, flattened into one typed reading row per record, with lineage."""
    return reshape.flatten_records(reshape.latest_documents(bronze, spec))


def station_measures(readings: DataFrame, mode: str = "text", spec: AirQualitySpec = DEFAULT_SPEC) -> DataFrame:
    """Wide station rows from long readings (text-maximum or numeric choice)."""
    return reshape.station_rows(readings, mode, spec)


def with_day(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn(DATE_PART, F.to_date(F.col(time_col)))


@dataclass
class StarTables:
    dim_date: DataFrame
    dim_location: DataFrame
    fact: DataFrame


def build_star(stations: DataFrame, spec: AirQualitySpec = DEFAULT_SPEC) -> StarTables:
    """Both dimensions and the fact (with its ``measurement_date`` layout column)."""
    return StarTables(
        dim_date=dimn.dim_date(stations, spec.dim_hour_base),
        dim_location=dimn.dim_location(stations),
        fact=dimn.air_quality_fact(stations, spec, with_date=True),
    )


def full_rebuild(store: TableStore, bronze: DataFrame, spec: AirQualitySpec = DEFAULT_SPEC) -> DataFrame:
    """Rebuild and store every derived table from ``bronze``; return the stored city-day rows.

    Each stage reads the previous stage back from storage, which cuts the
    lineage (a lost executor recomputes from the last stored table) and gives
    the star join exact dimension sizes for its broadcast check.
    """
    readings = store.write("clean_readings", with_day(clean_readings(bronze, spec), TS), (DATE_PART,))
    readings = readings.drop(DATE_PART)
    stations = store.write("station_measures", with_day(station_measures(readings, "text", spec), TS), (DATE_PART,))
    return derive_from_stations(store, stations.drop(DATE_PART), spec)


def derive_from_stations(store: TableStore, stations: DataFrame, spec: AirQualitySpec = DEFAULT_SPEC) -> DataFrame:
    """Store the scored wide table, dimensions, fact and rollups built from station rows.

    Layouts match the incremental refresh: every time-keyed table is
    partitioned by ``measurement_date``, ``location_by_date`` keeps the
    distinct locations of each day for later dimension rebuilds, and
    ``city_sums`` the sums behind the city means, to which refreshes add.
    """
    store.write("aqi_wide", with_day(dimn.aqi_wide(stations, spec), TS), (DATE_PART,))
    star = build_star(stations, spec)
    dates = store.write("dim_date", with_day(star.dim_date, "measurement_time"), (DATE_PART,)).drop(DATE_PART)
    day_locations = stations.select(F.to_date(TS).alias(DATE_PART), *LOCATION_COLUMNS).distinct()
    store.write("location_by_date", day_locations, (DATE_PART,))
    locations = store.write("dim_location", star.dim_location)
    fact = store.write("air_quality_fact", star.fact, (DATE_PART,))
    sums = with_day(rollups.city_sums(fact.drop(DATE_PART), dates, locations, spec), "measurement_time")
    sums = store.write("city_sums", sums, (DATE_PART,)).drop(DATE_PART)
    hourly = store.write("city_hour", with_day(rollups.city_hour_of_sums(sums, spec), "measurement_time"), (DATE_PART,))
    daily = rollups.city_day(hourly.drop(DATE_PART), spec)
    return store.write("city_day", daily, (DATE_PART,))


def stored_columns(name: str, spec: AirQualitySpec = DEFAULT_SPEC) -> list[str]:
    """Public column list of a stored table (without layout-only partition columns)."""
    measures_wide = spec.stored_measure_order
    return {
        "clean_readings": [
            TS, *LOCATION_COLUMNS, "pollutant_id", "pollutant_max", "pollutant_min", "pollutant_avg",
            *reshape.LINEAGE_COLUMNS,
        ],
        "station_measures": [TS, *LOCATION_COLUMNS, *spec.measure_columns],
        "aqi_wide": [
            TS, "aqi_year", "aqi_month", "aqi_quarter", "aqi_day", "aqi_hour", *LOCATION_COLUMNS,
            *measures_wide, "prominent_pollutant", "aqi",
        ],
        "dim_date": list(dimn.DIM_DATE_COLUMNS),
        "dim_location": list(dimn.DIM_LOCATION_COLUMNS),
        "air_quality_fact": dimn.fact_columns(spec),
        "city_hour": ["measurement_time", *rollups.CITY_KEYS, *measures_wide, "prominent_pollutant", "aqi"],
        "city_day": [DATE_PART, *rollups.CITY_KEYS, *measures_wide, "prominent_pollutant", "aqi"],
    }[name]
