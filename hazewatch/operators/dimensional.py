"""Star schema operators: calendar parts, dimensions and the fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazewatch.config import DEFAULT_SPEC, LOCATION_COLUMNS, TS, AirQualitySpec
from hazewatch.functions.keys import date_key, location_key, reading_key
from hazewatch.functions.scoring import prominent_pollutant, station_index

DIM_LOCATION_COLUMNS = ("location_pk", "latitude", "longitude", "country", "state", "city", "station")
DIM_DATE_COLUMNS = ("date_pk", "measurement_time", "aqi_year", "aqi_month", "aqi_quarter", "aqi_day", "aqi_hour")


def calendar_parts(ts: Column, hour_base: int = 0) -> list[Column]:
    """Year, month, quarter, day of month and hour (plus ``hour_base``) of a time."""
    return [
        F.year(ts).alias("aqi_year"),
        F.month(ts).alias("aqi_month"),
        F.quarter(ts).alias("aqi_quarter"),
        F.dayofmonth(ts).alias("aqi_day"),
        (F.hour(ts) + F.lit(hour_base)).alias("aqi_hour"),
    ]


def scored(stations: DataFrame, spec: AirQualitySpec = DEFAULT_SPEC) -> DataFrame:
    """Station rows with ``prominent_pollutant`` and ``aqi`` appended (no shuffle)."""
    return stations.withColumns(
        {"prominent_pollutant": prominent_pollutant(spec=spec), "aqi": station_index(spec=spec)}
    )


def aqi_wide(stations: DataFrame, spec: AirQualitySpec = DEFAULT_SPEC) -> DataFrame:
    """Scored wide table: calendar parts (hour 0-23), location, measures, dominant pollutant, index."""
    s = scored(stations, spec)
    return s.select(
        TS,
        *calendar_parts(F.col(TS), 0),
        *LOCATION_COLUMNS,
        *spec.stored_measure_order,
        "prominent_pollutant",
        "aqi",
    )


def dim_date(stations: DataFrame, hour_base: int = DEFAULT_SPEC.dim_hour_base) -> DataFrame:
    """Time dimension: one keyed row per distinct snapshot time, hour one-based by default."""
    times = stations.select(F.col(TS).alias("measurement_time")).distinct()
    t = F.col("measurement_time")
    return times.select(date_key(t).alias("date_pk"), t, *calendar_parts(t, hour_base))


def dim_location(stations: DataFrame) -> DataFrame:
    """Location dimension: one row per distinct location, keyed by its coordinates only."""
    locs = stations.select(*LOCATION_COLUMNS).distinct()
    return locs.select(location_key().alias("location_pk"), *DIM_LOCATION_COLUMNS[1:])


def fact_columns(spec: AirQualitySpec = DEFAULT_SPEC) -> list[str]:
    return ["aqi_pk", "date_fk", "location_fk", *spec.stored_measure_order, "prominent_pollutant", "aqi"]


def air_quality_fact(stations: DataFrame, spec: AirQualitySpec = DEFAULT_SPEC, with_date: bool = False) -> DataFrame:
    """Fact: one scored row per station row, with hash keys to both dimensions.

    Keys are computed from the row itself, so building the fact needs no
    lookup. ``with_date`` adds ``measurement_date`` for date-partitioned
    storage, which lets serving queries prune by day.
    """
    s = scored(stations, spec)
    cols = [
        reading_key(TS, "latitude", "longitude").alias("aqi_pk"),
        date_key(TS).alias("date_fk"),
        location_key().alias("location_fk"),
        *spec.stored_measure_order,
        "prominent_pollutant",
        "aqi",
    ]
    if with_date:
        cols.append(F.to_date(F.col(TS)).alias("measurement_date"))
    return s.select(*cols)


def representative_points(locations: DataFrame, keys: tuple[str, ...] = ("country", "state", "city")) -> DataFrame:
    """Per city, the dimension rows with the smallest ``location_pk`` (ties all kept)."""
    w = Window.partitionBy(*keys).orderBy("location_pk")
    return locations.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def location_collisions(locations: DataFrame) -> DataFrame:
    """Coordinate pairs held by two or more distinct locations, with their station names.

    The name list is bounded by the number of distinct locations at one
    coordinate pair (a dimension-sized value), never by the fact.
    """
    return (
        locations.groupBy("latitude", "longitude")
        .agg(
            F.count(F.lit(1)).alias("location_count"),
            F.array_sort(F.collect_set("station")).alias("stations"),
        )
        .where(F.col("location_count") >= 2)
    )
