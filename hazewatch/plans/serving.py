"""Dashboard serving queries over the star schema and the rollups.

Every query returns a lazy DataFrame; selections are bound as literals in
Column expressions (never spliced into SQL text), so names with quotes or
non-Latin letters work. Filters on the dimensions are applied before the
joins, so the dimension sides stay tiny and are broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazewatch.config import DEFAULT_SPEC, AirQualitySpec
from hazewatch.functions.scoring import band_color, marker_radius
from hazewatch.operators.dimensional import representative_points
from hazewatch.operators.joins import bounded_broadcast, cut_lineage, star_join

TREND_MEASURES = DEFAULT_SPEC.measure_columns  # pm25 first, as the station chart lists them


def state_options(locations: DataFrame) -> DataFrame:
    """Distinct states, ascending in code-point order, NULL last."""
    return locations.select("state").distinct().orderBy(F.col("state").asc_nulls_last())


def city_options(locations: DataFrame, state: str) -> DataFrame:
    """Distinct cities of a state, descending, NULL first."""
    return (
        locations.where(F.col("state") == F.lit(state))
        .select("city")
        .distinct()
        .orderBy(F.col("city").desc_nulls_first())
    )


def station_options(locations: DataFrame, state: str, city: str) -> DataFrame:
    """Distinct stations of a state and city, descending, NULL first."""
    return (
        locations.where((F.col("state") == F.lit(state)) & (F.col("city") == F.lit(city)))
        .select("station")
        .distinct()
        .orderBy(F.col("station").desc_nulls_first())
    )


def date_options(dates: DataFrame) -> DataFrame:
    """Distinct calendar dates of the time dimension, newest first (not narrowed by location)."""
    return (
        dates.select(F.to_date("measurement_time").alias("measurement_date"))
        .distinct()
        .orderBy(F.col("measurement_date").desc_nulls_last())
    )


def _trend_pairs(fact: DataFrame, dates: DataFrame, locations: DataFrame, spec: AirQualitySpec) -> DataFrame:
    return star_join(fact, dates.select("date_pk", "measurement_time"), locations, spec.broadcast_max_rows)


def _trend_columns(spec: AirQualitySpec) -> list:
    return [
        F.hour("measurement_time").alias("hour"),
        "state",
        "city",
        "station",
        F.col("latitude").cast("decimal(10,7)").alias("latitude"),
        F.col("longitude").cast("decimal(10,7)").alias("longitude"),
        *spec.measure_columns,
        "prominent_pollutant",
        "aqi",
    ]


def station_trend(
    fact: DataFrame,
    dates: DataFrame,
    locations: DataFrame,
    state: str,
    city: str,
    station: str,
    day: dt.date,
    spec: AirQualitySpec = DEFAULT_SPEC,
) -> DataFrame:
    """One station's day in time order, through the star schema.

    Each fact row pairs with every location sharing its coordinate key, so a
    co-located station's readings appear too. If the fact carries a
    ``measurement_date`` partition column, the day filter prunes the scan.
    """
    day_lit = F.lit(day).cast("date")
    loc = locations.where(
        (F.col("state") == F.lit(state)) & (F.col("city") == F.lit(city)) & (F.col("station") == F.lit(station))
    )
    if "measurement_date" in dates.columns:
        dates = dates.where(F.col("measurement_date") == day_lit)
    dts = dates.where(F.to_date("measurement_time") == day_lit)
    if "measurement_date" in fact.columns:
        fact = fact.where(F.col("measurement_date") == day_lit)
    pairs = _trend_pairs(fact, dts, loc, spec)
    return pairs.orderBy("measurement_time").select(*_trend_columns(spec))


def station_trend_all(
    fact: DataFrame, dates: DataFrame, locations: DataFrame, spec: AirQualitySpec = DEFAULT_SPEC
) -> DataFrame:
    """Every fact row with its time and each location sharing its key, denormalised."""
    pairs = _trend_pairs(fact.drop("measurement_date"), dates, locations, spec)
    return pairs.select(F.to_date("measurement_time").alias("measurement_date"), *_trend_columns(spec))


def chart_series(trend: DataFrame) -> DataFrame:
    """Chart data of a station trend: hour, index, measures by name, plotting coordinates."""
    return trend.select(
        "hour",
        "aqi",
        *TREND_MEASURES,
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
    )


def _map_points(city_days: DataFrame, locations: DataFrame, spec: AirQualitySpec) -> DataFrame:
    """City-days with the coordinates of their city. A city without a country, state or name is not on the map."""
    keys = ["country", "state", "city"]
    points = cut_lineage(representative_points(locations).select(*keys, "latitude", "longitude"))
    return city_days.join(bounded_broadcast(points, spec.broadcast_max_rows), keys)


def _map_columns(spec: AirQualitySpec) -> list:
    return [
        "city",
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        "aqi",
        band_color(F.col("aqi"), spec).alias("color"),
        marker_radius(F.col("aqi"), spec).alias("radius"),
    ]


def state_map(
    city_days: DataFrame,
    locations: DataFrame,
    state: str,
    day: dt.date,
    spec: AirQualitySpec = DEFAULT_SPEC,
) -> DataFrame:
    """One map point per city of a state on a date: representative coordinates, index, colour, radius."""
    c = city_days.where((F.col("state") == F.lit(state)) & (F.col("measurement_date") == F.lit(day).cast("date")))
    p = locations.where(F.col("state") == F.lit(state))
    return _map_points(c, p, spec).select(*_map_columns(spec))


def state_map_all(city_days: DataFrame, locations: DataFrame, spec: AirQualitySpec = DEFAULT_SPEC) -> DataFrame:
    """The state map for every state and day at once."""
    return _map_points(city_days, locations, spec).select("measurement_date", "state", *_map_columns(spec))


def map_center(map_rows: DataFrame) -> DataFrame:
    """Centre of each state's map per date: mean coordinates of its points and the number of cities."""
    return map_rows.groupBy("state", "measurement_date").agg(
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.count_distinct("city").alias("cities"),
    )


def top_rows(df: DataFrame, time_col: str, n: int = 100) -> DataFrame:
    """First ``n`` rows by country, state, city, then time (NULL after every value)."""
    keys = ["country", "state", "city", time_col]
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys]).limit(n)


def preview(df: DataFrame, n: int | None = 10) -> DataFrame:
    """Any ``n`` rows of a table as a data check, or all rows when ``n`` is None."""
    return df if n is None else df.limit(n)
