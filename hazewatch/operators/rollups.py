"""City rollups: hourly means through the star schema and daily means of those.

Means are exact: each group keeps a long sum and a count (fixed-width
buffers, so partial aggregation runs map-side in a hash aggregate), and the
final rounding is integral division. Hourly means are carried as long
millionths between the two levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazewatch.config import DEFAULT_SPEC, TS, AirQualitySpec
from hazewatch.functions.scoring import prominent_pollutant, rollup_index, station_index
from hazewatch.functions.values import decimal_to_scaled, scaled_mean_expr, scaled_to_decimal
from hazewatch.operators.joins import star_join

CITY_KEYS = ("country", "state", "city")
HOUR_SCALE = 6
HOUR_TYPE = "decimal(22,6)"


def _sums(df: DataFrame, group_cols: list[str], spec: AirQualitySpec) -> DataFrame:
    """Each measure's sum and the row count ``_n`` per group."""
    sums = [F.sum(F.col(c).cast("long")).alias(c) for c in spec.measure_columns]
    return df.groupBy(*group_cols).agg(*sums, F.count(F.lit(1)).alias("_n"))


def _means(sums: DataFrame, group_cols: list[str], spec: AirQualitySpec, scale: int, value_unit: int = 1) -> DataFrame:
    """Each measure's mean in 10**-scale units (long), rounded half away from zero.

    ``value_unit`` is the unit the summed values are already in (10**k for
    values that are themselves scaled longs).
    """
    denominator = f"(_n * {value_unit})" if value_unit != 1 else "_n"
    return sums.select(*group_cols, *[scaled_mean_expr(c, denominator, scale).alias(c) for c in spec.measure_columns])


def _score_hour(units: DataFrame, time_col: str, spec: AirQualitySpec) -> DataFrame:
    """City-hour rows from millionth units: 6-decimal means, dominant pollutant and index.

    The gate and the dominant pollutant look at the means rounded to
    integers; the index is the largest unrounded mean.
    """
    means = {c: scaled_to_decimal(F.col(c), HOUR_SCALE) for c in spec.measure_columns}
    rounded = {c: F.round(means[c], 0) for c in spec.measure_columns} if spec.round_hourly_gate else means
    return units.select(
        time_col,
        *CITY_KEYS,
        *[means[c].alias(c) for c in spec.stored_measure_order],
        prominent_pollutant(rounded, spec).alias("prominent_pollutant"),
        rollup_index(means, rounded, spec).cast(HOUR_TYPE).alias("aqi"),
    )


def _day_of_hours(hour_units: DataFrame, spec: AirQualitySpec) -> DataFrame:
    """City-day rows from each hour's means in millionths."""
    keys = ["measurement_date", *CITY_KEYS]
    return _means(_sums(hour_units, keys, spec), keys, spec, 0, value_unit=10**HOUR_SCALE).select(
        "measurement_date",
        *CITY_KEYS,
        *spec.stored_measure_order,
        prominent_pollutant(spec=spec).alias("prominent_pollutant"),
        station_index(spec=spec).alias("aqi"),
    )


def city_sums(fact: DataFrame, dates: DataFrame, locations: DataFrame, spec: AirQualitySpec = DEFAULT_SPEC) -> DataFrame:
    """Sums of each measure and the number of readings (``_n``) per snapshot time and city, over the star schema.

    A reading counts once for every location at its coordinates: the cities are
    joined as one row per key and city with the number of its locations, so
    readings are not multiplied. With broadcast dimensions the only shuffle is
    that of the partial sums.
    """
    cities = locations.groupBy("location_pk", *CITY_KEYS).agg(F.count(F.lit(1)).alias("_members"))
    times = dates.select("date_pk", "measurement_time")
    joined = star_join(fact, times, cities, spec.broadcast_max_rows)
    sums = [F.sum(F.col(c).cast("long") * F.col("_members")).alias(c) for c in spec.measure_columns]
    return joined.groupBy("measurement_time", *CITY_KEYS).agg(*sums, F.sum("_members").alias("_n"))


def add_up(sums: DataFrame, spec: AirQualitySpec = DEFAULT_SPEC) -> DataFrame:
    """One row per snapshot time and city from several rows of ``city_sums``, such as changes made one after another."""
    totals = [F.sum(c).alias(c) for c in (*spec.measure_columns, "_n")]
    return sums.groupBy("measurement_time", *CITY_KEYS).agg(*totals).where("_n > 0")


def city_hour_of_sums(sums: DataFrame, spec: AirQualitySpec = DEFAULT_SPEC) -> DataFrame:
    """City-hour rows from one row of sums per snapshot time and city."""
    return _score_hour(_means(sums, ["measurement_time", *CITY_KEYS], spec, HOUR_SCALE), "measurement_time", spec)


def city_hour(fact: DataFrame, dates: DataFrame, locations: DataFrame, spec: AirQualitySpec = DEFAULT_SPEC) -> DataFrame:
    """City-hour rollup: mean measures per snapshot time and city over the star schema."""
    return city_hour_of_sums(city_sums(fact, dates, locations, spec), spec)


def city_day(hourly: DataFrame, spec: AirQualitySpec = DEFAULT_SPEC) -> DataFrame:
    """City-day rollup: unweighted mean of the hourly means, rounded half away from zero, then scored."""
    units = hourly.select(
        F.to_date("measurement_time").alias("measurement_date"),
        *CITY_KEYS,
        *[decimal_to_scaled(F.col(c), HOUR_SCALE).alias(c) for c in spec.measure_columns],
    )
    return _day_of_hours(units, spec)


def city_daily_direct(stations: DataFrame, spec: AirQualitySpec = DEFAULT_SPEC) -> DataFrame:
    """City-day rows straight from station rows, grouping on the location columns.

    No dimension join: each station row counts once in its city-hour. Two
    aggregations, both with map-side partial aggregation.
    """
    keys = [TS, *CITY_KEYS]
    hour = _means(_sums(stations, keys, spec), keys, spec, HOUR_SCALE)
    units = hour.select(F.to_date(TS).alias("measurement_date"), *CITY_KEYS, *spec.measure_columns)
    return _day_of_hours(units, spec)
