"""Spells in time: pollution above a colour limit, silent stations, and two stations hour by hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazewatch.config import DEFAULT_SPEC, LOCATION_COLUMNS, TS, AirQualitySpec
from hazewatch.functions.scoring import prominent_pollutant, station_index
from hazewatch.operators.rollups import CITY_KEYS
from hazewatch.plans.jobs import city_days, default_station_selection, on_day
from hazewatch.plans.store import read_input

STATION_NAME = ("state", "city", "station")


def hour_start(ts: Column) -> Column:
    """Start of the clock hour of a zone-free time."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), F.extract(F.lit("SECOND"), ts))


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours from one zone-free time to another."""
    gap = end - start
    return F.extract(F.lit("DAY"), gap).cast("long") * 24 + F.extract(F.lit("HOUR"), gap)


def pollution_spells(daily: DataFrame, spec: AirQualitySpec = DEFAULT_SPEC) -> DataFrame:
    """Longest runs of consecutive days on which a city's index is above each colour limit.

    A day without a row ends a run. Each run comes with its largest index and the first day that had it.
    """
    limits = F.array(*[F.lit(upper) for upper, _ in spec.color_bands if upper is not None])
    keys = [*CITY_KEYS, "above"]
    above = daily.select(*CITY_KEYS, "measurement_date", "aqi", F.explode(limits).alias("above")).where("aqi > above")
    # Days of one run share the date that lies as many days back as the day's number in the city.
    number = F.row_number().over(Window.partitionBy(*keys).orderBy("measurement_date"))
    runs = above.withColumn("_run", F.date_sub("measurement_date", number))
    return runs.groupBy(*keys, "_run").agg(
        F.min("measurement_date").alias("start_date"),
        F.max("measurement_date").alias("end_date"),
        F.count(F.lit(1)).alias("days"),
        F.max("aqi").alias("peak_aqi"),
        F.min(F.struct((-F.col("aqi")).alias("low"), "measurement_date"))["measurement_date"].alias("peak_date"),
    ).drop("_run")


def station_outages(stations: DataFrame, spec: AirQualitySpec = DEFAULT_SPEC) -> DataFrame:
    """Runs of clock hours in which a station that reported before has no measure other than 0.

    A run that no report ends has a NULL ``outage_end`` and lasts through the latest hour of the table.
    """
    any_value = F.greatest(*[F.coalesce(F.col(c) != 0, F.lit(False)) for c in spec.measure_columns])
    hour = hour_start(F.col(TS))
    last = stations.agg(F.max(hour).cast("string")).first()[0]
    after_last = F.lit(last).cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR")
    reports = stations.where(any_value & F.col(TS).isNotNull()).select(*LOCATION_COLUMNS, hour.alias("_hour")).distinct()
    following = F.lead("_hour").over(Window.partitionBy(*LOCATION_COLUMNS).orderBy("_hour"))
    start = F.col("_hour") + F.expr("INTERVAL 1 HOUR")
    spells = reports.select(*LOCATION_COLUMNS, start.alias("outage_start"), following.alias("outage_end"))
    silent = hours_between(F.col("outage_start"), F.coalesce("outage_end", after_last))
    return spells.withColumn("silent_hours", silent).where("silent_hours > 0")


def compare_stations(stations: DataFrame, day: dt.date, first: tuple[str, str, str], second: tuple[str, str, str],
                     spec: AirQualitySpec = DEFAULT_SPEC) -> DataFrame:
    """Measures, dominant pollutant and index of two stations (state, city, name) for the 24 hours of ``day``.

    Several rows of a station within an hour give the largest value of each
    measure; an hour without rows gives NULLs.
    """
    hours = stations.sparkSession.range(24).select(F.lit(day).alias("measurement_date"), F.col("id").cast("int").alias("hour"))
    values = [*spec.measure_columns, "prominent_pollutant", "aqi"]
    for prefix, chosen in (("first", first), ("second", second)):
        rows = on_day(stations, day)
        for column, value in zip(STATION_NAME, chosen):
            rows = rows.where(F.col(column) == value)
            hours = hours.withColumn(f"{prefix}_{column}", F.lit(value))
        hourly = rows.groupBy(F.hour(TS).alias("hour")).agg(*[F.max(c).alias(c) for c in spec.measure_columns])
        scored = hourly.withColumns({"prominent_pollutant": prominent_pollutant(spec=spec), "aqi": station_index(spec=spec)})
        hours = hours.join(scored.select("hour", *[F.col(c).alias(f"{prefix}_{c}") for c in values]), "hour", "left")
    names = [f"{prefix}_{c}" for prefix in ("first", "second") for c in STATION_NAME]
    measured = [f"{prefix}_{c}" for prefix in ("first", "second") for c in values]
    return hours.select("measurement_date", "hour", *names, *measured).orderBy("hour")


def pollution_spells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each city's daily index stayed above each colour limit of the map."""
    return pollution_spells(city_days(spark, tables_dir))


def station_outages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spell in which a station sent no usable reading."""
    return station_outages(read_input(spark, tables_dir, "station_measures"))


def station_trend_compare_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's opening station beside another one that reported on that day, of the same city if there is one."""
    stations = read_input(spark, tables_dir, "station_measures")
    state, city, station, day = default_station_selection(spark, tables_dir)
    if day is None:  # nothing from the opening city: the station heard last
        latest = stations.dropna(subset=[TS, *STATION_NAME]).orderBy(F.desc(TS), *STATION_NAME).first()
        if latest is None:
            raise ValueError("no named station has readings")
        (state, city, station), day = (latest[c] for c in STATION_NAME), latest[TS].date()
    others = on_day(stations, day).select(*STATION_NAME).dropna().where(F.col("station") != station).distinct()
    same_city = (F.col("state") == state) & (F.col("city") == city)
    other = others.orderBy(same_city.desc(), *STATION_NAME).first()
    return compare_stations(stations, day, (state, city, station), tuple(other or (state, city, station)))
