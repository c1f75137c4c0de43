"""Incremental handlers: replay changes nothing, order does not matter, late files retract, shared keys refresh.

Stations, coordinates and readings below are made up for the test.
"""

import datetime as dt
import functools
import json
from decimal import Decimal

from oracle import normalize, sort_key
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from hazewatch.operators import rollups
from hazewatch.plans import pipeline

STATION_SCHEMA = (
    "index_record_ts timestamp_ntz, country string, state string, city string, station string, "
    "latitude decimal(12,7), longitude decimal(12,7), pm25_avg long, pm10_avg long, so2_avg long, no2_avg long, "
    "nh3_avg long, co_avg long, o3_avg long"
)


def _rows(df):
    return sorted(normalize(df.collect()), key=sort_key)


def _station(spark, rows):
    return spark.createDataFrame(rows, STATION_SCHEMA)


def _batch_city_day(stations):
    star = pipeline.build_star(stations)
    return rollups.city_day(rollups.city_hour(star.fact.drop("measurement_date"), star.dim_date, star.dim_location))


def _st(day, hour, station, lat, lon, *m, city="Agra", state="Uttar Pradesh"):
    return (dt.datetime(2024, 3, day, hour), "India", state, city, station, Decimal(lat), Decimal(lon), *m)


def _bronze(spark, rows):
    return spark.createDataFrame(
        rows,
        "id long, index_record_ts timestamp_ntz, json_data string, record_count long, json_version string, "
        "_stg_file_name string, _stg_file_load_ts timestamp, _stg_file_md5 string, _copy_data_ts timestamp",
    )


def _doc(when, readings):
    recs = [{"country": "India", "state": "Uttar_Pradesh", "city": "Agra", "station": s, "last_update": when,
             "latitude": lat, "longitude": "78.0", "pollutant_id": p, "avg_value": v} for s, lat, p, v in readings]
    return json.dumps({"version": "1.0", "total": len(recs), "records": recs})


def test_fact_keys_resolve_and_index_law(spark):
    import os

    from conftest import data_dir

    stations = spark.read.parquet(os.path.join(data_dir(), "odd", "station_measures.parquet"))
    star = pipeline.build_star(stations)
    fact = star.fact
    assert fact.join(star.dim_date, fact.date_fk == star.dim_date.date_pk, "left_anti").count() == 0
    assert fact.join(star.dim_location, fact.location_fk == star.dim_location.location_pk, "left_anti").count() == 0
    measures = [F.col(c) for c in ("pm25_avg", "pm10_avg", "so2_avg", "no2_avg", "nh3_avg", "co_avg", "o3_avg")]
    is_measure = F.lit(False)
    for m in measures:
        is_measure = is_measure | (F.col("aqi") == m)
    assert fact.where(~((F.col("aqi") == 0) | is_measure)).count() == 0


READING_SCHEMA = (
    "index_record_ts timestamp_ntz, country string, state string, city string, station string, "
    "latitude decimal(12,7), longitude decimal(12,7), pollutant_id string, pollutant_max string, "
    "pollutant_min string, pollutant_avg string"
)


def _reading(day, hour, station, pid, avg, state="Uttar_Pradesh"):
    return (dt.datetime(2024, 3, day, hour), "India", state, "Agra", station, Decimal("27.1"), Decimal("78.0"), pid, None, None, avg)
