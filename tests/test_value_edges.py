"""Odd times, numbers and documents; all made up for the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from hazewatch.functions.values import snapshot_time
from hazewatch.operators.reshape import flatten_records
from hazewatch.plans.coverage import city_day_spread


def test_times_outside_the_form_are_null(spark):
    texts = ["01-02-2024 10:00:59", "01-02-2024 10:00:60", "01-02-2024 10:00:00\n", "1-2-2024 10:00:00", "31-02-2024 10:00:00"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string").select(snapshot_time(F.col("t")))
    assert [r[0] for r in frame.collect()] == [dt.datetime(2024, 2, 1, 10, 0, 59), None, None, None, None]


def test_numbers_become_plain_text_and_booleans_no_coordinates(spark):
    record = '{"latitude": %s, "longitude": "78.5", "avg_value": %s, "min_value": %s, "max_value": %s}'
    records = [record % ("true", "1e-7", "1e10", '"1.0E5"'), record % ("27.1", "45", "12.25", "null"), record % ('"true"', "-2.5e-3", '"NA"', "0")]
    frame = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1), "f", None, "m", None, '{"records": [%s]}' % ",".join(records))],
        "index_record_ts timestamp_ntz, _stg_file_name string, _stg_file_load_ts timestamp, _stg_file_md5 string, _copy_data_ts timestamp, json_data string")
    got = [(r.latitude, r.longitude, r.pollutant_avg, r.pollutant_min, r.pollutant_max) for r in flatten_records(frame).collect()]
    east = Decimal("78.5000000")
    assert got == [
        (None, east, "0.0000001", "10000000000", "1.0E5"), (Decimal("27.1000000"), east, "45", "12.25", None), (None, east, "-0.0025", "NA", "0")]


def test_spread_counts_stations_and_not_their_hours(spark):
    place = ("India", "S", "C", "one", Decimal("1"), Decimal("2"))
    rows = [(dt.datetime(2024, 1, 1, hour), *place, 50, 60, 5, 7, 0, 3, 1) for hour in range(5)]
    stations = spark.createDataFrame(
        rows, "index_record_ts timestamp_ntz, country string, state string, city string, station string, latitude decimal(12,7), "
        "longitude decimal(12,7), pm25_avg long, pm10_avg long, so2_avg long, no2_avg long, nh3_avg long, co_avg long, o3_avg long")
    days = spark.createDataFrame([(dt.date(2024, 1, 1), "India", "S", "C", 60, "PM10")],
                                 "measurement_date date, country string, state string, city string, aqi long, prominent_pollutant string")
    assert city_day_spread(days, stations).first().published_stations == 1
