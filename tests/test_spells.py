"""Spells and station comparison against plain Python; all rows are made up for the test."""

import datetime as dt
import random
from decimal import Decimal

from hazewatch.plans.spells import compare_stations, pollution_spells, station_outages

MEASURES = ("pm25_avg", "pm10_avg", "so2_avg", "no2_avg", "nh3_avg", "co_avg", "o3_avg")
STATIONS = ("index_record_ts timestamp_ntz, country string, state string, city string, station string, "
            "latitude decimal(12,7), longitude decimal(12,7), " + ", ".join(f"{m} long" for m in MEASURES))


def _row(when, name, *values):
    return (when, "India", "S", None, name, Decimal("27.1"), Decimal("78.0"), *values, *[0] * (7 - len(values)))


def test_spells_match_python(spark):
    rng = random.Random(5)
    start = dt.date(2024, 2, 20)
    days = {(city, start + dt.timedelta(i)): rng.choice([0, 40, 51, 120, 160, 250, 310])
            for city in ("A", None) for i in range(30) if rng.random() < 0.9}
    rows = [("India", "S", city, day, aqi) for (city, day), aqi in days.items()]
    frame = spark.createDataFrame(rows, "country string, state string, city string, measurement_date date, aqi long")
    expected = set()
    one = dt.timedelta(1)
    for limit in (50, 100, 150, 200, 300):
        for (city, day), aqi in days.items():
            if aqi > limit and days.get((city, day - one), 0) <= limit:
                run = [day]
                while days.get((city, run[-1] + one), 0) > limit:
                    run.append(run[-1] + one)
                peak = max(days[city, d] for d in run)
                expected.add((city, limit, day, run[-1], len(run), peak, next(d for d in run if days[city, d] == peak)))
    got = [(r.city, r.above, r.start_date, r.end_date, r.days, r.peak_aqi, r.peak_date) for r in pollution_spells(frame).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_outages_open_closed_and_none(spark):
    at = lambda day, hour, minute=0: dt.datetime(2024, 2, day, hour, minute)
    rows = [_row(at(28, 22, 30), "X", 5), _row(at(28, 22, 30), "X", 5), _row(at(28, 23), "X"), _row(at(29, 1), "X", 0, 7),
            _row(at(29, 2, 59), "X", 1), _row(at(29, 4), "silent"), _row(at(29, 4, 10), "steady", 1)]
    got = sorted((r.outage_start, r.outage_end, r.silent_hours) for r in station_outages(spark.createDataFrame(rows, STATIONS)).collect())
    assert got == [(at(28, 23), at(29, 1), 2), (at(29, 3), None, 2)]


def test_two_stations_hour_by_hour(spark):
    at = lambda hour, minute: dt.datetime(2024, 2, 1, hour, minute)
    rows = [_row(at(3, 0), "X", 90, 10, 5, 5), _row(at(3, 30), "X", 20, 80, 0, 95), _row(at(3, 0), "Y", 1)]
    frame = spark.createDataFrame(rows, STATIONS).fillna("C", ["city"])
    got = compare_stations(frame, dt.date(2024, 2, 1), ("S", "C", "X"), ("S", "C", "Y")).collect()
    assert [r.hour for r in got] == list(range(24))
    assert (got[3].first_pm25_avg, got[3].first_pm10_avg, got[3].first_prominent_pollutant, got[3].first_aqi) == (90, 80, "NO2", 95)
    assert (got[3].second_pm25_avg, got[3].second_aqi, got[4].first_pm25_avg, got[4].first_aqi) == (1, 0, None, None)
