"""Three hand-made snapshot files through the whole flow, against results worked out by hand.

The stations, cities and readings below are made up for the test.
"""

import datetime as dt
import gzip
import json
from decimal import Decimal

import pytest
from hazewatch.plans import pipeline, serving

STATIONS = {
    "Alpha": ("Uttar_Pradesh", "Agra", "27.1", "78.0"),
    "Beta": ("Uttar_Pradesh", "Agra", "27.2", "78.1"),
    "Gamma": ("Delhi", "Delhi", "28.6", "77.2"),
}


def _doc(when: str, readings: list[tuple[str, str, str]]) -> dict:
    records = []
    for station, pid, avg in readings:
        state, city, lat, lon = STATIONS[station]
        records.append({
            "country": "India", "state": state, "city": city, "station": station, "last_update": when,
            "latitude": lat, "longitude": lon, "pollutant_id": pid, "min_value": "NA", "max_value": "NA", "avg_value": avg,
        })
    return {"version": "1.0", "total": len(records), "records": records}


FILE_A = _doc("05-03-2024 10:00:00", [("Alpha", "PM2.5", "999")])
FILE_B = _doc("05-03-2024 10:00:00", [
    ("Alpha", "PM2.5", "120"), ("Alpha", "PM10", "95"), ("Alpha", "SO2", "10"), ("Alpha", "NO2", "40"),
    ("Alpha", "NH3", "5"), ("Alpha", "CO", "30"), ("Alpha", "OZONE", "20"),
    ("Beta", "PM2.5", "NA"), ("Beta", "PM10", "80.5"), ("Beta", "NO2", "81"), ("Beta", "CO", "12"),
    ("Gamma", "SO2", "50"), ("Gamma", "NO2", "60"), ("Gamma", "CO", "70"),
])
FILE_C = _doc("05-03-2024 23:00:00", [
    ("Alpha", "PM2.5", "9"), ("Alpha", "PM2.5", "100"), ("Alpha", "so2", "4"), ("Alpha", "NO2", "7"),
    ("Beta", "PM10", "200"), ("Beta", "CO", "15"),
    ("Gamma", "PM2.5", "NA"), ("Gamma", "O3", "55"),
])


def _table(store, name):
    return store.read(name).select(*pipeline.stored_columns(name))


def test_station_name_with_apostrophe(spark):
    # Made-up station whose name would break SQL spliced as text.
    locations = spark.createDataFrame(
        [("k", Decimal("1"), Decimal("2"), "India", "X", "Y", "O'Hara Road")],
        "location_pk string, latitude decimal(12,7), longitude decimal(12,7), country string, state string, city string, station string",
    )
    assert [r.station for r in serving.station_options(locations, "X", "Y").collect()] == ["O'Hara Road"]
