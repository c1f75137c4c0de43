"""Nearest neighbours on the sphere, and monitors compared with them."""

import math
import os
import random

import pytest
from conftest import data_dir
from oracle import compare

from hazewatch.operators import neighbours
from hazewatch.plans import monitors, reference_sql


def _km(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    part = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return round(2 * 6371 * math.asin(math.sqrt(min(1, part))), 6)


def test_equals_comparing_all_points(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "FULLEST_CELL", 5)
    rng = random.Random(4)
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    places += [(27 + rng.random() / 50, 78 + rng.random() / 50) for _ in range(60)]  # a dense town
    places += [(90.0, 10.0), (90.0, -70.0), (89.9, 100.0), (10.0, 180.0), (10.0, -180.0), (10.0, 179.9), (10.0, -179.8)]
    places += [(0.0, 0.0)] * 3 + [(0.0, 1.0), (0.0, -1.0), (0.0, 2.0), (5.0, 5.0)]
    rows = [(i, f"s{rng.randrange(9)}" if i % 5 else None, *p) for i, p in enumerate(places)] + [(998, "x", None, 1.0), (999, "x", 1.0, None)]
    points = spark.createDataFrame(rows, "id int, name string, latitude double, longitude double")
    found = {r.id: (r.neighbour, round(r.distance_km, 6)) for r in neighbours.nearest_neighbours(points, "id", ["name"]).collect()}
    expected = {}
    for i, name, *place in rows[:-2]:
        km, _, _, j = min((_km(place, p), other is None, other or "", j) for j, other, *p in rows[:-2] if j != i)
        expected[i] = (j, km)
    assert found == expected
    assert neighbours.nearest_neighbours(points.where("id = 3 or id > 990"), "id", ["name"]).count() == 0
    assert neighbours.nearest_neighbours(points.limit(0), "id", ["name"]).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_check_matches_reference_sql(spark, folder):
    tables = os.path.join(data_dir(), folder)
    ok, message = compare(monitors.neighbour_check_job(spark, tables), tables, reference_sql.NEIGHBOUR_CHECK)
    assert ok, message
