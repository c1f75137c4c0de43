"""Map centres against a plain-Python grouping of the same map rows."""

import math
import os
from collections import defaultdict

from conftest import data_dir

from hazewatch.plans import jobs, serving


def test_map_center_matches_python(spark):
    tables = os.path.join(data_dir(), "odd")
    rows = jobs.state_map_all_job(spark, tables).cache()
    groups = defaultdict(list)
    for r in rows.collect():
        groups[(r.state, r.measurement_date)].append(r)
    got = {(r.state, r.measurement_date): r for r in serving.map_center(rows).collect()}
    assert set(got) == set(groups)
    def mean(values):
        present = [v for v in values if v is not None]  # NULL coordinates are left out, as in SQL
        return sum(present) / len(present) if present else None

    def same(a, b):
        return a is None and b is None or a is not None and b is not None and math.isclose(a, b, rel_tol=1e-12)

    for key, members in groups.items():
        c = got[key]
        assert same(c.latitude, mean([m.latitude for m in members]))
        assert same(c.longitude, mean([m.longitude for m in members]))
        assert c.cities == len({m.city for m in members if m.city is not None})
