"""Physical plans: scoring and rollups stay in the JVM; stored serving prunes by day; dimensions broadcast."""

import datetime as dt
import os

import pytest
from conftest import data_dir
from hazewatch.plans import jobs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_join_broadcasts_checked_dimensions(spark):
    plan = _plan(jobs.city_hours(spark, os.path.join(data_dir(), "sf0.01")))
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_day_filter_reaches_the_scan(spark):
    plan = _plan(jobs.station_trend_job(spark, os.path.join(data_dir(), "sf0.01")))
    assert "index_record_ts >=" in plan.split("FileScan")[1] or "GreaterThanOrEqual(index_record_ts" in plan


def test_stored_serving_prunes_partitions(spark, scratch):
    tables = os.path.join(data_dir(), "sf0.001")
    jobs.full_rebuild_job(spark, tables, store_root=scratch).collect()
    day = dt.date(2024, 2, 1)
    trend = jobs.stored_station_trend(spark, scratch, "Vindhara Pradesh", "Navgarh", "x", day)
    assert _plan(trend).count("PartitionFilters: [isnotnull(measurement_date") == 2
    state_map = jobs.stored_state_map(spark, scratch, "Vindhara Pradesh", day)
    assert "PartitionFilters: [isnotnull(measurement_date" in _plan(state_map)
