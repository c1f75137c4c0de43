"""Every batch job agrees with its DuckDB reference query, on regular and on odd data."""

import os

import pytest
from conftest import data_dir
from oracle import compare

from hazewatch.plans import jobs, reference_sql

ORDERED = {"city_hour_top100", "city_day_top100", "state_options", "city_options", "station_options", "date_options"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.BY_QUERY))
def test_job_matches_reference_sql(spark, name, folder):
    tables = os.path.join(data_dir(), folder)
    df = getattr(jobs, f"{name}_job")(spark, tables)
    ok, message = compare(df, tables, reference_sql.BY_QUERY[name], ordered=name in ORDERED)
    assert ok, message
