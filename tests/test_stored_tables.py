"""Table jobs leave their table on disk, with no store configured."""

import os

import pytest
from conftest import data_dir

from hazewatch.plans import jobs

JOBS = {
    "clean_readings": jobs.clean_readings_job,
    "station_measures": jobs.station_measures_job,
    "aqi_wide": jobs.aqi_wide_job,
    "dim_date": jobs.dim_date_job,
    "dim_location": jobs.dim_location_job,
    "air_quality_fact": jobs.air_quality_fact_job,
    "city_hour": jobs.city_hour_rollup_job,
    "city_day": jobs.city_day_rollup_job,
}


@pytest.mark.parametrize("name", JOBS)
def test_job_stores_its_table(spark, name):
    result = JOBS[name](spark, os.path.join(data_dir(), "sf0.001"))
    files = result.inputFiles()
    assert files and all(f"/{name}/" in file for file in files)
    assert result.count() > 0
