"""Ready-to-run jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the input Parquet
tables (``aqi_readings``, ``station_measures``, ``bronze_snapshots``,
``landed_files``, ``feed_responses``) and returns a DataFrame. Jobs that
build a table store it and return what was stored. They write under
``store_root``, or the session setting ``spark.hazewatch.storeRoot``, or else
a fresh folder under the session's checkpoint directory.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazewatch.config import DEFAULT_SPEC, TS, AirQualitySpec
from hazewatch.operators import dimensional as dimn
from hazewatch.operators import reshape, rollups
from hazewatch.operators.joins import cut_lineage
from hazewatch.plans import pipeline, serving
from hazewatch.plans.store import TableStore, read_input

# Default dashboard selection: the network's largest city.
DEFAULT_STATE = "Vindhara Pradesh"
DEFAULT_CITY = "Navgarh"


STORE_ROOT_CONF = "spark.hazewatch.storeRoot"


def configured_store_root(spark: SparkSession) -> str | None:
    """The ``spark.hazewatch.storeRoot`` setting, if the session has one."""
    return spark.conf.get(STORE_ROOT_CONF, None) or None


def default_store_root(spark: SparkSession) -> str | None:
    """Where jobs whose work is storing tables write when no root is passed.

    The ``spark.hazewatch.storeRoot`` setting if present, else a fresh folder
    under the session's checkpoint directory (a shared folder on a cluster).
    """
    root = configured_store_root(spark)
    if root:
        return root
    ckpt = spark.sparkContext.getCheckpointDir()
    if ckpt:
        return os.path.join(ckpt, "hazewatch-store", uuid.uuid4().hex)
    return None


def required_store(spark: SparkSession, store_root: str | None) -> TableStore:
    root = store_root or default_store_root(spark)
    if root is None:
        raise ValueError(f"no store root: pass store_root, set {STORE_ROOT_CONF} or a checkpoint directory")
    return TableStore(spark, root)


def _store(spark: SparkSession, store_root: str | None, name: str, df: DataFrame, partition_time: str | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` and return what was stored."""
    store = required_store(spark, store_root)
    if partition_time is None:
        return store.write(name, df).select(*df.columns)
    return store.write(name, pipeline.with_day(df, partition_time), (pipeline.DATE_PART,)).select(*df.columns)


# ---------------------------------------------------------------- clean layer

def clean_readings_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Newest file per snapshot of the bronze table, flattened into typed readings."""
    bronze = read_input(spark, tables_dir, "bronze_snapshots")
    return _store(spark, store_root, "clean_readings", pipeline.clean_readings(bronze), TS)


def superseded_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows that lose to a newer file of the same snapshot."""
    return reshape.superseded(read_input(spark, tables_dir, "bronze_snapshots"))


def station_measures_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Wide station measures pivoted from the long readings (text-maximum choice)."""
    stations = pipeline.station_measures(read_input(spark, tables_dir, "aqi_readings"), "text")
    return _store(spark, store_root, "station_measures", stations, TS)


def station_measures_numeric_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide station measures where repeated readings resolve to their largest number."""
    return pipeline.station_measures(read_input(spark, tables_dir, "aqi_readings"), "numeric")


# ------------------------------------------------------- scored and star tables

def _stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "station_measures")


def aqi_wide_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Scored wide table over the station measures."""
    return _store(spark, store_root, "aqi_wide", dimn.aqi_wide(_stations(spark, tables_dir)), TS)


def dim_date_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Time dimension over the station measures."""
    return _store(spark, store_root, "dim_date", dimn.dim_date(_stations(spark, tables_dir)))


def dim_location_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Location dimension over the station measures."""
    return _store(spark, store_root, "dim_location", dimn.dim_location(_stations(spark, tables_dir)))


def air_quality_fact_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Fact table over the station measures (stored partitioned by day)."""
    stations = _stations(spark, tables_dir)
    store = required_store(spark, store_root)
    stored = store.write("air_quality_fact", dimn.air_quality_fact(stations, with_date=True), (pipeline.DATE_PART,))
    return stored.select(*dimn.fact_columns())


def location_key_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate pairs shared by several distinct locations."""
    return dimn.location_collisions(dimn.dim_location(_stations(spark, tables_dir)))


def on_day(df: DataFrame, day: dt.date, time_col: str = TS) -> DataFrame:
    """Rows whose time falls on ``day``, as a range predicate the Parquet scan can push down."""
    # String bounds parse as zone-free timestamps; no session or process time zone applies.
    start = f"{day.isoformat()} 00:00:00"
    end = f"{(day + dt.timedelta(days=1)).isoformat()} 00:00:00"
    return df.where(
        (F.col(time_col) >= F.lit(start).cast("timestamp_ntz")) & (F.col(time_col) < F.lit(end).cast("timestamp_ntz"))
    )


def star_over_measures(spark: SparkSession, tables_dir: str, spec: AirQualitySpec = DEFAULT_SPEC,
                       day: dt.date | None = None) -> pipeline.StarTables:
    """Dimensions (materialised, so their size is known) and fact over the station measures.

    With ``day``, the fact and time dimension cover that day only (read with a
    pushed-down time range); the location dimension always covers every day,
    since any day's readings pair with every location at their coordinates.
    """
    stations = _stations(spark, tables_dir)
    timed = stations if day is None else on_day(stations, day)
    return pipeline.StarTables(
        dim_date=cut_lineage(dimn.dim_date(timed, spec.dim_hour_base)),
        dim_location=cut_lineage(dimn.dim_location(stations)),
        fact=dimn.air_quality_fact(timed, spec, with_date=True),
    )


# ---------------------------------------------------------------- rollups

def city_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-hour means through the star schema, not stored."""
    star = star_over_measures(spark, tables_dir)
    return rollups.city_hour(star.fact, star.dim_date, star.dim_location)


def city_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-day means of the city-hour means, not stored."""
    return rollups.city_day(city_hours(spark, tables_dir))


def city_hour_rollup_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The stored table of city-hour means."""
    return _store(spark, store_root, "city_hour", city_hours(spark, tables_dir), "measurement_time")


def city_day_rollup_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """City-day means of the city-hour means."""
    daily = city_days(spark, tables_dir)
    return required_store(spark, store_root).write("city_day", daily, ("measurement_date",)).select(*daily.columns)


def city_daily_aqi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's daily index straight from the long readings, without the star join."""
    stations = pipeline.station_measures(read_input(spark, tables_dir, "aqi_readings"))
    return rollups.city_daily_direct(stations)


def city_hour_top100_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First hundred city-hour rows by country, state, city and time."""
    return serving.top_rows(city_hours(spark, tables_dir), "measurement_time", 100)


def city_day_top100_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First hundred city-day rows by country, state, city and date."""
    return serving.top_rows(city_days(spark, tables_dir), "measurement_date", 100)


# ---------------------------------------------------------------- dashboards

def state_options_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.state_options(dimn.dim_location(_stations(spark, tables_dir)))


def city_options_job(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return serving.city_options(dimn.dim_location(_stations(spark, tables_dir)), state)


def station_options_job(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE,
                        city: str = DEFAULT_CITY) -> DataFrame:
    return serving.station_options(dimn.dim_location(_stations(spark, tables_dir)), state, city)


def date_options_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.date_options(dimn.dim_date(_stations(spark, tables_dir)))


def default_station_selection(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE,
                              city: str = DEFAULT_CITY) -> tuple[str, str, str, dt.date | None]:
    """The dashboard's opening selection: first named station listed for the city, and its latest day."""
    locations = dimn.dim_location(_stations(spark, tables_dir))
    first = serving.station_options(locations, state, city).where(F.col("station").isNotNull()).take(1)
    station = first[0]["station"] if first else ""
    days = (
        _stations(spark, tables_dir)
        .where((F.col("state") == state) & (F.col("city") == city) & (F.col("station") == station))
        .agg(F.max(F.to_date(TS)).alias("d"))
        .take(1)
    )
    return state, city, station, (days[0]["d"] if days else None)


def station_trend_job(spark: SparkSession, tables_dir: str, state: str | None = None, city: str | None = None,
                      station: str | None = None, day: dt.date | None = None) -> DataFrame:
    """One station's day through the star schema (defaults to the dashboard's opening selection)."""
    if station is None or day is None:
        state, city, station, day = default_station_selection(
            spark, tables_dir, state or DEFAULT_STATE, city or DEFAULT_CITY
        )
    star = star_over_measures(spark, tables_dir, day=day)
    return serving.station_trend(star.fact, star.dim_date, star.dim_location, state, city, station, day)


def station_trend_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = star_over_measures(spark, tables_dir)
    return serving.station_trend_all(star.fact, star.dim_date, star.dim_location)


def station_chart_series_job(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    return serving.chart_series(station_trend_job(spark, tables_dir, **selection))


def default_map_day(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> dt.date | None:
    """The state's latest day with readings (the map's opening selection)."""
    rows = _stations(spark, tables_dir).where(F.col("state") == state).agg(F.max(F.to_date(TS)).alias("d")).take(1)
    return rows[0]["d"] if rows else None


def state_map_job(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE,
                  day: dt.date | None = None) -> DataFrame:
    day = day or default_map_day(spark, tables_dir, state)
    star = star_over_measures(spark, tables_dir, day=day)
    daily = rollups.city_day(rollups.city_hour(star.fact, star.dim_date, star.dim_location))
    return serving.state_map(daily, star.dim_location, state, day)


def state_map_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = star_over_measures(spark, tables_dir)
    daily = rollups.city_day(rollups.city_hour(star.fact, star.dim_date, star.dim_location))
    return serving.state_map_all(daily, star.dim_location)


def map_center_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.map_center(state_map_all_job(spark, tables_dir))


def table_preview_job(spark: SparkSession, tables_dir: str, table: str = "station_measures",
                      n: int | None = 10, store_root: str | None = None) -> DataFrame:
    """Any ``n`` rows (None: all) of a named table as a data check: an input table, or one built in ``store_root``."""
    if store_root is not None:
        return serving.preview(TableStore(spark, store_root).read(table), n)
    return serving.preview(read_input(spark, tables_dir, table), n)


# ------------------------------------------------------- landing and bronze

def landing_list_job(spark: SparkSession, tables_dir: str, pattern: str = "**") -> DataFrame:
    """Files of the landing area whose relative path matches a glob (default: every file)."""
    from hazewatch.sources.landing import list_files

    return list_files(read_input(spark, tables_dir, "landed_files"), pattern)


def landing_ingest_job(spark: SparkSession, tables_dir: str, landing_root: str | None = None) -> DataFrame:
    """Validate the polled responses, store each new snapshot as a gzipped file, return statuses."""
    from hazewatch.sources.landing import land_responses

    root = landing_root or os.path.join(required_store(spark, None).root, "landing")
    responses = read_input(spark, tables_dir, "feed_responses")
    landed = read_input(spark, tables_dir, "landed_files").select("path")
    return land_responses(responses, landed, root)


def bronze_load_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load every landed file into bronze, aborting the whole load if any file breaks a constraint."""
    from hazewatch.sources.bronze import load_landed

    return load_landed(required_store(spark, store_root), read_input(spark, tables_dir, "landed_files"), "abort")


def bronze_load_quarantine_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load landed files into bronze, setting bad files aside in a quarantine table with a reason."""
    from hazewatch.sources.bronze import load_landed

    return load_landed(required_store(spark, store_root), read_input(spark, tables_dir, "landed_files"), "quarantine")


def full_rebuild_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Rebuild every derived table from the bronze table; return the city-day rows."""
    store = required_store(spark, store_root)
    daily = pipeline.full_rebuild(store, read_input(spark, tables_dir, "bronze_snapshots"))
    return daily.select(*pipeline.stored_columns("city_day"))


def landed_files_to_city_day_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Whole flow from the landing area: quarantine load into bronze, full rebuild, daily city indexes."""
    from hazewatch.sources.bronze import load_landed

    store = required_store(spark, store_root)
    bronze = load_landed(store, read_input(spark, tables_dir, "landed_files"), "quarantine")
    daily = pipeline.full_rebuild(store, bronze)
    return daily.select(*pipeline.stored_columns("city_day"))


# ---------------------------------------------------------------- serving from stored tables

def stored_star(spark: SparkSession, store_root: str) -> pipeline.StarTables:
    """The stored dimensions and fact of a rebuilt or incrementally kept store.

    The fact and the time dimension keep their ``measurement_date`` partition
    column, so a day filter prunes their scans to that day's folder.
    """
    store = TableStore(spark, store_root)
    return pipeline.StarTables(
        dim_date=store.read("dim_date"),
        dim_location=store.read("dim_location").select(*pipeline.stored_columns("dim_location")),
        fact=store.read("air_quality_fact"),
    )


def stored_station_trend(spark: SparkSession, store_root: str, state: str, city: str, station: str,
                         day: dt.date) -> DataFrame:
    """Station trend served from stored tables (day-pruned fact scan)."""
    star = stored_star(spark, store_root)
    return serving.station_trend(star.fact, star.dim_date, star.dim_location, state, city, station, day)


def stored_state_map(spark: SparkSession, store_root: str, state: str, day: dt.date) -> DataFrame:
    """State map served from the stored city-day table (day-pruned scan)."""
    store = TableStore(spark, store_root)
    daily = store.read("city_day").select(*pipeline.stored_columns("city_day"))
    locations = store.read("dim_location").select(*pipeline.stored_columns("dim_location"))
    return serving.state_map(daily, locations, state, day)


# ---------------------------------------------------------------- coverage analyses

def station_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day: snapshots sent, non-zero share of each pollutant, share with the gate met."""
    from hazewatch.plans.coverage import station_coverage

    return station_coverage(_stations(spark, tables_dir))


def city_day_spread_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and day: the city index beside the largest station index and the published station count."""
    from hazewatch.plans.coverage import city_day_spread

    return city_day_spread(city_days(spark, tables_dir), _stations(spark, tables_dir))
