"""Incremental maintenance of the derived tables as new rows arrive.

Every derived table is partitioned by ``measurement_date`` (the calendar
date of the snapshot time) and no derived row depends on rows of another
snapshot, except through the location dimension and the daily means. A refresh
therefore:

1. adds the scored and fact rows of new station rows, or, where a newer file
   can retract readings, derives the station-level tables of the touched dates
   again from the stored inputs of those dates;
2. finds the location keys whose member locations changed (a new location
   sharing coordinates re-pairs old readings);
3. adds to the stored sums and counts of each city-hour what the batch changes,
   under the batch's id, and takes the means of the touched days from the sums.

A batch that runs again replaces the change that its first attempt added, and a
late file for an old snapshot changes the sums of that snapshot alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazewatch.config import DEFAULT_SPEC, LOCATION_COLUMNS, TS, AirQualitySpec
from hazewatch.functions.keys import date_key, location_key
from hazewatch.operators import dimensional as dimn
from hazewatch.operators import rollups
from hazewatch.operators.joins import cut_lineage
from hazewatch.plans import pipeline
from hazewatch.plans.store import TableStore

DAY = pipeline.DATE_PART

# The changes of so many batches are merged into one set of files.
MERGE_AFTER = 100


def touched_times(df: DataFrame) -> DataFrame:
    """Distinct snapshot times of a batch."""
    return cut_lineage(df.select(TS).where(F.col(TS).isNotNull()).distinct())


def touched_dates(df: DataFrame, time_col: str = TS) -> list[dt.date]:
    """Distinct non-NULL calendar dates of a batch (bounded by the number of days, not rows)."""
    rows = df.select(F.to_date(time_col).alias("d")).where(F.col("d").isNotNull()).distinct().collect()
    return sorted(r["d"] for r in rows)


def _on_dates(df: DataFrame, dates: list[dt.date]) -> DataFrame:
    return df.where(F.col(DAY).isin([F.lit(d) for d in dates]))


class IncrementalFlow:
    """Keeps the stored tables of the flow equal to a full rebuild over all rows seen so far."""

    def __init__(self, store: TableStore, spec: AirQualitySpec = DEFAULT_SPEC, inputs_only_grow: bool = False):
        """``inputs_only_grow``: the stored inputs never lose rows (station rows arriving),
        so a location once seen stays. False for bronze input, where a newer file can
        retract a whole snapshot."""
        self.store = store
        self.spec = spec
        self.inputs_only_grow = inputs_only_grow

    # ------------------------------------------------------------ inputs
    def _stored(self, name: str, dates: list[dt.date], without_tag: str | None = None) -> DataFrame | None:
        stored = self.store.read_or_none(name, without_tag)
        return None if stored is None else _on_dates(stored, dates)

    # ------------------------------------------------------------ bronze -> stations
    def refresh_clean(self, dates: list[dt.date], bronze_table: str = "bronze") -> None:
        """Clean readings and station measures of ``dates`` from the stored bronze rows of those dates."""
        bronze = self._stored(bronze_table, dates)
        if bronze is None or not dates:
            return
        readings = pipeline.with_day(pipeline.clean_readings(bronze.where(F.col(TS).isNotNull()), self.spec), TS)
        self.store.replace_partitions("clean_readings", readings, DAY, dates)
        stations = pipeline.station_measures(self._stored("clean_readings", dates).drop(DAY), "text", self.spec)
        self.store.replace_partitions("station_measures", pipeline.with_day(stations, TS), DAY, dates)

    # ------------------------------------------------------------ stations -> star and rollups
    def add_stations(self, rows: DataFrame, batch_id: int) -> list[dt.date]:
        """Everything that new station rows add to the derived tables; returns the dates whose city means changed.

        Scored and fact rows depend on one station row each, so a batch adds its
        own and reads none of the days it touches.
        """
        stations = rows.select(TS, *LOCATION_COLUMNS, *self.spec.measure_columns)
        self.store.replace_batch("aqi_wide", pipeline.with_day(dimn.aqi_wide(stations, self.spec), TS), batch_id, DAY)
        fact = self.store.replace_batch(
            "air_quality_fact", dimn.air_quality_fact(stations, self.spec, with_date=True), batch_id, DAY)
        return self._refresh_star(stations, touched_dates(stations), batch_id, fact, None)

    def refresh_stations(self, times: DataFrame, batch_id: int) -> list[dt.date]:
        """Derive all tables again for the snapshot ``times``, whose stored station rows may have changed in any way."""
        dates = touched_dates(times)
        if not dates:
            return []
        stations = self._stored("station_measures", dates).select(TS, *LOCATION_COLUMNS, *self.spec.measure_columns)
        self.store.replace_partitions("aqi_wide", pipeline.with_day(dimn.aqi_wide(stations, self.spec), TS), DAY, dates)
        self.store.replace_partitions(
            "air_quality_fact", dimn.air_quality_fact(stations, self.spec, with_date=True), DAY, dates)
        return self._refresh_star(stations, dates, batch_id, None, times)

    def _refresh_star(self, stations: DataFrame, dates: list[dt.date], batch_id: int,
                      new_fact: DataFrame | None, times: DataFrame | None) -> list[dt.date]:
        """Dimensions and city means after a change: fact rows that are new, or ``times`` to be taken again."""
        if not dates:
            return []
        day_times = dimn.dim_date(stations, self.spec.dim_hour_base)
        day_locations = stations.select(F.to_date(TS).alias(DAY), *LOCATION_COLUMNS).distinct()
        if self.inputs_only_grow:
            day_times = self._with_stored("dim_date", pipeline.with_day(day_times, "measurement_time"), dates)
            day_locations = self._with_stored("location_by_date", day_locations, dates)
        else:
            day_times = pipeline.with_day(day_times, "measurement_time")
        self.store.replace_partitions("dim_date", day_times, DAY, dates)
        self.store.replace_partitions("location_by_date", day_locations, DAY, dates)
        locations, changed = self._new_dim_location(stations)
        all_dates = sorted({*dates, *self._dates_with_keys(changed), *touched_dates(self._first_attempt(batch_id), DAY)})
        self._refresh_rollups(all_dates, batch_id, locations, changed, new_fact, times)
        # Last: a batch that dies before this sees the same changed keys when it runs again.
        self.store.write("dim_location", locations)
        return all_dates

    def _with_stored(self, name: str, new: DataFrame, dates: list[dt.date]) -> DataFrame:
        """``new`` rows and those stored for ``dates``, each once."""
        old = self._stored(name, dates)
        return new if old is None else new.unionByName(old).distinct()

    def _new_dim_location(self, stations: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The location dimension, and the keys whose member locations changed.

        When inputs only grow, the locations of ``stations`` are compared with
        the stored dimension; otherwise a location may also have gone from
        every day, so the dimension is taken again from the locations of all days.
        """
        cols = list(dimn.DIM_LOCATION_COLUMNS)
        old = self.store.read_or_none("dim_location")
        if old is not None and self.inputs_only_grow:
            added = cut_lineage(dimn.dim_location(stations).select(*cols).subtract(old.select(*cols)))
            return cut_lineage(old.select(*cols).unionByName(added)), added.select("location_pk").distinct()
        new = cut_lineage(dimn.dim_location(self.store.read("location_by_date").select(*LOCATION_COLUMNS)).select(*cols))
        if old is None:
            return new, new.select("location_pk").limit(0)
        old = old.select(*cols)
        changed = new.subtract(old).unionByName(old.subtract(new)).select("location_pk").distinct()
        return new, cut_lineage(changed)

    def _dates_with_keys(self, keys: DataFrame) -> list[dt.date]:
        """Days with a location under one of ``keys``."""
        by_date = self.store.read("location_by_date").select(DAY, location_key().alias("location_pk"))
        rows = by_date.join(keys, "location_pk", "left_semi").select(DAY).distinct().collect()
        return [r[DAY] for r in rows]

    def _first_attempt(self, batch_id: int) -> DataFrame:
        """The changes that this batch made to the city sums if it ran before; those times are taken again."""
        tag = f"batch {batch_id}"
        if tag in self.store.tags("city_sums"):
            return self.store.tagged("city_sums", tag).select(DAY, "measurement_time")
        return self.store.spark.createDataFrame([], f"{DAY} date, measurement_time timestamp_ntz")

    def _refresh_rollups(self, dates: list[dt.date], batch_id: int, locations: DataFrame, changed_keys: DataFrame,
                         new_fact: DataFrame | None, times: DataFrame | None) -> None:
        """Add the batch's change to the city sums, then take the city means of ``dates`` from them.

        New fact rows add themselves. Times that were replaced, times with a
        reading under a changed location key, and those that a first attempt of
        this batch changed are summed again, and the difference to what other
        batches stored is added.
        """
        tag = f"batch {batch_id}"
        stored_times = self._stored("dim_date", dates).drop(DAY)
        fact = self._stored("air_quality_fact", dates)
        again = fact.join(changed_keys, fact["location_fk"] == changed_keys["location_pk"], "left_semi").select("date_fk")
        again = again.unionByName(self._first_attempt(batch_id).select(date_key("measurement_time").alias("date_fk")))
        if times is not None:
            again = again.unionByName(times.select(date_key(TS).alias("date_fk")))
        again = cut_lineage(again.distinct())
        change = rollups.city_sums(fact.join(again, "date_fk", "left_semi"), stored_times, locations, self.spec)
        if new_fact is not None:
            change = change.unionByName(rollups.city_sums(
                new_fact.join(again, "date_fk", "left_anti"), stored_times, locations, self.spec))
        before = self._stored("city_sums", dates, tag)
        if before is not None:
            before = before.drop(DAY).withColumn("date_fk", date_key("measurement_time"))
            before = before.join(again, "date_fk", "left_semi").drop("date_fk")
            numbers = (*self.spec.measure_columns, "_n")
            change = change.unionByName(before.withColumns({c: -F.col(c) for c in numbers}))
        change = change.groupBy("measurement_time", *rollups.CITY_KEYS).agg(
            *[F.sum(c).alias(c) for c in (*self.spec.measure_columns, "_n")])
        self.store.append("city_sums", pipeline.with_day(change, "measurement_time"), (DAY,), tag)
        hourly = rollups.city_hour_of_sums(rollups.add_up(self._stored("city_sums", dates).drop(DAY), self.spec), self.spec)
        self.store.replace_partitions("city_hour", pipeline.with_day(hourly, "measurement_time"), DAY, dates)
        daily = rollups.city_day(self._stored("city_hour", dates).drop(DAY), self.spec)
        self.store.replace_partitions("city_day", daily, DAY, dates)
        if batch_id % MERGE_AFTER == MERGE_AFTER - 1:
            for name in ("city_sums", "aqi_wide", "air_quality_fact"):  # the last two have tagged writes only where inputs grow
                self.store.merge(name, (DAY,))

    # ------------------------------------------------------------ results
    def table(self, name: str) -> DataFrame:
        return self.store.read(name).select(*pipeline.stored_columns(name, self.spec))

