"""Structured Streaming jobs: each is ``readStream`` -> ``foreachBatch(handler)``.

A handler stores its batch under the batch id (dynamic partition
overwrite, so a replayed batch replaces its earlier attempt), then brings the
derived tables up to date for the dates the batch touched. Progress lives in
the stream checkpoint, so a stopped job restarts where it left off. There is
no watermark: late rows must still correct old snapshots.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazewatch.config import DEFAULT_SPEC, TS, AirQualitySpec
from hazewatch.operators import reshape
from hazewatch.operators.joins import cut_lineage
from hazewatch.plans.store import TableStore
from hazewatch.sources import bronze as bronze_src
from hazewatch.sources import landing
from hazewatch.streaming.refresh import DAY, IncrementalFlow, touched_dates, touched_times

Handler = Callable[[DataFrame, int], None]


def start(stream: DataFrame, handler: Handler, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Run ``handler`` on every micro-batch of ``stream`` with progress kept in ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def _earlier(store: TableStore, name: str, batch_id: int) -> DataFrame | None:
    """Rows of ``name`` written by batches before ``batch_id`` (a replay never sees its own attempt)."""
    df = store.read_or_none(name)
    return None if df is None else df.where(F.col("_batch") < batch_id)


# ------------------------------------------------------------------ bronze from landed files

def _each_once(files: DataFrame) -> DataFrame:
    """One row per path and bytes. Contents are shuffled only for paths that a batch holds twice."""
    repeated = cut_lineage(files.groupBy("path").count().where("count > 1").select("path"))
    if repeated.isEmpty():
        return files
    again = files.join(repeated, "path", "left_semi").withColumn("_md5", F.md5("content"))
    return files.join(repeated, "path", "left_anti").unionByName(again.dropDuplicates(["path", "_md5"]).drop("_md5"))


def bronze_file_handler(store: TableStore, table: str = "bronze", quarantine_table: str = "bronze_quarantine") -> Handler:
    """Load each new landed file once under the quarantine rules.

    A file whose path and bytes were already loaded (or quarantined) by an
    earlier batch adds nothing; ids continue after the largest earlier id.
    """

    def handle(files: DataFrame, batch_id: int) -> None:
        tag = f"batch {batch_id}"
        files = bronze_src.not_loaded_yet(_each_once(files), store, table, quarantine_table, tag)
        staged = cut_lineage(bronze_src.parse_landed(files).withColumn("_copy_data_ts", F.current_timestamp()))
        bronze_src.add_documents(store, staged, table, quarantine_table, tag)

    return handle


def bronze_stream(files: DataFrame, store: TableStore, checkpoint: str, **trigger) -> StreamingQuery:
    """Continuously load landed files (a binary-file listing stream) into bronze."""
    return start(files, bronze_file_handler(store), checkpoint, **trigger)


def landing_file_stream(spark: SparkSession, root: str) -> DataFrame:
    """The landing area as a stream of new files, with paths relative to ``root``."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    files = spark.readStream.format("binaryFile").schema(schema).option("recursiveFileLookup", "true").load(root)
    return landing.with_relative_paths(files, root)


# ------------------------------------------------------------------ landing from polled responses

def landing_handler(store: TableStore, landing_root: str, spec: AirQualitySpec = DEFAULT_SPEC,
                    status_table: str = "landing_status", initial_table: str = "landing_initial") -> Handler:
    """Validate and land each batch of responses; paths landed earlier count as duplicates."""

    def handle(responses: DataFrame, batch_id: int) -> None:
        known = [store.read(initial_table).select("path")]
        earlier = _earlier(store, status_table, batch_id)
        if earlier is not None:
            known.append(earlier.where(F.col("status") == landing.LANDED).select("path"))
        landed_paths = known[0]
        for k in known[1:]:
            landed_paths = landed_paths.unionByName(k)
        checked = cut_lineage(landing.validate_responses(responses))
        statuses = cut_lineage(landing.assign_status(checked, landed_paths, spec))
        store.replace_batch(status_table, statuses.select(*landing.STATUS_COLUMNS), batch_id, None)
        landing.write_landed(statuses, landing_root)

    return handle


def landing_stream(responses: DataFrame, initial_paths: DataFrame, store: TableStore, landing_root: str,
                   checkpoint: str, **trigger) -> StreamingQuery:
    """Continuously land polled responses. ``initial_paths`` is the landing area before the first batch."""
    if not store.exists("landing_initial"):
        store.write("landing_initial", initial_paths.select("path").distinct())
    return start(responses, landing_handler(store, landing_root), checkpoint, **trigger)


# ------------------------------------------------------------------ derived tables from new rows

def bronze_refresh_handler(store: TableStore, spec: AirQualitySpec = DEFAULT_SPEC, store_input: bool = True) -> Handler:
    """Store new bronze rows, then refresh every derived table for the snapshot dates they touch.

    ``store_input=False`` when the stream reads the store's own date-partitioned
    bronze table, which already holds the rows.
    """
    flow = IncrementalFlow(store, spec)

    def handle(rows: DataFrame, batch_id: int) -> None:
        if store_input:
            store.replace_batch("bronze", rows.withColumn(DAY, F.to_date(TS)), batch_id, DAY)
        times = touched_times(rows)
        flow.refresh_clean(touched_dates(times))
        flow.refresh_stations(times, batch_id)

    return handle


def reading_refresh_handler(store: TableStore, spec: AirQualitySpec = DEFAULT_SPEC) -> Handler:
    """Merge new long readings into the per-group text maxima, then rewrite the touched days' station rows.

    The state table ``station_text_max`` holds one row per station snapshot
    with the greatest reading text of each measure; merging a batch is a
    regrouping with ``max``, so a replayed batch changes nothing and a late
    reading updates its group in place.
    """

    def handle(rows: DataFrame, batch_id: int) -> None:
        dates = touched_dates(rows)
        if not dates:
            return
        new = reshape.text_maxima(rows, spec)
        old = store.read_or_none("station_text_max")
        if old is not None:
            old = old.where(F.col(DAY).isin(dates)).drop(DAY)
            new = new.unionByName(old)
            new = reshape.merge_text_maxima(new, spec)
        merged = store.replace_partitions("station_text_max", new.withColumn(DAY, F.to_date(TS)), DAY, dates)
        stations = reshape.station_rows_from_maxima(merged.drop(DAY), spec)
        store.replace_partitions("station_measures", stations.withColumn(DAY, F.to_date(TS)), DAY, dates, grouped=True)

    return handle


def station_refresh_handler(store: TableStore, spec: AirQualitySpec = DEFAULT_SPEC) -> Handler:
    """Add new station rows to the scored table, the fact, the dimensions and the rollups."""
    flow = IncrementalFlow(store, spec, inputs_only_grow=True)

    def handle(rows: DataFrame, batch_id: int) -> None:
        flow.add_stations(cut_lineage(rows.where(F.col(TS).isNotNull())), batch_id)

    return handle
