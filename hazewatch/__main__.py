"""Command line: ``python -m hazewatch <command> ...`` (or through ``spark-submit``).

Commands:

* ``land``      -- validate a table of polled responses and store new snapshots as files.
* ``load``      -- load the files of a landing folder into bronze (``--on-error abort|quarantine``).
* ``rebuild``   -- rebuild every derived table from the stored bronze table.
* ``refresh``   -- keep the derived tables current from new bronze files (a stream; ``--once`` to stop when caught up).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from hazewatch.plans import pipeline
from hazewatch.plans.store import TableStore
from hazewatch.sources import bronze, files, landing
from hazewatch.streaming import jobs as stream_jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hazewatch")
    sub = parser.add_subparsers(dest="command", required=True)
    land = sub.add_parser("land")
    land.add_argument("--responses", required=True, help="Parquet table of polled responses")
    land.add_argument("--landing", required=True, help="landing folder shared by the executors")
    load = sub.add_parser("load")
    load.add_argument("--landing", required=True)
    load.add_argument("--store", required=True)
    load.add_argument("--on-error", choices=["abort", "quarantine"], default="abort")
    rebuild = sub.add_parser("rebuild")
    rebuild.add_argument("--store", required=True)
    refresh = sub.add_parser("refresh")
    refresh.add_argument("--store", required=True)
    refresh.add_argument("--checkpoint", required=True)
    refresh.add_argument("--once", action="store_true", help="process what is there, then stop")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName(f"hazewatch-{args.command}")
        .config("spark.ui.enabled", "true" if args.ui else "false")
        # Each row handed to the document splitter is a whole file, so keep Arrow batches small.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
        .getOrCreate()
    )
    if "store" in args and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{args.store.rstrip('/')}/_checkpoints")
    if args.command == "land":
        if files.exists(spark, args.landing):
            existing = landing.scan_landing(spark, args.landing).select("path")
        else:
            existing = spark.createDataFrame([], "path string")
        statuses = landing.land_responses(spark.read.parquet(args.responses), existing, args.landing)
        statuses.groupBy("status", "reason").count().show(truncate=False)
    elif args.command == "load":
        store = TableStore(spark, args.store)
        rows = bronze.load_landed(store, landing.scan_landing(spark, args.landing), args.on_error)
        print(f"loaded {rows.count()} bronze rows")
    elif args.command == "rebuild":
        store = TableStore(spark, args.store)
        pipeline.full_rebuild(store, bronze.read_bronze(store)).groupBy().count().show()
    elif args.command == "refresh":
        store = TableStore(spark, args.store)
        refresh_tables = stream_jobs.bronze_refresh_handler(store, store_input=False)
        query = stream_jobs.start(
            store.commits("bronze"), lambda commits, batch_id: refresh_tables(store.added_by("bronze", commits), batch_id),
            args.checkpoint, available_now=args.once)
        query.awaitTermination()


if __name__ == "__main__":
    main()
