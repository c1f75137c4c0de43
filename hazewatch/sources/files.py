"""Files below a root folder on any shared filesystem: relative names, and writing from the executors."""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

# Ship this module's task-side code by value, so executors need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _hadoop_path(spark: SparkSession, root: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, root: str) -> bool:
    path, filesystem = _hadoop_path(spark, root)
    return filesystem.exists(path)


def qualified(spark: SparkSession, root: str) -> str:
    """``root`` with its scheme and full path, in the form that Spark's file sources report."""
    path, filesystem = _hadoop_path(spark, root)
    return filesystem.makeQualified(path).toString()


def relative_path(spark: SparkSession, path: Column, root: str) -> Column:
    """``path`` as seen from ``root``; paths outside it stay whole."""
    base = qualified(spark, root).rstrip("/") + "/"
    return F.when(path.startswith(base), F.substring(path, len(base) + 1, 1 << 30)).otherwise(path)


def arrow_uri(spark: SparkSession, root: str) -> str:
    """``root`` in full, under the scheme names that Arrow knows."""
    return re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "file:///", qualified(spark, root)))


@dataclass
class _Written(WriterCommitMessage):
    """What one task wrote: paths below the root."""

    paths: list[str]


class _GzippedWriter(DataSourceArrowWriter):
    """Tasks write to a hidden folder; files get their names only when every task is done."""

    def __init__(self, uri: str):
        self.uri, self.hidden = uri, f".unfinished-{uuid.uuid4().hex}"

    def _place(self):
        filesystem, base = arrow_fs.FileSystem.from_uri(self.uri)
        return filesystem, base.rstrip("/")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        filesystem, base = self._place()
        attempt, paths = uuid.uuid4().hex, []
        for batch in iterator:
            for path, body in zip(batch.column("path").to_pylist(), batch.column("body")):
                target = f"{base}/{self.hidden}/{attempt}/{path}"
                filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                with filesystem.open_output_stream(target, compression="gzip") as out:
                    out.write(body.as_buffer())  # the bytes as they lie in the batch, which may hold very many texts
                paths.append(f"{attempt}/{path}")
        return _Written(paths)

    def commit(self, messages: list[_Written | None]) -> None:
        filesystem, base = self._place()
        for written in (path for message in messages if message for path in message.paths):
            target = f"{base}/{written.split('/', 1)[1]}"
            if filesystem.get_file_info(target).type == arrow_fs.FileType.NotFound:
                filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                filesystem.move(f"{base}/{self.hidden}/{written}", target)
        self.abort(messages)

    def abort(self, messages: list[_Written | None]) -> None:
        filesystem, base = self._place()
        if filesystem.get_file_info(f"{base}/{self.hidden}").type != arrow_fs.FileType.NotFound:
            filesystem.delete_dir(f"{base}/{self.hidden}")


class GzippedFiles(DataSource):
    """Data source ``gzipped_files``: each row's ``body`` becomes a file ``path`` below the folder in option ``uri``."""

    @classmethod
    def name(cls) -> str:
        return "gzipped_files"

    def writer(self, schema: StructType, overwrite: bool) -> _GzippedWriter:
        return _GzippedWriter(self.options["uri"])


def write_gzipped(files: DataFrame, root: str) -> None:
    """Write each row's ``body`` gzipped to ``root/path``, on the executors.

    A job that fails leaves no file behind, and a file that is there already is
    left alone.
    """
    spark = files.sparkSession
    spark.dataSource.register(GzippedFiles)
    files.select("path", "body").write.format("gzipped_files").mode("append").option("uri", arrow_uri(spark, root)).save()
