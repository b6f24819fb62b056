"""Shared plumbing of the streams: sources, version labels and the run loop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kasa.session import new_run_folder
from kasa.sources import tables
from kasa.sources.store import TableStore

BASE_LABEL = "0000000000"


def batch_label(batch_id: int) -> str:
    """Version label of micro-batch ``batch_id`` (after the base version)."""
    return f"{batch_id + 1:010d}"


def open_stream_store(spark: SparkSession, label: str, store: TableStore | None) -> TableStore:
    return store or TableStore(spark, new_run_folder(spark, label))


def table_stream(spark: SparkSession, root: str, name: str,
                 max_files: int | None = None) -> DataFrame:
    """A file stream over table ``name`` below ``root`` (new files are new rows).

    A table is a folder of files or a single file; a file can only be streamed
    by way of the folder it lies in.
    """
    reader = spark.readStream.schema(tables.read_table(spark, root, name).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables.table_path(root, name))
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return reader.parquet(tables.table_path(root, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                        checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
