"""Streaming reads of raw tables and the idempotent batch writer the jobs share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.session import file_status
from quarry.sources.tables import SCHEMAS, table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a raw table as a stream of appended files, with its declared schema.

    A table stored as a folder of files is streamed file by file. A table stored as a single file
    is picked out of its folder by name, so the neighbouring tables are not read.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    status = file_status(spark, path)
    if status and status.isFile():
        folder, _, file = path.rpartition("/")
        return reader.option("pathGlobFilter", file).parquet(folder)
    return reader.parquet(path)


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "append", available_now: bool = True, name: str | None = None):
    """Run ``handler`` on every micro-batch, with progress kept in ``checkpoint``.

    ``handler`` must be idempotent per batch: after a failure Spark may hand it the same batch
    again. With ``available_now`` the query processes what has arrived and stops; rerun with the
    same checkpoint to continue where it left off. Returns the finished (or running) query.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
