"""The daily trip mart kept current from the ride change feed read as a stream.

Each micro-batch is merged into a current-state table partitioned by order date: the batch's
order dates are read back (partition pruning), merged with the new changes by the latest-change
rule and written over those partitions; then the mart partitions of the same dates are recomputed.
A late completion therefore updates the mart row of its order date, and a ride counts once under
its latest status whatever the arrival order. The merge is idempotent, so a batch replayed after
a failure leaves both tables as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import rides
from quarry.session import file_status, job_folder, materialize
from quarry.sources.sinks import overwrite_partitions
from quarry.sources.tables import SCHEMAS
from quarry.streaming.feeds import run_batches, stream_table

MART_COLUMNS = ("order_date", "city", "tariff", "rides", "completed", "cancelled", "revenue", "distance_km",
                "riders", "drivers")


def merge_state(spark: SparkSession, changes: DataFrame, state_path: str) -> DataFrame:
    """Upsert ride changes into the current-state table by ride and return the rides of the touched dates.

    Only the order dates of ``changes`` are read and replaced. Merging the same changes again, or in
    another order, leaves the table as it is.
    """
    changes = changes.withColumn("order_date", F.to_date("order_ts"))
    merged = changes
    if file_status(spark, state_path):
        state_schema = T.StructType([*SCHEMAS["rides"].fields, T.StructField("order_date", T.DateType())])
        dates = changes.select(F.col("order_date").alias("_date")).distinct()
        old = spark.read.schema(state_schema).parquet(state_path)
        merged = old.join(F.broadcast(dates), F.col("order_date").eqNullSafe(F.col("_date")), "left_semi").unionByName(changes)
    current = materialize(rides.latest_change(merged).withColumn("order_date", F.to_date("order_ts")))
    overwrite_partitions(current, state_path, ["order_date"])
    return current


def merge_batch(spark: SparkSession, changes: DataFrame, state_path: str, mart_path: str) -> None:
    """Fold one batch of ride changes into the current state and refresh the touched mart dates."""
    current = merge_state(spark, changes, state_path)
    overwrite_partitions(rides.daily_trip_mart(current).select(*MART_COLUMNS[1:], "order_date"), mart_path,
                         ["order_date"])


def run_trip_mart_stream(spark: SparkSession, data_dir: str, state_path: str, mart_path: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume, with the same ``checkpoint``) the stream that maintains the mart."""
    feed = stream_table(spark, data_dir, "rides", max_files_per_trigger)

    def handle(batch: DataFrame, epoch: int) -> None:
        merge_batch(spark, batch, state_path, mart_path)

    return run_batches(feed, handle, checkpoint, output_mode="append", available_now=available_now)


def read_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    """The mart table in its column order."""
    schema = ("city string, tariff string, rides bigint, completed bigint, cancelled bigint, revenue double, "
              "distance_km double, riders bigint, drivers bigint, order_date date")
    return spark.read.schema(schema).parquet(mart_path).select(*MART_COLUMNS)


def daily_trip_mart_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process what has arrived of the ride feed since the last call and return the mart."""
    root = job_folder(spark, "trip_mart_stream", data_dir)
    run_trip_mart_stream(spark, data_dir, f"{root}/state", f"{root}/mart", f"{root}/checkpoint")
    return read_mart(spark, f"{root}/mart")
