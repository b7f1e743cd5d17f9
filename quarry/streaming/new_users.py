"""Daily new users kept current from the raw app event log read as a stream.

Each (first-seen date, user) pair is counted once: the stream drops pairs it has seen before
(state kept in the checkpoint), then counts per date. Every micro-batch emits the new totals of
the dates it touched, and those date partitions of the output table are replaced. Replaying a
batch writes the same totals again, so a restart from the checkpoint never double counts, and
rows arriving out of time order or repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import job_folder
from quarry.sources.sinks import overwrite_partitions
from quarry.streaming.feeds import run_batches, stream_table

OUTPUT_SCHEMA = "users bigint, first_dt date"


def new_user_counts(events: DataFrame, date: str = "first_dt", user: str = "user_id") -> DataFrame:
    """Streaming distinct users per first-seen date."""
    return (events.select(date, user).where(F.col(date).isNotNull() & F.col(user).isNotNull())
            .dropDuplicates([date, user]).groupBy(date).agg(F.count(F.lit(1)).alias("users")))


def run_new_users_stream(spark: SparkSession, data_dir: str, out_path: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume, with the same ``checkpoint``) the stream into the table at ``out_path``."""
    counts = new_user_counts(stream_table(spark, data_dir, "app_events", max_files_per_trigger))

    def write(batch: DataFrame, epoch: int) -> None:
        overwrite_partitions(batch.select("users", "first_dt"), out_path, ["first_dt"])

    return run_batches(counts, write, checkpoint, output_mode="update", available_now=available_now)


def read_new_users(spark: SparkSession, out_path: str) -> DataFrame:
    """The stream's output table, as ``first_dt, users``."""
    return spark.read.schema(OUTPUT_SCHEMA).parquet(out_path).select("first_dt", "users")


def new_users_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process what has arrived of the event log since the last call and return the daily counts."""
    root = job_folder(spark, "new_users_stream", data_dir)
    run_new_users_stream(spark, data_dir, f"{root}/table", f"{root}/checkpoint")
    return read_new_users(spark, f"{root}/table")
