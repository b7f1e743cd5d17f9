"""Shared plumbing of the jobs: table loading and stored intermediate tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarry.session import run_folder
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table


def load(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """The named raw tables, read with their declared schemas."""
    return [read_table(spark, data_dir, n) for n in names]


def store(spark: SparkSession, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a table in a new folder under the shared work folder and read it back.

    Reading back cuts the lineage, so later steps and retries after a lost executor start from
    the stored table instead of recomputing the whole plan.
    """
    path = run_folder(spark, name)
    write_table(df, path, partition_by=partition_by)
    return spark.read.parquet(path)
