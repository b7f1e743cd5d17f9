"""Writers: whole tables and partition-by-partition refreshes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite",
                table_name: str | None = None) -> str:
    """Write ``df`` as parquet to ``path`` and, if ``table_name`` is given, register it in the catalog.

    Registering makes the result queryable by name from SQL clients of the same metastore.
    """
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if table_name:
        writer.option("path", path).saveAsTable(table_name)
    else:
        writer.save(path)
    return path


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> str:
    """Replace only the partitions present in ``df``; other partitions of ``path`` stay as they are.

    Uses Spark's dynamic partition overwrite, so a rerun of the same input writes the same files
    and a restart after a failure converges to the same table.
    """
    (df.write.mode("overwrite").format("parquet")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).save(path))
    return path


def require_input(spark: SparkSession, df: DataFrame, condition, what: str) -> None:
    """Stop a scheduled refresh early when its input has not arrived.

    ``condition`` is a Column that some row of ``df`` must satisfy (for a daily refresh: a row of
    that day). The check reads at most one matching row.
    """
    if not df.where(condition).limit(1).take(1):
        raise RuntimeError(f"input not ready: {what}")
