"""A ledger of the input days that a daily job has processed, so that each run reads only what is new."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import file_status
from quarry.sources.sinks import overwrite_partitions


def require_every_day(present: Iterable[datetime.date], first: datetime.date, last: datetime.date, what: str) -> None:
    """Stop a scheduled run if a day from ``first`` to ``last`` has no input yet."""
    days = {first + datetime.timedelta(days=i) for i in range((last - first).days + 1)}
    if missing := sorted(days - set(present)):
        raise RuntimeError(f"input not ready: no {what} for {', '.join(map(str, missing))}")


def day_counts(table: DataFrame, time: str) -> dict[datetime.date | None, int]:
    """Rows of each day of ``time``: one entry per calendar day, read from that column alone."""
    return {row["day"]: row["rows"] for row in
            table.groupBy(F.to_date(time).alias("day")).agg(F.count(F.lit(1)).alias("rows")).collect()}


def process_new_days(spark: SparkSession, table: DataFrame, time: str, ledger_path: str,
                     work: Callable[[DataFrame], None],
                     counts: dict[datetime.date | None, int] | None = None) -> list[datetime.date | None]:
    """Give ``work`` the rows of all days that the ledger doesn't know or knows with another number of rows.

    The days are entered in the ledger once ``work`` is done. A run that stops before that does them again, so
    ``work`` must be idempotent. Without new rows ``work`` isn't called. Returns the days processed.
    """
    counts = day_counts(table, time) if counts is None else counts
    known = {}
    if file_status(spark, ledger_path):
        known = {row["day"]: row["rows"] for row in spark.read.schema("rows long, day date").parquet(ledger_path).collect()}
    fresh = [day for day, rows in counts.items() if known.get(day) != rows]
    if not fresh:
        return []
    dated = sorted(day for day in fresh if day is not None)
    wanted = F.lit(False)
    if dated:
        # the range reaches the file scan as a filter, the list of days does not
        wanted = (F.col(time) >= F.lit(dated[0])) & (F.col(time) < F.lit(dated[-1] + datetime.timedelta(days=1)))
        wanted = wanted & F.to_date(time).isin(dated)
    if None in fresh:
        wanted = F.coalesce(wanted, F.lit(False)) | F.col(time).isNull()
    work(table.where(wanted))
    overwrite_partitions(spark.createDataFrame([(counts[day], day) for day in fresh], "rows long, day date"), ledger_path, ["day"])
    return fresh
