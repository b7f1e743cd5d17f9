"""Ride-feed jobs over ``rides``: current state, the daily trip mart and daily rider monitoring."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import rides
from quarry.plans.common import load, store
from quarry.session import job_folder, single_row
from quarry.sources.ledger import day_counts, process_new_days, require_every_day
from quarry.sources.sinks import overwrite_partitions, require_input
from quarry.sources.tables import SCHEMAS
from quarry.streaming.trip_mart import merge_batch, merge_state, read_mart


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    (feed,) = load(spark, data_dir, "rides")
    return feed


def ride_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new days of the feed into the lasting table of current rides and return it: one row per ride."""
    root = job_folder(spark, "ride_state", data_dir)
    process_new_days(spark, _feed(spark, data_dir), "updated_ts", f"{root}/days",
                     lambda changes: merge_state(spark, changes, f"{root}/state"))
    return spark.read.schema(SCHEMAS["rides"]).parquet(f"{root}/state").select(*rides.RIDE_COLUMNS)


def refresh_trip_mart(spark: SparkSession, current: DataFrame, mart_path: str, day: str | None = None,
                      table_name: str | None = None) -> DataFrame:
    """Recompute and replace the mart partitions of the given order dates.

    With ``day`` only that order date is refreshed, and the refresh stops early if the current
    state holds no ride ordered that day yet. Only the refreshed dates are overwritten; rerunning
    the same refresh writes the same partitions. With ``table_name`` the mart is also registered
    in the catalog for SQL clients.
    """
    scope = current
    if day is not None:
        day_col = F.to_date("order_ts") == F.lit(day).cast("date")
        require_input(spark, current, day_col, f"rides ordered on {day}")
        scope = current.where(day_col)
    mart = rides.daily_trip_mart(scope)
    overwrite_partitions(mart, mart_path, ["order_date"])
    if table_name:
        register_mart(spark, table_name, mart_path)
    return spark.read.parquet(mart_path)


def register_mart(spark: SparkSession, table_name: str, mart_path: str) -> None:
    """Make the mart's partitions known under ``table_name``, at the first refresh and at later ones."""
    if not spark.catalog.tableExists(table_name):
        spark.catalog.createTable(table_name, path=mart_path, source="parquet")
    spark.sql(f"MSCK REPAIR TABLE {table_name}")


def update_trip_mart(spark: SparkSession, feed: DataFrame, root: str, until: datetime.date | None = None) -> list:
    """Fold the days of the feed that are new into the mart below ``root`` and return them.

    Stops if no change has arrived for one of the days on which rides were ordered, up to ``until`` if it is given.
    Only new days are read in full, and only the order dates they touch are replaced in state and mart.
    """
    ordered = single_row(feed.agg(F.min(F.to_date("order_ts")).alias("first"), F.max(F.to_date("order_ts")).alias("last")))
    if ordered["first"] is None:
        raise RuntimeError("input not ready: no ride with an order time")
    counts = day_counts(feed, "updated_ts")
    require_every_day(counts, ordered["first"], until or ordered["last"], "ride changes")
    return process_new_days(spark, feed, "updated_ts", f"{root}/days",
                            lambda changes: merge_batch(spark, changes, f"{root}/state", f"{root}/mart"), counts)


def daily_trip_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the lasting trip mart up to date with the ride feed and return it; see :func:`update_trip_mart`.

    SQL clients find the mart as ``trip_mart_<key>``, with a key for each input folder.
    """
    root = job_folder(spark, "trip_mart", data_dir)
    update_trip_mart(spark, _feed(spark, data_dir), root)
    register_mart(spark, f"trip_mart_{root.rpartition('-')[2]}", f"{root}/mart")
    return read_mart(spark, f"{root}/mart")


def approx_daily_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct riders and exact rows per order date and city."""
    return rides.approx_daily_riders(_feed(spark, data_dir))


def trip_mart_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete each day's trip figures were after 0, 1, 2 and more days, to know when a day is final."""
    return rides.trip_mart_completeness(_feed(spark, data_dir))


def split_feed(spark: SparkSession, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The good rows of the feed and the contradictory ones with their reasons, as two stored tables.

    Each run checks the feed once and writes both tables anew from that result, so together they always hold every
    row once, also after a restart.
    """
    checked = store(spark, rides.contradictions(feed), "rides_checked")
    good = store(spark, checked.where("reasons = ''").drop("reasons"), "rides_accepted")
    return good, store(spark, checked.where("reasons <> ''"), "rides_quarantined")


def ride_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set contradictory rows of the ride feed aside before they reach the trip mart, and return them."""
    return split_feed(spark, _feed(spark, data_dir))[1]
