"""Ride change feed: current state per ride, the daily trip mart and cheap daily monitoring.

The feed has one row per status change. The current state of a ride is its latest change; the
merge is a ``max`` over a struct ordered by (update time, status precedence, the other columns),
which is associative, commutative and idempotent. Any order of the feed, any split into batches
and any replay give the same table, which is what makes the batch and streaming marts agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.expressions import ratio
from quarry.session import broadcast_if_small, single_row

RIDE_COLUMNS = (
    "ride_id", "rider_id", "driver_id", "city", "tariff", "payment_type", "order_ts", "status", "updated_ts",
    "distance_km", "duration_min", "fare_rub", "rider_comment",
)
FINAL_STATUSES = ("completed", "cancelled_by_driver", "cancelled_by_rider")
MART_KEYS = ("order_date", "city", "tariff")


def status_precedence(status: Column) -> Column:
    """Order of statuses that share an update time: a final status beats accepted, which beats created."""
    return (F.when(status.isin(*FINAL_STATUSES), F.lit(2))
            .when(status == F.lit("accepted"), F.lit(1))
            .when(status == F.lit("created"), F.lit(0))
            .otherwise(F.lit(-1)))


def latest_change(feed: DataFrame, key: str = "ride_id", columns: Sequence[str] = RIDE_COLUMNS) -> DataFrame:
    """One row per ``key``: its change with the greatest ``updated_ts``, ties by status precedence.

    Exact repeats collapse. Remaining ties are broken by the other columns, so the result does not
    depend on row order. A hash aggregation with map-side combining; no sort, no window.
    """
    others = [c for c in columns if c not in (key, "updated_ts", "status")]
    latest = F.max(F.struct(
        F.col("updated_ts"), status_precedence(F.col("status")).alias("_prec"), F.col("status"),
        *[F.col(c) for c in others])).alias("_latest")
    picked = feed.groupBy(key).agg(latest)
    return picked.select(key, *[F.col(f"_latest.{c}").alias(c) for c in columns if c != key]).select(*columns)


def daily_trip_mart(current: DataFrame) -> DataFrame:
    """Daily aggregates per order date, city and tariff from the current state of each ride.

    Revenue and distance sum completed rides (0 if none); riders are distinct riders, drivers the
    distinct known drivers of completed rides. Distinct counts are exact and are computed with
    Spark's two-level distinct aggregation, which spreads a very active rider over all tasks.
    """
    done = F.col("status") == F.lit("completed")
    return current.withColumn("order_date", F.to_date("order_ts")).groupBy(*MART_KEYS).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(done).alias("completed"),
        F.count_if(F.col("status").startswith("cancelled")).alias("cancelled"),
        F.coalesce(F.sum(F.when(done, F.col("fare_rub"))), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(F.when(done, F.col("distance_km"))), F.lit(0.0)).alias("distance_km"),
        F.count_distinct("rider_id").alias("riders"),
        F.count_distinct(F.when(done, F.col("driver_id"))).alias("drivers"),
    )


def touched_order_dates(feed: DataFrame) -> DataFrame:
    """Order dates of the rides that have rows in ``feed``: the mart partitions a batch can change."""
    return feed.select(F.to_date("order_ts").alias("order_date")).distinct()


def approx_daily_riders(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct riders per order date and city (HyperLogLog++).

    Memory per group is a fixed-size sketch, whatever the number of riders; ``rsd`` is the
    relative standard deviation of the estimate.
    """
    return feed.groupBy(F.to_date("order_ts").alias("order_date"), "city").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("rider_id", rsd).alias("riders"))


def trip_mart_completeness(feed: DataFrame) -> DataFrame:
    """Completed rides and revenue of each order date as they were known 0, 1, 2 and more days later.

    A ride's last change of a date holds until its next date with a change. Rides whose state held over the same
    dates are summed first, and only those sums are spread over the dates, up to the last date of the feed.
    Shares compare with the latest figures; they are NULL where those are 0.
    Output: ``order_date, days_after, completed, revenue, completed_share, revenue_share``.
    """
    last = F.lit(single_row(feed.agg(F.max(F.to_date("updated_ts"))))[0]).cast("date")
    by_day = feed.withColumn("_ride_day", F.struct("ride_id", F.to_date("updated_ts").alias("day")))
    states = latest_change(by_day, "_ride_day", ("_ride_day", *RIDE_COLUMNS)).select(
        "status", "fare_rub", F.to_date("order_ts").alias("order_date"), F.col("_ride_day.day").alias("since"),
        F.lead("_ride_day.day").over(Window.partitionBy("ride_id").orderBy("_ride_day.day")).alias("next"))
    held = states.where(F.col("status") == F.lit("completed")).select(
        "order_date", "fare_rub", F.greatest("since", "order_date").alias("since"),
        F.coalesce(F.date_sub("next", 1), last).alias("until")).where("since <= until")
    known = (held.groupBy("order_date", "since", "until")
             .agg(F.count(F.lit(1)).alias("completed"), F.sum("fare_rub").alias("revenue"))
             .withColumn("day", F.explode(F.sequence("since", "until")))
             .groupBy("order_date", "day").agg(F.sum("completed").alias("completed"), F.sum("revenue").alias("revenue")))
    days = (feed.select(F.to_date("order_ts").alias("order_date")).distinct().where(F.col("order_date") <= last)
            .withColumn("day", F.explode(F.sequence("order_date", last))))
    figures = days.join(known, ["order_date", "day"], "left").select(
        "order_date", F.date_diff("day", "order_date").alias("days_after"),
        F.coalesce("completed", F.lit(0)).alias("completed"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    latest = Window.partitionBy("order_date").orderBy(F.desc("days_after"))
    return figures.select("*", ratio(F.col("completed"), F.first("completed").over(latest)).alias("completed_share"),
                          ratio(F.col("revenue"), F.first("revenue").over(latest)).alias("revenue_share"))


def contradictions(feed: DataFrame) -> DataFrame:
    """``feed`` with ``reasons``: what is wrong with each row, joined by commas; empty for a good row.

    ``driver``: accepted or completed without a driver. ``measure``: completed with an unknown or negative distance,
    duration or fare. ``order``: the ride's rows disagree on rider, city or order time. ``status``: unknown
    status. ``time``: changed before it was ordered.
    """
    fixed = ("rider_id", "city", "order_ts")
    differ = [(F.min(name) != F.max(name)).alias(name) for name in fixed]
    disputed = feed.groupBy("ride_id").agg(*differ).where(" OR ".join(fixed)).select("ride_id", F.lit(True).alias("_disputed"))
    status, done = F.col("status"), F.col("status") == F.lit("completed")
    bad_measure = [F.col(c).isNull() | F.isnan(c) | (F.col(c) < 0) for c in ("distance_km", "duration_min", "fare_rub")]
    found = {
        "driver": status.isin("accepted", "completed") & F.col("driver_id").isNull(),
        "measure": done & (bad_measure[0] | bad_measure[1] | bad_measure[2]),
        "order": F.col("_disputed"),
        "status": ~status.isin("created", "accepted", *FINAL_STATUSES),
        "time": F.col("updated_ts") < F.col("order_ts"),
    }
    reasons = F.concat_ws(",", *[F.when(is_bad, F.lit(name)) for name, is_bad in found.items()])
    return feed.join(broadcast_if_small(disputed), "ride_id", "left").select(*feed.columns, reasons.alias("reasons"))
