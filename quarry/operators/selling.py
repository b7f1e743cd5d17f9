"""How long flats take to sell, and how the flats still on sale are priced against those removed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.expressions import add_days_rounded, ratio
from quarry.operators.quantiles import exact_quantiles
from quarry.session import broadcast_if_small, materialize, single_row


def last_listing_date(advertisement: DataFrame):
    """The latest date on which any advertisement was published or removed."""
    removed = add_days_rounded("first_day_exposition", "days_exposition")
    return single_row(advertisement.agg(F.max(F.greatest("first_day_exposition", removed))))[0]


def time_to_sell_curve(listings: DataFrame, last_date) -> DataFrame:
    """Share of flats still on the market by days since publication, per region (a Kaplan-Meier curve).

    A removed listing was sold after ``days_exposition`` days. An active one was seen unsold until
    ``last_date`` and is at risk up to then. One row per region and number of days with a removal.
    Running totals go over whole days first and then within each day, so no region is ordered in one task.
    Output: ``region, days, removed, at_risk, still_listed``.
    """
    seen = F.coalesce("days_exposition", F.date_diff(F.lit(last_date), "first_day_exposition").cast("double"))
    counts = materialize(listings.groupBy("region", seen.alias("days")).agg(
        F.count("days_exposition").alias("removed"), F.count(F.lit(1)).alias("listings"))
        .withColumn("day", F.floor("days")))
    before = Window.partitionBy("region").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("region").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    within = Window.partitionBy("region", "day").orderBy("days")

    later = counts.groupBy("region", "day").agg(F.sum("listings").alias("n")).select(
        "region", "day", F.coalesce(F.sum("n").over(after), F.lit(0)).alias("later"))
    rest_of_day = F.sum("listings").over(within.rowsBetween(0, Window.unboundedFollowing))
    steps = materialize(
        counts.join(later, ["region", "day"]).withColumn("at_risk", F.col("later") + rest_of_day).where("removed > 0")
        .withColumn("log_kept", F.when(F.col("removed") < F.col("at_risk"), F.log1p(-F.col("removed") / F.col("at_risk")))))
    earlier = steps.groupBy("region", "day").agg(F.sum("log_kept").alias("s")).select(
        "region", "day", F.coalesce(F.sum("s").over(before), F.lit(0.0)).alias("earlier"))
    so_far = F.col("earlier") + F.sum("log_kept").over(within.rowsBetween(Window.unboundedPreceding, 0))
    # only a region's last row can remove all that is left
    still = F.when(F.col("removed") == F.col("at_risk"), F.lit(0.0)).otherwise(F.exp(so_far))
    return steps.join(earlier, ["region", "day"]).select("region", "days", "removed", "at_risk", still.alias("still_listed"))


def active_listing_price_check(listings: DataFrame) -> DataFrame:
    """Each flat still on sale against the removed listings of the same place name and number of rooms.

    ``typical_price_per_m2`` is their exact interpolated median. A flat whose place or rooms are unknown, or
    that has no comparable listing, stays with ``comparables = 0`` and no ratio.
    """
    keys = ["city", "rooms"]
    removed = listings.where(F.col("days_exposition").isNotNull() & F.col("city").isNotNull() & F.col("rooms").isNotNull())
    typical = exact_quantiles(removed, "price_per_m2", [0.5], by=keys, names=["typical_price_per_m2"]).drop("n")
    groups = removed.groupBy(*keys).agg(F.count(F.lit(1)).alias("comparables")).join(typical, keys, "left")
    active = listings.where(F.col("days_exposition").isNull())
    return active.join(broadcast_if_small(groups), keys, "left").select(
        "id", "city", "rooms", "price_per_m2", F.coalesce("comparables", F.lit(0)).alias("comparables"),
        "typical_price_per_m2", ratio("price_per_m2", "typical_price_per_m2").alias("price_ratio"))
