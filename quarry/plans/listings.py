"""Listing-market jobs over ``flats``, ``advertisement``, ``city`` and ``place_type``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import market, seasons, selling
from quarry.plans.common import load, store


def listing_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flats that survive the percentile trim of area, rooms, balconies and ceiling height."""
    (flats,) = load(spark, data_dir, "flats")
    return market.trim_listing_outliers(flats)


def listings_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trimmed and enriched listing table, as a lazy plan."""
    flats, ads, city, place_type = load(spark, data_dir, "flats", "advertisement", "city", "place_type")
    return market.enrich_listings(market.trim_listing_outliers(flats), ads, city, place_type)


def listings_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the listing table that the three market reports read."""
    return store(spark, listings_frame(spark, data_dir), "listings_enriched")


def listing_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows lost by the report joins, per reason."""
    flats, ads, city, place_type = load(spark, data_dir, "flats", "advertisement", "city", "place_type")
    return market.listing_join_audit(flats, ads, city, place_type)


def exposure_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time on market by region and band for towns: counts, shares, means and medians."""
    return market.exposure_segments(listings_enriched(spark, data_dir))


def price_per_m2_by_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median price per square metre by region and number of rooms."""
    return market.price_per_m2_by_rooms(listings_enriched(spark, data_dir))


def time_to_sell_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of flats still on the market by days since publication, per region."""
    (ads,) = load(spark, data_dir, "advertisement")
    return selling.time_to_sell_curve(listings_frame(spark, data_dir), selling.last_listing_date(ads))


def active_listing_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flat still on sale against removed flats of the same place and room count."""
    return selling.active_listing_price_check(listings_enriched(spark, data_dir))


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publications against removals by calendar month, towns published 2015-2018."""
    return market.monthly_seasonality(listings_frame(spark, data_dir))


def seasonal_price_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether prices and areas of town flats differ between calendar months by more than chance."""
    return seasons.seasonal_price_test(market.month_events(listings_frame(spark, data_dir)))


def location_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 places outside the capital that sell fastest (at least 50 listings)."""
    return market.location_ranking(listings_frame(spark, data_dir), order_by="avg_days_to_sell", ascending=True)


def location_ranking_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 places outside the capital with the highest mean price per square metre."""
    return market.location_ranking(listings_frame(spark, data_dir), order_by="avg_price_per_m2", ascending=False)


def area_quantiles_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area quantiles per place over all flats."""
    (flats,) = load(spark, data_dir, "flats")
    return market.area_quantiles_by_place(flats)
