"""Listing-market reports over flat-sale listings: outlier trim, the enriched listing table, time on
market by region, publication seasonality, place rankings, join audit and per-place area quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.expressions import (
    RUSSIAN_MONTHS, add_days_rounded, bucket_ranges, integer_percent, month_name, ratio, round_half_up,
)
from quarry.operators.quality import TrimRule, trim_percentile_bounds
from quarry.operators.quantiles import exact_quantiles

# Region and time-on-market labels of the listing reports (Russian, as the reports print them):
# the capital, the surrounding region, and the five exposure bands.
CAPITAL = "Санкт-Петербург"
OTHER_REGION = "ЛенОбл"
TOWN = "город"
BAND_ACTIVE = "активное"
EXPOSURE_BANDS = ((1, 30, "до месяца"), (31, 90, "до трех месяцев"), (91, 180, "до полугода"))
BAND_LONGER = "более полугода"

LISTING_TRIM_RULES = (
    TrimRule("total_area", upper=0.99, keep_null=False),
    TrimRule("rooms", upper=0.99),
    TrimRule("balcony", upper=0.99),
    TrimRule("ceiling_height", lower=0.01, upper=0.99),
)

LISTING_COLUMNS = (
    "id", "city", "type", "region", "band", "first_day_exposition", "days_exposition", "last_price",
    "price_per_m2", "total_area", "living_area", "kitchen_area", "rooms", "balcony", "ceiling_height",
    "floors_total", "parks_around3000", "ponds_around3000",
)


def trim_listing_outliers(flats: DataFrame, rules: Sequence[TrimRule] = LISTING_TRIM_RULES) -> DataFrame:
    """Drop flats with extreme area, rooms, balconies or ceiling height.

    Bounds are discrete percentiles of the whole ``flats`` table, compared strictly: area must be
    known and below its 99th percentile, rooms and balconies below theirs or unknown, and ceiling
    height strictly between its 1st and 99th percentiles or unknown.
    """
    return trim_percentile_bounds(flats, rules)


def enrich_listings(trimmed_flats: DataFrame, advertisement: DataFrame, city: DataFrame, place_type: DataFrame,
                    capital: str = CAPITAL) -> DataFrame:
    """Join trimmed flats to their advertisement, place name and settlement type, and label them.

    Inner joins drop flats without a match. The two lookups are small dimension tables, so Spark
    broadcasts them by their size; the flat-advertisement join is a key-to-key join on ``id``.
    ``region`` is the capital when the place name equals it exactly, else the surrounding region
    (a NULL name included). ``band`` labels days on market; NULL means still listed.
    """
    joined = (
        trimmed_flats.join(advertisement, "id", "inner")
        .join(place_type, "type_id", "inner")
        .join(city, "city_id", "inner")
    )
    region = F.when(F.col("city") == F.lit(capital), F.lit(capital)).otherwise(F.lit(OTHER_REGION))
    band = bucket_ranges("days_exposition", EXPOSURE_BANDS, BAND_ACTIVE, BAND_LONGER)
    return joined.select(
        "id", "city", "type", region.alias("region"), band.alias("band"), "first_day_exposition",
        "days_exposition", "last_price", ratio("last_price", "total_area").alias("price_per_m2"),
        "total_area", "living_area", "kitchen_area", "rooms", "balcony", "ceiling_height", "floors_total",
        "parks_around3000", "ponds_around3000",
    )


def price_per_m2_by_rooms(listings: DataFrame) -> DataFrame:
    """Listings, mean and exact median price per square metre per region and number of rooms.

    The mean is that of the listings' own prices, rounded to 2 places. Listings with an unknown number
    of rooms form a row of their own in each region.
    """
    base = listings.groupBy("region", "rooms").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("price_per_m2").alias("_mean"))
    medians = exact_quantiles(listings, "price_per_m2", [0.5], by=["region", "rooms"], names=["median_price_per_m2"])
    other = medians.select(F.col("region").alias("_region"), F.col("rooms").alias("_rooms"), "median_price_per_m2")
    same = F.col("region").eqNullSafe(F.col("_region")) & F.col("rooms").eqNullSafe(F.col("_rooms"))
    return base.join(other, same, "left").select(
        "region", "rooms", "listings", round_half_up("_mean", 2).alias("avg_price_per_m2"), "median_price_per_m2")


_MEDIAN_COLUMNS = (("rooms", "median_rooms"), ("balcony", "median_balcony"), ("floors_total", "median_floors_total"),
                   ("parks_around3000", "median_parks_3km"), ("ponds_around3000", "median_ponds_3km"))


def exposure_segments(listings: DataFrame, settlement_type: str = TOWN) -> DataFrame:
    """Listing count, share of region, means and medians of flat features per region and band.

    Towns only. Means are over known values, rounded to 2 places; medians are exact and
    interpolated, computed for all five features in one distributed pass. The share is a
    truncated integer percentage of the region's listings, from a window over the grouped rows.
    Rows are ordered by region descending, then band label ascending.
    """
    towns = listings.where(F.col("type") == F.lit(settlement_type))
    keys = ["region", "band"]
    base = towns.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price_per_m2").alias("avg_price_per_m2"), F.avg("living_area").alias("avg_living_area"),
        F.avg("ceiling_height").alias("avg_ceiling_height"), F.avg("kitchen_area").alias("avg_kitchen_area"),
    )
    stacked = towns.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(out).alias("_col"), F.col(src).cast("double").alias("_v")) for src, out in _MEDIAN_COLUMNS
    ])))
    med = exact_quantiles(stacked, "_v", [0.5], by=[*keys, "_col"], names=["_median"])
    medians = med.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_col") == out, F.col("_median"))).alias(out) for _, out in _MEDIAN_COLUMNS])
    region_total = F.sum("listings").over(Window.partitionBy("region"))
    out = base.join(medians, keys, "left").withColumn("region_share", integer_percent("listings", region_total))
    return out.select(
        "region", "band", "listings", "region_share",
        round_half_up("avg_price_per_m2", 2).alias("avg_price_per_m2"),
        round_half_up("avg_living_area", 2).alias("avg_living_area"), "median_rooms",
        round_half_up("avg_ceiling_height", 2).alias("avg_ceiling_height"), "median_balcony",
        round_half_up("avg_kitchen_area", 2).alias("avg_kitchen_area"), "median_floors_total",
        "median_parks_3km", "median_ponds_3km",
    ).orderBy(F.col("region").desc(), F.col("band").asc())


def month_events(listings: DataFrame, first_year: int = 2015, last_year: int = 2018,
                 settlement_type: str = TOWN) -> DataFrame:
    """The publications and removals of towns' listings by calendar month, years pooled.

    Takes listings published in ``first_year..last_year`` (a half-open date range, so the filter can reach
    the scan). Each becomes one publication (``_pub`` is true) and, when its duration is known, one
    removal dated publication plus duration. Columns: ``price_per_m2, total_area, _pub, month``.
    """
    start, stop = f"{first_year}-01-01", f"{last_year + 1}-01-01"
    scoped = listings.where((F.col("type") == F.lit(settlement_type))
                            & (F.col("first_day_exposition") >= F.lit(start).cast("date"))
                            & (F.col("first_day_exposition") < F.lit(stop).cast("date")))
    removal_date = add_days_rounded("first_day_exposition", "days_exposition")
    return scoped.select(
        "price_per_m2", "total_area",
        F.inline(F.array(
            F.struct(F.lit(True).alias("_pub"), F.month("first_day_exposition").alias("month")),
            F.struct(F.lit(False).alias("_pub"),
                     F.when(F.col("days_exposition").isNotNull(), F.month(removal_date)).alias("month")),
        )),
    ).where(F.col("month").isNotNull())


def monthly_seasonality(listings: DataFrame, first_year: int = 2015, last_year: int = 2018,
                        settlement_type: str = TOWN, names: Sequence[str] = RUSSIAN_MONTHS) -> DataFrame:
    """Publications against removals by calendar month, counted in a single aggregation of :func:`month_events`.

    Only months with both kinds of event are returned.
    """
    events = month_events(listings, first_year, last_year, settlement_type)
    pub, rem = F.col("_pub"), ~F.col("_pub")
    by_month = events.groupBy("month").agg(
        F.count_if(pub).alias("published"), F.count_if(rem).alias("removed"),
        F.avg(F.when(pub, F.col("price_per_m2"))).alias("_pp"), F.avg(F.when(rem, F.col("price_per_m2"))).alias("_pr"),
        F.avg(F.when(pub, F.col("total_area"))).alias("_ap"), F.avg(F.when(rem, F.col("total_area"))).alias("_ar"),
    ).where((F.col("published") > 0) & (F.col("removed") > 0))
    return by_month.select(
        month_name("month", names).alias("month_name"), "published", "removed",
        (F.col("removed") - F.col("published")).alias("removed_minus_published"),
        round_half_up("_pp", 2).alias("avg_price_per_m2_published"),
        round_half_up("_pr", 2).alias("avg_price_per_m2_removed"),
        round_half_up("_ap", 2).alias("avg_area_published"), round_half_up("_ar", 2).alias("avg_area_removed"),
        F.col("month").cast("int").alias("month"),
    ).orderBy("month")


RANKING_METRICS = ("sell_through", "avg_total_area", "avg_price_per_m2", "avg_days_to_sell")


def location_ranking(listings: DataFrame, capital: str = CAPITAL, min_listings: int = 50,
                     order_by: str = "avg_days_to_sell", ascending: bool = True, k: int | None = 15) -> DataFrame:
    """Rank places outside the capital by a selling metric.

    Places are grouped by their stored name, so ids sharing a name merge. ``listed`` counts all
    listings, ``sold`` those with a known duration; the area, price and days means cover sold
    listings. Places need ``min_listings`` listings and a sale. The top ``k`` by the rounded
    ``order_by`` metric are returned, ties broken by name (a top-k sort, not a full sort).
    """
    if order_by not in RANKING_METRICS:
        raise ValueError(f"order_by must be one of {RANKING_METRICS}")
    sold = F.col("days_exposition").isNotNull()
    places = listings.where(F.col("city").isNotNull() & (F.col("city") != F.lit(capital))).groupBy("city").agg(
        F.count(F.lit(1)).alias("listed"), F.count_if(sold).alias("sold"),
        F.avg(F.when(sold, F.col("total_area"))).alias("_area"),
        F.avg(F.when(sold, F.col("price_per_m2"))).alias("_price"),
        F.avg(F.when(sold, F.col("days_exposition"))).alias("_days"),
    ).where((F.col("listed") >= min_listings) & (F.col("sold") >= 1))
    ranked = places.select(
        "city", "listed", "sold",
        round_half_up(ratio("sold", "listed", 100.0), 2).alias("sell_through"),
        round_half_up("_area", 2).alias("avg_total_area"), round_half_up("_price", 2).alias("avg_price_per_m2"),
        round_half_up("_days", 2).alias("avg_days_to_sell"),
    )
    metric = F.col(order_by).asc_nulls_last() if ascending else F.col(order_by).desc_nulls_last()
    ranked = ranked.orderBy(metric, F.col("city").asc())
    return ranked.limit(k) if k is not None else ranked


def listing_join_audit(flats: DataFrame, advertisement: DataFrame, city: DataFrame,
                       place_type: DataFrame) -> DataFrame:
    """Rows that the report's inner joins lose, per reason, always five rows.

    Flats are flagged in one pass of left joins (the lookups have unique keys, so no row is
    multiplied); advertisements without a flat come from an anti join.
    """
    flags = (
        flats.select("id", "city_id", "type_id")
        .join(advertisement.select("id", F.lit(True).alias("_has_ad")), "id", "left")
        .join(place_type.select("type_id", F.lit(True).alias("_has_type")), "type_id", "left")
        .join(city.select("city_id", F.lit(True).alias("_has_city"), F.col("city").alias("_name")), "city_id", "left")
    )
    flat_counts = flags.agg(
        F.count_if(F.col("_has_ad").isNull()).alias("flat_without_advertisement"),
        F.count_if(F.col("_has_type").isNull()).alias("unknown_type"),
        F.count_if(F.col("city_id").isNull() | F.col("_has_city").isNull()).alias("unknown_city"),
        F.count_if(F.col("_has_city").isNotNull() & F.col("_name").isNull()).alias("null_city_name"),
    )
    orphans = advertisement.select("id").join(flats.select("id"), "id", "left_anti") \
        .agg(F.count(F.lit(1)).alias("advertisement_without_flat"))
    checks = ("flat_without_advertisement", "advertisement_without_flat", "unknown_type", "unknown_city",
              "null_city_name")
    flat_rows = flat_counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("rows")) for c in checks if c in flat_counts.columns
    ])))
    orphan_rows = orphans.select(F.lit("advertisement_without_flat").alias("check"),
                                 F.col("advertisement_without_flat").cast("long").alias("rows"))
    order = F.array_position(F.array(*[F.lit(c) for c in checks]), F.col("check"))
    return flat_rows.unionByName(orphan_rows).orderBy(order).select("check", "rows")


def area_quantiles_by_place(flats: DataFrame, key: str = "city_id", column: str = "total_area") -> DataFrame:
    """Discrete 1st and 99th percentiles and the interpolated median of area per place.

    Exact, and distributed even when one place holds most flats. Every place appears, with
    ``n = 0`` and NULL quantiles when it has no known area; NULL ``key`` is a place of its own.
    """
    groups = flats.groupBy(key).agg(F.count(F.col(column)).alias("n"))
    q = exact_quantiles(flats, column, [0.01, 0.5, 0.99], by=[key], kind=["disc", "cont", "disc"],
                        names=["p01", "median", "p99"]).drop("n")
    return groups.join(q, groups[key].eqNullSafe(q[key]), "left").select(
        groups[key], "n", "p01", "median", "p99")
