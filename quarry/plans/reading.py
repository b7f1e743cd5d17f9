"""Reading-activity jobs over ``reader_hours``: deduplication, summaries and the city comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import distributions, experiments, quality
from quarry.operators.quantiles import exact_quantiles
from quarry.plans.common import load, store

CITY_A = "Санкт-Петербург"
CITY_B = "Москва"


def reading_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """One activity row per user, the first in export order, as a lazy plan."""
    (hours,) = load(spark, data_dir, "reader_hours")
    return quality.dedup_keep_first(hours, ["puid"], "row_no")


def _stored_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity rows written once, for reports that read them several times."""
    return store(spark, reading_frame(spark, data_dir), "reading_hours")


def reading_hours_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate users and store the activity table."""
    return store(spark, reading_frame(spark, data_dir), "reading_hours_dedup")


def reading_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicated activity rows by whole row (export index ignored) and by user key."""
    (hours,) = load(spark, data_dir, "reader_hours")
    return quality.duplicate_report(hours, {"row": ["city", "puid", "hours"], "puid": ["puid"]})


def reading_hours_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, quartiles and extremes of hours per city."""
    return distributions.describe(_stored_frame(spark, data_dir), "hours", by=["city"],
                                  percentiles=[0.25, 0.5, 0.75], names=["q25", "median", "q75"])


def reading_hours_quantiles_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 5th, 50th, 95th and 99th percentiles of hours per city, with the number of users."""
    rows = _stored_frame(spark, data_dir)
    quantiles = exact_quantiles(rows, "hours", [0.05, 0.5, 0.95, 0.99], by=["city"], names=["p05", "p50", "p95", "p99"])
    counts = rows.groupBy(F.col("city").alias("_city")).agg(F.count(F.lit(1)).alias("n"))
    return (counts.join(quantiles.drop("n"), F.col("city").eqNullSafe(F.col("_city")), "left")
            .select(F.col("_city").alias("city"), "n", "p05", "p50", "p95", "p99"))


def reading_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey fences per city and the users above the upper fence."""
    return distributions.iqr_outliers(_stored_frame(spark, data_dir), "hours", by=["city"])


def reading_hours_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of hours per city."""
    return distributions.histogram(_stored_frame(spark, data_dir), "hours", 20, by=["city"])


def reading_kde_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of hours per city on 200 points."""
    return distributions.kde_curve(_stored_frame(spark, data_dir), "hours", by=["city"], points=200)


def reading_city_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch test that St Petersburg users read more hours than Moscow users, after deduplication."""
    moments = experiments.sample_moments(reading_frame(spark, data_dir), "hours", "city", CITY_A, CITY_B)
    return experiments.welch_ttest(moments, alternative="greater").select(
        "n_a", "n_b", "mean_a", "mean_b", "t", "df", "p_value", "significant")
