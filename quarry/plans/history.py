"""App history jobs over ``app_events``: log checks, deposit distributions, the cleaned history and
what is measured on it (acquisition, funnel, risk conversion, revenue baseline)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import distributions, funnels, quality, retention, revenue, scoring
from quarry.plans.common import load, store
from quarry.sources.files import scan_csv
from quarry.sources.tables import SCHEMAS

CATEGORY_COLUMNS = ("country_code", "platform", "event_name", "risk_level")
USER_TIME_KEYS = ("user_id", "first_ts", "first_dt", "event_ts")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    (events,) = load(spark, data_dir, "app_events")
    return events


def event_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, rows, non-null count and fill rate of every column of the history log."""
    return quality.profile_columns(_events(spark, data_dir))


def event_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact and implicit (same user and time) duplicate rows of the history log."""
    return quality.duplicate_report(_events(spark, data_dir), {"row": None, "user_time": list(USER_TIME_KEYS)})


def event_domain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the category columns with row and user counts and time coverage."""
    return quality.domain_report(_events(spark, data_dir), CATEGORY_COLUMNS, "user_id", "event_ts",
                                 overall_label="user_id")


def clean_history(events: DataFrame) -> DataFrame:
    """Drop deposit rows above the interpolated 99th percentile of amount; rows without amount stay."""
    return quality.trim_upper_quantile(events, "amount", 0.99)


def history_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, clean and store the history log.

    The duplicate and domain reports are stored first, so the state of the raw log is on record
    before anything is dropped; then the cleaned table is stored and returned.
    """
    events = _events(spark, data_dir)
    store(spark, quality.duplicate_report(events, {"row": None, "user_time": list(USER_TIME_KEYS)}),
          "history_duplicate_report")
    store(spark, quality.domain_report(events, CATEGORY_COLUMNS, "user_id", "event_ts", overall_label="user_id"),
          "history_domain_report")
    return store(spark, clean_history(events), "history_clean")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_history(_events(spark, data_dir))


def deposit_amount_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, extremes and 5/50/95/99th percentiles of deposit amounts."""
    return distributions.describe(_events(spark, data_dir), "amount", percentiles=[0.05, 0.5, 0.95, 0.99],
                                  names=["p05", "p50", "p95", "p99"])


def deposit_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and counts beyond them for deposit amounts."""
    return distributions.box_stats(_events(spark, data_dir), "amount")


def deposit_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of deposit amounts."""
    return distributions.histogram(_events(spark, data_dir), "amount", 50)


def approx_deposit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles and 99th percentile of deposit amounts per country, in one pass."""
    return distributions.approx_quantiles(_events(spark, data_dir), "amount", [0.25, 0.5, 0.75, 0.99],
                                          by=["country_code"], names=["p25", "p50", "p75", "p99"])


def daily_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """New users per first-seen date, overall and by country and platform, in the cleaned history."""
    return funnels.daily_new_users(_clean(spark, data_dir))


def step_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach of the eight onboarding steps in the cleaned history."""
    return funnels.funnel(_clean(spark, data_dir), spark)


def funnel_step_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long users of the cleaned history take from each onboarding step to the next."""
    times = store(spark, funnels.step_times(_clean(spark, data_dir)), "funnel_step_times")
    return funnels.step_time_report(times, spark)


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of new users who are active again in each week after they start, by starting week."""
    return retention.weekly_retention(_events(spark, data_dir))


def second_deposit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of a second deposit within a week, for every user who made a first one."""
    return scoring.score_first_depositors(
        store(spark, scoring.first_depositors(_events(spark, data_dir)), "first_depositors"))


def first_purchase_risk_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-deposit conversion by the risk level of each buyer's first purchase."""
    return funnels.first_touch_conversion(_clean(spark, data_dir))


def revenue_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and std of per-user deposit totals over all users of the cleaned history."""
    return revenue.revenue_baseline(_clean(spark, data_dir))


def load_event_log(spark: SparkSession, csv_path: str) -> DataFrame:
    """Load a history event log that was staged as headered CSV files, with ``row_no`` in file order.

    The whole log is parsed and stored at once, so a malformed timestamp, date or number stops the load,
    whichever columns are read later.
    """
    log = scan_csv(spark, csv_path, SCHEMAS["app_events"])
    return store(spark, log.select(F.monotonically_increasing_id().alias("row_no"), "*"), "event_log")
