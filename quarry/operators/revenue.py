"""Revenue per user: per-user totals, ARPU, ARPPU and their day-by-day cumulative versions.

Everything is reduced to user grain first (one row per arm and user), with map-side combining,
so that heavy users and hot days do not concentrate work. Empty sums are 0, not NULL: a user
without deposits is a user with revenue 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.expressions import ratio
from quarry.operators.experiments import student_ttest

DEPOSIT_EVENTS = ("first_deposit", "second_deposit")


def user_totals(log: DataFrame, by: Sequence[str] = (), user: str = "user_id", amount: str = "amount",
                events: Sequence[str] | None = None, event: str = "event_name") -> DataFrame:
    """Total ``amount`` per user (and ``by`` keys), 0 for users without any, optionally only over ``events``."""
    value = F.col(amount)
    if events is not None:
        value = F.when(F.col(event).isin(list(events)), value)
    return log.groupBy(*by, user).agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("total"))


def revenue_baseline(log: DataFrame, user: str = "user_id", events: Sequence[str] = DEPOSIT_EVENTS) -> DataFrame:
    """Number of users, mean and sample standard deviation of per-user deposit totals."""
    totals = user_totals(log, user=user, events=events)
    return totals.agg(F.count(F.lit(1)).alias("users"), F.avg("total").alias("mean"),
                      F.stddev_samp("total").alias("std"))


def arpu(log: DataFrame, arm: str = "group", user: str = "user_id", amount: str = "amount") -> DataFrame:
    """Revenue, distinct users and revenue per user for each arm."""
    per = log.groupBy(arm).agg(F.coalesce(F.sum(amount), F.lit(0.0)).alias("revenue"),
                               F.count_distinct(user).alias("users"))
    return per.select(F.col(arm).alias("arm"), "revenue", "users", ratio("revenue", "users").alias("arpu"))


def payer_totals(log: DataFrame, arm: str = "group", user: str = "user_id", amount: str = "amount",
                 payer_event: str = "first_deposit", event: str = "event_name") -> DataFrame:
    """Per (arm, payer) total amount, where payers have a ``payer_event`` row anywhere in the log."""
    payers = log.where(F.col(event) == F.lit(payer_event)).select(user).distinct()
    totals = user_totals(log, by=[arm], user=user, amount=amount)
    return totals.join(payers, user, "left_semi")


def arppu(log: DataFrame, arm: str = "group", user: str = "user_id", amount: str = "amount",
          payer_event: str = "first_deposit") -> DataFrame:
    """Payers and mean total per payer for each arm."""
    per = payer_totals(log, arm, user, amount, payer_event).groupBy(arm).agg(
        F.count(F.lit(1)).alias("payers"), F.avg("total").alias("arppu"))
    return per.select(F.col(arm).alias("arm"), "payers", "arppu")


def _spans(log: DataFrame, arm: str, user: str, amount: str, time: str) -> DataFrame:
    """Moments of users' running totals, for users of one arm whose total holds over the same days.

    A running total set on one active day holds until the user's next one. Columns: the arm, ``_from``, ``_until``
    (NULL if it holds to the end), ``_n``, ``_sum``, ``_mean``, ``_m2`` (the squared deviations from the mean),
    ``_low`` and ``_high``. There are at most as many rows as pairs of days.
    """
    daily = log.groupBy(arm, user, F.to_date(time).alias("_from")).agg(F.coalesce(F.sum(amount), F.lit(0.0)).alias("_day"))
    days = Window.partitionBy(arm, user).orderBy("_from")
    running = F.sum("_day").over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return _grouped(daily.select(arm, "_from", F.lead("_from").over(days).alias("_until"), running.alias("_c")), arm)


def _grouped(totals: DataFrame, arm: str) -> DataFrame:
    return totals.groupBy(arm, "_from", "_until").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_c").alias("_sum"), F.avg("_c").alias("_mean"),
        (F.var_pop("_c") * F.count(F.lit(1))).alias("_m2"), F.min("_c").alias("_low"), F.max("_c").alias("_high"))


def _moments_by_date(log: DataFrame, spans: DataFrame, arm: str, time: str) -> DataFrame:
    """Merge, for every observed date and arm, the moments of all spans that hold on it; see :func:`_spans`.

    The moments stay centred on their own means, so large totals that differ little keep their variance.
    """
    dates = log.select(F.to_date(time).alias("event_date")).distinct()
    # both sides are small aggregates, whatever the number of users
    held = (F.col("event_date") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("event_date") < F.col("_until")))
    own = Window.partitionBy("event_date", arm)
    apart = F.col("_mean") - F.sum("_sum").over(own) / F.sum("_n").over(own)
    merged = dates.join(F.broadcast(spans), held).withColumn("_m2", F.col("_m2") + F.col("_n") * apart * apart).groupBy(
        "event_date", arm).agg(F.sum("_n").alias("users"), F.sum("_sum").alias("revenue"), F.sum("_m2").alias("_m2"),
                               (F.min("_low") == F.max("_high")).alias("_equal"))
    spread = F.when(F.col("_equal"), F.lit(0.0)).otherwise(F.col("_m2"))
    return merged.select("event_date", arm, "users", "revenue", (F.col("revenue") / F.col("users")).alias("mean"),
                         F.when(F.col("users") > 1, spread / (F.col("users") - 1)).alias("variance"))


def cumulative_moments(log: DataFrame, arm: str = "group", user: str = "user_id", amount: str = "amount",
                       time: str = "event_ts") -> DataFrame:
    """Per observed date and active arm: ``users`` to date, their ``revenue``, and mean and variance of their totals.

    The log is read once, not once per date.
    """
    return _moments_by_date(log, _spans(log, arm, user, amount, time), arm, time)


def cumulative_arpu(log: DataFrame, arm: str = "group", user: str = "user_id", amount: str = "amount",
                    time: str = "event_ts") -> DataFrame:
    """ARPU to date per arm for every observed date; an arm appears from its first active date."""
    m = cumulative_moments(log, arm, user, amount, time)
    return m.select("event_date", F.col(arm).alias("arm"), "revenue", "users",
                    ratio("revenue", "users").alias("arpu"))


def _arms_side_by_side(moments: DataFrame, arm: str, control: str, treatment: str) -> DataFrame:
    """One row per date with users, mean and variance of ``control`` (_a) and ``treatment`` (_b)."""
    columns = {"users": "n", "mean": "mean", "variance": "var"}
    return moments.groupBy("event_date").agg(*[
        F.max(F.when(F.col(arm) == F.lit(label), F.col(column))).alias(f"{name}_{tag}")
        for tag, label in (("a", control), ("b", treatment)) for column, name in columns.items()])


def cumulative_ttest(log: DataFrame, arm: str = "group", user: str = "user_id", amount: str = "amount",
                     time: str = "event_ts", control: str = "control", treatment: str = "test") -> DataFrame:
    """Pooled t-test of control against test per-user totals to date, lower tail, for every date.

    ``t`` and ``p_value`` are NULL when an arm has no users yet, ``df < 1`` or the standard error is 0.
    """
    wide = _arms_side_by_side(cumulative_moments(log, arm, user, amount, time), arm, control, treatment)
    tested = student_ttest(wide.fillna(0, subset=["n_a", "n_b"]), alternative="less")
    return tested.select("event_date", "n_a", "n_b", "t", "p_value")


def sequential_test(log: DataFrame, arm: str = "group", user: str = "user_id", amount: str = "amount", time: str = "event_ts",
                    first: str = "first_dt", control: str = "control", treatment: str = "test", days: int = 7,
                    prior_variance: float = 25.0, alpha: float = 0.05) -> DataFrame:
    """Test the difference in revenue per user on every date so that looking every day raises no false alarm.

    A user counts once observed for ``days`` days from their earliest ``first`` date, with the revenue of those days. The test
    is a mixture sequential probability ratio test: the likelihood of the observed difference without an
    effect, against a normal prior of effects with ``prior_variance``. The p-value is the smallest so far, so it never
    rises, and a finding stays one.
    """
    daily = log.groupBy(arm, user, F.to_date(time).alias("_day")).agg(F.sum(amount).alias("_paid"), F.min(first).alias("_first"))
    last = F.date_add(F.min("_first").over(Window.partitionBy(arm, user)), days - 1)
    totals = daily.withColumn("_from", last).groupBy(arm, user, "_from").agg(
        F.coalesce(F.sum(F.when(F.col("_day") <= F.col("_from"), F.col("_paid"))), F.lit(0.0)).alias("_c"))
    spans = _grouped(totals.withColumn("_until", F.lit(None).cast("date")), arm)
    dates = log.select(F.to_date(time).alias("event_date")).distinct()
    wide = dates.join(_arms_side_by_side(_moments_by_date(log, spans, arm, time), arm, control, treatment), "event_date", "left")
    v, prior = F.col("_v"), F.lit(prior_variance)
    difference = F.col("mean_b") - F.col("mean_a")
    ratio_ = F.sqrt((v + prior) / v) * F.exp(-prior * difference * difference / (2 * v * (v + prior)))
    judged = wide.withColumn("_v", F.col("var_a") / F.col("n_a") + F.col("var_b") / F.col("n_b")).withColumn(
        "_q", F.when(v > 0, ratio_).otherwise(F.lit(1.0)))
    # one row per date
    so_far = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    p_value = F.least(F.lit(1.0), F.min("_q").over(so_far))
    return judged.select(
        "event_date", F.coalesce("n_a", F.lit(0)).alias("n_control"), F.coalesce("n_b", F.lit(0)).alias("n_test"),
        F.col("mean_a").alias("mean_control"), F.col("mean_b").alias("mean_test"), p_value.alias("p_value"),
    ).withColumn("significant", F.col("p_value") < alpha)
