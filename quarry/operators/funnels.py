"""Funnels and conversions over event logs.

Reach is counted per step: a user counts at a step when they have an event of that name, with no
check of time order or earlier steps, so a rate can exceed 100%. Every count is an exact distinct
count of users, computed with map-side combining on (key, step, user) so that a very active user
costs one row per step and partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.functions.expressions import hours_between, ratio, round_half_even
from quarry.operators.quantiles import exact_quantiles

# The app's onboarding funnel, in order.
FUNNEL_STEPS = (
    "install / open_web", "introduction", "registration", "main_page", "onboarding_complete",
    "first_deposit", "asset_purchase", "second_deposit",
)
RISK_LEVELS = ("low", "medium", "high")


def step_spine(spark: SparkSession, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """The ordered step list as a small ``(step_no, step)`` table."""
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(steps)], "step_no int, step string")


def daily_new_users(log: DataFrame, date: str = "first_dt", user: str = "user_id",
                    dimensions: Sequence[str] = ("country_code", "platform")) -> DataFrame:
    """Distinct users per first-seen date: overall and by each dimension, in one pass.

    Each row is stacked once per breakdown (overall plus each dimension), then distinct users are
    counted per (date, dimension, value). NULL values are dropped.
    Output: ``first_dt, dimension, value, users``.
    """
    stacked = log.select(date, user, F.inline(F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("value")),
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions],
    ))).where(F.col("value").isNotNull() & F.col(date).isNotNull())
    return stacked.groupBy(date, "dimension", "value").agg(F.count_distinct(user).alias("users"))


def _step_reach(log: DataFrame, keys: Sequence[str], steps: Sequence[str], event: str, user: str) -> DataFrame:
    return (log.where(F.col(event).isin(list(steps)))
            .groupBy(*keys, F.col(event).alias("step")).agg(F.count_distinct(user).alias("users")))


def _rates(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach first-step and previous-step users by joining the (tiny) count table to itself."""
    keys = list(keys) or ["_all"]
    if keys == ["_all"]:
        counts = counts.withColumn("_all", F.lit(0))
    first = counts.where(F.col("step_no") == 1).select(*keys, F.col("users").alias("_first"))
    prev = counts.select(*keys, (F.col("step_no") + 1).alias("step_no"), F.col("users").alias("_prev"))
    out = counts.join(first, keys, "left").join(prev, [*keys, "step_no"], "left")
    return out.drop("_all")


def funnel(log: DataFrame, spark: SparkSession, steps: Sequence[str] = FUNNEL_STEPS, event: str = "event_name",
           user: str = "user_id", digits: int | None = 1) -> DataFrame:
    """Users reaching each step, with rates from the first and the previous step.

    An absent step has NULL users (and NULL rates). Rates are rounded half to even to ``digits``
    places (``None`` keeps them unrounded). Output: ``step_no, step, users, pct_of_first,
    pct_of_previous``.
    """
    reach = _step_reach(log, [], steps, event, user)
    counts = step_spine(spark, steps).join(reach, "step", "left")
    out = _rates(counts, [])
    first = ratio("users", "_first", 100.0)
    prev = ratio("users", "_prev", 100.0)
    if digits is not None:
        first, prev = round_half_even(first, digits), round_half_even(prev, digits)
    return out.select("step_no", "step", "users", first.alias("pct_of_first"),
                      F.when(F.col("step_no") > 1, prev).alias("pct_of_previous")).orderBy("step_no")


def step_times(log: DataFrame, steps: Sequence[str] = FUNNEL_STEPS, event: str = "event_name",
               time: str = "event_ts", user: str = "user_id") -> DataFrame:
    """(step_no, hours) for every user who reached a step and the one before it, each at its earliest event.

    ``hours`` is the time between the two, NULL if the step was reached before the previous one.
    """
    reached = log.where(F.col(event).isin(list(steps))).groupBy(user).agg(
        *[F.min(F.when(F.col(event) == F.lit(s), F.col(time))).alias(f"_t{i}") for i, s in enumerate(steps)])
    both = reached.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("step_no"), F.col(f"_t{i - 1}").alias("_from"), F.col(f"_t{i}").alias("_to"))
        for i in range(1, len(steps))]))).where(F.col("_from").isNotNull() & F.col("_to").isNotNull())
    return both.select("step_no", F.when(F.col("_to") >= F.col("_from"), hours_between("_from", "_to")).alias("hours"))


def step_time_report(times: DataFrame, spark: SparkSession, steps: Sequence[str] = FUNNEL_STEPS,
                     within_hours: float = 168.0) -> DataFrame:
    """One row per step after the first: users who reached it and the previous one, how many in that order,
    and the median, 90th percentile and share within ``within_hours`` of the time that these took."""
    hours = F.col("hours")
    counts = times.groupBy("step_no").agg(
        F.count(F.lit(1)).alias("both"), F.count(hours).alias("in_order"), F.count_if(hours <= within_hours).alias("soon"))
    typical = exact_quantiles(times, "hours", [0.5, 0.9], by=["step_no"], names=["median_hours", "p90_hours"]).drop("n")
    spine = step_spine(spark, steps).where(F.col("step_no") > 1)
    return spine.join(counts, "step_no", "left").join(typical, "step_no", "left").select(
        "step_no", "step", F.coalesce("both", F.lit(0)).alias("both_users"),
        F.coalesce("in_order", F.lit(0)).alias("in_order_users"), "median_hours", "p90_hours",
        ratio("soon", "in_order").alias("within_week")).orderBy("step_no")


def funnel_by_arm(log: DataFrame, spark: SparkSession, arm: str = "group", steps: Sequence[str] = FUNNEL_STEPS,
                  event: str = "event_name", user: str = "user_id") -> DataFrame:
    """The funnel per arm; an absent step counts 0 users. Rates unrounded, NULL on a zero base.

    The arm-by-step spine is built from the arms present, one row per arm and step.
    """
    reach = _step_reach(log, [arm], steps, event, user)
    arms = log.select(F.col(arm)).distinct()
    spine = arms.select(arm, F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("step_no"), F.lit(s).alias("step")) for i, s in enumerate(steps)])))
    counts = spine.join(reach, [arm, "step"], "left").withColumn("users", F.coalesce("users", F.lit(0)).cast("long"))
    out = _rates(counts, [arm])
    return out.select(
        F.col(arm).alias("arm"), F.col("step_no").cast("int").alias("step_no"), "step", "users",
        ratio("users", "_first", 100.0).alias("pct_of_first"),
        F.when(F.col("step_no") > 1, ratio("users", "_prev", 100.0)).alias("pct_of_previous"),
    )


def funnel_by_cohort(log: DataFrame, arm: str = "group", attribute: str = "risk_level",
                     values: Sequence[str] = RISK_LEVELS, first_step: str = FUNNEL_STEPS[0],
                     last_step: str = FUNNEL_STEPS[-1], event: str = "event_name", user: str = "user_id") -> DataFrame:
    """Last-step reach over first-step reach for overlapping cohorts within each arm.

    The cohort of a value is the users with any row in the arm carrying it; cohorts overlap. One
    aggregation per (arm, user) gives all membership and step flags.
    """
    flags = log.groupBy(arm, user).agg(
        *[F.max(F.col(attribute) == F.lit(v)).alias(f"_in{i}") for i, v in enumerate(values)],
        F.max(F.col(event) == F.lit(first_step)).alias("_first"),
        F.max(F.col(event) == F.lit(last_step)).alias("_last"),
    )
    stacked = flags.select(arm, "_first", "_last", F.inline(F.array(*[
        F.struct(F.lit(v).alias("risk_level"), F.coalesce(F.col(f"_in{i}"), F.lit(False)).alias("_member"))
        for i, v in enumerate(values)])))
    per = stacked.groupBy(arm, "risk_level").agg(
        F.count_if(F.col("_member") & F.col("_first")).alias("first_step_users"),
        F.count_if(F.col("_member") & F.col("_last")).alias("second_deposit_users"),
    )
    return per.select(F.col(arm).alias("arm"), "risk_level", "first_step_users", "second_deposit_users",
                      ratio("second_deposit_users", "first_step_users", 100.0).alias("second_deposit_pct"))


def first_touch_conversion(log: DataFrame, touch: str = "asset_purchase", attribute: str = "risk_level",
                           goal: str = "second_deposit", event: str = "event_name", time: str = "event_ts",
                           user: str = "user_id") -> DataFrame:
    """Conversion to ``goal`` by the attribute of each user's first ``touch`` event.

    The first touch is the earliest by time among touches with a known attribute; ties take the
    smallest attribute. The goal may come before or after the touch. Users whose touches all lack
    the attribute are dropped.
    """
    is_touch = (F.col(event) == F.lit(touch)) & F.col(attribute).isNotNull()
    per_user = log.groupBy(user).agg(
        F.min(F.when(is_touch, F.struct(F.col(time), F.col(attribute)))).alias("_first"),
        F.max(F.col(event) == F.lit(goal)).alias("_goal"),
    ).where(F.col("_first").isNotNull())
    per = per_user.groupBy(F.col(f"_first.{attribute}").alias(attribute)).agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("_goal")).alias("with_second_deposit"))
    return per.select(attribute, "buyers", "with_second_deposit",
                      ratio("with_second_deposit", "buyers").alias("conversion"))


# Conversions reported for the experiment: (base event, goal event).
CONVERSION_PAIRS = (("registration", "first_deposit"), ("first_deposit", "second_deposit"))


def step_conversion(log: DataFrame, pairs: Sequence[tuple[str, str]] = CONVERSION_PAIRS, arm: str = "group",
                    event: str = "event_name", user: str = "user_id") -> DataFrame:
    """Share of each arm's base-event users who also have the goal event.

    ``base_users`` counts users with a base row in the arm; ``converted`` those with a goal row in
    the arm who have a base row anywhere in the log. No time order is required.
    Output: ``base_event, goal_event, arm, base_users, converted, rate``.
    """
    events = sorted({e for pair in pairs for e in pair})
    per_arm = log.groupBy(arm, user).agg(*[F.max(F.col(event) == F.lit(e)).alias(f"_e{i}") for i, e in enumerate(events)])
    anywhere = log.where(F.col(event).isin(events)).groupBy(user).agg(
        *[F.max(F.col(event) == F.lit(e)).alias(f"_a{i}") for i, e in enumerate(events)])
    flags = per_arm.join(anywhere, user, "left")
    stacked = flags.select(arm, F.inline(F.array(*[
        F.struct(F.lit(b).alias("base_event"), F.lit(g).alias("goal_event"),
                 F.coalesce(F.col(f"_e{events.index(b)}"), F.lit(False)).alias("_base"),
                 (F.coalesce(F.col(f"_e{events.index(g)}"), F.lit(False))
                  & F.coalesce(F.col(f"_a{events.index(b)}"), F.lit(False))).alias("_conv"))
        for b, g in pairs])))
    per = stacked.groupBy("base_event", "goal_event", arm).agg(
        F.count_if("_base").alias("base_users"), F.count_if("_conv").alias("converted"))
    return per.select("base_event", "goal_event", F.col(arm).alias("arm"), "base_users", "converted",
                      ratio("converted", "base_users").alias("rate"))


def cumulative_conversion(log: DataFrame, pairs: Sequence[tuple[str, str]] = CONVERSION_PAIRS, arm: str = "group",
                          event: str = "event_name", user: str = "user_id", time: str = "event_ts") -> DataFrame:
    """:func:`step_conversion` on the data to date, for every observed date and each arm seen by then.

    A user joins the base on the first date of a base row in the arm, and the converted on the first
    date by which the arm has a goal row and any arm a base row. New users are counted per date and
    added up, so the log is read once and not once per date.
    """
    day = F.to_date(time)
    events = sorted({e for pair in pairs for e in pair})
    firsts = [F.min(F.when(F.col(event) == F.lit(e), day)) for e in events]
    per_arm = log.groupBy(arm, user).agg(*[first.alias(f"_e{i}") for i, first in enumerate(firsts)])
    anywhere = log.where(F.col(event).isin(events)).groupBy(user).agg(
        *[first.alias(f"_a{i}") for i, first in enumerate(firsts)])
    joined = per_arm.join(anywhere, user, "left")
    changes = joined.select(arm, F.inline(F.array(*[
        F.struct(F.lit(b).alias("base_event"), F.lit(g).alias("goal_event"), when.alias("event_date"),
                 F.lit(base).alias("_base"), F.lit(1 - base).alias("_conv"))
        for b, g in pairs for base, when in (
            (1, F.col(f"_e{events.index(b)}")),
            (0, F.when(F.col(f"_e{events.index(g)}").isNotNull() & F.col(f"_a{events.index(b)}").isNotNull(),
                       F.greatest(f"_e{events.index(g)}", f"_a{events.index(b)}"))))])))
    keys = ["base_event", "goal_event", arm, "event_date"]
    daily = changes.where(F.col("event_date").isNotNull()).groupBy(*keys).agg(
        F.sum("_base").alias("_base"), F.sum("_conv").alias("_conv"))
    # every observed date with every arm seen by then; both sides are small aggregates
    dates = log.select(day.alias("event_date")).distinct()
    starts = log.groupBy(arm).agg(F.min(day).alias("_start"))
    spine = dates.join(starts, F.col("event_date") >= F.col("_start")).select("event_date", arm, F.inline(F.array(*[
        F.struct(F.lit(b).alias("base_event"), F.lit(g).alias("goal_event")) for b, g in pairs])))
    to_date = Window.partitionBy(*keys[:3]).orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    totals = spine.join(daily, keys, "left").select(
        *keys, F.coalesce(F.sum("_base").over(to_date), F.lit(0)).alias("base_users"),
        F.coalesce(F.sum("_conv").over(to_date), F.lit(0)).alias("converted"))
    return totals.select("event_date", "base_event", "goal_event", F.col(arm).alias("arm"), "base_users", "converted",
                         ratio("converted", "base_users").alias("rate"))


def daily_arm_activity(log: DataFrame, arm: str = "group", user: str = "user_id", amount: str = "amount",
                       enrolled: str = "first_dt", event: str = "event_name") -> DataFrame:
    """New users, payers and deposit revenue per enrolment date and arm, 0 where an arm enrolled nobody.

    A payer has a first deposit anywhere in the log, whatever its arm or date.
    """
    payers = log.where(F.col(event) == F.lit("first_deposit")).select(user).distinct().withColumn("_payer", F.lit(1))
    per_user = log.groupBy(enrolled, arm, user).agg(F.sum(amount).alias("_paid"))
    activity = per_user.join(payers, user, "left").groupBy(enrolled, arm).agg(
        F.count(user).alias("new_users"), F.count("_payer").alias("payers"), F.sum("_paid").alias("revenue"))
    every = log.select(enrolled).distinct().join(log.select(arm).distinct(), F.lit(True))
    other = activity.select(F.col(enrolled).alias("_d"), F.col(arm).alias("_a"), "new_users", "payers", "revenue")
    return every.join(other, F.col(enrolled).eqNullSafe(F.col("_d")) & F.col(arm).eqNullSafe(F.col("_a")), "left").select(
        F.col(enrolled).alias("first_dt"), F.col(arm).alias("arm"), F.coalesce("new_users", F.lit(0)).alias("new_users"),
        F.coalesce("payers", F.lit(0)).alias("payers"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def proportion_adequacy(conversions: DataFrame, minimum: int = 10) -> DataFrame:
    """Whether each arm's conversion has more than ``minimum`` successes and failures (advisory)."""
    failures = F.col("base_users") - F.col("converted")
    return conversions.select(
        "base_event", "goal_event", "arm", F.col("converted").alias("successes"), failures.alias("failures"),
        ((F.col("converted") > minimum) & (failures > minimum)).alias("adequate"))


def cohort_conversion_counts(log: DataFrame, arm: str = "group", attribute: str = "risk_level",
                             values: Sequence[str] = RISK_LEVELS, base: str = "first_deposit",
                             goal: str = "second_deposit", event: str = "event_name",
                             user: str = "user_id", control: str = "control", treatment: str = "test") -> DataFrame:
    """Per cohort value: base and goal users in each arm, counted independently.

    Cohort membership is decided over the whole log (a user in any arm with the value), not per
    arm. Output: ``risk_level, n_control, n_test, k_control, k_test``.
    """
    members = log.where(F.col(attribute).isin(list(values))).groupBy(user).agg(
        *[F.max(F.col(attribute) == F.lit(v)).alias(f"_in{i}") for i, v in enumerate(values)])
    per_arm = log.where(F.col(event).isin([base, goal])).groupBy(arm, user).agg(
        F.max(F.col(event) == F.lit(base)).alias("_base"), F.max(F.col(event) == F.lit(goal)).alias("_goal"))
    joined = per_arm.join(members, user, "inner")
    stacked = joined.select(arm, "_base", "_goal", F.inline(F.array(*[
        F.struct(F.lit(v).alias("risk_level"), F.coalesce(F.col(f"_in{i}"), F.lit(False)).alias("_member"))
        for i, v in enumerate(values)]))).where(F.col("_member"))
    is_c, is_t = F.col(arm) == F.lit(control), F.col(arm) == F.lit(treatment)
    return stacked.groupBy("risk_level").agg(
        F.count_if(is_c & F.col("_base")).alias("n_control"), F.count_if(is_t & F.col("_base")).alias("n_test"),
        F.count_if(is_c & F.col("_goal")).alias("k_control"), F.count_if(is_t & F.col("_goal")).alias("k_test"),
    )
