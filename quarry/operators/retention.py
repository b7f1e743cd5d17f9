"""Retention of new users, week by week after they start."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.expressions import ratio
from quarry.session import materialize, single_row


def weekly_retention(log: DataFrame, user: str = "user_id", first: str = "first_dt", time: str = "event_ts") -> DataFrame:
    """Users of each starting week and how many of them are active in each later week.

    A user starts on their earliest ``first`` date, and their week ``k`` is the seven days from ``7 k`` days
    later. A week counts only users for whom it ends on or before the last date of the log. Rows dated
    before a user's start count for no week.
    Output: ``cohort_week`` (a Monday), ``week_no``, ``users``, ``active_users``, ``retention``.
    """
    per_user = log.groupBy(user).agg(F.min(first).alias("start"), F.collect_set(F.to_date(time)).alias("dates"))
    weeks = F.array_distinct(F.transform("dates", lambda day: F.floor(F.date_diff(day, "start") / 7).cast("int")))
    active_weeks = F.filter(weeks, lambda week: week >= 0)
    # one row per starting date and week, and one without a week that counts the date's users
    counts = materialize(
        per_user.select("start", F.array_max("dates").alias("last"),
                        F.explode(F.concat(F.array(F.lit(None).cast("int")), active_weeks)).alias("week_no"))
        .groupBy("start", "week_no").agg(F.count(F.lit(1)).alias("n"), F.max("last").alias("last")))
    last = single_row(counts.agg(F.max("last")))[0]
    full_weeks = F.floor((F.date_diff(F.lit(last), "start") + 1) / 7).cast("int")
    judged = (counts.where(F.col("week_no").isNull()).where(full_weeks > 0)
              .select("start", F.col("n").alias("users"), F.explode(F.sequence(F.lit(0), full_weeks - 1)).alias("week_no")))
    active = counts.where(F.col("week_no").isNotNull()).select("start", "week_no", F.col("n").alias("active"))
    totals = judged.join(active, ["start", "week_no"], "left").groupBy(
        F.trunc("start", "week").alias("cohort_week"), "week_no").agg(
        F.sum("users").alias("users"), F.coalesce(F.sum("active"), F.lit(0)).alias("active_users"))
    return totals.withColumn("retention", ratio("active_users", "users"))
