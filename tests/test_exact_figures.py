"""Hand-worked figures of ratios, lifts and tests to date, and jobs that go on where they stopped."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile

from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of
from quarry.functions.expressions import ratio, round_half_even, round_half_up
from quarry.operators import funnels, revenue
from quarry.plans import rides as ride_jobs
from quarry.plans.experiment import scorecard_frame
from quarry.sources.tables import SCHEMAS
from quarry.streaming import new_users, trip_mart

DAY = dt.datetime(2025, 6, 9, 12)


def _log(spark, rows):
    """An experiment log from (user, arm, event, day, amount)."""
    full = [(u, "BR", "web", DAY, DAY.date(), DAY + dt.timedelta(days=day), event, amount, None, None,
             "onboarding_redesign_q2", arm) for u, arm, event, day, amount in rows]
    return spark.createDataFrame(full, SCHEMAS["experiment_events"])


def test_shares_on_the_edge_round_as_exact_shares_do(spark):
    row = spark.range(1).select(round_half_up(ratio(F.lit(23), F.lit(160), 100.0), 2).alias("up"),
                                round_half_even(ratio(F.lit(23), F.lit(80), 100.0), 1).alias("even")).first()
    assert (row["up"], row["even"]) == (14.38, 28.8)


def test_a_log_without_payers_keeps_all_metrics(spark):
    log = _log(spark, [(f"u{i}", arm, "registration", 0, None) for i in range(4) for arm in ("control", "test")])
    rows = {r["metric"]: r for r in scorecard_frame(log).collect()}
    assert len(rows) == 4 and rows["arppu"]["control"] is None and rows["arppu"]["p_value"] is None
    assert rows["arpu"]["control"] == 0.0


def test_equal_totals_have_no_test_result(spark):
    log = _log(spark, [(f"{arm}{i}", arm, "first_deposit", i % 3, 33.3) for i in range(30) for arm in ("control", "test")])
    rows = revenue.cumulative_ttest(log).collect()
    assert len(rows) == 3 and all(r["t"] is None and r["p_value"] is None for r in rows)


def test_conversion_to_date_counts_each_user_from_the_day_they_qualify(spark):
    log = _log(spark, [("a", "test", "first_deposit", 0, 5.0), ("a", "test", "registration", 1, None),
                       ("b", "test", "registration", 0, None), ("b", "test", "registration", 2, None),
                       ("c", "control", "registration", 2, None)])
    rows = funnels.cumulative_conversion(log, [("registration", "first_deposit")]).collect()
    got = {((r["event_date"] - DAY.date()).days, r["arm"]): (r["base_users"], r["converted"], r["rate"]) for r in rows}
    assert got == {(0, "test"): (1, 0, 0.0), (1, "test"): (2, 1, 0.5), (2, "test"): (2, 1, 0.5), (2, "control"): (1, 0, 0.0)}


def test_activity_has_a_row_for_an_arm_that_enrolled_nobody(spark):
    log = _log(spark, [("a", "test", "first_deposit", 0, 5.0), ("a", "test", "first_deposit", 0, 5.0), ("b", "control", "app_open", 0, None)])
    log = log.withColumn("first_dt", F.when(F.col("user_id") == "b", F.date_add("first_dt", 1)).otherwise(F.col("first_dt")))
    got = {((r["first_dt"] - DAY.date()).days, r["arm"]): r[2:] for r in funnels.daily_arm_activity(log).collect()}
    assert got == {(0, "test"): (1, 1, 10.0), (1, "control"): (1, 0, 0.0), (0, "control"): (0, 0, 0.0), (1, "test"): (0, 0, 0.0)}


def test_merging_keeps_stored_rides_whatever_the_form_of_the_path(spark, sf001):
    feed = spark.read.schema(SCHEMAS["rides"]).parquet(f"{sf001}/rides.parquet")
    first, second = (feed.where(F.pmod(F.hash("ride_id"), 2) == half) for half in (0, 1))
    counts = []
    for prefix in ("", "file:", "file://"):
        root = prefix + tempfile.mkdtemp(prefix="quarry-paths-")
        for batch in (first, second):
            trip_mart.merge_batch(spark, batch, f"{root}/state", f"{root}/mart")
        counts.append(trip_mart.read_mart(spark, f"{root}/mart").agg(F.sum("rides")).first()[0])
    assert counts == [feed.select("ride_id").distinct().count()] * 3


def test_jobs_called_again_take_up_what_has_arrived(spark, sf001):
    live = tempfile.mkdtemp(prefix="quarry-live-")
    feed = spark.read.schema(SCHEMAS["rides"]).parquet(f"{sf001}/rides.parquet")
    events = spark.read.schema(SCHEMAS["app_events"]).parquet(f"{sf001}/app_events.parquet").limit(3000)
    events.write.parquet(f"{live}/app_events.parquet")
    for half in (0, 1):
        feed.where(F.pmod(F.hash("updated_ts"), 2) == half).write.mode("append").parquet(f"{live}/rides.parquet")
        streamed = trip_mart.daily_trip_mart_stream(spark, live)
        batch = ride_jobs.daily_trip_mart(spark, live)
        assert_same_rows(rows_of(streamed.toPandas()), rows_of(batch.toPandas()))
    assert ride_jobs.ride_current_state(spark, live).count() == feed.select("ride_id").distinct().count()
    first = rows_of(new_users.new_users_stream(spark, live).toPandas())
    assert_same_rows(rows_of(new_users.new_users_stream(spark, live).toPandas()), first)
    shutil.rmtree(live)
