"""Scores of first depositors: labels by hand, held-out quality, and no look into a user's own future."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators import scoring
from quarry.plans.history import second_deposit_score

T0 = dt.datetime(2025, 6, 1, 12, 0)
SCHEMA = ("user_id string, country_code string, platform string, event_ts timestamp_ntz, event_name string, "
          "amount double")


def _rows(user, *events):
    return [(user, "RU", "ios", T0 + dt.timedelta(hours=hours), name, 5.0) for hours, name in events]


def test_returned_within_a_week(spark):
    rows = (_rows("soon", (0, "first_deposit"), (168, "second_deposit")) + _rows("late", (0, "first_deposit"), (169, "second_deposit"))
            + _rows("before", (5, "first_deposit"), (2, "second_deposit")) + _rows("open", (100, "first_deposit"), (110, "second_deposit"))
            + _rows("none", (0, "app_open"), (200, "app_open")))
    got = {r["user_id"]: r["returned"] for r in scoring.first_depositors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"soon": True, "late": False, "before": False, "open": None}


def test_own_later_rows_leave_the_score_alone(spark):
    rows = [row for i in range(60) for row in _rows(
        f"u{i}", (0, "first_deposit"), *([(5 + i % 7, "second_deposit")] if i % 3 else []), (400, "app_open"))]
    changed = [row for row in rows if row[0] != "u1" or row[4] != "second_deposit"]
    before, after = ({r["user_id"]: r["score"] for r in scoring.score_first_depositors(
        scoring.first_depositors(spark.createDataFrame(own, SCHEMA))).collect()} for own in (rows, changed))
    assert before["u1"] == pytest.approx(after["u1"], abs=1e-9) and before != after


def test_scores_are_calibrated(spark, data_root):
    scored = second_deposit_score(spark, f"{data_root}/sf0.1").cache()
    assert scored.where("score is null or score < 0 or score > 1").isEmpty()
    known = scored.where("returned is not null").withColumn("y", F.col("returned").cast("double"))
    r = known.agg(F.avg((F.col("score") - F.col("y")) ** 2).alias("error"), F.avg("y").alias("share"), F.avg("score").alias("mean")).first()
    assert r["error"] <= 1.02 * r["share"] * (1 - r["share"]) and abs(r["mean"] - r["share"]) < 0.03


def test_a_log_without_deposits(spark):
    log = spark.createDataFrame(_rows("u", (0, "app_open")), SCHEMA)
    assert scoring.score_first_depositors(scoring.first_depositors(log)).count() == 0
    assert scoring.first_depositors(log.limit(0)).count() == 0
