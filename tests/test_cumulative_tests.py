"""Day-by-day significance: the last day equals the plain test, whatever the size of the totals."""

from __future__ import annotations

import datetime
import math

import pytest

from quarry.operators import experiments, revenue

DAY = datetime.datetime(2025, 6, 9)


def _log(spark, deposits):
    """``deposits``: (arm, user, day, amount)."""
    return spark.createDataFrame([(arm, user, DAY + datetime.timedelta(days=day), amount) for arm, user, day, amount in deposits],
                                 "`group` string, user_id string, event_ts timestamp_ntz, amount double")


def _plain(log):
    moments = experiments.sample_moments(revenue.user_totals(log, by=["group"]), "total", "group", "control", "test")
    return experiments.student_ttest(moments, "less").first()


@pytest.mark.parametrize("level", [0.0, 1e6, 1e9])
def test_last_day_equals_the_plain_test(spark, rng, level):
    deposits = []
    for arm, more in (("control", 0.0), ("test", 1.0)):
        for i in range(400):
            parts = sorted(rng.sample(range(6), rng.randint(1, 3)))
            deposits += [(arm, f"{arm}{i}", day, (level + more + rng.random()) / len(parts)) for day in parts]
    log = _log(spark, deposits)
    last, plain = revenue.cumulative_ttest(log).orderBy("event_date").collect()[-1], _plain(log)
    assert (last["n_a"], last["n_b"]) == (400, 400)
    assert math.isclose(last["t"], plain["t"], rel_tol=1e-6) and plain["t"] < -10


def test_every_day_equals_the_plain_test_on_the_log_so_far(spark, rng):
    log = _log(spark, [(rng.choice(["control", "test"]), f"u{rng.randint(0, 60)}", rng.randint(0, 9), rng.choice([None, rng.random() * 9]))
                       for _ in range(400)])
    for row in revenue.cumulative_ttest(log).collect():
        plain = _plain(log.filter(log["event_ts"] < row["event_date"] + datetime.timedelta(days=1)))
        assert (row["n_a"], row["n_b"]) == (plain["n_a"], plain["n_b"])
        assert row["t"] == pytest.approx(plain["t"]) and row["p_value"] == pytest.approx(plain["p_value"])


def test_equal_totals_have_no_test(spark):
    deposits = [(arm, f"{arm}{i}", i % 3, 0.1) for arm in ("control", "test") for i in range(30)]
    assert revenue.cumulative_ttest(_log(spark, deposits)).orderBy("event_date").collect()[-1]["t"] is None
    assert revenue.cumulative_ttest(_log(spark, [("test", "a", 0, 1.0)])).first()["t"] is None
