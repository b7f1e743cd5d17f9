"""Bootstrap and sketch jobs, checked against brute force and their error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators import bootstrap
from quarry.plans import experiment, history, rides
from quarry.sources.tables import read_table


def _payer_totals(spark, data_dir):
    log = read_table(spark, data_dir, "experiment_events").where(F.col("ab_test") == experiment.EXPERIMENT)
    return experiment._positive_payer_totals(log)


def test_replicates_equal_numpy_on_the_drawn_ranks(spark, sf001):
    totals = _payer_totals(spark, sf001)
    users = totals.toPandas().sort_values(["total", "user_id"])
    sizes = totals.groupBy("arm").agg(F.count("*").alias("_n"))
    ranks = bootstrap.resampled_ranks(sizes, "arm", bootstrap.QUARTILES, 50, 42).toPandas()
    reps = bootstrap.bootstrap_replicates(totals, replicates=50, seed=42).toPandas().set_index(["replicate", "quantile"])
    assert len(reps) == 150
    for row in ranks.itertuples():
        values = users[users.arm == row.arm]["total"].to_numpy()
        want = values[row.low] + row.part * (values[row.high] - values[row.low])
        assert np.isclose(reps.loc[(row.replicate, row.quantile), row.arm], want, rtol=1e-12)


def test_replicates_do_not_depend_on_partitioning(spark, sf001):
    totals = _payer_totals(spark, sf001)
    a = bootstrap.bootstrap_replicates(totals, replicates=20).toPandas().sort_values(["replicate", "quantile"])
    b = bootstrap.bootstrap_replicates(totals.repartition(5), replicates=20).toPandas().sort_values(["replicate", "quantile"])
    pd.testing.assert_frame_equal(a.reset_index(drop=True), b.reset_index(drop=True))


def test_interval_close_to_a_large_bootstrap(spark, sf001):
    totals = _payer_totals(spark, sf001).toPandas()
    got = experiment.bootstrap_interval(spark, sf001).toPandas().set_index("quantile")
    rng = np.random.default_rng(0)
    c = totals[totals.arm == "control"]["total"].to_numpy()
    t = totals[totals.arm == "test"]["total"].to_numpy()
    n_rep = 20_000
    # The interval ends are the 2.5% and 97.5% points of 1000 replicates. Quantile differences of
    # a few hundred payers take lumpy values, so the ends are compared by their rank in a large
    # numpy bootstrap: each must sit within four order-statistic standard errors of its level.
    for q in (25, 50, 75):
        cs = np.percentile(rng.choice(c, (n_rep, len(c))), q, axis=1)
        ts = np.percentile(rng.choice(t, (n_rep, len(t))), q, axis=1)
        diffs = ts - cs
        for level, col in ((0.025, "lo"), (0.975, "hi")):
            rank = (diffs < got.loc[q, col]).mean()
            tol = 4 * np.sqrt(level * (1 - level) / 1000)
            assert abs(rank - level) <= tol, (q, col, rank)
        assert got.loc[q, "observed_diff"] == np.percentile(t, q) - np.percentile(c, q)


@pytest.mark.parametrize("n", [1, 2, 7, 400])
def test_drawn_ranks_behave_like_those_of_real_resamples(n):
    """Single ranks, and gaps between ranks of one replicate, have the distribution of sorted draws with replacement."""
    wanted = sorted({1, (n + 1) // 2, min((n + 1) // 2 + 1, n), n})
    rng = np.random.default_rng(1)
    direct = np.array([bootstrap.draw_ranks(n, wanted, rng) for _ in range(20_000)])
    real = np.sort(rng.integers(0, n, (20_000, n)), axis=1)[:, np.array(wanted) - 1]
    for a, b in [(direct, real), (np.diff(direct), np.diff(real))]:
        for one, other in zip(a.T, b.T):
            values = np.union1d(one, other)
            apart = np.searchsorted(np.sort(one), values, "right") - np.searchsorted(np.sort(other), values, "right")
            assert np.abs(apart).max() / 20_000 < 0.02


def test_an_arm_with_one_common_total_and_an_empty_arm(spark):
    totals = spark.createDataFrame([("control", f"c{i}", 5.0) for i in range(90)] + [("test", "t", 7.0)],
                                   "arm string, user_id string, total double")
    got = bootstrap.bootstrap_replicates(totals, replicates=20).toPandas()
    assert len(got) == 60 and set(got["diff"]) == {2.0}
    assert bootstrap.bootstrap_replicates(totals.where("arm = 'test'"), replicates=20).count() == 0


def test_approx_quantiles_within_rank_bound(spark, sf001):
    got = history.approx_deposit_quantiles(spark, sf001).toPandas().set_index("country_code")
    events = read_table(spark, sf001, "app_events").where(F.col("amount").isNotNull()).select("country_code", "amount").toPandas()
    for country, grp in events.groupby("country_code"):
        xs = np.sort(grp["amount"].to_numpy())
        n = len(xs)
        assert got.loc[country, "n"] == n
        for p, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            target = int(np.ceil(p * n))
            v = got.loc[country, col]
            ranks = np.nonzero(xs == v)[0] + 1
            assert len(ranks) > 0
            assert np.min(np.abs(ranks - target)) <= 0.01 * n


def test_approx_riders_within_bound(spark, sf001):
    got = rides.approx_daily_riders(spark, sf001).toPandas()
    feed = read_table(spark, sf001, "rides").select(F.to_date("order_ts").alias("order_date"), "city", "rider_id").toPandas()
    exact = feed.groupby(["order_date", "city"]).agg(rows=("rider_id", "size"), riders=("rider_id", "nunique")).reset_index()
    merged = got.merge(exact, on=["order_date", "city"], suffixes=("", "_exact"))
    assert len(merged) == len(exact) == len(got)
    assert (merged["rows"] == merged["rows_exact"]).all()
    err = (merged["riders"] - merged["riders_exact"]).abs()
    ok = (err <= 0.05 * merged["riders_exact"]) | ((merged["riders_exact"] < 40) & (err <= 2))
    assert ok.all()
