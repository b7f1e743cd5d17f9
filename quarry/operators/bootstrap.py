"""A reproducible, distributed bootstrap of quantile differences between two arms.

Each replicate resamples every arm's ``n`` users ``n`` times with replacement and takes quantiles of the result. A
quantile depends on one or two order statistics alone, and which user supplies them can be drawn directly:
the k-th smallest of ``n`` uniform draws is a ratio of gamma variables, and times ``n`` it is that user's rank. All
ranks of a replicate are drawn together, so they are related as in a real resample. The users are then sorted once and
the drawn ranks looked up, whatever the number of replicates; no draw of a single user is ever made.

Every replicate has a random stream of its own, seeded by (seed, replicate, arm), so a rerun, a retried task or another
partitioning gives the same replicates.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.quantiles import exact_quantiles
from quarry.session import materialize

QUARTILES = (0.25, 0.5, 0.75)


def index_within(df: DataFrame, key: str, *order: str) -> DataFrame:
    """Number the rows of each ``key`` group 0..n-1 in ``order``, and add the group size ``_n``.

    The rows are range-partitioned by (key, order), so a large group spans many tasks and the
    partitions follow the global order. Rows are numbered inside each (group, partition) slice and
    offset by the sizes of the slices before it; only the small table of slice sizes is ordered
    per group. The numbering is the rank by ``order``, whatever the input's partitioning, and the
    result is checkpointed so that every later use sees the same numbers.
    """
    tagged = df.repartitionByRange(key, *order).withColumn("_pid", F.spark_partition_id())
    within = tagged.withColumn("_rn", F.row_number().over(Window.partitionBy(key, "_pid").orderBy(*order)) - 1)
    sizes = within.groupBy(key, "_pid").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key, "_pid", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
                           F.sum("_c").over(Window.partitionBy(key)).alias("_n"))
    numbered = within.join(F.broadcast(offsets), [key, "_pid"], "inner") \
        .withColumn("_idx", (F.col("_off") + F.col("_rn")).cast("long")).drop("_pid", "_rn", "_off")
    return materialize(numbered)


def draw_ranks(n: int, order_statistics: Sequence[int], rng: np.random.Generator) -> np.ndarray:
    """The ranks (0..n-1) of the users that are the given order statistics (1..n, rising) of one resample.

    The gaps between order statistics of uniform draws behave like gamma variables over their sum.
    """
    gaps = rng.gamma(np.diff([0, *order_statistics, n + 1]))
    reached = np.cumsum(gaps)
    return np.minimum(reached[:-1] / reached[-1] * n, n - 1).astype(np.int64)


def resampled_ranks(sizes: DataFrame, arm: str, probs: Sequence[float], replicates: int, seed: int) -> DataFrame:
    """(replicate, arm, quantile, low, high, part): the ranks between which each replicate's quantile lies.

    ``sizes`` has each arm's number of users as ``_n``. The quantile interpolates at rank ``p(n-1)``: it is
    the value at rank ``low`` plus ``part`` of the way to that at ``high``.
    """

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for replicate, name, n in batch.itertuples(index=False):
                places = [p * (n - 1) for p in probs]
                wanted = sorted({k for place in places for k in (math.floor(place) + 1, min(math.floor(place) + 2, n))})
                rng = np.random.default_rng([seed, replicate, zlib.crc32(name.encode())])
                ranks = dict(zip(wanted, draw_ranks(n, wanted, rng).tolist()))
                rows += [(replicate, name, round(100 * p), ranks[math.floor(place) + 1], ranks[min(math.floor(place) + 2, n)],
                          place - math.floor(place)) for p, place in zip(probs, places)]
            yield pd.DataFrame(rows, columns=["replicate", arm, "quantile", "low", "high", "part"])

    each = sizes.select(F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate"), F.col(arm).cast("string"), "_n")
    return each.mapInPandas(draw, f"replicate int, `{arm}` string, quantile int, low long, high long, part double")


def bootstrap_replicates(totals: DataFrame, arm: str = "arm", user: str = "user_id",
                         probs: Sequence[float] = QUARTILES, replicates: int = 1000, seed: int = 42,
                         control: str = "control", treatment: str = "test") -> DataFrame:
    """Per replicate and quantile: the treatment quantile minus the control quantile of ``total``.

    ``totals`` has one row per (arm, user). Without users in one of the arms there are no rows.
    Output: ``replicate, quantile, control, test, diff`` with ``quantile`` in percent.
    """
    base = totals.where(F.col(arm).isin(control, treatment) & F.col("total").isNotNull())
    # the user breaks ties, so that a very common total is spread over tasks too
    sorted_users = index_within(base.select(arm, user, F.col("total").cast("double").alias("_x")), arm, "_x", user)
    sizes = sorted_users.groupBy(arm).agg(F.max("_n").alias("_n"))
    drawn = materialize(resampled_ranks(sizes, arm, probs, replicates, seed))
    ends = drawn.select("replicate", arm, "quantile", F.inline(F.array(
        F.struct(F.col("low").alias("_idx"), (1 - F.col("part")).alias("share")),
        F.struct(F.col("high").alias("_idx"), F.col("part").alias("share")))))
    # two rows for each replicate, arm and quantile, however many users there are
    values = sorted_users.select(arm, "_idx", "_x").join(F.broadcast(ends), [arm, "_idx"])
    low, high = F.min("_x"), F.max("_x")
    found = values.groupBy("replicate", "quantile", arm).agg(
        (low + (high - low) * F.max_by("share", F.struct("_x", "_idx"))).alias("_value"))
    wide = found.groupBy("replicate", "quantile").agg(
        F.max(F.when(F.col(arm) == F.lit(control), F.col("_value"))).alias("control"),
        F.max(F.when(F.col(arm) == F.lit(treatment), F.col("_value"))).alias("test"),
    ).where(F.col("control").isNotNull() & F.col("test").isNotNull())
    return wide.select("replicate", "quantile", "control", "test", (F.col("test") - F.col("control")).alias("diff"))


def observed_differences(totals: DataFrame, arm: str = "arm", probs: Sequence[float] = QUARTILES,
                         control: str = "control", treatment: str = "test") -> DataFrame:
    """Treatment minus control of each exact interpolated quantile of ``total``."""
    names = [f"_v{i}" for i in range(len(probs))]
    q = exact_quantiles(totals.where(F.col(arm).isin(control, treatment)), "total", probs, by=[arm], names=names)
    stacked = q.select(arm, F.inline(F.array(*[
        F.struct(F.lit(int(round(p * 100))).alias("quantile"), F.col(nm).alias("_value"))
        for p, nm in zip(probs, names)])))
    wide = stacked.groupBy("quantile").agg(
        F.max(F.when(F.col(arm) == F.lit(control), F.col("_value"))).alias("_c"),
        F.max(F.when(F.col(arm) == F.lit(treatment), F.col("_value"))).alias("_t"))
    return wide.select(F.col("quantile").cast("int"), (F.col("_t") - F.col("_c")).alias("observed_diff"))


def bootstrap_interval(replicates: DataFrame, observed: DataFrame, level: float = 0.95) -> DataFrame:
    """Percentile interval of the replicate differences per quantile, and whether it excludes 0."""
    tail = (1.0 - level) / 2.0
    ci = exact_quantiles(replicates, "diff", [tail, 1.0 - tail], by=["quantile"], names=["lo", "hi"]).drop("n")
    out = observed.join(ci, "quantile", "left")
    return out.select("quantile", "observed_diff", "lo", "hi",
                      ((F.col("lo") > 0) | (F.col("hi") < 0)).alias("significant")).orderBy("quantile")
