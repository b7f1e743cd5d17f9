"""Whether prices and areas of flats differ between calendar months by more than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.stats import chi2_sf
from quarry.session import materialize

MONTHS = range(1, 13)
SIDES = {"published": True, "removed": False}
MEASURES = ("price_per_m2", "total_area")


def _with_mean_ranks(counts: DataFrame, groups: list[str]) -> DataFrame:
    """``counts`` (one row per group and value, ``n`` times each) with ``rank``, equal values sharing their mean rank.

    The values are dealt out in ranges, so each task orders one range only and adds what lies before it.
    """
    dealt = materialize(counts.repartitionByRange(*groups, "value").withColumn("_part", F.spark_partition_id()))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(*groups, "_part").agg(F.sum("n").alias("_n")).select(
        *groups, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*groups, "_part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    up_to = F.col("_offset") + F.sum("n").over(within)
    return dealt.join(offsets, [*groups, "_part"]).withColumn("rank", up_to - (F.col("n") - 1) / 2).drop("_part", "_offset")


def seasonal_price_test(events: DataFrame, level: float = 0.05) -> DataFrame:
    """Kruskal-Wallis test of the months' prices per square metre and areas, for publications and removals.

    ``events`` comes from :func:`quarry.operators.market.month_events`. ``effect`` is the share of the ranks'
    variation that the months explain. Without two months or two different values there is no test, and
    its columns are NULL. Output: ``side, measure, n, df, h, p_value, effect, significant``, always four rows.
    """
    groups = ["side", "measure"]
    side = F.when(F.col("_pub"), F.lit("published")).otherwise(F.lit("removed"))
    values = events.select(side.alias("side"), "month", F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(name).cast("double").alias("value")) for name in MEASURES])))
    counts = values.where(F.col("value").isNotNull()).groupBy(*groups, "value").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("month") == m).alias(f"c{m}") for m in MONTHS])
    ties = F.col("n").cast("double")
    sums = _with_mean_ranks(counts, groups).groupBy(*groups).agg(
        F.sum("n").alias("n"), F.sum(ties * ties * ties - ties).alias("ties"),
        *[F.sum(f"c{m}").alias(f"c{m}") for m in MONTHS],
        *[F.sum(F.col(f"c{m}") * F.col("rank")).alias(f"r{m}") for m in MONTHS])
    every = events.sparkSession.createDataFrame([(s, m) for s in SIDES for m in MEASURES], "side string, measure string")
    n = F.col("n").cast("double")
    present = sum((F.when(F.col(f"c{m}") > 0, 1).otherwise(0) for m in MONTHS), F.lit(0))
    # each month's mean rank against the mean of all ranks
    apart = sum((F.when(F.col(f"c{m}") > 0, F.col(f"c{m}") * F.pow(F.col(f"r{m}") / F.col(f"c{m}") - (n + 1) / 2, F.lit(2.0)))
                 .otherwise(0.0) for m in MONTHS), F.lit(0.0))
    untied = n * n * n - n - F.col("ties")
    h = F.when((F.col("df") >= 1) & (untied > 0), 12 * (n - 1) * apart / untied)
    return (every.join(sums, groups, "left").withColumn("n", F.coalesce("n", F.lit(0)))
            .withColumn("df", (present - 1).cast("int")).withColumn("h", h)
            .withColumn("p_value", chi2_sf("h", "df"))
            .select(*groups, "n", "df", "h", "p_value", (F.col("h") / (n - 1)).alias("effect"),
                    (F.col("p_value") < level).alias("significant")))
