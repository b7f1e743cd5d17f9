"""The chance that a first depositor makes a second deposit within a week.

Users are split in two halves by a hash. A model is fitted on each half and scores the other, so that what users
do after their first deposit never affects their own score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.expressions import hours_between
from quarry.session import run_folder, single_row

WITHIN_HOURS = 168
CATEGORIES = ("country_code", "platform")
NUMBERS = ("log_amount", "log_hours", "log_events", "bought_asset")


def first_depositors(log: DataFrame, within_hours: int = WITHIN_HOURS) -> DataFrame:
    """One row per user with a first deposit: its time, whether a second one followed within ``within_hours``, and
    what was known of the user by then.

    ``returned`` is NULL where the log ends too early to tell.
    """
    kind, at = F.col("event_name"), F.col("event_ts")
    firsts = log.where(kind == "first_deposit").groupBy("user_id").agg(
        F.min(F.struct("event_ts", *CATEGORIES)).alias("first")).select(
        "user_id", F.col("first.event_ts").alias("first_deposit_ts"),
        *[F.col(f"first.{name}").alias(f"_{name}") for name in CATEGORIES])
    known = at <= F.col("first_deposit_ts")
    limit = F.col("first_deposit_ts") + F.make_dt_interval(hours=F.lit(within_hours))
    users = log.join(firsts, "user_id").groupBy("user_id", "first_deposit_ts", *[f"_{name}" for name in CATEGORIES]).agg(
        F.max(F.when((kind == "first_deposit") & (at == F.col("first_deposit_ts")), F.col("amount"))).alias("amount"),
        F.min(F.when(known, at)).alias("start"), F.count_if(known).alias("events"),
        F.max((known & (kind == "asset_purchase")).cast("double")).alias("bought_asset"),
        F.coalesce(F.max((kind == "second_deposit") & ~known & (at <= limit)), F.lit(False)).alias("returned"))
    last = single_row(log.agg(F.max("event_ts").cast("string")))[0]
    return users.select(
        "user_id", "first_deposit_ts", F.when(F.lit(last).cast("timestamp_ntz") >= limit, F.col("returned")).alias("returned"),
        *[F.coalesce(f"_{name}", F.lit("")).alias(name) for name in CATEGORIES], "bought_asset",
        F.log1p(F.greatest(F.coalesce("amount", F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        F.log1p(hours_between("start", "first_deposit_ts")).alias("log_hours"), F.log1p("events").alias("log_events"))


def fit(users: DataFrame) -> PipelineModel | None:
    """A logistic model of ``returned``; None if the users with a known outcome all had the same one."""
    known = users.where(F.col("returned").isNotNull()).withColumn("label", F.col("returned").cast("double"))
    if known.select("label").distinct().count() < 2:
        return None
    coded = [f"{name}_code" for name in CATEGORIES]
    vectors = [f"{name}_vector" for name in CATEGORIES]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORIES), outputCols=coded, handleInvalid="keep"),
        OneHotEncoder(inputCols=coded, outputCols=vectors, handleInvalid="keep"),
        VectorAssembler(inputCols=[*vectors, *NUMBERS], outputCol="features"),
        LogisticRegression(regParam=1e-4, maxIter=50),
    ]).fit(known)


def score(users: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``users`` with their ``score``, 0 to 1; 0.5 where there was nothing to learn from."""
    if model is None:
        return users.withColumn("score", F.lit(0.5))
    return model.transform(users).select(*users.columns, vector_to_array("probability")[1].alias("score"))


def score_first_depositors(users: DataFrame) -> DataFrame:
    """Score every first depositor by the model of the other half.

    Both models are saved in the work folder. ``PipelineModel.load`` reads one back, and :func:`score` then
    scores new users with it.
    """
    half = F.pmod(F.xxhash64("user_id"), F.lit(2))
    scored = []
    for own in (0, 1):
        model = fit(users.where(half != own))
        if model is not None:
            model.save(run_folder(users.sparkSession, f"second-deposit-model-{own}"))
        scored.append(score(users.where(half == own), model))
    return scored[0].unionByName(scored[1]).select("user_id", "first_deposit_ts", "returned", "score")
