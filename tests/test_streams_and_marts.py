"""Streams resume without double counting, and the marts are idempotent and order independent."""

from __future__ import annotations

import datetime
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of
from quarry.operators import rides
from quarry.plans import rides as ride_jobs
from quarry.sources.ledger import process_new_days
from quarry.sources.sinks import overwrite_partitions
from quarry.sources.tables import SCHEMAS
from quarry.streaming import new_users, trip_mart


def _split_feed(spark, src_dir, table, order_col, parts, folder):
    """Write a table as ``parts`` single parquet files of consecutive rows, ordered by ``order_col``."""
    df = spark.read.schema(SCHEMAS[table]).parquet(f"{src_dir}/{table}.parquet")
    df = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col, F.monotonically_increasing_id())))
    files = []
    for i in range(1, parts + 1):
        out = f"{folder}/part-{i}"
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(out)
        files.append(glob.glob(f"{out}/*.parquet")[0])
    return files


def _arrive(files, live_table, indexes):
    """Make staged files appear in the live table folder, as a feed delivers them."""
    os.makedirs(live_table, exist_ok=True)
    for i in indexes:
        shutil.copy(files[i], f"{live_table}/part-{i}.parquet")


def test_trip_mart_stream_resumes_and_handles_late_rows(spark, sf001):
    work = tempfile.mkdtemp(prefix="quarry-stream-")
    staged = f"{work}/staged"
    live = f"{work}/live"
    files = _split_feed(spark, sf001, "rides", "updated_ts", 4, staged)
    _arrive(files, f"{live}/rides.parquet", (0, 1))
    state, mart, ck = f"{work}/state", f"{work}/mart", f"{work}/ck"
    trip_mart.run_trip_mart_stream(spark, live, state, mart, ck, max_files_per_trigger=1)
    _arrive(files, f"{live}/rides.parquet", (2, 3))
    # A restart with the same checkpoint continues with the new files only.
    trip_mart.run_trip_mart_stream(spark, live, state, mart, ck, max_files_per_trigger=1)
    got = trip_mart.read_mart(spark, mart)
    feed = spark.read.schema(SCHEMAS["rides"]).parquet(f"{sf001}/rides.parquet")
    expected = rides.daily_trip_mart(rides.latest_change(feed)).select(*trip_mart.MART_COLUMNS)
    assert_same_rows(rows_of(got.toPandas()), rows_of(expected.toPandas()))


def test_merge_batch_is_idempotent(spark, sf001):
    work = tempfile.mkdtemp(prefix="quarry-merge-")
    feed = spark.read.schema(SCHEMAS["rides"]).parquet(f"{sf001}/rides.parquet")
    first, second = feed.randomSplit([0.5, 0.5], seed=7)
    for batch in (second, first, first):  # out of order, and one batch replayed
        trip_mart.merge_batch(spark, batch, f"{work}/state", f"{work}/mart")
    got = trip_mart.read_mart(spark, f"{work}/mart")
    expected = rides.daily_trip_mart(rides.latest_change(feed)).select(*trip_mart.MART_COLUMNS)
    assert_same_rows(rows_of(got.toPandas()), rows_of(expected.toPandas()))


def test_new_users_stream_resumes(spark, sf001):
    work = tempfile.mkdtemp(prefix="quarry-users-")
    staged, live = f"{work}/staged", f"{work}/live"
    files = _split_feed(spark, sf001, "app_events", "event_ts", 3, staged)
    _arrive(files, f"{live}/app_events.parquet", (0,))
    out, ck = f"{work}/out", f"{work}/ck"
    new_users.run_new_users_stream(spark, live, out, ck, max_files_per_trigger=1)
    _arrive(files, f"{live}/app_events.parquet", (1, 2))
    new_users.run_new_users_stream(spark, live, out, ck, max_files_per_trigger=1)
    got = new_users.read_new_users(spark, out)
    events = spark.read.schema(SCHEMAS["app_events"]).parquet(f"{sf001}/app_events.parquet")
    expected = events.groupBy("first_dt").agg(F.count_distinct("user_id").alias("users"))
    assert_same_rows(rows_of(got.toPandas()), rows_of(expected.toPandas()))


def test_current_state_ignores_feed_order_and_repeats(spark, sf001):
    feed = spark.read.schema(SCHEMAS["rides"]).parquet(f"{sf001}/rides.parquet")
    shuffled = feed.unionByName(feed).repartition(7, F.rand(3))
    a = rides.latest_change(feed).toPandas()
    b = rides.latest_change(shuffled).toPandas()
    assert_same_rows(rows_of(a), rows_of(b))
    assert len(a) == feed.select("ride_id").distinct().count()


def test_daily_refresh_replaces_only_its_day(spark, sf001):
    work = tempfile.mkdtemp(prefix="quarry-refresh-")
    feed = spark.read.schema(SCHEMAS["rides"]).parquet(f"{sf001}/rides.parquet")
    current = rides.latest_change(feed)
    mart_path = f"{work}/mart"
    overwrite_partitions(rides.daily_trip_mart(current), mart_path, ["order_date"])
    before = spark.read.parquet(mart_path).toPandas()
    day = str(before["order_date"].min())[:10]
    ride_jobs.refresh_trip_mart(spark, current, mart_path, day=day)
    ride_jobs.refresh_trip_mart(spark, current, mart_path, day=day)
    after = spark.read.parquet(mart_path).toPandas()
    assert_same_rows(rows_of(after[before.columns]), rows_of(before))
    try:
        ride_jobs.refresh_trip_mart(spark, current, mart_path, day="1999-01-01")
        raise AssertionError("refresh without input should stop")
    except RuntimeError:
        pass


def _files(folder):
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def test_trip_mart_processes_only_new_days(spark, sf001):
    work = tempfile.mkdtemp(prefix="quarry-days-")
    feed = spark.read.schema(SCHEMAS["rides"]).parquet(f"{sf001}/rides.parquet")
    early = feed.where(F.col("updated_ts") < F.lit("2025-09-15").cast("date"))
    assert len(ride_jobs.update_trip_mart(spark, early, work)) == 14
    before = _files(work)
    assert ride_jobs.update_trip_mart(spark, early, work) == []
    assert _files(work) == before
    # one more day touches its own order date and those of rides that end late
    day = datetime.date(2025, 9, 15)
    more = feed.where(F.col("updated_ts") < F.lit("2025-09-16").cast("date"))
    assert ride_jobs.update_trip_mart(spark, more, work) == [day]
    touched = {row[0] for row in more.where(F.to_date("updated_ts") == F.lit(day)).select(F.to_date("order_ts")).distinct().collect()}
    rewritten = {path.split("order_date=")[1][:10] for path in set(_files(f"{work}/mart")) - set(before)}
    assert rewritten == set(map(str, touched)) and len(rewritten) < 15
    ride_jobs.update_trip_mart(spark, feed, work)
    expected = rides.daily_trip_mart(rides.latest_change(feed)).select(*trip_mart.MART_COLUMNS)
    assert_same_rows(rows_of(trip_mart.read_mart(spark, f"{work}/mart").toPandas()), rows_of(expected.toPandas()))


def test_a_missing_day_stops_the_trip_mart(spark, sf001):
    work = tempfile.mkdtemp(prefix="quarry-gap-")
    feed = spark.read.schema(SCHEMAS["rides"]).parquet(f"{sf001}/rides.parquet")
    gap = feed.where(F.to_date("updated_ts") != F.lit("2025-09-10").cast("date"))
    with pytest.raises(RuntimeError, match="2025-09-10"):
        ride_jobs.update_trip_mart(spark, gap, work)
    with pytest.raises(RuntimeError, match="2025-10-09"):
        ride_jobs.update_trip_mart(spark, feed, work, until=datetime.date(2025, 10, 9))
    assert _files(work) == {}


def test_a_stopped_run_is_done_again(spark, sf001):
    ledger = tempfile.mkdtemp(prefix="quarry-ledger-") + "/days"
    feed = spark.read.schema(SCHEMAS["rides"]).parquet(f"{sf001}/rides.parquet")

    def stop(changes):
        raise OSError("executor lost")

    with pytest.raises(OSError):
        process_new_days(spark, feed, "updated_ts", ledger, stop)
    seen = []
    odd = feed.unionByName(feed.limit(3).withColumn("updated_ts", F.lit(None).cast("timestamp_ntz")))
    process_new_days(spark, odd, "updated_ts", ledger, lambda changes: seen.append(changes.count()))
    assert seen == [odd.count()]
