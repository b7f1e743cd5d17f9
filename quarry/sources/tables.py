"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema means a missing or retyped column fails at once instead of
changing a result silently, and Spark skips schema inference on large folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
DT, TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_EVENT_FIELDS = (
    ("user_id", S), ("country_code", S), ("platform", S), ("first_ts", TS), ("first_dt", DT),
    ("event_ts", TS), ("event_name", S), ("amount", D), ("asset", S), ("risk_level", S),
)

SCHEMAS: dict[str, T.StructType] = {
    # Listings: one row per flat, one advertisement per flat, two lookups.
    "flats": _schema(
        ("id", L), ("city_id", L), ("type_id", L), ("total_area", D), ("rooms", I),
        ("ceiling_height", D), ("floors_total", I), ("living_area", D), ("floor", I),
        ("is_apartment", I), ("open_plan", I), ("kitchen_area", D), ("balcony", I),
        ("airports_nearest", D), ("parks_around3000", I), ("ponds_around3000", I),
    ),
    "advertisement": _schema(
        ("id", L), ("first_day_exposition", DT), ("days_exposition", D), ("last_price", D),
    ),
    "city": _schema(("city_id", L), ("city", S)),
    "place_type": _schema(("type_id", L), ("type", S)),
    # Reading activity: total hours per user and city, in export order.
    "reader_hours": _schema(("row_no", L), ("city", S), ("puid", L), ("hours", D)),
    # App event logs: history and the experiment log with its arm columns.
    "app_events": _schema(*_EVENT_FIELDS),
    "experiment_events": _schema(*_EVENT_FIELDS, ("ab_test", S), ("group", S)),
    # Ride change feed: one row per status change of an order.
    "rides": _schema(
        ("ride_id", L), ("rider_id", L), ("driver_id", L), ("city", S), ("tariff", S),
        ("payment_type", S), ("order_ts", TS), ("status", S), ("updated_ts", TS),
        ("distance_km", D), ("duration_min", D), ("fare_rub", D), ("rider_comment", S),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read one raw table as parquet, with its declared schema when one is known."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
