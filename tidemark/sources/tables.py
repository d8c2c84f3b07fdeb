"""Declared schemas of the product-analytics inputs and their readers.

Readers pass the declared schema to the Parquet scan, so a file whose types
disagree fails at read time instead of producing silently different results,
and Catalyst still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

APP_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("properties", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

APP_USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("created_date", T.DateType()),
        T.StructField("signup_channel", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("plan", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

ARR_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("arr", T.DecimalType(18, 2)),
    ]
)

ARR_LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("activity_id", T.LongType()),
        T.StructField("subscriber_id", T.LongType()),
        T.StructField("activity_date", T.DateType()),
        T.StructField("activity_type", T.StringType()),
        T.StructField("activity_arr_movement", T.DecimalType(18, 2)),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)

ARR_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("subscriber_id", T.LongType()),
        T.StructField("activity_date", T.DateType()),
        T.StructField("expansion_arr", T.DecimalType(18, 2)),
        T.StructField("contraction_arr", T.DecimalType(18, 2)),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "app_events": APP_EVENTS_SCHEMA,
    "app_users": APP_USERS_SCHEMA,
    "arr_daily": ARR_DAILY_SCHEMA,
    "arr_ledger": ARR_LEDGER_SCHEMA,
    "arr_history": ARR_HISTORY_SCHEMA,
}


def table_path(spark: SparkSession, base: str, name: str) -> str:
    """Location of table ``name`` under ``base``, in any store that Spark reads.

    A table is either ``name.parquet`` (a file or a folder) or a folder ``name``,
    possibly partitioned; both are read the same way.
    """
    single = f"{base.rstrip('/')}/{name}.parquet"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(single)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    return single if found else single.removesuffix(".parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(spark, base, name))


def app_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "app_events")


def app_users(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "app_users")


def arr_daily(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "arr_daily")


def arr_ledger(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "arr_ledger")


def arr_history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "arr_history")
