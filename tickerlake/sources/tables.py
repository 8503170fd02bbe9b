"""Fixed schemas of the delivered tables and readers that bind columns by name.

Parquet binds a requested schema to file columns by name, so a reordered or widened
delivery still reads correctly, and the scan only materialises the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BARS_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("file_id", T.LongType()),
])

LISTINGS_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

BAR_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("covers_date", T.DateType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("declared_rows", T.LongType()),
    T.StructField("checksum", T.StringType()),
])

WATCHLISTS_SCHEMA = T.StructType([
    T.StructField("watchlist_id", T.LongType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("added_at", T.TimestampType()),
])

MODEL_PARAMS_TYPE = T.StructType([
    T.StructField("feature_window", T.IntegerType()),
    T.StructField("target_days", T.IntegerType()),
    T.StructField("p", T.IntegerType()),
    T.StructField("d", T.IntegerType()),
    T.StructField("q", T.IntegerType()),
])

MODEL_METRICS_TYPE = T.StructType([
    T.StructField("mse", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
])

MODEL_REGISTRY_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("params", MODEL_PARAMS_TYPE),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    T.StructField("metrics", MODEL_METRICS_TYPE),
])

CORPORATE_ACTIONS_SCHEMA = T.StructType([
    T.StructField("action_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ex_date", T.DateType()),
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
])

SCHEMAS = {
    "daily_bars": BARS_SCHEMA,
    "listings": LISTINGS_SCHEMA,
    "bar_files": BAR_FILES_SCHEMA,
    "watchlists": WATCHLISTS_SCHEMA,
    "model_registry": MODEL_REGISTRY_SCHEMA,
    "corporate_actions": CORPORATE_ACTIONS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one delivered table from ``tables_dir`` with its fixed schema."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    return df.select(*schema.fieldNames())


def read_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_bars")


def read_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings")


def read_bar_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bar_files")


def read_watchlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watchlists")


def read_model_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_registry")


def read_corporate_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corporate_actions")
