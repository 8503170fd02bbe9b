"""Writers of job outputs. Every writer replaces its target whole (never appends), so a
rerun or a restart after a stop leaves a single complete copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table, replacing any previous copy."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_written(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def returns_path(root: str, period: str) -> str:
    """Returns tables are stored under a name that contains their period."""
    return f"{root.rstrip('/')}/{period}_returns"


def write_json_records(records: DataFrame, path: str) -> None:
    """One JSON line per symbol, ``{"SYMBOL": [...]}``, with null fields written explicitly."""
    line = F.to_json(F.create_map(F.col("symbol"), F.col("episodes")), {"ignoreNullFields": "false"})
    records.select(line.alias("value")).write.mode("overwrite").text(path)
