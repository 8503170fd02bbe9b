"""The forecast model registry: current record per symbol and merging of new fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.sources.tables import MODEL_REGISTRY_SCHEMA

REGISTRY_COLUMNS = MODEL_REGISTRY_SCHEMA.fieldNames()


def model_registry_current(registry: DataFrame) -> DataFrame:
    """The newest successful record per symbol (ties by highest model_id), any model type.

    A later failed record never replaces it; symbols with only failed records are absent.
    """
    ok = registry.where(F.col("status") == "ok")
    best = ok.groupBy("symbol").agg(F.max(F.struct("trained_at", "model_id", "model_type", "metrics")).alias("_b"))
    return best.select("symbol", F.col("_b.model_id").alias("model_id"), F.col("_b.model_type").alias("model_type"),
                       F.col("_b.trained_at").alias("trained_at"), F.col("_b.metrics.mse").alias("mse"),
                       F.col("_b.metrics.rmse").alias("rmse"))


def new_model_ids(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Give new records unique model ids above the registry's largest id.

    Ids come from ``monotonically_increasing_id`` per partition, so numbering needs no
    single task; the result is meant to be written once.
    """
    base = registry.agg(F.coalesce(F.max("model_id"), F.lit(0))).first()[0]
    return records.withColumn("model_id", (F.lit(base + 1) + F.monotonically_increasing_id()).cast("long"))


def merge_models(registry: DataFrame, fitted: DataFrame) -> DataFrame:
    """One current record per symbol: its new successful fit, or else the record it had.

    ``fitted`` has the registry's columns except model_id. A failed fit never replaces a
    record, and symbols that never had a successful fit have none.
    """
    records = registry.select(*REGISTRY_COLUMNS).withColumn("_new", F.lit(0)).unionByName(
        new_model_ids(fitted, registry).select(*REGISTRY_COLUMNS).withColumn("_new", F.lit(1)))
    newest = Window.partitionBy("symbol").orderBy(F.desc("_new"), F.desc("trained_at"), F.desc("model_id"))
    return (records.where(F.col("status") == "ok").withColumn("_rank", F.row_number().over(newest))
            .where("_rank = 1").select(*REGISTRY_COLUMNS))


def current_linear_settings(registry: DataFrame) -> DataFrame:
    """Each symbol's newest successful linear record (ties by highest model_id): its settings and hold-out error."""
    linear = registry.where((F.col("status") == "ok") & (F.col("model_type") == "linear"))
    newest = linear.groupBy("symbol").agg(F.max(F.struct("trained_at", "model_id", "params", "metrics.rmse")).alias("_b"))
    return newest.select("symbol", F.col("_b.model_id").alias("model_id"), F.col("_b.params.feature_window").alias("feature_window"),
                         F.col("_b.params.target_days").alias("target_days"), F.col("_b.rmse").alias("stored_rmse"))
