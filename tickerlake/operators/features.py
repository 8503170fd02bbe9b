"""Forecast samples: lagged return features, forward-return targets, split, scaling.

Samples are built from each symbol's own priced closes p_0..p_{n-1} (not aligned returns)
with windows over rows, so every symbol is handled in one partitioned pass.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.columns import simple_return


def priced_rows(prices: DataFrame) -> DataFrame:
    """The panel rows with a close: each symbol's p_0..p_{n-1} in date order."""
    return prices.where(F.col("close").isNotNull()).select("symbol", "date", "close")


def lagged_features(prices: DataFrame, feature_window: int = 30) -> DataFrame:
    """At row i >= w, the w - 1 returns into p_{i-w+1} .. p_{i-1}, oldest first."""
    w = Window.partitionBy("symbol").orderBy("date")
    lagged = w.rowsBetween(-(feature_window - 1), -1)
    rows = priced_rows(prices).withColumn("_r", simple_return(F.col("close"), F.lag("close").over(w)))
    feats = rows.withColumn("features", F.collect_list("_r").over(lagged))
    return feats.where(F.size("features") == feature_window - 1).select("symbol", "date", "features")


def latest_features(prices: DataFrame, feature_window: int = 30) -> DataFrame:
    """``date``, ``close`` and lagged features at each symbol's last close, as :func:`lagged_features` gives them there."""
    last = priced_rows(prices).groupBy("symbol").agg(F.max(F.struct("date", "close")).alias("_last"))
    last = last.select("symbol", F.col("_last.date").alias("date"), F.col("_last.close").alias("close"))
    return lagged_features(prices, feature_window).join(last, ["symbol", "date"])


def forward_return(prices: DataFrame, target_days: int = 5) -> DataFrame:
    """Target p_{i+t} / p_i - 1 counted in priced rows; the last t rows have none."""
    w = Window.partitionBy("symbol").orderBy("date")
    rows = priced_rows(prices).withColumn("target", simple_return(F.lead("close", target_days).over(w),
                                                                  F.col("close")))
    return rows.where(F.col("target").isNotNull()).select("symbol", "date", "close", "target")


def training_samples(prices: DataFrame, feature_window: int = 30, target_days: int = 5,
                     train_fraction: float = 0.8) -> DataFrame:
    """Samples with both features and target, split chronologically per symbol.

    index counts a symbol's samples from 0; the first floor(train_fraction x m) train.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    lagged = w.rowsBetween(-(feature_window - 1), -1)
    rows = (priced_rows(prices)
            .withColumn("_r", simple_return(F.col("close"), F.lag("close").over(w)))
            .withColumn("features", F.collect_list("_r").over(lagged))
            .withColumn("target", simple_return(F.lead("close", target_days).over(w), F.col("close")))
            .where((F.size("features") == feature_window - 1) & F.col("target").isNotNull()))
    whole = Window.partitionBy("symbol")
    m = F.count(F.lit(1)).over(whole)
    index = (F.row_number().over(w) - 1).cast("int")
    n_train = F.floor(m * F.lit(float(train_fraction)))
    return (rows.withColumn("index", index)
            .withColumn("split", F.when(F.col("index") < n_train, F.lit("train")).otherwise(F.lit("test")))
            .select("symbol", "date", "index", "split", "features", "target"))


def samples_by_settings(prices: DataFrame, settings: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """:func:`training_samples` where each symbol has its own ``feature_window`` and ``target_days``.

    Window frames have one length for all rows, so each symbol's closes become one array
    (as long as the calendar at most) and a sample is a slice of it. Symbols with settings that
    allow no sample (a window below 2, a horizon below 1, or null) have no rows.
    """
    closes = priced_rows(prices).groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("date", "close"))).alias("p"))
    used = settings.where("feature_window >= 2 and target_days >= 1").select("symbol", F.col("feature_window").alias("w"), F.col("target_days").alias("t"))
    rows = closes.join(used, "symbol").withColumn("m", F.size("p") - F.col("w") - F.col("t")).where("m > 0")
    into = F.transform(F.sequence(F.lit(1), F.size("p") - 1), lambda k: simple_return(F.get("p", k)["close"], F.get("p", k - 1)["close"]))
    rows = rows.withColumn("r", into).select("*", F.explode(F.sequence(F.lit(0), F.col("m") - 1)).alias("index"))
    at = F.col("index") + F.col("w")
    return rows.select(
        "symbol", F.get("p", at)["date"].alias("date"), "index",
        F.when(F.col("index") < F.floor(F.col("m") * F.lit(float(train_fraction))), "train").otherwise("test").alias("split"),
        F.slice("r", F.col("index") + 1, F.col("w") - 1).alias("features"),
        simple_return(F.get("p", at + F.col("t"))["close"], F.get("p", at)["close"]).alias("target"))


def standardized_features(samples: DataFrame) -> DataFrame:
    """Z-score each feature position with the symbol's training mean and population std.

    A zero standard deviation is replaced by 1. A symbol without training samples keeps its
    rows, with null features. Position statistics come from MLlib's ``Summarizer`` over each
    symbol's rows where they already are, so samples are neither built twice nor joined.
    """
    whole = Window.partitionBy("symbol")
    trains = F.col("split") == "train"
    rows = samples.withColumn("_trained", F.max(trains).over(whole))
    # Samples of weight 0 don't count; the summary of none at all would be an error.
    weight = F.when(trains | ~F.col("_trained"), 1.0).otherwise(0.0)
    summary = Summarizer.metrics("mean", "variance", "count").summary(array_to_vector("features"), weight)
    stats = rows.withColumn("_s", summary.over(whole)).select(
        *samples.columns, "_trained", vector_to_array("_s.mean").alias("_mean"), vector_to_array("_s.variance").alias("_var"),
        F.col("_s.count").cast("double").alias("_n"))
    # Sample variance to population standard deviation; a zero deviation scales by 1.
    def scaled(d, v):
        return F.coalesce(F.try_divide(d, F.sqrt(v * (F.col("_n") - 1) / F.col("_n"))), d)

    z = F.zip_with(F.zip_with("features", "_mean", lambda x, m: x - m), "_var", scaled)
    return stats.select("symbol", "date", "index", "split", F.when(F.col("_trained"), z).alias("features"), "target")
