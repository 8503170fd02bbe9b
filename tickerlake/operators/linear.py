"""Per-symbol least-squares forecasts: fit, predict and score every symbol in one job.

Fitting is the only Python step: each symbol's training samples (a few thousand rows at
most, bounded by its history) go to one ``applyInArrow`` call that solves the
least-squares problem on standardised features with NumPy (minimum-norm where the solution
is not unique) and expresses the model in the features as given.
Stored models are applied by column expressions; hold-out predictions of a fit are made in the
same call, so that the samples, 29 numbers for each price, are built only once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import ship_with_tasks

ship_with_tasks(__name__)

MODEL_SCHEMA = "symbol string, n_train long, intercept double, coefficients array<double>"
PREDICTION_SCHEMA = "symbol string, index int, date date, actual double, predicted double"


def least_squares(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Intercept and coefficients of ``y`` on the columns of ``x``, fitted to standardised columns."""
    x_mean, y_mean = x.mean(axis=0), y.mean()
    constant = x.max(axis=0) == x.min(axis=0)
    scale = np.where(constant, 1.0, x.std(axis=0))
    z, target = np.where(constant, 0.0, (x - x_mean) / scale), y - y_mean
    products = z.T @ z
    spread = np.linalg.eigvalsh(products)
    if spread[0] > 1e-4 * spread[-1]:
        # Columns far from dependent: the small normal equations give the same digits in a fraction of the time.
        coef = np.linalg.solve(products, z.T @ target)
    else:
        coef, *_ = np.linalg.lstsq(z, target, rcond=None)
    coef = coef / scale
    return y_mean - float(x_mean @ coef), coef


def feature_matrix(table: pa.Table) -> np.ndarray:
    """The column ``features`` as a matrix with one row for each sample."""
    lists = table["features"].combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _fit_group(samples: pa.Table) -> pa.Table:
    intercept, coef = least_squares(feature_matrix(samples), samples["target"].to_numpy())
    return pa.table({"symbol": samples["symbol"][:1], "n_train": pa.array([len(samples)], pa.int64()),
                     "intercept": [float(intercept)], "coefficients": pa.array([coef.tolist()], pa.list_(pa.float64()))})


def _predict_group(samples: pa.Table) -> pa.Table:
    trains = pc.equal(samples["split"], "train")
    train, test = samples.filter(trains), samples.filter(pc.invert(trains)).sort_by("date")
    intercept, coef = least_squares(feature_matrix(train), train["target"].to_numpy())
    # Added one feature after the other, as apply_model does.
    products = sum(column * c for column, c in zip(feature_matrix(test).T, coef, strict=True))
    return pa.table({"symbol": test["symbol"], "index": pa.array(np.arange(len(test), dtype=np.int32)), "date": test["date"],
                     "actual": test["target"], "predicted": pa.array(intercept + products)})


def _counts() -> tuple[Column, Column, Column]:
    """Training samples, test samples and features, as aggregates over one symbol's samples."""
    return (F.sum((F.col("split") == "train").cast("long")), F.sum((F.col("split") == "test").cast("long")), F.max(F.size("features")))


def _enough(n_train: Column, n_test: Column, width: Column) -> Column:
    return (n_train > width) & (n_test > 0)


def split_counts(samples: DataFrame) -> DataFrame:
    """Training and test samples per symbol, and whether they suffice: more training samples
    than features, and a test sample."""
    names = ("n_train", "n_test", "_width")
    counts = samples.groupBy("symbol").agg(*(c.alias(name) for c, name in zip(_counts(), names, strict=True)))
    return counts.withColumn("enough", _enough(*map(F.col, names))).drop("_width")


def fit_linear(samples: DataFrame) -> DataFrame:
    """Least squares with an intercept per symbol with enough samples (see :func:`split_counts`).

    Samples are counted where they are fitted, so they are read or built only once.
    """
    train = _with_enough(samples).where(F.col("split") == "train")
    return train.select("symbol", "features", "target").groupBy("symbol").applyInArrow(_fit_group, MODEL_SCHEMA)


def _with_enough(samples: DataFrame) -> DataFrame:
    """The samples of symbols that have enough of them."""
    whole = Window.partitionBy("symbol")
    enough = _enough(*(c.over(whole) for c in _counts()))
    return samples.select("symbol", "date", "split", "features", "target", enough.alias("_enough")).where("_enough").drop("_enough")


def fit_and_predict(samples: DataFrame) -> DataFrame:
    """What :func:`predict_linear` gives for the models of :func:`fit_linear`, without building the samples twice or a join."""
    return _with_enough(samples).groupBy("symbol").applyInArrow(_predict_group, PREDICTION_SCHEMA)


def apply_model() -> Column:
    """Prediction from the columns ``intercept``, ``coefficients`` and ``features``."""
    products = F.zip_with("features", "coefficients", lambda a, b: a * b)
    return F.col("intercept") + F.aggregate(products, F.lit(0.0), lambda total, v: total + v)


def predict_linear(samples: DataFrame, models: DataFrame) -> DataFrame:
    """Hold-out predictions: intercept + coefficients . features, index from 0 per symbol."""
    test = samples.where(F.col("split") == "test").join(models, "symbol")
    w = Window.partitionBy("symbol").orderBy("date")
    return test.select("symbol", (F.row_number().over(w) - 1).cast("int").alias("index"), "date",
                       F.col("target").alias("actual"), apply_model().alias("predicted"))


def forecast_next(latest: DataFrame, models: DataFrame) -> DataFrame:
    """Apply stored models to the features at each symbol's last close; symbols without a model have no row."""
    predicted = latest.join(models.select("symbol", "intercept", "coefficients"), "symbol").withColumn("predicted_return", apply_model())
    return predicted.select("symbol", "date", "close", "predicted_return",
                            (F.col("close") * (1 + F.col("predicted_return"))).alias("predicted_close"))


def forecast_metrics(predictions: DataFrame) -> DataFrame:
    """MSE, RMSE and R^2 = 1 - SSE / SST per symbol; R^2 null when SST is 0."""
    err = F.col("actual") - F.col("predicted")
    agg = predictions.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop("actual") * F.count("actual")).alias("_sst"))
    return agg.select("symbol", "n_test", "mse", F.sqrt("mse").alias("rmse"),
                      F.when(F.col("_sst") > 0, 1.0 - F.col("_sse") / F.col("_sst")).alias("r2"))


def prediction_correlation(predictions: DataFrame) -> DataFrame:
    """Pearson correlation of actual and predicted per symbol; null for zero variance or n < 2."""
    agg = predictions.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.covar_pop("actual", "predicted").alias("_c"),
        F.stddev_pop("actual").alias("_sa"), F.stddev_pop("predicted").alias("_sp"))
    ok = (F.col("n_test") >= 2) & (F.col("_sa") > 0) & (F.col("_sp") > 0)
    corr = F.least(F.greatest(F.col("_c") / (F.col("_sa") * F.col("_sp")), F.lit(-1.0)), F.lit(1.0))
    return agg.select("symbol", "n_test", F.when(ok, corr).alias("correlation"))


def linear_forecast(samples: DataFrame, symbols: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Models, predictions and one status row per symbol of ``symbols``.

    status is 'ok' with hold-out metrics for qualifying symbols and 'failed' with null
    metrics otherwise (too few samples, see :func:`split_counts`).
    """
    models = fit_linear(samples)
    predictions = fit_and_predict(samples)
    metrics = forecast_metrics(predictions).drop("n_test")
    counts = split_counts(samples)
    summary = (symbols.select("symbol").distinct().join(counts, "symbol", "left")
               .join(metrics, "symbol", "left")
               .select("symbol",
                       F.when(F.col("enough"), F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
                       F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
                       F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
                       "mse", "rmse", "r2"))
    return models, predictions, summary
