"""Backtests: decisions taken only from what was known at the time, scored on what came after."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.columns import simple_return
from tickerlake.operators.linear import feature_matrix, least_squares
from tickerlake.operators.panel import Panel
from tickerlake.operators.returns import resample
from tickerlake.session import ship_with_tasks

ship_with_tasks(__name__)

FORECAST_SCHEMA = "symbol string, quarter_start date, date date, n_train long, actual double, predicted double, average double"
FORECAST_TYPES = pa.schema([("symbol", pa.string()), ("quarter_start", pa.date32()), ("date", pa.date32()), ("n_train", pa.int64()),
                            ("actual", pa.float64()), ("predicted", pa.float64()), ("average", pa.float64())])


def past_and_next_returns(panel: Panel, lookback: int = 6) -> DataFrame:
    """``month_end, symbol, past_return, next_return`` at each decision, which falls on the end of the month before ``month_end``.

    ``past_return`` covers the ``lookback`` months up to the decision, ``next_return`` the month
    after it. Symbols without a close ``lookback`` months earlier have no row.
    """
    months = Window.partitionBy("symbol").orderBy("month_end")
    so_far = months.rowsBetween(Window.unboundedPreceding, 0)
    closes = resample(panel, "monthly").withColumn("close", F.last("close", ignorenulls=True).over(so_far))
    decided = closes.select(
        F.lead("month_end").over(months).alias("month_end"), "symbol",
        simple_return(F.col("close"), F.lag("close", lookback).over(months)).alias("past_return"),
        simple_return(F.lead("close").over(months), F.col("close")).alias("next_return"))
    return decided.where("month_end is not null and past_return is not null")


def monthly_leaders(decisions: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` symbols of each month with the highest past return, ties by symbol, with their ``rank``.

    Spark keeps the first ``top_n`` of each partition before it brings a month together.
    """
    order = Window.partitionBy("month_end").orderBy(F.desc("past_return"), "symbol")
    return decisions.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n)


def leaders_against_all(leaders: DataFrame, decisions: DataFrame) -> DataFrame:
    """Mean return of the leaders and of all candidates in each month, and how both grow from month to month."""
    held = leaders.groupBy("month_end").agg(F.count("*").alias("n_held"), F.avg("next_return").alias("leaders_return"))
    everyone = decisions.groupBy("month_end").agg(F.avg("next_return").alias("all_return"))
    so_far = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)  # one row a month
    return held.join(everyone, "month_end").select(
        "month_end", "n_held", "leaders_return", "all_return",
        *(F.product(F.col(f"{who}_return") + 1).over(so_far).alias(f"{who}_growth") for who in ("leaders", "all")))


def walk_forward(samples: DataFrame, target_days: int = 5, min_train: int = 30) -> DataFrame:
    """Forecast each quarter's samples with a model fitted to targets known before its first day.

    ``average`` is the mean of those targets, as the plainest forecast. Quarters with fewer
    than ``min_train`` known targets have no rows. ``samples`` are those of
    :func:`~tickerlake.operators.features.training_samples`: consecutive closes of a symbol, so that
    a target is known ``target_days`` samples later.
    """
    def forecast(table: pa.Table) -> pa.Table:
        table = table.sort_by("date")
        x, y = feature_matrix(table), table["target"].to_numpy()
        pdf = table.drop_columns("features").to_pandas()
        found = [pd.DataFrame(columns=["symbol", "quarter_start", "date", "n_train", "actual", "predicted", "average"])]
        for rows in pdf.groupby("quarter_start").indices.values():
            known = rows[0] - target_days
            if known >= min_train:
                intercept, coefficients = least_squares(x[:known], y[:known])
                found.append(pdf.loc[rows, ["symbol", "quarter_start", "date"]].assign(
                    n_train=known, actual=y[rows], predicted=intercept + x[rows] @ coefficients, average=y[:known].mean()))
        return pa.Table.from_pandas(pd.concat(found[1:] or found), FORECAST_TYPES, preserve_index=False)

    quarters = samples.select("symbol", F.trunc("date", "quarter").alias("quarter_start"), "date", "features", "target")
    return quarters.groupBy("symbol").applyInArrow(forecast, FORECAST_SCHEMA)


def walk_forward_errors(forecasts: DataFrame) -> DataFrame:
    """Error of the model and of the plain average for each symbol and quarter."""
    def rmse(forecast: str):
        return F.sqrt(F.avg((F.col("actual") - F.col(forecast)) ** 2))
    return forecasts.groupBy("symbol", "quarter_start").agg(
        F.first("n_train").alias("n_train"), F.count("*").alias("n_test"),
        rmse("predicted").alias("rmse"), rmse("average").alias("baseline_rmse"))
