"""How to divide money among the symbols of a list so that the whole fluctuates least."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.watchlists import rows_on_lists
from tickerlake.session import ship_with_tasks

ship_with_tasks(__name__)

#: The variance found lies above the lowest possible by this share at most.
TOLERANCE = 1e-8


def least_variance_weights(covariance: np.ndarray) -> np.ndarray:
    """Weights of at least 0 that sum to 1 and have the lowest variance.

    Starts with the calmest symbol and takes in, one at a time, the symbol that lowers the
    variance fastest; symbols whose best weight would be negative leave. No weights can be better than
    the present ones by more than the gap between their variance and the least slope.
    """
    size = np.trace(covariance) / len(covariance) or 1.0
    covariance = covariance / size + 1e-13 * np.eye(len(covariance))  # equal symbols still have one solution
    weights = np.zeros(len(covariance))
    weights[np.argmin(np.diag(covariance))] = 1.0
    best, lowest = weights, np.inf
    while True:
        slopes = covariance @ weights
        variance = weights @ slopes
        if variance >= lowest:
            return best
        best, lowest = weights.copy(), variance
        if variance - slopes.min() <= TOLERANCE * variance:
            return best
        held = weights > 0
        held[np.argmin(slopes)] = True
        while True:
            wanted = np.zeros(len(weights))
            wanted[held] = np.linalg.solve(covariance[np.ix_(held, held)], np.ones(held.sum()))
            wanted /= wanted.sum()
            leaving = held & (wanted <= 0)
            if not leaving.any():
                weights = wanted
                break
            steps = np.full(len(weights), np.inf)
            steps[leaving] = weights[leaving] / np.maximum(weights[leaving] - wanted[leaving], np.finfo(float).tiny)
            first = np.argmin(steps)
            weights = np.maximum(weights + steps[first] * (wanted - weights), 0)
            held[first], weights[first] = False, 0.0


def returns_by_day(returns: DataFrame) -> DataFrame:
    """``symbol, date, returns``: a symbol's daily returns in one array for each day of the month, named by its first date."""
    dated = F.sort_array(F.collect_list(F.struct("date", "ret")))
    return (returns.groupBy("symbol", F.dayofmonth("date").alias("_day"))
            .agg(F.min("date").alias("date"), dated["ret"].alias("returns")).drop("_day"))


def minimum_risk(lists: DataFrame, by_day: DataFrame, factor: int) -> DataFrame:
    """``watchlist_id, symbol, weight, volatility, equal_volatility`` for each list and member that moves.

    ``by_day`` comes from :func:`returns_by_day` over aligned returns. Symbols that never move
    are left out; with fewer than two return dates there are no rows. One task holds the returns of
    one list's members.
    """
    def weigh(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["symbol", "date"])
        symbols = pdf["symbol"].unique()
        returns = np.concatenate(pdf["returns"].to_numpy()).reshape(len(symbols), -1)
        if returns.shape[1] < 2:
            return pd.DataFrame(columns=["watchlist_id", "symbol", "weight", "volatility", "equal_volatility"])
        weights = least_variance_weights(np.atleast_2d(np.cov(returns)))
        weights /= weights.sum()
        return pd.DataFrame({
            "watchlist_id": pdf["watchlist_id"].iloc[0], "symbol": symbols, "weight": weights,
            "volatility": np.std(weights @ returns, ddof=1) * np.sqrt(factor),
            "equal_volatility": np.std(returns.mean(axis=0), ddof=1) * np.sqrt(factor)})

    moving = by_day.where(F.exists("returns", lambda r: r != 0)).select("symbol").distinct()
    members = rows_on_lists(lists.join(moving, "symbol", "left_semi"), by_day)
    return members.groupBy("watchlist_id").applyInPandas(
        weigh, "watchlist_id long, symbol string, weight double, volatility double, equal_volatility double")
