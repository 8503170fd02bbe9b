"""Risk and return statistics per symbol: mean, volatility, Sharpe ratio, drawdown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.columns import sharpe


def drawdown_series(returns: DataFrame, date_col: str = "date") -> DataFrame:
    """Wealth, running peak and drawdown on each return date of each symbol.

    ``returns`` carries close and prev_close, as :func:`add_returns` produces them.

    wealth is close over the close before the first return date (the product of 1 + r
    with no opening 1). drawdown is computed from closes, close / highest close so far - 1,
    so an exact return to a peak is 0 rather than a rounding residue. A first-day loss is
    no drawdown: the peak starts on the first return date.
    """
    order = Window.partitionBy("symbol").orderBy(date_col)
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    base = F.first("prev_close").over(running)
    peak_close = F.max("close").over(running)
    return (returns
            .withColumn("_base", base)
            .withColumn("_peak_close", peak_close)
            .withColumn("wealth", F.col("close") / F.col("_base"))
            .withColumn("peak", F.col("_peak_close") / F.col("_base"))
            .withColumn("drawdown", F.col("close") / F.col("_peak_close") - F.lit(1.0))
            .drop("_base", "_peak_close"))


def summary_statistics(returns: DataFrame, factor: Column | float = 1, date_col: str = "date") -> DataFrame:
    """One row per symbol: mean x f, sample std x sqrt(f), their ratio, maximum drawdown.

    The maximum drawdown is a fraction <= 0 and is never annualised. A zero or null
    volatility gives a null Sharpe ratio.

    Only ``ret`` and ``close`` are read, so stored returns tables serve as input: the
    drawdown on a date is close over the highest close so far, minus 1, as in
    :func:`drawdown_series`.
    """
    f = factor if isinstance(factor, Column) else F.lit(factor)
    running = Window.partitionBy("symbol").orderBy(date_col).rowsBetween(Window.unboundedPreceding, 0)
    dd = returns.withColumn("drawdown", F.col("close") / F.max("close").over(running) - F.lit(1.0))
    stats = dd.groupBy("symbol").agg(
        F.avg("ret").alias("_mean"), F.stddev_samp("ret").alias("_std"), F.min("drawdown").alias("max_drawdown"))
    mean = F.col("_mean") * f
    vol = F.col("_std") * F.sqrt(f.cast("double"))
    return stats.select("symbol", mean.alias("mean_return"), vol.alias("volatility"),
                        sharpe(mean, vol).alias("sharpe_ratio"), "max_drawdown")
