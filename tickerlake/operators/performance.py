"""Performance over the panel: total return, rebased prices, cumulative returns, rolling
statistics and the top-k rankings built on them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.columns import SESSIONS_PER_YEAR, week_end
from tickerlake.operators.panel import Panel, rank_top
from tickerlake.operators.risk import drawdown_series


def total_return(panel: Panel) -> DataFrame:
    """Per symbol: close on the first and on the last panel date, and their ratio - 1.

    A late listing has no first close, so its total return is null.
    """
    first = F.lit(panel.first_date).cast("date")
    last = F.lit(panel.last_date).cast("date")
    agg = panel.prices.groupBy("symbol").agg(
        F.max(F.when(F.col("date") == first, F.col("close"))).alias("first_close"),
        F.max(F.when(F.col("date") == last, F.col("close"))).alias("last_close"))
    return agg.select("symbol", "first_close", "last_close",
                      (F.try_divide(F.col("last_close"), F.col("first_close")) - 1.0).alias("total_return"))


def rebased_prices(panel: Panel, base: float = 100.0) -> DataFrame:
    """Close over the close on the first panel date, times ``base``; null if either is null."""
    first = F.lit(panel.first_date).cast("date")
    w = Window.partitionBy("symbol")
    first_close = F.max(F.when(F.col("date") == first, F.col("close"))).over(w)
    return panel.prices.select("symbol", "date",
                               (F.try_divide(F.col("close"), first_close) * base).alias("price_rebased"))


def cumulative_returns(returns: DataFrame) -> DataFrame:
    """Wealth index and cumulative percent return on each aligned return date."""
    dd = drawdown_series(returns)
    return dd.select("symbol", "date", "wealth", ((F.col("wealth") - 1.0) * 100.0).alias("cumulative_return"))


def top_by_total_return(panel: Panel, n: int = 10) -> DataFrame:
    """The n best total returns, nulls last, ties by symbol, with rank from 1."""
    tr = total_return(panel).select("symbol", "total_return")
    return rank_top(tr, [F.desc_nulls_last("total_return"), F.asc("symbol")], n).select(
        "symbol", F.col("rank").cast("int"), "total_return")


def _leaders(ranked: DataFrame, value: str) -> tuple[list[str], DataFrame]:
    """The names of a top-n ranking and an (at most n)-row table of their values.

    The ranking is looked up once, so the series are then filtered by name (a filter on
    the partition column passes below per-symbol windows) and joined with a table whose
    size is bounded by n, which is broadcast.
    """
    rows = ranked.select("symbol", value).collect()
    schema = ranked.select("symbol", value).schema
    names = sorted(r["symbol"] for r in rows)
    return names, ranked.sparkSession.createDataFrame(rows, schema)


def _only(df: DataFrame, names: list[str]) -> DataFrame:
    return df.where(F.col("symbol").isin(names) if names else F.lit(False))


def price_leaders(panel: Panel, n: int = 10, normalize: bool = True) -> DataFrame:
    """Price series of the n symbols with the best total return, rebased to 100 or raw."""
    names, leaders = _leaders(top_by_total_return(panel, n), "total_return")
    if not normalize:
        return _only(panel.prices, names).join(F.broadcast(leaders), "symbol").select(
            "symbol", "date", "close", "total_return")
    chosen = Panel(_only(panel.prices, names), panel.calendar, panel.cutoff)
    return rebased_prices(chosen).join(F.broadcast(leaders), "symbol").select(
        "symbol", "date", "price_rebased", "total_return")


def cumulative_return_leaders(returns: DataFrame, n: int = 10) -> DataFrame:
    """Full cumulative return curves of the n symbols with the highest final value."""
    final = cumulative_returns(returns).groupBy("symbol").agg(F.max_by("cumulative_return", "date").alias("final"))
    names, _ = _leaders(rank_top(final, [F.desc_nulls_last("final"), F.asc("symbol")], n), "final")
    return cumulative_returns(_only(returns, names)).select("symbol", "date", "cumulative_return")


def rolling_statistics(returns: DataFrame, window: int = 30, periods_per_year: int = SESSIONS_PER_YEAR,
                       annualize_mean: bool = False) -> DataFrame:
    """Rolling mean and volatility over the last ``window`` return rows, in percent.

    Rows start at the symbol's ``window``-th return; earlier rows are absent. Volatility
    is annualised with ``periods_per_year`` sessions; the mean only when asked.
    """
    w = Window.partitionBy("symbol").orderBy("date").rowsBetween(-(window - 1), 0)
    mean_scale = 100.0 * (periods_per_year if annualize_mean else 1)
    full = F.count("ret").over(w) == window
    return (returns
            .select("symbol", "date",
                    F.when(full, F.avg("ret").over(w) * mean_scale).alias("rolling_mean"),
                    F.when(full, F.stddev_samp("ret").over(w) * (100.0 * math.sqrt(periods_per_year)))
                    .alias("rolling_volatility"))
            .where(F.col("rolling_mean").isNotNull()))


def top_by_volatility(returns: DataFrame, n: int = 6) -> DataFrame:
    """The n symbols with the highest unannualised sample std of returns, nulls last."""
    vol = returns.groupBy("symbol").agg(F.stddev_samp("ret").alias("volatility"))
    return rank_top(vol, [F.desc_nulls_last("volatility"), F.asc("symbol")], n).select(
        "symbol", F.col("rank").cast("int"), "volatility")


def average_volume(curated: DataFrame) -> DataFrame:
    """Mean non-null volume per symbol over its curated bars, and its number of bars."""
    return curated.groupBy("symbol").agg(F.avg("volume").alias("avg_volume"),
                                          F.count(F.lit(1)).alias("n_bars"))


def top_by_volume(curated: DataFrame, n: int = 10) -> DataFrame:
    """The n symbols with the highest mean volume, nulls last, ties by symbol."""
    vol = average_volume(curated).select("symbol", "avg_volume")
    return rank_top(vol, [F.desc_nulls_last("avg_volume"), F.asc("symbol")], n).select(
        "symbol", "avg_volume", F.col("rank").cast("int"))


def first_symbols(symbols: DataFrame, n: int = 1) -> DataFrame:
    """The alphabetically first n symbols (binary string order) with rank from 1.

    ``symbols`` is any table with a symbol column, e.g. the panel's symbol table.
    """
    syms = symbols.select("symbol").distinct()
    return rank_top(syms, [F.asc("symbol")], n).select("symbol", F.col("rank").cast("int"))


def fill_weeks(weekly: DataFrame) -> DataFrame:
    """``symbol, week_end, volume`` with every week of each symbol's span; weeks without volume are 0.

    Each week brings the empty ones up to the symbol's next, so the weeks are made where the
    volumes are, in many tasks and without a join. Volumes without a symbol count for none.
    """
    w = Window.partitionBy("symbol").orderBy("week_end")
    until = F.coalesce(F.date_sub(F.lead("week_end").over(w), 7), F.col("week_end"))
    spans = weekly.where("week_end is not null").select(
        "symbol", "week_end", F.when(F.col("symbol").isNotNull(), F.col("volume")).alias("volume"), until.alias("_until"))
    weeks = spans.select("symbol", "volume", F.posexplode(F.sequence("week_end", "_until", F.expr("INTERVAL 7 DAYS"))).alias("_empty", "week_end"))
    volume = F.when(F.col("_empty") == 0, F.col("volume"))
    return weeks.select("symbol", "week_end", F.coalesce(volume, F.lit(0)).cast("long").alias("volume"))


def weekly_volume(curated: DataFrame) -> DataFrame:
    """Weekly volume per symbol for every week of its own span; weeks without volume are 0."""
    sums = (curated.select("symbol", week_end("trade_date").alias("week_end"), "volume")
            .groupBy("symbol", "week_end").agg(F.sum("volume").alias("volume")))
    return fill_weeks(sums)
