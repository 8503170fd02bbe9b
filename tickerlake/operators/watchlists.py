"""User watchlists: entry validation and the panel and statistics of listed symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.columns import normalize_ticker
from tickerlake.operators.panel import deal_out
from tickerlake.operators.risk import summary_statistics


def watchlist_entries(watchlists: DataFrame) -> DataFrame:
    """One row per (watchlist_id, position), copies once, with the normalised ticker."""
    entries = watchlists.groupBy("watchlist_id", "position").agg(F.first("symbol").alias("symbol_raw"))
    return entries.withColumn("symbol", normalize_ticker("symbol_raw"))


def watchlist_resolution(watchlists: DataFrame, bars: DataFrame) -> DataFrame:
    """Entries with status 'empty' (blank), 'unknown' (never traded) or 'ok'."""
    traded = bars.select(F.col("symbol").alias("_traded")).distinct()
    entries = watchlist_entries(watchlists)
    joined = entries.join(traded, entries["symbol"] == traded["_traded"], "left")
    status = (F.when(F.col("symbol").isNull(), F.lit("empty"))
              .when(F.col("_traded").isNull(), F.lit("unknown")).otherwise(F.lit("ok")))
    return joined.select("watchlist_id", "position", "symbol_raw", "symbol", status.alias("status"))


def watchlist_rejects(resolution: DataFrame) -> DataFrame:
    return resolution.where(F.col("status") != "ok")


def watchlist_symbols(watchlists: DataFrame) -> DataFrame:
    """Distinct (watchlist_id, symbol) with the lowest position holding the symbol."""
    entries = watchlist_entries(watchlists).where(F.col("symbol").isNotNull())
    return entries.groupBy("watchlist_id", "symbol").agg(F.min("position").alias("position"))


def panel_members(watchlists: DataFrame, panel_symbols: DataFrame) -> DataFrame:
    """Distinct (watchlist_id, symbol) of the entries that are in the panel."""
    return watchlist_symbols(watchlists).select("watchlist_id", "symbol").join(panel_symbols.select("symbol"), "symbol", "left_semi")


def rows_on_lists(lists: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of each list's symbols, with its ``watchlist_id``.

    Both sides meet on symbol and day of the month, so a symbol that many lists hold is
    spread over 31 keys; only the short lists are repeated for that. The number of entries sets the
    number of parts, as each brings a few thousand rows, many more than the prices themselves have.
    """
    n_rows = 4000 * lists.count()
    spread = lists.select("watchlist_id", "symbol", F.explode(F.sequence(F.lit(1), F.lit(31))).alias("_day"))
    return deal_out(spread, n_rows, "symbol", "_day").join(
        deal_out(rows.withColumn("_day", F.dayofmonth("date")), n_rows, "symbol", "_day"), ["symbol", "_day"]).drop("_day")


def watchlist_prices(watchlists: DataFrame, prices: DataFrame) -> DataFrame:
    """Panel prices of each list's symbols; entries not in the panel are ignored."""
    lists = watchlist_symbols(watchlists).select("watchlist_id", "symbol")
    return rows_on_lists(lists, prices).select("watchlist_id", "symbol", "date", "close")


def portfolio_returns(lists: DataFrame, returns: DataFrame) -> DataFrame:
    """``watchlist_id, date, ret, wealth`` of each list held in equal parts, made equal again every day."""
    daily = rows_on_lists(lists, returns.select("symbol", "date", "ret")).groupBy("watchlist_id", "date").agg(F.avg("ret").alias("ret"))
    so_far = Window.partitionBy("watchlist_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("wealth", F.product(F.col("ret") + 1).over(so_far))


def portfolio_statistics(lists: DataFrame, portfolios: DataFrame, factor: int) -> DataFrame:
    """Members, total return and the statistics that single symbols get, for each list with a member."""
    as_prices = portfolios.select(F.col("watchlist_id").alias("symbol"), "date", "ret", F.col("wealth").alias("close"))
    statistics = summary_statistics(as_prices, factor).withColumnRenamed("symbol", "watchlist_id")
    totals = portfolios.groupBy("watchlist_id").agg((F.max_by("wealth", "date") - 1).alias("total_return"))
    members = lists.groupBy("watchlist_id").agg(F.count("*").alias("n_symbols"))
    return members.join(totals, "watchlist_id", "left").join(statistics, "watchlist_id", "left")


def watchlist_statistics(watchlists: DataFrame, statistics: DataFrame) -> DataFrame:
    """Statistics rows of each list's symbols, with the first position holding each."""
    lists = watchlist_symbols(watchlists)
    return lists.join(statistics, "symbol").select(
        "watchlist_id", "symbol", "position", "mean_return", "volatility", "sharpe_ratio", "max_drawdown")
