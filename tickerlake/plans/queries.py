"""Named queries over a folder of delivered tables.

Every function takes ``(spark, tables_dir)`` plus keyword parameters with the defaults a
daily run uses, reads what it needs from the folder and returns a DataFrame. Jobs that
store outputs live in :mod:`tickerlake.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import arima
from tickerlake.operators import correlation as corr
from tickerlake.operators import curation as cur
from tickerlake.operators import drawdowns as dd
from tickerlake.operators import features as feat
from tickerlake.operators import linear as lin
from tickerlake.operators import panel as pnl
from tickerlake.operators import performance as perf
from tickerlake.operators import returns as ret
from tickerlake.operators import risk
from tickerlake.operators import sectors as sec
from tickerlake.operators import watchlists as wl
from tickerlake.operators.registry import model_registry_current as registry_current
from tickerlake.plans.inputs import Inputs
from tickerlake.sources import read_bar_files, read_bars, read_listings, read_model_registry, read_watchlists

PRICE_COLUMNS = ["symbol", "date", "close"]
RETURN_COLUMNS = ["symbol", "date", "close", "ret"]
STAT_COLUMNS = ["symbol", "mean_return", "volatility", "sharpe_ratio", "max_drawdown"]


# Curation and reference data -------------------------------------------------------------

def curated_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One curated bar per (symbol, trade_date): latest version, unusable prices nulled."""
    return cur.curate_bars(read_bars(spark, tables_dir))


def bar_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered versions whose close is null, NaN or not positive, with reason and supersession."""
    return cur.quarantine_bars(read_bars(spark, tables_dir))


def bar_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions delivered in several files, with first and final close and the change count."""
    return cur.bar_corrections(read_bars(spark, tables_dir))


def bar_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered file against its manifest: counts, copies, late rows, truncation."""
    return cur.bar_file_audit(read_bars(spark, tables_dir), read_bar_files(spark, tables_dir))


def listings_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current listing per symbol with a cleaned sector label."""
    return cur.listings_current(read_listings(spark, tables_dir))


def listings_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing version with its validity interval."""
    return cur.listings_history(read_listings(spark, tables_dir))


def model_registry_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest successful model record per symbol."""
    return registry_current(read_model_registry(spark, tables_dir))


def watchlist_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watchlist entries normalised and flagged empty, unknown or ok."""
    return wl.watchlist_resolution(read_watchlists(spark, tables_dir), read_bars(spark, tables_dir))


# Universe ----------------------------------------------------------------------------------

def list_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tickers of the delivered bars, exactly as stored."""
    return pnl.list_symbols(read_bars(spark, tables_dir))


def average_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean non-null volume and bar count per symbol over curated bars."""
    return perf.average_volume(cur.curate_volumes(read_bars(spark, tables_dir)))


def top_by_volume(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n symbols with the highest mean curated volume."""
    return perf.top_by_volume(cur.curate_volumes(read_bars(spark, tables_dir)), n)


def filter_by_sector(spark: SparkSession, tables_dir: str, sector: str | None = "Technology") -> DataFrame:
    """Traded symbols whose current sector matches (all traded symbols when None)."""
    return pnl.filter_by_sector(read_bars(spark, tables_dir), listings_current(spark, tables_dir), sector)


def top_by_market_cap(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n largest traded symbols by current market cap."""
    traded = pnl.list_symbols(read_bars(spark, tables_dir))
    return pnl.top_by_market_cap(traded, listings_current(spark, tables_dir), n).select(
        "symbol", "market_cap", F.col("rank").cast("int"))


def weekly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly curated volume per symbol over its own span, empty weeks 0."""
    return perf.weekly_volume(cur.curate_volumes(read_bars(spark, tables_dir)))


# Panel -------------------------------------------------------------------------------------

def price_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All traded symbols on all sessions, no filling and no gate."""
    return pnl.price_grid(Inputs(spark, tables_dir).curated)


def price_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of sessions without a usable close, which the panel fills with an old price."""
    return pnl.price_gaps(pnl.price_grid(Inputs(spark, tables_dir).curated))


def symbol_coverage(spark: SparkSession, tables_dir: str, min_coverage: float = 0.8) -> DataFrame:
    """Per symbol, share of panel dates priced after filling and the gate decision."""
    return pnl.symbol_coverage(Inputs(spark, tables_dir).curated, min_coverage)


def load_prices(spark: SparkSession, tables_dir: str, sector: str | None = None,
                top_n: int | None = None, min_coverage: float = 0.8) -> DataFrame:
    """The filled daily price panel in long form."""
    return Inputs(spark, tables_dir, sector, top_n, min_coverage).panel.prices.select(*PRICE_COLUMNS)


def date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last panel date and the number of panel dates."""
    return pnl.date_range(Inputs(spark, tables_dir).panel)


def select_symbols(spark: SparkSession, tables_dir: str, symbols: list[str] | None = None) -> DataFrame:
    """Panel rows of the requested symbols; unknown entries are ignored.

    Without a list, the request is the three alphabetically first panel symbols plus a
    ticker that does not trade, which shows that unknown entries add nothing.
    """
    inputs = Inputs(spark, tables_dir)
    if symbols is None:
        firsts = perf.first_symbols(inputs.panel.symbol_table(), 3).orderBy("rank").collect()
        symbols = [r["symbol"] for r in firsts] + ["NOT-TRADED"]
    return pnl.select_symbols(inputs.panel.prices, symbols).select(*PRICE_COLUMNS)


def first_symbols(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """The alphabetically first n panel symbols."""
    return perf.first_symbols(Inputs(spark, tables_dir).panel.symbol_table(), n)


def pivot_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filled panel as one row per date and one column per symbol."""
    return pnl.pivot_wide(Inputs(spark, tables_dir).panel.prices)


# Returns -----------------------------------------------------------------------------------

def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned daily returns (every symbol on the same dates)."""
    return Inputs(spark, tables_dir).returns.select(*RETURN_COLUMNS)


def daily_returns_unaligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily returns over each symbol's own priced dates."""
    return ret.daily_returns(Inputs(spark, tables_dir).panel, align=False).select(*RETURN_COLUMNS)


def weekly_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned weekly returns from week-end closes, empty weeks as zero returns."""
    rets = ret.period_returns(Inputs(spark, tables_dir).panel, "weekly")
    return rets.select("symbol", "week_end", "close", "ret")


def monthly_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned monthly returns from month-end closes."""
    rets = ret.period_returns(Inputs(spark, tables_dir).panel, "monthly")
    return rets.select("symbol", "month_end", "close", "ret")


def resample_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-end close per symbol for every week of the panel span, no filling."""
    return ret.resample(Inputs(spark, tables_dir).panel, "weekly")


def resample_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end close per symbol for every month of the panel span, no filling."""
    return ret.resample(Inputs(spark, tables_dir).panel, "monthly")


def annualization_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inferred periods-per-year factor for daily, weekly and monthly returns."""
    return ret.annualization_factors(Inputs(spark, tables_dir).panel)


# Statistics --------------------------------------------------------------------------------

def returns_statistics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annualised mean, volatility, Sharpe ratio and maximum drawdown per symbol."""
    return Inputs(spark, tables_dir).statistics.select(*STAT_COLUMNS)


def unannualized_statistics(spark: SparkSession, tables_dir: str, periods_per_year: int = 1) -> DataFrame:
    """The statistics with a given factor (default 1, i.e. per period)."""
    return risk.summary_statistics(Inputs(spark, tables_dir).returns, periods_per_year).select(*STAT_COLUMNS)


def _period_statistics(spark: SparkSession, tables_dir: str, period: str) -> DataFrame:
    panel = Inputs(spark, tables_dir).panel
    pcol = ret.PERIOD_COLUMN[period]
    factor = ret.annualization_factor(panel, period)
    stats = risk.summary_statistics(ret.period_returns(panel, period), factor, pcol)
    return stats.select(*STAT_COLUMNS, F.lit(factor).cast("int").alias("factor"))


def weekly_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annualised statistics of aligned weekly returns, with the factor used."""
    return _period_statistics(spark, tables_dir, "weekly")


def monthly_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annualised statistics of aligned monthly returns, with the factor used."""
    return _period_statistics(spark, tables_dir, "monthly")


def sector_top_statistics(spark: SparkSession, tables_dir: str, sector: str = "Technology",
                          top_n: int = 10) -> DataFrame:
    """Statistics of a sector's largest names, on a panel built from them alone."""
    return Inputs(spark, tables_dir, sector=sector, top_n=top_n).statistics.select(*STAT_COLUMNS)


def watchlist_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every symbol on each watchlist."""
    inputs = Inputs(spark, tables_dir)
    return wl.watchlist_statistics(read_watchlists(spark, tables_dir), inputs.statistics)


def watchlist_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel prices of every symbol on each watchlist."""
    inputs = Inputs(spark, tables_dir)
    return wl.watchlist_prices(read_watchlists(spark, tables_dir), inputs.panel.prices)


# Performance -------------------------------------------------------------------------------

def total_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last panel close and total return per symbol."""
    return perf.total_return(Inputs(spark, tables_dir).panel)


def rebased_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel prices rebased to 100 on the first panel date."""
    return perf.rebased_prices(Inputs(spark, tables_dir).panel)


def top_by_total_return(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n best total returns."""
    return perf.top_by_total_return(Inputs(spark, tables_dir).panel, n)


def price_leaders(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Rebased price series of the n best total returns."""
    return perf.price_leaders(Inputs(spark, tables_dir).panel, n)


def cumulative_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wealth index and cumulative percent return over aligned daily returns."""
    return perf.cumulative_returns(Inputs(spark, tables_dir).returns)


def cumulative_return_leaders(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Cumulative return curves of the n highest final values."""
    return perf.cumulative_return_leaders(Inputs(spark, tables_dir).returns, n)


def rolling_statistics(spark: SparkSession, tables_dir: str, window: int = 30,
                       symbols: list[str] | None = None) -> DataFrame:
    """30-row rolling mean (percent) and annualised rolling volatility of all or the given symbols."""
    rets = Inputs(spark, tables_dir).returns
    return perf.rolling_statistics(rets if symbols is None else pnl.select_symbols(rets, symbols), window)


def top_by_volatility(spark: SparkSession, tables_dir: str, n: int = 6) -> DataFrame:
    """The n most volatile symbols by unannualised std of aligned daily returns."""
    return perf.top_by_volatility(Inputs(spark, tables_dir).returns, n)


def sector_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent total return next to the current sector."""
    inputs = Inputs(spark, tables_dir)
    return sec.sector_returns(perf.total_return(inputs.panel), inputs.listings)


def sector_performance_report(spark: SparkSession, tables_dir: str, min_count: int = 5) -> DataFrame:
    """Mean, std and count of percent total return per sector with enough symbols."""
    inputs = Inputs(spark, tables_dir)
    return sec.sector_performance(sec.sector_returns(perf.total_return(inputs.panel), inputs.listings), min_count)


# Drawdowns ---------------------------------------------------------------------------------

def drawdown_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wealth, running peak and drawdown per symbol and return date."""
    return risk.drawdown_series(Inputs(spark, tables_dir).returns).select(
        "symbol", "date", "wealth", "peak", "drawdown")


def drawdown_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drawdown and underwater-run number per symbol and return date."""
    return dd.drawdown_labels(Inputs(spark, tables_dir).returns).select("symbol", "date", "drawdown", "episode")


def drawdown_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every drawdown episode with depth, trough, durations and recovery."""
    return dd.drawdown_episodes(dd.drawdown_labels(Inputs(spark, tables_dir).returns))


def largest_drawdowns(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n deepest episodes of every panel symbol."""
    episodes = dd.drawdown_episodes(dd.drawdown_labels(Inputs(spark, tables_dir).returns))
    return dd.largest_drawdowns(episodes, n).select("symbol", "rank", *dd.EPISODE_COLUMNS)


def drawdown_midpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date and wealth of each episode's middle row."""
    return dd.drawdown_midpoints(dd.drawdown_labels(Inputs(spark, tables_dir).returns))


def drawdown_chart_series(spark: SparkSession, tables_dir: str, symbols: list[str] | None = None,
                          n: int = 3) -> DataFrame:
    """The n deepest episodes of the chosen symbols (default: the first panel symbol)."""
    inputs = Inputs(spark, tables_dir)
    if symbols is None:
        symbols = [r["symbol"] for r in perf.first_symbols(inputs.panel.symbol_table(), 1).collect()]
    # A short list of names: the filter on the partition column reaches below the windows,
    # so labels and episodes are computed for the chosen symbols only.
    wanted = sorted({s for s in symbols if s is not None})
    rets = inputs.returns.where(F.col("symbol").isin(wanted) if wanted else F.lit(False))
    return dd.drawdown_chart_series(dd.drawdown_labels(rets), n)


def default_drawdown_symbols(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Top n by mean volume over all bars that are also in the panel."""
    inputs = Inputs(spark, tables_dir)
    return dd.default_drawdown_symbols(inputs.curated, inputs.panel.symbol_table(), n)


def drawdown_report(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The five deepest episodes of the default drawdown symbols."""
    inputs = Inputs(spark, tables_dir)
    chosen = dd.default_drawdown_symbols(inputs.curated, inputs.panel.symbol_table()).select("symbol")
    labels = dd.drawdown_labels(inputs.returns.join(chosen, "symbol", "left_semi"))
    ranked = dd.largest_drawdowns(dd.drawdown_episodes(labels), n)
    return ranked.select("symbol", "rank", "start_date", "end_date",
                         F.col("max_drawdown_pct").alias("max_drawdown"), "max_drawdown_date", "recovery_date",
                         "duration_days", "recovery_duration_days")


# Distributions and correlation -------------------------------------------------------------


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ordered pairs of panel symbols with their return correlation."""
    return corr.correlation_matrix(Inputs(spark, tables_dir).returns)


def correlation_report(spark: SparkSession, tables_dir: str, min_corr: float | None = None) -> DataFrame:
    """Each pair once, weak correlations blanked below ``min_corr``."""
    return corr.correlation_pairs(Inputs(spark, tables_dir).returns, min_corr)


# Forecasting -------------------------------------------------------------------------------


def market_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each symbol moves with the mean return of all symbols."""
    inputs = Inputs(spark, tables_dir)
    return inputs.panel.symbol_table().join(corr.market_beta(inputs.returns), "symbol", "left")


def lagged_features(spark: SparkSession, tables_dir: str, feature_window: int = 30) -> DataFrame:
    """The 29 previous daily returns per symbol and date."""
    return feat.lagged_features(Inputs(spark, tables_dir).panel.prices, feature_window)


def forward_return(spark: SparkSession, tables_dir: str, target_days: int = 5) -> DataFrame:
    """The simple return over the next five priced rows."""
    return feat.forward_return(Inputs(spark, tables_dir).panel.prices, target_days)


def training_samples(spark: SparkSession, tables_dir: str, feature_window: int = 30, target_days: int = 5) -> DataFrame:
    """Features and target split chronologically 80/20 per symbol."""
    return feat.training_samples(Inputs(spark, tables_dir).panel.prices, feature_window, target_days)


def standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples with features z-scored by training statistics."""
    return feat.standardized_features(feat.training_samples(Inputs(spark, tables_dir).panel.prices))


def _linear(spark: SparkSession, tables_dir: str):
    inputs = Inputs(spark, tables_dir)
    samples = feat.standardized_features(feat.training_samples(inputs.panel.prices))
    return lin.linear_forecast(samples, inputs.panel.symbol_table())


def linear_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out predictions of the per-symbol least-squares forecast."""
    return _linear(spark, tables_dir)[1]


def prediction_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of actual and predicted hold-out returns per symbol."""
    return lin.prediction_correlation(_linear(spark, tables_dir)[1])


def arima_order_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The AIC-best ARIMA(p,1,q) order per symbol on its whole price series."""
    return arima.arima_orders(arima.arima_models(Inputs(spark, tables_dir).panel.prices))


def arima_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen order fitted to the first 80% of each symbol's prices."""
    return arima.arima_models(Inputs(spark, tables_dir).panel.prices).drop("aic", "n_obs", "forecasts")


def arima_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multi-step hold-out price forecasts paired with actual prices."""
    return arima.arima_forecasts(arima.arima_models(Inputs(spark, tables_dir).panel.prices))


# Reports -----------------------------------------------------------------------------------

def dashboard_series(spark: SparkSession, tables_dir: str, n: int = 5, symbols: list[str] | None = None) -> DataFrame:
    """Five chart series of the given symbols, or the top n by total return, in long form."""
    from tickerlake.plans.reports import dashboard_series as build
    inputs = Inputs(spark, tables_dir)
    return build(inputs.curated, inputs.panel, inputs.returns, n, symbols)
