"""Chart-ready report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.columns import SESSIONS_PER_YEAR
from tickerlake.operators import performance as perf
from tickerlake.operators.panel import Panel, select_symbols


def dashboard_series(curated: DataFrame, panel: Panel, returns: DataFrame, n: int = 5,
                     symbols: list[str] | DataFrame | None = None) -> DataFrame:
    """(symbol, metric, date, value) for rebased price, cumulative return, rolling
    volatility, annualised rolling mean and weekly volume of the chosen symbols
    (default: the top n by total return)."""
    if symbols is None:
        # At most n names: look them up first, so the filter reaches the scans and every
        # series is computed for these symbols only (calendar and cut-off stay panel-wide).
        symbols = [r["symbol"] for r in perf.top_by_total_return(panel, n).select("symbol").collect()]

    def pick(df: DataFrame) -> DataFrame:
        return select_symbols(df, symbols)

    rebased = perf.rebased_prices(Panel(pick(panel.prices), panel.calendar, panel.cutoff)).select(
        "symbol", F.lit("price_rebased").alias("metric"), "date", F.col("price_rebased").alias("value"))
    chosen_returns = pick(returns)
    cumulative = perf.cumulative_returns(chosen_returns).select(
        "symbol", F.lit("cumulative_return").alias("metric"), "date", F.col("cumulative_return").alias("value"))
    rolling = perf.rolling_statistics(chosen_returns, 30, SESSIONS_PER_YEAR, annualize_mean=True)
    vol = rolling.select("symbol", F.lit("rolling_volatility").alias("metric"), "date",
                         F.col("rolling_volatility").alias("value"))
    mean = rolling.select("symbol", F.lit("rolling_mean").alias("metric"), "date",
                          F.col("rolling_mean").alias("value"))
    weekly = perf.weekly_volume(pick(curated)).select(
        "symbol", F.lit("weekly_volume").alias("metric"), F.col("week_end").alias("date"),
        F.col("volume").cast("double").alias("value"))
    return rebased.unionByName(cumulative).unionByName(vol).unionByName(mean).unionByName(weekly)


MODEL_TYPES = ("linear", "arima")


def build_models(prices: DataFrame, model_type: str = "linear", feature_window: int = 30, target_days: int = 5):
    """Train and score one model type for every symbol of the panel.

    Returns (models, predictions, summary). 'linear' fits lagged-return least squares, and its
    coefficients apply to plain returns; 'arima' chooses, fits and forecasts ARIMA(p,1,q). Symbols with
    too little data get status 'failed' rather than failing the job.
    """
    if model_type not in MODEL_TYPES:
        raise ValueError(f"unknown model type {model_type!r}; expected one of {MODEL_TYPES}")
    if model_type == "linear":
        from tickerlake.operators import features, linear
        samples = features.training_samples(prices, feature_window, target_days)
        return linear.linear_forecast(samples, prices.select("symbol").distinct())
    from tickerlake.operators import arima
    models = arima.arima_models(prices)
    return models, arima.arima_forecasts(models), arima.arima_summary(models)
