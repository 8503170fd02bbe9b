"""Jobs that store their outputs under an output root.

Each job function takes ``(spark, tables_dir, out_dir)`` and returns its main result,
read back from what it wrote. Every output is replaced whole (``overwrite``), so rerunning
a job, or restarting it after a stop, leaves one complete copy of each table. Without an
``out_dir`` a job writes to a new folder below the shared work folder.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import adjustments as adj
from tickerlake.operators import arima
from tickerlake.operators import backtests as bt
from tickerlake.operators import curation as cur
from tickerlake.operators import drawdowns as dd
from tickerlake.operators import features as feat
from tickerlake.operators import linear as lin
from tickerlake.operators import returns as ret
from tickerlake.operators import watchlists as wl
from tickerlake.operators.minimum_risk import minimum_risk, returns_by_day
from tickerlake.operators.panel import filter_by_sector, pivot_wide, select_symbols
from tickerlake.operators.performance import rolling_statistics, top_by_volume, total_return
from tickerlake.operators.registry import current_linear_settings, merge_models
from tickerlake.operators.risk import summary_statistics
from tickerlake.plans.inputs import Inputs
from tickerlake.plans.reports import dashboard_series
from tickerlake.session import run_folder
from tickerlake.sources import csv_files as csv
from tickerlake.sources import (
    read_bar_files, read_bars, read_corporate_actions, read_listings, read_model_registry, read_watchlists,
)
from tickerlake.sources.sinks import read_written, returns_path, write_json_records, write_table
from tickerlake.sources.tables import MODEL_METRICS_TYPE, MODEL_PARAMS_TYPE
from tickerlake.streaming.merge import merge_files
from tickerlake.streaming.store import CuratedBarsStore


def _p(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def bars_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curate delivered bars; store curated bars, quarantined rows and the copy count."""
    out_dir = out_dir or run_folder(spark, "bars_ingest")
    raw = read_bars(spark, tables_dir)
    write_table(cur.curate_bars(raw), _p(out_dir, "curated_bars"))
    curated = read_written(spark, _p(out_dir, "curated_bars"))
    write_table(cur.quarantine_bars(raw, curated, whole=True), _p(out_dir, "quarantine"))
    write_table(cur.count_exact_copies(raw), _p(out_dir, "copies_dropped"))
    return curated


def listings_current(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the current sector table."""
    out_dir = out_dir or run_folder(spark, "listings_current")
    write_table(cur.listings_current(read_listings(spark, tables_dir)), _p(out_dir, "listings_current"))
    return read_written(spark, _p(out_dir, "listings_current"))


def bar_file_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the file audit and the list of truncated deliveries."""
    out_dir = out_dir or run_folder(spark, "bar_file_audit")
    audit = cur.bar_file_audit(read_bars(spark, tables_dir), read_bar_files(spark, tables_dir))
    write_table(audit, _p(out_dir, "bar_file_audit"))
    stored = read_written(spark, _p(out_dir, "bar_file_audit"))
    write_table(cur.truncated_files(stored), _p(out_dir, "truncated_files"))
    return stored


def bar_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the quarantine table."""
    out_dir = out_dir or run_folder(spark, "bar_quarantine")
    write_table(cur.quarantine_bars(read_bars(spark, tables_dir)), _p(out_dir, "quarantine"))
    return read_written(spark, _p(out_dir, "quarantine"))


def watchlist_resolution(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store resolved entries and the rejects table (entries that are not ok)."""
    out_dir = out_dir or run_folder(spark, "watchlist_resolution")
    res = wl.watchlist_resolution(read_watchlists(spark, tables_dir), read_bars(spark, tables_dir))
    write_table(res, _p(out_dir, "watchlist_entries"))
    stored = read_written(spark, _p(out_dir, "watchlist_entries"))
    write_table(wl.watchlist_rejects(stored), _p(out_dir, "watchlist_rejects"))
    return stored


def listings_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fold the listings export into the stored history.

    Each run writes the whole history as a new version and marks it once it is complete. The
    next run starts from the latest marked version, so a stop at any point loses nothing.
    """
    out_dir = out_dir or run_folder(spark, "listings_history")
    path, marks = _p(out_dir, "listings_history"), _p(out_dir, "listings_history_marks")
    history = cur.listings_history(read_listings(spark, tables_dir))
    try:
        latest = spark.read.schema("complete boolean, version long").parquet(marks).agg(F.max("version")).first()[0]
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        latest = None
    if latest is not None:
        history = cur.merge_listing_export(read_written(spark, f"{path}/version={latest}"), read_listings(spark, tables_dir))
    version = 0 if latest is None else latest + 1
    write_table(history, f"{path}/version={version}")
    write_table(spark.range(1).select(F.lit(True).alias("complete")), f"{marks}/version={version}")
    return read_written(spark, f"{path}/version={version}")


def load_prices(spark: SparkSession, tables_dir: str, out_dir: str | None = None, sector: str | None = None,
                top_n: int | None = None, wide: bool = True, min_coverage: float = 0.8) -> DataFrame:
    """Store the panel in long form and, optionally, wide (one column per symbol)."""
    out_dir = out_dir or run_folder(spark, "load_prices")
    panel = Inputs(spark, tables_dir, sector, top_n, min_coverage).panel
    write_table(panel.prices.select("symbol", "date", "close"), _p(out_dir, "prices"))
    stored = read_written(spark, _p(out_dir, "prices"))
    if wide:
        write_table(pivot_wide(stored), _p(out_dir, "prices_wide"))
    return stored


def daily_returns(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the aligned daily returns in a table named after their period."""
    path = returns_path(out_dir or run_folder(spark, "returns"), "daily")
    write_table(Inputs(spark, tables_dir).returns.select("symbol", "date", "close", "ret"), path)
    return read_written(spark, path)


def returns_statistics_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              sector: str | None = None, top_n: int | None = None) -> DataFrame:
    """Store prices, daily returns and the statistics table; return the statistics."""
    out_dir = out_dir or run_folder(spark, "returns_statistics_report")
    inputs = Inputs(spark, tables_dir, sector, top_n)
    # Each output is computed from the one stored before it, never from the raw lineage.
    write_table(inputs.panel.prices.select("symbol", "date", "close"), _p(out_dir, "prices"))
    inputs.panel.prices = read_written(spark, _p(out_dir, "prices"))
    write_table(inputs.returns.select("symbol", "date", "close", "ret"), returns_path(out_dir, "daily"))
    stored_returns = read_written(spark, returns_path(out_dir, "daily"))
    write_table(summary_statistics(stored_returns, inputs.factor), _p(out_dir, "statistics"))
    return read_written(spark, _p(out_dir, "statistics"))


def adjusted_prices(spark: SparkSession, tables_dir: str, out_dir: str | None = None, inputs: Inputs | None = None) -> DataFrame:
    """Store the price panel with closes adjusted for dividends and splits next to the plain ones."""
    out_dir = out_dir or run_folder(spark, "adjusted_prices")
    panel = (inputs or Inputs(spark, tables_dir)).panel
    write_table(adj.adjusted_prices(panel, read_corporate_actions(spark, tables_dir)), _p(out_dir, "adjusted_prices"))
    return read_written(spark, _p(out_dir, "adjusted_prices"))


def adjusted_statistics_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Risk and return with dividends reinvested and splits undone, next to the plain price return.

    Stores adjusted prices, adjusted daily returns and the statistics.
    """
    out_dir = out_dir or run_folder(spark, "adjusted_statistics_report")
    inputs = Inputs(spark, tables_dir)
    prices = adjusted_prices(spark, tables_dir, out_dir, inputs)
    plain = replace(inputs.panel, prices=prices.select("symbol", "date", "close"))
    adjusted = adj.adjusted_panel(inputs.panel, prices)
    write_table(ret.daily_returns(adjusted).select("symbol", "date", "close", "ret"), _p(out_dir, "adjusted_daily_returns"))
    statistics = summary_statistics(read_written(spark, _p(out_dir, "adjusted_daily_returns")), inputs.factor)
    totals = total_return(plain).select("symbol", F.col("total_return").alias("price_return")).join(
        total_return(adjusted).select("symbol", "total_return"), "symbol")
    write_table(totals.join(statistics, "symbol", "left"), _p(out_dir, "adjusted_statistics"))
    return read_written(spark, _p(out_dir, "adjusted_statistics"))


def drawdown_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None, n: int = 5,
                    inputs: Inputs | None = None, symbols: list[str] | None = None) -> DataFrame:
    """Store one JSON record per chosen symbol with its deepest episodes.

    Without ``symbols``, those with the highest mean volume are chosen.
    """
    out_dir = out_dir or run_folder(spark, "drawdown_report")
    inputs = inputs or Inputs(spark, tables_dir)
    if symbols is None:
        chosen = dd.default_drawdown_symbols(inputs.curated, inputs.panel.symbol_table()).select("symbol")
    else:
        chosen = select_symbols(inputs.panel.symbol_table(), symbols).select("symbol")
    labels = dd.drawdown_labels(inputs.returns.join(chosen, "symbol", "left_semi"))
    ranked = dd.largest_drawdowns(dd.drawdown_episodes(labels), n)
    write_table(ranked, _p(out_dir, "drawdown_episodes"))
    stored = read_written(spark, _p(out_dir, "drawdown_episodes"))
    write_json_records(dd.drawdown_records(stored, chosen), _p(out_dir, "drawdowns_json"))
    return stored.select("symbol", "rank", "start_date", "end_date",
                         F.col("max_drawdown_pct").alias("max_drawdown"), "max_drawdown_date", "recovery_date",
                         "duration_days", "recovery_duration_days")


def drawdown_json_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the drawdown report and return its saved JSON lines, each with the symbol that it is about."""
    out_dir = out_dir or run_folder(spark, "drawdown_json_records")
    drawdown_report(spark, tables_dir, out_dir)
    lines = spark.read.text(_p(out_dir, "drawdowns_json"))
    return lines.select(F.json_object_keys("value")[0].alias("symbol"), F.col("value").alias("record"))


def watchlist_report_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None, watchlist_id: int | None = None) -> DataFrame:
    """Report on the symbols that users chose: one watchlist, or all of them.

    Each chosen symbol is computed once, whatever the number of lists that hold it. Stores their
    dashboard series, rolling statistics and five deepest drawdowns (JSON records), and
    returns one summary row per list and symbol.
    """
    out_dir = out_dir or run_folder(spark, "watchlist_report_run")
    inputs = Inputs(spark, tables_dir)
    watchlists = read_watchlists(spark, tables_dir)
    if watchlist_id is not None:
        watchlists = watchlists.where(F.col("watchlist_id") == watchlist_id)
    write_table(wl.panel_members(watchlists, inputs.panel.symbol_table()), _p(out_dir, "watchlist_symbols"))
    lists = read_written(spark, _p(out_dir, "watchlist_symbols"))
    chosen = lists.select("symbol").distinct()
    write_table(select_symbols(inputs.returns, chosen).select("symbol", "date", "close", "prev_close", "ret"), returns_path(out_dir, "daily"))
    returns = read_written(spark, returns_path(out_dir, "daily"))

    write_table(dashboard_series(inputs.curated, inputs.panel, returns, symbols=chosen), _p(out_dir, "dashboard_series"))
    write_table(rolling_statistics(returns), _p(out_dir, "rolling_statistics"))
    write_table(dd.drawdown_episodes(dd.drawdown_labels(returns)), _p(out_dir, "drawdown_episodes"))
    episodes = read_written(spark, _p(out_dir, "drawdown_episodes"))
    write_json_records(dd.drawdown_records(dd.largest_drawdowns(episodes, 5), chosen), _p(out_dir, "drawdowns_json"))

    last = F.col("date") == F.lit(inputs.panel.last_date).cast("date")
    series = read_written(spark, _p(out_dir, "dashboard_series")).where(last & (F.col("metric") == "cumulative_return"))
    deepest = episodes.groupBy("symbol").agg(F.count("*").alias("n_drawdowns"), F.min("max_drawdown_pct").alias("deepest_drawdown_pct"))
    summary = (chosen.join(series.select("symbol", F.col("value").alias("cumulative_return")), "symbol", "left")
               .join(read_written(spark, _p(out_dir, "rolling_statistics")).where(last).drop("date"), "symbol", "left")
               .join(deepest, "symbol", "left"))
    write_table(lists.join(summary, "symbol").select(
        "watchlist_id", "symbol", "cumulative_return", "rolling_mean", "rolling_volatility",
        F.coalesce("n_drawdowns", F.lit(0)).alias("n_drawdowns"), "deepest_drawdown_pct"), _p(out_dir, "summary"))
    return read_written(spark, _p(out_dir, "summary"))


def watchlist_portfolios(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Return and risk of each watchlist held in equal parts; stores the portfolios' daily returns and wealth."""
    out_dir = out_dir or run_folder(spark, "watchlist_portfolios")
    inputs = Inputs(spark, tables_dir)
    write_table(wl.panel_members(read_watchlists(spark, tables_dir), inputs.panel.symbol_table()), _p(out_dir, "watchlist_symbols"))
    lists = read_written(spark, _p(out_dir, "watchlist_symbols"))
    write_table(wl.portfolio_returns(lists, inputs.returns), _p(out_dir, "portfolio_returns"))
    return wl.portfolio_statistics(lists, read_written(spark, _p(out_dir, "portfolio_returns")), inputs.factor)


def watchlist_minimum_risk(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store and return the weights at which each watchlist fluctuates least, next to the risk of equal parts."""
    out_dir = out_dir or run_folder(spark, "watchlist_minimum_risk")
    inputs = Inputs(spark, tables_dir)
    write_table(returns_by_day(inputs.returns), _p(out_dir, "returns_by_day"))
    lists = wl.panel_members(read_watchlists(spark, tables_dir), inputs.panel.symbol_table())
    write_table(minimum_risk(lists, read_written(spark, _p(out_dir, "returns_by_day")), inputs.factor), _p(out_dir, "minimum_risk"))
    return read_written(spark, _p(out_dir, "minimum_risk"))


def leaders_backtest(spark: SparkSession, tables_dir: str, out_dir: str | None = None, top_n: int = 10, lookback: int = 6) -> DataFrame:
    """Hold each month the symbols that rose most over the last ``lookback`` months, and compare them with all symbols.

    Stores the symbols held in each month. Symbols count from their first close on, however late it is.
    """
    out_dir = out_dir or run_folder(spark, "leaders_backtest")
    panel = Inputs(spark, tables_dir, min_coverage=0).panel
    write_table(bt.past_and_next_returns(panel, lookback), _p(out_dir, "candidates"))
    candidates = read_written(spark, _p(out_dir, "candidates"))
    write_table(bt.monthly_leaders(candidates, top_n), _p(out_dir, "holdings"))
    return bt.leaders_against_all(read_written(spark, _p(out_dir, "holdings")), candidates)


def walk_forward_forecasts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refit the five-day forecast each quarter on the past alone, and compare its error with that of a plain average.

    Stores each forecast next to the return that followed.
    """
    out_dir = out_dir or run_folder(spark, "walk_forward_forecasts")
    samples = feat.training_samples(Inputs(spark, tables_dir).panel.prices)
    write_table(bt.walk_forward(samples), _p(out_dir, "walk_forward_predictions"))
    return bt.walk_forward_errors(read_written(spark, _p(out_dir, "walk_forward_predictions")))


def _registry_records(models: DataFrame, summary: DataFrame, model_type: str, trained_at: dt.datetime,
                      params: dict) -> DataFrame:
    p = F.struct(*[F.lit(params.get(f.name)).cast(f.dataType).alias(f.name) for f in MODEL_PARAMS_TYPE.fields])
    metrics = F.when(F.col("status") == "ok", F.struct(
        *[F.col(f.name).cast("double").alias(f.name) if f.name in summary.columns else F.lit(None).cast("double")
          .alias(f.name) for f in MODEL_METRICS_TYPE.fields]))
    return (summary.join(models, "symbol", "left")
            .select("symbol", F.lit(model_type).alias("model_type"), "status",
                    F.lit(trained_at).cast("timestamp").alias("trained_at"), p.alias("params"),
                    F.when(F.col("status") == "ok", F.col("coefficients")).alias("coefficients"),
                    metrics.alias("metrics")))


def linear_forecast_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        trained_at: dt.datetime | None = None) -> DataFrame:
    """Train and score the lagged-return forecast for every symbol.

    Stores models (intercept and coefficients), hold-out predictions, the per-symbol
    summary, and the registry with the new records merged in.
    """
    out_dir = out_dir or run_folder(spark, "linear_forecast_job")
    trained_at = trained_at or dt.datetime.now(dt.timezone.utc)
    inputs = Inputs(spark, tables_dir)
    # Samples feed the fit, the predictions and the counts: materialise them once.
    # They stay unscaled: the fit is the same, and the stored coefficients apply to any returns.
    samples = feat.training_samples(inputs.panel.prices).checkpoint()
    models, predictions, summary = lin.linear_forecast(samples, inputs.panel.symbol_table())
    write_table(models, _p(out_dir, "linear_models"))
    models = read_written(spark, _p(out_dir, "linear_models"))
    predictions = lin.predict_linear(samples, models)
    write_table(predictions, _p(out_dir, "linear_predictions"))
    metrics = lin.forecast_metrics(read_written(spark, _p(out_dir, "linear_predictions"))).drop("n_test")
    summary = summary.drop("mse", "rmse", "r2").join(metrics, "symbol", "left")
    write_table(summary, _p(out_dir, "linear_summary"))
    summary = read_written(spark, _p(out_dir, "linear_summary"))
    coefs = models.select("symbol", F.concat(F.array("intercept"), F.col("coefficients")).alias("coefficients"))
    records = _registry_records(coefs, summary, "linear", trained_at, {"feature_window": 30, "target_days": 5})
    write_table(merge_models(read_model_registry(spark, tables_dir), records), _p(out_dir, "model_registry"))
    return summary.select("symbol", "status", "n_train", "n_test", "mse", "rmse", "r2")


def linear_models(spark: SparkSession, tables_dir: str, out_dir: str | None = None, inputs: Inputs | None = None) -> DataFrame:
    """Fit and store the five-day forecast of every symbol: intercept and one coefficient for each of 29 past returns."""
    out_dir = out_dir or run_folder(spark, "linear_models")
    prices = (inputs or Inputs(spark, tables_dir)).panel.prices
    write_table(feat.training_samples(prices), _p(out_dir, "training_samples"))
    models = lin.fit_linear(read_written(spark, _p(out_dir, "training_samples")))
    write_table(models.select("symbol", "intercept", "coefficients", "n_train"), _p(out_dir, "linear_models"))
    return read_written(spark, _p(out_dir, "linear_models"))


def next_return_forecasts(spark: SparkSession, tables_dir: str, out_dir: str | None = None, models: DataFrame | None = None) -> DataFrame:
    """Forecast each symbol's coming five-day return from its latest closes with stored models.

    ``models`` is a table that :func:`linear_models` stored; without one, models are fitted and stored first.
    """
    out_dir = out_dir or run_folder(spark, "next_return_forecasts")
    inputs = Inputs(spark, tables_dir)
    models = linear_models(spark, tables_dir, out_dir, inputs) if models is None else models
    # Closes are filled, so the last 31 panel dates hold all returns that the features need.
    recent = inputs.panel.prices.where(F.col("date") >= F.lit(inputs.panel.calendar[-31:][0])) if inputs.panel.calendar else inputs.panel.prices
    write_table(lin.forecast_next(feat.latest_features(recent), models), _p(out_dir, "forecasts"))
    return read_written(spark, _p(out_dir, "forecasts"))


def linear_model_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         trained_at: dt.datetime | None = None) -> DataFrame:
    """Refit each registered linear forecast on current prices with its own window and horizon.

    Stores the models with their settings, the hold-out predictions and the registry, in which a
    successful fit replaces its symbol's record and a failed one doesn't. Returns the
    hold-out error of each next to the stored one.
    """
    out_dir = out_dir or run_folder(spark, "linear_model_refresh")
    trained_at = trained_at or dt.datetime.now(dt.timezone.utc)
    registry = read_model_registry(spark, tables_dir)
    settings = current_linear_settings(registry)
    write_table(feat.samples_by_settings(Inputs(spark, tables_dir).panel.prices, settings), _p(out_dir, "training_samples"))
    samples = read_written(spark, _p(out_dir, "training_samples"))
    models = lin.fit_linear(samples).join(settings.select("symbol", "feature_window", "target_days"), "symbol")
    write_table(models, _p(out_dir, "linear_models"))
    models = read_written(spark, _p(out_dir, "linear_models"))
    write_table(lin.predict_linear(samples, models), _p(out_dir, "linear_predictions"))
    metrics = lin.forecast_metrics(read_written(spark, _p(out_dir, "linear_predictions"))).drop("n_test")
    counts = lin.split_counts(samples)
    summary = settings.join(counts, "symbol", "left").join(metrics, "symbol", "left").select(
        "symbol", "model_id", "feature_window", "target_days", F.when(F.col("enough"), "ok").otherwise("failed").alias("status"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_train", "n_test")), "mse", "rmse", "r2", "stored_rmse")
    write_table(summary, _p(out_dir, "refresh_summary"))
    summary = read_written(spark, _p(out_dir, "refresh_summary"))
    coefs = models.select("symbol", F.concat(F.array("intercept"), F.col("coefficients")).alias("coefficients"))
    records = _registry_records(coefs, summary, "linear", trained_at, {c: F.col(c) for c in ("feature_window", "target_days")})
    write_table(merge_models(registry, records), _p(out_dir, "model_registry"))
    return summary


def arima_forecast_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       trained_at: dt.datetime | None = None) -> DataFrame:
    """Choose, fit, forecast and score ARIMA per symbol; store models, forecasts, registry."""
    out_dir = out_dir or run_folder(spark, "arima_forecast_job")
    trained_at = trained_at or dt.datetime.now(dt.timezone.utc)
    write_table(arima.arima_models(Inputs(spark, tables_dir).panel.prices), _p(out_dir, "arima_models"))
    models = read_written(spark, _p(out_dir, "arima_models"))
    write_table(arima.arima_forecasts(models), _p(out_dir, "arima_forecasts"))
    write_table(arima.arima_summary(models), _p(out_dir, "arima_summary"))
    summary = read_written(spark, _p(out_dir, "arima_summary"))
    coefs = models.select("symbol", F.concat("ar", "ma").alias("coefficients"))
    records = _registry_records(coefs, summary, "arima", trained_at, {c: F.col(c) for c in ("p", "d", "q")})
    write_table(merge_models(read_model_registry(spark, tables_dir), records), _p(out_dir, "model_registry"))
    return summary


def daily_analytics_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None, sector: str | None = None,
                        top_n: int | None = None) -> DataFrame:
    """The scheduled end-to-end run for one universe.

    Curated bars and current listings are written first and every later step reads them
    back, so the run's lineage is cut at its stored tables. Each table is replaced whole.
    """
    out_dir = out_dir or run_folder(spark, "daily_analytics_run")
    curated = bars_ingest(spark, tables_dir, out_dir)
    listings = listings_current(spark, tables_dir, out_dir)
    inputs = Inputs(spark, tables_dir, sector, top_n, curated=curated, listings=listings)
    write_table(inputs.panel.prices.select("symbol", "date", "close"), _p(out_dir, "prices"))
    # Later reports read the stored panel instead of recomputing it.
    inputs.panel.prices = read_written(spark, _p(out_dir, "prices"))
    for period in ret.PERIODS:
        rets = ret.period_returns(inputs.panel, period)
        write_table(rets.select("symbol", ret.PERIOD_COLUMN[period], "close", "ret"), returns_path(out_dir, period))
    stored_returns = read_written(spark, returns_path(out_dir, "daily"))
    write_table(summary_statistics(stored_returns, inputs.factor), _p(out_dir, "statistics"))
    drawdown_report(spark, tables_dir, out_dir, inputs=inputs)
    write_table(dashboard_series(inputs.curated, inputs.panel, inputs.returns), _p(out_dir, "dashboard_series"))
    return read_written(spark, _p(out_dir, "statistics"))


def csv_analysis_run(spark: SparkSession, bars_csv: str, sectors_csv: str | None = None, out_dir: str | None = None,
                     sector: str | None = None, top_n: int | None = None) -> DataFrame:
    """The analysis from CSV files alone: a file of bars and, if there is one, of sectors.

    Stores the price panel and the daily returns as wide CSV files (a column for each symbol)
    and the statistics, which are returned as read back. ``top_n`` takes the largest symbols by
    market cap, or by mean volume where no caps are known.
    """
    out_dir = out_dir or run_folder(spark, "csv_analysis_run")
    write_table(csv.read_bars_csv(spark, bars_csv), _p(out_dir, "bars"))
    bars = read_written(spark, _p(out_dir, "bars"))
    listings = csv.read_sectors_csv(spark, sectors_csv) if sectors_csv else None
    if top_n and (listings is None or listings.where("market_cap is not null").isEmpty()):
        if sector is not None:
            bars = select_symbols(bars, filter_by_sector(bars, listings, sector))
        bars, sector, top_n = select_symbols(bars, top_by_volume(bars, top_n)), None, None
    inputs = Inputs(spark, "", sector, top_n, curated=bars, listings=listings)
    write_table(inputs.panel.prices.select("symbol", "date", "close"), _p(out_dir, "prices"))
    inputs.panel.prices = read_written(spark, _p(out_dir, "prices"))
    csv.write_wide_csv(inputs.panel.prices, _p(out_dir, "prices_csv"))
    write_table(inputs.returns.select("symbol", "date", "close", "ret"), returns_path(out_dir, "daily"))
    returns = read_written(spark, returns_path(out_dir, "daily"))
    csv.write_wide_csv(returns, f"{returns_path(out_dir, 'daily')}_csv", "ret")
    csv.write_statistics_csv(summary_statistics(returns, inputs.factor), _p(out_dir, "statistics_csv"))
    return csv.read_statistics_csv(spark, _p(out_dir, "statistics_csv"))


def bars_incremental_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           days_per_batch: int = 90) -> DataFrame:
    """Apply delivered files in arrival order as upserts into the curated bars table.

    Progress is recorded per batch, so rerunning after a stop applies only what is
    missing. The table is compacted at the end and returned.
    """
    out_dir = out_dir or run_folder(spark, "bars_incremental_merge")
    store = CuratedBarsStore(spark, _p(out_dir, "curated_bars"))
    merge_files(read_bars(spark, tables_dir), read_bar_files(spark, tables_dir), store, days_per_batch)
    store.compact()
    return store.read()
