"""Work and memory of a task stay bounded when tables grow."""

import datetime as dt
import tempfile
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from compare import diff_rows
from tickerlake.operators import adjustments, arima, correlation, features, linear, panel, performance, watchlists
from tickerlake.sources import csv_files
from tickerlake.streaming.store import CuratedBarsStore
from test_incremental import made_up_feed

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)]


def made_up_closes(spark, symbols=("A", "B", "C")):
    rng = np.random.default_rng(7)
    rows = [(s, day, float(c), 1) for s in symbols for day, c in zip(DAYS, 50 + rng.normal(size=len(DAYS)).cumsum(), strict=True)]
    return spark.createDataFrame(rows, "symbol string, trade_date date, close double, volume long")


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_compacted_store_is_read_as_it_is(spark):
    bars, _ = made_up_feed(spark)
    store = CuratedBarsStore(spark, tempfile.mkdtemp(prefix="compacted-"))
    store.apply(bars, 0)
    expected = store.read().collect()
    store.compact()
    assert "Aggregate" not in plan(store.read()) and not diff_rows(store.read().collect(), expected)


def test_panels_and_lists_are_dealt_out_by_their_size(spark, monkeypatch):
    closes = made_up_closes(spark)
    expected = panel.load_prices(closes).prices.collect()
    monkeypatch.setattr(panel, "ROWS_PER_TASK", 20)
    prices = panel.load_prices(closes).prices
    assert prices.rdd.getNumPartitions() == 12 and not diff_rows(prices.collect(), expected)
    monkeypatch.setattr(panel, "ROWS_PER_TASK", 1000)
    lists = spark.createDataFrame([(1, "A"), (2, "A"), (2, "B")], "watchlist_id long, symbol string")
    # Both sides of the join, and the panel below it.
    assert plan(watchlists.rows_on_lists(lists, prices)).count(", 12") == 3
    assert "RepartitionByExpression [date" in plan(panel.pivot_wide(prices))


def test_small_panels_are_in_parts_as_small_as_those_of_large_ones(spark):
    rows = spark.range(10)
    assert panel.deal_out(rows, 8_600_000, "id").rdd.getNumPartitions() == 18
    assert panel.deal_out(rows, 86_000_000, "id").rdd.getNumPartitions() == 172


def test_actions_are_placed_without_searching_the_calendar(spark):
    prices = panel.load_prices(made_up_closes(spark).where("dayofweek(trade_date) between 2 and 6"))
    made_up = [("A", day, "dividend", 1.0) for day in ("2023-12-31", "2024-01-01", "2024-01-05", "2024-01-06", "2024-01-08", "2024-02-10", None)]
    actions = spark.createDataFrame(made_up, "symbol string, ex_date string, kind string, value double").withColumn("ex_date", F.to_date("ex_date"))
    placed = adjustments.actions_by_date(actions, prices)
    found = {day.isoformat(): on_it["dividend"] for day, on_it in placed.first()["actions"].items()}
    assert found == {"2024-01-05": 1.0, "2024-01-08": 2.0} and "lambda" not in plan(placed)


def test_empty_weeks_are_made_without_a_join(spark):
    made_up = [("A", "2024-01-07", 5), ("A", "2024-01-28", 7), ("A", "2024-02-04", None), ("B", "2024-01-14", 2)]
    weekly = spark.createDataFrame(made_up, "symbol string, week_end string, volume long").withColumn("week_end", F.to_date("week_end"))
    filled = performance.fill_weeks(weekly)
    found = sorted((r["symbol"], r["week_end"].isoformat()[5:], r["volume"]) for r in filled.collect())
    assert found == [("A", "01-07", 5), ("A", "01-14", 0), ("A", "01-21", 0), ("A", "01-28", 7), ("A", "02-04", 0), ("B", "01-14", 2)]
    assert "Join" not in plan(filled)


def test_large_blocks_move_each_vector_a_few_times(spark):
    for n_symbols in (100, 2_000, 30_000):
        assert -(-n_symbols // correlation.symbols_in_block(n_symbols)) <= 8
    assert correlation.symbols_in_block(60_000) == 4096


def test_wide_file_in_parts(spark, tmp_path, monkeypatch):
    rows = panel.load_prices(made_up_closes(spark)).prices
    monkeypatch.setattr(csv_files, "WIDE_CELLS", 30)
    csv_files.write_wide_csv(rows, f"{tmp_path}/wide")
    parts = [p.read_text().splitlines() for p in sorted(Path(f"{tmp_path}/wide").glob("part-*"))]
    parts = [p for p in parts if p]
    assert len(parts) > 1 and all(p[0] == 'date,"A","B","C"' for p in parts)
    assert [line.split(",")[0] for p in parts for line in p[1:]] == [str(d) for d in DAYS]


def test_features_are_scaled_without_a_join(spark):
    samples = features.training_samples(panel.load_prices(made_up_closes(spark)).prices, feature_window=5)
    scaled = features.standardized_features(samples)
    assert "Join" not in plan(scaled)
    got = np.array([r["features"] for r in scaled.where("symbol = 'A' and split = 'train'").collect()])
    assert np.allclose(got.mean(axis=0), 0) and np.allclose(got.std(axis=0), 1)


def test_least_squares_solves_small_equations(monkeypatch):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 6))
    y = x @ np.arange(6) + rng.normal(size=400)
    exact = np.linalg.lstsq(np.c_[np.ones(400), x], y, rcond=None)[0]
    twice = linear.least_squares(np.c_[x, x[:, :1]], y)[1]
    assert np.allclose(twice[0] + twice[-1], exact[1])
    monkeypatch.setattr(np.linalg, "lstsq", None)
    intercept, coefficients = linear.least_squares(x, y)
    assert np.allclose(np.r_[intercept, coefficients], exact, rtol=1e-11)


def test_arima_transforms_the_series_once(monkeypatch):
    rng = np.random.default_rng(5)
    y = rng.normal(size=300)
    y[1:] += 0.5 * y[:-1]
    seen, rfft = [], np.fft.rfft
    monkeypatch.setattr(np.fft, "rfft", lambda x, n: seen.append(np.array_equal(x, y)) or rfft(x, n))
    arima.fit_arma(y, 1, 2)
    assert sum(seen) == 1
    for coefs in rng.normal(size=(500, 3)):
        assert arima._stable(np.empty(0), coefs) == all(np.abs(np.roots(np.r_[1.0, coefs])) < 1 - arima.MARGIN)


def test_predictions_build_the_samples_once(spark):
    samples = features.training_samples(panel.load_prices(made_up_closes(spark)).prices, feature_window=3, target_days=1)
    _, predictions, _ = linear.linear_forecast(samples, samples.select("symbol").distinct())
    assert "Join" not in plan(predictions)
    expected = linear.predict_linear(samples, linear.fit_linear(samples)).collect()
    assert expected and sorted(predictions.collect()) == sorted(expected)


def test_arima_solves_small_equations(monkeypatch):
    rng = np.random.default_rng(8)
    rows, target = rng.normal(size=(4, 300)), rng.normal(size=300)
    exact = np.linalg.lstsq(rows.T, target, rcond=None)[0]
    twice = arima._least_squares(np.vstack([rows, rows[:1]]), target)
    assert np.allclose([twice[0] + twice[-1], *twice[1:4]], exact)
    monkeypatch.setattr(np.linalg, "lstsq", None)
    assert np.allclose(arima._least_squares(rows, target), exact, rtol=1e-11)


def test_arima_steps_transform_nothing_but_the_series(monkeypatch):
    rng = np.random.default_rng(6)
    y = rng.normal(size=300)
    y[1:] += 0.5 * y[:-1]
    seen, rfft = [], np.fft.rfft
    monkeypatch.setattr(np.fft, "rfft", lambda x, n: seen.append(np.array_equal(x, y)) or rfft(x, n))
    arima.fit_arma(y, 1, 2)
    assert seen and all(seen)
    for ma in ([0.4, -0.2], [-1.95, 0.9506], [0.98]):
        errors = y.tolist()
        for _ in range(2):
            for t in range(len(errors)):
                errors[t] -= sum(c * errors[t - j] for j, c in enumerate(ma, 1) if t >= j)
        assert np.allclose(arima._without_ma(y, np.array(ma), 2), errors, rtol=1e-8, atol=1e-8 * np.abs(errors).max())


def test_forecasts_leave_python_as_columns(spark):
    prices = panel.load_prices(made_up_closes(spark)).prices
    models = arima.arima_models(prices)
    assert "FlatMapGroupsInArrow" in plan(models)
    held_out = arima.arima_forecasts(models).select("symbol", "date", F.col("actual").alias("close")).collect()
    assert sorted(held_out) == sorted(prices.where(F.col("date") >= DAYS[32]).collect())


def test_few_copies_of_a_vector_meet_all_others(spark):
    for n_symbols, most in ((100, 2), (20_000, 4), (85_000, 12)):
        n = correlation.grid_columns(n_symbols, correlation.symbols_in_block(n_symbols))
        assert n + 1 <= most and n_symbols / n <= 2 * correlation.LARGEST_BLOCK
    rng = np.random.default_rng(9)
    series = {f"S{i}": rng.normal(size=12) * (i != 5) for i in range(40)}
    returns = spark.createDataFrame([(s, d, float(r)) for s, rs in series.items() for d, r in zip(DAYS, rs)], "symbol string, date date, ret double")
    for block_size in (2, 4, 100):
        found = correlation.correlation_matrix(returns, block_size).collect()
        assert len(found) == len({(r.symbol_a, r.symbol_b) for r in found}) == 1600
        for a, b, value in found:
            assert value is None if "S5" in (a, b) else abs(value - np.corrcoef(series[a], series[b])[0, 1]) < 1e-12
