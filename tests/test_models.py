"""Forecast models: known coefficients are recovered and predictions match NumPy."""

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from tickerlake.operators import arima, features, linear
from tickerlake.plans import jobs, queries
from tickerlake.plans.inputs import Inputs


def prices_frame(spark, series: dict[str, np.ndarray]):
    start = dt.date(2015, 1, 1)
    rows = [(s, start + dt.timedelta(days=i), float(p)) for s, ps in series.items() for i, p in enumerate(ps)]
    return spark.createDataFrame(rows, "symbol string, date date, close double")


def test_linear_recovers_exact_relation(spark):
    rng = np.random.default_rng(7)
    n, w = 400, 4
    x = rng.normal(size=(n, w - 1))
    beta = np.array([0.5, -1.0, 2.0])
    y = 0.1 + x @ beta
    rows = [("S", dt.date(2020, 1, 1) + dt.timedelta(days=i), i, "train" if i < 320 else "test",
             x[i].tolist(), float(y[i])) for i in range(n)]
    samples = spark.createDataFrame(rows, "symbol string, date date, index int, split string, "
                                          "features array<double>, target double")
    model = linear.fit_linear(samples).first()
    assert model["intercept"] == pytest.approx(0.1, abs=1e-9)
    assert model["coefficients"] == pytest.approx(beta.tolist(), abs=1e-9)
    preds = linear.predict_linear(samples, linear.fit_linear(samples))
    metrics = linear.forecast_metrics(preds).first()
    assert metrics["mse"] == pytest.approx(0, abs=1e-18) and metrics["r2"] == pytest.approx(1.0)


def test_linear_predictions_match_numpy(spark, tables):
    samples = features.standardized_features(features.training_samples(
        Inputs(spark, tables).panel.prices)).cache()
    preds = {(r["symbol"], r["index"]): r["predicted"]
             for r in queries.linear_predictions(spark, tables).collect()}
    symbol = sorted({s for s, _ in preds})[0]
    rows = samples.where(F.col("symbol") == symbol).orderBy("index").collect()
    train = [r for r in rows if r["split"] == "train"]
    test = [r for r in rows if r["split"] == "test"]
    x = np.array([r["features"] for r in train])
    y = np.array([r["target"] for r in train])
    a = np.column_stack([np.ones(len(x)), x])
    coef, *_ = np.linalg.lstsq(a, y, rcond=None)
    expected = [coef[0] + np.dot(coef[1:], r["features"]) for r in test]
    got = [preds[(symbol, i)] for i in range(len(test))]
    assert got == pytest.approx(expected, rel=1e-6, abs=1e-9)


def test_standardized_training_means_are_zero(spark, tables):
    std = queries.standardized_features(spark, tables).where(F.col("split") == "train")
    pos = std.select("symbol", F.posexplode("features").alias("j", "x")).groupBy("symbol", "j").agg(F.avg("x").alias("m"))
    assert pos.agg(F.max(F.abs("m"))).first()[0] < 1e-9


def test_prediction_correlation_is_symmetric(spark):
    rows = [("A", i, dt.date(2020, 1, 1), float(i), float(i * i)) for i in range(10)]
    rows += [("FLAT", i, dt.date(2020, 1, 1), 1.0, float(i)) for i in range(5)]
    preds = spark.createDataFrame(rows, "symbol string, index int, date date, actual double, predicted double")
    swapped = preds.select("symbol", "index", "date", F.col("predicted").alias("actual"),
                           F.col("actual").alias("predicted"))
    a = {r["symbol"]: r["correlation"] for r in linear.prediction_correlation(preds).collect()}
    b = {r["symbol"]: r["correlation"] for r in linear.prediction_correlation(swapped).collect()}
    assert a["A"] == pytest.approx(b["A"]) and a["A"] == pytest.approx(np.corrcoef(range(10), [i * i for i in range(10)])[0, 1])
    assert a["FLAT"] is None


def simulated(ar=(), ma=(), n=2000, seed=3) -> np.ndarray:
    """Differences of a made-up series with known coefficients."""
    shocks = np.random.default_rng(seed).normal(size=n)
    y = np.zeros(n)
    for t in range(n):
        y[t] = shocks[t] + sum(c * y[t - i] for i, c in enumerate(ar, 1) if t >= i) + sum(c * shocks[t - j] for j, c in enumerate(ma, 1) if t >= j)
    return y


def plain_errors(y, ar, ma) -> np.ndarray:
    e = np.zeros(len(y))
    for t in range(len(y)):
        e[t] = y[t] - sum(c * y[t - i] for i, c in enumerate(ar, 1) if t >= i) - sum(c * e[t - j] for j, c in enumerate(ma, 1) if t >= j)
    return e


@pytest.mark.parametrize(("ar", "ma"), [((0.6,), ()), ((), (-0.78,)), ((), (0.9,)), ((0.5, -0.3), (0.4,)), ((), (0.3, 0.2, -0.4))])
def test_no_nearby_coefficients_fit_better(ar, ma):
    y = simulated(ar, ma)
    got_ar, got_ma, sse = arima.fit_arma(y, len(ar), len(ma))
    assert [*got_ar, *got_ma] == pytest.approx([*ar, *ma], abs=0.1)
    found = np.r_[got_ar, got_ma]
    assert sse == pytest.approx((plain_errors(y, got_ar, got_ma) ** 2).sum())
    for k in range(len(found)):
        for change in (-0.003, 0.003):
            moved = found + change * (np.arange(len(found)) == k)
            assert (plain_errors(y, moved[:len(ar)], moved[len(ar):]) ** 2).sum() > sse


def test_order_is_found():
    assert arima.choose_order(simulated((0.6,)))[:2] == (1, 0)
    assert arima.choose_order(simulated((), (-0.78,)))[:2] == (0, 1)
    assert arima.choose_order(simulated())[:2] == (0, 0)
    # A moving average on the edge of what can be inverted still gets a fit.
    assert abs(arima.fit_arma(np.diff(simulated()), 0, 1)[1][0]) > 0.9


def test_arima_models_in_one_pass(spark):
    prices = prices_frame(spark, {"AR": 1000 + np.cumsum(simulated((0.6,))), "FLAT": np.full(100, 50.0), "SHORT": np.array([3.0, 4.0, 6.0, 5.0, 7.0]),
                                  "ONE": np.array([3.0])})
    models = arima.arima_models(prices).cache()
    summary = {r["symbol"]: r for r in arima.arima_summary(models).collect()}
    assert {s: r["status"] for s, r in summary.items()} == {"AR": "ok", "FLAT": "ok", "SHORT": "ok", "ONE": "failed"}
    assert (summary["AR"]["n_train"], summary["AR"]["n_test"], summary["AR"]["p"]) == (1600, 400, 1)
    assert summary["FLAT"]["mse"] == pytest.approx(0, abs=1e-18) and summary["ONE"]["rmse"] is None
    forecasts = arima.arima_forecasts(models).where("symbol = 'SHORT'").collect()
    assert [(r["index"], r["actual"]) for r in forecasts] == [(0, 7.0)]
    assert {r["symbol"]: r["status"] for r in arima.arima_orders(models).collect()} == {"AR": "ok", "FLAT": "ok", "SHORT": "ok", "ONE": "failed"}


def test_arima_zero_order_forecast_is_last_price():
    prices = np.array([10.0, 11.0, 12.5, 12.0, 13.0])
    assert arima.forecast(prices, np.zeros(0), np.zeros(0), 3) == pytest.approx([13.0, 13.0, 13.0])


def test_stored_models_forecast_the_next_return(spark, tables):
    """The forecast at the last close equals the model applied by hand, also after reading the models again."""
    out = tempfile.mkdtemp(prefix="forecast-")
    forecasts = {r["symbol"]: r for r in jobs.next_return_forecasts(spark, tables, out).collect()}
    models = spark.read.parquet(f"{out}/linear_models")
    again = jobs.next_return_forecasts(spark, tables, models=models)
    assert not diff_rows(again.collect(), list(forecasts.values()))
    closes = {}
    for r in Inputs(spark, tables).panel.prices.where("close is not null").orderBy("symbol", "date").collect():
        closes.setdefault(r["symbol"], []).append((r["date"], r["close"]))
    assert forecasts and set(forecasts) == {m["symbol"] for m in models.collect()}
    for m in models.collect():
        date, close = closes[m["symbol"]][-1]
        p = np.array([c for _, c in closes[m["symbol"]]])
        past = (p[1:] / p[:-1] - 1)[-30:-1]
        expected = m["intercept"] + past @ np.array(m["coefficients"])
        got = forecasts[m["symbol"]]
        assert (got["date"], got["close"]) == (date, close)
        assert got["predicted_return"] == pytest.approx(expected, abs=1e-12)
        assert got["predicted_close"] == pytest.approx(close * (1 + expected))


def test_price_level_does_not_matter(spark):
    rng = np.random.default_rng(4)
    walk = 50 * np.exp(np.cumsum(rng.normal(scale=0.01, size=200)))
    prices = prices_frame(spark, {"A": walk, "B": 1000 * walk, "FLAT": np.full(200, 7.0), "NEW": walk[:20]})
    models = linear.fit_linear(features.training_samples(prices))
    got = {r["symbol"]: r for r in linear.forecast_next(features.latest_features(prices), models).collect()}
    assert set(got) == {"A", "B", "FLAT"}
    assert got["A"]["predicted_return"] == pytest.approx(got["B"]["predicted_return"], abs=1e-9)
    flat = models.where("symbol = 'FLAT'").first()
    assert (flat["intercept"], set(flat["coefficients"]), got["FLAT"]["predicted_close"]) == (0, {0}, 7)


def test_refresh_uses_each_models_own_settings(spark, tables):
    samples = lambda df: [tuple(r) for r in df.select("symbol", "date", "index", "split", "features", "target").collect()]
    prices = Inputs(spark, tables).panel.prices.cache()
    symbols = [r["symbol"] for r in prices.select("symbol").distinct().orderBy("symbol").collect()][:6]
    chosen = dict(zip(symbols, [(30, 5), (10, 1), (2, 3), (1, 5), (None, 5), (5000, 5)], strict=True))
    settings = spark.createDataFrame([(s, *wt) for s, wt in chosen.items()], "symbol string, feature_window int, target_days int")
    got = features.samples_by_settings(prices, settings)
    for symbol, (w, t) in list(chosen.items())[:3]:
        assert not diff_rows(samples(got.where(f"symbol = '{symbol}'")),
                             samples(features.training_samples(prices.where(f"symbol = '{symbol}'"), w, t)))
    assert got.where(~got["symbol"].isin(symbols[:3])).count() == 0


def test_refresh_equals_the_forecast_job_at_its_settings(spark, odd_tables):
    out = tempfile.mkdtemp(prefix="refresh-")
    rows = jobs.linear_model_refresh(spark, odd_tables, out).collect()
    expected = {r["symbol"]: r for r in jobs.linear_forecast_job(spark, odd_tables).collect()}
    assert len({r["symbol"] for r in rows}) == len(rows) > 0
    for r in rows:
        assert r["status"] == "ok" or (r["mse"], r["rmse"], r["r2"]) == (None, None, None)
        if (r["feature_window"], r["target_days"]) == (30, 5) and r["symbol"] in expected:
            same = expected[r["symbol"]]
            assert not diff_rows([tuple(r[c] for c in same.asDict())], [tuple(same)])
    registry = {r["symbol"]: r for r in spark.read.parquet(f"{out}/model_registry").collect()}
    for r in rows:
        record = registry[r["symbol"]]
        assert r["status"] != "ok" or (record["params"]["feature_window"], record["metrics"]["rmse"]) == (r["feature_window"], r["rmse"])
