"""Backtests against plain refits, and least-risk weights against their optimality conditions."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from compare import diff_rows
from tickerlake.operators import backtests as bt
from tickerlake.operators.features import priced_rows, training_samples
from tickerlake.operators.minimum_risk import least_variance_weights, minimum_risk, returns_by_day
from tickerlake.operators.watchlists import panel_members
from tickerlake.plans import jobs
from tickerlake.plans.inputs import Inputs
from tickerlake.sources import read_watchlists


def quarter(day: dt.date) -> dt.date:
    return dt.date(day.year, 3 * ((day.month - 1) // 3) + 1, 1)


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_walk_forward_equals_plain_refits(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    got = {(r["symbol"], r["quarter_start"]): r for r in jobs.walk_forward_forecasts(spark, folder, str(tmp_path)).collect()}
    prices = Inputs(spark, folder).panel.prices
    closes = priced_rows(prices).toPandas().sort_values(["symbol", "date"])
    dates = {s: list(rows["date"]) for s, rows in closes.groupby("symbol")}
    expected = {}
    for symbol, rows in training_samples(prices).toPandas().groupby("symbol"):
        position = {d: i for i, d in enumerate(dates[symbol])}
        known = rows["date"].map(lambda d: dates[symbol][position[d] + 5])
        for start, test in rows.groupby(rows["date"].map(quarter)):
            train = rows[known < start]
            if len(train) >= 30:
                x = np.vstack(train["features"])
                mean, scale = x.mean(axis=0), x.std(axis=0)
                scale[scale == 0] = 1
                z = np.column_stack([np.ones(len(x)), (x - mean) / scale])
                fitted = np.linalg.lstsq(z, train["target"], rcond=None)[0]
                error = fitted[0] + (np.vstack(test["features"]) - mean) / scale @ fitted[1:] - test["target"]
                plain = train["target"].mean() - test["target"]
                expected[symbol, start] = (len(train), len(test), np.sqrt((error ** 2).mean()), np.sqrt((plain ** 2).mean()))
    assert got.keys() == expected.keys() and expected
    for key, row in got.items():
        assert tuple(row)[2:] == pytest.approx(expected[key], rel=1e-6)


def test_later_closes_do_not_change_a_model(spark, tables):
    prices = Inputs(spark, tables).panel.prices
    start = max(quarter(r["date"]) for r in prices.select("date").distinct().collect())
    altered = prices.selectExpr("symbol", "date", f"IF(date >= DATE'{start}', close * (2 + sin(day(date))), close * 3) AS close")
    columns = ["symbol", "date", "n_train", "predicted", "average"]

    def first_day(panel_prices):
        rows = bt.walk_forward(training_samples(panel_prices)).where(f"quarter_start = DATE'{start}'").toPandas()
        return rows[rows["date"] == rows["date"].min()][columns].itertuples(index=False)
    before, after = list(first_day(prices)), list(first_day(altered))
    assert before and not diff_rows(before, after, rel=1e-6)


def test_leaders_depend_on_the_past_only(spark, tables, tmp_path):
    jobs.leaders_backtest(spark, tables, str(tmp_path))
    held = pd.read_parquet(f"{tmp_path}/holdings")
    last = held["month_end"].max()
    panel = Inputs(spark, tables, min_coverage=0).panel
    decided_on = last.replace(day=1) - dt.timedelta(days=1)
    panel.prices = panel.prices.selectExpr("symbol", "date", f"IF(date > DATE'{decided_on}', close * (2 + sin(hash(symbol))), close) AS close")
    again = bt.monthly_leaders(bt.past_and_next_returns(panel)).where(f"month_end = DATE'{last}'").toPandas()
    assert dict(zip(again["rank"], again["symbol"])) == dict(zip(held["rank"][held["month_end"] == last], held["symbol"][held["month_end"] == last]))


@pytest.mark.parametrize("symbols,days", [(1, 5), (2, 3), (7, 40), (40, 20), (60, 600)])
def test_no_weights_have_a_lower_variance(symbols, days):
    rng = np.random.default_rng(symbols)
    returns = rng.standard_normal((symbols, days)) * rng.uniform(0.001, 0.1, (symbols, 1)) + rng.standard_normal(days) * 0.01
    returns[-1] = returns[0]
    covariance = np.atleast_2d(np.cov(returns))
    weights = least_variance_weights(covariance)
    slopes = covariance @ weights
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-9)
    # For any other weights v, v'Cv is at least 2 v'Cw - w'Cw.
    assert slopes.min() >= (1 - 1e-6) * (weights @ slopes) - 1e-12 * covariance.max()


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_watchlists_at_least_risk(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    got = jobs.watchlist_minimum_risk(spark, folder, str(tmp_path)).toPandas()
    inputs = Inputs(spark, folder)
    returns = inputs.returns.toPandas().pivot(index="date", columns="symbol", values="ret")
    returns = returns.loc[:, (returns != 0).any()]
    members = panel_members(read_watchlists(spark, folder), inputs.panel.symbol_table()).toPandas()
    members = members[members["symbol"].isin(returns.columns)]
    assert sorted(zip(got["watchlist_id"], got["symbol"])) == sorted(zip(members["watchlist_id"], members["symbol"]))
    year = np.sqrt(inputs.factor)
    for _, rows in got.groupby("watchlist_id"):
        own = returns[rows["symbol"]]
        assert rows["weight"].min() >= 0 and rows["weight"].sum() == pytest.approx(1, abs=1e-9)
        assert rows["volatility"].to_numpy() == pytest.approx((own @ rows["weight"].to_numpy()).std() * year)
        assert rows["equal_volatility"].to_numpy() == pytest.approx(own.mean(axis=1).std() * year)
        assert rows["volatility"].iloc[0] <= (1 + 1e-6) * min(own.std().min() * year, rows["equal_volatility"].iloc[0])


def test_lists_without_movement_or_dates(spark):
    lists = spark.createDataFrame([(1, "FLAT"), (1, "UP"), (2, "FLAT")], "watchlist_id long, symbol string")
    rows = [(s, dt.date(2024, 1, day), r * day) for s, r in (("FLAT", 0.0), ("UP", 0.01)) for day in (1, 2, 3)]
    returns = spark.createDataFrame(rows, "symbol string, date date, ret double")
    assert [tuple(r)[:3] for r in minimum_risk(lists, returns_by_day(returns), 252).collect()] == [(1, "UP", 1.0)]
    assert minimum_risk(lists, returns_by_day(returns.where("day(date) = 1")), 252).isEmpty()
