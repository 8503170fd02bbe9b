"""Reports on watchlists, and each symbol against the market."""

import json
import math
from pathlib import Path

import numpy as np
import pytest

from compare import diff_rows
from tickerlake.operators.watchlists import panel_members
from tickerlake.plans import jobs, queries
from tickerlake.plans.inputs import Inputs
from tickerlake.sources import read_watchlists

STATISTICS = ["mean_return", "volatility", "sharpe_ratio", "max_drawdown"]


@pytest.fixture(scope="module")
def members(spark, odd_tables) -> dict:
    """Symbols in the panel on each watchlist."""
    found = {}
    panel = Inputs(spark, odd_tables).panel
    for r in panel_members(read_watchlists(spark, odd_tables), panel.symbol_table()).collect():
        found.setdefault(r["watchlist_id"], set()).add(r["symbol"])
    return found


def test_report_of_all_lists_and_of_one(spark, odd_tables, members, tmp_path):
    rows = jobs.watchlist_report_run(spark, odd_tables, f"{tmp_path}/all").collect()
    assert sorted((r["watchlist_id"], r["symbol"]) for r in rows) == sorted((k, s) for k, symbols in members.items() for s in symbols)
    one = min(members)
    alone = jobs.watchlist_report_run(spark, odd_tables, f"{tmp_path}/one", one).collect()
    assert not diff_rows(alone, [r for r in rows if r["watchlist_id"] == one])

    curves = {}
    for r in queries.cumulative_returns(spark, odd_tables).orderBy("date").collect():
        curves[r["symbol"]] = r["cumulative_return"]
    episodes = {}
    for r in queries.drawdown_episodes(spark, odd_tables).collect():
        episodes.setdefault(r["symbol"], []).append(r["max_drawdown_pct"])
    for r in rows:
        depths = episodes.get(r["symbol"], [])
        assert r["cumulative_return"] == pytest.approx(curves[r["symbol"]])
        assert (r["n_drawdowns"], r["deepest_drawdown_pct"]) == (len(depths), min(depths, default=None))
    records = {}
    for part in Path(f"{tmp_path}/one/drawdowns_json").glob("part-*"):
        for line in part.read_text().splitlines():
            records |= json.loads(line)
    assert {s: len(found) for s, found in records.items()} == {s: min(5, len(episodes.get(s, []))) for s in members[one]}


def test_portfolios(spark, odd_tables, members, tmp_path):
    got = {r["watchlist_id"]: r for r in jobs.watchlist_portfolios(spark, odd_tables, str(tmp_path)).collect()}
    assert {k: r["n_symbols"] for k, r in got.items()} == {k: len(symbols) for k, symbols in members.items()}
    inputs = Inputs(spark, odd_tables)
    returns = {}
    for r in inputs.returns.orderBy("date").collect():
        returns.setdefault(r["symbol"], []).append(r["ret"])
    for key, row in got.items():
        daily = np.mean([returns[s] for s in members[key]], axis=0)
        wealth = np.cumprod(1 + daily)
        volatility = daily.std(ddof=1) * math.sqrt(inputs.factor)
        expected = [daily.mean() * inputs.factor, volatility, daily.mean() * inputs.factor / volatility, (wealth / np.maximum.accumulate(wealth) - 1).min()]
        assert [row[c] for c in STATISTICS] == pytest.approx(expected)
        assert row["total_return"] == pytest.approx(wealth[-1] - 1)


def test_a_list_of_one_has_its_symbols_statistics(spark, odd_tables):
    from tickerlake.operators import watchlists as wl
    inputs = Inputs(spark, odd_tables)
    single = inputs.panel.symbol_table().selectExpr("xxhash64(symbol) AS watchlist_id", "symbol")
    got = wl.portfolio_statistics(single, wl.portfolio_returns(single, inputs.returns), inputs.factor)
    got = got.join(single, "watchlist_id").select("symbol", *STATISTICS)
    assert not diff_rows(got.collect(), inputs.statistics.select("symbol", *STATISTICS).collect())


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_market_beta(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r["symbol"]: r for r in queries.market_beta(spark, folder).collect()}
    assert np.mean([r["beta"] for r in got.values()]) == pytest.approx(1)
    assert np.mean([r["alpha"] for r in got.values()]) == pytest.approx(0, abs=1e-12)
    returns = {}
    for r in Inputs(spark, folder).returns.orderBy("date").collect():
        returns.setdefault(r["symbol"], []).append(r["ret"])
    market = np.mean(list(returns.values()), axis=0)
    for symbol, own in returns.items():
        slope, intercept = np.polyfit(market, own, 1)
        assert [got[symbol][c] for c in ("beta", "alpha", "r_squared")] == pytest.approx([slope, intercept, np.corrcoef(market, own)[0, 1] ** 2])


def test_beta_without_movement(spark):
    from tickerlake.operators.correlation import market_beta
    rows = [("FLAT", day, 0.0) for day in (1, 2, 3)] + [("UP", day, day / 100) for day in (1, 2, 3)]
    got = {r["symbol"]: tuple(r)[1:] for r in market_beta(spark.createDataFrame(rows, "symbol string, date int, ret double")).collect()}
    assert got["FLAT"] == (0, 0, None) and got["UP"] == pytest.approx((2, 0, 1))
    still = market_beta(spark.createDataFrame(rows[:3], "symbol string, date int, ret double")).first()
    assert tuple(still)[1:] == (None, None, None)
