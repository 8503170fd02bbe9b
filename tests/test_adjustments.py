"""Adjusted closes: a dividend and a split worked by hand, and laws on the delivered tables."""

import datetime as dt
import math

import pytest

from compare import diff_rows
from tickerlake.operators.adjustments import adjusted_prices
from tickerlake.operators.panel import Panel
from tickerlake.plans import jobs
from tickerlake.sources import read_corporate_actions

FRI, MON, TUE, WED = (dt.date(2024, 3, d) for d in (1, 4, 5, 6))
NOON = dt.datetime(2024, 4, 1, 12)


def test_dividend_and_split_by_hand(spark):
    closes = {"DIV": [100.0, 98.0, 99.0, 101.0], "BOTH": [None, 50.0, 26.0, 26.0], "NONE": [1.0, 2.0, 3.0, 4.0]}
    prices = spark.createDataFrame([(s, d, c) for s, cs in closes.items() for d, c in zip((FRI, MON, TUE, WED), cs, strict=True)],
                                   "symbol string, date date, close double")
    actions = [
        (1, "DIV", dt.date(2024, 3, 2), "dividend", 2.0, NOON),                        # a Saturday counts on Monday
        (1, "DIV", dt.date(2024, 3, 2), "dividend", 9.0, NOON - dt.timedelta(days=1)),  # an earlier version
        (2, "BOTH", TUE, "split", 2.0, NOON), (2, "BOTH", TUE, "split", 2.0, NOON), (3, "BOTH", TUE, "dividend", 1.0, NOON),
        (4, "BOTH", FRI, "dividend", 5.0, NOON), (5, "DIV", dt.date(2024, 3, 7), "dividend", 5.0, NOON),
        (6, "NONE", TUE, "dividend", None, NOON), (7, "NONE", TUE, "split", math.nan, NOON), (8, "NONE", TUE, "split", -1.0, NOON),
        (9, "NONE", TUE, "merger", 1.0, NOON), (10, "NONE", TUE, "split", math.inf, NOON), (11, "GONE", TUE, "split", 2.0, NOON)]
    table = spark.createDataFrame(actions, "action_id long, symbol string, ex_date date, kind string, value double, updated_at timestamp")
    got = {(r["symbol"], r["date"]): r["adjusted_close"] for r in adjusted_prices(Panel(prices, [FRI, MON, TUE, WED], FRI), table).collect()}
    assert got["DIV", FRI] == pytest.approx(100 * 98 / (98 + 2))
    assert [got["DIV", d] for d in (MON, TUE, WED)] == closes["DIV"][1:]
    assert got["BOTH", MON] == pytest.approx(50 * 26 / (2 * 26 + 1)) and got["BOTH", FRI] is None
    assert [got["NONE", d] for d in (FRI, MON, TUE, WED)] == closes["NONE"]


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_statistics_with_and_without_actions(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    got = {r["symbol"]: r for r in jobs.adjusted_statistics_report(spark, folder, str(tmp_path)).collect()}
    plain = {r["symbol"]: r for r in jobs.returns_statistics_report(spark, folder).collect()}
    assert set(got) == set(plain)
    actions = {r["symbol"] for r in read_corporate_actions(spark, folder).collect()}
    unchanged = [s for s in got if s not in actions or got[s]["price_return"] == got[s]["total_return"]]
    names = ["mean_return", "volatility", "sharpe_ratio", "max_drawdown"]
    assert not diff_rows([[s, *(got[s][n] for n in names)] for s in got if s not in actions],
                         [[s, *(plain[s][n] for n in names)] for s in got if s not in actions])
    assert len(unchanged) < len(got)
    for row in got.values():
        assert row["total_return"] is None or row["total_return"] >= row["price_return"] - 1e-12
