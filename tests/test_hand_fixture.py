"""A hand-made five-symbol panel with values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerlake.operators import correlation, drawdowns, performance, returns, risk
from tickerlake.operators.curation import curate_bars
from tickerlake.operators.panel import load_prices

WIDE = """date,AAA,BBB,FLAT,EDGE,LATE
2024-01-25,100,50,10,,
2024-01-26,120,40,10,,
2024-01-29,90,,10,20,
2024-01-30,120,44,10,21,5
2024-01-31,125,42,10,22,6
2024-02-01,100,,10,21,7
2024-02-02,110,46,10,23,8
2024-02-12,130,48,10,24,9
2024-02-13,117,36,10,22,10
2024-02-14,123.5,,10,25,11"""


def bars_of(spark, symbols):
    lines = WIDE.splitlines()
    head = lines[0].split(",")
    rows = []
    for line in lines[1:]:
        cells = line.split(",")
        day = dt.date.fromisoformat(cells[0])
        for name, cell in zip(head[1:], cells[1:]):
            if name in symbols and cell:
                rows.append((name, day, None, None, None, float(cell), 1000, dt.datetime(2024, 3, 1), 1))
    schema = ("symbol string, trade_date date, open double, high double, low double, close double, "
              "volume bigint, received_at timestamp, file_id bigint")
    return curate_bars(spark.createDataFrame(rows, schema))


def stats_of(spark, symbols):
    panel = load_prices(bars_of(spark, symbols))
    rets = returns.daily_returns(panel)
    stats = {r["symbol"]: r for r in risk.summary_statistics(rets, 1).collect()}
    return panel, rets, stats


def test_three_symbol_statistics(spark):
    panel, rets, stats = stats_of(spark, {"AAA", "BBB", "FLAT"})
    assert rets.select("date").distinct().count() == 9
    assert returns.annualization_factor(panel) == 52
    assert stats["AAA"]["mean_return"] == pytest.approx(0.040264, abs=1e-6)
    assert stats["AAA"]["volatility"] == pytest.approx(0.192646, abs=1e-6)
    assert stats["AAA"]["sharpe_ratio"] == pytest.approx(0.209003, abs=1e-6)
    assert stats["AAA"]["max_drawdown"] == pytest.approx(-0.25)
    assert stats["BBB"]["mean_return"] == pytest.approx(-0.028526, abs=1e-6)
    assert stats["BBB"]["sharpe_ratio"] == pytest.approx(-0.234681, abs=1e-6)
    assert stats["FLAT"]["volatility"] == 0 and stats["FLAT"]["sharpe_ratio"] is None
    totals = {r["symbol"]: r["total_return"] for r in performance.total_return(panel).collect()}
    assert totals["AAA"] == pytest.approx(0.235) and totals["BBB"] == pytest.approx(-0.28)


def test_three_symbol_episodes(spark):
    _, rets, _ = stats_of(spark, {"AAA", "BBB", "FLAT"})
    eps = drawdowns.drawdown_episodes(drawdowns.drawdown_labels(rets)).orderBy("symbol", "episode").collect()
    got = [(e["symbol"], str(e["start_date"]), str(e["end_date"]), round(e["max_drawdown_pct"], 6),
            str(e["max_drawdown_date"]), str(e["recovery_date"]), e["duration_days"], e["recovery_duration_days"])
           for e in eps]
    assert got == [
        ("AAA", "2024-01-29", "2024-01-29", -25.0, "2024-01-29", "2024-01-30", 0, 1),
        ("AAA", "2024-02-01", "2024-02-02", -20.0, "2024-02-01", "2024-02-12", 1, 10),
        ("AAA", "2024-02-13", "2024-02-14", -10.0, "2024-02-13", "None", 1, None),
        ("BBB", "2024-01-31", "2024-02-01", -4.545455, "2024-01-31", "2024-02-02", 1, 1),
        ("BBB", "2024-02-13", "2024-02-14", -25.0, "2024-02-13", "None", 1, None),
    ]


def test_periods_and_correlation(spark):
    panel, rets, _ = stats_of(spark, {"AAA", "BBB", "FLAT"})
    weekly = {(r["symbol"], str(r["week_end"])): r["ret"] for r in returns.period_returns(panel, "weekly").collect()}
    assert weekly[("AAA", "2024-02-04")] == pytest.approx(-0.083333, abs=1e-6)
    assert weekly[("AAA", "2024-02-11")] == 0
    assert weekly[("BBB", "2024-02-18")] == pytest.approx(-0.217391, abs=1e-6)
    monthly = {r["symbol"]: r["ret"] for r in returns.period_returns(panel, "monthly").collect()}
    assert monthly["AAA"] == pytest.approx(-0.012) and monthly["BBB"] == pytest.approx(-0.142857, abs=1e-6)
    matrix = {(r["symbol_a"], r["symbol_b"]): r["correlation"]
              for r in correlation.correlation_matrix(rets, block_size=1).collect()}
    assert matrix[("AAA", "BBB")] == pytest.approx(0.235970, abs=1e-6) == matrix[("BBB", "AAA")]
    assert matrix[("FLAT", "FLAT")] is None and matrix[("AAA", "FLAT")] is None
    assert matrix[("AAA", "AAA")] == 1.0


def test_five_symbols_late_listing(spark):
    panel, rets, stats = stats_of(spark, {"AAA", "BBB", "FLAT", "EDGE", "LATE"})
    assert sorted(r["symbol"] for r in panel.prices.select("symbol").distinct().collect()) == \
        ["AAA", "BBB", "EDGE", "FLAT"]
    assert str(rets.agg(F.min("date")).first()[0]) == "2024-01-30"
    assert rets.select("date").distinct().count() == 7
    assert stats["AAA"]["max_drawdown"] == pytest.approx(-0.2)
    finals = {r["symbol"]: r["cumulative_return"] for r in performance.cumulative_returns(rets)
              .where(F.col("date") == "2024-02-14").collect()}
    assert finals["AAA"] == pytest.approx(37.2222, abs=1e-4) and finals["EDGE"] == pytest.approx(25.0)
    totals = {r["symbol"]: r["total_return"] for r in performance.total_return(panel).collect()}
    assert totals["EDGE"] is None and totals["AAA"] == pytest.approx(0.235)
