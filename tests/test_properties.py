"""Properties of the operators, and a randomised comparison with the reference SQL."""

import datetime as dt
import math
import tempfile

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import diff_rows, duck_rows
from tickerlake.operators import correlation, drawdowns
from tickerlake.operators.panel import load_prices, pivot_wide
from tickerlake.operators.returns import daily_returns
from tickerlake.operators.risk import summary_statistics
from tickerlake.plans import queries
from tickerlake.plans import reference_sql as ref
from tickerlake.plans.inputs import Inputs


@pytest.fixture(scope="module")
def panel_inputs(spark, tables):
    return Inputs(spark, tables)


def test_wide_export_round_trips(spark, panel_inputs):
    prices = panel_inputs.panel.prices
    wide = pivot_wide(prices)
    symbols = [c for c in wide.columns if c != "date"]
    assert symbols == sorted(symbols)
    stack = ", ".join(f"'{s}', `{s}`" for s in symbols)
    long = wide.selectExpr("date", f"stack({len(symbols)}, {stack}) AS (symbol, close)")
    assert not diff_rows(long.select("symbol", "date", "close").collect(), prices.collect())


def test_correlation_is_symmetric_and_blocking_invariant(panel_inputs):
    a = correlation.correlation_matrix(panel_inputs.returns, block_size=256).toPandas()
    b = correlation.correlation_matrix(panel_inputs.returns, block_size=3).toPandas()
    merged = a.merge(b, on=["symbol_a", "symbol_b"])
    assert len(merged) == len(a) == len(b)
    assert np.allclose(merged["correlation_x"].fillna(9), merged["correlation_y"].fillna(9))
    swapped = a.rename(columns={"symbol_a": "symbol_b", "symbol_b": "symbol_a"})
    both = a.merge(swapped, on=["symbol_a", "symbol_b"])
    assert np.allclose(both["correlation_x"].fillna(9), both["correlation_y"].fillna(9))


def test_drawdown_runs_are_disjoint_and_numbered(panel_inputs):
    labels = drawdowns.drawdown_labels(panel_inputs.returns).toPandas().sort_values(["symbol", "date"])
    assert (labels["drawdown"] <= 0).all() and (labels["drawdown"] > -1).all()
    for _, g in labels.groupby("symbol"):
        nums = g.loc[g["episode"] > 0, "episode"]
        assert list(nums.drop_duplicates()) == list(range(1, nums.nunique() + 1))
        assert nums.is_monotonic_increasing


SYMBOLS = ["AAA", "BB.B", "CCC"]


@st.composite
def dirty_bars(draw):
    """Made-up deliveries: random walks with gaps, copies, corrections and unusable closes."""
    start = dt.date(2024, 1, 1)
    rows = []
    file_id = 0
    for day in range(draw(st.integers(15, 40))):
        session = start + dt.timedelta(days=day)
        for sym in SYMBOLS:
            if draw(st.integers(0, 9)) == 0:
                continue
            close = draw(st.sampled_from([None, float("nan"), 0.0, -1.0] + [float(p) for p in range(90, 111)] * 3))
            at = dt.datetime.combine(session, dt.time(21)) + dt.timedelta(days=draw(st.integers(0, 3)))
            rows.append((sym, session, None, None, None, close, draw(st.integers(0, 1000)), at, file_id))
            if draw(st.integers(0, 6)) == 0:
                rows.append(rows[-1])
            if draw(st.integers(0, 8)) == 0:
                rows.append((sym, session, None, None, None, float(draw(st.integers(90, 110))), None,
                             at + dt.timedelta(days=5), file_id + 1000))
        file_id += 1
    return rows


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=dirty_bars())
def test_random_feeds_match_reference(spark, rows):
    folder = tempfile.mkdtemp(prefix="feed-")
    frame = pd.DataFrame(rows, columns=["symbol", "trade_date", "open", "high", "low", "close", "volume",
                                        "received_at", "file_id"])
    schema = ("symbol string, trade_date date, open double, high double, low double, close double, "
              "volume bigint, received_at timestamp, file_id bigint")
    spark.createDataFrame(frame, schema).repartition(3).write.parquet(f"{folder}/daily_bars.parquet")
    for name, query, sql in [("statistics", queries.unannualized_statistics, ref.UNANNUALIZED_STATISTICS_SQL),
                             ("episodes", queries.drawdown_episodes, ref.DRAWDOWN_EPISODES_SQL),
                             ("weekly", queries.weekly_returns, ref.WEEKLY_RETURNS_SQL)]:
        cols, expected = duck_rows(folder, sql, tables=("daily_bars",))
        got = query(spark, folder).select(*cols).collect()
        assert not diff_rows(got, expected), name


def test_generic_alignment_and_coverage_match_the_panel(spark, panel_inputs):
    from tickerlake.operators.panel import coverage_filter, fill_forward, price_grid
    from tickerlake.operators.returns import add_returns, align_returns
    panel = panel_inputs.panel
    grid = price_grid(panel_inputs.curated.select("symbol", "trade_date", "close"), panel.calendar)
    filled = fill_forward(grid.withColumn("_grid", F.lit(1)))
    kept = coverage_filter(filled)
    assert not diff_rows(kept.collect(), panel.prices.collect())
    aligned = align_returns(add_returns(kept)).select("symbol", "date", "close", "ret")
    assert not diff_rows(aligned.collect(), panel_inputs.returns.select("symbol", "date", "close", "ret").collect())


def test_unknown_period_and_model_type_raise(panel_inputs):
    from tickerlake.operators.returns import period_returns
    from tickerlake.plans.reports import build_models
    with pytest.raises(ValueError):
        period_returns(panel_inputs.panel, "quarterly")
    with pytest.raises(ValueError):
        build_models(panel_inputs.panel.prices, "forest")


def test_symbols_without_a_close(spark):
    """They stay where no coverage is asked for, and then no date has a return of every symbol."""
    day = dt.date(2024, 1, 2)
    rows = [("NONE", day, None), ("SOME", day, 1.0), ("SOME", day + dt.timedelta(1), 2.0)]
    curated = spark.createDataFrame(rows, "symbol string, trade_date date, close double")
    everything, usual = load_prices(curated, min_coverage=0), load_prices(curated)
    assert {r["symbol"] for r in everything.prices.collect()} == {"NONE", "SOME"}
    assert {r["symbol"] for r in usual.prices.collect()} == {"SOME"}
    assert daily_returns(everything).isEmpty() and daily_returns(usual).count() == 1


def test_any_number_as_factor(panel_inputs):
    once, half = (summary_statistics(panel_inputs.returns, f).orderBy("symbol").first() for f in (1, 0.5))
    assert half["mean_return"] == pytest.approx(once["mean_return"] / 2)
