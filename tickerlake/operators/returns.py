"""Simple returns by period, period resampling and cross-symbol alignment.

Alignment drops a date for every symbol when any kept symbol lacks a return on it. In a
forward-filled panel a close is null only before the symbol's first priced date, so the
dates that survive are exactly those after the panel's cut-off (the latest first priced
date over kept symbols); for weekly and monthly data, those after the cut-off's period.
That turns alignment into a filter against one literal, with no shuffle and no join,
and the annualisation factor into arithmetic on the calendar.
"""

from __future__ import annotations

import calendar
import datetime as dt
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.columns import FACTOR_FALLBACK, FACTOR_RULE, period_end, simple_return
from tickerlake.operators.panel import Panel, calendar_literal

PERIODS = ("daily", "weekly", "monthly")
PERIOD_COLUMN = {"daily": "date", "weekly": "week_end", "monthly": "month_end"}


def _check_period(period: str) -> None:
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")


def add_returns(prices: DataFrame, date_col: str = "date") -> DataFrame:
    """ret = close / previous close of the same symbol - 1 (null without both closes).

    The previous close stays as ``prev_close`` so that wealth can be formed from closes.
    """
    w = Window.partitionBy("symbol").orderBy(date_col)
    return (prices.withColumn("prev_close", F.lag("close").over(w))
            .withColumn("ret", simple_return(F.col("close"), F.col("prev_close"))))


def daily_returns(panel: Panel, align: bool = True) -> DataFrame:
    """Daily returns (symbol, date, close, ret).

    Aligned: every symbol keeps the same dates, those after the panel cut-off. Unaligned:
    each symbol loses only its own null returns.
    """
    rets = add_returns(panel.prices)
    if align:
        return rets.where(F.col("date") > F.lit(panel.cutoff).cast("date"))
    return rets.where(F.col("ret").isNotNull())


def align_returns(returns: DataFrame, date_col: str = "date") -> DataFrame:
    """Drop, for every symbol, each date on which any symbol has a null return.

    The general form of alignment for returns that do not come from a filled panel: the
    dates with a null return (bounded by the calendar) are collected once and filtered
    against, so the returns themselves are never shuffled.
    """
    bad = [r[0] for r in returns.where(F.col("ret").isNull()).select(date_col).distinct().collect()]
    kept = returns.where(~F.col(date_col).isin(bad)) if bad else returns
    return kept.where(F.col("ret").isNotNull())


def period_ends(panel: Panel, period: str) -> list:
    """Every period end from the period of the first panel date to that of the last."""
    if not panel.calendar:
        return []
    if period == "weekly":
        first, last = (_week_end(panel.first_date), _week_end(panel.last_date))
        return [first + dt.timedelta(days=7 * i) for i in range((last - first).days // 7 + 1)]
    months = []
    y, m = panel.first_date.year, panel.first_date.month
    while (y, m) <= (panel.last_date.year, panel.last_date.month):
        months.append(dt.date(y, m, calendar.monthrange(y, m)[1]))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def _week_end(d: dt.date) -> dt.date:
    return d + dt.timedelta(days=6 - d.weekday())


def _period_end(d, period: str):
    if d is None:
        return None
    if period == "weekly":
        return _week_end(d)
    return dt.date(d.year, d.month, calendar.monthrange(d.year, d.month)[1])


def resample(panel: Panel, period: str) -> DataFrame:
    """Period-end close per symbol for every period of the panel span, no filling.

    close is the symbol's last non-null panel close in the period; null for a period with
    no panel date (a closed market week) or only leading nulls.
    """
    if period not in ("weekly", "monthly"):
        raise ValueError(f"unknown period {period!r}; expected 'weekly' or 'monthly'")
    pcol = PERIOD_COLUMN[period]
    rows = panel.prices.select("symbol", period_end("date", period).alias(pcol), "date", "close")
    spine_array = calendar_literal(period_ends(panel, period))
    spine = (panel.symbol_table()
             .select("symbol", F.explode(spine_array).alias(pcol),
                     F.lit(None).cast("date").alias("date"), F.lit(None).cast("double").alias("close")))
    return (rows.unionByName(spine).groupBy("symbol", pcol)
            .agg(F.max(F.when(F.col("close").isNotNull(), F.struct("date", "close"))).alias("_last"))
            .select("symbol", pcol, F.col("_last.close").alias("close")))


def period_returns(panel: Panel, period: str = "daily", align: bool = True) -> DataFrame:
    """Simple returns for 'daily', 'weekly' or 'monthly' periods.

    Weekly and monthly closes come from :func:`resample` and are carried forward across
    empty periods, so a closed market week has a return of 0.
    """
    _check_period(period)
    if period == "daily":
        return daily_returns(panel, align)
    pcol = PERIOD_COLUMN[period]
    closes = resample(panel, period)
    w = Window.partitionBy("symbol").orderBy(pcol).rowsBetween(Window.unboundedPreceding, 0)
    filled = closes.withColumn("close", F.last("close", ignorenulls=True).over(w))
    rets = add_returns(filled, pcol)
    if align:
        return rets.where(F.col(pcol) > F.lit(_period_end(panel.cutoff, period)).cast("date"))
    return rets.where(F.col("ret").isNotNull())


def return_dates(panel: Panel, period: str) -> int:
    """Number of aligned return dates of the period, from the calendar alone."""
    _check_period(period)
    if panel.cutoff is None:
        return 0
    if period == "daily":
        return sum(1 for d in panel.calendar if d > panel.cutoff)
    cut = _period_end(panel.cutoff, period)
    return sum(1 for d in period_ends(panel, period) if d > cut)


def factor_for(n_return_dates: int, n_panel_dates: int) -> int:
    """Periods-per-year factor from aligned return dates over panel dates."""
    r = Fraction(n_return_dates, n_panel_dates) if n_panel_dates else Fraction(0)
    for threshold, factor in FACTOR_RULE:
        if r > Fraction(str(threshold)):
            return factor
    return FACTOR_FALLBACK


def annualization_factor(panel: Panel, period: str = "daily") -> int:
    """Periods-per-year factor inferred for the panel's aligned returns of a period."""
    return factor_for(return_dates(panel, period), panel.n_dates)


def annualization_factors(panel: Panel) -> DataFrame:
    """The factor inferred for daily, weekly and monthly aligned returns (three rows)."""
    spark = panel.prices.sparkSession
    rows = []
    for period in PERIODS:
        n_ret = return_dates(panel, period)
        ratio = n_ret / panel.n_dates if panel.n_dates else None
        rows.append((period, n_ret, panel.n_dates, ratio, factor_for(n_ret, panel.n_dates)))
    schema = "period string, n_return_dates bigint, n_panel_dates bigint, ratio double, factor int"
    return spark.createDataFrame(rows, schema)
