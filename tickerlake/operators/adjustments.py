"""Closes adjusted backwards for cash dividends and share splits.

The return from one panel date to the next is what a holder earned: split shares and
dividends of the days between count on the later date. Adjusted closes are closes times the
product of all later adjustments, so the latest close stays as it is.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.curation import latest_version
from tickerlake.operators.panel import Panel


def usable_actions(actions: DataFrame) -> DataFrame:
    """The latest version of each action, without those whose kind or value can't be used."""
    latest = latest_version(actions, ["action_id"], ["updated_at"], ["symbol", "ex_date", "kind", "value"])
    number = (F.col("value") > 0) & ~F.isnan("value") & (F.col("value") < float("inf"))
    return latest.where(number & F.col("kind").isin("dividend", "split")).select("symbol", "ex_date", "kind", "value")


def days_until(panel: Panel) -> DataFrame:
    """``ex_date, date``: each day after the first panel date with the next panel date, or itself if it is one.

    Actions are looked up in this table, whose size is the time span, instead of each searching the calendar.
    """
    dates = panel.prices.sparkSession.range(1).select(F.posexplode(panel.calendar_column).alias("_i", "date")).where("_i > 0")
    before = F.get(panel.calendar_column, F.col("_i") - 1)
    return dates.select("date", F.explode(F.sequence(F.date_add(before, 1), "date")).alias("ex_date"))


def actions_by_date(actions: DataFrame, panel: Panel) -> DataFrame:
    """Per symbol, a map from panel date to the ``split`` factor and the ``dividend`` that count on it.

    An action counts on the first panel date on or after its ex-date; one up to the first or after the last panel date has no effect.
    """
    placed = actions.join(F.broadcast(days_until(panel)), "ex_date")
    split, dividend = (F.when(F.col("kind") == kind, F.col("value")) for kind in ("split", "dividend"))
    daily = placed.groupBy("symbol", "date").agg(F.coalesce(F.product(split), F.lit(1.0)).alias("split"),
                                                 F.coalesce(F.sum(dividend), F.lit(0.0)).alias("dividend"))
    return daily.groupBy("symbol").agg(
        F.map_from_entries(F.collect_list(F.struct("date", F.struct("split", "dividend")))).alias("actions"))


def adjusted_prices(panel: Panel, actions: DataFrame) -> DataFrame:
    """``symbol, date, close, adjusted_close`` for every panel row.

    Actions meet prices on the symbol alone, which both are partitioned by, so the panel isn't
    shuffled again; a symbol's actions are bounded by the calendar.
    """
    found = panel.prices.join(actions_by_date(usable_actions(actions), panel), "symbol", "left")
    today = F.try_element_at("actions", F.col("date"))
    factor = F.when(today.isNotNull(), F.col("close") / (today["split"] * F.col("close") + today["dividend"]))
    later = Window.partitionBy("symbol").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    rows = found.select("symbol", "date", "close", F.coalesce(factor, F.lit(1.0)).alias("_factor"))
    return rows.select("symbol", "date", "close", (F.col("close") * F.coalesce(F.product("_factor").over(later), F.lit(1.0))).alias("adjusted_close"))


def adjusted_panel(panel: Panel, adjusted: DataFrame) -> Panel:
    """The same panel with adjusted closes in place of closes."""
    return replace(panel, prices=adjusted.select("symbol", "date", F.col("adjusted_close").alias("close")))
