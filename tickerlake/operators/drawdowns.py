"""Drawdown episodes: labelled underwater runs, their depth, trough, duration and recovery.

An episode is a maximal run of consecutive return dates with drawdown < 0. The runs are
found with a gaps-and-islands window pass (a start flag and its running sum) and summed
up with one aggregate per (symbol, episode), both on the symbol partitioning that the
returns already have, so no episode is ever rescanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.performance import top_by_volume
from tickerlake.operators.risk import drawdown_series

EPISODE_COLUMNS = ["start_date", "end_date", "max_drawdown_pct", "max_drawdown_date", "recovery_date",
                   "duration_days", "recovery_duration_days"]


def drawdown_labels(returns: DataFrame) -> DataFrame:
    """Each return date with its wealth, drawdown, next return date and episode number.

    episode is 0 at a peak (drawdown >= 0, an exact return to the peak included) and
    otherwise numbers the symbol's underwater runs from 1 in date order.
    """
    dd = drawdown_series(returns)
    w = Window.partitionBy("symbol").orderBy("date")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    under = F.col("drawdown") < 0
    starts = (under & ~F.coalesce(F.lag(under).over(w), F.lit(False))).cast("long")
    return (dd.withColumn("_start", starts)
            .withColumn("episode", F.when(under, F.sum("_start").over(running)).otherwise(F.lit(0)).cast("long"))
            .withColumn("next_date", F.lead("date").over(w))
            .drop("_start"))


def drawdown_episodes(labels: DataFrame) -> DataFrame:
    """One row per (symbol, episode) with depth in percent, trough, durations and recovery.

    The recovery date is the next return date after the run (null for a run lasting to
    the last return date); durations are calendar days, 0 for a one-row run.
    """
    runs = labels.where(F.col("episode") > 0).groupBy("symbol", "episode").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.min(F.struct("drawdown", "date")).alias("_trough"),
        F.max_by("next_date", "date").alias("recovery_date"))
    return runs.select(
        "symbol", "episode", "start_date", "end_date",
        (F.col("_trough.drawdown") * 100.0).alias("max_drawdown_pct"),
        F.col("_trough.date").alias("max_drawdown_date"),
        "recovery_date",
        F.datediff("end_date", "start_date").alias("duration_days"),
        F.datediff("recovery_date", "end_date").alias("recovery_duration_days"))


def largest_drawdowns(episodes: DataFrame, n: int = 5) -> DataFrame:
    """The n deepest episodes per symbol, deepest first, ties by earlier start."""
    w = Window.partitionBy("symbol").orderBy(F.asc("max_drawdown_pct"), F.asc("start_date"))
    return (episodes.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .withColumn("rank", F.col("rank").cast("int")))


def drawdown_midpoints(labels: DataFrame) -> DataFrame:
    """Date and wealth of each episode's middle row, row floor((k - 1) / 2) of its k rows."""
    under = labels.where(F.col("episode") > 0)
    w = Window.partitionBy("symbol", "episode").orderBy("date")
    whole = Window.partitionBy("symbol", "episode")
    return (under.withColumn("_i", F.row_number().over(w) - 1)
            .withColumn("_k", F.count(F.lit(1)).over(whole))
            .where(F.col("_i") == F.floor((F.col("_k") - 1) / 2))
            .select("symbol", "episode", F.col("date").alias("mid_date"), F.col("wealth").alias("mid_wealth")))


def drawdown_chart_series(labels: DataFrame, n: int = 3) -> DataFrame:
    """The n deepest episodes of each symbol with their depth and label position."""
    ranked = largest_drawdowns(drawdown_episodes(labels), n)
    mids = drawdown_midpoints(labels)
    return ranked.join(mids, ["symbol", "episode"]).select(
        "symbol", "rank", "start_date", "end_date", "max_drawdown_pct", "mid_date", "mid_wealth")


def default_drawdown_symbols(curated: DataFrame, panel_symbols: DataFrame, n: int = 5) -> DataFrame:
    """Top n symbols by mean volume over all curated bars, then only those in the panel.

    ``panel_symbols`` has a symbol column (the panel's symbol table or its prices).
    """
    top = top_by_volume(curated, n)
    return top.join(panel_symbols.select("symbol").distinct(), "symbol", "left_semi").select("symbol", "rank", "avg_volume")


def drawdown_records(ranked: DataFrame, chosen: DataFrame) -> DataFrame:
    """One JSON-ready record per chosen symbol: its episodes, deepest first.

    A chosen symbol without episodes gets an empty list. Depth is named ``max_drawdown``
    (percent, with six digits after the point) in the record, dates are ISO strings and nulls stay explicit.
    """
    episode = F.struct(
        F.col("rank"),
        F.date_format("start_date", "yyyy-MM-dd").alias("start_date"),
        F.date_format("end_date", "yyyy-MM-dd").alias("end_date"),
        F.col("max_drawdown_pct").cast("decimal(20,6)").alias("max_drawdown"),
        F.date_format("max_drawdown_date", "yyyy-MM-dd").alias("max_drawdown_date"),
        F.date_format("recovery_date", "yyyy-MM-dd").alias("recovery_date"),
        F.col("duration_days"), F.col("recovery_duration_days"))
    per_symbol = ranked.groupBy("symbol").agg(F.sort_array(F.collect_list(episode)).alias("episodes"))
    records = chosen.select("symbol").join(per_symbol, "symbol", "left")
    episodes = F.coalesce(F.col("episodes"), F.array().cast(per_symbol.schema["episodes"].dataType))
    cleaned = F.transform(episodes, lambda e: e.dropFields("rank"))
    return records.select("symbol", cleaned.alias("episodes"))
