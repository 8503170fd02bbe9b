"""Sector performance: symbols' percent total return next to their current sector."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sector_returns(total_returns: DataFrame, current_listings: DataFrame) -> DataFrame:
    """Percent total return and current sector per symbol; unlisted symbols drop."""
    return total_returns.join(current_listings.select("symbol", "sector"), "symbol").select(
        "symbol", "sector", (F.col("total_return") * 100.0).alias("total_return_pct"))


def sector_performance(sector_rets: DataFrame, min_count: int = 5) -> DataFrame:
    """Mean, sample std and count of non-null percent returns per non-null sector.

    Sectors with fewer than ``min_count`` returns are left out; best mean first.
    """
    agg = (sector_rets.where(F.col("sector").isNotNull()).groupBy("sector")
           .agg(F.avg("total_return_pct").alias("mean_pct"), F.stddev_samp("total_return_pct").alias("std_pct"),
                F.count("total_return_pct").alias("n")))
    return agg.where(F.col("n") >= min_count).orderBy(F.desc("mean_pct"), F.asc("sector"))
