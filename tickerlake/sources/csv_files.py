"""Bars, sectors and results as CSV files that keep every symbol exactly as it is.

Outer spaces, quotes, commas and names like NA survive both ways, because quotes are escaped
by doubling, nothing is trimmed and only an empty field is null. Line breaks inside a
field are not supported, so that Spark can split large files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.columns import clean_label, nan_to_null, usable_price

EXACT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "dateFormat": "yyyy-MM-dd"}


#: Values in one file of a wide table, about 100 MB.
WIDE_CELLS = 5_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Headered part files with ISO dates, replacing any previous copy."""
    df.write.mode("overwrite").options(**EXACT).csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """All columns as text, under the names in the header."""
    return spark.read.options(**EXACT).csv(path)


def write_bars_csv(bars: DataFrame, path: str) -> None:
    """Curated bars as ``date, open, high, low, close, volume, Name``."""
    write_csv(bars.select(F.col("trade_date").alias("date"), "open", "high", "low", "close", "volume", F.col("symbol").alias("Name")), path)


def read_bars_csv(spark: SparkSession, path: str) -> DataFrame:
    """Bars (``symbol, trade_date, open, high, low, close, volume``) with unusable closes as null.

    Columns are found by their header names, in any order. A repeated symbol and date is an
    error, because a CSV file doesn't say which of two bars is the correction.
    """
    raw = read_csv(spark, path)
    bars = raw.select(F.col("Name").alias("symbol"), F.col("date").cast("date").alias("trade_date"),
                      *(nan_to_null(F.col(c).cast("double")).alias(c) for c in ("open", "high", "low")),
                      usable_price(F.col("close").cast("double")).alias("close"), F.col("volume").cast("double").cast("long").alias("volume"))
    repeated = bars.groupBy("symbol", "trade_date").count().where("count > 1").limit(3).collect()
    if repeated:
        raise ValueError("more than one bar for " + ", ".join(f"{r['symbol']!r} on {r['trade_date']}" for r in repeated))
    return bars


def write_sectors_csv(listings: DataFrame, path: str) -> None:
    """Current listings as ``Symbol, Sector, Market Cap``."""
    write_csv(listings.select(F.col("symbol").alias("Symbol"), F.col("sector").alias("Sector"), F.col("market_cap").alias("Market Cap")), path)


def read_sectors_csv(spark: SparkSession, path: str) -> DataFrame | None:
    """``symbol, sector, market_cap`` of each listed symbol, or None if the file doesn't exist.

    ``Market Cap`` may be missing, which leaves all caps null. A repeated symbol is an error.
    """
    try:
        raw = read_csv(spark, path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    cap = F.col("Market Cap") if "Market Cap" in raw.columns else F.lit(None)
    sectors = raw.select(F.col("Symbol").alias("symbol"), clean_label("Sector").alias("sector"), cap.cast("double").alias("market_cap"))
    repeated = sectors.groupBy("symbol").count().where("count > 1").limit(3).collect()
    if repeated:
        raise ValueError("more than one sector row for " + ", ".join(repr(r["symbol"]) for r in repeated))
    return sectors


def _quoted(name: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"'))


def write_wide_csv(rows: DataFrame, path: str, value: str = "close", date_col: str = "date") -> None:
    """A row for each date and a column for each symbol, headed by the symbol as it is.

    ``rows`` hold every symbol on every date, as panels and aligned returns do; a gap stops the job.
    Each line is put together where its date is grouped. Small tables are one file; larger ones
    are part files of at most about :data:`WIDE_CELLS` values, in order of date and each with the header.
    """
    names = rows.agg(F.sort_array(F.collect_set("symbol")).alias("names"), F.count("*").alias("cells"))
    count, header, n_cells = names.select(F.size("names"), F.array_join(F.transform("names", _quoted), ","), "cells").first()
    header = ",".join(["date", header] if count else ["date"])
    if not count:
        rows.sparkSession.createDataFrame([(header,)], "value string").coalesce(1).write.mode("overwrite").text(path)
        return
    cells = F.sort_array(F.collect_list(F.struct("symbol", F.col(value).cast("string").alias("cell"))))
    fields = F.array_join(F.transform("cells", lambda c: F.coalesce(c["cell"], F.lit(""))), ",")
    complete = F.when(F.size("cells") == count, F.concat_ws(",", F.col("at").cast("string"), fields)).otherwise(
        F.raise_error(F.concat(F.lit("not one value for each symbol on "), F.col("at").cast("string"))))
    lines = rows.groupBy(F.col(date_col).alias("at")).agg(cells.alias("cells")).select("at", complete.alias("value"))
    parts = lines.repartitionByRange(-(-n_cells // WIDE_CELLS), F.asc_nulls_first("at")).sortWithinPartitions(F.asc_nulls_first("at"))
    # The low 33 bits of this id count the rows of a part from 0.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1)) == 0
    parts.select(F.when(first, F.concat(F.lit(header + "\n"), F.col("value"))).otherwise(F.col("value"))).write.mode("overwrite").text(path)


def write_statistics_csv(statistics: DataFrame, path: str) -> None:
    """One row of mean, volatility, Sharpe ratio and maximum drawdown per symbol."""
    write_csv(statistics.select("symbol", "mean_return", "volatility", "sharpe_ratio", "max_drawdown"), path)


def read_statistics_csv(spark: SparkSession, path: str) -> DataFrame:
    numbers = ("mean_return", "volatility", "sharpe_ratio", "max_drawdown")
    return read_csv(spark, path).select("symbol", *(F.col(c).cast("double").alias(c) for c in numbers))
