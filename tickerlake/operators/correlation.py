"""Pearson correlation of aligned returns for every pair of symbols.

All pairs of S symbols over T dates cost S^2 T no matter how they are computed, so the
plan must avoid shuffling S^2 T rows (a self-join on date would emit every symbol pair on
every date). Instead each symbol's returns are centred and scaled to a unit vector in one
per-symbol pass (T values, ordered by date; aligned returns share their dates), so a
correlation is a dot product, and a task multiplies many vectors as one matrix with NumPy.

Spark moves each vector once for each matrix that it is part of. To keep those few, symbols are
hashed to the points of a square grid with a prime number n of columns, and each straight line
of the grid (wrapped around its edges) is a matrix. Any two points share exactly one line, so
all pairs meet once, while a vector moves n + 1 times and a matrix holds one n-th of all
vectors. Up to 24,576 symbols n is 3 at most, and the data moved grows with the input alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.session import ship_with_tasks

ship_with_tasks(__name__)

#: Symbols of a block at least and at most, blocks where both allow it, and rows of a strip.
#: A matrix holds two blocks at most, give or take the luck of hashing.
SMALLEST_BLOCK, LARGEST_BLOCK, BLOCKS = 256, 4096, 6
STRIP = 64

PAIR_SCHEMA = "symbol_a string, symbol_b string, correlation double"


def unit_vectors(returns: DataFrame) -> DataFrame:
    """Per symbol, (r - mean) / sqrt(sum of squared deviations), ordered by date; null when flat.

    Mean and norm are plain aggregates, so building the vector is one pass over it.
    """
    stats = returns.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct("date", "ret"))).alias("_s"),
        F.avg("ret").alias("_mean"),
        (F.stddev_pop("ret") * F.sqrt(F.count("ret").cast("double"))).alias("_norm"))
    vec = F.transform("_s", lambda e: (e["ret"] - F.col("_mean")) / F.col("_norm"))
    return stats.select("symbol", F.when(F.col("_norm") > 0, vec).alias("vec"))


def _matrix(rows: pa.Table) -> np.ndarray:
    """The vectors as rows of a matrix; NaN for a symbol without one, in one column if none has any."""
    vectors = rows["vec"].combine_chunks()
    there = vectors.is_valid().to_numpy(zero_copy_only=False)
    if not there.any():
        return np.full((len(vectors), 1), np.nan)
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(there.sum(), -1)
    matrix = np.full((len(vectors), values.shape[1]), np.nan)
    matrix[there] = values
    return matrix


def _pairs_on_line(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Correlations of the symbols on a line in both orders, each pair computed once.

    Symbols of the same point meet on the upright line only, as they share all their lines.
    """
    rows = pa.Table.from_batches(batches).sort_by("_x")
    upright = key[1].as_py()
    vectors, names = _matrix(rows), rows["symbol"].combine_chunks()
    column = rows["_x"].to_numpy()
    first = np.arange(len(column)) if upright else np.searchsorted(column, column, "right")
    for start in range(0, len(vectors), STRIP):
        values = np.clip(vectors[start:start + STRIP] @ vectors[start:].T, -1.0, 1.0)
        at, to = np.indices(values.shape).reshape(2, -1) + start
        kept = to >= first[at]
        at, to, values = at[kept], to[kept], values.ravel()[kept]
        values[(at == to) & ~np.isnan(values)] = 1.0
        found = [names.take(pa.array(at)), names.take(pa.array(to)), pa.array(values, from_pandas=True)]
        yield pa.RecordBatch.from_arrays(found, ["symbol_a", "symbol_b", "correlation"])
        swapped = pa.RecordBatch.from_arrays([found[1], found[0], found[2]], ["symbol_a", "symbol_b", "correlation"])
        yield swapped.filter(pa.array(at != to)) if upright else swapped


def symbols_in_block(n_symbols: int) -> int:
    return min(LARGEST_BLOCK, max(SMALLEST_BLOCK, -(-n_symbols // BLOCKS)))


def grid_columns(n_symbols: int, block_size: int) -> int:
    """The smallest prime number of columns (or 1) whose lines hold no more than two blocks of symbols."""
    n = max(1, -(-n_symbols // (2 * block_size)))
    while any(n % k == 0 for k in range(2, n)):
        n += 1
    return n


def correlation_matrix(returns: DataFrame, block_size: int | None = None) -> DataFrame:
    """Correlation for all ordered pairs (diagonal included); null for a flat series.

    Aligned returns are required: every symbol must have the same dates. ``block_size`` is the
    number of symbols in a block, chosen by the number of symbols if not given.
    """
    vectors = unit_vectors(returns)
    n_symbols = returns.select("symbol").distinct().count()
    block_size = block_size or symbols_in_block(n_symbols)
    n = grid_columns(n_symbols, block_size)
    point = F.pmod(F.xxhash64("symbol"), F.lit(n * n)).cast("int")
    placed = vectors.withColumns({"_x": point % n, "_y": F.floor(point / n).cast("int")})
    # Slopes 0 to n - 1, and n for the upright line; a single point needs that one only.
    slope = F.explode(F.sequence(F.lit(0 if n > 1 else 1), F.lit(n)))
    met = placed.withColumn("_slope", slope)
    upright = F.col("_slope") == n
    line = F.when(upright, F.col("_x")).otherwise(F.pmod(F.col("_y") - F.col("_slope") * F.col("_x"), F.lit(n)))
    groups = met.groupBy((F.col("_slope") * n + line).alias("_line"), upright.alias("_upright"))
    return groups.applyInArrow(_pairs_on_line, PAIR_SCHEMA)


def correlation_pairs(returns: DataFrame, min_corr: float | None = None, block_size: int | None = None) -> DataFrame:
    """Each pair once (symbol_a > symbol_b), weak correlations blanked below ``min_corr``."""
    pairs = correlation_matrix(returns, block_size).where(F.col("symbol_a") > F.col("symbol_b"))
    if min_corr is not None:
        pairs = pairs.withColumn("correlation",
                                 F.when(F.abs("correlation") >= F.lit(float(min_corr)), F.col("correlation")))
    return pairs


def market_beta(returns: DataFrame) -> DataFrame:
    """``beta``, ``alpha`` (per period) and ``r_squared`` of each symbol's returns against the mean return of all symbols.

    The market is one row for each date, so it is small enough to send to every task, and no pair of symbols is formed.
    """
    market = returns.groupBy("date").agg(F.avg("ret").alias("market"))
    sums = returns.select("symbol", "date", "ret").join(F.broadcast(market), "date").groupBy("symbol").agg(
        F.count("*").alias("n"), F.covar_pop("ret", "market").alias("shared"), F.var_pop("market").alias("market_var"),
        F.var_pop("ret").alias("var"), F.avg("ret").alias("mean"), F.avg("market").alias("market_mean"),
        (F.max("market") > F.min("market")).alias("market_moves"), (F.max("ret") > F.min("ret")).alias("moves"))
    beta = F.when((F.col("n") > 1) & F.col("market_moves"), F.col("shared") / F.col("market_var"))
    share = F.col("shared") * F.col("shared") / (F.col("market_var") * F.col("var"))
    return sums.select("symbol", beta.alias("beta"), (F.col("mean") - beta * F.col("market_mean")).alias("alpha"),
                       F.when(F.col("moves") & beta.isNotNull(), F.least(share, F.lit(1.0))).alias("r_squared"))
