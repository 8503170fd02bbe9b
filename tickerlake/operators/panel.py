"""The filled daily price panel.

A panel is every selected symbol on every panel date (the distinct sessions of the
selected symbols' bars), with the close carried forward without limit and symbols
priced on too few dates dropped. Long form (symbol, date, close) keeps the schema
independent of the universe and lets all later work partition by symbol.

Plan shape: the calendar (sorted panel dates) and the alignment cut-off come from one
small aggregate job and then travel with the plan as literals. The calendar's
size is bounded by the time span (at most 366 dates a year), not by the data
volume, so this is safe at any scale. Grid rows are produced by exploding it per symbol
and unioned with the bar rows, so one shuffle by symbol and one sort feed the forward
fill, the coverage gate and every later per-symbol window, with no join between grid
and bars. Callers should pass materialised curated bars (a written table or a
checkpoint), since the panel job and the calendar job both read them.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.columns import label_matches


#: Rows that one task sorts at most where a panel is dealt out by symbol, give or take a symbol.
ROWS_PER_TASK = 500_000


def deal_out(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``rows`` partitioned by ``keys`` into as many parts as keep each near :data:`ROWS_PER_TASK`.

    A sort or window then needs the same memory whatever the size of the panel. Left to itself,
    adaptive execution joins partitions by their compressed size, and filled prices compress well.
    """
    parallel = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallel, -(-n_rows // ROWS_PER_TASK)), *keys)


def list_symbols(bars: DataFrame) -> DataFrame:
    """Distinct tickers of the delivered or curated bars, compared exactly as stored."""
    return bars.select("symbol").distinct()


def select_symbols(df: DataFrame, symbols) -> DataFrame:
    """Rows whose symbol is one of ``symbols`` (a list or a one-column DataFrame).

    Unknown and repeated entries add nothing; comparison is exact.
    """
    if isinstance(symbols, DataFrame):
        return df.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    wanted = sorted({s for s in symbols if s is not None})
    return df.where(F.col("symbol").isin(wanted) if wanted else F.lit(False))


def filter_by_sector(bars: DataFrame, current_listings: DataFrame, sector: str | None) -> DataFrame:
    """Traded symbols with their current cleaned sector; with ``sector``, only its members."""
    traded = list_symbols(bars)
    sectors = current_listings.select("symbol", "sector")
    if sector is None:
        return traded.join(sectors, "symbol", "left")
    return traded.join(sectors.where(label_matches("sector", sector)), "symbol", "inner")


def rank_top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank from 1.

    ``orderBy().limit()`` plans a distributed top-k (each partition keeps its best n),
    so only n rows ever meet in one task for the final numbering.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_by_market_cap(symbols: DataFrame, current_listings: DataFrame, n: int = 10) -> DataFrame:
    """Largest symbols by current market cap, null caps last, ties by symbol; unlisted cannot rank."""
    ranked = symbols.select("symbol").distinct().join(current_listings.select("symbol", "market_cap"), "symbol")
    return rank_top(ranked, [F.desc_nulls_last("market_cap"), F.asc("symbol")], n)


def panel_calendar(bars: DataFrame, date_col: str = "trade_date") -> list:
    """Sorted distinct dates of ``bars``; bounded by the time span."""
    dates = bars.select(F.col(date_col).alias("d")).distinct()
    row = dates.agg(F.sort_array(F.collect_list("d")).alias("calendar")).first()
    return list(row["calendar"])


def calendar_literal(calendar: list) -> Column:
    """The calendar as one array literal (a single expression, not one per date)."""
    if not calendar:
        return F.expr("CAST(array() AS array<date>)")
    return F.expr("array(" + ",".join(f"DATE'{d.isoformat()}'" for d in calendar) + ")")


def universe(curated: DataFrame, current_listings: DataFrame | None = None,
             sector: str | None = None, top_n: int | None = None) -> DataFrame:
    """Symbols of the panel before the coverage gate.

    All traded symbols; with ``sector``, those whose current sector matches (case and
    outer spaces ignored); with ``top_n`` below the universe size, the ``top_n`` largest
    by current market cap. Without a sector and a cap column the caller falls back to
    :func:`top_by_volume` explicitly.
    """
    symbols = list_symbols(curated)
    if sector is not None:
        if current_listings is None:
            raise ValueError("a sector filter needs the current listings")
        symbols = filter_by_sector(curated, current_listings, sector).select("symbol")
    if top_n:
        if current_listings is None:
            raise ValueError("a top_n choice needs the current listings")
        if symbols.count() > top_n:
            symbols = top_by_market_cap(symbols, current_listings, top_n).select("symbol")
    return symbols


@dataclass
class Panel:
    """A filled price panel and the facts that describe its calendar.

    ``prices``: (symbol, date, close), partitioned by symbol.
    ``calendar``: sorted panel dates, fixed before the coverage gate.
    ``cutoff``: the latest first priced date over the kept symbols (None without any);
    every kept symbol has a return on each panel date after it and some symbol lacks one
    on or before it.
    ``symbols``: the kept symbols (symbol), one row each.
    """

    prices: DataFrame
    calendar: list
    cutoff: object
    symbols: DataFrame | None = None

    def symbol_table(self) -> DataFrame:
        """One row per kept symbol, without scanning the filled panel when it is known."""
        if self.symbols is not None:
            return self.symbols
        return self.prices.select("symbol").distinct()

    @property
    def n_dates(self) -> int:
        return len(self.calendar)

    @property
    def first_date(self):
        return self.calendar[0] if self.calendar else None

    @property
    def last_date(self):
        return self.calendar[-1] if self.calendar else None

    @property
    def calendar_column(self) -> Column:
        return calendar_literal(self.calendar)


def first_priced(curated: DataFrame) -> DataFrame:
    """Per symbol, the first session with a usable close (null if it never has one)."""
    return curated.groupBy("symbol").agg(
        F.min(F.when(F.col("close").isNotNull(), F.col("trade_date"))).alias("first_priced"))


def coverage_counts(firsts: DataFrame, calendar: Column) -> DataFrame:
    """Per symbol, panel dates and dates priced after an unlimited forward fill.

    With unlimited filling a symbol is priced on every panel date from its first priced
    session on, so coverage follows from that date's position in the sorted calendar.
    """
    n_dates = F.size(calendar).cast("long")
    position = F.array_position(calendar, F.col("first_priced"))
    n_priced = F.coalesce(n_dates - position + F.lit(1), F.lit(0)).cast("long")
    return firsts.select("symbol", "first_priced", n_dates.alias("n_dates"), n_priced.alias("n_priced"))


def is_kept(min_coverage: float) -> Column:
    """n_priced >= min_coverage x n_dates, in exact decimal arithmetic (no float rounding at the bound)."""
    return F.col("n_priced") >= F.lit(Decimal(str(min_coverage))) * F.col("n_dates")


def symbol_coverage(curated: DataFrame, min_coverage: float = 0.8) -> DataFrame:
    """Share of panel dates each symbol is priced on after filling, and the gate decision."""
    calendar = calendar_literal(panel_calendar(curated))
    counts = coverage_counts(first_priced(curated), calendar)
    return counts.select("symbol", "n_dates", "n_priced",
                         F.try_divide(F.col("n_priced").cast("double"), F.col("n_dates")).alias("coverage"),
                         is_kept(min_coverage).alias("kept"))


def coverage_filter(prices: DataFrame, min_coverage: float = 0.8) -> DataFrame:
    """Keep symbols with a non-null close on at least ``min_coverage`` of the panel's dates.

    Works on any grid (every symbol on every date); the count is a window over the
    symbol partitioning, so no join is needed.
    """
    w = Window.partitionBy("symbol")
    n_dates = F.count(F.lit(1)).over(w)
    n_priced = F.count("close").over(w)
    return (prices.withColumn("_ok", n_priced >= F.lit(Decimal(str(min_coverage))) * n_dates)
            .where(F.col("_ok")).drop("_ok"))


def price_grid(selected: DataFrame, calendar: list | None = None) -> DataFrame:
    """Every symbol of ``selected`` on every calendar date; close null where there is no bar."""
    dates = calendar if calendar is not None else panel_calendar(selected)
    n_rows = 2 * len(dates) * list_symbols(selected).count()
    calendar = calendar_literal(dates)
    bars = selected.select("symbol", F.col("trade_date").alias("date"), "close", F.lit(0).alias("_grid"))
    grid = (selected.select("symbol").distinct()
            .select("symbol", F.explode(calendar).alias("date"),
                    F.lit(None).cast("double").alias("close"), F.lit(1).alias("_grid")))
    w = Window.partitionBy("symbol").orderBy("date", "_grid")
    same_day_bar = (F.lag("_grid").over(w) == 0) & (F.lag("date").over(w) == F.col("date"))
    return (deal_out(bars.unionByName(grid), n_rows, "symbol")
            .withColumn("_bar_close", F.when(same_day_bar, F.lag("close").over(w)))
            .where(F.col("_grid") == 1)
            .select("symbol", "date", F.col("_bar_close").alias("close")))


def price_gaps(grid: DataFrame) -> DataFrame:
    """Each run of grid dates without a close after a symbol's first one, with the closes around it.

    ``next_close`` is null for a run that lasts to the end of the grid.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    rows = grid.select("symbol", "date", "close", F.count("close").over(so_far).alias("_closes"),
                       F.last("close", ignorenulls=True).over(so_far).alias("_last"), F.lead("close").over(w).alias("_next"))
    return (rows.where("close is null and _closes > 0").groupBy("symbol", "_closes")
            .agg(F.min("date").alias("gap_start"), F.max("date").alias("gap_end"), F.count("*").alias("n_dates"),
                 F.first("_last").alias("last_close"), F.max("_next").alias("next_close"))
            .drop("_closes"))


def fill_forward(rows: DataFrame) -> DataFrame:
    """Union of bar rows (_grid 0) and grid rows (_grid 1) to filled grid rows.

    The bar of a session sorts before its grid row, so the grid row sees it; the close
    is the last non-null close on or before the date, null before the first.
    """
    w = Window.partitionBy("symbol").orderBy("date", "_grid").rowsBetween(Window.unboundedPreceding, 0)
    filled = rows.withColumn("close", F.last("close", ignorenulls=True).over(w))
    return filled.where(F.col("_grid") == 1).select("symbol", "date", "close")


def calendar_and_first_dates(selected: DataFrame) -> tuple[list, list, int]:
    """Sorted panel dates, the sorted distinct first priced dates and the number of symbols, from one job.

    Both lists are sets of calendar dates, so their size is bounded by the time span
    (checked) whatever the number of symbols or rows.
    """
    dates = selected.select(F.lit(0).alias("kind"), F.col("trade_date").alias("d")).distinct().withColumn("n", F.lit(0).cast("long"))
    firsts = first_priced(selected).groupBy(F.lit(1).alias("kind"), F.col("first_priced").alias("d")).agg(F.count("*").alias("n"))
    rows = (dates.unionByName(firsts).groupBy("kind")
            .agg(F.sort_array(F.collect_list("d")).alias("ds"), F.sum("n").alias("n"))
            .collect())
    found = {r["kind"]: r for r in rows}
    return (list(found[0]["ds"]) if 0 in found else [],
            list(found[1]["ds"]) if 1 in found else [],
            found[1]["n"] if 1 in found else 0)


def coverage_threshold(calendar: list, min_coverage: float):
    """The latest date a symbol may first be priced on and still pass the coverage gate.

    A symbol first priced on the k-th panel date (from 1) is priced on n - k + 1 of the n
    dates after unlimited filling, so the gate n - k + 1 >= min_coverage x n (exact
    decimal arithmetic, as :func:`is_kept`) holds for every date up to a last one. None
    when no date qualifies.
    """
    n = len(calendar)
    bound = Decimal(str(min_coverage)) * n
    passing = [d for k, d in enumerate(calendar, start=1) if n - k + 1 >= bound]
    return passing[-1] if passing else None


def load_prices(curated: DataFrame, current_listings: DataFrame | None = None,
                sector: str | None = None, top_n: int | None = None,
                min_coverage: float = 0.8) -> Panel:
    """Build the filled panel: universe, calendar, forward fill, coverage gate.

    Whether a symbol passes the gate depends only on its first priced date, so the gate is
    a date threshold and the cut-off is the latest passing first priced date; both follow
    from the calendar and the distinct first priced dates, collected together.
    """
    selected = curated.select("symbol", "trade_date", "close")
    if top_n:
        # At most top_n names: look them up once, so the filter reaches the scans instead
        # of the choice being planned again under every use of the selected bars.
        names = sorted(r["symbol"] for r in universe(curated, current_listings, sector, top_n).collect())
        selected = selected.where(F.col("symbol").isin(names) if names else F.lit(False))
    elif sector is not None:
        selected = selected.join(universe(curated, current_listings, sector), "symbol", "left_semi")
    calendar, first_dates, n_symbols = calendar_and_first_dates(selected)
    cal = calendar_literal(calendar)
    threshold = coverage_threshold(calendar, min_coverage)
    passing_firsts = [d for d in first_dates if threshold is not None and d <= threshold]
    cutoff = passing_firsts[-1] if passing_firsts else None
    firsts = first_priced(selected)
    gate = F.col("first_priced") <= F.lit(threshold).cast("date") if threshold is not None else F.lit(False)
    kept = firsts.where(gate)
    if min_coverage <= 0 and not firsts.where("first_priced is null").isEmpty():
        # Symbols that never had a close stay too, so no date has a return of every symbol.
        kept, cutoff = firsts, None

    bars = selected.select("symbol", F.col("trade_date").alias("date"), "close", F.lit(0).alias("_grid"))
    grid = kept.select("symbol", F.explode(cal).alias("date"),
                       F.lit(None).cast("double").alias("close"), F.lit(1).alias("_grid"))
    # Grid rows exist only for kept symbols, so the fill drops the others as well.
    prices = fill_forward(deal_out(bars.unionByName(grid), 2 * n_symbols * len(calendar), "symbol"))
    return Panel(prices=prices, calendar=calendar, cutoff=cutoff, symbols=kept.select("symbol"))


def date_range(panel: Panel) -> DataFrame:
    """First and last panel date and the number of panel dates (one row)."""
    spark = panel.prices.sparkSession
    return spark.range(1).select(F.lit(panel.first_date).cast("date").alias("first_date"),
                                 F.lit(panel.last_date).cast("date").alias("last_date"),
                                 F.lit(panel.n_dates).cast("long").alias("n_dates"))


def pivot_wide(prices: DataFrame, value: str = "close", symbols: list[str] | None = None) -> DataFrame:
    """One row per date and one column per symbol, columns sorted.

    Without an explicit symbol list the distinct symbols are looked up first: they become
    column names, and a pivot over a given list has no limit on their number. Each date's
    prices meet before they become columns, so that a task holds the wide rows of its own dates only.
    """
    if symbols is None:
        symbols = [r["symbol"] for r in list_symbols(prices).collect()]
    # A symbol has a few thousand dates. Parts hold more prices than elsewhere, as each brings a file with all columns.
    dated = deal_out(prices, 2000 * len(symbols), "date")
    return dated.groupBy("date").pivot("symbol", sorted(symbols)).agg(F.first(value)).orderBy("date")
