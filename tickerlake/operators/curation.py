"""Curation of delivered feed rows: one bar per symbol and session, quarantine, audits.

A (symbol, trade_date) pair may arrive several times: as exact copies inside one file,
late in a later daily file, or corrected in a restatement file. The version that counts
is the one with the latest ``received_at``, then the highest ``file_id``. Picking it is an
aggregate ``max(struct(received_at, file_id, ...))`` keyed by (symbol, trade_date): it is
associative, commutative and idempotent, so it combines map-side before the shuffle (a
symbol whose history is re-sent many times collapses early), and the same rule serves
batch loads, incremental merges and streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.columns import clean_label, nan_to_null, usable_price

BAR_KEY = ["symbol", "trade_date"]
BAR_VALUES = ["open", "high", "low", "close", "volume"]
BAR_COLUMNS = BAR_KEY + BAR_VALUES + ["received_at", "file_id"]


def latest_version(rows: DataFrame, key: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per key: the row that is greatest in ``order``, with ``values`` from it."""
    packed = F.max(F.struct(*[F.col(c) for c in order + values])).alias("_v")
    return rows.groupBy(*key).agg(packed).select(*key, *[F.col(f"_v.{c}").alias(c) for c in order + values])


def reduce_bar_versions(rows: DataFrame) -> DataFrame:
    """Keep the winning delivered version per (symbol, trade_date), values as delivered."""
    best = latest_version(rows, BAR_KEY, ["received_at", "file_id"], BAR_VALUES)
    return best.select(*BAR_COLUMNS)


def clean_bar_prices(bars: DataFrame) -> DataFrame:
    """NaN prices become null; a zero or negative close becomes null (the row stays)."""
    return bars.select(
        "symbol", "trade_date",
        nan_to_null("open").alias("open"),
        nan_to_null("high").alias("high"),
        nan_to_null("low").alias("low"),
        usable_price("close").alias("close"),
        "volume", "received_at", "file_id",
    )


def curate_bars(bars: DataFrame) -> DataFrame:
    """Curated bars: one row per (symbol, trade_date) from its latest delivered version."""
    return clean_bar_prices(reduce_bar_versions(bars.select(*BAR_COLUMNS)))


def unusable_close_reason(c: str = "close"):
    close = F.col(c)
    return (F.when(close.isNull(), F.lit("null"))
            .when(F.isnan(close), F.lit("nan"))
            .when(close <= 0, F.lit("non_positive")))


def quarantine_bars(bars: DataFrame, curated: DataFrame | None = None, whole: bool = False) -> DataFrame:
    """Delivered versions held back because their close is null, NaN, zero or negative.

    One row per distinct (symbol, trade_date, file_id); ``superseded`` tells whether a
    later version of the same session exists, i.e. the row is not the curated choice.
    With ``whole``, the row's other columns are kept as delivered.
    """
    others = ["open", "high", "low", "volume"] if whole else []
    bad = (bars.select("symbol", "trade_date", "file_id", "close", "received_at", *others)
           .withColumn("reason", unusable_close_reason())
           .where(F.col("reason").isNotNull())
           .groupBy("symbol", "trade_date", "file_id")
           .agg(F.first("close").alias("close"), F.first("reason").alias("reason"),
                F.max("received_at").alias("received_at"), *(F.first(c).alias(c) for c in others)))
    if curated is None:
        curated = latest_version(bars, BAR_KEY, ["received_at", "file_id"], [])
    winners = curated.select(
        *BAR_KEY, F.col("received_at").alias("_win_at"), F.col("file_id").alias("_win_file"))
    joined = bad.join(winners, BAR_KEY, "left")
    superseded = ((F.col("_win_at") > F.col("received_at"))
                  | ((F.col("_win_at") == F.col("received_at")) & (F.col("_win_file") > F.col("file_id"))))
    return joined.select("symbol", "trade_date", "file_id", "close", "reason",
                         F.coalesce(superseded, F.lit(False)).alias("superseded"), *(["received_at", *others] if whole else []))


def count_exact_copies(bars: DataFrame) -> DataFrame:
    """Number of delivered rows dropped as exact copies (same symbol, session and file)."""
    per_version = bars.groupBy("symbol", "trade_date", "file_id").agg(F.count(F.lit(1)).alias("n"))
    return per_version.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("copies_dropped"))


def curate_closes(bars: DataFrame) -> DataFrame:
    """Symbol, session, usable close and volume of the curated bars, without reading other prices."""
    best = latest_version(bars, BAR_KEY, ["received_at", "file_id"], ["close", "volume"])
    return best.select(*BAR_KEY, usable_price("close").alias("close"), "volume")


def curate_volumes(bars: DataFrame) -> DataFrame:
    """Symbol, session and volume of the curated bars, without reading any price."""
    return latest_version(bars, BAR_KEY, ["received_at", "file_id"], ["volume"]).select(*BAR_KEY, "volume")


def bar_corrections(bars: DataFrame) -> DataFrame:
    """Sessions delivered in more than one file, with first and final close and change count.

    Versions are distinct (symbol, trade_date, file_id) rows ordered by received_at then
    file_id. A change is an adjacent pair of versions whose usable closes differ, where a
    null against a value differs and two nulls do not.

    A session that is re-sent in many restatement files can have a huge number of
    versions, so ordering is split in two levels: versions are ordered within (session,
    arrival day), counting changes inside the day, and the days' first and last versions
    are then ordered per session to count the changes across day boundaries. No task
    holds more than one day's deliveries of a session, or one row per arrival day.
    """
    versions = (bars.groupBy("symbol", "trade_date", "file_id")
                .agg(F.max("received_at").alias("received_at"),
                     F.first(usable_price("close")).alias("close"))
                .withColumn("_day", F.to_date("received_at")))
    order = ["received_at", "file_id", "close"]
    in_day = Window.partitionBy("symbol", "trade_date", "_day").orderBy("received_at", "file_id")
    changed = (F.row_number().over(in_day) > 1) & ~F.col("close").eqNullSafe(F.lag("close").over(in_day))
    days = (versions.withColumn("_changed", changed.cast("long"))
            .groupBy("symbol", "trade_date", "_day")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("_changed").alias("_inside"),
                 F.min(F.struct(*order)).alias("_first"), F.max(F.struct(*order)).alias("_last")))
    across = Window.partitionBy("symbol", "trade_date").orderBy("_day")
    boundary = ((F.row_number().over(across) > 1)
                & ~F.col("_first.close").eqNullSafe(F.lag("_last.close").over(across)))
    out = (days.withColumn("_boundary", boundary.cast("long"))
           .groupBy("symbol", "trade_date")
           .agg(F.sum("_n").alias("n_versions"), (F.sum("_inside") + F.sum("_boundary")).alias("n_changes"),
                F.min("_first").alias("_first"), F.max("_last").alias("_last")))
    return out.where(F.col("n_versions") >= 2).select(
        "symbol", "trade_date", "n_versions", "n_changes",
        F.col("_first.close").alias("first_close"), F.col("_last.close").alias("final_close"),
        F.col("_first.file_id").alias("first_file_id"), F.col("_last.file_id").alias("final_file_id"),
    )


def bar_file_audit(bars: DataFrame, bar_files: DataFrame) -> DataFrame:
    """Each delivered file against its manifest entry: counts, copies, late rows, truncation.

    Rows of one file that agree in symbol and session are copies. Rows are first reduced
    to distinct ones with their multiplicity and then to one row
    per (file, session), so the join with the manifest sees a table that is far smaller
    than the feed.
    """
    distinct_rows = bars.groupBy("file_id", "symbol", "trade_date").agg(F.count(F.lit(1)).alias("_copies"))
    per_session = (distinct_rows.groupBy("file_id", "trade_date")
                   .agg(F.sum("_copies").alias("_received"), F.count(F.lit(1)).alias("_distinct")))
    manifest = bar_files.select("file_id", "kind", "declared_rows", "covers_date", F.lit(True).alias("_listed"))
    joined = per_session.join(manifest, "file_id", "full")
    late = F.when(F.col("trade_date") < F.col("covers_date"), F.col("_received")).otherwise(F.lit(0))
    per_file = joined.groupBy("file_id").agg(
        F.first("kind", ignorenulls=True).alias("kind"),
        F.first("declared_rows", ignorenulls=True).alias("declared_rows"),
        F.coalesce(F.sum("_received"), F.lit(0)).cast("long").alias("received_rows"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.first("covers_date", ignorenulls=True).alias("_covers"),
        F.sum(late).cast("long").alias("_late"),
        F.max(F.coalesce("_listed", F.lit(False))).alias("_listed"),
    )
    return per_file.select(
        "file_id", "kind", "declared_rows", "received_rows", "distinct_rows",
        (F.col("received_rows") - F.col("distinct_rows")).alias("duplicate_rows"),
        F.when(F.col("_covers").isNotNull(), F.coalesce("_late", F.lit(0)).cast("long")).alias("late_rows"),
        F.when(F.col("declared_rows").isNotNull(), F.col("received_rows") < F.col("declared_rows")).alias("truncated"),
        (~F.col("_listed")).alias("unlisted"),
    )


def truncated_files(audit: DataFrame) -> DataFrame:
    """Files whose delivery holds fewer rows than the sender declared."""
    return audit.where(F.col("truncated"))


LISTING_VALUES = ["company_name", "sector", "industry", "market_cap", "exchange"]


def listings_current(listings: DataFrame) -> DataFrame:
    """The current listing per symbol (latest updated_at), with the sector label cleaned."""
    best = latest_version(listings, ["symbol"], ["updated_at"], LISTING_VALUES)
    return best.select("symbol", "company_name", clean_label("sector").alias("sector"),
                       "industry", "market_cap", "exchange", "updated_at")


def listings_history(listings: DataFrame) -> DataFrame:
    """Every exported version of each listing with its validity interval.

    ``valid_to`` is the symbol's next later export time; the latest version is current.
    """
    versions = latest_version(listings, ["symbol", "updated_at"], [], LISTING_VALUES)
    w = Window.partitionBy("symbol").orderBy("updated_at")
    return versions.select(
        "symbol",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
        F.lead("updated_at").over(w).isNull().alias("is_current"),
        "company_name", clean_label("sector").alias("sector"), "industry", "market_cap", "exchange",
    )


def merge_listing_export(history: DataFrame, export: DataFrame) -> DataFrame:
    """Fold a new listings export into a history table without repeating versions."""
    old = history.select("symbol", F.col("valid_from").alias("updated_at"), *LISTING_VALUES)
    return listings_history(old.unionByName(export.select(*old.columns)))
