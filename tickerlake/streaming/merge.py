"""Incremental merge of delivered feed files into the curated bars table.

Files are applied in arrival order (manifest ``received_at``, then ``file_id``); files
missing from the manifest come last, by their own arrival time. Files that arrive on
the same day(s) form one batch: merging a batch is the same as merging its files one by
one, because the version rule is a max. The driver only loops over batch keys (arrival
days, bounded by the calendar), never over rows; each batch is one Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.sources.sinks import write_table
from tickerlake.streaming.store import CuratedBarsStore

UNLISTED_OFFSET = 10 ** 9


def file_batches(bars: DataFrame, bar_files: DataFrame, days_per_batch: int = 1) -> DataFrame:
    """(file_id, batch) for every delivered file, batches numbered in arrival order.

    A batch number counts ``days_per_batch``-day blocks of arrival days since 1970-01-01;
    unlisted files get numbers above all listed ones, so they are applied last.
    """
    delivered = bars.groupBy("file_id").agg(F.min("received_at").alias("_own_at"))
    files = delivered.join(bar_files.select("file_id", F.col("received_at").alias("_listed_at")), "file_id", "left")
    day = F.coalesce(F.col("_listed_at"), F.col("_own_at")).cast("date")
    block = F.floor(F.datediff(day, F.lit("1970-01-01").cast("date")) / days_per_batch).cast("long")
    batch = F.when(F.col("_listed_at").isNull(), block + F.lit(UNLISTED_OFFSET)).otherwise(block)
    return files.select("file_id", batch.alias("batch"))


def merge_files(bars: DataFrame, bar_files: DataFrame, store: CuratedBarsStore, days_per_batch: int = 1) -> int:
    """Apply pending files batch by batch; returns the number of batches applied now.

    Files already recorded in the store's progress are skipped, so a restart resumes
    where the previous run stopped. Each batch gets the store's next unused number, so
    files that arrive later for the same days never replace those applied before.
    """
    batches = file_batches(bars, bar_files, days_per_batch)
    done = store.progress().select("file_id")
    pending = batches.join(done, "file_id", "left_anti")
    keys = sorted(r[0] for r in pending.select("batch").distinct().collect())
    if not keys:
        return 0
    first = store.next_batch()
    # Stage pending rows once, partitioned by batch, so each step reads only its own files.
    staging = f"{store.root}/staging/from={first}"
    write_table(bars.join(pending, "file_id"), staging, ["batch"])
    staged = bars.sparkSession.read.parquet(staging)
    for number, key in enumerate(keys, first):
        store.apply(staged.where(F.col("batch") == key).drop("batch"), number)
    return len(keys)
