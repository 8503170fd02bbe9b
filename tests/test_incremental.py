"""Incremental merges and streams: results equal a one-shot curation, whatever the
batching, with stops, restarts and replays."""

import datetime as dt
import tempfile

from compare import diff_rows
from tickerlake.operators.curation import curate_bars
from tickerlake.streaming.merge import merge_files
from tickerlake.streaming.store import CuratedBarsStore

BAR_SCHEMA = ("symbol string, trade_date date, open double, high double, low double, close double, "
              "volume bigint, received_at timestamp, file_id bigint")


def made_up_feed(spark):
    """Made-up deliveries: daily files, a copy, a late bar, a correction and an unusable close."""
    d = dt.date(2024, 3, 4)
    at = dt.datetime(2024, 3, 4, 21)
    rows = []
    for day in range(6):
        for sym, base in (("AAA", 10.0), ("BBB", 20.0)):
            rows.append((sym, d + dt.timedelta(days=day), None, None, None, base + day, 100 * (day + 1),
                         at + dt.timedelta(days=day), day))
    rows.append(rows[0])                                                     # exact copy in file 0
    rows.append(("AAA", d + dt.timedelta(days=1), None, None, None, 99.0, 5, at + dt.timedelta(days=4), 4))
    rows.append(("BBB", d + dt.timedelta(days=2), None, None, None, -1.0, None, at + dt.timedelta(days=5), 5))
    rows.append(("CCC", d, None, None, None, float("nan"), 7, at + dt.timedelta(days=5), 5))
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    files = spark.createDataFrame([(i, f"eod_{i}.csv", "daily", d + dt.timedelta(days=i), at + dt.timedelta(days=i),
                                    2, None) for i in range(5)],
                                  "file_id bigint, file_name string, kind string, covers_date date, "
                                  "received_at timestamp, declared_rows bigint, checksum string")
    return bars, files


def test_merge_with_stop_and_restart(spark):
    bars, files = made_up_feed(spark)
    expected = curate_bars(bars).collect()
    store = CuratedBarsStore(spark, tempfile.mkdtemp(prefix="merge-"))
    assert merge_files(bars.where("file_id < 2"), files, store, days_per_batch=1) == 2
    assert merge_files(bars, files, store, days_per_batch=1) == 4
    assert merge_files(bars, files, store, days_per_batch=1) == 0
    assert not diff_rows(store.read().collect(), expected)
    store.apply(bars.where("file_id = 4"), 999)
    store.compact()
    assert not diff_rows(store.read().collect(), expected)


def test_merge_of_later_deliveries_for_the_same_days(spark):
    bars, files = made_up_feed(spark)
    store = CuratedBarsStore(spark, tempfile.mkdtemp(prefix="merge-"))
    merge_files(bars.where("file_id < 3"), files, store, days_per_batch=90)
    merge_files(bars.where("file_id < 5"), files, store, days_per_batch=90)
    assert not diff_rows(store.read().collect(), curate_bars(bars.where("file_id < 5")).collect())


def test_merge_after_an_unlisted_file_and_compactions(spark):
    bars, files = made_up_feed(spark)
    store = CuratedBarsStore(spark, tempfile.mkdtemp(prefix="merge-"))
    merge_files(bars.where("file_id = 5"), files, store)
    store.compact()
    merge_files(bars.where("file_id in (0, 1, 5)"), files, store)
    store.compact()
    # A compaction that stopped before its mark: its folder holds only part of the rows.
    store.versions().limit(1).write.parquet(f"{store.snapshots_path}/snapshot=2")
    merge_files(bars, files, store)
    assert not diff_rows(store.read().collect(), curate_bars(bars).collect())
    store.compact()
    assert not diff_rows(store.read().collect(), curate_bars(bars).collect())
