"""CSV in and out: the analysis from files equals the one from tables, and symbols stay as they are."""

import csv
import datetime as dt
from pathlib import Path

import pytest

from compare import diff_rows
from tickerlake.plans import jobs
from tickerlake.sources import csv_files

#: Made-up symbols that CSV readers like to change.
SYMBOLS = [" AB", "CD ", "NA", "null", 'Q"T', '"', "A,B", "BRK.B", "#X", "\\", "1e5", "é"]


def lines(folder) -> list:
    (part,) = Path(folder).glob("part-*")
    with open(part, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_statistics_equal_those_from_tables(spark, odd_tables, tmp_path):
    csv_files.write_bars_csv(jobs.bars_ingest(spark, odd_tables, f"{tmp_path}/ingest"), f"{tmp_path}/bars")
    csv_files.write_sectors_csv(jobs.listings_current(spark, odd_tables, f"{tmp_path}/listings"), f"{tmp_path}/sectors")
    for options in ({}, {"sector": "Technology"}, {"top_n": 5}):
        got = jobs.csv_analysis_run(spark, f"{tmp_path}/bars", f"{tmp_path}/sectors", f"{tmp_path}/out", **options)
        expected = jobs.returns_statistics_report(spark, odd_tables, f"{tmp_path}/report", **options)
        assert not diff_rows(got.select(expected.columns).collect(), expected.collect())
    panel = spark.read.parquet(f"{tmp_path}/out/prices")
    header, *rows = lines(f"{tmp_path}/out/prices_csv")
    assert header == ["date", *sorted({r["symbol"] for r in panel.collect()}, key=str.encode)]
    assert [r[0] for r in rows] == sorted({str(r["date"]) for r in panel.collect()})


def made_up_bars(spark, volume=lambda k: 100 * k):
    days = [dt.date(2024, 1, 2) + dt.timedelta(days=i) for i in range(6)]
    rows = [(s, day, None, 2.5, float("nan"), k + 1 + i * 0.1, volume(k)) for k, s in enumerate(SYMBOLS) for i, day in enumerate(days)]
    return spark.createDataFrame(rows, "symbol string, trade_date date, open double, high double, low double, close double, volume long")


def test_symbols_stay_as_they_are(spark, tmp_path):
    bars = made_up_bars(spark)
    csv_files.write_bars_csv(bars, f"{tmp_path}/bars")
    back = csv_files.read_bars_csv(spark, f"{tmp_path}/bars").select(bars.columns)
    assert not diff_rows(back.collect(), [(*r[:4], None, *r[5:]) for r in bars.collect()])
    statistics = jobs.csv_analysis_run(spark, f"{tmp_path}/bars", out_dir=f"{tmp_path}/out")
    assert {r["symbol"] for r in statistics.collect()} == set(SYMBOLS)
    for name, value in (("prices_csv", "close"), ("daily_returns_csv", "ret")):
        header, *rows = lines(f"{tmp_path}/out/{name}")
        table = spark.read.parquet(f"{tmp_path}/out/" + ("prices" if value == "close" else "daily_returns"))
        assert {(s, row[0]): float(v) for row in rows for s, v in zip(header[1:], row[1:], strict=True)} == {
            (r["symbol"], str(r["date"])): r[value] for r in table.collect()}
    # Without market caps the most traded symbols count as the largest.
    largest = jobs.csv_analysis_run(spark, f"{tmp_path}/bars", f"{tmp_path}/missing", f"{tmp_path}/top", top_n=2)
    assert {r["symbol"] for r in largest.collect()} == set(SYMBOLS[-2:])


def test_columns_in_any_order_and_repeated_bars(spark, tmp_path):
    (tmp_path / "bars.csv").write_text("Name,volume,close,low,high,open,date\nNA,,1.5,,,,2024-01-02\nNA,7.0,-1,,,,2024-01-03\n")
    got = csv_files.read_bars_csv(spark, f"{tmp_path}/bars.csv").select("symbol", "trade_date", "close", "volume").collect()
    assert [tuple(r) for r in got] == [("NA", dt.date(2024, 1, 2), 1.5, None), ("NA", dt.date(2024, 1, 3), None, 7)]
    (tmp_path / "twice.csv").write_text("date,open,high,low,close,volume,Name\n" + "2024-01-02,,,,1,1,AB\n" * 2)
    with pytest.raises(ValueError, match="'AB' on 2024-01-02"):
        csv_files.read_bars_csv(spark, f"{tmp_path}/twice.csv")


def test_a_gap_stops_the_wide_file(spark, tmp_path):
    rows = spark.createDataFrame([("A", dt.date(2024, 1, 2), 1.0), ("B", dt.date(2024, 1, 2), 1.0), ("A", dt.date(2024, 1, 3), 1.0)],
                                 "symbol string, date date, close double")
    with pytest.raises(Exception, match="not one value for each symbol on 2024-01-03"):
        csv_files.write_wide_csv(rows, f"{tmp_path}/wide")
