"""Jobs store complete outputs, and rerunning them leaves one copy with the same rows."""

import json
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from compare import diff_rows, duck_rows
from tickerlake.operators.features import training_samples
from tickerlake.operators.linear import predict_linear
from tickerlake.plans import jobs, queries
from tickerlake.plans import reference_sql as ref
from tickerlake.plans.inputs import Inputs
from tickerlake.sources import read_bars, read_model_registry


def test_ingest_outputs(spark, odd_tables):
    out = tempfile.mkdtemp(prefix="ingest-")
    n_curated = jobs.bars_ingest(spark, odd_tables, out).count()
    raw = read_bars(spark, odd_tables)
    copies = spark.read.parquet(f"{out}/copies_dropped").first()[0]
    assert copies == raw.count() - raw.dropDuplicates(["symbol", "trade_date", "file_id"]).count()
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert set(r[0] for r in quarantine.select("reason").distinct().collect()) <= {"null", "nan", "non_positive"}
    cols, expected = duck_rows(odd_tables, ref.QUARANTINE_SQL)
    assert not diff_rows(quarantine.select(*cols).collect(), expected)
    delivered = {(r["symbol"], r["trade_date"], r["file_id"]): r for r in raw.collect()}
    for row in quarantine.collect():
        source = delivered[row["symbol"], row["trade_date"], row["file_id"]]
        assert [row[c] for c in ("volume", "received_at")] == [source[c] for c in ("volume", "received_at")]
    again = jobs.bars_ingest(spark, odd_tables, out)
    assert again.count() == n_curated


def test_listings_history_merge_is_idempotent(spark, odd_tables):
    out = tempfile.mkdtemp(prefix="history-")
    first = jobs.listings_history(spark, odd_tables, out).collect()
    second = jobs.listings_history(spark, odd_tables, out).collect()
    assert not diff_rows(first, second)
    cols, expected = duck_rows(odd_tables, ref.LISTINGS_HISTORY_SQL)
    assert not diff_rows([tuple(r[c] for c in cols) for r in second], expected)


def test_listings_history_survives_a_stop(spark, odd_tables, tmp_path):
    """A version that was being written when a run stopped is written anew from the last complete one."""
    older, newer = (f"{tmp_path}/{name}" for name in ("older", "newer"))
    listings = spark.read.parquet(f"{odd_tables}/listings.parquet")
    split = listings.selectExpr("approx_percentile(updated_at, 0.5)").first()[0]
    listings.where(F.col("updated_at") <= split).write.parquet(f"{older}/listings.parquet")
    listings.where(F.col("updated_at") > split).write.parquet(f"{newer}/listings.parquet")
    out = f"{tmp_path}/out"
    jobs.listings_history(spark, older, out)
    spark.range(3).write.parquet(f"{out}/listings_history/version=1")
    got = jobs.listings_history(spark, newer, out).collect()
    assert not diff_rows(got, queries.listings_history(spark, odd_tables).collect())


def test_watchlist_rejects(spark, odd_tables):
    out = tempfile.mkdtemp(prefix="watch-")
    entries = jobs.watchlist_resolution(spark, odd_tables, out)
    rejects = spark.read.parquet(f"{out}/watchlist_rejects")
    assert rejects.count() == entries.where(F.col("status") != "ok").count()
    assert rejects.where(F.col("status") == "ok").count() == 0


def test_wide_prices_whatever_the_pivot_limit(spark, tables):
    out = tempfile.mkdtemp(prefix="wide-")
    limit = spark.conf.get("spark.sql.pivotMaxValues")
    spark.conf.set("spark.sql.pivotMaxValues", "2")
    try:
        prices = jobs.load_prices(spark, tables, out)
    finally:
        spark.conf.set("spark.sql.pivotMaxValues", limit)
    symbols = {r["symbol"] for r in prices.select("symbol").distinct().collect()}
    assert len(symbols) > 2
    assert set(spark.read.parquet(f"{out}/prices_wide").columns) == symbols | {"date"}


def test_linear_job_merges_registry(spark, tables):
    out = tempfile.mkdtemp(prefix="linear-")
    summary = jobs.linear_forecast_job(spark, tables, out)
    registry = spark.read.parquet(f"{out}/model_registry")
    before = read_model_registry(spark, tables)
    ok = summary.where(F.col("status") == "ok").count()
    assert registry.select("symbol").distinct().count() == registry.count()
    assert registry.select("model_id").distinct().count() == registry.count()
    from tickerlake.operators.registry import model_registry_current
    current = model_registry_current(registry)
    new_ok = current.join(before.select("model_id"), "model_id", "left_anti").count()
    assert new_ok == ok
    models = spark.read.parquet(f"{out}/linear_models")
    assert models.count() == ok and models.where(F.size("coefficients") != 29).count() == 0
    samples = training_samples(Inputs(spark, tables).panel.prices)
    assert not diff_rows(predict_linear(samples, models).collect(), queries.linear_predictions(spark, tables).collect())


def test_daily_run_writes_every_output_once(spark, tables):
    out = tempfile.mkdtemp(prefix="run-")
    first = jobs.daily_analytics_run(spark, tables, out).collect()
    second = jobs.daily_analytics_run(spark, tables, out).collect()
    assert not diff_rows(first, second)
    for name in ["curated_bars", "listings_current", "prices", "daily_returns", "weekly_returns",
                 "monthly_returns", "statistics", "drawdowns_json", "dashboard_series"]:
        assert (Path(out) / name / "_SUCCESS").exists(), name
    lines = [json.loads(line) for f in sorted((Path(out) / "drawdowns_json").glob("part-*")) for line in open(f)]
    assert all(len(rec) == 1 for rec in lines)
    stored = spark.read.parquet(f"{out}/prices")
    assert stored.count() == Inputs(spark, tables).panel.prices.count()


def test_daily_returns_are_stored_by_period(spark, tables):
    out = tempfile.mkdtemp(prefix="returns-")
    returned = jobs.daily_returns(spark, tables, out).collect()
    assert not diff_rows(spark.read.parquet(f"{out}/daily_returns").collect(), returned)
    assert not diff_rows(returned, queries.daily_returns(spark, tables).collect())


def test_reports_of_chosen_symbols(spark, tables):
    traded = [r["symbol"] for r in queries.first_symbols(spark, tables, 2).collect()]
    wanted = [*traded, "NOT-TRADED"]
    for report in (jobs.drawdown_report(spark, tables, symbols=wanted), queries.rolling_statistics(spark, tables, symbols=wanted),
                   queries.dashboard_series(spark, tables, symbols=wanted)):
        assert {r["symbol"] for r in report.select("symbol").distinct().collect()} == set(traded)


def test_samples_of_other_windows(spark, tables):
    sizes = queries.training_samples(spark, tables, feature_window=10, target_days=3).select(F.size("features")).distinct()
    assert [r[0] for r in sizes.collect()] == [9]


def test_volume_reports_read_no_prices(spark, tables):
    plan = queries.average_volume(spark, tables)._jdf.queryExecution().executedPlan().toString()
    schema = plan[plan.index("ReadSchema"):]
    assert "volume" in schema and not any(price in schema for price in ("open", "high", "low", "close"))


def test_saved_drawdown_records(spark, odd_tables):
    rows = jobs.drawdown_json_records(spark, odd_tables).collect()
    report = jobs.drawdown_report(spark, odd_tables).orderBy("symbol", "rank").collect()
    expected = {r["symbol"]: [] for r in rows}
    for r in report:
        dates = {c: None if r[c] is None else f'"{r[c]}"' for c in ("start_date", "end_date", "max_drawdown_date", "recovery_date")}
        values = dates | {"max_drawdown": f"{r['max_drawdown']:.6f}"} | {c: r[c] for c in ("duration_days", "recovery_duration_days")}
        order = ("start_date", "end_date", "max_drawdown", "max_drawdown_date", "recovery_date", "duration_days", "recovery_duration_days")
        expected[r["symbol"]].append("{" + ",".join(f'"{c}":{"null" if values[c] is None else values[c]}' for c in order) + "}")
    assert len(rows) == 5 or len(rows) == len(expected) > 0
    assert {r["symbol"]: r["record"] for r in rows} == {s: f'{{"{s}":[{",".join(found)}]}}' for s, found in expected.items()}
