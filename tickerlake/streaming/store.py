"""A curated bars table maintained by batches of delivered rows.

Choosing a bar's version is a max over (received_at, file_id), which is associative,
commutative and idempotent. So an upsert does not have to rewrite the table: each
batch writes its own rows, reduced to one version per (symbol, trade_date), under
``versions/batch=<id>`` and then commits with a progress record under
``progress/batch=<id>``. Reading reduces the committed versions again (over the latest
compacted snapshot, if any). Re-applying a batch overwrites its own folder with the same
rows, and a batch whose progress record is missing is invisible, so a stop at any point
followed by a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.operators.curation import BAR_COLUMNS, clean_bar_prices, reduce_bar_versions
from tickerlake.sources.sinks import write_table
from tickerlake.sources.tables import BARS_SCHEMA

MARKS_SCHEMA = T.StructType([T.StructField("batch", T.LongType()), T.StructField("snapshot", T.LongType())])
PROGRESS_SCHEMA = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("batch", T.LongType())])


class CuratedBarsStore:
    """Append-only versions of curated bars with per-batch commit records."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def versions_path(self) -> str:
        return f"{self.root}/versions"

    @property
    def progress_path(self) -> str:
        return f"{self.root}/progress"

    @property
    def snapshots_path(self) -> str:
        return f"{self.root}/snapshots"

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err):
                return self.spark.createDataFrame([], schema)
            raise

    def progress(self) -> DataFrame:
        """(file_id, batch) of every committed batch."""
        return self._read(self.progress_path, PROGRESS_SCHEMA)

    def committed_batches(self) -> list[int]:
        return sorted(r[0] for r in self.progress().select("batch").distinct().collect())

    def next_batch(self) -> int:
        """A number above those of all committed batches."""
        latest = self.progress().agg(F.max("batch")).first()[0]
        return 0 if latest is None else latest + 1

    def apply(self, rows: DataFrame, batch: int) -> None:
        """Upsert a batch of delivered rows: write its best versions, then commit the batch."""
        reduced = reduce_bar_versions(rows.select(*BAR_COLUMNS))
        write_table(reduced, f"{self.versions_path}/batch={batch}")
        files = rows.select("file_id").distinct().withColumn("batch", F.lit(batch).cast("long"))
        write_table(files, f"{self.progress_path}/batch={batch}")

    def _latest_snapshot(self) -> tuple[int | None, DataFrame]:
        """The newest finished snapshot's number, and the batches it covers."""
        marks = self._read(f"{self.root}/snapshot_marks", MARKS_SCHEMA)
        latest = marks.agg(F.max("snapshot")).first()[0]
        return latest, marks.where(F.col("snapshot") == F.lit(latest)).select("batch")

    def _snapshot(self, number: int) -> DataFrame:
        return self.spark.read.schema(BARS_SCHEMA).parquet(f"{self.snapshots_path}/snapshot={number}").select(*BAR_COLUMNS)

    def versions(self) -> DataFrame:
        """All committed versions: the latest snapshot plus the batches that it doesn't cover."""
        number, covered = self._latest_snapshot()
        newer = self.progress().select("batch").distinct().join(covered, "batch", "left_anti")
        batches = self._read(self.versions_path, T.StructType([*BARS_SCHEMA.fields, T.StructField("batch", T.LongType())]))
        found = batches.join(newer, "batch", "left_semi").select(*BAR_COLUMNS)
        if number is None:
            return found
        return self._snapshot(number).unionByName(found)

    def read(self) -> DataFrame:
        """The curated bars: one row per (symbol, trade_date), latest version, prices cleaned.

        A snapshot that covers all batches is reduced already and is read as it is.
        """
        number, covered = self._latest_snapshot()
        if number is not None and self.progress().join(covered, "batch", "left_anti").isEmpty():
            return clean_bar_prices(self._snapshot(number))
        return clean_bar_prices(reduce_bar_versions(self.versions()))

    def compact(self) -> None:
        """Write the reduced table as a new snapshot of everything committed so far.

        The snapshot gets its own folder and is marked with the batches it covers once it
        is complete, so readers keep the one before until then.
        """
        batches = self.committed_batches()
        if not batches:
            return
        latest, _ = self._latest_snapshot()
        number = 0 if latest is None else latest + 1
        write_table(reduce_bar_versions(self.versions()), f"{self.snapshots_path}/snapshot={number}")
        marks = self.spark.createDataFrame([(b,) for b in batches], "batch long")
        write_table(marks, f"{self.root}/snapshot_marks/snapshot={number}")
