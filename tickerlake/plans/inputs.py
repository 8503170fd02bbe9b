"""Shared inputs of the analytics jobs, built once per job.

Curated bars feed the calendar job and the panel job, so they are materialised once as a
Parquet table in a new run folder below the cluster's shared checkpoint folder; this cuts
the lineage back to the raw feed and survives the loss of executors, and later scans read
only the columns they use and skip row groups by the symbol filters of top-n reports.
Everything else stays lazy.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators.curation import curate_closes, listings_current
from tickerlake.operators.panel import Panel, load_prices
from tickerlake.operators.returns import annualization_factor, daily_returns
from tickerlake.operators.risk import summary_statistics
from tickerlake.session import run_folder
from tickerlake.sources import read_bars, read_listings
from tickerlake.sources.sinks import read_written, write_table


class Inputs:
    """Tables of one folder and the artefacts derived from them, computed on demand.

    By default curated bars are derived from the raw feed of ``tables_dir``. A production
    run passes the stored curated table instead (see :meth:`from_stored`), so analytics
    never re-curate the whole feed.
    """

    @classmethod
    def from_stored(cls, spark: SparkSession, tables_dir: str, curated_path: str,
                    listings_path: str | None = None, **kwargs) -> "Inputs":
        """Inputs over a stored curated bars table (and, optionally, current listings)."""
        curated = spark.read.parquet(curated_path)
        listings = spark.read.parquet(listings_path) if listings_path else None
        return cls(spark, tables_dir, curated=curated, listings=listings, **kwargs)

    def __init__(self, spark: SparkSession, tables_dir: str, sector: str | None = None,
                 top_n: int | None = None, min_coverage: float = 0.8,
                 curated: DataFrame | None = None, listings: DataFrame | None = None):
        self.spark = spark
        # Stored tables handed in replace the ones this object would derive.
        if curated is not None:
            self.__dict__["curated"] = curated
        if listings is not None:
            self.__dict__["listings"] = listings
        self.tables_dir = tables_dir
        self.sector = sector
        self.top_n = top_n
        self.min_coverage = min_coverage

    @cached_property
    def raw_bars(self) -> DataFrame:
        return read_bars(self.spark, self.tables_dir)

    @cached_property
    def curated(self) -> DataFrame:
        """Close and volume of each symbol and session, all that the analytics use of a bar."""
        path = run_folder(self.spark, "curated_bars")
        write_table(curate_closes(self.raw_bars), path)
        return read_written(self.spark, path)

    @cached_property
    def listings(self) -> DataFrame:
        return listings_current(read_listings(self.spark, self.tables_dir))

    @cached_property
    def panel(self) -> Panel:
        needs_listings = self.sector is not None or bool(self.top_n)
        listings = self.listings if needs_listings else None
        return load_prices(self.curated, listings, self.sector, self.top_n, self.min_coverage)

    @cached_property
    def returns(self) -> DataFrame:
        return daily_returns(self.panel)

    @cached_property
    def factor(self) -> int:
        return annualization_factor(self.panel, "daily")

    @cached_property
    def statistics(self) -> DataFrame:
        return summary_statistics(self.returns, self.factor)
