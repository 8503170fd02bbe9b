"""Session helpers: a local session for tools and tests, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

LOCAL_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Settings for a large cluster run. Start with many shuffle partitions and let adaptive
# execution coalesce them to ~256 MB each; split skewed partitions at run time; read files
# in 256 MB splits; keep streaming state in RocksDB so large state spills to disk.
CLUSTER_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_cluster_conf(spark: SparkSession, overrides: dict | None = None) -> None:
    """Apply :data:`CLUSTER_CONF` (and ``overrides``) to a session's SQL settings."""
    for key, value in {**CLUSTER_CONF, **(overrides or {})}.items():
        try:
            spark.conf.set(key, value)
        except Exception as err:
            if "CANNOT_MODIFY_CONFIG" not in str(err) and "static" not in str(err).lower():
                raise


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    builder = (SparkSession.builder.master(f"local[{cores}]")
               .appName("tickerlake")
               .config("spark.driver.memory", driver_memory)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores)))
    for key, value in LOCAL_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``). Only a local session without one gets a fresh
    temporary folder, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="tickerlake-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_with_tasks(module_name: str) -> None:
    """Pickle a module's functions by value, so that Python workers can run them on
    executors where this package is not installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
