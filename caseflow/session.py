"""Spark session settings suited to the reporting workload."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every caseflow job relies on: adaptive execution re-plans joins from
# runtime sizes (so a cohort that turns out small is broadcast, a large one is
# sort-merged), sizes shuffle partitions from the data and splits skewed
# partitions, such as the one participant who owns a large share of the
# contact log.  Stream state lives in RocksDB so it can outgrow executor
# memory.  Dates are compared in UTC so whole-month and whole-year arithmetic
# never shifts with the host's zone.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Folders that this application has stored, with their file systems.
_STORED: list[tuple] = []


def build_session(master: str | None = None, app_name: str = "caseflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the caseflow defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and job outputs, as the cluster
    names it.

    Reads ``spark.checkpoint.dir`` from the session, else the context's
    checkpoint directory.  Where neither is set, a folder in the session's
    warehouse serves, which all executors share as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_caseflow"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once, store it as Parquet in a new folder under the shared
    checkpoint folder and return the stored rows.

    The result no longer depends on the plan that built it, so losing an
    executor later re-reads stored files instead of recomputing, and the rows
    are computed a single time (an eager ``checkpoint()`` of an uncached
    DataFrame computes it twice).  The folder goes when the application ends, or
    earlier by ``drop_stored``.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/caseflow-stored/{label}-{uuid.uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    df.write.option("compression", "zstd").parquet(path)
    files.deleteOnExit(folder)
    _STORED.append((files, folder))
    return spark.read.schema(df.schema).parquet(path)


def drop_stored() -> None:
    """Delete what ``materialize`` has stored so far in this application.

    For long-lived sessions, once the results built on it have been written.
    """
    while _STORED:
        files, folder = _STORED.pop()
        files.delete(folder, True)
