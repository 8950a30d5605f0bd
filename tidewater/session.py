"""Session settings every job relies on, and the shared working folder.

All timestamps in the lake are UTC instants. Jobs therefore pin the session
time zone to UTC (so ``timestamp -> timestamp_ntz`` casts and ``to_date`` give
UTC wall-clock values), keep ANSI mode on (so bad casts fail instead of
silently producing NULL or wrapped values), write Parquet timestamps as
INT64 microseconds rather than the legacy INT96, and read partition folder
values (load ids) as strings.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A union counted as partitioned like its inputs is joined without a shuffle,
    # which fails once one of them was read in other partitions than planned.
    "spark.sql.unionOutputPartitioning": "false",
    # Rows with long texts go to Python workers a few megabytes at a time.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    # Loads are stored one folder per load id; ids must stay strings rather
    # than be read back as numbers.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library depends on to ``spark`` and return it."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs may write intermediate and output tables to.

    This is the cluster's ``spark.checkpoint.dir``: a folder every executor
    can reach, so written tables and checkpoints survive the loss of any one
    machine. Only a local-mode session without one (a test or a laptop run)
    gets a folder of its own, registered as its checkpoint directory; on a
    cluster a missing setting is an error rather than a silent machine-local
    folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (for example on the "
                "cluster's distributed file system) before running tidewater jobs"
            )
        root = tempfile.mkdtemp(prefix="tidewater-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/tidewater/{label}-{uuid.uuid4().hex}"
