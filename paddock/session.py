"""Spark session helpers shared by the jobs.

The library never invents storage locations on its own: scratch tables and
lineage checkpoints go under the folder named by ``spark.checkpoint.dir``,
which on a cluster must be a shared file system.
"""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

#: The most that a batch of texts for a Python task may hold.
BATCH_BYTES = 4 << 20


def build_session(master: str | None = None, app_name: str = "paddock", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Times are UTC throughout, and adaptive execution is on so that join
    strategies and shuffle partition counts follow the measured data size.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables, read from the session.

    Only a local session, whose tasks all run on this machine, gets a temporary
    folder where none is set.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="paddock-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs "
            "that checkpoint or write scratch tables"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint directory for one job's outputs."""
    return f"{checkpoint_dir(spark)}/paddock-scratch/{name}-{uuid.uuid4().hex[:12]}"


def kept(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write a table to a fresh scratch folder; the table read back and its folder, for ``discard``."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path), path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in this run and that nothing reads any more."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def limit_text_batches(spark: SparkSession) -> None:
    """Let Spark hand texts to Python tasks in batches of BATCH_BYTES at most; a session's own lower limit stays.

    Spark holds each batch several times outside its heap, and by default a batch
    may have 64 MB. The limit stays set, as tables are often computed after the
    call that describes them. It changes no results.
    """
    size = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if not 0 < size(spark.conf.get(name)) <= BATCH_BYTES:
        spark.conf.set(name, BATCH_BYTES)


def checkpointed(df: DataFrame) -> DataFrame:
    """Write a table to the checkpoint folder and go on from there, for use with transform."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def ship_package() -> None:
    """Send this package's functions to Python workers by value.

    Executors then need only NumPy and pandas, not an installed copy of the
    package.
    """
    cloudpickle.register_pickle_by_value(sys.modules["paddock"])
