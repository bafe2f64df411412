"""Reading the input tables and choosing shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs that write intermediate tables, saved models or round-trip files
    put them under this folder so that every executor can read them and so
    that they survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/twinlens/{purpose}-{uuid.uuid4().hex}"


def claim_dir(spark: SparkSession, path: str) -> None:
    """Make the new folder ``path``; if there is anything by that name, fail and leave it alone."""
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(context._jsc.hadoopConfiguration())
    if files.exists(folder):
        raise FileExistsError(path)
    files.mkdirs(folder)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint`` use the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
