"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame

from twinlens.sources.tables import fresh_dir

#: Lets Spark delete the shuffle files of a query as soon as it has ended.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders that were written while a result was made.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` once as Parquet to a new shared folder and read them back.

    What follows reads the files, so nothing is computed twice and a lost
    executor costs only the tasks it was running.
    """
    spark = rows.sparkSession
    path, before = fresh_dir(spark, purpose), spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    written = _written.get()
    if written is not None:
        written.append(path)
    return spark.read.schema(rows.schema).parquet(path)


def stored_alone(make: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Store what ``make`` returns, then delete all tables that were stored to make it."""
    written: list[str] = []
    token = _written.set(written)
    try:
        result = stored(make(), purpose)
    finally:
        _written.reset(token)
    context = result.sparkSession.sparkContext
    for path in written[:-1]:
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
    outer = _written.get()
    if outer is not None:
        outer.append(written[-1])
    return result
