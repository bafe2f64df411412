"""Train/test assignment by a seeded hash of the row key.

Unlike ``randomSplit``, the side of a row depends only on its key, so it
does not change with row order, partitioning or recomputation after an
executor is lost, and every row sharing a key lands on the same side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinlens.functions.keys import key_hash


def with_side(df: DataFrame, key: str, train_fraction: float = 0.7, seed: int = 42) -> DataFrame:
    h = key_hash(key, seed)
    return df.withColumn("side", F.when(h < F.lit(float(train_fraction)), "train").otherwise("test"))


def key_sides(df: DataFrame, key: str, train_fraction: float = 0.7, seed: int = 42) -> DataFrame:
    """One row per distinct key: key, h and side."""
    h = key_hash(key, seed)
    return (
        df.select(key)
        .distinct()
        .select(
            key,
            h.alias("h"),
            F.when(h < F.lit(float(train_fraction)), "train").otherwise("test").alias("side"),
        )
    )


def train_test(df: DataFrame, key: str, train_fraction: float = 0.7, seed: int = 42):
    """(training rows, test rows) of ``df`` by key hash."""
    h = key_hash(key, seed)
    cut = F.lit(float(train_fraction))
    return df.where(h < cut), df.where(h >= cut)
