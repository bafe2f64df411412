"""Pair features: two side vectors joined into one model input.

Features are the left vector followed by the right one, so a score is not
symmetric in the two sides.  Slots with few distinct training values are
treated as categorical by a fitted ``VectorIndexer``; values it never saw
get their own extra code at scoring time instead of failing.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def pair_features(left: Column | str, right: Column | str) -> Column:
    """array<double>: left then right."""
    lc = F.col(left) if isinstance(left, str) else left
    rc = F.col(right) if isinstance(right, str) else right
    return F.concat(lc.cast("array<double>"), rc.cast("array<double>"))


def as_vector(arr: Column | str) -> Column:
    """ML vector of an array<double>; null stays null."""
    a = F.col(arr) if isinstance(arr, str) else arr
    return F.when(a.isNotNull(), array_to_vector(a))


def category_indexer(max_categories: int, features: str = "features", out: str = "indexed") -> VectorIndexer:
    return VectorIndexer(
        inputCol=features, outputCol=out, maxCategories=max_categories, handleInvalid="keep"
    )


def category_table(spark: SparkSession, indexer_model) -> DataFrame:
    """(slot, value, code) for every categorical slot of a fitted indexer.

    At most ``maxCategories`` values per slot are kept by the model, so the
    table is small.
    """
    rows = [
        (int(slot), float(value), int(code))
        for slot, mapping in indexer_model.categoryMaps.items()
        for value, code in mapping.items()
    ]
    return spark.createDataFrame(rows, "slot int, value double, code int")


def unseen_category_values(
    scoring: DataFrame, categories: DataFrame, key_cols: tuple[str, ...], features: str = "features"
) -> DataFrame:
    """(keys..., slot, value) where a categorical slot holds a value training never saw."""
    slots = categories.select("slot").distinct()
    exploded = scoring.select(*key_cols, F.posexplode_outer(features).alias("slot", "value")).where(
        F.col("slot").isNotNull()
    )
    categorical = exploded.join(F.broadcast(slots), "slot")
    return categorical.join(F.broadcast(categories.select("slot", "value")), ["slot", "value"], "left_anti").select(
        *key_cols, F.col("slot").cast("int").alias("slot"), "value"
    )


def fill_cores(df: DataFrame) -> DataFrame:
    """Give a table at least one partition per core.

    Only for work whose result does not depend on partitions.  Larger inputs
    already have enough of them and are left as they are (no shuffle).
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


#: Training rows that one partition holds, and the least number of partitions.
ROWS_PER_PARTITION = 50_000
LEAST_PARTITIONS = 8


def training_partitions(rows: int) -> int:
    """Partitions for so many training rows: a few for small tables, ever more for large ones."""
    return max(LEAST_PARTITIONS, math.ceil(rows / ROWS_PER_PARTITION))


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Place training rows by their content: by hash in ``partitions``, sorted in each.

    Learners sample rows by partition and position, so only this makes a
    fitted model independent of files, cores and earlier steps.  Unless a caller
    asks for a number of partitions, the number of rows alone decides it.
    """
    partitions = partitions or training_partitions(df.count())
    return df.repartition(partitions, *df.columns).sortWithinPartitions(*df.columns)
