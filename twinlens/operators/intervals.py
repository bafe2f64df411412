"""How far a measured share can be trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The 97.5% quantile of the standard normal distribution.
Z = 1.959963984540054


def _redrawn(side: int) -> Column:
    """How many of ``rows`` draws with replacement are correct: the 2.5% (-1) or 97.5% (1) quantile.

    That number is binomial, so nothing has to be drawn: the normal quantile,
    corrected for skewness, is right to within one row.
    """
    rows, share = F.col("test_rows"), F.col("correct") / F.col("test_rows")
    spread = F.sqrt(rows * share * (1 - share))
    return F.round(rows * share + side * Z * spread + (1 - 2 * share) * (Z * Z - 1) / 6)


def accuracy_intervals(rows: DataFrame, category: str) -> DataFrame:
    """Accuracy of ``rows`` (``category`` and the boolean ``correct``) with its 95% interval.

    One row with scope 'all' and an empty category, and one with scope 'category'
    for each category: scope, category, test_rows, correct, accuracy, low, high.
    The interval is that of the accuracy if as many rows were drawn again from the
    same ones.  Without rows there is only 'all', with zeros and nulls.
    """
    counted = rows.groupBy(F.col(category).alias("category")).agg(
        F.count(F.lit(1)).alias("test_rows"), F.sum(F.col("correct").cast("long")).alias("correct")
    )
    total = [F.coalesce(F.sum(x), F.lit(0)).cast("long").alias(x) for x in ("test_rows", "correct")]
    both = counted.agg(*total).select(F.lit("all").alias("scope"), F.lit("").alias("category"), "test_rows", "correct").unionByName(
        counted.select(F.lit("category").alias("scope"), "category", "test_rows", "correct")
    )
    some = F.col("test_rows") > 0
    return both.select(
        "*",
        F.try_divide("correct", "test_rows").alias("accuracy"),
        F.when(some, F.greatest(F.lit(0.0), F.least("correct", _redrawn(-1))) / F.col("test_rows")).alias("low"),
        F.when(some, F.least("test_rows", F.greatest("correct", _redrawn(1))) / F.col("test_rows")).alias("high"),
    )
