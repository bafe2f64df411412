"""Label indexing: number distinct labels by falling frequency.

The most common label gets index 0; equal counts are ordered by the label's
code points.  This is the order a frequency-ordered string indexer produces,
so class indexes and decode lists agree with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def label_counts(df: DataFrame, col: str) -> DataFrame:
    """One row per distinct non-null label: label, idx and rows."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    # The table has one row per distinct label, so a single ordered window is small.
    order = Window.orderBy(F.col("rows").desc(), F.col(col).asc())
    return counts.select(col, (F.row_number().over(order) - 1).cast("int").alias("idx"), "rows")


def fitted_labels(df: DataFrame, col: str) -> list[tuple[str, int]]:
    """Labels and counts in index order, as the fitted model keeps them."""
    rows = df.where(F.col(col).isNotNull()).groupBy(col).count().collect()
    return in_index_order({r[0]: r[1] for r in rows})


def in_index_order(rows: dict[str, int]) -> list[tuple[str, int]]:
    """Labels and their rows, the most frequent first, ties by code points."""
    return sorted(rows.items(), key=lambda t: (-t[1], t[0]))

