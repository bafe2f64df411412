"""Joining on keys of which a few can hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with over 1 / HOT_SHARE of all rows are dealt to SALTS tasks.
HOT_SHARE, SALTS = 1_000, 64


def join_found(rows: DataFrame, found: DataFrame, key: str, spread: str) -> DataFrame:
    """Join ``rows`` with what was ``found`` for their key: one row, with ``n``, the number of ``rows``.

    At most HOT_SHARE keys can have more than that share of all rows, so they fit
    in a list.  Their rows are dealt by the column ``spread``.
    """
    total = found.agg(F.sum("n")).first()[0] or 0
    hot = [x[0] for x in found.where(F.col("n") > max(total // HOT_SHARE, 1)).select(key).collect()]
    is_hot = F.col(key).isin(hot)
    salt = F.when(is_hot, F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int")).otherwise(0)
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    return rows.withColumn("salt", salt).join(found.withColumn("salt", F.explode(salts)), [key, "salt"]).drop("salt")
