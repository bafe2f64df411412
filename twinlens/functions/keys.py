"""Seeded key hashing for reproducible train/test splits.

A row's side depends only on its key, never on row order or partitioning:
h = first 8 hex digits of md5('<seed>:' || key), read as an unsigned 32-bit
integer and divided by 2^32, so h is uniform in [0, 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hash(key: Column | str, seed: int = 42) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def key_side(key: Column | str, train_fraction: float = 0.7, seed: int = 42) -> Column:
    """'train' when the key hash is below ``train_fraction``, else 'test'."""
    return F.when(key_hash(key, seed) < F.lit(float(train_fraction)), F.lit("train")).otherwise(
        F.lit("test")
    )
