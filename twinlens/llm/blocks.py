"""Comparing all members of a group with each other, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of a group that make a block.
BLOCK = 256
KEYS = ("block_of", "low", "high")


def compared_in_blocks(
    members: DataFrame, group: str, compare: Callable[[pa.Table], list[np.ndarray] | None], schema: str
) -> DataFrame:
    """Let ``compare`` see every pair of members of each group together once.

    ``members`` has a long ``node``, unique in its group.  Groups are cut into
    blocks of about BLOCK members, and each pair of blocks goes to a task as
    one table: the columns of ``members`` without ``group``, and ``block_of``
    (the group) and ``side``.  If there are two sides, only pairs across them
    are new.  ``compare`` returns columns as ``schema`` names them, or None.
    """
    sizes = members.groupBy(group).count().where("count > 1")
    blocks = sizes.select(group, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (
        members.join(blocks, group)
        .withColumn("block", block)
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other_block"))
        .withColumn("high", F.greatest("block", "other_block"))
        .withColumn("side", (F.col("block") > F.col("other_block")).cast("int"))
        .withColumnRenamed(group, "block_of")
        .drop("blocks", "block", "other_block")
    )
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tables in _whole(batches):
            found = [x for x in map(compare, tables) if x]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names=names)

    return dealt.repartition(*KEYS).sortWithinPartitions(*KEYS).mapInArrow(run, schema)


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[pa.Table]]:
    """Cut sorted batches where their keys change; what may go on waits for the next batch."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        keys = np.stack([batch.column(x).to_numpy() for x in KEYS])
        changes = np.flatnonzero((keys != keys[:, -1:]).any(axis=0))
        cut = int(changes[-1]) + 1 if len(changes) else 0
        if cut or last != keys[:, -1].tolist():
            if held or cut:
                yield _cut(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
        last = keys[:, -1].tolist()
    if held:
        yield _cut(pa.Table.from_batches(held))


def _cut(table: pa.Table) -> Iterator[pa.Table]:
    keys = np.stack([table[x].to_numpy() for x in KEYS])
    cuts = np.flatnonzero((np.diff(keys, axis=1) != 0).any(axis=0)) + 1
    for first, last in zip([0, *cuts], [*cuts, len(table)], strict=True):
        if last - first > 1:
            yield table.slice(first, last - first)


def new_pairs(near: np.ndarray, side: np.ndarray) -> np.ndarray:
    """``near`` without pairs of one row, or of one side if there are two."""
    near = near & (side[:, None] != side) if side.any() else near.copy()
    np.fill_diagonal(near, False)
    return near


def spanning(near: np.ndarray) -> np.ndarray:
    """For each row the smallest row that it is connected to."""
    label = np.arange(len(near))
    while True:
        lower = np.minimum(np.where(near, label, len(near)).min(axis=1), label)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower
