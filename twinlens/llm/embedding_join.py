"""Links between all vectors whose cosine similarity is high enough.

A filter is a direction; a vector passes it if it points far enough that way.
Vectors that are close to each other pass many of the same filters, others
hardly any, so only vectors that share a filter are compared.  The directions
form a product code: each joins one codeword for the vector's first half with
one for its second.  Which of the many pairs of codewords a vector passes is
then found from its products with the few codewords.  Several such codes, each
after a random rotation of its own, make it sure that close vectors meet.

Vectors under a filter are compared by matrix products in blocks, and every
pair is counted under the first filter that both pass.  No pair leaves its
task: what comes out are numbers of links, and the few links that hold the
groups together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlens.llm.blocks import compared_in_blocks, new_pairs, spanning
from twinlens.operators.components import connected_components
from twinlens.sources.storage import stored
from twinlens.sources.tables import read_table

#: Codes, codewords for each half, and how far a vector must point along a
#: filter, in standard deviations of a random vector's product with it.
CODES, WORDS, FAR = 6, 512, 3.75
LEAST_WIDTH = 64
SEED = 20240101


@lru_cache(maxsize=8)
def product_codes(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rotations, and codewords of half the length of a unit vector's square.

    Narrow vectors are turned into a space of ``LEAST_WIDTH``.  That keeps their
    angles, and there they pass as many filters as vectors of that width; in
    their own few dimensions hardly any sum of two codewords points far enough.
    """
    random = np.random.default_rng(SEED)
    space = max(width, LEAST_WIDTH)
    turns = np.linalg.qr(random.standard_normal((CODES, space, space)))[0][:, :width]
    words = random.standard_normal((CODES, 2, WORDS, space))
    words[:, 0, :, space // 2 :] = 0
    words[:, 1, :, : space // 2] = 0
    return turns, words / np.linalg.norm(words, axis=-1, keepdims=True) / np.sqrt(2)


def passed(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All filters that unit ``vectors`` pass: row numbers and filter numbers."""
    least = FAR / np.sqrt(max(vectors.shape[1], LEAST_WIDTH))
    rows, filters = [], []
    for code, (turn, (first, second)) in enumerate(zip(*product_codes(vectors.shape[1]), strict=True)):
        turned = vectors @ turn
        left, right = turned @ first.T, turned @ second.T
        row, one = np.nonzero(left >= least - right.max(axis=1)[:, None])
        pair, other = np.nonzero(right[row] >= least - left[row, one][:, None])
        rows.append(row[pair])
        filters.append((code * WORDS + one[pair]) * WORDS + other)
    return np.concatenate(rows), np.concatenate(filters)


def unit(flat: np.ndarray, width: int) -> np.ndarray:
    vectors = flat.reshape(-1, width).astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        widths = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
        for width in np.unique(widths):
            same = batch.filter(pa.array(widths == width))
            for first in range(0, len(same), 1024):
                some = same.slice(first, 1024)
                row, name = passed(unit(some.column(2).flatten().to_numpy(), int(width)))
                taken = some.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(int(width) << 32 | name), *taken.columns], names=["filter", "node", "copies", "vector"]
                )


def _compared(group: pa.Table, least: float) -> list[np.ndarray] | None:
    """Links in one pair of blocks: node, its new links, and one node it hangs on."""
    name = int(group["block_of"][0].as_py())
    vectors = unit(group["vector"].combine_chunks().flatten().to_numpy(), name >> 32)
    near = new_pairs(vectors @ vectors.T >= least, group["side"].to_numpy())
    if not near.any():
        return None
    row, passes = passed(vectors)
    earlier = passes < (name & 0xFFFFFFFF)
    known, column = np.unique(passes[earlier], return_inverse=True)
    seen = np.zeros((len(vectors), len(known)), dtype=np.float32)
    seen[row[earlier], column] = 1
    nodes, copies = group["node"].to_numpy(), group["copies"].to_numpy()
    return [nodes, (near & (seen @ seen.T == 0)) @ copies, nodes[spanning(near)]]


def link_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Link all vectors with a cosine similarity of at least ``least``.

    ``vectors`` has vec_id (long) and embedding (an array of numbers); others
    are ignored.  Vectors that are null, empty or all zero, or that hold a null or
    non-finite number, link with nothing, nor do vectors of different length.

    Returns one row per vector: vec_id, n_links (other vectors linked with it),
    component_id (the smallest vec_id that links lead to, its own included)
    and kept (whether that is its own).  Repeated rows are vectors of their
    own.  A null vec_id names no component unless all its members are null.
    """
    sound = (
        (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    node = F.when(F.coalesce(sound, F.lit(False)), F.xxhash64("embedding"))
    named = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", node.alias("node"))
    nodes = stored(
        named.where("node is not null")
        .groupBy("node")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("smallest"), F.first("embedding").alias("vector")),
        "vectors",
    )
    kind = nodes.schema["vector"].dataType.simpleString()
    filtered = stored(
        nodes.select("node", "copies", "vector").mapInArrow(
            _filtered, f"filter long, node long, copies long, vector {kind}"
        ),
        "vector-filters",
    )
    found = stored(
        compared_in_blocks(filtered, "filter", partial(_compared, least=least), "node long, links long, other long"),
        "vector-links",
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    members = nodes.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = members.groupBy("component").agg(F.min("smallest").alias("component_id"))
    joined = members.join(smallest, "component").join(links, "node", "left").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return (
        named.select("vec_id", "node")
        .join(joined, "node", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings with a cosine similarity of at least 0.9."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
