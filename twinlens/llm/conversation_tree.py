"""The tree of conversations that begin alike, with totals for every branch.

Conversations that share their first turns share a path from the root.  What
is known of each node by itself is added up over all nodes below it, without
walking the tree level by level, which long conversations would make slow:

* The tree is cut where the number of conversations through a node falls below
  a power of BRANCHES.  No component has more than BRANCHES nodes of one depth,
  and there are few such cuts on any way up.
* A task takes a whole component.  It finds the centroid, that leaves no part
  with over half of the nodes, adds the total below it to all nodes on the path
  from there to the top, removes it and goes on with the parts.
* The total of a component goes to the node that it hangs on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinlens.operators.hot_keys import join_found
from twinlens.sources.storage import stored

BRANCHES = 1_000
#: Ids of conversations that end at a node are put in order in ranges of two to this power.
RANGE_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"

PATH = "conv_id long, depth long, node binary, parent binary, words long, ends boolean"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema=schema)


def _path(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for the root and for each turn; a node is named by a digest of all turns up to it."""

    def nodes() -> Iterator[dict]:
        last = None
        for row in _rows(batches):
            if last is None or last["conv_id"] != row["conv_id"]:
                if last:
                    yield last | {"ends": True}
                last = {"conv_id": row["conv_id"], "depth": 0, "node": b"", "parent": None, "words": 0, "ends": False}
            if row["turned"]:
                yield last
                node = hashlib.md5(last["node"] + row["digest"]).digest()
                last = last | {"depth": last["depth"] + 1, "node": node, "parent": last["node"], "words": row["words"]}
        if last:
            yield last | {"ends": True}

    schema = [("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary())]
    yield from _batches(nodes(), pa.schema([*schema, ("words", pa.int64()), ("ends", pa.bool_())]))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each node's lists of ids, which come in order, as one comma-separated text."""

    def digests() -> Iterator[dict]:
        for node, rows in groupby(_rows(batches), itemgetter("node")):
            digest = hashlib.sha256(next(rows)["ids"].encode())
            for row in rows:
                digest.update(b"," + row["ids"].encode())
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    yield from _batches(digests(), pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))


def sums_below(parents: list[int], values: list[tuple[int, int]]) -> list[list[int]]:
    """For each node of a tree the sums of both values over it and all nodes below.

    ``parents`` gives places in the list; parents stand before their children,
    and the first node has none.
    """
    children: list[list[int]] = [[] for _ in parents]
    sizes, sums = [1] * len(parents), [[0, 0] for _ in parents]
    for node in range(len(parents) - 1, 0, -1):
        children[parents[node]].append(node)
        sizes[parents[node]] += sizes[node]
    tops = [0] if parents else []
    while tops:
        top = centroid = tops.pop()
        heavy: int | None = top
        while heavy is not None:
            centroid = heavy
            heavy = next((x for x in children[centroid] if 2 * sizes[x] >= sizes[top]), None)
        below, first, second = [centroid], 0, 0
        for node in below:
            first, second = first + values[node][0], second + values[node][1]
            below += children[node]
        node = centroid
        while True:
            sums[node][0] += first
            sums[node][1] += second
            if node == top:
                break
            node = parents[node]
            sizes[node] -= len(below)
        tops += children[centroid]
        if centroid != top:
            children[parents[centroid]].remove(centroid)
            tops.append(top)
    return sums


def _component_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def summed() -> Iterator[dict]:
        for top, group in groupby(_rows(batches), itemgetter("top")):
            rows = list(group)
            places = {x["node"]: n for n, x in enumerate(rows)}
            sums = sums_below(
                [places[x["parent"]] if n else -1 for n, x in enumerate(rows)], [(x["n_leaves"], x["saved_tokens"]) for x in rows]
            )
            for row, (leaves, saved) in zip(rows, sums, strict=True):
                hangs_on = row["parent"] if row["node"] == top else None
                yield {"node": row["node"], "hangs_on": hangs_on, "n_leaves": leaves, "saved_tokens": saved}

    schema = [("node", pa.binary()), ("hangs_on", pa.binary()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64())]
    yield from _batches(summed(), pa.schema(schema))


def _with_sums(nodes: DataFrame) -> DataFrame:
    """(node, n_leaves, saved_tokens), summed over each node and all below, one kind of component after the other."""
    done = None
    for level in range((nodes.agg(F.max("level")).first()[0] or 0) + 1):
        own = nodes.where(F.col("level") == level).select("node", "parent", "top", "depth", "n_leaves", "saved_tokens")
        if done is not None:
            hanging = done.where("hangs_on is not null").groupBy(F.col("hangs_on").alias("node"))
            hanging = hanging.agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
            own = own.join(hanging, "node", "left").select(
                "node", "parent", "top", "depth",
                (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
                (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
            )
        own = own.repartition("top").sortWithinPartitions("top", "depth")
        own = stored(
            own.mapInArrow(_component_sums, "node binary, hangs_on binary, n_leaves long, saved_tokens long"), "branch-sums"
        )
        done = own if done is None else done.unionAll(own)
    return done.drop("hangs_on")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations.

    ``turns`` has conv_id (long), turn, role and text; turns are in the order of
    ``turn``, null first, then of role and text.  Null roles and texts are empty,
    and rows without conv_id belong to no conversation.  ``conversations``
    (conv_id) may name some that have no turns.  Other columns are ignored.

    A node stands for its turns from the first on; the root for none.  Returns
    conv_id (the smallest of its conversations), depth (its turns), parent_conv_id
    (the parent's conv_id, null for the root), n_convs, n_children, n_leaves
    (nodes without children in its branch, which includes itself), saved_tokens
    (words that needn't be read again when each node's last turn is read once,
    over the branch) and ends_sha256 (a digest of the ids of the conversations
    that end here, in order).  Without conversations there are no rows.
    """
    conv_id, turned = F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("turned")
    said = [F.coalesce(x, F.lit("")).alias(x) for x in ("role", "text")]
    rows = turns.select(conv_id, turned, F.col("turn").cast("long").alias("turn"), *said)
    if conversations is not None:
        rows = rows.unionByName(conversations.select(conv_id, F.lit(False).alias("turned")), allowMissingColumns=True)
    rows = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turned", "turn", "role", "text")
    digest = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")))
    words = F.regexp_count("text", F.lit(WORD)).cast("long")
    rows = rows.select("conv_id", "turned", digest.alias("digest"), words.alias("words"))
    paths = stored(rows.mapInArrow(_path, PATH), "conversation-paths")

    found = paths.groupBy("node").agg(F.min("conv_id").alias("first"), F.count("*").alias("n"))
    level = F.floor(F.log(float(BRANCHES), F.col("n") + 0.5)).cast("int")
    way = Window.partitionBy("conv_id").orderBy("depth")
    above = F.lag("level").over(way)
    along = (
        join_found(paths, stored(found, "conversation-nodes"), "node", "conv_id")
        .withColumn("level", level)
        .withColumn("parent_conv_id", F.lag("first").over(way))
        .withColumn("cut", F.when(above.isNull() | (above != F.col("level")), F.col("node")))
        .withColumn("top", F.last("cut", ignorenulls=True).over(way))
        .where("conv_id = first")
    )
    children = paths.select("node", "parent").distinct().groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(
        along.join(children, "node", "left").select(
            "node", "parent", "conv_id", "depth", "parent_conv_id", "top", "level", F.col("n").alias("n_convs"),
            F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
            F.isnull("n_children").cast("long").alias("n_leaves"),
            ((F.col("n") - 1) * F.col("words")).alias("saved_tokens"),
        ),
        "conversation-tree",
    )
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string"))
    ends = (
        paths.where("ends").groupBy("node", F.shiftright("conv_id", RANGE_BITS).alias("part")).agg(F.array_join(ids, ",").alias("ids"))
        .repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
        .mapInArrow(_digests, "node binary, ends_sha256 string")
    )
    return (
        nodes.drop("n_leaves", "saved_tokens").join(_with_sums(nodes), "node").join(ends, "node", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
