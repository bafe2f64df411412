"""Exact Jaccard self-join of texts on their word n-grams.

Two sets with a Jaccard similarity of at least t percent differ in few
elements.  Their elements are dealt by a hash into more segments than that, so
some segments must be equal: those are the join keys.

* Sets are dealt by size band, so the number of segments suits their size.  A
  set also takes part in the bands above its own that a partner can be in.
* With m segments and at most h differences, m - h segments agree.  So each
  set may leave out its m - h - 1 most common kinds of segment, by an order
  that depends on the segment alone: the cheapest one that agrees is kept on
  both sides.  What has few elements is common, so those are left out.
* Where sets are so small that segments would hold hardly anything, fewer
  segments are used, and each is indexed with every one of its elements
  deleted as well.  Half the differences then suffice for one segment to
  differ by at most one element.  An estimate of keys written and of
  documents met by chance decides between the two for each band.

Documents with equal sets are one node throughout.  All that share a key are
first compared with the one among them that shares the most keys, of which the
others are often copies.  If that leaves some of a key apart, they are compared
with each other, in blocks, together with all that met the same one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinlens.llm.blocks import BLOCK, compared_in_blocks, new_pairs, spanning
from twinlens.operators.components import connected_components
from twinlens.sources.storage import stored
from twinlens.llm.text_hashing import STEP, byte_class, distinct, hashed_words, mix, running, shingles
from twinlens.sources.tables import read_table

#: Everything but ASCII white space belongs to a word.
WORD_BYTES = ~byte_class((0x09, 0x0D), (0x20, 0x20))

#: A band's largest size as a multiple of its smallest.
BAND = 1.5
#: Segments for each one that is kept.
SPARE = 1.5
#: Shingles that are compared at once, of all sets in two blocks.
COLUMNS = 4096
#: For the choice in each band: documents that share one element by chance,
#: and the part of them that also shares a further one.
MET, SHARED = 1000.0, 0.1


class Dealing(NamedTuple):
    """How the sets of one size band are cut."""

    largest: int
    segments: int
    deletions: bool


def differences(sizes, percent: int):
    """The most elements in which two similar sets of ``sizes`` in all can differ."""
    return sizes * (100 - percent) // (100 + percent)


def band_of(size) -> np.ndarray:
    """The band of each size from 1."""
    return np.floor(np.log(size) / np.log(BAND) + 1e-9).astype(np.int64)


def dealing(band: int, percent: int) -> Dealing:
    """Choose the cheaper way to cut the sets of a band."""
    largest = int(np.ceil(BAND ** (band + 1)))
    most = differences(2 * largest, percent)
    exact, halved = int(np.ceil(SPARE * (most + 1))), most // 2 + 1
    by_segment = (most + 1) * (1 + MET * SHARED ** (largest / (most + 1)))
    by_deletion = (halved + largest) * (1 + MET * SHARED ** (largest / halved - 1))
    return Dealing(largest, halved, True) if by_deletion < by_segment else Dealing(largest, exact, False)


def segment_keys(values: np.ndarray, bounds: np.ndarray, band: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of sets dealt as in ``band``, and which set each key is of.

    ``values`` holds the sorted elements of all sets, ``bounds`` where each begins.
    """
    if not len(band):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    ways = {b: dealing(b, percent) for b in np.unique(band).tolist()}
    way = np.array([ways[b] for b in band.tolist()], dtype=np.int64)
    largest, segments, deletions = way[:, 0], way[:, 1], way[:, 2].astype(bool)
    sizes = np.diff(bounds)
    sets = np.repeat(np.arange(len(band)), sizes)
    cells = running(segments)
    own = np.repeat(np.arange(len(band)), segments)
    name = mix((band[own] << 32 | np.arange(cells[-1]) - cells[own]).astype(np.uint64))

    element = mix(values * STEP)
    salted = mix(values + band[sets].astype(np.uint64))
    cell = cells[sets] + (salted % segments[sets].astype(np.uint64)).astype(np.int64)
    held = np.bincount(cell, minlength=cells[-1])
    content = np.zeros(cells[-1], dtype=np.uint64)
    np.add.at(content, cell, element)
    cut = content + name
    keys = mix(cut)

    partner = np.minimum(largest, sizes * 100 // percent)
    wanted = np.where(deletions, segments, differences(sizes + partner, percent) + 1)
    order = np.lexsort((keys, -held, own))
    rank = np.arange(cells[-1]) - cells[own]
    kept = order[rank < wanted[own]]
    less = deletions[sets]
    return (
        np.concatenate([keys[kept], mix(cut[cell[less]] - element[less])]),
        np.concatenate([own[kept], sets[less]]),
    )


def _taken(values: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The elements of the ``chosen`` sets only."""
    member = np.zeros(len(bounds) - 1, dtype=bool)
    member[chosen] = True
    sizes = np.diff(bounds)
    return values[np.repeat(member, sizes)], running(sizes[member])


def set_names(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set; equal sets have equal names."""
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(values + STEP))])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def _indexed(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Name, size and keys of each text's set; of copies in a task, one has keys."""
    seen: set[int] = set()
    for batch in batches:
        for words in hashed_words(batch.column(1), WORD_BYTES):
            values, bounds = distinct(*shingles(words, width))
            names, sizes = set_names(values, bounds), np.diff(bounds)
            fresh = np.zeros(len(names), dtype=bool)
            for row in np.flatnonzero(sizes):
                name = int(names[row])
                fresh[row] = name not in seen
                seen.add(name)
            found, owners = [], []
            chosen = np.flatnonzero(fresh)
            band = band_of(sizes[chosen])
            top = band_of(np.maximum(sizes[chosen] * 100 // percent, 1))
            while len(chosen):
                keys, owner = segment_keys(*_taken(values, bounds, chosen), band, percent)
                found.append(keys)
                owners.append(chosen[owner])
                more = band < top
                chosen, band, top = chosen[more], band[more] + 1, top[more]
            keys = np.concatenate([*found, np.zeros(0, dtype=np.uint64)])
            owner = np.concatenate([*owners, np.zeros(0, dtype=np.int64)])
            keys = keys[np.argsort(owner, kind="stable")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(words.first, words.last - words.first),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(names.view(np.int64)),
                    _lists(keys, running(np.bincount(owner, minlength=len(names)))),
                ],
                names=["doc_id", "n_shingles", "node", "keys"],
            )


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The shingles of each text whose set has the name that is looked for."""
    for batch in batches:
        wanted = batch.column(0).to_numpy(zero_copy_only=False)
        for words in hashed_words(batch.column(1), WORD_BYTES):
            values, bounds = distinct(*shingles(words, width))
            names = set_names(values, bounds).view(np.int64)
            right = np.flatnonzero(names == wanted[words.first : words.last])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[right]), _lists(*_taken(values, bounds, right))], names=["node", "shingles"]
            )


def _compared(family: pa.Table, percent: int) -> list[np.ndarray]:
    """Links in one pair of blocks, as few as hold its groups together."""
    lists = family["shingles"].combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    _, column, counts = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    often = counts > 1
    column, rows = (np.cumsum(often) - 1)[column[often[column]]], rows[often[column]]
    order = np.argsort(column, kind="stable")
    column, rows = column[order], rows[order]
    common = np.zeros((len(sizes), len(sizes)), dtype=np.float64)
    for first in range(0, int(often.sum()), COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        held = np.zeros((len(sizes), COLUMNS), dtype=np.float32)
        held[rows[a:b], column[a:b] - first] = 1
        common += held @ held.T
    near = common * (100 + percent) >= (sizes[:, None] + sizes) * percent
    nodes, own = family["node"].to_numpy(), spanning(new_pairs(near, family["side"].to_numpy()))
    linked = own != np.arange(len(own))
    return [nodes[linked], nodes[own[linked]]]


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the distinct ``pairs`` (a, b), those whose sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    common, both = F.size(F.array_intersect("left", "right")), F.size("left") + F.size("right")
    return (
        pairs.join(left, "a").join(right, "b")
        .where(F.least(F.size("left"), F.size("right")) * 100 >= F.greatest(F.size("left"), F.size("right")) * percent)
        .where(common * (100 + percent) >= both * percent)
        .select("a", "b")
    )


def families(apart: DataFrame, largest: int = BLOCK) -> DataFrame:
    """(node, family) such that nodes with a common centre are in a family together.

    ``apart`` has distinct pairs of node and centre.  All that centres connect is one
    family while that fits in a block.  Chains of centres can connect most of a large
    table, so beyond ``largest`` nodes each centre has a family of its own.
    """
    met = stored(connected_components(apart.select(F.col("node").alias("a"), F.col("centre").alias("b"))), "ngram-families")
    large = met.groupBy("component").count().where(F.col("count") > largest).select("component")
    small = met.join(large, "component", "left_anti").select("node", F.col("component").alias("family"))
    chained = met.join(large, "component", "left_semi").select("node")
    return small.unionAll(apart.join(chained, "node").select("node", F.col("centre").alias("family")))


def group_similar_texts(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar word n-gram sets.

    ``docs`` has the columns doc_id (long) and text; others are ignored.  Two
    documents are linked when the Jaccard similarity of their sets of distinct
    ``width``-word shingles is at least ``percent`` percent.  A text with
    fewer words has one shingle, all its words; one without words, or null,
    has none and is linked with nothing.

    Returns one row per document: doc_id, n_shingles, and component_id, the
    smallest doc_id that links lead to.  Repeated rows stay, each with its
    component.  A null doc_id takes part in links but never names a component
    unless all of its members are null.  An empty table gives an empty one.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Keys take more room than texts, so they aren't kept but made again from texts.
    keyed = texts.mapInArrow(
        partial(_indexed, width=width, percent=percent), "doc_id long, n_shingles long, node long, keys array<long>"
    )
    indexed = stored(keyed.drop("keys"), "ngram-nodes")
    nodes = indexed.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("smallest"))

    by_key = Window.partitionBy("key")
    shared = stored(
        keyed.select("node", F.explode("keys").alias("key"))
        .select("key", "node", F.min("node").over(by_key).alias("least"), F.max("node").over(by_key).alias("most"))
        .where("least < most")
        .select("key", "node")
        .distinct(),
        "ngram-shared-keys",
    )
    # What others are copies of shares most keys with them, so it is the one to compare them with.
    met = shared.groupBy("key").count().join(shared, "key").groupBy("node").agg(F.sum("count").alias("met"))
    centre = F.max(F.struct("met", "node")).over(by_key)["node"]
    shared = stored(shared.join(met, "node").select("key", "node", centre.alias("centre")), "ngram-centres")
    looked_for = shared.select("node").distinct().join(nodes, "node")
    sets = stored(
        looked_for.join(texts, F.col("smallest").eqNullSafe(F.col("doc_id")))
        .select("node", "text")
        .mapInArrow(partial(_sets, width=width), "node long, shingles array<long>")
        .dropDuplicates(["node"]),
        "ngram-sets",
    )

    # First everything is compared with its keys' centres; then only what is still apart.
    first = shared.where("node <> centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    links = stored(similar(first, sets, percent), "ngram-links")
    grouped = connected_components(links)
    labelled = shared.join(grouped, "node", "left").select(
        "key", "node", "centre", F.coalesce("component", "node").alias("component")
    )
    apart = stored(
        labelled.withColumn("low", F.min("component").over(by_key))
        .withColumn("high", F.max("component").over(by_key))
        .where("low < high")
        .select("node", "centre").distinct(), "ngram-apart"
    )
    compared = compared_in_blocks(
        families(apart).join(sets, "node"),
        "family",
        partial(_compared, percent=percent),
        "a long, b long",
    )
    links = links.unionAll(compared)
    grouped = connected_components(links)

    members = nodes.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = members.groupBy("component").agg(F.min("smallest").alias("component_id"))
    found = members.join(named, "component").select("node", "component_id")
    alone = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return indexed.join(found, "node", "left").select("doc_id", "n_shingles", alone.alias("component_id"))


def similar_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by links of 90 percent common three-word shingles."""
    return group_similar_texts(read_table(spark, data_dir, "documents"), width=3, percent=90)
