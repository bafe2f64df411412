"""Benchmark passages in training documents, found with a positional index.

The documents are indexed once, in blocks: each block lists its terms and,
for every term, the positions at which it stands.  To look for a run of test
words, a block takes the postings of the run's rarest word there, moves them
back to where the run would begin, and keeps the places at which the next
rarer words stand as well, up to the most frequent.  All runs are looked up
together, so the work in Python does not depend on their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlens.sources.storage import stored
from twinlens.llm.text_hashing import byte_class, hashed_words, running
from twinlens.sources.tables import read_table

#: ASCII letters and digits, and everything that is not ASCII.
WORD_BYTES = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))

#: Words in a block of the index, or one longer document.
BLOCK_WORDS = 1_000_000
#: Test runs that are broadcast and looked up at once; more take more turns.
RUNS_AT_ONCE = 200_000
#: Positions left free between documents, so that no match spans two.
GAP = 8
#: Candidate places that a block checks at once.
PLACES_AT_ONCE = 2_000_000

INDEX = "block long, doc_ids array<long>, n_words array<long>, terms binary, ends binary, positions binary"
MATCHES = "block long, row int, hits array<struct<first: long, last: long>>, items array<string>, near array<string>"


class Runs(NamedTuple):
    """Runs of test words: one row each, padded with zeros, and their items."""

    words: np.ndarray
    lengths: np.ndarray
    items: np.ndarray


def _block(number: int, ids: list, counts: list[np.ndarray], hashes: list[np.ndarray]) -> pa.RecordBatch:
    n_words, words = np.concatenate(counts), np.concatenate(hashes)
    places = np.arange(len(words)) + GAP * np.repeat(np.arange(len(n_words)), n_words)
    order = np.argsort(words, kind="stable")
    words = words[order]
    last = np.append(words[1:] != words[:-1], True) if len(words) else np.zeros(0, dtype=bool)
    part = TaskContext.get().partitionId()
    return pa.RecordBatch.from_pylist(
        [
            {
                "block": part << 32 | number,
                "doc_ids": [x for some in ids for x in some.to_pylist()],
                "n_words": n_words,
                "terms": words[last].tobytes(),
                "ends": (np.flatnonzero(last) + 1).astype(np.int64).tobytes(),
                "positions": places[order].astype(np.int64 if len(places) and places[-1] >> 31 else np.int32).tobytes(),
            }
        ],
        schema=pa.schema(
            [
                ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int64())),
                ("terms", pa.binary()), ("ends", pa.binary()), ("positions", pa.binary()),
            ]
        ),
    )


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, held, ids, counts, hashes = 0, 0, [], [], []
    for batch in batches:
        for words in hashed_words(batch.column(1), WORD_BYTES):
            ids.append(batch.column(0).slice(words.first, words.last - words.first))
            counts.append(np.diff(words.bounds))
            hashes.append(words.hashes)
            held += len(words.hashes)
            if held >= BLOCK_WORDS:
                yield _block(number, ids, counts, hashes)
                number, held, ids, counts, hashes = number + 1, 0, [], [], []
    if ids:
        yield _block(number, ids, counts, hashes)


def index_documents(docs: DataFrame) -> DataFrame:
    """A positional index of all words of ``docs`` (doc_id, text), in blocks."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(texts.mapInArrow(_index, INDEX), "word-index")


def _runs(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in hashed_words(batch.column(1), WORD_BYTES):
            items, found = [], []
            for row, item in enumerate(batch.column(0).slice(words.first, words.last - words.first).to_pylist()):
                own = words.hashes[words.bounds[row] : words.bounds[row + 1]].view(np.int64)
                for first in range(max(len(own) - width, 0) + 1 if len(own) else 0):
                    items.append(item)
                    found.append(own[first : first + width])
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, pa.string()), pa.array(found, pa.list_(pa.int64()))], names=["item", "words"]
            )


def item_runs(items: DataFrame, width: int) -> DataFrame:
    """All runs of ``width`` words of ``items`` (item_id, text); a shorter item is one run."""
    texts = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    return texts.mapInArrow(partial(_runs, width=width), "item string, words array<long>").distinct()


def places_of(runs: Runs, terms: np.ndarray, ends: np.ndarray, positions: np.ndarray, near: int):
    """Where runs stand in a block: (run, first position, whether exactly so).

    With ``near`` over 0, each word may stand up to that many positions off.
    """
    width = runs.words.shape[1]
    used = np.arange(width) < runs.lengths[:, None]
    term = np.minimum(np.searchsorted(terms, runs.words), len(terms) - 1)
    known = np.flatnonzero(((terms[term] == runs.words) | ~used).all(axis=1))
    begins = np.concatenate([[0], ends[:-1]])
    counts = np.where(used, (ends - begins)[term], np.iinfo(np.int64).max)
    rarest = np.argsort(counts, axis=1, kind="stable")
    postings = np.repeat(np.arange(len(terms)), ends - begins) << 40 | positions
    first = rarest[known, 0]
    sizes = counts[known, first]
    turn = np.cumsum(sizes) // PLACES_AT_ONCE
    for now in np.unique(turn):
        chosen = np.flatnonzero(turn == now)
        run = np.repeat(known[chosen], sizes[chosen])
        within = np.arange(len(run)) - np.repeat(running(sizes[chosen])[:-1], sizes[chosen])
        start = positions[begins[term[run, rarest[run, 0]]] + within].astype(np.int64) - rarest[run, 0]
        exact = np.ones(len(run), dtype=bool)
        for rank in range(1, width):
            word = rarest[run, rank]
            wanted = (term[run, word] << 40) + start + word
            there = np.searchsorted(postings, wanted - near)
            there = postings[np.minimum(there, len(postings) - 1)]
            unused = rank >= runs.lengths[run]
            found = unused | (there >= wanted - near) & (there <= wanted + near)
            if near:
                same = postings[np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)] == wanted
                exact &= unused | same
            run, start, exact = run[found], start[found], exact[found]
        yield run, start, exact


def _match(batches: Iterator[pa.RecordBatch], runs, near: int) -> Iterator[pa.RecordBatch]:
    sought: Runs = runs.value
    for batch in batches:
        for block in batch.to_pylist():
            terms = np.frombuffer(block["terms"], dtype=np.uint64)
            if not len(terms) or not len(sought.lengths):
                continue
            ends = np.frombuffer(block["ends"], dtype=np.int64)
            wide = len(block["positions"]) == 8 * ends[-1]
            positions = np.frombuffer(block["positions"], dtype=np.int64 if wide else np.int32)
            firsts = running(np.array(block["n_words"]) + GAP)
            found = [np.concatenate(x) for x in zip(*places_of(sought, terms, ends, positions, near), strict=True)]
            if not found or not len(found[0]):
                continue
            run, start, exact = found
            row = np.searchsorted(firsts, np.maximum(start, 0), side="right") - 1
            order = np.lexsort((start, row))
            run, start, exact, row = run[order], start[order], exact[order], row[order]
            out = []
            for own in np.split(np.arange(len(row)), np.flatnonzero(np.diff(row)) + 1):
                at, right = row[own[0]], own[exact[own]]
                begin = start[right] - firsts[at]
                end = np.maximum.accumulate(begin + sought.lengths[run[right]]) if len(right) else begin
                fresh = np.flatnonzero(np.append(True, begin[1:] > end[:-1])) if len(right) else right
                hits = zip(begin[fresh].tolist(), np.append(end[fresh[1:] - 1], end[-1:]).tolist(), strict=True)
                items = set(sought.items[run[right]].tolist())
                out.append(
                    {
                        "block": block["block"], "row": int(at),
                        "hits": [{"first": a, "last": b} for a, b in hits],
                        "items": sorted(items), "near": sorted(set(sought.items[run[own]].tolist()) - items),
                    }
                )
            yield pa.RecordBatch.from_pylist(
                out,
                schema=pa.schema(
                    [
                        ("block", pa.int64()), ("row", pa.int32()),
                        ("hits", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                        ("items", pa.list_(pa.string())), ("near", pa.list_(pa.string())),
                    ]
                ),
            )


def _covered(hits: Column) -> Column:
    """How many positions the given ranges cover together."""
    return F.aggregate(
        F.array_sort(hits),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach")),
        lambda done, x: F.struct(
            (done["n"] + F.greatest(F.lit(0).cast("long"), x["last"] - F.greatest(x["first"], done["reach"]))).alias("n"),
            F.greatest(done["reach"], x["last"]).alias("reach"),
        ),
        lambda done: done["n"],
    )


def find_passages(docs: DataFrame, items: DataFrame, width: int = 10, near: int = 2) -> DataFrame:
    """How much of each document stands in a set of test items.

    ``docs`` has doc_id (long) and text, ``items`` has item_id and text; other
    columns are ignored.  A word is a run of ASCII letters, digits and
    non-ASCII characters, in lower case.  A document word is hit if it lies
    in an occurrence of ``width`` consecutive words of an item, or of all
    words of a shorter item.

    Returns one row per document: doc_id, n_words, n_hit, items (the sorted
    ids, as strings, of the items that occur) and near_items (of those that
    only occur with words up to ``near`` places off).  Null and wordless texts
    have no words and no hits; repeated rows each have their own row; an item
    without an id has the id ''.  Either table may be empty.
    """
    if not 0 <= near < GAP:
        raise ValueError(f"near must be from 0 to {GAP - 1}")
    spark = docs.sparkSession
    index = index_documents(docs)
    runs = stored(item_runs(items, width), "test-runs")
    turns = max(1, -(-runs.count() // RUNS_AT_ONCE))
    matches = None
    for turn in range(turns):
        some = runs.where(F.pmod(F.xxhash64("words", "item"), F.lit(turns)) == turn).toArrow()
        lengths = some["words"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        words = np.zeros((len(lengths), width), dtype=np.uint64)
        words[np.arange(width) < lengths[:, None]] = some["words"].combine_chunks().flatten().to_numpy().view(np.uint64)
        sought = spark.sparkContext.broadcast(Runs(words, lengths, np.array(some["item"].to_pylist(), dtype=object)))
        found = index.mapInArrow(partial(_match, runs=sought, near=near), MATCHES)
        matches = found if matches is None else matches.unionAll(found)
    matched = matches.groupBy("block", "row").agg(
        _covered(F.flatten(F.collect_list("hits"))).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("near")))).alias("near"),
    )
    none = F.array().cast("array<string>")
    documents = index.select("block", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("row", "doc"))
    return documents.join(matched, ["block", "row"], "left").select(
        F.col("doc.doc_ids").alias("doc_id"),
        F.col("doc.n_words").alias("n_words"),
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce(F.array_except("near", "items"), none).alias("near_items"),
    )


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for every document how many of its words stand in benchmark items."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
