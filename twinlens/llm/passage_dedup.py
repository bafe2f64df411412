"""Removing passages that an earlier document has, word for word.

A passage is a window of 13 words.  Suffix automata of shards of the corpus tell
which document has a window first, while stretches of documents stream through
them.  Comparing all documents with all shards would take ever longer, so each
shard gets only what can match in it:

* The anchor of a window is the run of five words in it with the least hash.
  Neighbouring windows mostly share it and make one stretch.  Equal windows have
  equal anchors, so the anchor tells the shard.
* Anchors that stand once in the corpus are passed over.  A filter of bounded
  size, sent to all tasks, knows the others; if it fills up, it lets more through.
* Equal stretches are looked up once.
* An anchor with very many stretches would crowd its shard.  Its windows are taken
  one by one instead and placed by their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlens.operators.hot_keys import join_found
from twinlens.sources.storage import stored
from twinlens.llm.text_hashing import AS_IS, STEP, Words, byte_class, hashed_words, joined, mix, running
from twinlens.sources.tables import read_table

WORD_BYTES = ~byte_class((0x09, 0x0D), (0x20, 0x20))
ANCHOR_WORDS = 5
#: Stretches of an anchor beyond which its windows are taken one by one.
CROWD = 2_000
#: Repeated anchors in a shard, on average.
SHARD_ANCHORS = 1_000
#: Bits of the filters: so many for each anchor, within these limits.
BITS_EACH, LEAST_BITS, MOST_BITS = 16, 1 << 16, 1 << 28

#: Bytes of stretches that a task holds back to send equal ones once.
HELD_BYTES = 1 << 25

OCCURRENCE = "doc_id long, row long, start long, stretch long"
CONTENT = "key long, stretch long, n long, doc_id long, words binary"


class SuffixAutomaton:
    """All substrings of the texts added, with the least document that holds each."""

    def __init__(self) -> None:
        self.following: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.least = [-1], [0], [np.iinfo(np.int64).max]

    def _state(self, following: dict[bytes, int], link: int, length: int) -> int:
        self.following.append(following)
        self.link.append(link)
        self.length.append(length)
        self.least.append(self.least[0])
        return len(self.link) - 1

    def _split(self, state: int, word: bytes, long: int) -> int:
        """The state for ``word`` after ``state``, which ``long`` stands for together with longer texts."""
        if self.length[long] == self.length[state] + 1:
            return long
        short = self._state(dict(self.following[long]), self.link[long], self.length[state] + 1)
        self.link[long] = short
        while state >= 0 and self.following[state].get(word) == long:
            self.following[state][word] = short
            state = self.link[state]
        return short

    def add(self, text: list[bytes], doc_id: int) -> None:
        last = 0
        for word in text:
            if word in self.following[last]:
                last = self._split(last, word, self.following[last][word])
            else:
                new, state = self._state({}, 0, self.length[last] + 1), last
                while state >= 0 and word not in self.following[state]:
                    self.following[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, word, self.following[state][word])
                last = new
            self.least[last] = min(self.least[last], doc_id)

    def finish(self) -> None:
        """Let each text know the documents of all texts that end with it."""
        for state in np.argsort(-np.array(self.length), kind="stable")[:-1].tolist():
            above = self.link[state]
            self.least[above] = min(self.least[above], self.least[state])

    def least_documents(self, text: list[bytes], width: int) -> list[int]:
        """The least document that holds each run of ``width`` words of ``text``, an added text."""
        state, found = 0, []
        for place, word in enumerate(text, 1):
            state = self.following[state][word]
            while self.length[self.link[state]] >= width:
                state = self.link[state]
            if place >= width:
                found.append(self.least[state])
        return found


def _grams(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of ``width`` words from each word on; the last ones take zeros for words."""
    padded, sums = np.concatenate([hashes, np.zeros(width, dtype=np.uint64)]), np.zeros(len(hashes), dtype=np.uint64)
    for step in range(width):
        sums = sums * STEP + padded[step : step + len(hashes)]
    return mix(sums)


def _stretches(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of stretches of windows, the first word of each and how many windows it has."""
    fits = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(len(words.hashes)) >= width
    places = np.flatnonzero(fits)
    grams, span = _grams(words.hashes, ANCHOR_WORDS), width - ANCHOR_WORDS + 1
    anchors = grams[places]
    for step in range(1, span):
        anchors = np.minimum(anchors, grams[places + step])
    new = np.append(True, (anchors[1:] != anchors[:-1]) | (np.diff(places) != 1))[: len(places)]
    begins = np.flatnonzero(new)
    # In repetitive texts an anchor can go on and on.
    new |= (np.arange(len(places)) - np.repeat(begins, np.diff(np.append(begins, len(places))))) % span == 0
    begins = np.flatnonzero(new)
    return anchors[begins], places[begins], np.diff(np.append(begins, len(places)))


def _anchors(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in hashed_words(batch.column(2), WORD_BYTES, case=AS_IS):
            yield pa.RecordBatch.from_arrays([pa.array(_stretches(words, width)[0].view(np.int64))], names=["anchor"])


def _known(bits: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    place = anchors & np.uint64(64 * len(bits) - 1)
    return bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1


def _candidates(batch: pa.RecordBatch, width: int, filters) -> Iterator[tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Stretches with repeated anchors: their keys, names, first words and numbers of windows."""
    repeated, crowded = filters.value
    for words in hashed_words(batch.column(2), WORD_BYTES, case=AS_IS):
        keys, places, counts = _stretches(words, width)
        kept = _known(repeated, keys)
        keys, places, counts = keys[kept], places[kept], counts[kept]
        apart, windows = _known(crowded, keys), _grams(words.hashes, width)
        single = np.repeat(places[apart] - running(counts[apart])[:-1], counts[apart]) + np.arange(counts[apart].sum())
        keys = np.concatenate([keys[~apart], windows[single]])
        places = np.concatenate([places[~apart], single])
        counts = np.concatenate([counts[~apart], np.ones(len(single), dtype=np.int64)])
        names = mix(windows[places] * STEP + windows[places + counts - 1] + counts.astype(np.uint64))
        yield words, keys.view(np.int64), names.view(np.int64), places, counts


def _occurrences(batches: Iterator[pa.RecordBatch], width: int, filters) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words, _, names, places, _ in _candidates(batch, width, filters):
            rows = np.searchsorted(words.bounds, places, side="right") - 1
            own = pa.array(rows + words.first)
            columns = [batch.column(0).take(own), batch.column(1).take(own), pa.array(places - words.bounds[rows]), pa.array(names)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "row", "start", "stretch"])


def _contents(batches: Iterator[pa.RecordBatch], width: int, filters) -> Iterator[pa.RecordBatch]:
    """The words of each stretch, with the number of its occurrences and the least document."""

    def sent(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        names, doc_ids = table["stretch"].to_numpy(), table["doc_id"].to_numpy()
        order = np.lexsort((doc_ids, names))
        first = np.flatnonzero(np.append(True, np.diff(names[order]) != 0)[: len(order)])
        table = table.take(pa.array(order[first]))
        counts = pa.array(np.diff(np.append(first, len(order))))
        return table.set_column(2, "n", counts).combine_chunks().to_batches()[0] if len(first) else held[0].slice(0, 0)

    held, size = [], 0
    for batch in batches:
        for words, keys, names, places, counts in _candidates(batch, width, filters):
            begins, ends = words.begins[places], words.ends[places + counts + width - 2]
            bounds = running(ends - begins)
            text = words.text[np.arange(bounds[-1]) + np.repeat(begins - bounds[:-1], ends - begins)]
            own = pa.array(np.searchsorted(words.bounds, places, side="right") - 1 + words.first)
            text = pa.BinaryArray.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(text)])
            columns = [pa.array(keys), pa.array(names), pa.array(counts), batch.column(0).take(own), text]
            held.append(pa.RecordBatch.from_arrays(columns, names=["key", "stretch", "n", "doc_id", "words"]))
            size += int(bounds[-1])
            if size >= HELD_BYTES:
                yield sent(held)
                held, size = [], 0
    if held:
        yield sent(held)


def _look_up(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Build the automaton of each shard and stream its stretches through it.

    Rows come by shard, stretch and doc_id.
    """

    def found(rows: list[dict]) -> pa.RecordBatch:
        automaton, texts = SuffixAutomaton(), [x["words"].split() for x in rows]
        for row, text in zip(rows, texts, strict=True):
            automaton.add(text, row["doc_id"])
        automaton.finish()
        columns = [[x["stretch"] for x in rows], [x["n"] for x in rows], [automaton.least_documents(x, width) for x in texts]]
        types = [pa.int64(), pa.int64(), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(*x) for x in zip(columns, types, strict=True)], names=["stretch", "n", "least"])

    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and held[-1]["stretch"] == row["stretch"]:
                held[-1]["n"] += row["n"]
                continue
            if held and held[0]["shard"] != row["shard"]:
                yield found(held)
                held = []
            held.append(row)
    if held:
        yield found(held)


def _remove(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in hashed_words(batch.column(1), WORD_BYTES, case=AS_IS):
            hits = batch.column(2).slice(words.first, words.last - words.first)
            sizes = hits.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            starts, bits = (x.to_numpy(zero_copy_only=False) for x in hits.flatten().flatten())
            starts = starts + np.repeat(words.bounds[:-1], sizes)
            covered = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            for window in range(width - ANCHOR_WORDS + 1):
                begins = starts[bits >> window & 1 == 1] + window
                np.add.at(covered, begins, 1)
                np.add.at(covered, begins + width, -1)
            kept = np.cumsum(covered)[:-1] == 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(words.first, words.last - words.first),
                    pa.array(np.diff(words.bounds)),
                    pa.array(np.diff(running(~kept)[words.bounds])),
                    joined(words, kept),
                ],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )


def _filter(anchors: DataFrame, bits: int) -> np.ndarray:
    """A bitmap with one bit for the last digits of each anchor, at most MOST_BITS long."""
    place = F.col("anchor").bitwiseAND(bits - 1)
    word = F.shiftright(place, 6).alias("word")
    table = anchors.groupBy(word).agg(F.bit_or(F.expr("shiftleft(1L, cast(anchor & 63 as int))")).alias("bits")).toArrow()
    filled = np.zeros(bits // 64, dtype=np.uint64)
    filled[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return filled


def remove_repeats(docs: DataFrame, width: int = 13) -> DataFrame:
    """Take out of each text what documents with a smaller doc_id also have.

    ``docs`` has doc_id (long) and text; other columns are ignored.  Words are
    what stands between ASCII white space, as they are.  A word is removed if a
    window of ``width`` words around it also stands in a document with a smaller
    doc_id, whatever is removed from that one.

    Returns doc_id, n_words, n_removed and kept: the other words, joined by single
    spaces.  Null, empty and short texts lose nothing.  Repeated rows, and all
    with one doc_id, leave each other alone; a null doc_id is neither smaller nor
    larger than others.
    """
    if not ANCHOR_WORDS <= width < ANCHOR_WORDS + 62:
        raise ValueError(f"width must be from {ANCHOR_WORDS} to {ANCHOR_WORDS + 61}")
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row"), "text")
    known = texts.where("doc_id is not null")
    anchors = known.mapInArrow(partial(_anchors, width=width), "anchor long").groupBy("anchor").count()
    anchors = stored(anchors.where("count > 1"), "repeated-anchors")
    number = anchors.count()
    bits = min(max(1 << (BITS_EACH * number).bit_length(), LEAST_BITS), MOST_BITS)
    filters = _filter(anchors, bits), _filter(anchors.where(F.col("count") > CROWD), bits)
    filters = spark.sparkContext.broadcast(filters)
    settings = {"width": width, "filters": filters}
    shard = F.pmod("key", F.lit(number // SHARD_ANCHORS + 1)).alias("shard")
    shards = known.mapInArrow(partial(_contents, **settings), CONTENT).select(shard, "stretch", "n", "doc_id", "words")
    shards = shards.repartition("shard").sortWithinPartitions("shard", "stretch", "doc_id")
    least = stored(shards.mapInArrow(partial(_look_up, width=width), "stretch long, n long, least array<long>"), "least-documents")
    # Bit i tells that an earlier document has the i-th window of the stretch.
    bits = F.transform("least", lambda x, i: F.when(x < F.col("doc_id"), F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(0))
    removed = (
        join_found(known.mapInArrow(partial(_occurrences, **settings), OCCURRENCE), least, "stretch", "row")
        .select("row", F.col("start").cast("int").alias("start"), F.aggregate(bits, F.lit(0).cast("long"), lambda x, y: x + y).alias("bits"))
        .where("bits > 0")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "bits")).alias("hits"))
    )
    return (
        texts.join(removed, "row", "left")
        .select("doc_id", "text", "hits")
        .mapInArrow(partial(_remove, width=width), "doc_id long, n_words long, n_removed long, kept string")
    )


def distinct_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for every document how much of it earlier documents already have."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
