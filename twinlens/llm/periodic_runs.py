"""Stretches of text that repeat a few words over and over.

A run has period p if words p apart are equal, at least four times over.  For
every p, one of the places 0, p, 2p, ... and the three after it lie in the
run, so equal words there are the only candidates: a harmonic number of them.
How far a candidate reaches is read off a grammar of the text:

* Recompression builds it.  In turn, each block of one repeated symbol becomes
  a symbol, then each pair of neighbours of which the first is on one side and
  the second on the other side of a split of all symbols.  Equal stretches get
  equal symbols but for a few at their edges.
* To see how far the texts from two places are equal, walk up the levels while
  their symbols are equal, then down again to the first word that differs.

Symbols are named by 64-bit hashes of what they stand for.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinlens.llm.text_hashing import AS_IS, STEP, byte_class, hashed_words, joined, mix, running

WORD_BYTES = ~byte_class((0x09, 0x0D), (0x20, 0x20))
#: A run repeats its period at least so often, and has at least so many words.
REPEATS = 4
SHORTEST = 6
BLOCK_NAME = np.uint64(0xA24BAED4963EE407)
#: Candidates that are looked up at once.
AT_ONCE = 1 << 20

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Level(NamedTuple):
    """Symbols of one level of the grammar.

    ``begins`` tells at which word each begins, and then where the last one
    ends; ``at`` is the symbol that begins at a word, or -1.  ``repeats`` tells
    how many equal symbols, from each on, the next level takes together.
    """

    begins: np.ndarray
    at: np.ndarray
    symbols: np.ndarray
    repeats: np.ndarray


def grammar(words: np.ndarray, bounds: np.ndarray) -> list[Level]:
    """Recompress the texts ``words[bounds[i] : bounds[i + 1]]`` until each is one symbol."""
    levels, symbols, begins = [], words, np.arange(len(words))
    first = np.zeros(len(words), dtype=bool)
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    while True:
        at = np.full(len(words) + 1, -1, dtype=np.int32)
        at[begins] = np.arange(len(begins))
        kept = first[begins]
        if len(levels) % 2 == 0:
            kept[1:] |= symbols[1:] != symbols[:-1]
            blocks = np.append(np.flatnonzero(kept), len(symbols))
            repeats = np.repeat(blocks[1:], np.diff(blocks)) - np.arange(len(symbols))
            names, count = symbols[kept], np.diff(blocks).astype(np.uint64)
            names = np.where(count > 1, mix(names * STEP + count * BLOCK_NAME), names)
        else:
            second = mix(symbols + np.uint64(len(levels))) & np.uint64(1) == 1
            kept[1:] |= ~(second[1:] & ~second[:-1])
            repeats = np.ones(len(symbols), dtype=np.int64)
            paired = np.append(~kept[1:], False)[kept]
            names, after = symbols[kept], np.append(symbols[1:], np.uint64(0))[kept]
            names = np.where(paired, mix(mix(names * STEP) + after), names)
        levels.append(Level(np.append(begins, len(words)), at, symbols, repeats))
        if first[begins].all():
            return levels
        symbols, begins = names, begins[kept]


def common_length(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on, for each pair of places.

    The ends of texts aren't seen: the caller cuts what goes beyond them.
    """
    begin, a, b = a, a.copy(), b.copy()

    def equal(level: Level, some: np.ndarray) -> np.ndarray:
        x, y = level.at[a[some]], level.at[b[some]]
        return (x >= 0) & (y >= 0) & (level.symbols[x] == level.symbols[y])

    def go_on(level: Level, some: np.ndarray) -> None:
        some = some[equal(level, some)]
        x, y = level.at[a[some]], level.at[b[some]]
        far = np.minimum(level.repeats[x], level.repeats[y])
        a[some], b[some] = level.begins[x + far], level.begins[y + far]

    rising, highest = np.arange(len(a)), np.full(len(a), len(levels) - 1)
    for depth, above in enumerate(levels[1:]):
        if not len(rising):
            break
        go_on(levels[depth], rising[~equal(above, rising)])
        both = (above.at[a[rising]] >= 0) & (above.at[b[rising]] >= 0)
        highest[rising[~both]] = depth
        rising = rising[both]
    for depth in range(len(levels) - 1, -1, -1):
        go_on(levels[depth], np.flatnonzero(highest >= depth))
    return a - begin


def candidates(words: np.ndarray, rows: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods at which equal words of one row stand REPEATS times, a period apart."""
    places, periods, held = [], [], 0
    for period in range(1, longest // REPEATS + 1):
        grid = words[::period]
        equal = same = grid[1:] == grid[:-1]
        for more in range(1, REPEATS - 1):
            same = same[:-1] & equal[more:]
        found = np.flatnonzero(same) * period
        found = found[rows[found] == rows[found + (REPEATS - 1) * period]]
        if len(found):
            places.append(found)
            periods.append(np.full(len(found), period))
            held += len(found)
        if held >= AT_ONCE:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def runs_of(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All runs of the texts ``words[bounds[i] : bounds[i + 1]]``: begin, end and period, in order."""
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    found, forward, size = [np.zeros((0, 3), dtype=np.int64)], None, len(words)
    for place, period in candidates(words, rows, int(np.diff(bounds).max(initial=0))):
        if forward is None:
            forward, backward = grammar(words, bounds), grammar(words[::-1], size - bounds[::-1])
        for turn in range(3):
            # Neighbours on the grid are mostly in one run: look up the first, keep those that its run leaves out.
            # What two such turns leave is looked up together.
            new = np.append(True, (np.diff(period) != 0) | (np.diff(place) != period[1:]))[: len(place)]
            heads = np.flatnonzero(new | (turn == 2))
            at, step = place[heads], period[heads]
            end = np.minimum(at + step + common_length(forward, at, at + step), bounds[rows[at] + 1])
            begin = np.maximum(at - common_length(backward, size - at, size - at - step), bounds[rows[at]])
            long = end - begin >= np.maximum(SHORTEST, REPEATS * step)
            found.append(np.stack([begin, end, step], axis=1)[long])
            left = place >= np.repeat(end - step, np.diff(np.append(heads, len(place))))
            place, period = place[left], period[left]
    runs = np.unique(np.concatenate(found), axis=0)
    # Multiples of a run's period give the same run; the least one comes first.
    fresh = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in hashed_words(batch.column(1), WORD_BYTES, case=AS_IS):
            runs = runs_of(words.hashes, words.bounds)
            begin, end, period = runs.T
            covered = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            np.add.at(covered, begin + period, 1)
            np.add.at(covered, end, -1)
            row = np.searchsorted(words.bounds, begin, side="right") - 1
            listed = pa.StructArray.from_arrays([begin - words.bounds[row], end - begin, period], fields=list(RUN))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(words.first, words.last - words.first),
                    pa.array(np.diff(words.bounds)),
                    pa.ListArray.from_arrays(np.searchsorted(begin, words.bounds).astype(np.int32), listed),
                    joined(words, np.cumsum(covered)[:-1] == 0),
                ],
                names=["doc_id", "n_words", "runs", "collapsed"],
            )


def find_runs(docs: DataFrame) -> DataFrame:
    """All runs of repeated words in each text, and the text without the repeats.

    ``docs`` has doc_id (long) and text; other columns are ignored.  Words are
    what stands between ASCII white space, as they are.  A run is a stretch that
    has its smallest period at least four times and at least six words, and that
    neither neighbouring word continues.

    Returns doc_id, n_words, runs (start, length and period in words, from 0,
    sorted by start, then period) and collapsed: the words but for those that
    repeat the first period of a run, joined by single spaces.  Null, empty and
    blank texts have no words and no runs; repeated rows each have their own row.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return texts.mapInArrow(_runs, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """For each document the number of runs, its longest run, and digests of all
    runs and of the collapsed text, by which two versions of a corpus can be compared.

    Of equally long runs the first counts, then the one with the smaller period.
    """
    longest = F.array_max(
        F.transform("runs", lambda x: F.struct(x["length"].alias("length"), (-x["start"]).alias("a"), (-x["period"]).alias("b")))
    )
    lines = F.transform("runs", lambda x: F.concat_ws(",", x["start"], x["length"], x["period"]))
    found = find_runs(docs).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.b")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.a")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
