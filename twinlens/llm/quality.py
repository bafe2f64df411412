"""Text quality from an additive model with pairwise interactions.

Every document is described once by a few figures on its characters, words
and lines.  The model has a lookup table for each figure, and for the pairs of
figures that interact most.  Tables are learned in turns: a tree of few
leaves is fitted to what the others leave unexplained, and a small part of it
is added.  To score is to find each figure's bin and add up table entries.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlens.llm.text_hashing import byte_class, distinct, hashed_words, running, shingles, utf8
from twinlens.sources.tables import read_table

#: The most labelled documents that a model is fitted on.
TRAINING_ROWS = 40_000
BINS, PAIR_BINS, PAIRS = 48, 8, 6
TURNS, PAIR_TURNS, PACE, LEAST_WEIGHT = 150, 60, 0.15, 3.0

WORD_BYTES = ~byte_class((0x00, 0x20))
LINE_BYTES = ~byte_class((0x0A, 0x0A))
CLASSES = {
    "capitals": byte_class((65, 90)),
    "digits": byte_class((48, 57)),
    "stops": byte_class((33, 33), (46, 46), (63, 63)),
    "commas": byte_class((44, 44), (58, 59)),
    "symbols": byte_class((35, 38), (42, 43), (47, 47), (60, 62), (64, 64), (91, 96), (123, 126)),
    "spaces": byte_class((32, 32)),
    "lines": byte_class((10, 10)),
    "controls": byte_class((0, 8), (11, 31), (127, 127)),
}
FIGURES = [*CLASSES, "size", "word_size", "long_words", "new_words", "new_runs", "repeated", "sentence", "new_lines"]


def described(column: pa.Array) -> np.ndarray:
    """The FIGURES of each text, one row each; an empty text has zeros."""
    data, bounds = utf8(column)
    found = []
    for words, lines in zip(hashed_words(column, WORD_BYTES), hashed_words(column, LINE_BYTES), strict=True):
        begin, end = bounds[words.first], bounds[words.last]
        text, rows = data[begin:end], bounds[words.first : words.last + 1] - begin
        size = np.maximum(np.diff(rows), 1)
        counts = {name: np.diff(running(some[text])[rows]) for name, some in CLASSES.items()}
        number = np.diff(words.bounds)
        some = np.maximum(number, 1)
        lengths = words.ends - words.begins
        same = np.zeros(len(lengths), dtype=bool)
        same[1:] = words.hashes[1:] == words.hashes[:-1]
        runs, run_bounds = shingles(words, 3)
        found.append(
            np.column_stack(
                [
                    *[x / size for x in counts.values()],
                    np.log1p(np.diff(rows)),
                    np.diff(running(lengths)[words.bounds]) / some,
                    np.diff(running(lengths > 12)[words.bounds]) / some,
                    np.diff(distinct(words.hashes, words.bounds)[1]) / some,
                    np.diff(distinct(runs, run_bounds)[1]) / np.maximum(np.diff(run_bounds), 1),
                    np.diff(running(same)[words.bounds]) / some,
                    number / (1 + counts["stops"]),
                    np.diff(distinct(lines.hashes, lines.bounds)[1]) / np.maximum(np.diff(lines.bounds), 1),
                ]
            )
        )
    return np.concatenate([*found, np.zeros((0, len(FIGURES)))])


class AdditiveModel(NamedTuple):
    """Bin edges and lookup tables; scores are sums on the logistic scale."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def score(self, figures: np.ndarray) -> np.ndarray:
        total = np.full(len(figures), self.base)
        for column, (edges, table) in enumerate(zip(self.edges, self.tables, strict=True)):
            total += table[np.searchsorted(edges, figures[:, column])]
        bins = [np.searchsorted(edges, figures[:, column]) for column, edges in enumerate(self.coarse)]
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-total))


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return np.where(weight >= LEAST_WEIGHT, slope**2 / (weight + 1), -np.inf)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values over ordered bins, split where it helps most."""
    value = np.full(len(slope), slope.sum() / (weight.sum() + 1))
    if depth and len(slope) > 1:
        left, low = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
        gain = _gain(left, low) + _gain(slope.sum() - left, weight.sum() - low)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > _gain(slope.sum(), weight.sum()) + 1e-9:
            value[:cut] = _tree(slope[:cut], weight[:cut], depth - 1)
            value[cut:] = _tree(slope[cut:], weight[cut:], depth - 1)
    return value


def _corners(sums: np.ndarray) -> list[np.ndarray]:
    """From running sums, the four parts for every place of a cross-shaped cut."""
    low, left, top = sums[:-1, :-1], sums[:-1, -1:], sums[-1:, :-1]
    return [low, left - low, top - low, sums[-1, -1] - left - top + low]


def _cross(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of two figures into four leaves: its gain and leaf values."""
    if min(slope.shape) < 2:
        return 0.0, np.zeros_like(slope)
    s, w = slope.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    slopes, weights = _corners(s), _corners(w)
    gain = sum(a**2 / (b + 1) for a, b in zip(slopes, weights, strict=True))
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    values = [a[i, j] / (b[i, j] + 1) for a, b in zip(slopes, weights, strict=True)]
    table = np.empty_like(slope)
    table[: i + 1, : j + 1], table[: i + 1, j + 1 :], table[i + 1 :, : j + 1], table[i + 1 :, j + 1 :] = values
    return float(gain[i, j]), table


def _edges(figures: np.ndarray, bins: int) -> list[np.ndarray]:
    """For each figure, values that cut its rows into about equal bins."""
    if not len(figures):
        return [np.zeros(0)] * figures.shape[1]
    return [np.unique(np.quantile(x, np.arange(1, bins) / bins)) for x in figures.T]


def fit_additive(figures: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit lookup tables for 0/1 ``labels``.  Without both labels all scores are alike."""
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    edges, coarse = _edges(figures, BINS), _edges(figures, PAIR_BINS)
    model = AdditiveModel(
        float(np.log(rate / (1 - rate))), edges, [np.zeros(len(x) + 1) for x in edges], coarse, [], []
    )
    if not 0 < labels.sum() < len(labels):
        return model
    bins = [np.searchsorted(x, column) for x, column in zip(edges, figures.T, strict=True)]
    total = np.full(len(labels), model.base)

    def left() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(TURNS):
        for own, table in zip(bins, model.tables, strict=True):
            slope, weight = (np.bincount(own, x, len(table)) for x in left())
            step = PACE * _tree(slope, weight)
            table += step
            total += step[own]

    wide = [np.searchsorted(x, column) for x, column in zip(coarse, figures.T, strict=True)]

    def cells(a: int, b: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = len(coarse[a]) + 1, len(coarse[b]) + 1
        return wide[a] * shape[1] + wide[b], shape

    def fitted(a: int, b: int) -> tuple[float, np.ndarray]:
        cell, shape = cells(a, b)
        return _cross(*(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in left()))

    ranked = sorted(combinations(range(len(bins)), 2), key=lambda pair: -fitted(*pair)[0])
    for pair in ranked[:PAIRS]:
        model.pairs.append(pair)
        model.pair_tables.append(np.zeros(cells(*pair)[1]))
    for _ in range(PAIR_TURNS):
        for pair, table in zip(model.pairs, model.pair_tables, strict=True):
            step = PACE * fitted(*pair)[1]
            table += step
            total += step.ravel()[cells(*pair)[0]]
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the third that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Learn what ``labels`` (doc_id, quality) mark as good (1) or bad (0) in ``docs`` (doc_id, text).

    At most about ``rows`` labelled documents are used, none of them held out,
    chosen by a hash of their id.  Other labels than 0 and 1 are ignored.
    """
    marked = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("long").alias("row"), "quality")
    marked = marked.where(~held_out(F.col("row")))
    bound = int(min(1.0, rows / max(marked.count(), 1)) * (1 << 30))
    # At most about ``rows`` ids, whatever the number of documents.
    chosen = F.broadcast(marked.where(F.pmod(F.xxhash64("row"), F.lit(1 << 30)) < bound))
    figures = F.arrow_udf(_figures, "array<float>")("text")
    sample = (
        docs.select(F.col("doc_id").cast("long").alias("row"), "text").join(chosen, "row")
        .select("row", "quality", figures.alias("figures")).orderBy("row", "quality", "figures").toPandas()
    )
    figures = np.array(sample["figures"].tolist(), dtype=np.float64).reshape(-1, len(FIGURES))
    return fit_additive(figures, sample["quality"].to_numpy(dtype=np.float64))


def _figures(texts: pa.Array) -> pa.Array:
    figures = pa.array(described(texts).astype(np.float32).ravel())
    return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * len(FIGURES)), figures)


def quality_of(text: Column | str, model: AdditiveModel) -> Column:
    """The score of a text from 0 to 1; a null text is empty."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(described(texts).astype(np.float32)))

    return F.arrow_udf(score, "double")(text)


def score_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Score the quality of whole texts, as ``labels`` marks it.

    ``docs`` has doc_id (long) and text; for ``labels`` and ``rows`` see
    :func:`fit_quality`.  The model sees figures on the text alone.

    Returns one row per document: doc_id, held_out, score (from 0 to 1, higher
    for label 1) and predicted (1 from a score of 0.5).  Repeated rows stay.
    Without labels every score is 0.5.
    """
    scored = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), quality_of("text", fit_quality(docs, labels, rows)).alias("score")
    )
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
