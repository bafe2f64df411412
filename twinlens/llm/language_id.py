"""The language of texts, from the pieces that its words can be cut into.

Each language has a probability for every piece of a fixed vocabulary.  A word
is as likely as all ways to cut it into pieces are together; a forward pass
over its bytes adds them up.  The probabilities are learned by expectation
maximisation on the words of documents whose language is known.
"""

from __future__ import annotations

import os
from base64 import b64decode
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlens.llm.quality import held_out
from twinlens.sources.storage import stored
from twinlens.llm.text_hashing import Words, byte_class, hashed_words, running
from twinlens.sources.tables import read_table

#: About so many documents of each language are learned from.
TRAINING_ROWS = 8_000
PASSES, SMOOTHING = 4, 0.1
#: Words whose likelihoods a task remembers.
REMEMBERED = 1_000_000
SLICE_BYTES = 2 << 20

WORD_BYTES = byte_class((97, 122), (128, 255))
UNKNOWN = "und"


class Vocabulary(NamedTuple):
    """Sorted hashes of pieces, and the lengths in bytes that pieces have."""

    names: np.ndarray
    sizes: list[int]


class PieceModel(NamedTuple):
    """How common languages are, and the chances of pieces in each (a column each)."""

    languages: list[str]
    prior: np.ndarray
    pieces: Vocabulary
    chances: np.ndarray


class Cut(NamedTuple):
    """Pieces of one size that can end at one byte of some words, and their shares of all ways to get there."""

    size: int
    words: np.ndarray
    pieces: np.ndarray
    shares: np.ndarray


def vocabulary(ranks: bytes) -> Vocabulary:
    """The pieces of a rank file that can be in words, and all single bytes."""
    pieces = {b64decode(line.split()[0]) for line in ranks.splitlines() if line.strip()}
    pieces = {x for x in pieces if WORD_BYTES[list(x)].all()} | {bytes([x]) for x in np.flatnonzero(WORD_BYTES)}
    names = [x.hashes for x in hashed_words(as_text(pa.array(pieces, pa.large_binary())), WORD_BYTES)]
    return Vocabulary(np.unique(np.concatenate(names)), sorted({len(x) for x in pieces}))


def as_text(words: pa.Array) -> pa.Array:
    return words.cast(pa.large_binary()).view(pa.large_string())


def likelihoods(words: Words, chosen: np.ndarray, model: PieceModel, cuts: list[list[Cut]] | None = None) -> np.ndarray:
    """The logarithm of each chosen word's chance in each language, over all ways to cut it.

    ``chosen`` must be sorted by length, longest first.  The pass keeps, for as
    many bytes as the longest piece has, how likely all that ends there is in
    relation to the current byte, so long words do not underflow.  ``cuts``
    collects, for each byte, how much each last piece adds.
    """
    names, sizes = model.pieces
    begins, lengths = words.begins[chosen], (words.ends - words.begins)[chosen]
    total = np.zeros((len(chosen), len(model.languages)))
    before = [np.ones_like(total)]
    for end in range(1, int(lengths.max(initial=0)) + 1):
        some = int(np.searchsorted(-lengths, -end, side="right"))
        stop, here, last = begins[:some] + end, np.zeros((some, total.shape[1])), []
        for size in sizes[: bisect_right(sizes, end)]:
            name = words.part(stop - size, stop)
            number = np.minimum(np.searchsorted(names, name), len(names) - 1)
            rows = np.flatnonzero(names[number] == name)
            part = before[size - 1][rows] * model.chances[number[rows]]
            here[rows] += part
            last.append(Cut(size, rows, number[rows], part))
        total[:some] += np.log(here)
        before = [np.ones_like(here), *(x[:some] / here for x in before[: sizes[-1] - 1])]
        if cuts is not None:
            cuts.append([x._replace(shares=x.shares / here[x.words]) for x in last])
    return total


def expected_pieces(words: Words, chosen: np.ndarray, counts: np.ndarray, model: PieceModel) -> np.ndarray:
    """How often each piece is expected in the chosen words, of which there are ``counts``.

    ``chosen`` must be sorted by length, longest first; ``model`` has one language.
    """
    cuts: list[list[Cut]] = []
    likelihoods(words, chosen, model, cuts)
    lengths = (words.ends - words.begins)[chosen]
    # From the last byte back: how often is a cut here, and which piece ends there?
    some = np.searchsorted(-lengths, -np.arange(len(cuts) + 1), side="right")
    reached = [np.where(lengths[:x] == end, counts[:x], 0.0) for end, x in enumerate(some)]
    expected = np.zeros(len(model.chances))
    for end in range(len(cuts), 0, -1):
        for size, rows, pieces, shares in cuts[end - 1]:
            used = reached[end][rows] * shares[:, 0]
            expected += np.bincount(pieces, used, len(expected))
            reached[end - size][rows] += used
    return expected


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch.column(0).to_numpy(zero_copy_only=False)
        for words in hashed_words(batch.column(1), WORD_BYTES):
            code = np.repeat(languages[words.first : words.last], np.diff(words.bounds))
            order = np.lexsort((words.hashes, code))
            new = np.ones(len(order), dtype=bool)
            new[1:] = (np.diff(code[order]) != 0) | (words.hashes[order][1:] != words.hashes[order][:-1])
            first = order[new]
            counts = np.diff(np.append(np.flatnonzero(new), len(order)))
            text = words.text.tobytes()
            found = [text[a:b] for a, b in zip(words.begins[first].tolist(), words.ends[first].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(code[first]), pa.array(found, pa.binary()), pa.array(counts)],
                names=["language", "word", "count"],
            )


def _expected(batches: Iterator[pa.RecordBatch], model: PieceModel) -> Iterator[pa.RecordBatch]:
    expected = np.zeros(model.chances.shape)
    for batch in batches:
        languages, counts = (batch.column(x).to_numpy(zero_copy_only=False) for x in ("language", "count"))
        for words in hashed_words(as_text(batch.column("word")), WORD_BYTES):
            order = np.argsort(words.begins - words.ends, kind="stable")
            language, count = languages[words.first : words.last][order], counts[words.first : words.last][order]
            for one in np.unique(language):
                own = model._replace(languages=model.languages[one : one + 1], chances=model.chances[:, one : one + 1])
                expected[:, one] += expected_pieces(words, order[language == one], count[language == one], own)
    pieces, languages = np.nonzero(expected)
    yield pa.RecordBatch.from_arrays(
        [pa.array(pieces), pa.array(languages), pa.array(expected[pieces, languages])], names=["piece", "language", "expected"]
    )


def learn_languages(docs: DataFrame, pieces: Vocabulary, rows: int = TRAINING_ROWS) -> PieceModel:
    """Learn from documents that are not held out and whose lang is known.

    About ``rows`` documents of each language are chosen by a hash of doc_id, or
    all if there are fewer, and all their words are used.  Tasks add up how often
    each piece is expected; only these sums, whose number the vocabulary bounds,
    come together.  A common language takes nothing from a rare one.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    sizes = {x["lang"]: x["count"] for x in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    prior = np.array([sizes[x] for x in languages], dtype=np.float64) / max(sum(sizes.values()), 1)
    model = PieceModel(languages, prior, pieces, np.full((len(pieces.names), len(languages)), 1.0 / len(pieces.names)))
    if not languages:
        return model
    bounds = docs.sparkSession.createDataFrame(
        [(x, n, int(min(1.0, rows / sizes[x]) * (1 << 30))) for n, x in enumerate(languages)], "lang string, language int, bound long"
    )
    chosen = known.join(F.broadcast(bounds), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("bound"))
    counted = stored(
        chosen.select("language", "text")
        .mapInArrow(_counted, "language int, word binary, count long")
        .groupBy("language", "word").agg(F.sum("count").alias("count"))
        .sortWithinPartitions("language"),
        "language-words",
    )
    for _ in range(PASSES):
        sums = (
            counted.mapInArrow(partial(_expected, model=model), "piece long, language long, expected double")
            .groupBy("piece", "language").agg(F.sum("expected").alias("expected"))
            .toArrow()
        )
        expected = np.full_like(model.chances, SMOOTHING)
        expected[sums["piece"].to_numpy(), sums["language"].to_numpy()] += sums["expected"].to_numpy()
        model = model._replace(chances=expected / expected.sum(axis=0))
    return model


def _predict(batches: Iterator[pa.RecordBatch], model: PieceModel) -> Iterator[pa.RecordBatch]:
    known, values = np.zeros(0, dtype=np.uint64), np.zeros((0, len(model.languages)))
    for batch in batches:
        for words in hashed_words(batch.column(1), WORD_BYTES, SLICE_BYTES):
            names, first, own = np.unique(words.hashes, return_index=True, return_inverse=True)
            new = first[~np.isin(names, known)]
            new = new[np.argsort(words.begins[new] - words.ends[new], kind="stable")]
            if len(known) + len(new) > REMEMBERED:
                new = first[np.argsort(words.begins[first] - words.ends[first], kind="stable")]
                known, values = known[:0], values[:0]
            known = np.concatenate([known, words.hashes[new]])
            values = np.concatenate([values, likelihoods(words, new, model)])
            order = np.argsort(known)
            known, values = known[order], values[order]
            each = values[np.searchsorted(known, names)][own]
            rows = len(words.bounds) - 1
            total = np.zeros((rows, len(model.languages)))
            for language in range(len(model.languages)):
                total[:, language] = np.diff(running(each[:, language])[words.bounds]) + np.log(model.prior[language])
            texts = batch.column(1).slice(words.first, rows)
            plain = np.diff(running(words.text[words.begins] < 128)[words.bounds]) > 0
            lettered = [bool(model.languages) and (a or any(map(str.isalpha, t.as_py() or ""))) for a, t in zip(plain.tolist(), texts, strict=True)]
            best = total.argmax(axis=1) if model.languages else np.zeros(rows, dtype=np.int64)
            score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1) if model.languages else np.zeros(rows)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(words.first, rows),
                    pa.array([model.languages[x] if ok else UNKNOWN for x, ok in zip(best.tolist(), lettered, strict=True)], pa.string()),
                    pa.array(np.where(lettered, score, 0.0)),
                ],
                names=["doc_id", "lang_pred", "score"],
            )


def predict_languages(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Predict the language of whole texts.

    ``docs`` has doc_id (long) and text; others are ignored.  Returns one row
    per document: doc_id, lang_pred (the most likely language; 'und' for a
    null text or one without a letter) and score (how likely that language is
    among those known; 0 for 'und').  Repeated rows stay.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(partial(_predict, model=model), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Predict the language of every document, learning from two thirds of them.

    ``tokenizer_dir`` holds byte_bpe_multi_50k.tiktoken, whose pieces are used;
    by default the environment variable TOKENIZER_DIR names it.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        pieces = vocabulary(file.read())
    docs = read_table(spark, data_dir, "documents")
    found = predict_languages(docs, learn_languages(docs, pieces))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
