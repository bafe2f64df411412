"""Packing tokenised documents into training sequences of one length.

Documents are cut only where they are longer than a sequence.  The pieces are
dealt to groups, and each group fills sequences by best fit, longest piece
first.  Dual feasible functions give a number of sequences that no packing of
the group can undercut: a group that reaches it is finished.  The others give
up their emptiest sequences, which meet those of other groups and are packed
anew, for a few rounds.  Only lengths and row numbers take part in this.
"""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from twinlens.sources.storage import stored
from twinlens.sources.tables import read_table

#: Pieces that are packed together at first.
GROUP_PIECES = 8192
#: The part of an unfinished group's sequences that it gives up, emptiest first.
GIVEN_UP = 0.1
#: Texts that are tokenised before their pieces are sent back.
BATCH = 256

#: How the tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space in a row from which on the faster library can fail.
LONG_SPACE = re.compile(r"\s{100000}")

PIECES = "doc_id long, piece int, start long, length long, ids binary"
PLACES = "row long, length long, sequence_id long, offset long, certified boolean, loose boolean"


@lru_cache(maxsize=1)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content; what looks like a special token is plain text."""
    merges = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


@lru_cache(maxsize=1)
def tokenizer(definition: str) -> Tokenizer:
    """The same tokenizer from its full definition: slower, but it takes any text."""
    found = Tokenizer.from_str(definition)
    found.encode_special_tokens = True
    return found


def _pieces(
    batches: Iterator[pa.RecordBatch], ranks: bytes, definition: str, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encode = encoding(ranks).encode_ordinary
    names = [x.split()[0] for x in PIECES.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    for batch in batches:
        for first in range(0, len(batch), BATCH):
            rows = batch.slice(first, BATCH)
            out = []
            for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1), strict=True):
                text = text.as_py() or ""
                if LONG_SPACE.search(text):
                    tokens = tokenizer(definition).encode(text, add_special_tokens=False).ids
                else:
                    tokens = encode(text)
                tokens.append(end_id)
                ids, length = np.array(tokens, dtype="<u4").tobytes(), len(tokens)
                cuts = [0, *range(length % capacity or capacity, length + 1, capacity)]
                if length <= capacity:
                    cuts = [0, length]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    out.append((doc_id, piece, a, b - a, ids[4 * a : 4 * b]))
            columns = zip(*out, strict=True) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names=names)


def tokenised_pieces(docs: DataFrame, folder: str, name: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise whole texts and cut what is longer than ``capacity``.

    ``docs`` has doc_id (long) and text; others are ignored, a null text is
    empty.  ``end_id`` ends each document.  Of a cut document's pieces only
    the first may be shorter than ``capacity``.  Returns doc_id, piece,
    start, length and ids, as little-endian unsigned 32-bit numbers.

    ``folder`` holds the tokenizer as ``name``.tiktoken, its merges by rank, and as
    ``name``.json, its full definition.  Both are read here and sent to the tasks,
    which need no access to them.
    """
    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as file:
        ranks = file.read()
    with open(os.path.join(folder, f"{name}.json"), encoding="utf-8") as file:
        definition = file.read()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(partial(_pieces, ranks=ranks, definition=definition, capacity=capacity, end_id=end_id), PIECES)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``lengths`` can undercut.

    Each function maps lengths so that what fits into a sequence still does;
    the mapped lengths' sum is then a bound.  One family drops short pieces
    and rounds up those that only such pieces could join, the other rounds
    lengths down to k-ths of a sequence.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sums, numbers = np.cumsum(counts * np.arange(capacity + 1)), np.cumsum(counts)
    least = np.arange(1, capacity // 2 + 1)
    whole = numbers[-1] - numbers[capacity - least]
    best = int(np.max(whole * capacity + sums[capacity - least] - sums[least - 1], initial=sums[-1]))
    bound = -(-best // capacity)
    size = np.arange(capacity + 1)
    for k in range(1, 33):
        exact = (k + 1) * size % capacity == 0
        mapped = np.where(exact, size * k, (k + 1) * size // capacity * capacity)
        bound = max(bound, -(-int((mapped * counts).sum()) // (k * capacity)))
    return bound


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best fit, longest first: each piece's sequence and its place there."""
    sequence, place = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    some, opened = 0, 0  # bit n of some: a sequence has n free places
    for row in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[row])
        fits = some >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            own = free[room].pop()
            if not free[room]:
                some ^= 1 << room
        else:
            room, own, opened = capacity, opened, opened + 1
        sequence[row], place[row] = own, capacity - room
        if room > length:
            free[room - length].append(own)
            some |= 1 << (room - length)
    return sequence, place


def _pack(rows: pd.DataFrame, capacity: int, turn: int) -> pd.DataFrame:
    rows = rows.sort_values("row", ignore_index=True)
    lengths = rows["length"].to_numpy()
    sequence, place = best_fit(lengths, capacity)
    used = int(sequence.max()) + 1
    old = rows["sequence_id"]
    if turn and old.nunique() <= used:
        named, place = old.to_numpy(), rows["offset"].to_numpy()
        sequence = pd.factorize(named)[0]
        used = int(sequence.max()) + 1
    else:
        named = turn << 56 | int(rows["part"].iloc[0]) << 24 | sequence
    certified = used == fewest_sequences(lengths, capacity)
    filled = np.bincount(sequence, weights=lengths)
    loose = np.zeros(used, dtype=bool)
    if not certified:
        loose[np.argsort(filled, kind="stable")[: max(2, int(GIVEN_UP * used))]] = True
    return pd.DataFrame(
        {
            "row": rows["row"], "length": lengths, "sequence_id": named, "offset": place,
            "certified": certified, "loose": loose[sequence],
        }
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048, rounds: int = 3) -> DataFrame:
    """Place pieces into as few sequences of ``capacity`` as best fit finds.

    ``pieces`` has a long column ``length``, from 1 to ``capacity``, and any
    others but the new ones.  Returns its rows with sequence_id (any number),
    offset (gapless from 0 in each sequence) and certified (whether the
    piece's group provably uses as few sequences as can be).  An empty table
    gives an empty one.
    """
    row = "row"
    while row in pieces.columns:
        row += "_"
    pieces = stored(pieces.withColumn(row, F.monotonically_increasing_id()), "pieces")
    whole, numbered = F.col("length") == capacity, pieces.select(F.col(row).alias("row"), "length")
    placed = numbered.where(whole).select(
        "row", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"), F.lit(True).alias("certified")
    )
    left = numbered.where(~whole).select(
        "row", "length", F.lit(None).cast("long").alias("sequence_id"), F.lit(None).cast("long").alias("offset")
    )
    for turn in range(rounds + 1):
        groups = -(-left.count() // GROUP_PIECES)
        if not groups:
            break
        part = F.pmod(F.xxhash64(F.coalesce("sequence_id", "row"), F.lit(turn)), F.lit(groups))
        packed = stored(
            left.withColumn("part", part)
            .repartitionByRange(groups, "part")
            .groupBy("part")
            .applyInPandas(partial(_pack, capacity=capacity, turn=turn), PLACES),
            "packed",
        )
        final = packed if turn == rounds else packed.where("not loose")
        placed = placed.unionAll(final.select("row", "sequence_id", "offset", "certified"))
        left = packed.where("loose").select("row", "length", "sequence_id", "offset")
    return pieces.join(placed.withColumnRenamed("row", row), row).drop(row)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 byte-level BPE tokens.

    ``tokenizer_dir`` holds byte_bpe_50k.tiktoken and byte_bpe_50k.json; by default
    the environment variable TOKENIZER_DIR names it.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = tokenised_pieces(read_table(spark, data_dir, "documents"), folder, "byte_bpe_50k")
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
