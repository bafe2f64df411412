"""Skip-gram word vectors and averaged text embeddings.

Word vectors come from Spark's ``Word2Vec`` with every word kept
(``minCount=0``), window 5 and a fixed seed.  A text's vector is the sum of
its known words' vectors divided by the number of all its tokens, unknown
ones included; an empty text gives the zero vector.

Sentences are dealt to partitions whose number follows from
the number of rows; each trains on its share and the partial models are averaged.  The vocabulary and
the weight matrices live on the driver and are broadcast, so ``min_count`` is
exposed for very large vocabularies.

Texts are embedded with the whole word table in every task where that is small.
Larger tables are joined with the words that groups of texts need, so a task
holds the vectors of one group's words only.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinlens.operators.features import spread
from twinlens.operators.hot_keys import join_found
from twinlens.sources.storage import stored

SEED = 42
#: Up to so many sentences train in one part.
SENTENCES_OF_ONE_PART = 10_000
#: The largest word table that every task may hold, in bytes.
TASK_BYTES = 256 << 20
#: About so many tokens are embedded together where words are joined.
TOKENS_PER_GROUP = 200_000


def partial_models(sentences: int) -> int:
    """How many partial models are trained side by side and averaged in each iteration.

    It grows with the square root of the corpus, and so does the share of each:
    many small shares would teach each model little, a few large ones take long.
    """
    return max(1, math.ceil(math.sqrt(sentences / SENTENCES_OF_ONE_PART)))


def fit_word_vectors(
    df: DataFrame,
    tokens: str,
    size: int,
    min_count: int = 0,
    window: int = 5,
    num_partitions: int | None = None,
    max_iter: int = 1,
    seed: int = SEED,
) -> Word2VecModel:
    """Train word vectors on ``num_partitions`` parts of the sentences.

    Unless it is given, the number of sentences decides it; cores and files never
    do.  With one part the same rows always give the same vectors; with more,
    Spark's learner takes a part's sentences in varying order, so vectors differ a
    little each time.  It deals sentences to its parts by itself, so those of a
    persisted ``df`` are neither shuffled nor sorted before.
    """
    sentences = df.select(tokens).where(F.col(tokens).isNotNull())
    num_partitions = num_partitions or partial_models(sentences.count())
    if num_partitions == 1 or not df.is_cached:
        sentences = spread(sentences, num_partitions)
    w2v = Word2Vec(
        vectorSize=size,
        minCount=min_count,
        windowSize=window,
        numPartitions=num_partitions,
        maxIter=max_iter,
        seed=seed,
        inputCol=tokens,
        outputCol=f"{tokens}_vector",
    )
    return w2v.fit(sentences)


def embedder(model: Word2VecModel, tokens: str, out: str) -> Word2VecModel:
    """A copy of ``model`` that embeds column ``tokens`` into ``out``."""
    return model.copy().setInputCol(tokens).setOutputCol(out)


def word_table(model: Word2VecModel) -> DataFrame:
    """(word, vector array<double>) for the whole vocabulary."""
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def _averages(texts: pa.Table, words: pa.Table, sides: dict[str, str], width: int) -> pa.Table:
    """Average the vectors of ``words`` over each text of a group, in the order of its tokens."""
    known = words["word"].combine_chunks()
    vectors = pc.list_flatten(words["vector"]).to_numpy().reshape(-1, width)
    columns = {"kept": texts["kept"]}
    for tokens, out in sides.items():
        lengths = pc.list_value_length(texts[tokens]).to_numpy().astype(np.int64)
        places = pc.index_in(pc.list_flatten(texts[tokens]), value_set=known)
        found = places.is_valid().to_numpy()
        places = places.drop_null().to_numpy()
        rows = np.repeat(np.arange(len(lengths)), lengths)[found]
        sums = np.zeros((len(lengths), width))
        for slot in range(width if len(places) else 0):
            sums[:, slot] = np.bincount(rows, vectors[places, slot], len(lengths))
        sums *= (1.0 / np.maximum(lengths, 1))[:, None]
        columns[out] = pa.ListArray.from_arrays(np.arange(len(lengths) + 1, dtype=np.int32) * width, sums.ravel())
    return pa.table(columns)


def embed_by_join(texts: DataFrame, sides: dict[str, str], words: DataFrame, width: int, group: int = TOKENS_PER_GROUP) -> DataFrame:
    """Embed token columns of ``texts`` with a table of words that need not fit in any task.

    ``sides`` names the new column for each column of tokens; ``words`` has word
    (unique) and vector, ``width`` long.  Texts are dealt to groups of about
    ``group`` tokens, and each group gets the vectors of its own different words.
    The token columns are dropped, all others stay.  Null tokens count as none;
    they and texts without a known word give zeros.
    """
    empty = F.array().cast("array<string>")
    others = [F.col(f"`{x}`") for x in texts.columns if x not in sides]
    rows = stored(
        texts.select(
            F.struct(*others).alias("kept"),
            *[F.coalesce(x, empty).alias(x) for x in sides],
            F.monotonically_increasing_id().alias("row"),
        ),
        "tokens",
    )
    tokens = rows.agg(F.sum(sum(F.size(x) for x in sides))).first()[0] or 0
    rows = rows.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(tokens // group + 1))).drop("row")
    needed = stored(rows.select("group", F.explode(F.array_distinct(F.concat(*sides))).alias("word")).distinct(), "needed-words")
    found = stored(words.join(needed.groupBy("word").agg(F.count("*").alias("n")), "word"), "found-words")
    found = join_found(needed, found, "word", "group").select("group", "word", "vector")
    types = ", ".join(f"`{x}` array<double>" for x in sides.values())
    embedded = rows.groupBy("group").cogroup(found.groupBy("group")).applyInArrow(
        partial(_averages, sides=sides, width=width), f"kept {rows.schema['kept'].dataType.simpleString()}, {types}"
    )
    return embedded.select("kept.*", *sides.values())


def embed(texts: DataFrame, sides: dict[str, str], model: Word2VecModel, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Embed token columns as arrays; ``sides`` names the new column for each.

    The whole model goes to every task if it takes at most ``task_bytes``.
    """
    width, words = model.getVectorSize(), word_table(model)
    if words.count() * width * 4 > task_bytes:
        return embed_by_join(texts, sides, stored(words, "word-vectors"), width)
    others = [x for x in texts.columns if x not in sides]
    for tokens, out in sides.items():
        texts = embedder(model, tokens, out).transform(texts)
    return texts.select(*others, *[vector_to_array(x).alias(x) for x in sides.values()])
