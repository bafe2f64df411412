"""How toxic texts are, from an ordinal regression on their words.

A text's features are its distinct words and word beginnings.  One weight for
each feature puts texts on a line, and ordered thresholds cut the line into
severity grades: the chance of a grade above k is a logistic function of the
text's place beyond threshold k.  All thresholds share the weights, so each
text teaches them something about every grade.

Only features that are far more frequent in toxic texts count, and no weight
is below 0: however long a text is, harmless words don't make up for an insult.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlens.llm.quality import held_out
from twinlens.sources.storage import stored
from twinlens.llm.text_hashing import byte_class, distinct, hashed_words, running
from twinlens.sources.tables import read_table

#: The most labelled documents of each label that a model is fitted on.
TRAINING_ROWS = 6_000
#: Features that the model keeps, and how many toxic documents and which part of
#: them a feature must be in.
FEATURES, LEAST_DOCUMENTS, LEAST_SHARE = 20_000, 3, 0.005
#: Lengths of the word beginnings that are features, in bytes.
HEADS = (4, 5, 6, 7, 8)
#: Grades of toxic texts, and how many times likelier in them a telling feature is.
GRADES, TELLING = 3, 20.0
STEPS, PACE, SHRINKAGE = 600, 0.1, 1e-4

WORD_BYTES = byte_class((97, 122), (128, 255))


class OrdinalModel(NamedTuple):
    """Weights of sorted features, and thresholds between grades from 0."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The chance that each text's grade is above 0, above 1 and so on."""
        place = np.zeros(len(bounds) - 1)
        if len(self.features):
            at = np.minimum(np.searchsorted(self.features, values), len(self.features) - 1)
            weight = np.where(self.features[at] == values, self.weights[at], 0.0)
            place = np.diff(running(weight)[bounds])
        return 1 / (1 + np.exp(np.clip(self.thresholds - place[:, None], -500, 500)))


def features_of(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct features of runs of texts: first and last row, values and their bounds."""
    for words in hashed_words(column, WORD_BYTES):
        number = len(HEADS) + 1
        every = np.empty((len(words.hashes), number), dtype=np.uint64)
        every[:, 0] = words.hashes
        for place, size in enumerate(HEADS, 1):
            ends = np.minimum(words.begins + size, words.ends)
            every[:, place] = words.part(words.begins, ends) + np.uint64(place)
        yield words.first, words.last, *distinct(every.ravel(), words.bounds * number)


def fit_ordinal(features: np.ndarray, rows: np.ndarray, columns: np.ndarray, grades: np.ndarray) -> OrdinalModel:
    """Fit on texts with ``grades`` from 0; text rows[i] has the feature columns[i]."""
    top = int(grades.max(initial=0))
    over = grades[:, None] > np.arange(max(top, 1))
    rate = (over.sum(axis=0) + 0.5) / (len(grades) + 1)
    weights, first, gaps = np.zeros(len(features)), np.log((1 - rate[0]) / rate[0]), np.zeros(max(top, 1) - 1)
    gaps = np.log(np.maximum(np.diff(np.log((1 - rate) / rate)), 0.1))
    state = np.concatenate([weights, [first], gaps])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, STEPS + 1) if top else ():
        weights, first, gaps = state[: len(features)], state[len(features)], np.exp(state[len(features) + 1 :])
        thresholds = first + np.concatenate([[0.0], np.cumsum(gaps)])
        place = np.bincount(rows, weights[columns], len(grades))
        chance = 1 / (1 + np.exp(np.clip(thresholds - place[:, None], -500, 500)))
        wrong = (chance - over) / len(grades)
        slope = np.bincount(columns, wrong.sum(axis=1)[rows], len(features)) + SHRINKAGE * weights / len(features) ** 0.5
        later = -np.cumsum(wrong.sum(axis=0)[::-1])[::-1]
        slope = np.concatenate([slope, later[:1], later[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        state = state - PACE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        np.maximum(state[: len(features)], 0.0, out=state[: len(features)])
    gaps = np.exp(state[len(features) + 1 :])
    return OrdinalModel(features, state[: len(features)], state[len(features)] + np.concatenate([[0.0], np.cumsum(gaps)]))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts of a batch have each feature."""
    for batch in batches:
        toxic = batch.column(0).to_numpy(zero_copy_only=False)
        for first, _, values, bounds in features_of(batch.column(1)):
            own = np.repeat(toxic[first : first + len(bounds) - 1], np.diff(bounds))
            features, place = np.unique(values, return_inverse=True)
            bad = np.bincount(place, own, len(features)).astype(np.int64)
            counts = np.bincount(place, minlength=len(features)) - bad
            yield pa.RecordBatch.from_arrays([features.view(np.int64), bad, counts], names=["feature", "bad", "good"])


def _kept(batches: Iterator[pa.RecordBatch], features: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Which of the sorted ``features`` each text has."""
    for batch in batches:
        for first, last, values, bounds in features_of(batch.column(1)):
            at = np.searchsorted(features, values)
            known = features[np.minimum(at, len(features) - 1)] == values if len(features) else np.zeros(len(values), dtype=bool)
            columns = pa.ListArray.from_arrays(running(known)[bounds].astype(np.int32), pa.array(at[known].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), columns], names=["toxic", "columns"])


def fit_severity(texts: DataFrame) -> OrdinalModel:
    """Learn grades 0 to GRADES from ``texts`` (toxic, text) that are only marked toxic or not.

    Features that are far more frequent in toxic texts are telling.  Toxic
    texts are graded by how many telling features they have: those with the
    fewest third get 1, and so on.  So grades tell toxic texts from each other;
    they don't measure harm on a scale of their own, and longer texts get more.

    Features are made and counted in the tasks.  Only the telling ones come to
    the driver, at most FEATURES, and for each text which of them it has.
    """
    sizes = {x["toxic"]: x["count"] for x in texts.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    counted = texts.select("toxic", "text").mapInArrow(_counted, "feature long, bad long, good long")
    counted = counted.groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    share = (F.col("bad") + 0.1) / (bad + 1), (F.col("good") + 0.1) / (good + 1)
    telling = counted.where((F.col("bad") >= max(LEAST_DOCUMENTS, LEAST_SHARE * bad)) & (share[0] > TELLING * share[1]))
    telling = telling.orderBy(F.desc("bad"), "feature").limit(FEATURES).select("feature").toArrow()
    features = np.sort(telling["feature"].to_numpy().view(np.uint64))
    sample = texts.orderBy("toxic", "text").select("toxic", "text")
    sample = sample.mapInArrow(partial(_kept, features=features), "toxic int, columns array<int>").toArrow()
    toxic, lists = sample["toxic"].to_numpy(), sample["columns"].combine_chunks()
    counts = lists.value_lengths().to_numpy(zero_copy_only=False)
    evidence = counts[toxic > 0]
    grades = np.zeros(len(toxic), dtype=np.int64)
    if len(evidence):
        cuts = np.quantile(evidence, np.arange(1, GRADES) / GRADES)
        grades[toxic > 0] = 1 + np.searchsorted(cuts, evidence)
    return fit_ordinal(features, np.repeat(np.arange(len(toxic)), counts), lists.flatten().to_numpy(), grades)


def _grade(batches: Iterator[pa.RecordBatch], model: OrdinalModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, values, bounds in features_of(batch.column(1)):
            above = model.above(values, bounds)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, last - first),
                    pa.array(above.sum(axis=1)),
                    pa.array((above >= 0.5).sum(axis=1).astype(np.int32)),
                    pa.array(above[:, 0]),
                ],
                names=["doc_id", "expected_severity", "severity", "score"],
            )


def grade_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Grade how toxic whole texts are, learning from ``labels``.

    ``docs`` has doc_id (long) and text, ``labels`` has doc_id and toxic (0 or
    1; others are ignored).  The model learns from at most about ``rows``
    documents of each label, none of them held out, chosen by a hash of their id.

    Returns one row per document: doc_id, held_out, expected_severity (the mean
    grade, from 0), severity (the highest grade that is reached with a chance
    of one half), score (the chance of any toxicity) and toxic (a score of at
    least 0.5).  A null or wordless text has what its lack of words says: the
    share of toxic labels.  Repeated rows stay.  Without both labels all texts
    are alike.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marked = labels.where("toxic in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), "toxic")
    marked = marked.where(~held_out(F.col("doc_id")))
    sizes = {x["toxic"]: x["count"] for x in marked.groupBy("toxic").count().collect()}
    bound = sum(F.when(F.col("toxic") == x, int(min(1.0, rows / n) * (1 << 30))).otherwise(0) for x, n in sizes.items())
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < bound) if sizes else marked
    # At most about 2 * rows ids, whatever the number of documents.
    sample = texts.join(F.broadcast(chosen.distinct()), "doc_id")
    model = fit_severity(stored(sample.select(F.col("toxic").cast("int").alias("toxic"), "text"), "toxicity-sample"))
    return texts.mapInArrow(
        partial(_grade, model=model), "doc_id long, expected_severity double, severity int, score double"
    ).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "expected_severity", "severity", "score",
        (F.col("score") >= 0.5).alias("toxic"),
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade how toxic every document is."""
    return grade_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
