"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all documents that the
stage before it kept.  All but the last return the columns of ``documents``;
the last returns where each piece of a document is in the packed sequences.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlens.llm.decontamination import find_passages
from twinlens.llm.ngram_join import group_similar_texts
from twinlens.llm.quality import fit_quality, quality_of
from twinlens.llm.secret_scan import find_secrets, without_spans
from twinlens.llm.sequence_packing import pack_pieces, tokenised_pieces
from twinlens.sources.storage import stored_alone
from twinlens.sources.tables import read_table

#: What stands in a text where a secret was.
REMOVED = "[secret]"


def named(docs: DataFrame) -> DataFrame:
    """(doc_id, text), where the id stands for the document's own id and its text.

    Ids of documents can repeat.  Rows that share both are the same document.
    """
    return docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")


def without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` but for those in ``found``, whose doc_id is as :func:`named` gives it."""
    return docs.join(found, F.xxhash64(docs["doc_id"], docs["text"]) == found["doc_id"], "left_anti")


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality_of("text", model) >= 0.5)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word runs."""

    def not_as_they_are() -> DataFrame:
        groups = group_similar_texts(named(docs), width=5, percent=80).groupBy("doc_id")
        groups = groups.agg(F.first(F.col("doc_id") == F.col("component_id")).alias("stays"), F.count("*").alias("rows"))
        return groups.where("not stays or rows > 1").select("doc_id", "stays")

    found = stored_alone(not_as_they_are, "similar-texts")
    repeated = found.where("stays")
    twice = docs.join(repeated, F.xxhash64(docs["doc_id"], docs["text"]) == repeated["doc_id"], "left_semi")
    return without(docs, found).unionAll(twice.dropDuplicates(["doc_id", "text"]))


def drop_test_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    items = read_table(spark, data_dir, "benchmark")
    found = stored_alone(
        lambda: find_passages(named(docs), items, near=0).where("n_hit > 0").select("doc_id").distinct(), "test-passages"
    )
    return without(docs, found)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in texts."""
    found = stored_alone(
        lambda: find_secrets(named(docs)).where("size(spans) > 0").dropDuplicates(["doc_id"]), "found-secrets"
    )
    # Documents may have columns of any name, so theirs stay apart from those of what was found.
    rows = docs.select(F.struct("*").alias("doc")).join(found, F.xxhash64("doc.doc_id", "doc.text") == F.col("doc_id"), "left")
    text = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(without_spans(F.col("doc.text"), F.col("spans"), REMOVED))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*[new.get(x, F.col("doc")[x]).alias(x) for x in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut documents into pieces of at most 2048 tokens and place these in sequences."""
    pieces = tokenised_pieces(docs, os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_test_passages),
    ("secret scans", remove_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes its result and the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored_alone(partial(stage, spark, docs, data_dir), name.replace(" ", "-"))
    return docs
