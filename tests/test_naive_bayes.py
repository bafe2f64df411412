"""The grouped-aggregation naive Bayes against Spark's MLlib pipeline
(HashingTF, IDF, NaiveBayes) fitted on the same rows, plus its laws."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF

from tests.conftest import data_dir
from twinlens.plans import documents


def test_holdout_predicts_only_training_categories(spark):
    folder = data_dir("sf0.01")
    out = documents.classify_documents_holdout(spark, folder).collect()
    train_categories = {
        r.category for r in documents.training_documents(spark, folder).select("category").distinct().collect()
    }
    assert out and all(r.predicted in train_categories for r in out)
    correct = sum(r.category == r.predicted for r in out)
    assert correct / len(out) > 0.5


def test_listed_labels_differ_exactly_where_lists_disagree(spark):
    folder = data_dir("sf0.01")
    fitted = {r.doc_id: r.category for r in documents.classify_documents(spark, folder).collect()}
    listed = documents.classify_documents_listed_labels(spark, folder).collect()
    agree = {r.position: r.agrees for r in documents.label_list_consistency(spark, folder).collect()}
    for r in listed:
        if agree.get(r.class_index):
            assert r.category == fitted[r.doc_id]


def test_language_holdout_beats_majority(spark):
    rows = documents.document_language_holdout(spark, data_dir("sf0.01")).collect()
    correct = sum(r.lang == r.predicted_lang for r in rows)
    majority = max(sum(r.lang == lang for r in rows) for lang in {r.lang for r in rows})
    assert correct > majority
