"""Jobs that keep or reuse what an earlier run made, and scores by pairs that a model has not seen."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from twinlens.functions.keys import key_hash
from twinlens.operators.vector_lines import TRAIN_SHORT
from twinlens.plans import documents, pairs, text_pairs


def rows(df):
    return sorted((tuple(x) for x in df.collect()), key=str)


def test_a_saved_document_model_needs_no_labelled_documents(spark, tmp_path):
    folder, saved = data_dir("odd"), f"{tmp_path}/model"
    documents.save_document_model(spark, folder, saved)
    os.mkdir(tmp_path / "later")
    shutil.copy(f"{folder}/unlabelled_docs.parquet", tmp_path / "later")
    found = documents.document_model_reuse(spark, f"{tmp_path}/later", saved)
    assert rows(found) == rows(documents.classify_documents(spark, folder))
    os.mkdir(tmp_path / "taken")
    with pytest.raises(FileExistsError):
        documents.save_document_model(spark, folder, f"{tmp_path}/taken")
    assert not os.listdir(tmp_path / "taken")


def test_vector_files_list_what_they_cannot_carry(spark, tmp_path):
    # Made-up pairs with ids that would break a line.
    ids = [("1", "2", "3"), ("1,5", "2", "3"), ("4", "id", "3"), ("5", "2", "a\nb")]
    made = spark.createDataFrame([(*x, "red cat", "the cat sat", "1") for x in ids], "id string, qid1 string, qid2 string, text1 string, text2 string, label string")
    made.write.parquet(f"{tmp_path}/data/question_pairs.parquet")
    made.selectExpr("id as test_id", "text1", "text2").write.parquet(f"{tmp_path}/data/pair_requests.parquet")
    spark.createDataFrame([(1, "red cat sat")], "line_id long, line string").write.parquet(f"{tmp_path}/data/corpus_lines.parquet")
    lines = text_pairs.pair_vector_files(spark, f"{tmp_path}/data", f"{tmp_path}/files")
    assert rows(lines.select("file", "id")) == [("score", "1"), ("score", "4"), ("score", "5"), ("train", "1")]
    # The lines are stored once, as the text files.
    assert sorted(os.listdir(f"{tmp_path}/files")) == ["left_out", "score", "train"]
    assert rows(lines.where("file = 'train'").select("line")) == rows(spark.read.text(f"{tmp_path}/files/train"))
    left_out = rows(spark.read.parquet(f"{tmp_path}/files/left_out"))
    assert left_out == [("score", "1,5", "separator"), ("train", "1,5", "separator"), ("train", "4", "header"), ("train", "5", "separator")]


def test_out_of_fold_scores_do_not_see_their_own_labels(spark, tmp_path):
    folder = data_dir("sf0.001")
    found = text_pairs.pair_out_of_fold_scores(spark, folder, folds=2)
    clean = pairs.clean_labelled_pairs(spark, folder)
    assert rows(found.select("id", "qid1", "qid2", "label")) == rows(clean.select("id", "qid1", "qid2", "label"))
    first = F.floor(key_hash("id") * 2) == 0
    swapped = clean.withColumn("label", F.when(first, F.when(F.col("label") == "1", "0").otherwise("1")).otherwise(F.col("label")))
    swapped.write.parquet(f"{tmp_path}/question_pairs.parquet")
    again = text_pairs.pair_out_of_fold_scores(spark, str(tmp_path), folds=2)
    assert rows(again.where("fold = 0").select("id", "score")) == rows(found.where("fold = 0").select("id", "score"))


def test_baseline_without_test_rows(spark, tmp_path):
    pairs.clean_labelled_pairs(spark, data_dir("sf0.001")).limit(0).write.parquet(f"{tmp_path}/question_pairs.parquet")
    assert pairs.majority_class_baseline(spark, str(tmp_path)).first().accuracy is None
