"""Laws of the holdout, scoring and export jobs, with few boosting rounds where a job takes them."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from twinlens.functions.text import remove_stop_words, tokenize
from twinlens.operators.splits import best_gini_split, running_counts
from twinlens.plans import pairs, text_pairs, vectors
from twinlens.sources.tables import fresh_dir


def _tested(keys, train_fraction: float) -> int:
    """How many keys a holdout tests, by the split's definition."""
    shares = [int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) / 2**32 for key in keys]
    return sum(share >= train_fraction for share in shares)


def _vector_keys(spark, folder, parse):
    return [r.id for r in parse(spark, folder).where("label IN ('0', '1')").collect()]


@pytest.mark.parametrize(
    "job, parse",
    [
        (vectors.vector_tree_holdout, vectors.parse_vector_train_lines),
        (vectors.vector_forest_classifier_holdout, vectors.parse_vector_train_lines),
        (vectors.vector_forest_score_holdout, vectors.parse_vector_train_lines),
        (lambda *a: vectors.vector_boosted_classifier_holdout(*a, rounds=3), vectors.parse_vector_train_short),
    ],
)
def test_vector_holdouts_test_every_held_out_line(spark, job, parse):
    folder = data_dir("sf0.01")
    row = job(spark, folder).first()
    assert row.test_rows == _tested(_vector_keys(spark, folder, parse), 0.7)
    assert row.accuracy == row.correct / row.test_rows


@pytest.mark.parametrize(
    "job, table, key, fraction",
    [
        (text_pairs.pair_tree_holdout, pairs.clean_token_pairs, "pair_id", 0.7),
        (lambda *a: text_pairs.pair_boosted_holdout(*a, rounds=3), pairs.clean_labelled_pairs, "id", 0.7),
        (text_pairs.pair_forest_holdout, pairs.clean_labelled_pairs, "id", 0.9),
        (text_pairs.document_text_pair_holdout, text_pairs.document_pairs, "id", 0.7),
    ],
)
def test_pair_holdouts_test_every_held_out_pair(spark, job, table, key, fraction):
    folder = data_dir("sf0.001")
    row = job(spark, folder).first()
    assert row.test_rows == _tested([r[0] for r in table(spark, folder).select(key).collect()], fraction)
    assert row.accuracy == row.correct / row.test_rows


def test_equal_gains_go_to_the_lower_slot(spark):
    # Both slots part the classes equally well, one with its sides swapped.
    labels = [0, 0, 0, 1, 0, 1, 1, 0, 1, 1]
    rows = [([float(i >= 3), float(i < 3)], bool(label)) for i, label in enumerate(labels)]
    best = best_gini_split(spark.createDataFrame(rows, "f array<double>, one boolean"), "f", F.col("one")).first()
    assert (best.slot, best.threshold, best.left_rows, best.left_positives) == (0, 0.5, 3, 0)
    assert best.gain == pytest.approx(0.5 - 0.7 * (1 - (5 / 7) ** 2 - (2 / 7) ** 2))


def test_running_counts_use_the_same_ranges_throughout(spark):
    cells = spark.range(0, 100_000, 1, 7).selectExpr("id % 2 AS slot", "double(id) AS value", "1L AS n")
    found = running_counts(cells, "slot", "value", ("n",))
    # Computed twice, quantiles of large tables differ, and so would the ranges.
    assert "percentile_approx" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.where("cum_n <> floor(value / 2) + 1 OR next_value <> value + 2").isEmpty()
    assert found.where("next_value IS NULL").count() == 2


def test_slot_importances_sum_to_one(spark):
    folder = data_dir("sf0.01")
    rows = vectors.vector_forest_slot_importance(spark, folder).collect()
    width = len(vectors.vector_pair_features(spark, folder).first().features)
    assert sorted(r.slot for r in rows) == list(range(width))
    assert min(r.importance for r in rows) >= 0.0
    assert sum(r.importance for r in rows) == pytest.approx(1.0, abs=1e-9)


def test_prediction_lines_hold_the_key_hash(spark):
    folder, out = data_dir("sf0.001"), fresh_dir(spark, "test-lines")
    lines = [r.line for r in vectors.prediction_lines(spark, folder, out).collect()]
    assert len(lines) == vectors.parse_vector_score_lines(spark, folder).count()
    for line in lines:
        key, value = re.fullmatch(r"\[(.*),([^,]+)\]", line).groups()
        assert float(value) == int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) / 2**32
    with pytest.raises(Exception):
        vectors.prediction_lines(spark, folder, out)


def test_boosted_scores_are_stored_in_the_named_folder(spark):
    folder, root = data_dir("sf0.001"), fresh_dir(spark, "test-scores")
    scores = vectors.vector_boosted_score(spark, folder, root, rounds=3)
    assert scores.count() == vectors.parse_vector_score_short(spark, folder).count()
    assert spark.read.text(f"{root}/lines").count() == scores.count()
    with pytest.raises(Exception):
        vectors.vector_boosted_score(spark, folder, root, rounds=3)


def test_every_request_gets_one_prediction(spark):
    folder = data_dir("sf0.001")
    keys = sorted(r.test_id for r in text_pairs.scoring_pairs(spark, folder).collect())
    predicted = text_pairs.pair_forest_predict(spark, folder).collect()
    assert sorted(r.test_id for r in predicted) == keys
    assert {r.prediction for r in predicted} <= {"0", "1"}
    scored = text_pairs.pair_corpus_score(spark, folder).collect()
    assert sorted(r.test_id for r in scored) == keys
    assert all(0.0 <= r.score <= 1.0 for r in scored)


def test_high_label_is_the_rarer_one(spark):
    folder = data_dir("sf0.001")
    rows = text_pairs.pair_score_label_order(spark, folder).collect()
    labels = [r.label for r in text_pairs.training_pairs(spark, folder).collect()]
    assert {r.high_label for r in rows} == {"0" if labels.count("1") > labels.count("0") else "1"}
    assert all(0.0 <= r.score <= 1.0 for r in rows)


def test_full_fit_and_debug_text_show_every_tree(spark):
    folder = data_dir("sf0.001")
    nodes = text_pairs.pair_forest_full_fit(spark, folder).collect()
    assert {r.tree_id for r in nodes} == set(range(100))
    assert sum(r.parent_id is None for r in nodes) == 100
    text = text_pairs.tree_debug_text(spark, folder, rounds=3).collect()
    trees = {name: sum(r.model == name and "Tree " in r.line for r in text) for name in {r.model for r in text}}
    assert (trees["boosted_trees"], trees["forest_classifier"], trees["forest_regressor"]) == (3, 100, 100)


def test_side_vocabularies_are_the_training_words(spark):
    folder = data_dir("sf0.001")
    found = text_pairs.pair_side_word_vectors(spark, folder).select("side", "word").collect()
    kept = {r.id for r in pairs.split_pairs_train_test(spark, folder, 0.9).where("side = 'train'").collect()}
    for side, text in (("left", "text1"), ("right", "text2")):
        rows = pairs.clean_labelled_pairs(spark, folder).select("id", remove_stop_words(tokenize(text)).alias("t")).collect()
        assert {r.word for r in found if r.side == side} == {word for r in rows if r.id in kept for word in r.t}
