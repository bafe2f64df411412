"""Laws of the tree and word-vector jobs: node tables add up and reproduce
predictions, saved models score identically, embeddings are reproducible."""

from __future__ import annotations

import re

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests.conftest import data_dir
from twinlens.operators import trees
from twinlens.operators.features import as_vector
from twinlens.plans import text_pairs, vectors
from twinlens.sources.tables import ensure_checkpoint_dir, read_table


def _check_counts_add_up(rows):
    by_id = {(r.tree_id, r.node_id): r for r in rows}
    kids = {}
    for r in rows:
        if r.parent_id is not None:
            kids.setdefault((r.tree_id, r.parent_id), []).append(r)
    for node_key, children in kids.items():
        assert len(children) == 2
        assert by_id[node_key].rows == sum(c.rows for c in children)


def test_vector_tree_node_table_laws(spark):
    rows = vectors.vector_tree_node_table(spark, data_dir("sf0.01")).collect()
    assert sum(r.parent_id is None for r in rows) == 1
    by_id = {r.node_id: r for r in rows}
    for r in rows:
        if not r.is_leaf:
            children = [c for c in rows if c.parent_id == r.node_id]
            assert len(children) == 2
            assert r.rows == sum(c.rows for c in children)
            assert r.positives == sum(c.positives for c in children)
    for r in rows:
        depth, node = 0, r
        while node.parent_id is not None:
            node, depth = by_id[node.parent_id], depth + 1
        assert depth <= 5


def test_forest_node_table_adds_up(spark):
    ensure_checkpoint_dir(spark)
    rows, _ = vectors.training_rows(spark, data_dir("sf0.01"), "vector_train_lines", vectors.TRAIN_LINES)
    model = trees.forest_classifier(5).fit(rows.select(as_vector("features").alias("features"), "y"))
    nodes = trees.node_table(spark, model).collect()
    assert {r.tree_id for r in nodes} == set(range(5))
    _check_counts_add_up(nodes)


def test_saved_forest_scores_identically(spark):
    rows = vectors.model_save_reload(spark, data_dir("sf0.001")).collect()
    assert rows
    for r in rows:
        assert r.score == r.reloaded_score
        assert 0.0 <= r.score <= 1.0


def test_error_curve_has_every_round(spark):
    rows = vectors.boosted_rounds_error_curve(spark, data_dir("sf0.01"), rounds=20).collect()
    assert sorted(r["round"] for r in rows) == list(range(1, 21))
    assert len({r.test_rows for r in rows}) == 1


def test_word_vectors_reload_and_average(spark):
    folder = data_dir("sf0.001")
    fresh = {(r.id, tuple(r.vec1), tuple(r.vec2)) for r in text_pairs.text_pair_embeddings(spark, folder).collect()}
    reloaded = {(r.id, tuple(r.vec1), tuple(r.vec2)) for r in text_pairs.word_model_reuse(spark, folder).collect()}
    assert fresh == reloaded
    table = {r.word: r.vector for r in text_pairs.word_vector_export(spark, folder).collect()}
    pairs = text_pairs.training_pairs(spark, folder).limit(20)
    from twinlens.functions.text import remove_stop_words, tokenize

    toks = pairs.select("id", remove_stop_words(tokenize("text1")).alias("t")).collect()
    embedded = {r.id: r.vec1 for r in text_pairs.text_pair_embeddings(spark, folder).collect()}
    for r in toks:
        expected = [0.0] * 200
        for word in r.t:
            if word in table:
                expected = [a + b for a, b in zip(expected, table[word])]
        expected = [x / len(r.t) for x in expected] if r.t else expected
        assert embedded[r.id] == pytest.approx(expected, rel=1e-6, abs=1e-9)


def test_pair_forest_score_is_batch_independent(spark):
    folder = data_dir("sf0.001")
    model = text_pairs.fit_pair_forest_score(spark, folder)
    requests = text_pairs.scoring_pairs(spark, folder)
    whole = {r.test_id: r.prediction for r in model.transform(requests).collect()}
    one = requests.limit(1).collect()[0]
    alone = model.transform(spark.createDataFrame([one], requests.schema)).first()
    assert alone.prediction == whole[one.test_id]
    assert all(0.0 <= v <= 1.0 for v in whole.values())


def test_feature_vector_is_left_then_right(spark):
    df = vectors.vector_pair_features(spark, data_dir("sf0.001"))
    parsed = vectors.parse_vector_train_lines(spark, data_dir("sf0.001"))
    joined = df.join(parsed, "line_id").select("features", "vec1", "vec2").collect()
    assert joined and all(r.features == r.vec1 + r.vec2 for r in joined)


def test_vector_to_array_round_trip(spark):
    df = spark.createDataFrame([([1.0, -0.5],)], "a array<double>")
    assert df.select(vector_to_array(as_vector("a")).alias("b")).first().b == [1.0, -0.5]


def test_embeddings_are_scored_or_listed(spark):
    folder = data_dir("odd")
    rejects = vectors.embedding_pair_rejects(spark, folder).collect()
    table = read_table(spark, folder, "embeddings")
    usable = vectors.checked_embeddings(spark, folder).where("reason IS NULL").count()
    assert rejects and usable + len(rejects) == table.count()
    assert {r.reason for r in rejects} <= {"missing", "width", "bad_number"}
    rows = vectors.embedding_pair_forest_score(spark, folder).collect()
    assert rows
    assert all(0.0 <= r.score <= 1.0 and r.label in ("0", "1") for r in rows)


def test_rounds_add_up_to_the_model_and_never_fit_worse(spark):
    ensure_checkpoint_dir(spark)
    rows, _ = vectors.training_rows(spark, data_dir("sf0.01"), "vector_train_short", vectors.TRAIN_SHORT)
    train, test = vectors._holdout(rows)
    model = trees.boosted_regressor(20).fit(train)
    for r in trees.scores_by_round(model, model.transform(test)).collect():
        assert len(r.scores) == 20
        assert r.scores[-1] == pytest.approx(r.prediction, abs=1e-12)
    errors = {r["round"]: r.mean_squared_error for r in vectors.errors_by_round(model, train).collect()}
    assert all(errors[n + 1] <= errors[n] + 1e-12 for n in range(1, 20))


def test_added_reports_add_up(spark):
    from twinlens.plans import documents

    folder = data_dir("sf0.001")
    confusion = documents.document_class_confusion(spark, folder).collect()
    assert sum(r.rows for r in confusion) == documents.classify_documents_holdout(spark, folder).count()
    bins = text_pairs.pair_score_calibration(spark, folder).collect()
    holdout = text_pairs.pair_forest_score_holdout(spark, folder).first()
    assert sum(r.rows for r in bins) == holdout.test_rows
    assert all(0 <= r["bin"] <= 9 and 0.0 <= r.duplicate_rate <= 1.0 for r in bins)
