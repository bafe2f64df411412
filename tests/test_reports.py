"""Reports on models and data: intervals, contributions to scores, and what cleaning rules drop."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tests.conftest import data_dir
from twinlens.functions.keys import key_hash
from twinlens.operators import trees
from twinlens.operators.features import training_partitions
from twinlens.operators.intervals import accuracy_intervals
from twinlens.operators.word_vectors import partial_models
from twinlens.plans import documents, pairs


def binomial_quantile(n: int, p: float, q: float) -> int:
    total = 0.0
    for k in range(n + 1):
        total += math.comb(n, k) * p**k * (1 - p) ** (n - k)
        if total >= q - 1e-12:
            return k
    return n


def test_intervals_are_those_of_drawing_the_rows_again(spark):
    cases = [(n, k) for n in (1, 2, 5, 20, 90, 400) for k in sorted({0, 1, n // 3, n // 2, n - 1, n})]
    rows = spark.createDataFrame([(f"{n}/{k}", i < k) for n, k in cases for i in range(n)], "category string, correct boolean")
    found = {x.category: x for x in accuracy_intervals(rows, "category").where("scope = 'category'").collect()}
    assert len(found) == len(cases)
    for n, k in cases:
        x, share = found[f"{n}/{k}"], k / n
        allowed = (1 + 0.3 * math.sqrt(n * share * (1 - share))) / n + 1e-9
        assert (x.test_rows, x.correct, x.accuracy) == (n, k, share)
        assert abs(x.low - binomial_quantile(n, share, 0.025) / n) <= allowed
        assert abs(x.high - binomial_quantile(n, share, 0.975) / n) <= allowed
        assert 0 <= x.low <= share <= x.high <= 1
        assert k not in (0, n) or x.low == x.high == share
    nothing = accuracy_intervals(rows.limit(0), "category").collect()
    assert [tuple(x) for x in nothing] == [("all", "", 0, 0, None, None, None)]


def test_holdout_interval_counts_the_holdout(spark):
    folder = data_dir("odd")
    held = documents.classify_documents_holdout(spark, folder).collect()
    found = {(x.scope, x.category): x for x in documents.document_accuracy_interval(spark, folder).collect()}
    assert found["all", ""].test_rows == len(held)
    assert found["all", ""].correct == sum(x.category == x.predicted for x in held)
    assert {c for scope, c in found if scope == "category"} == {x.category for x in held}


def test_contributions_are_the_steps_down_the_trees(spark):
    made = spark.range(400).select(
        "id", F.array(*[key_hash("id", seed) for seed in range(3)], F.col("id") % 3.0).alias("x")
    ).select("id", "x", array_to_vector("x").alias("features"), (F.col("x")[0] + F.col("x")[3] > 1.2).cast("double").alias("y"))
    forest = trees.forest_regressor(7).fit(made)
    nodes = {(x.tree_id, x.node_id): x for x in trees.raw_nodes(spark, forest).collect()}
    found = trees.score_contributions(spark, forest, made.select("id", "x", "features")).collect()
    assert len(found) == 400
    for row in found:
        parts = [0.0] * 4
        for tree in range(7):
            node = nodes[tree, 0]
            while node.left_child >= 0:
                left = row.x[node.feature] <= node.split_values[0]
                child = nodes[tree, node.left_child if left else node.right_child]
                parts[node.feature] += (child.prediction - node.prediction) / 7
                node = child
        assert row.contributions == pytest.approx(parts, abs=1e-12)
        assert row.base + sum(row.contributions) == pytest.approx(row.score, abs=1e-9)


def test_cleaning_rules_count_what_they_drop(spark, tmp_path):
    folder = data_dir("odd")
    found = {(x.table_name, x.rule): (x.failed, x.failed_alone) for x in pairs.pair_cleaning_rules(spark, folder, f"{tmp_path}/kept").collect()}
    for table, fields in (("question_pairs", ["id", "qid1", "qid2", "text1", "text2", "label"]), ("pair_requests", ["test_id", "text1", "text2"])):
        fails = [
            {f for f in fields if x[f] is None or f == "label" and x[f] not in ("0", "1")}
            for x in spark.read.parquet(f"{folder}/{table}.parquet").collect()
        ]
        for field in fields:
            assert found.pop((table, field)) == (sum(field in x for x in fails), sum({field} == x for x in fails))
        assert spark.read.parquet(f"{tmp_path}/kept/{table}").count() == fails.count(set())
    assert not found
    clean = pairs.clean_labelled_pairs(spark, folder)
    assert spark.read.parquet(f"{tmp_path}/kept/question_pairs").exceptAll(clean).count() == 0
    with pytest.raises(FileExistsError):
        pairs.pair_cleaning_rules(spark, folder, f"{tmp_path}/kept")
    with pytest.raises(ValueError):
        pairs.pair_cleaning_rules(spark, folder, f"{tmp_path}/wrong", names={"pair_requests": ["test_id"]})


def test_an_updated_classifier_decides_as_one_fitted_at_once(spark):
    folder = data_dir("sf0.01")
    rows = [sorted(map(tuple, job(spark, folder).collect())) for job in (documents.document_model_update, documents.classify_documents)]
    assert rows[0] == rows[1]


def test_more_training_rows_give_more_tasks():
    assert [training_partitions(n) for n in (0, 10_000, 1_000_000, 2_000_000, 10**9)] == [8, 8, 20, 40, 20_000]
    assert [partial_models(n) for n in (0, 10_000, 20_000, 80_000, 10**9)] == [1, 1, 2, 3, 317]
