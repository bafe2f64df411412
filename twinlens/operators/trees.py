"""Tree ensembles: training presets, node tables and scores after each boosting round.

Training uses Spark's distributed tree learners (histogram split search,
one pass over the data per tree level).  A fitted model is described as a
node table by saving it to the shared folder and reading the node records
back with Spark.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlens.sources.tables import fresh_dir

SEED = 42
MAX_DEPTH = 5


def tree_classifier(features="features", label="y", max_depth=MAX_DEPTH, seed=SEED):
    return DecisionTreeClassifier(
        featuresCol=features, labelCol=label, maxDepth=max_depth, impurity="gini", seed=seed
    )


def forest_classifier(num_trees, features="features", label="y", subsample=1.0, max_depth=MAX_DEPTH, seed=SEED):
    return RandomForestClassifier(
        featuresCol=features,
        labelCol=label,
        numTrees=num_trees,
        subsamplingRate=subsample,
        maxDepth=max_depth,
        impurity="gini",
        featureSubsetStrategy="auto",
        seed=seed,
    )


def forest_regressor(num_trees, features="features", label="y", subsample=1.0, max_depth=MAX_DEPTH, seed=SEED):
    return RandomForestRegressor(
        featuresCol=features,
        labelCol=label,
        numTrees=num_trees,
        subsamplingRate=subsample,
        maxDepth=max_depth,
        featureSubsetStrategy="auto",
        seed=seed,
    )


def boosted_classifier(rounds, features="features", label="y", max_depth=MAX_DEPTH, step=0.1, seed=SEED):
    return GBTClassifier(
        featuresCol=features,
        labelCol=label,
        maxIter=rounds,
        maxDepth=max_depth,
        stepSize=step,
        lossType="logistic",
        seed=seed,
        checkpointInterval=10,
    )


def boosted_regressor(rounds, features="features", label="y", max_depth=MAX_DEPTH, step=0.1, seed=SEED):
    return GBTRegressor(
        featuresCol=features,
        labelCol=label,
        maxIter=rounds,
        maxDepth=max_depth,
        stepSize=step,
        lossType="squared",
        seed=seed,
        checkpointInterval=10,
    )


def raw_nodes(spark: SparkSession, model) -> DataFrame:
    """The model's node records, saved to a new shared folder and read back.

    Columns: tree_id, node_id, left_child, right_child, prediction,
    impurity, impurity_stats, raw_count, gain, feature, split_values,
    num_categories.  ``split_values`` is the threshold for a continuous
    split and the left-going categories for a categorical one.
    """
    path = fresh_dir(spark, "tree-model")
    model.write().save(path)
    data = spark.read.parquet(f"{path}/data")
    if "treeID" in data.columns:
        data = data.select(F.col("treeID").alias("tree_id"), "nodeData.*")
    else:
        data = data.select(F.lit(0).alias("tree_id"), "*")
    return data.select(
        F.col("tree_id").cast("int").alias("tree_id"),
        F.col("id").cast("int").alias("node_id"),
        F.col("leftChild").cast("int").alias("left_child"),
        F.col("rightChild").cast("int").alias("right_child"),
        "prediction",
        "impurity",
        F.col("impurityStats").alias("impurity_stats"),
        F.col("rawCount").alias("raw_count"),
        "gain",
        F.col("split.featureIndex").cast("int").alias("feature"),
        F.col("split.leftCategoriesOrThreshold").alias("split_values"),
        F.col("split.numCategories").cast("int").alias("num_categories"),
    )


def node_table(spark: SparkSession, model) -> DataFrame:
    """One row per node with its parent, side, split and training counts.

    Columns: tree_id, node_id, parent_id, is_left, is_leaf, feature,
    threshold (null for leaves and categorical splits), left_categories,
    prediction (class index or regression value), rows, impurity,
    impurity_stats.
    """
    nodes = raw_nodes(spark, model)
    is_leaf = F.col("left_child") < 0
    links = nodes.where(~is_leaf).select(
        "tree_id",
        F.posexplode(F.array("left_child", "right_child")).alias("pos", "child"),
        F.col("node_id").alias("parent_id"),
    ).select(
        "tree_id",
        F.col("child").alias("node_id"),
        "parent_id",
        (F.col("pos") == 0).alias("is_left"),
    )
    continuous = F.col("num_categories") < 0
    return nodes.join(links, ["tree_id", "node_id"], "left").select(
        "tree_id",
        "node_id",
        "parent_id",
        "is_left",
        is_leaf.alias("is_leaf"),
        F.when(~is_leaf, F.col("feature")).alias("feature"),
        F.when(~is_leaf & continuous, F.col("split_values")[0]).alias("threshold"),
        F.when(~is_leaf & ~continuous, F.col("split_values")).alias("left_categories"),
        "prediction",
        F.col("raw_count").alias("rows"),
        "impurity",
        "impurity_stats",
    )


def leaf_parts(spark: SparkSession, forest) -> tuple[float, list[np.ndarray]]:
    """What each slot adds to a regression forest's score on the way to each leaf.

    Returns the mean value of the roots and, for each tree, a matrix with one row
    per leaf, left to right, and one column per slot.  A split adds the difference
    between the chosen child's value and the node's own to the slot that it tests.
    Only the model's nodes come to the driver.
    """
    columns = ("tree_id", "node_id", "left_child", "right_child", "prediction", "feature")
    nodes = {(x.tree_id, x.node_id): x for x in raw_nodes(spark, forest).select(*columns).collect()}
    width, count, roots, parts = forest.numFeatures, forest.getNumTrees, [], []
    for tree in range(count):
        leaves, ahead = [], [(nodes[tree, 0], np.zeros(width))]
        roots.append(nodes[tree, 0].prediction)
        while ahead:
            node, added = ahead.pop()
            if node.left_child < 0:
                leaves.append(added / count)
                continue
            for child in (nodes[tree, node.right_child], nodes[tree, node.left_child]):
                more = added.copy()
                more[node.feature] += child.prediction - node.prediction
                ahead.append((child, more))
        parts.append(np.stack(leaves))
    return float(np.mean(roots)), parts


def score_contributions(spark: SparkSession, forest, rows: DataFrame) -> DataFrame:
    """Score ``rows`` with a regression forest and add ``base`` and ``contributions``.

    The base, the same for all rows, and the contributions, one per slot of the
    feature vector, add up to the score.
    """
    base, parts = leaf_parts(spark, forest)

    @F.pandas_udf("array<double>")
    def added(leaves: pd.Series) -> pd.Series:
        reached = np.stack(leaves.to_numpy()).astype(int) if len(leaves) else np.zeros((0, len(parts)), dtype=int)
        return pd.Series(list(sum(part[reached[:, tree]] for tree, part in enumerate(parts))))

    scored = forest.copy().setLeafCol("_leaves").transform(rows)
    return scored.select(
        *rows.columns,
        F.col(forest.getPredictionCol()).alias("score"),
        F.lit(base).alias("base"),
        added(vector_to_array("_leaves")).alias("contributions"),
    )


def scores_by_round(model, rows: DataFrame, out: str = "scores") -> DataFrame:
    """Add ``out``: the boosted model's score after its first tree, after two, and so on."""
    columns, weighted = rows.columns, []
    for i, (tree, weight) in enumerate(zip(model.trees, model.treeWeights)):
        rows = tree.setPredictionCol(f"_tree{i}").transform(rows)
        weighted.append(F.col(f"_tree{i}") * float(weight))
    sums = F.aggregate(
        F.array(*weighted),
        F.array().cast("array<double>"),
        lambda done, x: F.array_append(done, x + F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0.0))),
    )
    return rows.select(*columns, sums.alias(out))
