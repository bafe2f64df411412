"""Vector-pair jobs: parse text lines holding two vectors, train tree models
on the joined vector, and score new lines.

Training lines have a label; only labels '0' and '1' train, with target 1.0
for '1' whatever the majority, so a higher score always means '1'.  Every
model input is parsed with the expected width W of the training file.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlens.functions.keys import key_hash
from twinlens.operators import trees
from twinlens.operators.features import (
    as_vector,
    category_indexer,
    category_table,
    pair_features,
    spread,
    unseen_category_values,
)
from twinlens.operators.splits import best_gini_split, running_counts
from twinlens.operators.splitting import train_test
from twinlens.plans import sql_restatement as rsql
from twinlens.operators.vector_lines import (
    LAYOUTS,
    SCORE_LINES,
    SCORE_SHORT,
    TRAIN_LINES,
    TRAIN_SHORT,
    LineLayout,
    accepted_lines,
    classify_lines,
    most_common_width,
)
from twinlens.sources.lines import prediction_line, store_predictions, write_prediction_lines
from twinlens.sources.models import save_model
from twinlens.sources.storage import stored
from twinlens.sources.tables import ensure_checkpoint_dir, fresh_dir, read_table

FOREST_TREES = 300
BOOSTING_ROUNDS = 100
MAX_CATEGORIES = 20


def _lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, data_dir, table).select("line_id", "line")


def parse_table(spark: SparkSession, data_dir: str, table: str, width: int | None = None) -> DataFrame:
    return accepted_lines(_lines(spark, data_dir, table), LAYOUTS[table], width)


def parse_vector_train_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_table(spark, data_dir, "vector_train_lines")


def parse_vector_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_table(spark, data_dir, "vector_score_lines")


def parse_vector_train_short(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_table(spark, data_dir, "vector_train_short")


def parse_vector_score_short(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_table(spark, data_dir, "vector_score_short")


def vector_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unparseable line of the four vector files with its first failing reason."""
    parts = []
    for table, layout in LAYOUTS.items():
        classified = classify_lines(_lines(spark, data_dir, table), layout)
        parts.append(
            classified.where(F.col("status") == "rejected").select(
                F.lit(table).alias("table_name"), "line_id", "line", "reason"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def training_rows(spark: SparkSession, data_dir: str, table: str, layout: LineLayout) -> tuple[DataFrame, int]:
    """Accepted training lines with label '0' or '1': features array and target y."""
    lines = _lines(spark, data_dir, table)
    width = most_common_width(lines, layout)
    rows = (
        accepted_lines(lines, layout, width)
        .where(F.col("label").isin("0", "1"))
        .withColumn("features", pair_features("vec1", "vec2"))
        .withColumn("y", (F.col("label") == "1").cast("double"))
    )
    return rows, width


def vector_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_vector_train_lines(spark, data_dir).select(
        "line_id", "id", "label", pair_features("vec1", "vec2").alias("features")
    )


def vector_feature_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = vector_pair_features(spark, data_dir).select(as_vector("features").alias("features"))
    model = category_indexer(MAX_CATEGORIES).fit(feats)
    return category_table(spark, model)


def vector_unseen_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = vector_pair_features(spark, data_dir).select(as_vector("features").alias("features"))
    categories = category_table(spark, category_indexer(MAX_CATEGORIES).fit(feats))
    scoring = parse_vector_score_lines(spark, data_dir).select(
        "line_id", "test_id", pair_features("vec1", "vec2").alias("features")
    )
    return unseen_category_values(scoring, categories, ("line_id", "test_id"))


def prediction_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Format '[test_id,p]' lines for accepted scoring lines, p a stand-in score
    from the key hash, and write them as text files into ``out``, which must be new."""
    scored = parse_vector_score_lines(spark, data_dir).select(
        "line_id", "test_id", key_hash("test_id").alias("p")
    )
    write_prediction_lines(scored, "test_id", "p", out or fresh_dir(spark, "prediction-lines"))
    return scored.select("line_id", prediction_line("test_id", "p").alias("line"))


def vector_best_stump(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = training_rows(spark, data_dir, "vector_train_lines", TRAIN_LINES)
    return best_gini_split(rows, "features", F.col("label") == "1")


# --------------------------------------------------------------------- models
def _holdout(rows: DataFrame, key: str = "id", train_fraction: float = 0.7):
    train, test = train_test(rows.withColumn("features", as_vector("features")), key, train_fraction)
    # The tree learners cache their own binned copy of the training rows.
    return spread(train.select("features", "y")), test


def _accuracy(scored: DataFrame, predicted_one, *more) -> DataFrame:
    correct = (predicted_one == (F.col("y") == 1.0)).cast("long")
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.coalesce(F.sum(correct), F.lit(0)).cast("long").alias("correct"),
        *more,
    ).withColumn("accuracy", F.try_divide("correct", "test_rows"))


def vector_tree_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = training_rows(spark, data_dir, "vector_train_lines", TRAIN_LINES)
    train, test = _holdout(rows)
    model = trees.tree_classifier().fit(train)
    return _accuracy(model.transform(test), F.col("prediction") == 1.0)


def vector_tree_node_table(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = training_rows(spark, data_dir, "vector_train_lines", TRAIN_LINES)
    train, _ = _holdout(rows)
    model = trees.tree_classifier().fit(train)
    nodes = trees.node_table(spark, model)
    return nodes.select(
        "node_id",
        "parent_id",
        "is_left",
        "is_leaf",
        F.col("feature").alias("slot"),
        "threshold",
        F.when(F.col("prediction") == 1.0, "1").otherwise("0").alias("prediction"),
        F.col("rows").cast("long").alias("rows"),
        F.col("impurity_stats")[1].cast("long").alias("positives"),
        "impurity",
    )


def vector_forest_classifier_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = training_rows(spark, data_dir, "vector_train_lines", TRAIN_LINES)
    train, test = _holdout(rows)
    model = trees.forest_classifier(100).fit(train)
    return _accuracy(model.transform(test), F.col("prediction") == 1.0)


def vector_boosted_classifier_holdout(spark: SparkSession, data_dir: str, rounds: int = BOOSTING_ROUNDS) -> DataFrame:
    ensure_checkpoint_dir(spark)
    rows, _ = training_rows(spark, data_dir, "vector_train_short", TRAIN_SHORT)
    train, test = _holdout(rows)
    model = trees.boosted_classifier(rounds).fit(train)
    return _accuracy(model.transform(test), F.col("prediction") == 1.0)


def forest_score_pipeline(num_trees: int = FOREST_TREES) -> Pipeline:
    return Pipeline(
        stages=[
            category_indexer(MAX_CATEGORIES, "features", "indexed"),
            trees.forest_regressor(num_trees, features="indexed"),
        ]
    )


def boosted_score_pipeline(rounds: int = BOOSTING_ROUNDS) -> Pipeline:
    return Pipeline(
        stages=[
            category_indexer(MAX_CATEGORIES, "features", "indexed"),
            trees.boosted_regressor(rounds, features="indexed"),
        ]
    )


def fit_vector_forest(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, int]:
    rows, width = training_rows(spark, data_dir, "vector_train_lines", TRAIN_LINES)
    train = spread(rows.select(as_vector("features").alias("features"), "y")).persist()
    model = forest_score_pipeline().fit(train)
    train.unpersist()
    return model, width


def scoring_rows(spark: SparkSession, data_dir: str, table: str, layout: LineLayout, width: int) -> DataFrame:
    return accepted_lines(_lines(spark, data_dir, table), layout, width).select(
        "line_id", F.col("test_id").alias("id"), as_vector(pair_features("vec1", "vec2")).alias("features")
    )


def input_drift(trained: DataFrame, scored: DataFrame) -> DataFrame:
    """How far the values of each slot differ between two tables of ``features`` arrays.

    ``distance`` is the largest difference between the shares of values up to any
    number, ``outside_share`` the share of scored values beyond all trained ones.
    Both are exact, and null if nothing is scored; nothing trained gives no rows.
    """
    sides = [x.select(F.posexplode("features").alias("slot", "value"), F.lit(n).alias("side")) for n, x in enumerate((trained, scored))]
    cells = sides[0].unionAll(sides[1]).groupBy("slot", "value").agg(F.count_if(F.col("side") == 0).alias("trained"), F.count_if(F.col("side") == 1).alias("scored"))
    cells = stored(cells, "slot-values")
    totals = cells.groupBy("slot").agg(F.sum("trained").alias("all_trained"), F.sum("scored").alias("all_scored"))
    beyond = F.expr("trained = 0 and cum_trained in (0, all_trained)")
    # One row for each slot: as many as two vectors have elements.
    return (
        running_counts(cells, "slot", "value", ("trained", "scored"))
        .join(F.broadcast(totals.where("all_trained > 0")), "slot")
        .groupBy("slot")
        .agg(
            F.max(F.abs(F.col("cum_trained") / F.col("all_trained") - F.try_divide("cum_scored", "all_scored"))).alias("distance"),
            F.try_divide(F.sum(F.when(beyond, F.col("scored")).otherwise(0)), F.max("all_scored")).alias("outside_share"),
        )
    )


def vector_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lines to score with those that the forest learns from, element by element.

    A large distance or outside_share marks an element whose values the model
    hardly knows.  One row per slot.
    """
    trained, width = training_rows(spark, data_dir, "vector_train_lines", TRAIN_LINES)
    scored = accepted_lines(_lines(spark, data_dir, "vector_score_lines"), SCORE_LINES, width)
    return input_drift(trained, scored.select(pair_features("vec1", "vec2").alias("features")))


def _quarantine(spark: SparkSession, data_dir: str, table: str, layout: LineLayout, width: int, out: str) -> None:
    rejects = classify_lines(_lines(spark, data_dir, table), layout, width).where(
        F.col("status") == "rejected"
    )
    rejects.select("line_id", "line", "reason").write.mode("errorifexists").parquet(out)


def vector_forest_score(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Train the 300-tree regression forest and score every accepted scoring line.

    ``root`` receives the fitted pipeline (model), rejected scoring lines (rejects),
    scored rows (scores) and '[id,score]' text lines (lines); none may exist yet.
    """
    root = root or fresh_dir(spark, "vector-forest")
    model, width = fit_vector_forest(spark, data_dir)
    save_model(model, f"{root}/model")
    _quarantine(spark, data_dir, "vector_score_lines", SCORE_LINES, width, f"{root}/rejects")
    scored = model.transform(scoring_rows(spark, data_dir, "vector_score_lines", SCORE_LINES, width)).select(
        "id", F.col("prediction").alias("score")
    )
    return store_predictions(scored, "id", "score", root)


def vector_boosted_score(
    spark: SparkSession, data_dir: str, root: str | None = None, rounds: int = BOOSTING_ROUNDS
) -> DataFrame:
    """As :func:`vector_forest_score`, with boosted trees on the short vectors."""
    ensure_checkpoint_dir(spark)
    root = root or fresh_dir(spark, "vector-boosted")
    rows, width = training_rows(spark, data_dir, "vector_train_short", TRAIN_SHORT)
    train = spread(rows.select(as_vector("features").alias("features"), "y")).persist()
    model = boosted_score_pipeline(rounds).fit(train)
    train.unpersist()
    save_model(model, f"{root}/model")
    _quarantine(spark, data_dir, "vector_score_short", SCORE_SHORT, width, f"{root}/rejects")
    scored = model.transform(scoring_rows(spark, data_dir, "vector_score_short", SCORE_SHORT, width)).select(
        "id", F.col("prediction").alias("score")
    )
    return store_predictions(scored, "id", "score", root)


def vector_forest_score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = training_rows(spark, data_dir, "vector_train_lines", TRAIN_LINES)
    train, test = _holdout(rows)
    model = forest_score_pipeline().fit(train)
    squared_error = F.avg((F.col("prediction") - F.col("y")) ** 2).alias("mean_squared_error")
    return _accuracy(model.transform(test), F.col("prediction") > 0.5, squared_error).select(
        "test_rows", "correct", "accuracy", "mean_squared_error"
    )


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with the fitted forest and with a saved-then-loaded copy, side by side."""
    model, width = fit_vector_forest(spark, data_dir)
    path = fresh_dir(spark, "vector-forest")
    save_model(model, path)
    reloaded = PipelineModel.load(path)
    first = model.transform(scoring_rows(spark, data_dir, "vector_score_lines", SCORE_LINES, width)).select(
        "line_id", "id", "features", F.col("prediction").alias("score")
    )
    return reloaded.transform(first).select(
        "line_id", "id", "score", F.col("prediction").alias("reloaded_score")
    )


def errors_by_round(model, rows: DataFrame) -> DataFrame:
    """Error rate and squared error of a boosted regressor on ``rows`` after each round."""
    # Checkpointed so that the trees read stored vectors instead of parsing lines again.
    scored = trees.scores_by_round(model, rows.select("features", "y").checkpoint())
    per_round = scored.select("y", F.posexplode("scores").alias("r", "score"))
    return per_round.groupBy((F.col("r") + 1).cast("int").alias("round")).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(((F.col("score") > 0.5) != (F.col("y") == 1.0)).cast("double")).alias("test_error"),
        F.avg((F.col("score") - F.col("y")) ** 2).alias("mean_squared_error"),
    )


def boosted_rounds_error_curve(spark: SparkSession, data_dir: str, rounds: int = BOOSTING_ROUNDS) -> DataFrame:
    """Holdout error and squared error of the boosted regressor after each round."""
    ensure_checkpoint_dir(spark)
    rows, _ = training_rows(spark, data_dir, "vector_train_short", TRAIN_SHORT)
    train, test = _holdout(rows)
    return errors_by_round(trees.boosted_regressor(rounds).fit(train), test)


def vector_forest_slot_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each element of the joined vector adds to the splits of the vector forest.

    One row per slot; the importances sum to 1, or are all 0 if no tree splits.
    """
    model, _ = fit_vector_forest(spark, data_dir)
    shares = model.stages[-1].featureImportances.toArray()
    return spark.createDataFrame([(i, float(share)) for i, share in enumerate(shares)], "slot int, importance double")


def vector_score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much did each element of a scored line's vectors raise or lower its score?"""
    model, width = fit_vector_forest(spark, data_dir)
    indexer, forest = model.stages
    lines = indexer.transform(scoring_rows(spark, data_dir, "vector_score_lines", SCORE_LINES, width))
    return trees.score_contributions(spark, forest, lines).select("line_id", "id", "score", "base", "contributions")


def checked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(vec_id, embedding, reason): why an embedding can't stand in a pair, null if it can.

    A model needs vectors of one width, the table's most common, without null or
    NaN elements.
    """
    emb = read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding")
    )
    widths = emb.where(F.col("embedding").isNotNull()).groupBy(F.size("embedding").alias("w")).count()
    common = widths.orderBy(F.col("count").desc(), "w").first()
    reason = (
        F.when(F.col("embedding").isNull(), "missing")
        .when(F.size("embedding") != (common["w"] if common else 0), "width")
        .when(F.exists("embedding", lambda x: x.isNull() | F.isnan(x)), "bad_number")
    )
    return emb.withColumn("reason", reason)


def embedding_pair_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings that ``embedding_pair_forest_score`` can't pair, each with the reason."""
    return checked_embeddings(spark, data_dir).where(F.col("reason").isNotNull()).select("vec_id", "reason")


def embedding_pair_forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of consecutive shared embeddings with a synthetic label, scored by a
    300-tree regression forest on a key split.

    Pairs need two usable embeddings; ``embedding_pair_rejects`` lists the others.
    """
    emb = checked_embeddings(spark, data_dir).where(F.col("reason").isNull())
    left = emb.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vec1"))
    right = emb.select((F.col("vec_id") - 1).alias("id"), F.col("embedding").alias("vec2"))
    pairs = left.join(right, "id").select(
        "id",
        pair_features("vec1", "vec2").alias("features"),
        F.when(F.get("vec1", 1) + F.get("vec2", 1) > 0.05, "1").otherwise("0").alias("label"),
    ).withColumn("y", (F.col("label") == "1").cast("double"))
    train, test = _holdout(pairs)
    model = forest_score_pipeline().fit(train)
    return model.transform(test).select("id", "label", F.col("prediction").alias("score"))


# --------------------------------------------------------- SQL restatements
# DuckDB statements over the input tables (registered as views under their
# names) that state what the jobs above return; tests compare the two.
def _classified(table: str, width_table: str | None = None) -> str:
    layout = LAYOUTS[table]
    return rsql.classified_vector_lines(table, layout.fields, layout.header_marker, width_table)


def _parse_sql(table: str) -> str:
    cols = ", ".join(LAYOUTS[table].fields)
    return f"SELECT line_id, {cols} FROM ({_classified(table)}) WHERE reason IS NULL"


PARSE_VECTOR_TRAIN_LINES_SQL = _parse_sql("vector_train_lines")
PARSE_VECTOR_SCORE_LINES_SQL = _parse_sql("vector_score_lines")
PARSE_VECTOR_TRAIN_SHORT_SQL = _parse_sql("vector_train_short")
PARSE_VECTOR_SCORE_SHORT_SQL = _parse_sql("vector_score_short")

VECTOR_LINE_REJECTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, line_id, line, reason FROM ({_classified(t)}) WHERE reason IS NOT NULL"
    for t in LAYOUTS
)

VECTOR_PAIR_FEATURES_SQL = (
    f"SELECT line_id, id, label, list_concat(vec1, vec2) AS features FROM ({PARSE_VECTOR_TRAIN_LINES_SQL})"
)

_CELLS = (
    f"SELECT line_id, generate_subscripts(features, 1) - 1 AS slot, unnest(features) AS value, label "
    f"FROM ({VECTOR_PAIR_FEATURES_SQL})"
)

VECTOR_FEATURE_CATEGORIES_SQL = (
    f"WITH c AS ({_CELLS}), d AS (SELECT DISTINCT slot, value FROM c), "
    "k AS (SELECT slot FROM d GROUP BY slot HAVING count(*) <= 20), "
    "z AS (SELECT slot, bool_or(value = 0.0) AS has_zero FROM d GROUP BY slot) "
    "SELECT CAST(d.slot AS INTEGER) AS slot, d.value, CAST(CASE WHEN d.value = 0.0 THEN 0 ELSE "
    "row_number() OVER (PARTITION BY d.slot, d.value = 0.0 ORDER BY d.value) - 1 + CASE WHEN z.has_zero THEN 1 ELSE 0 END "
    "END AS INTEGER) AS code FROM d JOIN k USING (slot) JOIN z USING (slot)"
)

VECTOR_UNSEEN_CATEGORY_VALUES_SQL = (
    f"WITH cat AS ({VECTOR_FEATURE_CATEGORIES_SQL}), "
    f"s AS (SELECT line_id, test_id, generate_subscripts(list_concat(vec1, vec2), 1) - 1 AS slot, "
    f"unnest(list_concat(vec1, vec2)) AS value FROM ({PARSE_VECTOR_SCORE_LINES_SQL})) "
    "SELECT line_id, test_id, CAST(slot AS INTEGER) AS slot, value FROM s "
    "WHERE slot IN (SELECT slot FROM cat) AND NOT EXISTS "
    "(SELECT 1 FROM cat WHERE cat.slot = s.slot AND cat.value = s.value)"
)

VECTOR_BEST_STUMP_SQL = (
    f"WITH c AS ({_CELLS} WHERE label IN ('0', '1')), "
    "tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = '1') AS p FROM c WHERE slot = 0), "
    "v AS (SELECT slot, value, count(*) AS n, count(*) FILTER (WHERE label = '1') AS p FROM c GROUP BY 1, 2), "
    "r AS (SELECT slot, value, lead(value) OVER (PARTITION BY slot ORDER BY value) AS nxt, "
    "sum(n) OVER (PARTITION BY slot ORDER BY value) AS nl, sum(p) OVER (PARTITION BY slot ORDER BY value) AS pl FROM v), "
    "g AS (SELECT r.slot, (r.value + r.nxt) / 2 AS threshold, r.nl, r.pl, tot.n - r.nl AS nr, tot.p - r.pl AS pr, "
    "tot.n AS n, tot.p AS p FROM r, tot WHERE r.nxt IS NOT NULL) "
    "SELECT CAST(slot AS INTEGER) AS slot, threshold, "
    "(1 - power((n - p) / n, 2) - power(p / n, 2)) - (nl * (1 - power((nl - pl) / nl, 2) - power(pl / nl, 2)) "
    "+ nr * (1 - power((nr - pr) / nr, 2) - power(pr / nr, 2))) / n AS gain, "
    "CAST(nl AS BIGINT) AS left_rows, CAST(pl AS BIGINT) AS left_positives, "
    "CAST(nr AS BIGINT) AS right_rows, CAST(pr AS BIGINT) AS right_positives "
    "FROM g ORDER BY (pl * n - p * nl) * (pl * n - p * nl) / (nl * nr) DESC, slot, threshold LIMIT 1"
)
