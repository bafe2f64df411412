"""Text-pair jobs: are two questions duplicates?

Clean pairs (label exactly '0' or '1', all fields present) train; scoring
pairs need a test id and both texts.  Each side's text becomes the average
of its words' vectors, the two side vectors are joined left then right, and
a tree learner classifies or scores the pair.  Every fitted piece lives in
one PipelineModel fitted on training rows only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import Word2VecModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlens.functions.keys import key_hash
from twinlens.functions.numbers import java_double_string
from twinlens.functions.text import remove_stop_words, tokenize
from twinlens.functions.vectors import VECTOR_SEPARATOR
from twinlens.operators import cleaning, trees
from twinlens.operators.splitting import train_test
from twinlens.operators.text_pair_models import PairFeatureSettings, fit_pair_pipeline, fit_pair_pipelines, learner_of
from twinlens.operators.vector_lines import SCORE_SHORT, TRAIN_SHORT
from twinlens.operators.word_vectors import embed, fit_word_vectors, word_table
from twinlens.plans.pairs import preprocessed_corpus
from twinlens.sources.lines import store_predictions
from twinlens.sources.models import load_word_vectors, save_model
from twinlens.sources.tables import claim_dir, ensure_checkpoint_dir, fresh_dir, read_table

def label_target():
    """Target 1.0 for label '1', 0.0 for '0', whatever the majority."""
    return (F.col("label") == "1").cast("double")


def training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean labelled pairs with target y = 1.0 for '1'."""
    pairs = cleaning.clean_labelled_pairs(read_table(spark, data_dir, "question_pairs"))
    return pairs.select("id", "text1", "text2", "label", label_target().alias("y"))


def scoring_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_request_pairs(read_table(spark, data_dir, "pair_requests"))


def _class_accuracy(scored: DataFrame) -> DataFrame:
    correct = (F.col("prediction") == F.col("y")).cast("long")
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"), F.coalesce(F.sum(correct), F.lit(0)).cast("long").alias("correct")
    ).select(
        "test_rows",
        "correct",
        (F.try_divide("correct", "test_rows")).alias("accuracy"),
        (F.lit(1.0) - F.try_divide("correct", "test_rows")).alias("test_error"),
    )


def _save_node_table(spark: SparkSession, model, name: str) -> None:
    """Write the fitted trees as a node table into a new shared folder."""
    trees.node_table(spark, model).write.mode("errorifexists").parquet(fresh_dir(spark, f"{name}-nodes"))


def _decoded(col: str = "prediction"):
    return F.when(F.col(col) == 1.0, "1").otherwise("0")


# ------------------------------------------------------------- holdout jobs
def pair_tree_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decision tree on 3-wide per-side vectors of given token lists."""
    pairs = cleaning.clean_token_pairs(read_table(spark, data_dir, "token_pairs")).select(
        "pair_id", "tokens1", "tokens2", label_target().alias("y")
    )
    train, test = train_test(pairs, "pair_id", 0.7)
    settings = PairFeatureSettings(width=3, max_categories=4, tokenize=False)
    model = fit_pair_pipeline(train, settings, trees.tree_classifier(features="indexed"))
    _save_node_table(spark, learner_of(model), "pair-tree")
    return _class_accuracy(model.transform(test)).select("test_rows", "correct", "accuracy", "test_error")


def pair_boosted_holdout(spark: SparkSession, data_dir: str, rounds: int = 100) -> DataFrame:
    ensure_checkpoint_dir(spark)
    train, test = train_test(training_pairs(spark, data_dir), "id", 0.7)
    settings = PairFeatureSettings(width=3, max_categories=4)
    model = fit_pair_pipeline(train, settings, trees.boosted_classifier(rounds, features="indexed"))
    _save_node_table(spark, learner_of(model), "pair-boosted")
    return _class_accuracy(model.transform(test))


def pair_forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = train_test(training_pairs(spark, data_dir), "id", 0.9)
    settings = PairFeatureSettings(width=10, max_categories=20, stop_words=True)
    learner = trees.forest_classifier(100, features="indexed", subsample=0.5)
    model = fit_pair_pipeline(train, settings, learner)
    _save_node_table(spark, learner_of(model), "pair-forest")
    return _class_accuracy(model.transform(test))


def pair_forest_full_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 100-tree forest on every clean pair; return its node table."""
    settings = PairFeatureSettings(width=10, max_categories=4)
    model = fit_pair_pipeline(training_pairs(spark, data_dir), settings, trees.forest_classifier(100, features="indexed"))
    nodes = trees.node_table(spark, learner_of(model))
    return nodes.select(
        "tree_id",
        "node_id",
        "parent_id",
        "is_leaf",
        "feature",
        "threshold",
        _decoded().alias("prediction"),
        F.col("rows").cast("long").alias("rows"),
    )


def tree_debug_text(spark: SparkSession, data_dir: str, rounds: int = 100) -> DataFrame:
    """Every kind of tree model fitted on pairs, in the indented text that Spark
    prints for it: one row per line."""
    ensure_checkpoint_dir(spark)
    train, _ = train_test(training_pairs(spark, data_dir), "id", 0.7)
    settings = PairFeatureSettings(width=3, max_categories=4)
    learners = {
        "decision_tree": trees.tree_classifier(features="indexed"),
        "boosted_trees": trees.boosted_classifier(rounds, features="indexed"),
        "forest_classifier": trees.forest_classifier(100, features="indexed", subsample=0.5),
        "forest_regressor": trees.forest_regressor(100, features="indexed"),
    }
    rows = []
    for name, model in zip(learners, fit_pair_pipelines(train, settings, list(learners.values()))):
        # The text has a bounded number of lines per tree (depth 5).
        for i, line in enumerate(learner_of(model).toDebugString.splitlines()):
            rows.append((name, i, line))
    return spark.createDataFrame(rows, "model string, line_number int, line string")


# ------------------------------------------------------------- scoring jobs
def _per_side_forest(spark, data_dir, learner, train=None):
    settings = PairFeatureSettings(width=200, max_categories=4)
    train = training_pairs(spark, data_dir) if train is None else train
    return fit_pair_pipeline(train, settings, learner)


def pair_forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    model = _per_side_forest(spark, data_dir, trees.forest_classifier(200, features="indexed"))
    _save_node_table(spark, learner_of(model), "pair-forest-predict")
    return model.transform(scoring_pairs(spark, data_dir)).select("test_id", _decoded().alias("prediction"))


def fit_pair_forest_score(spark: SparkSession, data_dir: str):
    return _per_side_forest(spark, data_dir, trees.forest_regressor(100, features="indexed"))


def pair_forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fit_pair_forest_score(spark, data_dir)
    return model.transform(scoring_pairs(spark, data_dir)).select("test_id", F.col("prediction").alias("score"))


def _scored_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-side clean pairs scored by the forest fitted on the training side."""
    train, test = train_test(training_pairs(spark, data_dir), "id", 0.7)
    model = _per_side_forest(spark, data_dir, trees.forest_regressor(100, features="indexed"), train)
    return model.transform(test)


def pair_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out scores cut into ten equal-width bins: rows, duplicates, mean
    score and observed duplicate rate per bin, to check that a score of 0.8
    means about 80%."""
    scored = _scored_holdout(spark, data_dir)
    bin_ = F.least(F.floor(F.col("prediction") * 10), F.lit(9)).cast("int")
    return scored.groupBy(bin_.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("y")).cast("long").alias("duplicates"),
        F.avg("prediction").alias("mean_score"),
        F.avg("y").alias("duplicate_rate"),
    )


def pair_out_of_fold_scores(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Score every labelled pair with a forest that has never seen its fold.

    A pair's fold comes from the hash of its id that also makes the splits, so
    pairs with one id share a fold.  Word vectors and category codes are fitted on
    the other folds, too.  A score that contradicts the label marks a label worth
    checking.  One row per clean pair: id, qid1, qid2, label, fold and score.
    """
    pairs = cleaning.clean_labelled_pairs(read_table(spark, data_dir, "question_pairs"))
    pairs = pairs.withColumn("fold", F.floor(key_hash("id") * folds).cast("int")).withColumn("y", label_target())
    scored = []
    for fold in range(folds):
        others, own = pairs.where(F.col("fold") != fold), pairs.where(F.col("fold") == fold)
        if others.isEmpty() or own.isEmpty():
            continue
        train = others.select("id", "text1", "text2", "label", "y")
        model = _per_side_forest(spark, data_dir, trees.forest_regressor(100, features="indexed"), train)
        scored.append(model.transform(own).select("id", "qid1", "qid2", "label", "fold", F.col("prediction").alias("score")))
    if not scored:
        return pairs.select("id", "qid1", "qid2", "label", "fold", F.lit(None).cast("double").alias("score"))
    return reduce(DataFrame.unionAll, scored)


def pair_forest_score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored_holdout(spark, data_dir)
    correct = ((F.col("prediction") > 0.5) == (F.col("y") == 1.0)).cast("long")
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.coalesce(F.sum(correct), F.lit(0)).cast("long").alias("correct"),
        F.avg((F.col("prediction") - F.col("y")) ** 2).alias("mean_squared_error"),
    ).select("test_rows", "correct", (F.try_divide("correct", "test_rows")).alias("accuracy"), "mean_squared_error")


def pair_score_label_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compatibility scoring: the target is the label's frequency code, 0.0 for
    the more common training label, so the score's direction depends on it."""
    pairs = training_pairs(spark, data_dir)
    counts = {r["label"]: r["n"] for r in pairs.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    common = "1" if counts.get("1", 0) > counts.get("0", 0) else "0"
    high = "0" if common == "1" else "1"
    train = pairs.withColumn("y", (F.col("label") == high).cast("double"))
    model = _per_side_forest(spark, data_dir, trees.forest_regressor(100, features="indexed"), train)
    return model.transform(scoring_pairs(spark, data_dir)).select(
        "test_id", F.col("prediction").alias("score"), F.lit(high).alias("high_label")
    )


# ------------------------------------------------------ corpus word vectors
def fit_corpus_vectors(spark: SparkSession, data_dir: str, size: int = 200) -> Word2VecModel:
    """Shared word vectors on the whole preprocessed corpus."""
    return fit_word_vectors(preprocessed_corpus(spark, data_dir), "tokens", size)


def word_vector_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train corpus word vectors, save the model and the word table; return the table."""
    model = fit_corpus_vectors(spark, data_dir)
    save_model(model, fresh_dir(spark, "corpus-word-vectors"))
    table = word_table(model)
    table.write.mode("errorifexists").parquet(fresh_dir(spark, "corpus-word-table"))
    return table


def embed_pairs(pairs: DataFrame, model: Word2VecModel) -> DataFrame:
    """``pairs`` with vec1 and vec2, the averages of their texts' word vectors, for text1 and text2."""
    kept = [x for x in pairs.columns if x not in ("text1", "text2")]
    tokens = pairs.select(
        *kept, remove_stop_words(tokenize("text1")).alias("tokens1"), remove_stop_words(tokenize("text2")).alias("tokens2")
    )
    return embed(tokens, {"tokens1": "vec1", "tokens2": "vec2"}, model)


def _embed_clean_pairs(spark: SparkSession, data_dir: str, model: Word2VecModel) -> DataFrame:
    pairs = cleaning.clean_labelled_pairs(read_table(spark, data_dir, "question_pairs"))
    return embed_pairs(pairs.select("id", "text1", "text2"), model)


def text_pair_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _embed_clean_pairs(spark, data_dir, fit_corpus_vectors(spark, data_dir))


def word_model_reuse(spark: SparkSession, data_dir: str, saved: str | None = None) -> DataFrame:
    """Embed clean pairs with the corpus word vectors in the folder ``saved``, without training.

    Without a folder, the vectors are trained and saved to a new one first.
    """
    if saved is None:
        saved = fresh_dir(spark, "corpus-word-vectors")
        save_model(fit_corpus_vectors(spark, data_dir), saved)
    return _embed_clean_pairs(spark, data_dir, load_word_vectors(saved))


def vector_text(vector: str) -> Column:
    """A vector as the vector-pair files have it: numbers that read back as they were, two spaces apart."""
    return F.array_join(F.transform(vector, java_double_string), VECTOR_SEPARATOR)


def pair_vector_files(spark: SparkSession, data_dir: str, root: str | None = None, saved: str | None = None) -> DataFrame:
    """Turn question pairs into the text files that the vector jobs read.

    The new folder ``root`` gets the text folders ``train`` and ``score`` (compressed with
    gzip, which Spark reads as it is), laid out as TRAIN_SHORT and SCORE_SHORT, and the table ``left_out`` (file, id, reason) of pairs
    that such a line can't carry: 'separator' if an id holds a comma or line break,
    'header' if one reads as the name of a field.  ``saved`` may name a folder with word
    vectors.  Returns the lines: file, id and line.
    """
    root = root or fresh_dir(spark, "pair-vector-files")
    claim_dir(spark, root)
    model = load_word_vectors(saved) if saved else fit_corpus_vectors(spark, data_dir)
    labelled = cleaning.clean_labelled_pairs(read_table(spark, data_dir, "question_pairs"))
    lines, left_out = [], []
    for file, pairs, keys, label, header in (
        ("train", labelled, ["id", "qid1", "qid2"], ["label"], TRAIN_SHORT.header_marker),
        ("score", scoring_pairs(spark, data_dir), ["test_id"], [], SCORE_SHORT.header_marker),
    ):
        reason = F.when(F.concat(*keys).rlike("[,\\n\\r]"), "separator").when(F.array_contains(F.array(*keys), header), "header")
        pairs = pairs.select(*keys, *label, "text1", "text2", reason.alias("reason"))
        left_out.append(pairs.where("reason is not null").select(F.lit(file).alias("file"), F.col(keys[0]).alias("id"), "reason"))
        line = F.concat_ws(",", *keys, vector_text("vec1"), vector_text("vec2"), *label)
        embedded = embed_pairs(pairs.where("reason is null").drop("reason"), model)
        embedded.select(line).write.text(f"{root}/{file}", compression="gzip")
        # No id holds a comma, so what comes before the first one is the id.
        written = spark.read.text(f"{root}/{file}").select(F.lit(file).alias("file"), F.substring_index("value", ",", 1).alias("id"), "value")
        lines.append(written.withColumnRenamed("value", "line"))
    reduce(DataFrame.unionAll, left_out).write.parquet(f"{root}/left_out")
    return reduce(DataFrame.unionAll, lines)


def pair_side_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate 10-wide vocabularies for left and right texts of training pairs."""
    pairs = cleaning.clean_labelled_pairs(read_table(spark, data_dir, "question_pairs"))
    train, _ = train_test(pairs, "id", 0.9)
    tokens = train.select(
        remove_stop_words(tokenize("text1")).alias("tokens1"),
        remove_stop_words(tokenize("text2")).alias("tokens2"),
    ).persist()
    left_model = fit_word_vectors(tokens, "tokens1", 10)
    right_model = fit_word_vectors(tokens, "tokens2", 10)
    tokens.unpersist()
    left = word_table(left_model).select(F.lit("left").alias("side"), "*")
    right = word_table(right_model).select(F.lit("right").alias("side"), "*")
    return left.unionByName(right)


def pair_corpus_score(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Shared corpus vectors, a 100-tree regression forest on 50% samples, and
    '[test_id,score]' lines for every scoring pair.

    ``root`` receives the word vectors (word-vectors), the fitted pipeline (model),
    scored rows (scores) and text lines (lines); none may exist yet.
    """
    root = root or fresh_dir(spark, "pair-corpus-score")
    vectors = fit_corpus_vectors(spark, data_dir)
    save_model(vectors, f"{root}/word-vectors")
    settings = PairFeatureSettings(width=200, max_categories=20, stop_words=True)
    learner = trees.forest_regressor(100, features="indexed", subsample=0.5)
    model = fit_pair_pipeline(training_pairs(spark, data_dir), settings, learner, shared_vectors=vectors)
    save_model(model, f"{root}/model")
    scored = model.transform(scoring_pairs(spark, data_dir)).select("test_id", F.col("prediction").alias("score"))
    return store_predictions(scored, "test_id", "score", root)


def pair_scoring_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Do ``pair_corpus_score`` and keep all that it makes in the new folder ``root``.

    If the folder exists, the run fails and leaves it as it is.  Besides the outputs
    listed it holds ``word-vectors``, the word model, and ``model``, the forest with its
    fitted feature stages.  Returns the outputs: output, path inside the folder, and
    rows.  The same list is written last, as ``manifest``: a folder without it is unfinished.
    """
    root = root or fresh_dir(spark, "pair-scoring-run")
    claim_dir(spark, root)
    pair_corpus_score(spark, data_dir, root)
    word_table(load_word_vectors(f"{root}/word-vectors")).write.parquet(f"{root}/word-table")
    cleaning.pair_input_rejects(read_table(spark, data_dir, "question_pairs")).write.parquet(f"{root}/training-rejects")
    cleaning.request_pair_rejects(read_table(spark, data_dir, "pair_requests")).write.parquet(f"{root}/request-rejects")
    outputs = {
        "word_vectors": ("word-table", spark.read.parquet),
        "training_rejects": ("training-rejects", spark.read.parquet),
        "request_rejects": ("request-rejects", spark.read.parquet),
        "predictions": ("lines", spark.read.text),
    }
    rows = [(name, path, read(f"{root}/{path}").count()) for name, (path, read) in outputs.items()]
    spark.createDataFrame(rows, "output string, path string, rows bigint").coalesce(1).write.parquet(f"{root}/manifest")
    return spark.read.parquet(f"{root}/manifest")


# ------------------------------------------------------- shared documents
def document_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate-style pairs from the shared documents.

    A document with at least 14 words is paired with itself (windows of
    words 1-12 and 3-14) when doc_id mod 8 < 3, otherwise with the next
    document's words 3-14; the pair is a duplicate only in the first case.
    """
    docs = read_table(spark, data_dir, "documents").where(F.col("text").isNotNull())
    words = docs.select("doc_id", F.split("text", "\\s", -1).alias("w")).where(F.size("w") >= 14)
    left = words.select(
        F.col("doc_id").alias("id"),
        F.when(F.col("doc_id") % 8 < 3, F.col("doc_id")).otherwise(F.col("doc_id") + 1).alias("partner"),
        F.array_join(F.slice("w", 1, 12), " ").alias("text1"),
    )
    right = words.select(F.col("doc_id").alias("partner"), F.array_join(F.slice("w", 3, 12), " ").alias("text2"))
    return left.join(right, "partner").select(
        "id", "text1", "text2", F.when(F.col("id") == F.col("partner"), "1").otherwise("0").alias("label")
    )


def document_text_pair_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = document_pairs(spark, data_dir).withColumn("y", label_target())
    train, test = train_test(pairs, "id", 0.7)
    sentences = train.select(F.explode(F.array("text1", "text2")).alias("t")).select(
        remove_stop_words(tokenize("t")).alias("tokens")
    )
    vectors = fit_word_vectors(sentences, "tokens", 10)
    settings = PairFeatureSettings(width=10, max_categories=None, stop_words=True)
    model = fit_pair_pipeline(train, settings, trees.forest_classifier(100, features="indexed"), shared_vectors=vectors)
    return _class_accuracy(model.transform(test)).select("test_rows", "correct", "accuracy")

