"""Document classification jobs: cleaning, hashed TF-IDF and naive Bayes.

Training documents carry a category and pre-segmented text; scoring
documents carry text only.  Tokens are the lower-cased text split at ASCII
whitespace.  The classifier is multinomial naive Bayes on unnormalised
TF-IDF weights over 500,000 hash buckets with smoothed priors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlens.functions.keys import key_hash
from twinlens.functions.text import tokenize
from twinlens.operators import cleaning
from twinlens.operators.intervals import accuracy_intervals
from twinlens.operators.labels import fitted_labels, label_counts
from twinlens.operators.naive_bayes import NaiveBayesModel, hashed_counts, idf_table, prior_table, tfidf_rows
from twinlens.operators.splitting import train_test
from twinlens.plans import sql_restatement as rsql
from twinlens.sources import csv as csv_io
from twinlens.sources.tables import ensure_checkpoint_dir, fresh_dir, read_table


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_docs")


def _unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "unlabelled_docs")


def training_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable labelled documents with their tokens."""
    docs = cleaning.clean_labelled_documents(_labelled(spark, data_dir))
    return docs.withColumn("tokens", tokenize("text"))


def scoring_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = cleaning.scorable_documents(_unlabelled(spark, data_dir))
    return docs.select("doc_id", tokenize("text").alias("tokens"))


def clean_labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_labelled_documents(_labelled(spark, data_dir))


def document_input_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.document_input_rejects(_labelled(spark, data_dir), _unlabelled(spark, data_dir))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = _labelled(spark, data_dir).select("doc_id", "text").unionByName(
        _unlabelled(spark, data_dir).select("doc_id", "text")
    )
    return docs.where(F.col("text").isNotNull()).select("doc_id", tokenize("text").alias("tokens"))


def document_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_counts(clean_labelled_documents(spark, data_dir), "category")


def split_documents_train_test(spark: SparkSession, data_dir: str, train_fraction: float = 0.7) -> DataFrame:
    h = key_hash("doc_id")
    return clean_labelled_documents(spark, data_dir).select(
        "doc_id",
        h.alias("h"),
        F.when(h < F.lit(train_fraction), "train").otherwise("test").alias("side"),
    )


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = hashed_counts(training_documents(spark, data_dir))
    return counts.select("doc_id", F.col("bucket").cast("int").alias("bucket"), "count")


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = training_documents(spark, data_dir)
    return idf_table(hashed_counts(docs), docs.count())


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = training_documents(spark, data_dir)
    counts = hashed_counts(docs)
    return tfidf_rows(counts, idf_table(counts, docs.count()))


def fit_document_model(spark: SparkSession, train: DataFrame, label: str = "category") -> NaiveBayesModel:
    ensure_checkpoint_dir(spark)
    return NaiveBayesModel.fit(train, label=label)


def naive_bayes_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    return prior_table(spark, fitted_labels(clean_labelled_documents(spark, data_dir), "category"))


def naive_bayes_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fit_document_model(spark, training_documents(spark, data_dir))
    return model.likelihood_table()


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all usable labelled documents; predict every scorable one."""
    model = fit_document_model(spark, training_documents(spark, data_dir))
    return model.predict(scoring_documents(spark, data_dir)).select("doc_id", "category")


def save_document_model(spark: SparkSession, data_dir: str, path: str) -> None:
    """Fit the classifier on all usable labelled documents and save it to the new folder ``path``."""
    fit_document_model(spark, training_documents(spark, data_dir)).save(path)


def document_model_reuse(spark: SparkSession, data_dir: str, saved: str | None = None) -> DataFrame:
    """Classify documents with the model in the folder ``saved``; labelled ones aren't read.

    Without a folder, the model is fitted and saved to a new one first.
    """
    if saved is None:
        saved = fresh_dir(spark, "document-model")
        save_document_model(spark, data_dir, saved)
    return NaiveBayesModel.load(spark, saved).predict(scoring_documents(spark, data_dir)).select("doc_id", "category")


def update_document_model(spark: SparkSession, saved: str, docs: DataFrame, path: str) -> None:
    """Add labelled documents with tokens to the model in ``saved``; save the result to the new folder ``path``."""
    ensure_checkpoint_dir(spark)
    NaiveBayesModel.load(spark, saved).updated(docs).save(path)


def document_model_update(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Classify documents with a model that got its training documents in two batches.

    The training side of the labelled documents comes first, the test side is added
    to the saved model later.  ``root`` receives both models (first, updated).
    """
    root = root or fresh_dir(spark, "document-models")
    first, later = train_test(training_documents(spark, data_dir), "doc_id")
    fit_document_model(spark, first).save(f"{root}/first")
    update_document_model(spark, f"{root}/first", later, f"{root}/updated")
    return document_model_reuse(spark, data_dir, f"{root}/updated")


def classify_documents_listed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``classify_documents``, decoding class indexes through ``label_list``."""
    model = fit_document_model(spark, training_documents(spark, data_dir))
    listed = read_table(spark, data_dir, "label_list").select(
        F.col("position").alias("class_index"), F.col("label").alias("category")
    )
    predicted = model.predict(scoring_documents(spark, data_dir)).select("doc_id", "class_index")
    # Spark broadcasts the decode list on its own when it is small.
    return predicted.join(listed, "class_index", "left").select(
        "doc_id", "class_index", "category"
    )


def document_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fit_document_model(spark, training_documents(spark, data_dir))
    return model.probabilities(scoring_documents(spark, data_dir))


def classify_documents_holdout(spark: SparkSession, data_dir: str, train_fraction: float = 0.7) -> DataFrame:
    docs = training_documents(spark, data_dir)
    train, test = train_test(docs, "doc_id", train_fraction)
    model = fit_document_model(spark, train)
    predicted = model.predict(test.select("doc_id", "tokens")).select(
        "doc_id", F.col("category").alias("predicted")
    )
    return test.select("doc_id", "category").join(predicted, "doc_id")


def document_class_confusion(spark: SparkSession, data_dir: str, train_fraction: float = 0.7) -> DataFrame:
    """Count (true category, predicted category) pairs on the held-out
    documents, to see which categories the classifier confuses."""
    holdout = classify_documents_holdout(spark, data_dir, train_fraction)
    return holdout.groupBy("category", "predicted").agg(F.count(F.lit(1)).alias("rows"))


def document_accuracy_interval(spark: SparkSession, data_dir: str, train_fraction: float = 0.7) -> DataFrame:
    """How far the classifier's holdout accuracy can be trusted, overall and for each true category.

    See :func:`twinlens.operators.intervals.accuracy_intervals`.
    """
    holdout = classify_documents_holdout(spark, data_dir, train_fraction)
    correct = F.coalesce(F.col("predicted") == F.col("category"), F.lit(False))
    return accuracy_intervals(holdout.select("category", correct.alias("correct")), "category")


def label_list_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = document_label_index(spark, data_dir).select(
        F.col("idx").alias("position"), F.col("category").alias("fitted_label"), F.col("rows").alias("fitted_rows")
    )
    listed = read_table(spark, data_dir, "label_list").select(
        "position", F.col("label").alias("listed_label")
    )
    return listed.join(fitted, "position", "left").select(
        "position",
        "listed_label",
        "fitted_label",
        "fitted_rows",
        F.coalesce(F.col("listed_label") == F.col("fitted_label"), F.lit(False)).alias("agrees"),
    )


def document_language_holdout(spark: SparkSession, data_dir: str, train_fraction: float = 0.7) -> DataFrame:
    """Language identification on the shared documents, language as category."""
    docs = (
        read_table(spark, data_dir, "documents")
        .where(F.col("text").isNotNull() & F.col("lang").isNotNull())
        .select("doc_id", "lang", tokenize("text").alias("tokens"))
    )
    train, test = train_test(docs, "doc_id", train_fraction)
    model = fit_document_model(spark, train, label="lang")
    predicted = model.predict(test.select("doc_id", "tokens")).select(
        "doc_id", F.col("category").alias("predicted_lang")
    )
    return test.select("doc_id", "lang").join(predicted, "doc_id")


def documents_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write labelled documents as CSV into a new shared folder and read them back."""
    path = fresh_dir(spark, "documents-csv")
    csv_io.write_csv(_labelled(spark, data_dir).select("doc_id", "category", "text"), path)
    return csv_io.read_csv(spark, path, csv_io.LABELLED_DOCUMENT_SCHEMA)


# --------------------------------------------------------- SQL restatements
# DuckDB statements over the input tables (registered as views under their
# names) that state what the jobs above return; tests compare the two.
_DOC_OK = "category IS NOT NULL AND text IS NOT NULL AND category <> 'category'"

CLEAN_LABELLED_DOCUMENTS_SQL = f"SELECT doc_id, category, text FROM labelled_docs WHERE {_DOC_OK}"

DOCUMENT_INPUT_REJECTS_SQL = (
    "SELECT doc_id, 'labelled' AS source, category, CASE WHEN category = 'category' THEN 'header' "
    "WHEN category IS NULL THEN 'missing_category' WHEN text IS NULL THEN 'missing_text' "
    "ELSE 'odd_category' END AS reason FROM labelled_docs "
    "WHERE NOT coalesce(category IN ('0','1','2','3','4','5','6','7','8','9') AND text IS NOT NULL, false) "
    "UNION ALL SELECT doc_id, 'unlabelled', NULL, 'missing_text' FROM unlabelled_docs WHERE text IS NULL"
)

DOCUMENT_TOKENS_SQL = (
    f"SELECT doc_id, {rsql.tokens('text')} AS tokens FROM labelled_docs WHERE text IS NOT NULL "
    f"UNION ALL SELECT doc_id, {rsql.tokens('text')} FROM unlabelled_docs WHERE text IS NOT NULL"
)

DOCUMENT_LABEL_INDEX_SQL = (
    f"SELECT category, CAST(row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS INTEGER) AS idx, "
    f"count(*) AS rows FROM labelled_docs WHERE {_DOC_OK} GROUP BY category"
)

SPLIT_DOCUMENTS_TRAIN_TEST_SQL = (
    f"SELECT doc_id, {rsql.key_hash('doc_id')} AS h, "
    f"CASE WHEN {rsql.key_hash('doc_id')} < 0.7 THEN 'train' ELSE 'test' END AS side "
    f"FROM labelled_docs WHERE {_DOC_OK}"
)

LABEL_LIST_CONSISTENCY_SQL = (
    f"WITH f AS ({DOCUMENT_LABEL_INDEX_SQL}) SELECT l.position, l.label AS listed_label, f.category AS fitted_label, "
    "f.rows AS fitted_rows, coalesce(l.label = f.category, false) AS agrees "
    "FROM label_list l LEFT JOIN f ON f.idx = l.position"
)

NAIVE_BAYES_PRIORS_SQL = (
    f"WITH f AS ({DOCUMENT_LABEL_INDEX_SQL}) SELECT category, idx, rows, "
    "ln((rows + 1.0) / ((SELECT sum(rows) FROM f) + (SELECT count(*) FROM f))) AS log_prior FROM f"
)

DOCUMENTS_CSV_ROUND_TRIP_SQL = (
    "SELECT doc_id, nullif(category, '') AS category, nullif(text, '') AS text FROM labelled_docs"
)

# Hashed TF-IDF naive Bayes, restated from its formulas.
_TRAIN_DOCS = f"SELECT doc_id, category, text FROM labelled_docs WHERE {_DOC_OK}"
_SCORE_DOCS = "SELECT doc_id, text FROM unlabelled_docs WHERE text IS NOT NULL"


def _term_counts_cte(name: str, docs_sql: str) -> str:
    return (
        f"{name}_tok AS (SELECT doc_id, unnest({rsql.tokens('text')}) AS t FROM ({docs_sql})), "
        f"{name} AS (SELECT doc_id, {rsql.term_bucket('t')} AS bucket, count(*) AS count "
        f"FROM {name}_tok GROUP BY ALL)"
    )


def _naive_bayes_scores_sql(train_sql: str, score_sql: str) -> str:
    """CTE chain ending in ``scores(doc_id, category, idx, score)``."""
    return (
        f"WITH train AS ({train_sql}), {_term_counts_cte('tc', 'SELECT doc_id, text FROM train')}, "
        "m AS (SELECT count(*) AS m FROM train), "
        "labels AS (SELECT category, count(*) AS rows, "
        "row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS idx FROM train GROUP BY category), "
        "k AS (SELECT count(*) AS k FROM labels), "
        "idf AS (SELECT bucket, count(*) AS doc_freq, ln((m.m + 1.0) / (count(*) + 1.0)) AS weight "
        "FROM tc, m GROUP BY bucket, m.m), "
        "s AS (SELECT train.category, tc.bucket, sum(tc.count * idf.weight) AS s FROM tc "
        "JOIN train USING (doc_id) JOIN idf USING (bucket) GROUP BY ALL), "
        "t AS (SELECT category, sum(s) AS t FROM s GROUP BY category), "
        f"sd AS ({score_sql}), {_term_counts_cte('sc', 'SELECT doc_id, text FROM sd')}, "
        "x AS (SELECT sc.doc_id, sc.bucket, sc.count * coalesce(idf.weight, ln(m.m + 1.0)) AS x "
        "FROM sc LEFT JOIN idf USING (bucket), m), "
        "contrib AS (SELECT x.doc_id, l.category, sum(x.x * ln((coalesce(s.s, 0) + 1.0) / (coalesce(t.t, 0) + 500000.0))) AS c "
        "FROM x CROSS JOIN labels l LEFT JOIN s ON s.category = l.category AND s.bucket = x.bucket "
        "LEFT JOIN t ON t.category = l.category GROUP BY ALL), "
        "scores AS (SELECT sd.doc_id, l.category, l.idx, "
        "ln((l.rows + 1.0) / (m.m + k.k)) + coalesce(contrib.c, 0) AS score "
        "FROM sd CROSS JOIN labels l CROSS JOIN m CROSS JOIN k "
        "LEFT JOIN contrib ON contrib.doc_id = sd.doc_id AND contrib.category = l.category) "
    )


def _best_class_sql(train_sql: str, score_sql: str) -> str:
    return (
        _naive_bayes_scores_sql(train_sql, score_sql)
        + ", ranked AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, idx) AS r FROM scores) "
        "SELECT doc_id, category, CAST(idx AS INTEGER) AS class_index FROM ranked WHERE r = 1"
    )


def _holdout_sql(base_sql: str, key: str, label: str, predicted: str) -> str:
    train = f"SELECT doc_id, {label} AS category, text FROM ({base_sql}) WHERE {rsql.key_hash(key)} < 0.7"
    test = f"SELECT doc_id, {label} AS truth, text FROM ({base_sql}) WHERE {rsql.key_hash(key)} >= 0.7"
    return (
        f"SELECT b.doc_id, t.truth AS {label}, b.category AS {predicted} FROM ({_best_class_sql(train, test)}) b "
        f"JOIN ({test}) t USING (doc_id)"
    )


HASHED_TERM_COUNTS_SQL = (
    f"WITH {_term_counts_cte('tc', _TRAIN_DOCS)} SELECT doc_id, CAST(bucket AS INTEGER) AS bucket, count FROM tc"
)

IDF_WEIGHTS_SQL = (
    f"WITH {_term_counts_cte('tc', _TRAIN_DOCS)}, m AS (SELECT count(*) AS m FROM ({_TRAIN_DOCS})) "
    "SELECT CAST(bucket AS INTEGER) AS bucket, count(*) AS doc_freq, ln((m.m + 1.0) / (count(*) + 1.0)) AS weight "
    "FROM tc, m GROUP BY bucket, m.m"
)

TFIDF_VECTORS_SQL = (
    f"WITH idf AS ({IDF_WEIGHTS_SQL}), {_term_counts_cte('tc', _TRAIN_DOCS)} "
    "SELECT tc.doc_id, CAST(tc.bucket AS INTEGER) AS bucket, tc.count * idf.weight AS weight "
    "FROM tc JOIN idf ON idf.bucket = tc.bucket"
)

NAIVE_BAYES_LIKELIHOODS_SQL = (
    _naive_bayes_scores_sql(_TRAIN_DOCS, _SCORE_DOCS)
    + "SELECT l.category, CAST(idf.bucket AS INTEGER) AS bucket, coalesce(s.s, 0) AS summed_weight, "
    "ln((coalesce(s.s, 0) + 1.0) / (coalesce(t.t, 0) + 500000.0)) AS log_likelihood "
    "FROM labels l CROSS JOIN idf LEFT JOIN s ON s.category = l.category AND s.bucket = idf.bucket "
    "LEFT JOIN t ON t.category = l.category"
)

CLASSIFY_DOCUMENTS_SQL = f"SELECT doc_id, category FROM ({_best_class_sql(_TRAIN_DOCS, _SCORE_DOCS)})"

CLASSIFY_DOCUMENTS_LISTED_LABELS_SQL = (
    f"SELECT b.doc_id, b.class_index, l.label AS category FROM ({_best_class_sql(_TRAIN_DOCS, _SCORE_DOCS)}) b "
    "LEFT JOIN label_list l ON l.position = b.class_index"
)

DOCUMENT_CLASS_PROBABILITIES_SQL = (
    _naive_bayes_scores_sql(_TRAIN_DOCS, _SCORE_DOCS)
    + ", shifted AS (SELECT doc_id, category, exp(score - max(score) OVER (PARTITION BY doc_id)) AS e FROM scores) "
    "SELECT doc_id, category, e / sum(e) OVER (PARTITION BY doc_id) AS probability FROM shifted"
)

CLASSIFY_DOCUMENTS_HOLDOUT_SQL = _holdout_sql(_TRAIN_DOCS, "doc_id", "category", "predicted")

DOCUMENT_LANGUAGE_HOLDOUT_SQL = _holdout_sql(
    "SELECT doc_id, lang, text FROM documents WHERE text IS NOT NULL AND lang IS NOT NULL",
    "doc_id",
    "lang",
    "predicted_lang",
)
