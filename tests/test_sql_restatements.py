"""Each job against the DuckDB statement kept beside it, on two data folders:
a regular scale and the small folder of odd rows (nulls, repeats, dirt)."""

from __future__ import annotations

import pytest

from tests.comparing import assert_same_rows, duckdb_rows
from tests.conftest import data_dir
from twinlens.plans import documents, pairs, vectors

CASES = [
    (pairs.clean_labelled_pairs, pairs.CLEAN_LABELLED_PAIRS_SQL),
    (pairs.pair_input_rejects, pairs.PAIR_INPUT_REJECTS_SQL),
    (pairs.clean_request_pairs, pairs.CLEAN_REQUEST_PAIRS_SQL),
    (pairs.request_pair_rejects, pairs.REQUEST_PAIR_REJECTS_SQL),
    (pairs.clean_token_pairs, pairs.CLEAN_TOKEN_PAIRS_SQL),
    (pairs.split_pairs_train_test, pairs.SPLIT_PAIRS_TRAIN_TEST_SQL),
    (pairs.pair_label_balance, pairs.PAIR_LABEL_BALANCE_SQL),
    (pairs.majority_class_baseline, pairs.MAJORITY_CLASS_BASELINE_SQL),
    (pairs.pair_tokens, pairs.PAIR_TOKENS_SQL),
    (pairs.pair_tokens_without_stop_words, pairs.PAIR_TOKENS_WITHOUT_STOP_WORDS_SQL),
    (pairs.text_pairs_csv_round_trip, pairs.TEXT_PAIRS_CSV_ROUND_TRIP_SQL),
    (pairs.request_pairs_csv_round_trip, pairs.REQUEST_PAIRS_CSV_ROUND_TRIP_SQL),
    (pairs.corpus_tokens, pairs.CORPUS_TOKENS_SQL),
    (pairs.corpus_vocabulary, pairs.CORPUS_VOCABULARY_SQL),
    (documents.clean_labelled_documents, documents.CLEAN_LABELLED_DOCUMENTS_SQL),
    (documents.document_input_rejects, documents.DOCUMENT_INPUT_REJECTS_SQL),
    (documents.document_tokens, documents.DOCUMENT_TOKENS_SQL),
    (documents.document_label_index, documents.DOCUMENT_LABEL_INDEX_SQL),
    (documents.split_documents_train_test, documents.SPLIT_DOCUMENTS_TRAIN_TEST_SQL),
    (documents.label_list_consistency, documents.LABEL_LIST_CONSISTENCY_SQL),
    (documents.naive_bayes_priors, documents.NAIVE_BAYES_PRIORS_SQL),
    (documents.documents_csv_round_trip, documents.DOCUMENTS_CSV_ROUND_TRIP_SQL),
    (documents.hashed_term_counts, documents.HASHED_TERM_COUNTS_SQL),
    (documents.idf_weights, documents.IDF_WEIGHTS_SQL),
    (documents.tfidf_vectors, documents.TFIDF_VECTORS_SQL),
    (documents.naive_bayes_likelihoods, documents.NAIVE_BAYES_LIKELIHOODS_SQL),
    (documents.classify_documents, documents.CLASSIFY_DOCUMENTS_SQL),
    (documents.classify_documents_listed_labels, documents.CLASSIFY_DOCUMENTS_LISTED_LABELS_SQL),
    (documents.document_class_probabilities, documents.DOCUMENT_CLASS_PROBABILITIES_SQL),
    (documents.classify_documents_holdout, documents.CLASSIFY_DOCUMENTS_HOLDOUT_SQL),
    (documents.document_language_holdout, documents.DOCUMENT_LANGUAGE_HOLDOUT_SQL),
    (vectors.parse_vector_train_lines, vectors.PARSE_VECTOR_TRAIN_LINES_SQL),
    (vectors.parse_vector_score_lines, vectors.PARSE_VECTOR_SCORE_LINES_SQL),
    (vectors.parse_vector_train_short, vectors.PARSE_VECTOR_TRAIN_SHORT_SQL),
    (vectors.parse_vector_score_short, vectors.PARSE_VECTOR_SCORE_SHORT_SQL),
    (vectors.vector_line_rejects, vectors.VECTOR_LINE_REJECTS_SQL),
    (vectors.vector_pair_features, vectors.VECTOR_PAIR_FEATURES_SQL),
    (vectors.vector_feature_categories, vectors.VECTOR_FEATURE_CATEGORIES_SQL),
    (vectors.vector_unseen_category_values, vectors.VECTOR_UNSEEN_CATEGORY_VALUES_SQL),
    (vectors.vector_best_stump, vectors.VECTOR_BEST_STUMP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql_restatement(spark, folder, job, sql):
    path = data_dir(folder)
    result = job(spark, path)
    columns = result.columns
    spark_rows = [tuple(r) for r in result.collect()]
    assert_same_rows(spark_rows, duckdb_rows(path, sql, columns))
