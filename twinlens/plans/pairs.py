"""Question-pair preparation jobs: cleaning, reject lists, key splits,
tokens, class balance, length statistics and CSV round trips; plus the
word-vector corpus statistics.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinlens.functions.text import remove_stop_words, split_on_space, tokenize
from twinlens.operators import cleaning
from twinlens.plans import sql_restatement as rsql
from twinlens.operators.splitting import key_sides, with_side
from twinlens.sources import csv as csv_io
from twinlens.sources.tables import claim_dir, fresh_dir, read_table

HOLDOUT_FRACTION = 0.7
FOREST_HOLDOUT_FRACTION = 0.9


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "question_pairs")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pair_requests")


def clean_labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_labelled_pairs(_pairs(spark, data_dir))


def pair_input_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.pair_input_rejects(_pairs(spark, data_dir))


def clean_request_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_request_pairs(_requests(spark, data_dir))


def request_pair_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.request_pair_rejects(_requests(spark, data_dir))


def clean_token_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_token_pairs(read_table(spark, data_dir, "token_pairs"))


def split_pairs_train_test(
    spark: SparkSession, data_dir: str, train_fraction: float = HOLDOUT_FRACTION
) -> DataFrame:
    return key_sides(clean_labelled_pairs(spark, data_dir), "id", train_fraction)


def pair_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    sided = with_side(clean_labelled_pairs(spark, data_dir), "id", HOLDOUT_FRACTION)
    counts = sided.groupBy("side", "label").agg(F.count(F.lit(1)).alias("rows"))
    # At most two labels per side after cleaning.
    per_side = Window.partitionBy("side")
    return counts.select("side", "label", "rows", (F.col("rows") / F.sum("rows").over(per_side)).alias("share"))


#: Names by position and one condition per column for each question table.
QUESTION_RULES = {
    "question_pairs": {
        **{field: f"{field} IS NOT NULL" for field in cleaning.PAIR_FIELDS},
        "label": "label IN ('0', '1')",
    },
    "pair_requests": {field: f"{field} IS NOT NULL" for field in cleaning.REQUEST_FIELDS},
}


def pair_cleaning_rules(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    names: dict[str, list[str]] | None = None,
    rules: dict[str, dict[str, str]] | None = None,
) -> DataFrame:
    """Clean question tables by the caller's column names and SQL conditions.

    ``names`` lists each table's columns by position, ``rules`` its conditions by
    name; by default every column must be present and a label be '0' or '1'.  A row
    is kept if all conditions of its table are true.  The new folder ``root`` gets
    the kept rows of each table under its name.  Returns table_name, rule, failed
    and failed_alone: rows that a rule drops, and those that no other would drop.
    """
    root, rules = root or fresh_dir(spark, "clean-questions"), rules or QUESTION_RULES
    claim_dir(spark, root)
    reports = []
    for table, conditions in rules.items():
        listed = (names or {}).get(table) or list(QUESTION_RULES[table])
        rows = cleaning.name_columns(read_table(spark, data_dir, table), listed)
        kept = cleaning.clean_with_sql(rows, " AND ".join(f"({x})" for x in conditions.values()))
        kept.write.mode("errorifexists").parquet(f"{root}/{table}")
        reports.append(cleaning.rule_failures(rows, conditions).select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)


def majority_class_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of always predicting the training side's majority label."""
    sided = with_side(clean_labelled_pairs(spark, data_dir), "id", HOLDOUT_FRACTION)
    is_train = F.col("side") == "train"

    def n(cond):
        return F.coalesce(F.sum(cond.cast("long")), F.lit(0))

    totals = sided.agg(
        n(is_train & (F.col("label") == "0")).alias("train0"),
        n(is_train & (F.col("label") == "1")).alias("train1"),
        n(~is_train & (F.col("label") == "0")).alias("test0"),
        n(~is_train & (F.col("label") == "1")).alias("test1"),
    )
    majority = F.when(F.col("train1") > F.col("train0"), "1").otherwise("0")
    test_rows = F.col("test0") + F.col("test1")
    correct = F.when(majority == "1", F.col("test1")).otherwise(F.col("test0"))
    return totals.select(
        majority.alias("majority"),
        test_rows.alias("test_rows"),
        correct.alias("correct"),
        F.try_divide(correct, test_rows).alias("accuracy"),
    )


def pair_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_labelled_pairs(spark, data_dir).select(
        "id", "label", tokenize("text1").alias("tokens1"), tokenize("text2").alias("tokens2")
    )


def pair_tokens_without_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_tokens(spark, data_dir).select(
        "id", "label", remove_stop_words("tokens1").alias("tokens1"), remove_stop_words("tokens2").alias("tokens2")
    )


def pair_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token-count quantiles 0.5, 0.9, 0.99 (approximate, rank error below 0.01%)
    and the exact maximum, per side."""
    probs = [0.5, 0.9, 0.99]
    counts = clean_labelled_pairs(spark, data_dir).select(
        F.size(tokenize("text1")).alias("n1"), F.size(tokenize("text2")).alias("n2")
    )
    stats = counts.agg(
        F.percentile_approx("n1", probs, 10000).alias("q1"),
        F.max("n1").alias("m1"),
        F.percentile_approx("n2", probs, 10000).alias("q2"),
        F.max("n2").alias("m2"),
    )
    entries = []
    for side, q, m in (("text1", "q1", "m1"), ("text2", "q2", "m2")):
        for i, p in enumerate(probs):
            entries.append(F.struct(F.lit(side).alias("side"), F.lit(p).alias("q"), F.col(q)[i].cast("long").alias("tokens")))
        entries.append(F.struct(F.lit(side).alias("side"), F.lit(1.0).alias("q"), F.col(m).cast("long").alias("tokens")))
    return stats.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def text_pairs_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_dir(spark, "question-pairs-csv")
    csv_io.write_csv(_pairs(spark, data_dir).select("id", "qid1", "qid2", "text1", "text2", "label"), path)
    return csv_io.read_csv(spark, path, csv_io.LABELLED_PAIR_SCHEMA)


def request_pairs_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_dir(spark, "pair-requests-csv")
    csv_io.write_csv(_requests(spark, data_dir).select("test_id", "text1", "text2"), path)
    return csv_io.read_csv(spark, path, csv_io.REQUEST_PAIR_SCHEMA)


# ------------------------------------------------------------------- corpus
def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corpus line split at single spaces, case and punctuation kept."""
    return read_table(spark, data_dir, "corpus_lines").select("line_id", split_on_space("line").alias("tokens"))


def preprocessed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus lines as the embedding jobs see them: tokenised, stop words removed."""
    return read_table(spark, data_dir, "corpus_lines").select(
        "line_id", remove_stop_words(tokenize("line")).alias("tokens")
    )


def corpus_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and line counts of every distinct preprocessed word.

    Each line gives one entry per token and one per distinct token, so a single
    aggregation by word counts both.  Tasks combine their own entries before the
    shuffle, so a word in a third of all lines does not overload one task.
    """

    def entries(words, occurrences: int, lines: int):
        counted = (F.lit(occurrences).alias("occurrences"), F.lit(lines).alias("lines"))
        return F.transform(words, lambda word: F.struct(word.alias("word"), *counted))

    both = F.concat(entries("tokens", 1, 0), entries(F.array_distinct("tokens"), 0, 1))
    # The outer form keeps the optimizer from re-running tokenising in a
    # non-empty filter; the null rows of empty lines are dropped right after.
    found = preprocessed_corpus(spark, data_dir).select(F.explode_outer(both).alias("e")).select("e.*")
    return (
        found.where(F.col("word").isNotNull())
        .groupBy("word")
        .agg(F.sum("occurrences").alias("occurrences"), F.sum("lines").alias("lines"))
    )


def corpus_distinct_words_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate (1% standard error) of distinct words; exact token total."""
    words = preprocessed_corpus(spark, data_dir).select(F.explode_outer("tokens").alias("word"))
    return words.agg(
        F.approx_count_distinct("word", 0.01).cast("double").alias("distinct_words"), F.count("word").alias("tokens")
    )


# --------------------------------------------------------- SQL restatements
# DuckDB statements over the input tables (registered as views under their
# names) that state what the jobs above return; tests compare the two.
_PAIR_OK = (
    "label IN ('0', '1') AND id IS NOT NULL AND qid1 IS NOT NULL AND qid2 IS NOT NULL "
    "AND text1 IS NOT NULL AND text2 IS NOT NULL"
)
_REQUEST_OK = "test_id IS NOT NULL AND text1 IS NOT NULL AND text2 IS NOT NULL AND test_id <> 'test_id'"

CLEAN_LABELLED_PAIRS_SQL = f"SELECT id, qid1, qid2, text1, text2, label FROM question_pairs WHERE {_PAIR_OK}"

PAIR_INPUT_REJECTS_SQL = (
    "SELECT id, qid1, qid2, label, CASE WHEN label = 'is_duplicate' THEN 'header' "
    "WHEN label IS NULL OR label NOT IN ('0', '1') THEN 'bad_label' ELSE 'missing_field' END AS reason "
    f"FROM question_pairs WHERE NOT coalesce({_PAIR_OK}, false)"
)

CLEAN_REQUEST_PAIRS_SQL = f"SELECT test_id, text1, text2 FROM pair_requests WHERE {_REQUEST_OK}"

REQUEST_PAIR_REJECTS_SQL = (
    "SELECT test_id, CASE WHEN test_id = 'test_id' THEN 'header' ELSE 'missing_field' END AS reason "
    f"FROM pair_requests WHERE NOT coalesce({_REQUEST_OK}, false)"
)

CLEAN_TOKEN_PAIRS_SQL = (
    "SELECT pair_id, label, tokens1, tokens2 FROM token_pairs "
    "WHERE label IN ('0', '1') AND tokens1 IS NOT NULL AND tokens2 IS NOT NULL"
)

SPLIT_PAIRS_TRAIN_TEST_SQL = (
    f"SELECT id, {rsql.key_hash('id')} AS h, CASE WHEN {rsql.key_hash('id')} < 0.7 THEN 'train' ELSE 'test' END AS side "
    f"FROM (SELECT DISTINCT id FROM question_pairs WHERE {_PAIR_OK})"
)

PAIR_LABEL_BALANCE_SQL = (
    f"WITH s AS (SELECT label, CASE WHEN {rsql.key_hash('id')} < 0.7 THEN 'train' ELSE 'test' END AS side "
    f"FROM question_pairs WHERE {_PAIR_OK}), c AS (SELECT side, label, count(*) AS rows FROM s GROUP BY 1, 2) "
    "SELECT side, label, rows, rows / sum(rows) OVER (PARTITION BY side) AS share FROM c"
)

MAJORITY_CLASS_BASELINE_SQL = (
    f"WITH s AS (SELECT label, {rsql.key_hash('id')} < 0.7 AS tr FROM question_pairs WHERE {_PAIR_OK}), "
    "m AS (SELECT CASE WHEN count(*) FILTER (WHERE tr AND label = '1') > count(*) FILTER (WHERE tr AND label = '0') "
    "THEN '1' ELSE '0' END AS majority FROM s) "
    "SELECT majority, count(*) AS test_rows, count(*) FILTER (WHERE label = majority) AS correct, "
    "count(*) FILTER (WHERE label = majority) / count(*) AS accuracy FROM s, m WHERE NOT tr GROUP BY majority"
)

PAIR_TOKENS_SQL = (
    f"SELECT id, label, {rsql.tokens('text1')} AS tokens1, {rsql.tokens('text2')} AS tokens2 "
    f"FROM question_pairs WHERE {_PAIR_OK}"
)

PAIR_TOKENS_WITHOUT_STOP_WORDS_SQL = (
    f"SELECT id, label, {rsql.without_stop_words(rsql.tokens('text1'))} AS tokens1, "
    f"{rsql.without_stop_words(rsql.tokens('text2'))} AS tokens2 FROM question_pairs WHERE {_PAIR_OK}"
)

TEXT_PAIRS_CSV_ROUND_TRIP_SQL = (
    "SELECT nullif(id, '') AS id, nullif(qid1, '') AS qid1, nullif(qid2, '') AS qid2, "
    "nullif(text1, '') AS text1, nullif(text2, '') AS text2, nullif(label, '') AS label FROM question_pairs"
)

REQUEST_PAIRS_CSV_ROUND_TRIP_SQL = (
    "SELECT nullif(test_id, '') AS test_id, nullif(text1, '') AS text1, nullif(text2, '') AS text2 FROM pair_requests"
)

CORPUS_TOKENS_SQL = f"SELECT line_id, {rsql.space_tokens('line')} AS tokens FROM corpus_lines"

CORPUS_VOCABULARY_SQL = (
    "WITH n AS (SELECT row_number() OVER () AS r, line FROM corpus_lines), "
    f"t AS (SELECT r, unnest({rsql.without_stop_words(rsql.tokens('line'))}) AS word FROM n) "
    "SELECT word, count(*) AS occurrences, count(DISTINCT r) AS lines FROM t GROUP BY word"
)
