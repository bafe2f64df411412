"""Input cleaning and reject lists.

Every cleaning step is a plain filter, so Catalyst pushes it into the
Parquet scan.  Each has a matching reject list that keeps the dropped rows
with the first reason they fail, so that kept plus rejected rows always add
up to the input.  Nothing is trimmed, lower-cased or deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR_FIELDS = ("id", "qid1", "qid2", "text1", "text2")
PAIR_LABELS = ("0", "1")
PAIR_HEADER_LABEL = "is_duplicate"
REQUEST_FIELDS = ("test_id", "text1", "text2")
REQUEST_HEADER_ID = "test_id"
DOCUMENT_HEADER_CATEGORY = "category"
DIGIT_CATEGORIES = tuple(str(d) for d in range(10))


def _all_present(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def usable_pair(label: str = "label") -> Column:
    """Label exactly '0' or '1' (as text) and all five other fields present."""
    return F.col(label).isin(*PAIR_LABELS) & _all_present(PAIR_FIELDS)


def clean_labelled_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.where(usable_pair())


def pair_input_rejects(pairs: DataFrame) -> DataFrame:
    reason = (
        F.when(F.col("label") == PAIR_HEADER_LABEL, "header")
        .when(~F.coalesce(F.col("label").isin(*PAIR_LABELS), F.lit(False)), "bad_label")
        .when(~_all_present(PAIR_FIELDS), "missing_field")
    )
    return (
        pairs.select("id", "qid1", "qid2", "label", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def usable_request() -> Column:
    return _all_present(REQUEST_FIELDS) & (F.col("test_id") != REQUEST_HEADER_ID)


def clean_request_pairs(requests: DataFrame) -> DataFrame:
    return requests.where(usable_request())


def request_pair_rejects(requests: DataFrame) -> DataFrame:
    reason = F.when(F.col("test_id") == REQUEST_HEADER_ID, "header").when(
        ~_all_present(REQUEST_FIELDS), "missing_field"
    )
    return requests.select("test_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def clean_token_pairs(token_pairs: DataFrame) -> DataFrame:
    return token_pairs.where(
        F.col("label").isin(*PAIR_LABELS) & F.col("tokens1").isNotNull() & F.col("tokens2").isNotNull()
    )


def usable_labelled_document() -> Column:
    return (
        F.col("category").isNotNull()
        & F.col("text").isNotNull()
        & (F.col("category") != DOCUMENT_HEADER_CATEGORY)
    )


def clean_labelled_documents(docs: DataFrame) -> DataFrame:
    return docs.where(usable_labelled_document())


def scorable_documents(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("text").isNotNull())


def document_input_rejects(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Unusable labelled and unlabelled documents, plus odd but kept categories."""
    labelled_reason = (
        F.when(F.col("category") == DOCUMENT_HEADER_CATEGORY, "header")
        .when(F.col("category").isNull(), "missing_category")
        .when(F.col("text").isNull(), "missing_text")
        .when(~F.col("category").isin(*DIGIT_CATEGORIES), "odd_category")
    )
    left = labelled.select(
        "doc_id", F.lit("labelled").alias("source"), "category", labelled_reason.alias("reason")
    )
    right = unlabelled.select(
        "doc_id",
        F.lit("unlabelled").alias("source"),
        F.lit(None).cast("string").alias("category"),
        F.when(F.col("text").isNull(), "missing_text").alias("reason"),
    )
    return left.unionByName(right).where(F.col("reason").isNotNull())


def name_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename columns by position; the number of names must match."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(df.columns)} columns but {len(names)} names: {names}")
    return df.toDF(*names)


def rule_failures(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """For each named SQL condition, how many rows fail it, and how many fail it alone.

    A condition that is unknown (null) fails.  Returns rule, failed, failed_alone,
    from one pass over ``df``.
    """
    fails = F.array(*[F.when(F.expr(condition), 0).otherwise(1) for condition in rules.values()])
    total = F.aggregate("fails", F.lit(0), lambda done, x: done + x)
    failed = df.select(fails.alias("fails")).select("fails", total.alias("total"))
    counts = []
    for i, rule in enumerate(rules):
        fault = F.col("fails")[i] == 1
        counts.append(F.struct(F.lit(rule).alias("rule"), F.count_if(fault).alias("failed"), F.count_if(fault & (F.col("total") == 1)).alias("failed_alone")))
    return failed.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def clean_with_sql(df: DataFrame, condition: str) -> DataFrame:
    """Keep the rows of ``df`` satisfying a SQL condition, e.g.
    "label IN ('0', '1') AND text1 IS NOT NULL"; the DataFrame is bound as a
    query parameter, so no view name is registered or shared."""
    return df.sparkSession.sql(f"SELECT * FROM {{t}} WHERE {condition}", t=df)
