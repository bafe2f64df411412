"""Positional CSV files.

The text-pair and document files have no header and every field is a
string.  Texts hold commas, doubled quotes, tabs, line breaks and leading or
trailing spaces, so writing quotes every field that needs it, escapes a
quote by doubling it, and keeps surrounding whitespace; reading declares the
schema, uses the same escape and allows quoted line breaks.

A CSV field cannot tell an empty string from a missing value: both come
back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LABELLED_PAIR_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("id", "qid1", "qid2", "text1", "text2", "label")]
)
REQUEST_PAIR_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("test_id", "text1", "text2")]
)
LABELLED_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)
# Headerless document files: (category, text) for training, (text) for scoring.
CATEGORY_TEXT_SCHEMA = T.StructType(
    [T.StructField("category", T.StringType()), T.StructField("text", T.StringType())]
)
DOCUMENT_SCHEMA = T.StructType([T.StructField("text", T.StringType())])

_COMMON = {"quote": '"', "escape": '"', "header": "false"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headerless CSV files into a new folder ``path``.

    Fails when ``path`` already exists.
    """
    (
        df.write.mode("errorifexists")
        .options(**_COMMON)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("quoteAll", "false")
        .option("emptyValue", "")
        .option("nullValue", "")
        .csv(path)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    multi_line: bool = True,
) -> DataFrame:
    """Read headerless CSV by position with a declared schema.

    ``multi_line`` allows quoted line breaks; it makes each file a single
    split, so keep it off for inputs known to have none.
    """
    return (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("multiLine", "true" if multi_line else "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
