"""Tokenising, stop words, key hashing and number formatting on small rows
built here, including awkward whitespace and empty inputs."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from twinlens.functions.keys import key_hash
from twinlens.functions.stopwords import ENGLISH_STOP_WORDS
from twinlens.functions.text import (
    remove_stop_words,
    remove_stop_words_sql,
    split_on_space,
    tokenize,
    tokenize_sql,
)

TEXTS = ["Ab  C?", " a", "a b  ", "", "   ", None, "x y　z", "tab\there\nnl\x0bvt\x0cff\rcr", "ÉCOLE été"]


def test_tokenize_keeps_inner_and_leading_empties(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = {r.t: r.tokens for r in df.select("t", tokenize("t").alias("tokens")).collect()}
    assert got["Ab  C?"] == ["ab", "", "c?"]
    assert got[" a"] == ["", "a"]
    assert got["a b  "] == ["a", "b"]
    assert got[""] == [""]
    assert got["   "] == []
    assert got[None] is None
    assert got["x y　z"] == ["x y　z"]
    assert got["tab\there\nnl\x0bvt\x0cff\rcr"] == ["tab", "here", "nl", "vt", "ff", "cr"]
    assert got["ÉCOLE été"] == ["école", "été"]


def test_sql_and_column_tokenizers_agree(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    out = df.select(tokenize("t").alias("a"), F.expr(tokenize_sql("t")).alias("b")).select(
        "a", "b", remove_stop_words("a").alias("c"), F.expr(remove_stop_words_sql("b")).alias("d")
    )
    for r in out.collect():
        assert r.a == r.b
        assert r.c == r.d


def test_split_on_space_only_splits_u0020(spark):
    df = spark.createDataFrame([("a b  ",), (" a",), ("",), ("   ",), ("a\tb c",)], "t string")
    got = [r.s for r in df.select(split_on_space("t").alias("s")).collect()]
    assert got == [["a", "b"], ["", "a"], [""], [], ["a\tb", "c"]]


def test_stop_words_match_spark_default_and_keep_repeats(spark):
    assert ENGLISH_STOP_WORDS == list(StopWordsRemover.loadDefaultStopWords("english"))
    assert len(ENGLISH_STOP_WORDS) == 181
    df = spark.createDataFrame([(["The", "it?", "", "not", "cat", "cat"],)], "t array<string>")
    assert df.select(remove_stop_words("t").alias("r")).first().r == ["it?", "", "cat", "cat"]


def test_key_hash_selects_known_ids(spark):
    df = spark.range(1000).select(F.col("id"), key_hash("id").alias("h"))
    chosen = df.where("h < 0.7").agg(F.count("*").alias("n"), F.sum("id").alias("s")).first()
    assert (chosen.n, chosen.s) == (706, 355370)
