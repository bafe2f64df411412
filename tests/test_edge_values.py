"""Separators, numbers and partitions at the edges of what the jobs promise.  All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from twinlens.functions.text import split_on_space, tokenize, tokenize_sql
from twinlens.operators.features import spread
from twinlens.operators.vector_lines import classify_lines
from twinlens.operators.word_vectors import fit_word_vectors
from twinlens.plans.vectors import SCORE_SHORT, _accuracy


def test_a_final_line_break_is_no_end_of_text(spark):
    rows = spark.createDataFrame([("a \n",), ("a \u0085",)], "t string")
    assert [x[0] for x in rows.select(split_on_space("t")).collect()] == [["a", "\n"], ["a", "\u0085"]]
    assert rows.select(tokenize("t")).collect()[1][0] == ["a", "\u0085"]
    assert rows.selectExpr(tokenize_sql("t")).collect()[1][0] == ["a", "\u0085"]


@pytest.mark.parametrize(
    ("vector", "reason"), [("1  2", None), ("1  3\r", "bad_number"), ("1  .5", "bad_number"), ("  ", "bad_number"), ("1  inf", "not_finite")]
)
def test_reasons_of_rejected_vectors(spark, vector, reason):
    lines = spark.createDataFrame([(1, f"7,{vector},1  2")], "line_id long, line string")
    assert classify_lines(lines, SCORE_SHORT, width=2).first()["reason"] == reason


def test_no_accuracy_without_test_rows(spark):
    nothing = spark.createDataFrame([], "prediction double, y double")
    assert tuple(_accuracy(nothing, F.col("prediction") == 1.0).first()) == (0, 0, None)


def test_rows_train_the_same_word_vectors_however_they_come(spark):
    rows = spark.range(300).select(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda x: F.concat(F.lit("w"), (x * F.col("id") % 17).cast("string"))).alias("t"))
    first, second = (fit_word_vectors(rows.repartition(n), "t", size=4, num_partitions=1).getVectors().orderBy("word").collect() for n in (3, 7))
    assert first == second
    assert [x.t for x in spread(rows.repartition(3)).collect()] == [x.t for x in spread(rows.repartition(7)).collect()]
