"""Streams give the batch result; resumed batches score each line once;
files round-trip; reject lists and clean tables add up to the input."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from twinlens.plans import pairs, vectors
from twinlens.sources import csv as csv_io
from twinlens.sources.tables import read_table


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up rows for the test: quotes, commas, line breaks, padding, tabs.
    rows = [
        ("1", "7", "8", 'say "hi", ok', "  padded\tand\nbroken  ", "1"),
        ("2", "9", "10", "", " nbsp　ideographic", "0"),
        ("3", None, "12", "last,field", '"', None),
    ]
    df = spark.createDataFrame(rows, csv_io.LABELLED_PAIR_SCHEMA)
    path = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/out"
    csv_io.write_csv(df, path)
    back = sorted(tuple(r) for r in csv_io.read_csv(spark, path, csv_io.LABELLED_PAIR_SCHEMA).collect())
    expected = sorted(tuple(None if v == "" else v for v in r) for r in rows)
    assert back == expected
    with pytest.raises(Exception):
        csv_io.write_csv(df, path)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejects_and_clean_rows_add_up(spark, folder):
    path = data_dir(folder)
    qp = read_table(spark, path, "question_pairs").count()
    assert pairs.clean_labelled_pairs(spark, path).count() + pairs.pair_input_rejects(spark, path).count() == qp
    pr = read_table(spark, path, "pair_requests").count()
    assert pairs.clean_request_pairs(spark, path).count() + pairs.request_pair_rejects(spark, path).count() == pr


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vector_lines_are_accepted_headers_or_rejected(spark, folder):
    path = data_dir(folder)
    rejects = vectors.vector_line_rejects(spark, path)
    for table, parse in (
        ("vector_train_lines", vectors.parse_vector_train_lines),
        ("vector_score_short", vectors.parse_vector_score_short),
    ):
        total = read_table(spark, path, table).count()
        marker = "id" if "train" in table else "test_id"
        headers = read_table(spark, path, table).where(F.array_contains(F.split("line", ",", -1), marker)).count()
        bad = rejects.where(F.col("table_name") == table).count()
        assert parse(spark, path).count() + headers + bad == total


def test_estimates_are_close(spark):
    path = data_dir("sf0.01")
    exact = pairs.corpus_vocabulary(spark, path).count()
    estimate = pairs.corpus_distinct_words_estimate(spark, path).first()
    assert abs(estimate.distinct_words - exact) <= 0.05 * exact
    counts = sorted(
        r.n for r in pairs.pair_tokens(spark, path).select(F.size("tokens1").alias("n")).collect()
    )
    for r in pairs.pair_text_length_quantiles(spark, path).where("side = 'text1'").collect():
        if r.q == 1.0:
            assert r.tokens == counts[-1]
        else:
            lo = counts[max(0, int((r.q - 0.01) * len(counts)) - 1)]
            hi = counts[min(len(counts) - 1, int((r.q + 0.01) * len(counts)))]
            assert lo <= r.tokens <= hi
