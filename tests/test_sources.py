"""Text-file readers, positional renaming and SQL cleaning on rows built here."""

from __future__ import annotations

import tempfile

import pytest

from twinlens.operators.cleaning import clean_labelled_pairs, clean_with_sql, name_columns
from twinlens.operators.vector_lines import TRAIN_SHORT, read_vector_lines


def _write(lines: list[str]) -> str:
    folder = tempfile.mkdtemp(prefix="lines-", dir="/tmp")
    with open(f"{folder}/part-0.txt", "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return folder


def test_read_vector_lines_skips_headers_and_bad_lines(spark):
    folder = _write([
        "id,key2,key3,vec1,vec2,label",
        "1,2,3,0.5  -1.0,0.25  2.0,1",
        "2,2,3,0.5  x,0.25  2.0,0",
        "3,2,3,1e1  2,3  4  ,0",
    ])
    rows = read_vector_lines(spark, folder, TRAIN_SHORT).orderBy("id").collect()
    assert [(r.id, r.vec1, r.vec2) for r in rows] == [("1", [0.5, -1.0], [0.25, 2.0]), ("3", [10.0, 2.0], [3.0, 4.0])]


def test_name_columns_and_sql_cleaning(spark):
    df = spark.createDataFrame(
        [("1", "7", "8", "a", "b", "1"), ("2", "9", "10", None, "b", "0"), ("3", "1", "2", "c", "d", "1.0")],
        "_c0 string, _c1 string, _c2 string, _c3 string, _c4 string, _c5 string",
    )
    named = name_columns(df, ["id", "qid1", "qid2", "text1", "text2", "label"])
    with pytest.raises(ValueError):
        name_columns(df, ["id"])
    by_sql = clean_with_sql(
        named,
        "label IN ('0', '1') AND id IS NOT NULL AND qid1 IS NOT NULL AND qid2 IS NOT NULL"
        " AND text1 IS NOT NULL AND text2 IS NOT NULL",
    )
    assert sorted(r.id for r in by_sql.collect()) == sorted(r.id for r in clean_labelled_pairs(named).collect()) == ["1"]
