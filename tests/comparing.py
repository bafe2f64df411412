"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = (
    "question_pairs", "pair_requests", "token_pairs", "labelled_docs", "unlabelled_docs",
    "corpus_lines", "vector_train_lines", "vector_score_lines", "vector_train_short",
    "vector_score_short", "label_list", "documents", "embeddings",
)


def duckdb_rows(folder: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    index = [names.index(c) for c in columns]
    return [tuple(r[i] for i in index) for r in rows]


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _close(a, b, digits: int) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=10.0**-digits)
    return _norm(a, digits) == _norm(b, digits)


def _unmatched(rows, others: Counter, digits: int) -> list:
    """``rows`` but for those with an equal row in ``others``, in an order that both sides share."""
    left, found = Counter(others), []
    for row in rows:
        key = tuple(_norm(v, digits) for v in row)
        if left[key]:
            left[key] -= 1
        else:
            found.append(row)
    return sorted(found, key=lambda r: ([repr(v) for v in r if not isinstance(v, float)], [v for v in r if isinstance(v, float)]))


def assert_same_rows(spark_rows, sql_rows, digits: int = 9) -> None:
    """Equal rows, any order.  Rounding can part two numbers that differ in their last bit
    only, so rows that it leaves over are compared by the numbers' relative difference."""
    only_spark = _unmatched(spark_rows, multiset(sql_rows, digits), digits)
    only_sql = _unmatched(sql_rows, multiset(spark_rows, digits), digits)
    same = len(only_spark) == len(only_sql) and all(_close(a, b, digits) for a, b in zip(only_spark, only_sql))
    assert same, (
        f"{len(spark_rows)} Spark rows vs {len(sql_rows)} SQL rows;"
        f" only in Spark: {only_spark[:5]}; only in SQL: {only_sql[:5]}"
    )
