"""Question groups and the search for known questions against SQL and small made-up rows."""

from __future__ import annotations

import math

import duckdb
import pytest
from twinlens.operators.components import connected_components


def test_a_long_chain_is_one_group(spark):
    links = spark.range(1000).selectExpr("string(id) as a", "string(id + 1) as b")
    found = connected_components(links.unionAll(links.selectExpr("b", "a"))).collect()
    assert len(found) == 1001 and {x.component for x in found} == {"0"}
    assert connected_components(links.limit(0)).count() == 0
