"""Differences between trained and scored vectors against a plain version."""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import data_dir
from twinlens.plans import vectors


def plain(trained, scored):
    for slot, (known, new) in enumerate(zip(np.array(trained).T, np.array(scored).T, strict=True)):
        values = np.concatenate([known, new])
        shares = [np.searchsorted(np.sort(x), values, side="right") / len(x) for x in (known, new)]
        yield slot, np.abs(shares[0] - shares[1]).max(), ((new < known.min()) | (new > known.max())).mean()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_drift_equals_a_plain_version(spark, name):
    folder = data_dir(name)
    trained, width = vectors.training_rows(spark, folder, "vector_train_lines", vectors.TRAIN_LINES)
    scored = vectors.scoring_rows(spark, folder, "vector_score_lines", vectors.SCORE_LINES, width)
    wanted = list(plain([x.features for x in trained.collect()], [x.features.toArray() for x in scored.collect()]))
    found = sorted(tuple(x) for x in vectors.vector_input_drift(spark, folder).collect())
    assert len(found) == 2 * width
    assert np.array(found) == pytest.approx(np.array(wanted))


def test_drift_without_rows(spark):
    rows = spark.createDataFrame([([1.0, 2.0],), ([1.0, 3.0],)], "features array<double>")
    assert sorted(tuple(x) for x in vectors.input_drift(rows, rows.limit(0)).collect()) == [(0, None, None), (1, None, None)]
    assert vectors.input_drift(rows.limit(0), rows).count() == 0
    assert {tuple(x)[1:] for x in vectors.input_drift(rows, rows).collect()} == {(0.0, 0.0)}
