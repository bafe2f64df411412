"""Models against documents that they have not learned from."""

from __future__ import annotations

from base64 import b64encode
from math import exp, prod

import numpy as np
import pyarrow as pa
import pytest

from tests.conftest import data_dir
from twinlens.llm.language_id import (
    WORD_BYTES,
    PieceModel,
    document_languages,
    expected_pieces,
    learn_languages,
    likelihoods,
    predict_languages,
    vocabulary,
)
from twinlens.llm.quality import score_quality
from twinlens.llm.toxicity import grade_toxicity
from twinlens.llm.text_hashing import hashed_words
from twinlens.sources.tables import read_table

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def tables(spark):
    return read_table(spark, data_dir("sf0.1"), "documents"), read_table(spark, data_dir("sf0.1"), "labels")


def right(scores, labels, label, guess):
    return scores.where("held_out").join(labels.where(f"{label} is not null").withColumnRenamed(label, "marked"), "doc_id").selectExpr(
        f"avg(double(marked = {guess}))"
    ).first()[0]


def test_quality(spark, tables):
    docs, labels = tables
    assert right(score_quality(docs, labels), labels.select("doc_id", "quality"), "quality", "predicted") > 0.98
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "a " * 200000)], DOCS)
    assert [x.score for x in score_quality(odd, labels.limit(0)).collect()] == [0.5] * 3


def test_toxicity(spark, tables):
    docs, labels = tables
    assert right(grade_toxicity(docs, labels), labels.select("doc_id", "toxic"), "toxic", "int(toxic)") > 0.97
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "a " * 200000)], DOCS)
    assert grade_toxicity(odd, labels.limit(0)).where("expected_severity between 0 and 1").count() == 3


def test_languages(spark, tables):
    found = document_languages(spark, data_dir("sf0.1"))
    assert right(found, tables[0].select("doc_id", "lang"), "lang", "lang_pred") > 0.99


def test_rare_languages_are_learned(spark):
    common = [(n, "aa", " ".join(f"ab{chr(97 + x % 26)}{chr(97 + x // 26)}" for x in range(150))) for n in range(600)]
    rare = [(n, "zz", f"zyx{chr(97 + n % 26)} zzy") for n in range(1000, 1012)]
    docs = spark.createDataFrame(common + rare, "doc_id long, lang string, text string")
    model = learn_languages(docs, vocabulary(b""), rows=60)
    assert model.languages == ["aa", "zz"] and model.chances[:, 1].max() > 0.2


def ways(word, pieces):
    """All ways to cut ``word`` into ``pieces``."""
    if not word:
        return [[]]
    return [[word[:n], *rest] for n in range(1, len(word) + 1) if word[:n] in pieces for rest in ways(word[n:], pieces)]


def test_words_count_all_ways_to_cut_them():
    several = [b"ab", b"aba", b"bab", b"abababab", "né".encode()]
    pieces = vocabulary(b"\n".join(b64encode(x) + b" 1" for x in several))
    singles = [bytes([x]) for x in np.flatnonzero(WORD_BYTES)]
    chances = np.random.default_rng(1).dirichlet(np.ones(len(pieces.names)))
    name = {x: int(np.searchsorted(pieces.names, next(hashed_words(pa.array([x]).view(pa.string()), WORD_BYTES)).hashes[0])) for x in several + singles}
    model = PieceModel(["aa"], np.ones(1), pieces, chances[:, None])
    texts = ["abababababa", "bababné", "né", "b"]
    words = next(hashed_words(pa.array(texts), WORD_BYTES))
    counts, wanted = np.array([3.0, 1.0, 2.0, 5.0]), np.zeros(len(chances))
    for text, count, found in zip(texts, counts, likelihoods(words, np.arange(4), model)[:, 0], strict=True):
        cuts = [(prod(chances[name[x]] for x in way), way) for way in ways(text.encode(), name)]
        total = sum(x for x, _ in cuts)
        assert exp(found) == pytest.approx(total)
        for chance, way in cuts:
            for piece in way:
                wanted[name[piece]] += count * chance / total
    assert expected_pieces(words, np.arange(4), counts, model) == pytest.approx(wanted)


def test_languages_of_odd_rows(spark):
    docs = spark.createDataFrame([(n, "aa", "abc abd") for n in range(30)], "doc_id long, lang string, text string")
    odd = spark.createDataFrame([(1, None), (1, ""), (2, "12 !"), (3, "abc"), (3, "abc"), (None, "Ab" * 20000)], DOCS)
    pieces = vocabulary(b"")
    found = [tuple(x) for x in predict_languages(odd, learn_languages(docs, pieces)).collect()]
    assert found == [(1, "und", 0), (1, "und", 0), (2, "und", 0), (3, "aa", 1), (3, "aa", 1), (None, "aa", 1)]
    assert {x.lang_pred for x in predict_languages(odd, learn_languages(docs.limit(0), pieces)).collect()} == {"und"}
    assert predict_languages(odd.limit(0), learn_languages(docs, pieces)).count() == 0
