"""Embedding texts with word tables that fit in a task and with those that don't."""

from __future__ import annotations

import random

from twinlens.operators import word_vectors
from twinlens.operators.word_vectors import embed, embed_by_join, fit_word_vectors, word_table

SIDES = {"tokens1": "vec1", "tokens2": "vec2"}
TEXTS = "word string, `group` long, tokens1 array<string>, tokens2 array<string>, kept string"


def test_joined_words_give_the_same_vectors(spark):
    rng = random.Random(5)
    words = [f"w{x}é" for x in range(60)]
    texts = [["the", *rng.choices(words, k=rng.randrange(12))] for _ in range(300)]
    model = fit_word_vectors(spark.createDataFrame([(x,) for x in texts], "t array<string>"), "t", 7)
    rows = [("a", n, x, texts[-n] + ["never-seen"], None) for n, x in enumerate(texts)]
    rows += [("b", None, [], ["never-seen"], "x"), rows[0], rows[0], ("c", 1, ["the"] * 5000, words * 50, "")]
    df = spark.createDataFrame(rows, TEXTS)
    whole = embed(df, SIDES, model)
    joined = embed_by_join(df, SIDES, word_table(model), 7, group=500)
    assert joined.columns == whole.columns == ["word", "group", "kept", "vec1", "vec2"]
    assert sorted(map(repr, joined.collect())) == sorted(map(repr, whole.collect()))
    assert sorted(map(repr, embed(df, SIDES, model, task_bytes=0).collect())) == sorted(map(repr, whole.collect()))


def test_joining_without_words_or_texts(spark):
    df = spark.createDataFrame([("a", 1, None, ["x"], None), ("a", 1, None, [None, "y"], None)], TEXTS)
    words = spark.createDataFrame([("y", [1.0, 2.0])], "word string, vector array<double>")
    found = sorted((x.vec1, x.vec2) for x in embed_by_join(df, SIDES, words, 2).collect())
    assert found == [([0.0, 0.0], [0.0, 0.0]), ([0.0, 0.0], [0.5, 1.0])]
    assert {tuple(x.vec2) for x in embed_by_join(df, SIDES, words.limit(0), 2).collect()} == {(0.0, 0.0)}
    assert embed_by_join(df.limit(0), SIDES, words, 2).count() == 0


def test_persisted_sentences_are_not_shuffled_before_training(spark, monkeypatch):
    placed = []
    spread = word_vectors.spread
    monkeypatch.setattr(word_vectors, "spread", lambda rows, parts: placed.append(parts) or spread(rows, parts))
    sentences = spark.createDataFrame([(["red", "cat", f"w{n}"],) for n in range(40)], "t array<string>").persist()
    for parts in (3, 1):
        words = word_table(fit_word_vectors(sentences, "t", 4, num_partitions=parts))
        assert {x.word for x in words.collect()} == {"red", "cat", *(f"w{n}" for n in range(40))}
    sentences.unpersist()
    assert placed == [1]
