"""Runs of repeated words and repeated passages against plain versions, on made-up texts."""

from __future__ import annotations

import random
import re

from twinlens.llm import passage_dedup
from twinlens.llm.passage_dedup import remove_repeats
from twinlens.llm.periodic_runs import find_runs, run_report

DOCS = "doc_id long, text string, runs string, row long"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        begin = None
        for place in range(len(words) - period + 1):
            same = place + period < len(words) and words[place] == words[place + period]
            if same and begin is None:
                begin = place
            elif not same and begin is not None:
                length = place + period - begin
                if length >= max(6, 4 * period):
                    found.setdefault((begin, length), period)
                begin = None
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_a_plain_search(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(200):
        text = []
        for _ in range(rng.randrange(6)):
            unit = [rng.choice(["a", "b", "A", "é"]) for _ in range(rng.randrange(1, 8))]
            text += (unit * rng.randrange(1, 10))[: rng.randrange(1, 60)] + [rng.choice("ab") for _ in range(rng.randrange(9))]
        texts.append(rng.choice([" ", "\n", "  "]).join(text))
    texts += [None, "", " \t\n", "long " * 20000, texts[0]]
    rows = [(n, x, "clash", None) for n, x in enumerate(texts)]
    found = {x.doc_id: x for x in find_runs(spark.createDataFrame([*rows, rows[1]], DOCS)).collect()}
    for doc_id, text, *_ in rows:
        words = words_of(text)
        runs = [(0, 20000, 1)] if len(words) == 20000 else plain_runs(words)
        dropped = {x for start, length, period in runs for x in range(start + period, start + length)}
        assert found[doc_id].n_words == len(words)
        assert [tuple(x) for x in found[doc_id].runs] == runs
        assert found[doc_id].collapsed == " ".join(x for n, x in enumerate(words) if n not in dropped)


def test_run_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a x b b b b b b"), (2, None)], "doc_id long, text string")
    first, second = run_report(docs).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 0, 6, 1, 6000)
    assert second.n_runs == 0 and second.start is None and second.collapsed_sha256 == second.runs_sha256
    assert run_report(docs.limit(0)).count() == 0


def plain_removal(rows, width):
    first = {}
    for doc_id, text, *_ in rows:
        words = words_of(text) if doc_id is not None else []
        for place in range(len(words) - width + 1):
            window = tuple(words[place : place + width])
            first[window] = min(first.get(window, doc_id), doc_id)
    expected = []
    for doc_id, text, *_ in rows:
        words, hit = words_of(text), set()
        for place in range(len(words) - width + 1) if doc_id is not None else ():
            if first[tuple(words[place : place + width])] < doc_id:
                hit |= set(range(place, place + width))
        expected.append((doc_id, len(words), len(hit), " ".join(x for n, x in enumerate(words) if n not in hit)))
    return sorted(expected, key=str)


def test_removed_passages_equal_a_plain_search(spark, monkeypatch):
    rng = random.Random(8)
    vocabulary = [f"w{x}é" for x in range(300)]
    passages = [[rng.choice(vocabulary) for _ in range(rng.choice([10, 13, 14, 40]))] for _ in range(12)]
    rows = []
    for doc_id in range(300):
        text = [rng.choice(vocabulary) for _ in range(rng.randrange(30))]
        for _ in range(rng.randrange(3)):
            text += rng.choice(passages) + [rng.choice(["a", "b"]) for _ in range(rng.randrange(30))]
        rows.append((doc_id % 290, " ".join(text), "clash", 1))
    rows += [(-5, rows[7][1], None, None), (400, None, None, None), (401, "", None, None), (402, "a " * 5000, None, None)]
    rows += [rows[20], (None, rows[7][1], None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    expected = plain_removal(rows, 13)
    assert sum(x[2] > 0 for x in expected) > 100
    assert sorted((tuple(x) for x in remove_repeats(docs).collect()), key=str) == expected
    monkeypatch.setattr(passage_dedup, "CROWD", 3)
    monkeypatch.setattr(passage_dedup, "SHARD_ANCHORS", 5)
    assert sorted((tuple(x) for x in remove_repeats(docs).collect()), key=str) == expected
    assert remove_repeats(docs.limit(0)).count() == 0
