"""The tree of conversation beginnings against a plain version, on made-up turns."""

from __future__ import annotations

import hashlib
import random

import pytest

from twinlens.llm import conversation_tree as module
from twinlens.llm.conversation_tree import conversation_tree, sums_below

TURNS = "conv_id long, turn long, role string, text string, level int, n long"


def plain_tree(turns, ids):
    talks = {x: [] for x in ids}
    order = lambda x: (x[0], x[1] is not None, x[1] or 0, x[2] or "", x[3] or "")
    for conv_id, _, role, text, *_ in sorted((x for x in turns if x[0] is not None), key=order):
        talks.setdefault(conv_id, []).append((role or "", text or ""))
    members = {}
    for conv_id, talk in talks.items():
        for depth in range(len(talk) + 1):
            members.setdefault(tuple(talk[:depth]), []).append(conv_id)
    rows = []
    for node, own in members.items():
        branch = [x for x in members if x[: len(node)] == node]
        children = [x for x in members if len(x) == len(node) + 1 and x[:-1] == node]
        leaves = [x for x in branch if not any(y[:-1] == x for y in members if y)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in branch if x)
        ends = ",".join(str(x) for x in sorted(own) if len(talks[x]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(own), len(node), parent, len(own), len(children), len(leaves), saved, digest))
    return sorted(rows, key=str)


@pytest.mark.parametrize("branches", [1000, 4])
def test_tree_equals_a_plain_version(spark, monkeypatch, branches):
    monkeypatch.setattr(module, "BRANCHES", branches)
    monkeypatch.setattr(module, "RANGE_BITS", 2)
    rng = random.Random(branches)
    turns = []
    for conv_id in range(-3, 120):
        for turn in range(rng.choice([1, 2, 3, 5, 9])):
            turns.append((conv_id, turn or None, rng.choice(["user", None]), rng.choice(["hello there", "a  b\nc", None]), 1, 2))
    turns += [(500, n, "user", "and on it goes", None, None) for n in range(150)] + [(None, 1, "user", "lost", 0, 0)]
    turns += turns[20:25] + [(x, n, "user", "same", 0, 0) for x in range(200, 240) for n in range(3)]
    ids = [(700,), (701,), (3,), (None,)]
    found = conversation_tree(spark.createDataFrame(turns, TURNS), spark.createDataFrame(ids, "conv_id long"))
    expected = plain_tree(turns, [700, 701])
    assert sorted((tuple(x) for x in found.collect()), key=str) == expected
    assert len(expected) > 200


def test_tree_of_nothing(spark):
    assert conversation_tree(spark.createDataFrame([], TURNS)).count() == 0


def test_sums_below():
    rng = random.Random(3)
    for size in [0, 1, 2, 50, 300]:
        parents = [-1, *(rng.randrange(max(0, x - 5), x) for x in range(1, size))][:size]
        values = [(rng.randrange(9), 1) for _ in parents]
        expected = [list(x) for x in values]
        for node in range(size - 1, 0, -1):
            for which in (0, 1):
                expected[parents[node]][which] += expected[node][which]
        assert sums_below(parents, values) == expected
