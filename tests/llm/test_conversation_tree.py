"""The tree of conversation beginnings against a plain one, on made-up turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from tidewire.llm import conversation_tree as tree
from tidewire.llm.list_ranking import sum_to_end

SCHEMA = "conv_id long, turn int, role string, text string, node long, bytes string"


def plain_tree(turns, ids):
    own = defaultdict(list, {c: [] for c in ids})
    for c, turn, role, text, *_ in turns:
        if c is not None:
            own[c].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends, children, leaves, saved = (defaultdict(list), defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int))
    for c, t in own.items():
        path = tuple(x[2:] for x in sorted(t))
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, who in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(who) - 1) * len(path[-1][1].encode()) if path else 0
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p, m in members.items())


def some_turns():
    draw, turns = random.Random(2), []
    for c in range(60):
        for k in range(draw.choice([1, 2, 3, 7])):
            turns.append((c, k if k else None, draw.choice(["user", None]), draw.choice(["", None, "hi", "é"] if k < 4 else ["end"]), 1, "x"))
    turns += [(200, k, "user", "same", 1, "x") for k in range(40)] + [(201, k, "user", "same", 1, "x") for k in range(25)]
    return [*turns, (None, 1, "user", "no conversation", 1, "x")]


@pytest.mark.parametrize("short_list,part", [(250_000, 100_000), (10, 4)])
def test_tree(spark, monkeypatch, short_list, part):
    monkeypatch.setattr(tree, "PART", part)
    monkeypatch.setattr(tree, "IDS_PER_TEXT", part)
    turns, ids = some_turns(), [3, 500, 501]
    found = tree.conversation_tree(spark.createDataFrame(turns, SCHEMA).repartition(3),
                                   spark.createDataFrame([(i,) for i in ids], "conv_id long"), short_list=short_list)
    assert sorted(map(tuple, found.collect())) == plain_tree(turns, ids)


def test_no_conversations(spark):
    assert tree.conversation_tree(spark.createDataFrame([], SCHEMA)).collect() == []


def test_sums_along_a_list(spark):
    ids = random.Random(1).sample(range(1000), 300)
    rows = [(i, after, k, 1) for k, (i, after) in enumerate(zip(ids, [*ids[1:], None], strict=True))]
    table = spark.createDataFrame(rows, "id long, next long, a long, b long")
    got = {r.id: (r.a, r.b) for r in sum_to_end(table, ["a", "b"], short_list=20).collect()}
    assert got == {i: (sum(range(k, 300)), 300 - k) for k, i in enumerate(ids)}
