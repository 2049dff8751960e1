"""Source mixing against a plain statement of its targets, on made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from tidewire.llm.source_mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, size string, copies int"


def some_docs(n=600):
    draw = random.Random(3)
    rows = [(k, "w " * int(draw.lognormvariate(4, 1)), draw.choice(["a", "a", "a", "B", "é", None]), "x", 7) for k in range(n)]
    return rows + [(n, None, "a", "x", 7), (n + 1, " \n", "empty", "x", 7), (None, "one two", "é", "x", 7), (5, rows[5][1], rows[5][2], "x", 7)]


def plain_targets(sizes, most):
    """Fill by weight; whoever is full leaves the rest to the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + k % 3 for k, s in enumerate(names)}
    target, left, still = dict.fromkeys(names, 0.0), float(sum(sizes.values())), [s for s in names if sizes[s]]
    while still:
        level = left / sum(weight[s] for s in still)
        full = [s for s in still if level * weight[s] > most * sizes[s]]
        for s in full or still:
            target[s] = most * sizes[s] if full else level * weight[s]
        left -= sum(target[s] for s in full)
        still = [s for s in still if s not in full] if full else []
    return target


@pytest.mark.parametrize("preference,docs_per_bucket", [(None, 1_000_000), ("length(bin(size))", 5)])
def test_sources_meet_their_targets(spark, preference, docs_per_bucket):
    rows = some_docs()

    def mixed(parts):
        table = spark.createDataFrame(rows, SCHEMA).repartition(parts)
        return sorted(map(tuple, mix_sources(table, F.col("place") % 3 + 1, preference=preference and F.expr(preference),
                                             docs_per_bucket=docs_per_bucket).collect()), key=str)

    got = mixed(3)
    assert got == mixed(7) and len(got) == len(rows)
    sizes = {}
    for _, text, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    target = plain_targets(sizes, 3)
    for source in sizes:
        own = [r for r in got if r[1] == source]
        assert all(r[3] == sizes[source] and r[4] == pytest.approx(target[source]) and 0 <= r[5] <= 3 for r in own)
        taken = sum(r[2] * r[5] for r in own)
        assert target[source] - 20 <= taken <= target[source] + 1e-6


def test_chances_are_kept_on_average(spark):
    """With equal texts a document of a source that gives half its words is taken half the time."""
    table = spark.createDataFrame([(k, "a b c", "s") for k in range(40)], "doc_id long, text string, source string")
    taken = [sum(r.copies for r in mix_sources(table, F.lit(1), volume=0.5, seed=s).filter("doc_id < 10").collect()) for s in range(4)]
    assert 10 <= sum(taken) <= 30


def test_nothing_to_mix(spark):
    for rows in ([], [(1, None, None, "x", 1)]):
        got = mix_sources(spark.createDataFrame(rows, SCHEMA), F.lit(1)).collect()
        assert [(r.size, r.target, r.copies) for r in got] == [(0, 0.0, 0)] * len(rows)
