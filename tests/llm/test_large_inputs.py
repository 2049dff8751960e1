"""Very long texts and very common keys give what small ones give."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute
from tidewire.llm import license_scan
from tidewire.llm.language_id import BUCKETS, _buckets
from tidewire.llm.license_scan import TEMPLATES, scan_licenses
from tidewire.llm.line_dedup import drop_repeated_lines
from tidewire.llm.ngram_jaccard import link_similar
from tidewire.llm.skew import join_counted
from tidewire.llm.words import texts
from tidewire.session import checkpoint_root


@pytest.mark.parametrize("text", ["añb€😀c" * 40, "x" * 200, "😀" * 90, "ab" * 33 + "é"])
@pytest.mark.parametrize("piece_bytes", [1, 7, 64])
def test_pieces_of_a_text_have_its_character_runs(text, piece_bytes):
    def counts(size):
        total = np.zeros(BUCKETS + 1, np.int64)
        for run in texts(pa.array([text])):
            for bucket, offsets in _buckets(run, size):
                assert offsets[-1] == len(bucket)
                total += np.bincount(bucket, minlength=BUCKETS + 1)
        return total

    assert (counts(piece_bytes) == counts(1 << 20)).all()


def some_notices(draw, n_words):
    """Made-up text: notices with words lost or changed, between other words."""
    words = []
    while len(words) < n_words:
        notice = brute.PLAIN.findall(brute.lower(draw.choice(list(TEMPLATES.values()))))
        words += [draw.choice(["other", w, w, w, w, w, w, w, w]) for w in notice if draw.random() > 0.05]
        words += draw.choices(["some", "other", "license", "software", "the"], k=draw.randint(0, 60))
    return " ".join(words)


def test_notices(spark):
    draw = random.Random(8)
    rows = [(k, some_notices(draw, n)) for k, n in enumerate([5, 30, 200, 900, 900])]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for row in found:
        got = {(b["label"], b["start"], b["end"], round(b["containment"], 9)) for b in row["blocks"]}
        assert got == brute.notice_blocks(dict(rows)[row["doc_id"]], TEMPLATES, license_scan.CONTAINMENT)


def test_notices_do_not_depend_on_the_span(monkeypatch):
    words = np.array([1, 2, 3, 4, 5, 9, 9, 1, 2, 3, 4, 9] * 20, np.uint64)
    template = license_scan._Template("x", np.array([1, 2, 3, 4, 5], np.uint64), 5, 4)
    at = np.flatnonzero(words <= 2)
    whole = license_scan._blocks(template, words, at)
    monkeypatch.setattr(license_scan, "SPAN_WORDS", 3)
    assert whole and license_scan._blocks(template, words, at) == whole


def test_common_keys_are_joined_in_parts(spark):
    rows = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id) k")
    unique = rows.groupBy("k").count().withColumnRenamed("count", "n").withColumn("twice", 2 * rows.k)
    joined = join_counted(rows, unique, ["k"], "id", total=3000, common_rows=10)
    assert sorted(map(tuple, joined.select("id", "k", "twice").collect())) == [
        (i, 0 if i % 3 == 0 else i, 0 if i % 3 == 0 else 2 * i) for i in range(3000)]


def test_a_line_of_most_documents(spark):
    rows = [(k, f"a line that all of them share\nown line number {k}\n{'and a third' * (k % 2)}") for k in range(2500)]
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"])
           for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute.without_repeated_lines(rows)


@pytest.mark.parametrize(("ngram", "percent"), [(3, 90), (5, 80)])
def test_near_copies_are_compared_about_once_each(spark, ngram, percent):
    draw = random.Random(8)
    rows = []
    for family in range(5):
        words = [f"w{draw.randrange(10**6)}" for _ in range(300)]
        for k in range(40):
            # One word of each copy is changed, made up for the test.
            copy = list(words)
            copy[draw.randrange(300)] = f"changed{k}"
            rows.append((family * 40 + k, " ".join(copy)))
    root = Path(checkpoint_root(spark).removeprefix("file:")) / "tidewire"
    earlier = set(root.glob("similar-*"))
    found = link_similar(spark.createDataFrame(rows, "doc_id long, text string"), ngram=ngram, percent=percent).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 40 for i, _ in rows}
    work, = set(root.glob("similar-*")) - earlier
    compared = sum(spark.read.parquet(str(p)).count() for p in work.glob("*-pairs"))
    assert compared <= len(rows)


def test_only_texts_of_similar_documents_are_shuffled(spark):
    draw = random.Random(8)
    rows = [(k, " ".join(f"{draw.randrange(16**12):x}" for _ in range(1000))) for k in range(300)]
    # Near-copies of the first three, made up for the test.
    rows += [(300 + k, rows[k][1] + " changed") for k in range(3)]
    folders = [Path(d.getPath()) for d in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]

    def shuffled():
        return {p: p.stat().st_size for folder in folders for p in folder.rglob("shuffle_*.data")}

    setting, earlier = "spark.sql.autoBroadcastJoinThreshold", shuffled()
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as if the tables were large
    try:
        found = link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    finally:
        spark.conf.set(setting, before)
    assert {r.doc_id: r.component_id for r in found} == {k: k % 300 for k, _ in rows}
    assert sum(size for p, size in shuffled().items() if p not in earlier) < sum(len(text) for _, text in rows) / 2
