"""The operators on whole tables with nulls and copies, against plain statements of what they return."""

import hashlib
import os
import zlib
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import brute
from tidewire.llm import queries
from tidewire.llm.byte_bpe import PATTERN, read_ranks
from tidewire.llm.license_scan import PHRASES

needs_vocabularies = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def docs(spark, odd):
    return {r.doc_id: r for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def rows(docs):
    return [(k, r.text) for k, r in docs.items()]


@pytest.fixture
def run(spark, odd, docs):
    def rows_of(query):
        found = query(spark, odd).collect()
        assert Counter(r.doc_id for r in found) == Counter(docs.keys())
        return {r.doc_id: tuple(r)[1:] for r in found}
    return rows_of


def test_quality(spark, odd, run):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{odd}/labels.parquet").collect()}
    found = run(queries.document_quality)
    assert all(held == (fold(k, 4) == 2) and 0 <= score <= 1 and good == (score >= 0.7) for k, (held, score, good) in found.items())
    right = [good == labels[k] for k, (held, _, good) in found.items() if held and labels.get(k) is not None]
    assert sum(right) >= 0.9 * len(right) > 0


def test_copies(run, rows):
    ids = {}
    for doc_id, text in rows:
        ids.setdefault(text or "", []).append(doc_id)
    assert run(queries.document_copies) == {
        k: (max(ids[t or ""]), len(ids[t or ""]), k == max(ids[t or ""]), sha(t or "")) for k, t in rows}


def test_shards(run, rows):
    found = run(queries.document_shards)
    slots = {}
    for doc_id, text in rows:
        size, crc, law, shard, slot, grown = found[doc_id]
        assert (size, crc, law) == (len((text or "").encode()) + 8, zlib.crc32((text or "").encode()), "key")
        assert 0 <= shard < 24 and grown in (shard, 24)
        slots.setdefault(shard, []).append(slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_benchmark(spark, odd, run, rows):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect()]
    assert run(queries.benchmark_leaks) == {k: (n, hit, len(ids), sha(",".join(ids)), hit > 0)
                                            for k, (n, hit, ids) in brute.benchmark_hits(rows, items).items()}


def test_languages(run, docs):
    found = run(queries.document_languages)
    assert all(held == (fold(k, 5) == 0) for k, (held, _, _) in found.items())
    right = [found[k][1] == r.lang for k, r in docs.items() if found[k][0] and r.lang and r.text]
    assert sum(right) >= 0.9 * len(right) > 0


def test_passages_and_lines(run, rows):
    for query, plain in ((queries.repeated_passages, brute.without_repeated_passages),
                         (queries.repeated_lines, brute.without_repeated_lines)):
        assert run(query) == {k: (n, gone, sha(text)) for k, (text, n, gone) in plain(rows).items()}


def test_similar(run, rows):
    assert run(queries.similar_documents) == brute.similar_groups(rows)


def test_licenses(run, rows):
    found = run(queries.document_licenses)
    for doc_id, text in rows:
        n_words, places = brute.phrase_places(text, PHRASES)
        starts, labels = [p[0] for p in places], sorted({p[1] for p in places})
        assert found[doc_id][:5] == (n_words, len(places), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert set(labels) <= set(found[doc_id][5].split(",")) | {""} and 0 <= found[doc_id][6] <= 1


def test_mix(run, rows):
    found = run(queries.source_mix)
    sizes = {k: len(brute.SPACED.findall(t or "")) for k, t in rows}
    assert all(v[0] == sizes[k] and 0 <= v[3] <= 3 * v[0] for k, v in found.items())


@needs_vocabularies
def test_tokens(run, rows):
    library = tiktoken.Encoding("multi", pat_str=PATTERN, special_tokens={}, mergeable_ranks=read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS_FILE)))
    expected = {}
    for doc_id, text in rows:
        ids = library.encode_ordinary(text or "")
        expected[doc_id] = (len(ids), sha(b"".join(i.to_bytes(4, "little") for i in ids)), sha(text or ""))
    assert run(queries.document_tokens) == expected


@needs_vocabularies
def test_pipeline(spark, odd, docs):
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, odd).collect()}
    assert 0 < len(kept) < len(docs) and all(r.text == (docs[k].text or "") and 4 * r.n_tokens == len(r.ids) for k, r in kept.items())
    left = [(k, r.text) for k, r in kept.items()]
    assert all(group == k for k, (_, group) in brute.similar_groups(left, 5, 80).items())
    assert len({t for _, t in left}) == len(left)
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect()]
    assert not any(hit for _, hit, _ in brute.benchmark_hits(left, items).values())


@needs_vocabularies
def test_tokenising_needs_one_python_worker_a_task(spark, odd, docs, capsys):
    found = corpus_pipeline.tokenise(spark, spark.read.parquet(f"{odd}/documents.parquet"), odd)
    found.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert {r.doc_id: r.text for r in found.collect()} == {k: r.text or "" for k, r in docs.items()}


@needs_vocabularies
def test_pipeline_without_documents(spark, odd, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(f"{odd}/{name}.parquet")
        table.filter(F.lit(name == "benchmark")).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
