"""Operators on texts, against plain statements of them, on small made-up rows."""

import random
import zlib

import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm import brute
from tidewire.llm.byte_bpe import PATTERN, Vocabulary, decode_ids, encode_texts
from tidewire.llm.components import connected_components
from tidewire.llm.decontamination import find_benchmark_windows
from tidewire.llm.exact_dedup import CuckooFilter, DigestIndex, find_exact_copies, index_digests, with_digest
from tidewire.llm.language_id import identify_languages, train_language_model
from tidewire.llm.license_scan import PHRASES, TEMPLATES, scan_licenses
from tidewire.llm.line_dedup import drop_repeated_lines
from tidewire.llm.ngram_jaccard import link_similar
from tidewire.llm.quality_classifier import quality_score, train_quality_model
from tidewire.llm.sharding import assign_shards
from tidewire.llm.substring_dedup import remove_repeated_passages


def some_rows(seed=1, n=60):
    """Made-up texts: copies, near-copies, shared passages and lines, and odd ones."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeé ß中ABC\t", k=draw.randint(1, 6))) for _ in range(300)]
    texts = [None, "", " \n\t ", "one", "One two", "é" * 30, "word " * 400, "a b " * 200, "\n\n", "'", "x y"]
    passage = " ".join(draw.choices(vocabulary, k=70))
    line = "A line that many texts share."
    for _ in range(n):
        words = draw.choices(vocabulary, k=draw.randint(1, 250))
        texts.append(draw.choice([" ", "\n", "  "]).join(words))
        kind = draw.random()
        if kind < 0.2:
            texts.append(texts[-1])
        elif kind < 0.5:
            words[draw.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
        elif kind < 0.7:
            texts.append(" ".join(words[:20]) + " " + passage + " " + " ".join(words[20:]))
        else:
            texts.append(f"{draw.choice(['', ' '])}{line.upper()}\n" + texts[-1] + f"\n{line}")
    draw.shuffle(texts)
    return [(3 * k - 20, t) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return some_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The further columns have names that the operators use for their own.
    table = spark.createDataFrame([(*r, "x", 1.0, None) for r in rows],
                                  "doc_id long, text string, label string, score double, hashes string")
    return table.repartition(5)


def result(table, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in table.collect()}


def test_lines(docs, rows):
    got = result(drop_repeated_lines(docs), "text", "n_lines", "n_dropped")
    assert got == brute.without_repeated_lines(rows)
    got = result(drop_repeated_lines(docs, min_docs=4), "text", "n_lines", "n_dropped")
    assert got == brute.without_repeated_lines(rows, min_docs=4)


@pytest.mark.parametrize("window", [50, 7])
def test_passages(docs, rows, window):
    got = result(remove_repeated_passages(docs, window=window), "text", "n_words", "n_removed")
    assert got == brute.without_repeated_passages(rows, window)


@pytest.mark.parametrize("ngram,percent", [(3, 90), (5, 80), (1, 50)])
def test_similar_groups(docs, rows, ngram, percent):
    got = result(link_similar(docs, ngram=ngram, percent=percent), "n_shingles", "component_id")
    assert got == brute.similar_groups(rows, ngram, percent)


def test_one_large_group_of_near_copies(spark):
    draw = random.Random(5)
    base = [f"w{k}" for k in range(120)]
    rows = []
    for k in range(300):
        words = list(base)
        for _ in range(draw.randint(1, 4)):
            words[draw.randrange(120)] = f"x{draw.random()}"
        rows.append((k, " ".join(words)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(link_similar(table), "n_shingles", "component_id") == brute.similar_groups(rows)


def test_near_copies_that_link_to_each_other_but_not_to_one_hub(spark):
    """Made-up texts in a chain: each links to its neighbours; copies of them lie between."""
    words = [f"w{k}" for k in range(140)]
    rows = [(k, " ".join(words[k // 2:k // 2 + 100])) for k in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for percent in (90, 97):
        assert result(link_similar(table, percent=percent), "n_shingles", "component_id") == brute.similar_groups(
            rows, percent=percent)


@pytest.mark.parametrize("few_edges", [0, 100])
def test_components(spark, few_edges):
    edges = [(k, k + 1) for k in range(0, 40)] + [(100, 90), (90, 95), (7, 7)]
    got = {r["node"]: r["component"] for r in
           connected_components(spark.createDataFrame(edges, "a long, b long"), few_edges).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 90: 90, 95: 90, 100: 90}


@pytest.mark.parametrize("per_block", [500_000, 20])
def test_benchmark_windows(spark, docs, rows, per_block):
    long = [t for _, t in rows if t and len(t.split()) > 60]
    items = [(1, " ".join(long[0].split()[5:40])), (2, "One, TWO"), (3, None), (10, "one"), (4, "... !"),
             (5, " ".join(long[1].split()[:12])), (6, " ".join(long[1].split()[3:30])), (7, "never seen here")]
    found = find_benchmark_windows(docs, spark.createDataFrame(items, "item_id long, text string"),
                                   windows_per_block=per_block)
    got = result(found.select("doc_id", "n_words", F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
                              .alias("n_hit"), "items"), "n_words", "n_hit", "items")
    assert got == brute.benchmark_hits(rows, items)
    none = find_benchmark_windows(docs, spark.createDataFrame([], "item_id long, text string"))
    assert none.filter("size(items) > 0").count() == 0 and none.count() == len(rows)


def test_licenses(spark):
    cut = TEMPLATES["isc"].split()
    texts = [None, "", "Under the MIT-License, or the mit license.", "GNU General\nPublic License", "mit no license",
             "intro words " + TEMPLATES["bsd"].upper() + " more words", " ".join(cut[:5] + cut[6:]), " ".join(cut[:9])]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = result(scan_licenses(table), "n_words", "phrases", "blocks")
    for doc_id, text in enumerate(texts):
        places = sorted((p["start"], p["label"]) for p in found[doc_id][1])
        assert (found[doc_id][0], places) == brute.phrase_places(text, PHRASES)
    labels = {k: {b["label"] for b in v[2]} for k, v in found.items()}
    assert labels == {0: set(), 1: set(), 2: set(), 3: set(), 4: set(), 5: {"bsd"}, 6: {"isc"}, 7: set()}


def test_exact_copies(docs, rows):
    ids = {}
    for doc_id, text in rows:
        ids.setdefault(text or "", []).append(doc_id)
    got = result(find_exact_copies(docs), "keep_id", "group_size", "kept")
    assert got == {k: (max(ids[t or ""]), len(ids[t or ""]), k == max(ids[t or ""])) for k, t in rows}


def test_digest_index_grows_forgets_and_continues(spark):
    draw = random.Random(2)
    keys = [draw.getrandbits(64) for _ in range(5000)]
    index = DigestIndex(capacity=8)
    for k, key in enumerate(keys):
        index.insert(key.to_bytes(8, "little") + bytes(24), k)
    assert len(index.live) == 5000 and all(key in index.filter for key in keys)
    for key in keys[:4000]:
        index.delete(key.to_bytes(8, "little") + bytes(24))
    assert sum(key in index.filter for key in keys[:4000]) < 40 and all(key in index.filter for key in keys[4000:])
    assert not CuckooFilter(4).delete(1)

    first = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "doc_id long, text string")
    later = spark.createDataFrame([(4, "a"), (5, "b")], "doc_id long, text string")
    gone = with_digest(first).filter("doc_id = 2").select("digest")
    grown = index_digests(with_digest(later), index=index_digests(with_digest(first)), deleted=gone)
    assert sorted((r["keep_id"], r["group_size"]) for r in grown.collect()) == [(4, 3), (5, 1)]


def test_shards(docs, rows):
    got = result(assign_shards(docs, {0: 1, 1: 1, 2: 2}, grown={0: 1, 1: 1, 2: 2, 3: 1}),
                 "shard", "slot", "grown_shard", "size", "text_crc32")
    for shard in range(3):
        slots = sorted(v[1] for v in got.values() if v[0] == shard)
        assert slots == list(range(len(slots)))
    assert all(grown in (shard, 3) for shard, _, grown, _, _ in got.values())
    raw = {k: (t or "").encode() for k, t in rows}
    assert all(v[3:] == (len(raw[k]) + 8, zlib.crc32(raw[k])) for k, v in got.items())


def test_shares_follow_weights(spark):
    table = spark.range(20000).selectExpr("id doc_id", "'' text")
    counts = {r["shard"]: r["count"] for r in assign_shards(table, {0: 1, 1: 3}).groupBy("shard").count().collect()}
    assert 0.23 < counts[0] / 20000 < 0.27


def test_tokens_round_trip(docs, rows):
    merges = [bytes([b]) for b in range(256)] + [b"wo", b"rd", b"word", b" word", b"ab", b" a", b"  ", "é".encode()]
    ranks = {token: k for k, token in enumerate(merges)}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = {k: library.encode_ordinary(t or "") for k, t in rows}
    vocabulary = Vocabulary(ranks)
    for chunk, overlap in ((50_000, 1_000), (40, 25), (15, 4)):  # short chunks: nearly every text is stitched
        encoded = encode_texts(docs, vocabulary, chunk_chars=chunk, overlap_chars=overlap)
        got = {r["doc_id"]: [int.from_bytes(r["ids"][k:k + 4], "little") for k in range(0, len(r["ids"]), 4)]
               for r in encoded.collect()}
        assert got == expected
    assert {k: bytes(v[0]).decode() for k, v in result(decode_ids(encoded, vocabulary), "decoded").items()} == {
        k: t or "" for k, t in rows}


def test_languages_held_out(spark):
    draw = random.Random(3)
    parts = {"aa": ["the", "ing", "sh", "wo"], "bb": ["sch", "ung", "ü", "ei"]}
    rows = [(k, " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(12)), lang)
            for k in range(200) for lang in [draw.choice(["aa", "bb"])]]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", "bb"), (902, "the", None)],
                                  "doc_id long, text string, lang string")
    model = train_language_model(table.filter("doc_id % 4 != 0"))
    got = result(identify_languages(table, model), "lang_pred", "score")
    assert all(got[k][0] == lang for k, _, lang in rows if k % 4 == 0)
    assert got[900] == got[901] == ("und", 0.0) and got[902][0] == "aa"
    assert all(0 <= score <= 1 for _, score in got.values())
    untaught = identify_languages(table, train_language_model(table.filter("lang = 'none'")))
    assert {r["lang_pred"] for r in untaught.collect()} == {"und"}


def test_quality_held_out(spark):
    draw = random.Random(4)
    rows = []
    for k in range(400):
        words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(draw.randint(20, 80))]
        good = k % 3 > 0
        rows.append((k, " ".join(words) + "." if good else "!! ".join(words).upper(), 100 if k % 7 else None, int(good)))
    table = spark.createDataFrame([*rows, (900, None, None, None), (901, "", 0, None)],
                                  "doc_id long, text string, n_chars long, quality int")
    model = train_quality_model(table, table.filter("doc_id % 5 != 0").select("doc_id", "quality"))
    got = result(table.select("doc_id", quality_score(spark, model).alias("score")), "score")
    held_out = [(got[k][0] >= 0.5) == bool(label) for k, _, _, label in rows if k % 5 == 0]
    assert sum(held_out) >= 0.95 * len(held_out)
    assert all(0 <= score <= 1 for score, in got.values())
    assert train_quality_model(table, table.limit(0)) is None


def test_empty_tables(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    for operator in (drop_repeated_lines, remove_repeated_passages, link_similar, find_exact_copies, scan_licenses):
        assert operator(table).count() == 0
    assert assign_shards(table, {0: 1}).count() == 0
    assert encode_texts(table, Vocabulary({bytes([b]): b for b in range(256)})).count() == 0
