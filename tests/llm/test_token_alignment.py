"""Token groups against a plain walk over both token lists, on made-up texts."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.test_texts import some_rows
from tidewire.llm.token_alignment import (
    EMPTY,
    ByteLevelTokenizer,
    Fragment,
    PieceTokenizer,
    align_tokens,
    count_links,
    groups_text,
    read_fragment,
)

FOLDER = os.environ["TOKENIZER_DIR"]
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
ODD = [None, "", " ", "<|endoftext|> <s>", "a▁b", "don't  stop\n\n x", "中文字符" * 40, "a" * 900, "1, 2; é" * 90, "\x00\r\n\t"]


def plain_groups(text, one, other, bytes_of):
    if not text:
        return []
    sides = [one.encode(" " + text, add_special_tokens=False).ids, other.encode(text)]
    tokens = [[(i, of[i]) for i in ids] for ids, of in zip(sides, bytes_of, strict=True)]
    if any(b"".join(b for _, b in side) != (" " + text).encode() for side in tokens):
        return []
    groups, at, open_ = [], [0, 0], [[], []]
    ahead = [iter(t) for t in tokens]
    while True:
        side = int(at[1] < at[0])
        token = next(ahead[side], None)
        if token is None:
            return groups
        open_[side].append(token[0])
        at[side] += len(token[1])
        if at[0] == at[1]:
            groups.append(tuple(map(tuple, open_)))
            open_ = [[], []]


@pytest.mark.parametrize("chunk_chars", [50_000, 60])
def test_groups_and_counts(spark, chunk_chars):
    rows = [(k, t, "x") for k, t in enumerate(ODD + [t for _, t in some_rows(n=25)])] + [(None, "a b", "x"), (3, ODD[3], "x")]
    one, other = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    one.encode_special_tokens = True
    a, b = ByteLevelTokenizer(A), PieceTokenizer(B)
    expected = [(k, plain_groups(t, one, other, (a.tokens, b.tokens))) for k, t, _ in rows]
    aligned = align_tokens(spark.createDataFrame(rows, "doc_id long, text string, a string").repartition(3), a, b, chunk_chars=chunk_chars)
    got = [(r["doc_id"], groups_text(read_fragment(r)).decode()) for r in map(lambda r: r.asDict(), aligned.collect())]
    text = [(k, ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)) for k, groups in expected]
    assert sorted(got, key=str) == sorted(text, key=str)

    links = Counter((g[0][-1], g[1][-1]) for _, groups in expected for g in groups)
    counts = count_links(aligned)
    assert {(p >> 32, p & 0xFFFFFFFF): n for p, n in zip(counts.pairs.tolist(), counts.n.tolist(), strict=True)} == links
    some = next(r.asDict() for r in aligned.collect() if r.doc_id == 5)
    own = [(g[0][-1], g[1][-1]) for g in expected[5][1]]
    best = [links[p] == max(n for q, n in links.items() if q[1] == p[1]) for p in own]
    assert counts.of(read_fragment(some)) == (len(own), sum(best), sum(links[p] for p in own))


def test_composing_fragments_is_associative():
    x, y, z = (Fragment(np.array(a, "<i4"), np.array(b, "<i4")) for a, b in [([1, ~2, 3], [~4]), ([5], []), ([~6], [7, ~8])])
    for left, right in ((x.then(y).then(z), x.then(y.then(z))), (EMPTY.then(x), x), (x.then(EMPTY), x)):
        assert all(np.array_equal(p, q) for p, q in zip(left, right, strict=True))
    assert groups_text(x.then(y).then(z)) == b"1,2|4;3,5,6|7,8"


def test_no_documents(spark):
    aligned = align_tokens(spark.createDataFrame([], "doc_id long, text string"), ByteLevelTokenizer(A), PieceTokenizer(B))
    assert aligned.collect() == [] and len(count_links(aligned).pairs) == 0
