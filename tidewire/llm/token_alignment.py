"""Align what two tokenizers make of the same texts.

Both cut a text's bytes into tokens.  Wherever a token of each ends at the same byte, a
group ends, so a text falls into the smallest groups of tokens that cover the same bytes.

A stretch of a text is held as a :class:`Fragment`: the tokens of both sides that end in
it, and the groups that end in it.  Tokens before its first group end are open to the
left, those after the last one open to the right.  Two neighbours compose into the
fragment of both stretches, in whatever order neighbours are taken.  So a very long text
is cut into byte ranges, whose fragments are made in parallel and composed as a tree.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache, cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.batches import bound_batches
from tidewire.llm.byte_bpe import Vocabulary

# Longer texts are cut.
CHUNK_CHARS = 50_000
# Fragments that one task composes: two levels reach past the longest string there can be.
FAN = 256

_WORD_SPACE = "▁"
# Old letters, and what a pre-token with a letter never goes on with.
_WORD_END = regex.compile("[A-Za-zÀ-ɏα-ωа-я一-鿿](?=[\\x00-\\x40、。，])")


class ByteLevelTokenizer:
    """A byte-level BPE from a ``tokenizers`` file; texts get a space in front.

    The ids of its tokens have to follow the order of its merges, as they do where the
    vocabulary was learnt together with them.
    """

    def __init__(self, path: str):
        self.path = path

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        """Each token's bytes: its characters stand for bytes, the printable ones for themselves
        and the others, in order, for U+0100 and on."""
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
        with open(self.path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        merged = [model["vocab"][left + right] for left, right in pairs]
        if merged != sorted(merged):
            raise ValueError(f"the ids in {self.path} don't follow its merges")
        return {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items()
                if len(token) == 1 or i <= merged[-1]}

    @cached_property
    def _vocabulary(self) -> Vocabulary:
        return Vocabulary(self._ranks)

    @cached_property
    def tokens(self) -> np.ndarray:
        return _table({i: token for token, i in self._ranks.items()})

    def can_cut(self, left: str, right: str) -> bool:
        """No pre-token holds both; ``_WORD_END`` offers no other places."""
        return True

    def encode(self, texts: list[str], first: list[bool]) -> list[np.ndarray]:
        return [np.frombuffer(self._vocabulary.encode(" " + t if f else t), "<u4")
                for t, f in zip(texts, first, strict=True)]


class PieceTokenizer:
    """A ``sentencepiece`` BPE with byte fallback, which puts a space in front itself."""

    def __init__(self, path: str):
        self.path = path

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_file=self.path)

    @cached_property
    def tokens(self) -> np.ndarray:
        model = self._model
        return _table({i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                       else model.id_to_piece(i).replace(_WORD_SPACE, " ").encode() for i in range(len(model))})

    @cached_property
    def _neighbours(self) -> set[str]:
        pieces = (t.decode() for i, t in enumerate(self.tokens) if not self._model.is_byte(i))
        return {p[k:k + 2] for p in pieces for k in range(len(p) - 1)}

    def can_cut(self, left: str, right: str) -> bool:
        """No token holds the two characters next to each other, so nothing merges across."""
        return left + right not in self._neighbours

    def encode(self, texts: list[str], first: list[bool]) -> list[list[int]]:
        # A line end, which is a token of its own, keeps the added space away from a later piece.
        whole = [t if f else "\n" + t for t, f in zip(texts, first, strict=True)]
        return [ids if f else ids[2:] for ids, f in zip(self._model.encode(whole, num_threads=1), first, strict=True)]


def _table(tokens: dict[int, bytes]) -> np.ndarray:
    out = np.full(max(tokens) + 1, b"", dtype=object)
    for i, token in tokens.items():
        out[i] = token
    return out


class Side:
    """A tokenizer with its tokens' lengths, built once in each process that uses it."""

    _built: dict[tuple, tuple] = {}

    def __init__(self, tokenizer: ByteLevelTokenizer | PieceTokenizer):
        self.kind, self.path = type(tokenizer), tokenizer.path

    @property
    def parts(self) -> tuple[ByteLevelTokenizer | PieceTokenizer, np.ndarray]:
        key = (self.kind, self.path)
        if key not in self._built:
            tokenizer = self.kind(self.path)
            self._built[key] = tokenizer, np.array([len(t) for t in tokenizer.tokens])
        return self._built[key]

    def cuts(self, text: str, size: int) -> list[int]:
        """Places about ``size`` characters apart at which the text can be encoded in pieces.
        A stretch without such a place stays whole."""
        tokenizer, places, at = self.parts[0], [0], size
        while at < len(text):
            ends = (m.end() for m in _WORD_END.finditer(text, at))
            cut = next((e for e in ends if tokenizer.can_cut(text[e - 1], text[e])), None)
            if cut is None:
                break
            places.append(cut)
            at = cut + size
        return places

    def encode(self, texts: list[str], first: list[bool]) -> list[np.ndarray | None]:
        """Ids of each text; None where their bytes are not the text's (with its space)."""
        tokenizer, _ = self.parts
        out = []
        for text, f, ids in zip(texts, first, tokenizer.encode(texts, first), strict=True):
            ids = np.array(ids, np.int64)
            same = b"".join(tokenizer.tokens[ids]) == (" " + text if f else text).encode()
            out.append(ids if same else None)
        return out


class Fragment(NamedTuple):
    """Token ids of both sides that end in a stretch of text.

    The last token of each group is held as its id's complement, a negative number.
    """

    a: np.ndarray
    b: np.ndarray

    def then(self, right: Fragment) -> Fragment:
        """The fragment of both stretches: what is open between them becomes one group."""
        return Fragment(np.concatenate([self.a, right.a]), np.concatenate([self.b, right.b]))

    def ids(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.where(side < 0, ~side, side) for side in self)

    def ends(self) -> tuple[np.ndarray, np.ndarray]:
        """How many tokens of each side stand before every group end."""
        return tuple(np.flatnonzero(side < 0) + 1 for side in self)


_NONE = np.zeros(0, np.int64)
EMPTY = Fragment(_NONE.astype("<i4"), _NONE.astype("<i4"))
_FIELDS = "a binary, b binary"


def align(a: np.ndarray, a_at: np.ndarray, b: np.ndarray, b_at: np.ndarray) -> Fragment:
    """Fragment of tokens ``a`` and ``b`` that end at bytes ``a_at`` and ``b_at``."""
    sides = a.astype("<i4"), b.astype("<i4")
    for ids, last in zip(sides, np.intersect1d(a_at, b_at, assume_unique=True, return_indices=True)[1:], strict=True):
        ids[last] = ~ids[last]
    return Fragment(*sides)


def _batch(keys: dict[str, pa.Array], fragments: list[Fragment]) -> pa.RecordBatch:
    columns = {f: pa.array([getattr(x, f).tobytes() for x in fragments], pa.binary())
               for f in Fragment._fields}
    return pa.RecordBatch.from_pydict({**keys, **columns})


def read_fragment(row: dict[str, bytes]) -> Fragment:
    return Fragment(*(np.frombuffer(row[f], "<i4") for f in Fragment._fields))


def _parts(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    for low in range(0, batch.num_rows, rows):
        yield batch.slice(low, rows)


def _align_short(side_a: Side, side_b: Side):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in _parts(batch)):
            texts = part.column(1).to_pylist()
            first, out = [True] * len(texts), []
            for text, a, b in zip(texts, side_a.encode(texts, first), side_b.encode(texts, first), strict=True):
                if not text or a is None or b is None:
                    out.append(EMPTY)
                else:
                    out.append(align(a, np.cumsum(side_a.parts[1][a]), b, np.cumsum(side_b.parts[1][b])))
            yield _batch({"doc_id": part.column(0)}, out)
    return run




_PIECE = "row long, doc_id long, side int, low long, first boolean, text string"
_PIECE_ARROW = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("side", pa.int32()), ("low", pa.int64()),
                          ("first", pa.bool_()), ("text", pa.string())])
_TOKENS = "row long, doc_id long, part long, side int, low long, ids binary, at binary"
_TOKENS_ARROW = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int64()), ("side", pa.int32()),
                           ("low", pa.int64()), ("ids", pa.binary()), ("at", pa.binary())])


def _cut_long(sides: tuple[Side, Side], size: int):
    """The pieces of each long text for either side, with the byte at which each begins."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, doc_id, text in (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True)):
            for side, cutter in enumerate(sides):
                places, low = cutter.cuts(text, size), 0
                for start, end in zip(places, [*places[1:], len(text)], strict=True):
                    piece = text[start:end]
                    yield pa.RecordBatch.from_pylist([{
                        "row": row, "doc_id": doc_id, "side": side, "low": low,
                        "first": start == 0, "text": piece}], schema=_PIECE_ARROW)
                    low += len(piece.encode()) + (start == 0)
    return run


def _encode_pieces(sides: tuple[Side, Side], size: int):
    """The tokens of each piece by the byte range in which they end.

    ``ids`` is null where the text can't be given back.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (r for b in batches for r in b.to_pylist()):
            ids, = sides[piece["side"]].encode([piece["text"]], [piece["first"]])
            rows, key = [], {k: piece[k] for k in ("row", "doc_id", "side", "low")}
            if ids is None:
                rows.append({**key, "part": 0, "ids": None, "at": None})
            else:
                at = piece["low"] + np.cumsum(sides[piece["side"]].parts[1][ids])
                parts = at // size
                for part in np.unique(parts):
                    here = parts == part
                    rows.append({**key, "part": int(part), "ids": ids[here].tobytes(), "at": at[here].tobytes()})
            yield pa.RecordBatch.from_pylist(rows, schema=_TOKENS_ARROW)
    return run


def _align_range(key: tuple, table: pa.Table) -> pa.Table:
    """The fragment of one byte range from the tokens that end in it."""
    rows = sorted(table.select(["side", "low", "ids", "at"]).to_pylist(), key=lambda r: (r["side"], r["low"]))
    whole = all(r["ids"] is not None for r in rows)
    tokens = [np.frombuffer(b"".join(r[c] for r in rows if r["side"] == side), np.int64) if whole else _NONE
              for side in (0, 1) for c in ("ids", "at")]
    keys = {"row": table["row"][:1].combine_chunks(), "doc_id": table["doc_id"][:1].combine_chunks(),
            "part": table["part"][:1].combine_chunks(), "whole": pa.array([whole])}
    return pa.Table.from_batches([_batch(keys, [align(*tokens)])])


def _compose(key: tuple, table: pa.Table) -> pa.Table:
    """Neighbouring fragments of one text as one."""
    rows = sorted(table.to_pylist(), key=lambda r: r["part"])
    whole = all(r["whole"] for r in rows)
    keys = {"row": table["row"][:1].combine_chunks(), "doc_id": table["doc_id"][:1].combine_chunks(),
            "part": pa.array([rows[0]["part"] // FAN]), "whole": pa.array([whole])}
    joined = _join([read_fragment(r) for r in rows]) if whole else EMPTY
    return pa.Table.from_batches([_batch(keys, [joined])])


def _join(fragments: list[Fragment]) -> Fragment:
    """Composes halves first, so that long arrays are copied few times."""
    if len(fragments) < 3:
        return reduce(Fragment.then, fragments, EMPTY)
    half = len(fragments) // 2
    return _join(fragments[:half]).then(_join(fragments[half:]))


def align_tokens(docs: DataFrame, a: ByteLevelTokenizer, b: PieceTokenizer, *, id_col: str = "doc_id",
                 text_col: str = "text", chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """The tokens of both tokenizers for a space and each whole text, and where groups end.

    Returns one row per input row: doc_id and the ids of both, a and b, as little-endian
    32-bit integers; see :func:`read_fragment`.  Both are empty for a text that is null, empty
    or not given back byte for byte by either tokenizer.  Special tokens' strings are plain text.  Repeated rows and null ids stay as they are.
    """
    bound_batches(docs.sparkSession)
    sides = Side(a), Side(b)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    is_long = F.char_length("text") > chunk_chars
    short = rows.filter(~is_long).mapInArrow(_align_short(*sides), f"doc_id long, {_FIELDS}")
    composed = f"row long, doc_id long, part long, whole boolean, {_FIELDS}"
    fragments = (rows.filter(is_long).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
                 .mapInArrow(_cut_long(sides, chunk_chars), _PIECE).repartition("row", "side", "low")
                 .mapInArrow(_encode_pieces(sides, chunk_chars), _TOKENS)
                 .groupBy("row", "part").applyInArrow(_align_range, composed)
                 .groupBy("row", F.floor(F.col("part") / FAN)).applyInArrow(_compose, composed)
                 .groupBy("row").applyInArrow(_compose, composed))
    return short.union(fragments.select("doc_id", *Fragment._fields))


def _links(f: Fragment) -> np.ndarray:
    """The linked tokens as a's id * 2^32 + b's id: of each group, the last ones."""
    return (~f.a[f.a < 0]).astype(np.int64) << 32 | ~f.b[f.b < 0]


class LinkCounts(NamedTuple):
    """How often pairs of tokens are linked in all texts, that is, end at the same byte.

    Of two tokens that end together, one ends with the other's bytes.  So each token has at
    most as many partners shorter than itself as it has bytes, and the counts are bounded by
    the vocabularies, however many texts there are.
    """

    pairs: np.ndarray
    n: np.ndarray
    highest: np.ndarray  # by b's id

    def of(self, f: Fragment) -> tuple[int, int, int]:
        """Links of a text, those whose count is the highest of b's token, and all counts summed."""
        links = _links(f)
        n = self.n[np.searchsorted(self.pairs, links)]
        return len(links), int((n == self.highest[links & 0xFFFFFFFF]).sum()), int(n.sum())


def count_links(aligned: DataFrame) -> LinkCounts:
    """Count the links of all rows; each task adds up its own first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n = _NONE, _NONE
        for part in (p for batch in batches for p in _parts(batch, 1024)):
            pairs, at = np.unique(np.concatenate([pairs, *(_links(read_fragment(r)) for r in part.to_pylist())]),
                                  return_inverse=True)
            n = np.bincount(at, np.concatenate([n, np.ones(len(at) - len(n), np.int64)]), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(n, pa.int64())], names=["pair", "n"])

    counts = (aligned.select(*Fragment._fields).mapInArrow(count, "pair long, n long")
              .groupBy("pair").agg(F.sum("n").alias("n")).orderBy("pair").toArrow())
    pairs, n = (counts[c].to_numpy() for c in ("pair", "n"))
    highest = np.zeros(int((pairs & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, pairs & 0xFFFFFFFF, n)
    return LinkCounts(pairs, n, highest)


@cache
def _decimals(n: int) -> np.ndarray:
    """The digits of 0 to n - 1, one number a row, with room for a byte after them."""
    width = len(str(n)) + 1
    return np.array([str(k) for k in range(n)], f"S{width}").view(np.uint8).reshape(n, width)


def groups_text(f: Fragment) -> bytes:
    """The groups as ``a1,a2|b1;a3|b2,b3``."""
    (a, b), (a_ends, b_ends) = f.ids(), f.ends()
    digits = _decimals(1 << int(max(a.max(initial=0), b.max(initial=0))).bit_length())
    out = np.zeros((len(a) + len(b), digits.shape[1]), np.uint8)
    # A group's tokens of a come after all earlier ones of b, those of b after its own of a.
    in_a, in_b = (np.diff(ends, prepend=0) for ends in (a_ends, b_ends))
    place_a = np.arange(len(a)) + np.repeat(b_ends - in_b, in_a)
    place_b = np.arange(len(b)) + np.repeat(a_ends, in_b)
    out[place_a], out[place_b] = digits[a], digits[b]
    out[:, -1] = ord(",")
    out[place_a[a_ends - 1], -1], out[place_b[b_ends - 1], -1] = ord("|"), ord(";")
    return out[out > 0].tobytes()[:-1]
