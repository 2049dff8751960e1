"""Find benchmark items in a corpus with a prefix-filtered set join.

An item is cut into windows of consecutive words.  A document can only hold a window
if it holds each of its shingles, so one is enough to look for: the one that is
rarest in the corpus.  Where it occurs, its place in the window says where the window
would have to start; that place must lie within the document, and the words there are
then compared one by one.

The corpus is read in place and never shuffled.  The items go to the tasks, in blocks
of a fixed number of windows, so that a benchmark of any size needs bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.batches import bound_batches
from tidewire.llm.probing import KeySet, count_shingles, lower_words, shingles
from tidewire.llm.words import covered, texts

SHINGLE_WORDS = 3
WINDOWS_PER_BLOCK = 500_000
_SPANS = "array<struct<start:bigint,end:bigint>>"


def _windows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch.column(1)):
                words, hashes = lower_words(part)
                items = batch.column(0)[part.rows].to_pylist()
                rows = [(items[k], hashes[i:min(i + size, high)].tobytes())
                        for k, (low, high) in enumerate(zip(words.first, words.first[1:], strict=False))
                        for i in range(low, max(high - size, low) + 1) if high > low]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())],
                    names=["item_id", "words"])
    return run


class _Prefixes(NamedTuple):
    """Windows by their rarest shingle: ``windows[bounds[k]:bounds[k + 1]]`` have key k."""

    keys: KeySet
    bounds: np.ndarray
    windows: np.ndarray
    places: np.ndarray


class _Block(NamedTuple):
    words: np.ndarray
    sizes: np.ndarray
    items: list[str]
    by_size: dict[int, _Prefixes]


def _prepare(rows: pa.Table, docs: DataFrame, text_col: str) -> _Block:
    """Give each window the shingle that is rarest in the corpus."""
    sequences = [np.frombuffer(w, np.uint64) for w in rows["words"].to_pylist()]
    sizes = np.array([len(w) for w in sequences])
    words = np.zeros((len(sequences), sizes.max()), np.uint64)
    for k, sequence in enumerate(sequences):
        words[k, :len(sequence)] = sequence
    parts = {k: [shingles(w, k) for w in sequences if min(SHINGLE_WORDS, len(w)) == k]
             for k in {min(SHINGLE_WORDS, int(n)) for n in sizes}}
    counts = count_shingles(docs, text_col, {k: np.concatenate(v) for k, v in parts.items()})
    by_size = {}
    for size, own in parts.items():
        windows = np.flatnonzero(np.minimum(sizes, SHINGLE_WORDS) == size)
        places = np.array([min(range(len(s)), key=lambda i, s=s: (counts.get(int(s[i]), 0), int(s[i])))
                           for s in own])
        chosen = np.array([s[i] for s, i in zip(own, places, strict=True)], np.uint64)
        order, keys = np.argsort(chosen, kind="stable"), KeySet(chosen)
        bounds = np.append(np.searchsorted(chosen[order], keys.keys), len(order))
        by_size[size] = _Prefixes(keys, bounds, windows[order], places[order])
    return _Block(words, sizes, rows["item_id"].to_pylist(), by_size)


def _occurrences(block: _Block, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every window in the text's words, and which window."""
    starts, found = [], []
    for size, prefix in block.by_size.items():
        at, key = prefix.keys.find(shingles(hashes, size))
        n = prefix.bounds[key + 1] - prefix.bounds[key]
        entry = np.repeat(prefix.bounds[key] - np.cumsum(n) + n, n) + np.arange(n.sum())
        at, window = np.repeat(at, n), prefix.windows[entry]
        start, length = at - prefix.places[entry], block.sizes[window]
        document = np.searchsorted(first, at, side="right") - 1
        fits = (start >= first[document]) & (start + length <= first[document + 1])
        start, window, length = start[fits], window[fits], length[fits]
        same = np.ones(len(start), bool)
        for i in range(block.words.shape[1]):
            here = same & (i < length)
            same[here] = hashes[start[here] + i] == block.words[window[here], i]
        starts.append(start[same])
        found.append(window[same])
    return np.concatenate(starts), np.concatenate(found)


def _ranges(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _match(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        names = np.array(block.items, dtype=object)
        for batch in batches:
            out = []
            for part in texts(batch.column(1)):
                words, hashes = lower_words(part)
                start, window = _occurrences(block, hashes, words.first)
                document = np.searchsorted(words.first, start, side="right") - 1
                order = np.argsort(document, kind="stable")
                cut = np.searchsorted(document[order], np.arange(len(words.first)))
                earlier = zip(batch.column(2)[part.rows], batch.column(3)[part.rows], strict=True)
                for k, (spans, items) in enumerate(earlier):
                    spans, items = spans.as_py() or [], items.as_py() or []
                    own, low = order[cut[k]:cut[k + 1]], words.first[k]
                    if len(own):
                        begins = [*(start[own] - low), *(s["start"] for s in spans)]
                        ends = [*(start[own] - low + block.sizes[window[own]]), *(s["end"] for s in spans)]
                        marks = covered(np.array(begins), np.array(ends), words.first[k + 1] - low)
                        spans = [{"start": a, "end": b} for a, b in zip(*_ranges(marks), strict=True)]
                        items = sorted({*items, *names[window[own]]})
                    out.append((words.first[k + 1] - low, spans, items))
            n_words, spans, items = zip(*out, strict=True) if out else ((), (), ())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(spans, kind), pa.array(items, pa.list_(pa.string())),
                 pa.array(n_words, pa.int64())], names=["doc_id", "text", "spans", "items", "n_words"])
    return run


def find_benchmark_windows(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                           item_id_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                           windows_per_block: int = WINDOWS_PER_BLOCK) -> DataFrame:
    """Where the words of each document repeat ``window`` consecutive words of an item.

    Words are runs of letters, digits and non-ASCII characters with A-Z lower-cased.  An
    item with fewer words than a window is one window; one without words has none.

    Returns one row per input row: doc_id, text, spans (hit ranges of words, end
    exclusive), items (sorted ids, as text), n_words.  A null text has no words; an item
    without an id is listed as an empty text.
    """
    windows = (items.select(F.coalesce(F.col(item_id_col).cast("string"), F.lit("")).alias("item_id"),
                            F.col(item_text_col).alias("text"))
               .mapInArrow(_windows(window), "item_id string, words binary").distinct())
    blocks = max(1, -(-windows.count() // windows_per_block))
    bound_batches(docs.sparkSession)
    found = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                        F.lit(None).cast(_SPANS).alias("spans"), F.lit(None).cast("array<string>").alias("items"))
    for k in range(blocks):
        rows = windows.filter(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == k).toArrow()
        if len(rows) or k == 0:
            block = _prepare(rows, docs, text_col) if len(rows) else _Block(
                np.zeros((0, 0), np.uint64), np.zeros(0, np.int64), [], {1: _Prefixes(
                    KeySet(np.zeros(0, np.uint64)), np.zeros(1, np.int64), *[np.zeros(0, np.int64)] * 2)})
            shared = docs.sparkSession.sparkContext.broadcast(block)
            found = found.select("doc_id", "text", "spans", "items").mapInArrow(
                _match(shared), f"doc_id long, text string, spans {_SPANS}, items array<string>, n_words long")
    return found
