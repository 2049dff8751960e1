"""Remove passages that repeat across documents, by fixed-block anchors.

A passage of ``window`` words always holds a whole block of half as many words on its
document's own grid.  So the blocks of every document are indexed, every rolling
window of block length probes the index, and each hit is extended: the passages around
it, in both documents, are compared in full, and every word of a passage that an
earlier document holds is removed.  Runs of such passages are the maximal repeats.

Hashes move, not words: each task sorts what it has by hash bucket and sends one packed
row for each bucket.  A document sends a hash once, however often it repeats it.  The
texts are dealt out by id once, and both later steps read that same exchange.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.batches import bound_batches
from tidewire.llm.packing import binary, joined
from tidewire.llm.words import (
    BETWEEN_SPACES,
    Texts,
    covered,
    find_words,
    hash_ranges,
    hash_windows,
    mix,
    texts,
    whole_windows,
)

WINDOW_WORDS = 50
# Hashes are dealt over one bucket for so many bytes of text, however many tasks there are.
BUCKET_BYTES = 16 << 20
LEAST_BUCKETS = 24
NO_ID = -(1 << 63)
_PACKED = "bucket int, kind int, docs binary, counts binary, hashes binary"
_BLOCK, _PROBE, _PASSAGE, _FOUND = range(4)


def _pack(kind: int, ids: np.ndarray, document: np.ndarray, bucket: np.ndarray, hashes: np.ndarray,
          buckets: int) -> pa.RecordBatch:
    """One row a bucket: its documents, how many hashes each has, and these."""
    if hashes.dtype == np.uint32 and max(len(ids), buckets) <= 1 << 16:  # all three fit one number
        order = np.argsort(bucket.astype(np.uint64) << np.uint64(48) | document.astype(np.uint64) << np.uint64(32)
                           | hashes.astype(np.uint64))
    else:
        order = np.lexsort((hashes, document, bucket))
    bucket, document, hashes = bucket[order], document[order], hashes[order]
    run = np.ones(len(order), bool)
    run[1:] = (bucket[1:] != bucket[:-1]) | (document[1:] != document[:-1])
    new = run.copy()
    new[1:] |= hashes[1:] != hashes[:-1]
    bucket, document, hashes, run = bucket[new], document[new], hashes[new], np.flatnonzero(run[new])
    counts = np.diff(np.append(run, len(hashes))).astype(np.uint32)
    each = np.arange(buckets + 1)
    runs = np.searchsorted(bucket[run], each)
    packed = [pa.array(each[:-1], pa.int32()), pa.array([kind] * buckets, pa.int32()),
              binary(ids[document[run]], runs), binary(counts, runs), binary(hashes, np.searchsorted(bucket, each))]
    rows = pa.RecordBatch.from_arrays(packed, names=["bucket", "kind", "docs", "counts", "hashes"])
    return rows.filter(pa.array(np.diff(runs) > 0))


def _unpack(group: pa.Table, kind: int, of: type) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of every entry."""
    group = group.filter(pc.equal(group["kind"], kind))
    docs, counts, hashes = joined(group["docs"], np.int64), joined(group["counts"], np.uint32), joined(group["hashes"], of)
    return np.repeat(docs, counts), hashes


def _return(docs: np.ndarray, hashes: np.ndarray, buckets: int) -> pa.Table:
    """What a bucket of hashes found, on its way back: one packed row a bucket of documents."""
    ids, document = np.unique(docs, return_inverse=True)
    home = (mix(ids.astype(np.uint64)) % np.uint64(buckets)).astype(np.uint32)
    return pa.Table.from_batches([_pack(_FOUND, ids, document, home[document], hashes, buckets)])


def _gather(group: pa.Table) -> pa.Table:
    """All hashes found for each document of a bucket."""
    docs, hashes = _unpack(group, _FOUND, np.uint64)
    order = np.argsort(docs, kind="stable")
    ids, first = np.unique(docs[order], return_index=True)
    return pa.table([pa.array(ids), binary(hashes[order], np.append(first, len(order)))], names=["doc_id", "found"])


def _spread(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and 32 further bits of each hash."""
    return (hashes % np.uint64(buckets)).astype(np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)


def _anchors(window: int, buckets: int):
    block = window // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for part in texts(batch.column(1)):
                words = find_words(part.data, part.offsets, BETWEEN_SPACES)
                rolling = hash_windows(hash_ranges(part.data, words.starts, words.ends), block)
                at = whole_windows(words, block)
                document = words.document[at]
                long_enough = np.diff(words.first)[document] >= window
                at, document = at[long_enough], document[long_enough]
                bucket, rest = _spread(rolling[at], buckets)
                on_grid = (at - words.first[document]) % block == 0
                own = ids[part.rows]
                yield _pack(_BLOCK, own, document[on_grid], bucket[on_grid], rest[on_grid], buckets)
                yield _pack(_PROBE, own, document, bucket, rest, buckets)
    return run


def _probe(buckets: int):
    """Blocks that a later document holds anywhere, and probes that an earlier one has as a block."""
    def run(group: pa.Table) -> pa.Table:
        holder, block = _unpack(group, _BLOCK, np.uint32)
        prober, probe = _unpack(group, _PROBE, np.uint32)
        order = np.lexsort((holder, block))
        holder, block = holder[order], block[order]
        index, first = np.unique(block, return_index=True)
        at = np.minimum(np.searchsorted(index, probe), max(len(index) - 1, 0))
        hit = np.flatnonzero(index[at] == probe) if len(index) else at[:0]
        at, prober, probe = at[hit], prober[hit], probe[hit]
        latest = np.full(len(index), np.iinfo(np.int64).min)
        np.maximum.at(latest, at, prober)
        known = prober > holder[first][at]
        used = latest[np.searchsorted(index, block)] > holder
        hashes = np.concatenate([probe[known], block[used]]).astype(np.uint64)
        return _return(np.concatenate([prober[known], holder[used]]),
                       hashes | np.uint64(group["bucket"][0].as_py() << 32), buckets)
    return run


def _held(column: pa.Array, row: int) -> np.ndarray:
    """The hashes found for a document."""
    return np.frombuffer(column[row].as_py() or b"", np.uint64)


def _passages(part: Texts, window: int):
    """Words and two independent hashes of each document's windows."""
    words = find_words(part.data, part.offsets, BETWEEN_SPACES)
    hashes = hash_ranges(part.data, words.starts, words.ends)
    return words, hashes, hash_windows(hashes, window)


def _extend(window: int, buckets: int):
    block = window // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for part in texts(batch.column(1)):
                words, hashes, whole = _passages(part, window)
                bucket, rest = _spread(hash_windows(hashes, block), buckets)
                anchors = rest.astype(np.uint64) | bucket.astype(np.uint64) << np.uint64(32)
                found = []
                for k, (low, high) in enumerate(zip(words.first, words.first[1:], strict=False)):
                    hit = np.flatnonzero(np.isin(anchors[low:max(high - block + 1, low)], _held(batch.column(2), part.rows.start + k)))
                    # Every passage of this document that holds an anchor.
                    near = covered(np.maximum(hit + block - window, 0), hit + 1, max(high - low, 1))
                    found.append(low + np.flatnonzero(near[:max(high - low - window + 1, 0)]))
                document = np.repeat(np.arange(len(found)), [len(f) for f in found])
                at = np.concatenate([*found, np.zeros(0, np.int64)]).astype(np.int64)
                second = hash_windows(hash_ranges(part.data, words.starts, words.ends, seed=1), window)
                yield _pack(_PASSAGE, ids[part.rows], document, (second[at] % np.uint64(buckets)).astype(np.uint32),
                            whole[at], buckets)
    return run


def _compare(buckets: int):
    """Passages that an earlier document holds too."""
    def run(group: pa.Table) -> pa.Table:
        docs, hashes = _unpack(group, _PASSAGE, np.uint64)
        order = np.lexsort((docs, hashes))
        docs, hashes = docs[order], hashes[order]
        new = np.ones(len(order), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        later = docs > docs[new][np.cumsum(new) - 1]
        return _return(docs[later], hashes[later], buckets)
    return run


def _remove(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch.column(1)):
                words, _, whole = _passages(part, window)
                raw, kept, removed = part.data.tobytes(), [], []
                for k, (low, high) in enumerate(zip(words.first, words.first[1:], strict=False)):
                    hit = np.flatnonzero(np.isin(whole[low:max(high - window + 1, low)],
                                                 _held(batch.column(2), part.rows.start + k)))
                    gone = covered(hit, hit + window, high - low)
                    kept.append(b" ".join(raw[words.starts[i]:words.ends[i]] for i in low + np.flatnonzero(~gone)))
                    removed.append(int(gone.sum()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.rows], pa.array(kept, pa.binary()).cast(pa.string()),
                     pa.array(np.diff(words.first)), pa.array(removed, pa.int64())],
                    names=["doc_id", "text", "n_words", "n_removed"])
    return run


def remove_repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the passages that a document with a smaller id holds as well.

    A passage is ``window`` consecutive words, and words are what stands between ASCII
    white space.  All passages are judged on the texts as they come in.

    Returns one row per input row: doc_id, text (the words left, one space between
    them), n_words (before), n_removed.  A null text has no words.  Rows that repeat an
    id are one document.  So are rows without an id, which come before all others.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = max(LEAST_BUCKETS, size // BUCKET_BYTES)
    # Computed columns, unlike renamed ones, look the same to Spark in both uses of ``by_id``.
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def per_document(packed: DataFrame, find) -> DataFrame:
        """What ``find`` returns for the packed hashes, one row a document."""
        return (packed.groupBy("bucket").applyInArrow(find(buckets), _PACKED)
                .groupBy("bucket").applyInArrow(_gather, "doc_id long, found binary").hint("shuffle_hash"))

    by_id = docs.repartition("doc_id")
    anchors = per_document(docs.mapInArrow(_anchors(window, buckets), _PACKED), _probe)
    passages = per_document(by_id.join(anchors, "doc_id").mapInArrow(_extend(window, buckets), _PACKED), _compare)
    return (by_id.join(passages, "doc_id", "left")
            .mapInArrow(_remove(window), "doc_id long, text string, n_words long, n_removed long")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))
