"""Remove lines that several documents share.

Every line is normalised and hashed, the distinct documents of each hash are
counted, lines of hashes that enough documents hold are dropped everywhere but
in the document with the smallest id, and what is left is put together again by
position.

Only hashes move between machines while counting, partial counts first, and the
documents of a very common line are spread over many tasks when they meet what was
counted; so a line that a third of all documents hold is no hot key.  The texts move
once, to meet the hashes that their document loses.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.batches import bound_batches
from tidewire.llm.skew import join_counted
from tidewire.llm.words import BETWEEN_SPACES, LOWER, Texts, hash_ranges, texts
from tidewire.session import new_work_dir


class Lines(NamedTuple):
    """Per line: its document, its bytes and those of its key; ``first`` line of each document."""

    document: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    key_starts: np.ndarray
    key_ends: np.ndarray
    long_enough: np.ndarray
    first: np.ndarray


def _lines(run: Texts, min_chars: int) -> Lines:
    newlines = np.flatnonzero(run.data == 0x0A)
    owner = np.searchsorted(run.offsets, newlines, side="right") - 1
    counts = np.bincount(owner, minlength=len(run.offsets) - 1) + 1
    first = np.concatenate([[0], np.cumsum(counts)])
    starts, ends = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
    inner = np.ones(first[-1], bool)
    inner[first[:-1]] = False
    starts[first[:-1]], starts[inner] = run.offsets[:-1], newlines + 1
    inner = np.ones(first[-1], bool)
    inner[first[1:] - 1] = False
    ends[first[1:] - 1], ends[inner] = run.offsets[1:], newlines

    solid = np.flatnonzero(BETWEEN_SPACES[run.data])
    low, high = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    full = low < high
    key_starts, key_ends = starts.copy(), starts.copy()
    key_starts[full], key_ends[full] = solid[low[full]], solid[high[full] - 1] + 1
    chars = np.concatenate([[0], np.cumsum((run.data & 0xC0) != 0x80)])
    return Lines(np.repeat(np.arange(len(counts)), counts), starts, ends, key_starts, key_ends,
                 chars[key_ends] - chars[key_starts] >= min_chars, first)


def _hash_lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for part in texts(batch.column(1)):
                lines = _lines(part, min_chars)
                keyed = lines.long_enough
                document, lower = lines.document[keyed], LOWER[part.data]
                one, two = (hash_ranges(lower, lines.key_starts[keyed], lines.key_ends[keyed], seed)
                            for seed in (0, 1))
                # A document counts once for a line that it repeats.
                order = np.lexsort((one, document))
                new = np.ones(len(order), bool)
                new[1:] = (np.diff(document[order]) != 0) | (np.diff(one[order]) != 0)
                order = order[new]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[part.rows][document[order]]), pa.array(one[order].view(np.int64)),
                     pa.array(two[order].view(np.int64))], names=["doc_id", "line_hash", "line_hash2"])
    return run


def _drop_lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch.column(1)):
                lines, raw = _lines(part, min_chars), part.data.tobytes()
                lower, first = LOWER[part.data], lines.first
                out, dropped = [], []
                for k, lost in enumerate(batch.column(2)[part.rows]):
                    own = slice(first[k], first[k + 1])
                    gone = np.zeros(first[k + 1] - first[k], bool)
                    if lost.is_valid:
                        keys = hash_ranges(lower, lines.key_starts[own], lines.key_ends[own])
                        gone = lines.long_enough[own] & np.isin(
                            keys.view(np.int64), lost.values.to_numpy(zero_copy_only=False))
                    out.append(b"\n".join(raw[lines.starts[i]:lines.ends[i]]
                                          for i in np.flatnonzero(~gone) + first[k]))
                    dropped.append(int(gone.sum()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.rows], pa.array(out, pa.binary()).cast(pa.string()),
                     pa.array(np.diff(first)), pa.array(dropped, pa.int64())],
                    names=["doc_id", "text", "n_lines", "n_dropped"])
    return run


def drop_repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                        min_docs: int = 2, min_chars: int = 10) -> DataFrame:
    r"""``docs`` without the lines that at least ``min_docs`` documents hold.

    Lines end at ``\n``.  Two lines are the same when they are equal after stripping
    ASCII white space at both ends and lower-casing A-Z.  Lines whose key is shorter
    than ``min_chars`` characters always stay; of the others, all places of a repeated
    line go except those in the document with the smallest id.

    Returns one row per input row: doc_id, text (what is left), n_lines (before
    dropping), n_dropped.  A null or empty text is one empty line.  Rows that repeat an
    id are one document.  A row without an id loses nothing and counts for nothing.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    bound_batches(spark)
    lines = docs.filter("doc_id is not null").mapInArrow(
        _hash_lines(min_chars), "doc_id long, line_hash long, line_hash2 long")
    key = ["line_hash", "line_hash2"]
    if min_docs == 2:  # two different ids hold the line; partial results are one row a hash
        enough = F.min("doc_id") != F.max("doc_id")
    else:
        enough = F.count("*") >= min_docs
        lines = lines.distinct()
    repeated = (lines.groupBy(*key).agg(F.min("doc_id").alias("keeper"), F.count("*").alias("n"), enough.alias("enough"))
                .filter("enough").drop("enough"))
    path = f"{new_work_dir(spark, 'lines')}/repeated"
    repeated.write.parquet(path)
    repeated = spark.read.schema(repeated.schema).parquet(path)
    total = repeated.agg(F.sum("n")).first()[0] or 0
    lost = (join_counted(lines, repeated, key, "doc_id", total).filter("doc_id != keeper")
            .groupBy("doc_id").agg(F.collect_set("line_hash").alias("lost")))
    return docs.join(lost, "doc_id", "left").mapInArrow(
        _drop_lines(min_chars), "doc_id long, text string, n_lines long, n_dropped long")
