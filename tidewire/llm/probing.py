"""Look up few known shingles among the words of many texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.words import ALPHANUMERIC, LOWER, Texts, Words, find_words, hash_ranges, hash_windows, texts

_FILTER_BITS = 20


class KeySet:
    """Sorted 64-bit keys behind a bit table that turns nearly all other hashes away."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.table = np.zeros(1 << _FILTER_BITS, bool)
        self.table[self._slot(self.keys)] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - _FILTER_BITS)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that hold a key, and which key."""
        at = np.flatnonzero(self.table[self._slot(hashes)])
        key = np.searchsorted(self.keys, hashes[at])
        hit = key < len(self.keys)
        hit[hit] = self.keys[key[hit]] == hashes[at[hit]]
        return at[hit], key[hit]


def lower_words(run: Texts) -> tuple[Words, np.ndarray]:
    """Runs of letters and digits, A-Z lower-cased, with their hashes."""
    lower = LOWER[run.data]
    words = find_words(lower, run.offsets, ALPHANUMERIC)
    return words, hash_ranges(lower, words.starts, words.ends)


def word_hashes(text: str) -> np.ndarray:
    """The hashes that ``lower_words`` gives the words of one text."""
    return next(lower_words(run)[1] for run in texts(pa.array([text])))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    return hashes if size == 1 else hash_windows(hashes, size)


def count_shingles(docs: DataFrame, text_col: str, wanted: dict[int, np.ndarray]) -> dict[int, int]:
    """How often each wanted shingle (by size in words) stands in all texts.

    Every task counts for itself and sends one row for each shingle that it met, so
    what moves is bounded by the wanted shingles.  A shingle across two texts that
    lie next to each other may count too; an order by rarity doesn't mind.
    """
    sets = docs.sparkSession.sparkContext.broadcast({k: KeySet(v) for k, v in wanted.items()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {k: np.zeros(len(s.keys), np.int64) for k, s in sets.value.items()}
        for batch in batches:
            for run in texts(batch.column(0)):
                _, hashes = lower_words(run)
                for size, keys in sets.value.items():
                    _, key = keys.find(shingles(hashes, size))
                    totals[size] += np.bincount(key, minlength=len(keys.keys))
        for size, total in totals.items():
            met = total > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(sets.value[size].keys[met].view(np.int64)), pa.array(total[met])],
                names=["shingle", "n"])

    rows = (docs.select(text_col).mapInArrow(count, "shingle long, n long")
            .groupBy("shingle").agg(F.sum("n").alias("n")).toArrow())
    return dict(zip(rows["shingle"].to_numpy().view(np.uint64).tolist(), rows["n"].to_pylist(), strict=True))
