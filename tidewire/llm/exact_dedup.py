"""Find documents with equal texts through a cuckoo-filter index.

The index has buckets by digest.  A bucket holds the digests of its live texts (the
content that a hit is verified against) and a cuckoo filter over them: a small table
of fingerprints that answers "surely new" without a look at the digests, and that,
unlike a Bloom filter, also supports taking a digest out again.  A table that is too
full for another fingerprint is built anew, twice as large, from the stored digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 4
MAX_KICKS = 200
_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


class CuckooFilter:
    """Fingerprints of 64-bit keys, each in one of two rows of ``SLOTS`` places.

    Keys are the first 8 bytes of a digest, so they are spread evenly.  ``insert``
    returns False if no place is found; the caller then resizes from its keys.
    """

    def __init__(self, capacity: int):
        self.rows = 1 << max(4, (max(1, capacity) * 5 // (4 * SLOTS)).bit_length())
        self.table = [0] * (self.rows * SLOTS)

    def _place(self, key: int) -> tuple[int, int]:
        return (key >> 32) % (self.rows), (key & 0xFFFF) + 1

    def _other(self, row: int, mark: int) -> int:
        return row ^ ((mark * _ODD & _MASK) >> 40) % self.rows

    def __contains__(self, key: int) -> bool:
        row, mark = self._place(key)
        other = self._other(row, mark)
        return (mark in self.table[row * SLOTS:(row + 1) * SLOTS]
                or mark in self.table[other * SLOTS:(other + 1) * SLOTS])

    def _put(self, row: int, old: int, new: int) -> bool:
        for at in range(row * SLOTS, (row + 1) * SLOTS):
            if self.table[at] == old:
                self.table[at] = new
                return True
        return False

    def insert(self, key: int) -> bool:
        row, mark = self._place(key)
        if self._put(row, 0, mark) or self._put(self._other(row, mark), 0, mark):
            return True
        for kick in range(MAX_KICKS):  # move others to their second row until one fits
            at = row * SLOTS + kick % SLOTS
            mark, self.table[at] = self.table[at], mark
            row = self._other(row, mark)
            if self._put(row, 0, mark):
                return True
        return False

    def delete(self, key: int) -> bool:
        """Take out a key that is in the filter."""
        row, mark = self._place(key)
        return self._put(row, mark, 0) or self._put(self._other(row, mark), mark, 0)


class DigestIndex:
    """Live digests of one bucket: for each, the row that stays and the number of rows."""

    def __init__(self, capacity: int = 1024):
        self.capacity = capacity
        self.filter = CuckooFilter(capacity)
        self.live: dict[bytes, tuple[int | None, int]] = {}

    def _resize(self) -> None:
        placed = False
        while not placed:
            self.capacity *= 2
            self.filter = CuckooFilter(self.capacity)
            placed = all(self.filter.insert(self.key(d)) for d in self.live)

    @staticmethod
    def key(digest: bytes) -> int:
        return int.from_bytes(digest[:8], "little")

    def insert(self, digest: bytes, doc_id: int | None, rows: int = 1) -> None:
        key = self.key(digest)
        if key in self.filter and digest in self.live:  # the filter alone can be wrong about a hit
            best, count = self.live[digest]
            ids = [i for i in (best, doc_id) if i is not None]
            self.live[digest] = (max(ids, default=None), count + rows)
            return
        self.live[digest] = (doc_id, rows)
        if not self.filter.insert(key):
            self._resize()

    def delete(self, digest: bytes) -> None:
        """Forget a text; a later row with it is new again."""
        key = self.key(digest)
        if key in self.filter and self.live.pop(digest, None):
            self.filter.delete(key)


_ENTRY = "digest binary, keep_id long, group_size long"


def _entries(index: DigestIndex) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(index.live), pa.binary()), pa.array([v[0] for v in index.live.values()], pa.int64()),
         pa.array([v[1] for v in index.live.values()], pa.int64())],
        names=["digest", "keep_id", "group_size"])


def _index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of digest, id, number of rows and whether to delete, into one index."""
    index = DigestIndex()
    for batch in batches:
        for digest, doc_id, rows, deleted in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if deleted:
                index.delete(digest)
            else:
                index.insert(digest, doc_id, rows)
    yield _entries(index)


def index_digests(digests: DataFrame, *, deleted: DataFrame | None = None,
                  index: DataFrame | None = None) -> DataFrame:
    """The index over ``digests`` (digest, doc_id), after an earlier ``index`` if given.

    Digests of ``deleted`` are taken out of the earlier index before new rows come in.
    Returns one row per live digest: digest, keep_id (largest id), group_size.
    """
    def turn(rows: DataFrame, place: int, is_deleted: bool = False) -> DataFrame:
        return rows.select("digest", "keep_id", "group_size", F.lit(is_deleted).alias("deleted"),
                           F.lit(place).alias("turn"))

    # Each input partition is indexed by itself first, so that a text which a third of
    # all rows hold reaches its bucket as one row from each partition.
    single = digests.select("digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    rows = turn(turn(single, 0).drop("turn").mapInArrow(_index_partition, _ENTRY), 2)
    if index is not None:
        rows = rows.union(turn(index, 0))
    if deleted is not None:
        gone = deleted.withColumn("keep_id", F.lit(None).cast("long")).withColumn("group_size", F.lit(0).cast("long"))
        rows = rows.union(turn(gone, 1, is_deleted=True))
    buckets = rows.repartition("digest")
    if deleted is not None:
        buckets = buckets.sortWithinPartitions("turn")
    return buckets.drop("turn").mapInArrow(_index_partition, _ENTRY)


def with_digest(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the SHA-256 of each text's UTF-8 bytes; a null text is an empty one."""
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"))


def find_exact_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row, which row of its text stays: the one with the largest id.

    Returns doc_id, keep_id, group_size (rows with this text), kept, text_sha256.
    Null texts count as empty.  Rows that repeat an id with one text are all kept or all
    dropped; a row without an id stays only if no row of its text has one.
    """
    digests = with_digest(docs, id_col=id_col, text_col=text_col)
    return (digests.join(index_digests(digests), "digest")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
