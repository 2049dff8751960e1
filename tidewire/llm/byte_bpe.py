"""Encode texts with a byte-level BPE vocabulary and decode them again.

A text is first split into pre-tokens by a pattern, and each pre-token is encoded by
itself.  A text that is longer than a chunk is split in parallel: its chunks overlap,
each is pre-tokenised from its own start, and two neighbours are stitched where a
pre-token begins in both.  From there on they agree, because a match depends only on
where it starts and on what follows.  The pieces between these places are then encoded
in parallel and put together by position.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.llm.batches import bound_batches

# The split pattern that belongs to the .tiktoken rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 1_000
# A pre-token that begins this close to a chunk's cut end may look different there.
UNSURE_CHARS = 3


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_IDS = "text_key binary, ids binary"


class Vocabulary:
    """Ranks and a split pattern; the encoder is built once in each process that uses it."""

    _built: dict[str, tuple[tiktoken.Encoding, np.ndarray]] = {}

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.name = hashlib.sha256(repr((sorted(ranks.items()), pattern)).encode()).hexdigest()

    def _parts(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        if self.name not in self._built:
            tokens = np.empty(max(self.ranks.values()) + 1, dtype=object)
            for token, rank in self.ranks.items():
                tokens[rank] = token
            self._built[self.name] = tiktoken.Encoding(
                self.name, pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={}), tokens
        return self._built[self.name]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return self._parts()[0].encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        return b"".join(self._parts()[1][np.frombuffer(ids, "<u4")])


def _small(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    for low in range(0, batch.num_rows, rows):
        yield batch.slice(low, rows)


def _map_last(shared, work: str, name: str):
    """Replaces the last column by what the vocabulary's method ``work`` makes of it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            method = getattr(shared.value, work)
            for part in _small(batch):
                out = pa.array([method(x) for x in part.columns[-1].to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], out],
                                                 names=[*part.schema.names[:-1], name])
    return run


def _split_chunks(pattern: str, overlap: int):
    """Where pre-tokens begin in each chunk's first and last ``overlap`` characters.

    Places after white space are left out: how a run of it is split depends on what
    follows, so a piece must not end there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern)
        for batch in batches:
            heads, tails = [], []
            for start, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                begins = [m.start() for m in split.finditer(text)
                          if m.start() and not text[m.start() - 1].isspace()]
                heads.append([start + b for b in begins if b < overlap])
                tails.append([start + b for b in begins if len(text) - overlap <= b <= len(text) - UNSURE_CHARS])
            places = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(heads, places), pa.array(tails, places)],
                names=["text_key", "chunk", "head", "tail"])
    return run


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _small(batch, 16):
            ids = [b"".join(p["ids"] for p in pieces) for pieces in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["text_key", "ids"])


def _encode_long(long: DataFrame, shared, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """text_key and ids of the distinct texts of ``long``, each split over many tasks."""
    distinct = long.dropDuplicates(["text_key"])
    chunks = (distinct.select("text_key", "text", F.explode(F.sequence(
        F.lit(0), F.floor((F.char_length("text") - 1) / chunk))).alias("chunk"))
        .select("text_key", "chunk", (F.col("chunk") * chunk).alias("start"),
                F.substring("text", F.col("chunk").cast("int") * chunk + 1, F.lit(chunk + overlap)).alias("text"))
        .repartition("text_key", "chunk"))
    places = chunks.mapInArrow(_split_chunks(pattern, overlap),
                               "text_key binary, chunk long, head array<long>, tail array<long>")
    in_order = Window.partitionBy("text_key").orderBy("chunk")
    # The first place that two neighbours share.  Where they share none, what follows stays one piece.
    shared_place = F.array_min(F.array_intersect("tail", F.lead("head").over(in_order)))
    cuts = (places.select("text_key", "chunk", shared_place.alias("cut"))
            .withColumn("sure", F.count_if(F.col("cut").isNull()).over(in_order) == 0)
            .filter("sure").groupBy("text_key").agg(F.array_sort(F.collect_set("cut")).alias("cuts")))
    bounds = F.concat(F.array(F.lit(0).cast("long")), F.coalesce("cuts", F.array().cast("array<long>")),
                      F.array(F.char_length("text").cast("long")))
    pieces = (distinct.join(cuts, "text_key", "left").select("text_key", "text", bounds.alias("bounds"))
              .select("text_key", "text", "bounds", F.explode(F.sequence(F.lit(1), F.size("bounds") - 1)).alias("piece"))
              .withColumn("low", F.element_at("bounds", F.col("piece")))
              .select("text_key", "piece", F.substring(
                  "text", (F.col("low") + 1).cast("int"),
                  (F.element_at("bounds", F.col("piece") + 1) - F.col("low")).cast("int")).alias("text"))
              .repartition("text_key", "piece"))
    return (pieces.mapInArrow(_map_last(shared, "encode", "ids"), "text_key binary, piece int, ids binary")
            .groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("pieces"))
            .mapInArrow(_join_pieces, _IDS))


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, *, id_col: str = "doc_id", text_col: str = "text",
                 chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Token ids of every whole text, special tokens being ordinary text.

    Returns one row per input row: doc_id, ids (little-endian unsigned 32-bit integers).
    A null or empty text has no ids.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    is_long = F.char_length("text") > chunk_chars
    short = rows.filter(~is_long).mapInArrow(_map_last(shared, "encode", "ids"), "doc_id long, ids binary")
    # Long texts go by their digest, so repeated ones are encoded once.
    long = rows.filter(is_long).withColumn("text_key", F.unhex(F.sha2("text", 256)))
    encoded = _encode_long(long.select("text_key", "text"), shared, vocabulary.pattern, chunk_chars, overlap_chars)
    return short.union(long.select("doc_id", "text_key").join(encoded, "text_key").select("doc_id", "ids"))


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary, *, ids_col: str = "ids") -> DataFrame:
    """Replaces the column of ids by ``decoded``: the tokens' bytes, one after another."""
    bound_batches(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    others = [c for c in encoded.columns if c != ids_col]
    rows = encoded.select(*others, F.coalesce(ids_col, F.lit(b"")).alias(ids_col))
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema if f.name != ids_col)
    return rows.mapInArrow(_map_last(shared, "decode", "decoded"), f"{schema}decoded binary")
