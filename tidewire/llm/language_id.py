"""Identify languages with multinomial naive Bayes over hashed character n-grams.

Training counts, for each language, how often each of a fixed number of hash buckets
occurs.  The log-probabilities make a matrix of buckets by languages, which is
broadcast; a text's score for a language is the sum over its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.batches import bound_batches
from tidewire.llm.words import CHUNK_BYTES, Texts, mix, texts

UNDETERMINED = "und"
ORDERS = (1, 2, 3)
BUCKETS = 1 << 15
SEGMENTS = 32
TRAINING_ROWS = 20_000

# A language's rows fall into this many parts, by which its sample is drawn.
_SHARES = 1 << 60


class LanguageModel(NamedTuple):
    """``log_probs[l, b]``: bucket b in language l; the last bucket, for no n-gram, is 0."""

    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray


def _characters(run: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Code points with Latin capitals lower-cased, and where each text starts."""
    codes = np.frombuffer(run.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    before = np.concatenate([[0], np.cumsum((run.data & 0xC0) != 0x80)])
    upper = ((codes >= 0x41) & (codes <= 0x5A)) | ((codes >= 0xC0) & (codes <= 0xDE) & (codes != 0xD7))
    return codes + np.uint32(32) * upper, before[run.offsets]


def _character_start(data: np.ndarray, at: int, further: int = 0) -> int:
    """Where the first character at or after byte ``at`` starts, or one ``further`` on."""
    starts = np.flatnonzero((data[at:at + 4 * (further + 1)] & 0xC0) != 0x80)
    return at + int(starts[further]) if len(starts) > further else len(data)


def _pieces(run: Texts, piece_bytes: int) -> Iterator[tuple[Texts, int]]:
    """The run, or pieces of a very long text; each with the number of its bytes whose n-grams count.

    What follows these bytes in a piece only completes the last n-grams.
    """
    size = len(run.data)
    if len(run.offsets) > 2 or size <= 2 * piece_bytes:
        yield run, size
        return
    low = 0
    while low < size:
        high = _character_start(run.data, low + piece_bytes)
        data = run.data[low:_character_start(run.data, high, max(ORDERS) - 1)]
        yield Texts(run.rows, data, np.array([0, len(data)])), high - low
        low = high


def _buckets(run: Texts, piece_bytes: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, the bucket of the n-gram at every character, and the texts' starts.

    A very long text comes in pieces, so that memory doesn't grow with its length.
    """
    for piece, n_bytes in _pieces(run, piece_bytes):
        counted = int(np.count_nonzero((piece.data[:n_bytes] & 0xC0) != 0x80))
        for bucket, offsets in _piece_buckets(piece):
            yield bucket[:counted], np.minimum(offsets, counted)


def _piece_buckets(run: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    codes, offsets = _characters(run)
    rolled = np.zeros(len(codes), np.uint64)
    for order in range(1, max(ORDERS) + 1):
        step = np.zeros(len(codes), np.uint64)
        if order <= len(codes):
            step[:len(codes) - order + 1] = codes[order - 1:]
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + step + np.uint64(order)
        if order in ORDERS:
            bucket = (mix(rolled) % np.uint64(BUCKETS)).astype(np.int32)
            for back in range(1, order):  # an n-gram that would end in the next text
                last = offsets[1:] - back
                bucket[last[last >= offsets[:-1]]] = BUCKETS
            yield bucket, offsets


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in texts(batch.column(1)):
            languages = np.array(batch.column(0)[part.rows].to_pylist(), dtype=object)
            for bucket, offsets in _buckets(part):
                for language in set(languages):
                    own = np.repeat(languages == language, np.diff(offsets))
                    total = totals.setdefault(language, np.zeros(BUCKETS + 1, np.int64))
                    total += np.bincount(bucket[own], minlength=BUCKETS + 1)
    for language, total in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * SEGMENTS), pa.array(range(SEGMENTS), pa.int32()),
             pa.array(list(total[:BUCKETS].reshape(SEGMENTS, -1)), pa.list_(pa.int64()))],
            names=["lang", "segment", "counts"])


def _add_up(key: tuple, group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS // SEGMENTS, np.int64)
    for batch in group:
        total += batch.column("counts").flatten().to_numpy().reshape(batch.num_rows, -1).sum(axis=0)
    yield pa.RecordBatch.from_arrays(
        [pa.array([key[0].as_py()]), pa.array([key[1].as_py()], pa.int32()), pa.array([total], pa.list_(pa.int64()))],
        names=["lang", "segment", "counts"])


def sampling_share(rows: int, max_rows: int) -> int:
    """How many of ``_SHARES`` equal parts of a language's rows make about ``max_rows`` rows; one at least."""
    return _SHARES if rows <= max_rows else max(1, _SHARES * max_rows // rows)


def train_language_model(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang",
                         id_col: str = "doc_id", max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from the rows of ``docs`` that have a text and a language.

    Of a language with more than about ``max_rows`` rows, a sample of that size by id hash
    is used.  Its n-grams are counted where the texts are; only counts come to the driver.
    """
    bound_batches(docs.sparkSession)
    labelled = docs.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    rows = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().toArrow().to_pandas().itertuples(index=False)}
    if not rows:
        return LanguageModel([], np.zeros(0), np.zeros((0, BUCKETS + 1), np.float32))
    lucky = F.pmod(F.xxhash64(F.col(id_col)), F.lit(_SHARES))
    wanted = F.create_map(*(F.lit(x) for lang, n in rows.items() for x in (lang, sampling_share(n, max_rows))))
    schema = "lang string, segment int, counts array<bigint>"
    counted = (labelled.filter(lucky < wanted[F.col(lang_col)]).select(F.col(lang_col), F.col(text_col))
               .mapInArrow(_count, schema).groupBy("lang", "segment").applyInArrow(_add_up, schema).toArrow())
    languages = sorted(set(counted["lang"].to_pylist()))
    totals = np.ones((len(languages), BUCKETS + 1))
    for row in counted.to_pylist():
        width = BUCKETS // SEGMENTS
        totals[languages.index(row["lang"]), row["segment"] * width:(row["segment"] + 1) * width] += row["counts"]
    log_probs = np.log(totals / totals[:, :BUCKETS].sum(axis=1, keepdims=True))
    log_probs[:, BUCKETS] = 0
    priors = np.array([rows[x] for x in languages], float)
    return LanguageModel(languages, np.log(priors / priors.sum()), log_probs.astype(np.float32))


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageModel = shared.value
        for batch in batches:
            best, scores = [], []
            for part in texts(batch.column(1)):
                logs = np.tile(model.log_priors, (len(part.offsets) - 1, 1))
                for bucket, offsets in _buckets(part):
                    full = np.flatnonzero(np.diff(offsets))
                    for k in range(len(model.languages) if len(full) else 0):
                        logs[full, k] += np.add.reduceat(model.log_probs[k][bucket], offsets[full], dtype=np.float64)
                if model.languages:
                    top = logs.argmax(axis=1)
                    best += [model.languages[k] for k in top]
                    scores += (1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)).tolist()
            letters = batch.column(2).to_pylist()
            found = bool(model.languages)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0),
                 pa.array([best[k] if found and x else UNDETERMINED for k, x in enumerate(letters)], pa.string()),
                 pa.array([scores[k] if found and x else 0.0 for k, x in enumerate(letters)], pa.float64())],
                names=["doc_id", "lang_pred", "score"])
    return run


def identify_languages(docs: DataFrame, model: LanguageModel, *, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The likeliest language of every whole text and its posterior probability.

    Returns doc_id, lang_pred, score.  A text that is null or has no letter is ``und``
    with score 0, as is every text if the model has learned no language.
    """
    text = F.col(text_col)
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"),
                       F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("has_letter")).mapInArrow(
        _score(shared), "doc_id long, lang_pred string, score double")
