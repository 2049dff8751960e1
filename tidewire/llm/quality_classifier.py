"""Score text quality with a factorisation machine.

A text's features are its hashed words, statistics of its structure, and metadata.
The model has a weight for each feature and, for each pair of features, the product of
two short vectors.  The sum over all pairs is half the difference between the square of
the sum and the sum of the squares, so scoring takes time linear in the text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.batches import bound_batches
from tidewire.llm.words import BETWEEN_SPACES, Texts, find_words, hash_ranges, texts

WORD_BUCKETS = 1 << 13
FACTORS = 8
TRAINING_ROWS = 8_000
_KINDS = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*+/<=>@\\^_`{|}~[]()!",
                                b".,;:?'\"-", b" \t\n\r\v\f", bytes(range(0x80, 0x100))), start=1):
    _KINDS[list(_bytes)] = _kind


class FactorisationMachine(NamedTuple):
    """Weights and factors by feature, and the centre and spread of the dense features."""

    weights: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray


class Features(NamedTuple):
    """Hashed words as ``bucket`` and ``value`` from ``first[k]`` on; dense ones in ``statistics``."""

    first: np.ndarray
    bucket: np.ndarray
    value: np.ndarray
    statistics: np.ndarray


def _features(run: Texts, metadata: np.ndarray) -> Features:
    words = find_words(run.data, run.offsets, BETWEEN_SPACES)
    hashes, document = hash_ranges(run.data, words.starts, words.ends), words.document
    texts_here = len(run.offsets) - 1
    bucket = (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    key, count = np.unique(document * WORD_BUCKETS + bucket, return_counts=True)
    owner = key // WORD_BUCKETS
    value = np.log1p(count)
    norm = np.sqrt(np.bincount(owner, value * value, texts_here))
    n_words = np.maximum(np.diff(words.first), 1)

    kinds = _KINDS[run.data]
    shares = [np.diff(np.searchsorted(np.flatnonzero(kinds == k), run.offsets)) for k in range(1, 7)]
    length = np.maximum(np.diff(run.offsets), 1)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (document[1:] == document[:-1])
    lines = np.diff(np.searchsorted(np.flatnonzero(run.data == 0x0A), run.offsets)) + 1
    dense = np.column_stack([
        np.ones(texts_here), np.column_stack(shares) / length[:, None], np.bincount(document, again, texts_here) / n_words,
        np.bincount(owner, minlength=texts_here) / n_words, np.log1p(length / n_words),
        np.log1p(n_words / lines), np.log1p(np.diff(run.offsets)), metadata])
    return Features(np.searchsorted(owner, np.arange(texts_here + 1)), key % WORD_BUCKETS,
                    value / norm[owner], dense)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the rows from ``first[k]`` to ``first[k + 1]``, which may be none."""
    out = np.zeros((len(first) - 1, *values.shape[1:]))
    full = np.flatnonzero(np.diff(first))
    if len(full):
        out[full] = np.add.reduceat(values, first[full], axis=0)
    return out


def _predict(model: FactorisationMachine, x: Features) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each text and its sums of factors, in time linear in the features."""
    dense = np.clip((x.statistics - model.centre) / model.spread, -4, 4)
    own, value = model.factors[:WORD_BUCKETS][x.bucket], x.value[:, None]
    total = _sums(own * value, x.first) + dense @ model.factors[WORD_BUCKETS:]
    squares = _sums(own ** 2 * value ** 2, x.first) + dense ** 2 @ model.factors[WORD_BUCKETS:] ** 2
    linear = _sums(model.weights[:WORD_BUCKETS][x.bucket] * x.value, x.first) + dense @ model.weights[WORD_BUCKETS:]
    return linear + (total ** 2 - squares).sum(axis=1) / 2, total


def _take(x: Features, rows: np.ndarray) -> Features:
    size = np.diff(x.first)[rows]
    first = np.concatenate([[0], np.cumsum(size)])
    at = np.repeat(x.first[rows] - first[:-1], size) + np.arange(first[-1])
    return Features(first, x.bucket[at], x.value[at], x.statistics[rows])


def fit(x: Features, labels: np.ndarray, *, epochs: int = 12, batch: int = 64, rate: float = 0.05,
        decay: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Logistic loss by AdaGrad; both labels weigh the same in total."""
    random = np.random.default_rng(seed)
    n_dense = x.statistics.shape[1]
    size = WORD_BUCKETS + n_dense
    spread = x.statistics.std(axis=0)
    centre = np.where(spread > 0, x.statistics.mean(axis=0), 0)
    model = FactorisationMachine(np.zeros(size), random.normal(0, 0.02, (size, FACTORS)), centre,
                                 np.where(spread > 0, spread, 1))
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    weigh = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    seen_w, seen_f = np.full(size, 1e-2), np.full((size, FACTORS), 1e-2)
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for rows in np.split(order, range(batch, len(order), batch)):
            part = _take(x, rows)
            logit, total = _predict(model, part)
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[rows]) * weigh[rows] / len(rows)
            dense = np.clip((part.statistics - centre) / model.spread, -4, 4)
            owner = np.repeat(np.arange(len(rows)), np.diff(part.first))
            used, at = np.unique(part.bucket, return_inverse=True)
            pull = error[owner] * part.value
            g_words = np.bincount(at, pull, len(used))
            own = model.factors[part.bucket]
            slopes = pull[:, None] * (total[owner] - own * part.value[:, None])
            g_factors = np.column_stack([np.bincount(at, s, len(used)) for s in slopes.T])
            used = np.concatenate([used, np.arange(WORD_BUCKETS, size)])
            g_words = np.concatenate([g_words, error @ dense])
            g_factors = np.concatenate([g_factors, (error[:, None] * dense).T @ total
                                        - (error @ dense ** 2)[:, None] * model.factors[WORD_BUCKETS:]])
            for weight, seen, slope in ((model.weights, seen_w, g_words), (model.factors, seen_f, g_factors)):
                slope = slope + decay * weight[used]
                seen[used] += slope ** 2
                weight[used] -= rate * slope / np.sqrt(seen[used])
    return model


def _metadata(numbers: Sequence[pa.Array], rows: slice) -> np.ndarray:
    """Each number on a log scale, and whether it is missing."""
    columns = [np.array(c[rows].to_pylist(), float) for c in numbers]
    parts = [p for c in columns for p in (np.log1p(np.maximum(np.nan_to_num(c), 0)), np.isnan(c))]
    return np.column_stack(parts) if parts else np.zeros((rows.stop - rows.start, 0))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in texts(batch.column(1)):
            x = _features(part, _metadata(batch.columns[2:], part.rows))
            at = zip(x.first, x.first[1:], strict=False)
            rows = [(x.bucket[a:b].astype(np.int16).tobytes(), x.value[a:b].astype(np.float32).tobytes()) for a, b in at]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[part.rows], pa.array([r[0] for r in rows], pa.binary()),
                 pa.array([r[1] for r in rows], pa.binary()),
                 pa.array([s.tobytes() for s in x.statistics], pa.binary())],
                names=["label", "bucket", "value", "statistics"])


def train_quality_model(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", metadata: Sequence[str] = ("n_chars",),
                        max_rows: int = TRAINING_ROWS) -> FactorisationMachine | None:
    """Fit on at most ``max_rows`` labelled documents, chosen by id hash; None without any.

    Features are made where the texts are; those of the sample come to the driver.
    """
    bound_batches(docs.sparkSession)
    sample = (labels.select(F.col(id_col).alias("labelled"), F.col(label_col).cast("double").alias("label")).dropna()
              .orderBy(F.xxhash64("labelled"), "labelled", "label").limit(max_rows))
    numbers = [F.col(c).cast("double").alias(f"number{k}") for k, c in enumerate(metadata)]
    rows = (docs.select(F.col(id_col).alias("labelled"), F.col(text_col).alias("text"), *numbers)
            .join(F.broadcast(sample), "labelled")
            .select("label", "text", *(f"number{k}" for k in range(len(metadata)))).mapInArrow(
        _extract, "label double, bucket binary, value binary, statistics binary").toArrow())
    if not len(rows):
        return None
    buckets = [np.frombuffer(b, np.int16) for b in rows["bucket"].to_pylist()]
    x = Features(np.concatenate([[0], np.cumsum([len(b) for b in buckets])]), np.concatenate(buckets).astype(np.int64),
                 np.concatenate([np.frombuffer(v, np.float32) for v in rows["value"].to_pylist()]).astype(float),
                 np.stack([np.frombuffer(s) for s in rows["statistics"].to_pylist()]))
    return fit(x, rows["label"].to_numpy())


def quality_score(spark: SparkSession, model: FactorisationMachine | None, *, text_col: str = "text",
                  metadata: Sequence[str] = ("n_chars",)) -> Column:
    """Score (0 to 1, higher is better) of a row's whole text, to select or filter by.

    A null text is scored as an empty one, missing metadata as missing.  Without a model
    every score is 0.5.
    """
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array, *numbers: pa.Array) -> pa.Array:
        if shared.value is None:
            return pa.array([0.5] * len(text))
        logits = [_predict(shared.value, _features(run, _metadata(numbers, run.rows)))[0] for run in texts(text)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate([*logits, []]), -30, 30))))

    return score(F.col(text_col), *(F.col(c).cast("double") for c in metadata))
