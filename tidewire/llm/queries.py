"""The operators applied to whole tables of a folder, each as a function of (spark, tables_dir)."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.byte_bpe import Vocabulary, decode_ids, encode_texts, read_ranks
from tidewire.llm.decontamination import find_benchmark_windows
from tidewire.llm.exact_dedup import find_exact_copies
from tidewire.llm.language_id import identify_languages, train_language_model
from tidewire.llm.license_scan import scan_licenses
from tidewire.llm.line_dedup import drop_repeated_lines
from tidewire.llm.ngram_jaccard import link_similar
from tidewire.llm.quality_classifier import quality_score, train_quality_model
from tidewire.llm.sharding import assign_shards
from tidewire.llm.source_mixing import mix_sources
from tidewire.llm.substring_dedup import remove_repeated_passages
from tidewire.llm.token_alignment import (
    ByteLevelTokenizer,
    PieceTokenizer,
    align_tokens,
    count_links,
    groups_text,
    read_fragment,
)
from tidewire.session import new_work_dir
from tidewire.sources.tables import read_table

SHARDS = 24
GOOD_SCORE = 0.7
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def _fold(folds: int) -> Column:
    """A document's fold, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _sha256(column: str | Column) -> Column:
    return F.sha2(F.col(column).cast("binary") if isinstance(column, str) else column.cast("binary"), 256)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; fold 2 of 4 is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").filter(_fold(4) != 2)
    scored = docs.select("doc_id", quality_score(spark, train_quality_model(docs, labels)).alias("score"))
    return scored.select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the documents with equal texts stays."""
    return find_exact_copies(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 equal shards, and where they would be with one more."""
    return assign_shards(read_table(spark, tables_dir, "documents"), dict.fromkeys(range(SHARDS), 1.0),
                         grown=dict.fromkeys(range(SHARDS + 1), 1.0))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat ten consecutive words of a benchmark item."""
    found = find_benchmark_windows(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        _sha256(F.concat_ws(",", "items")).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; fold 0 of 5 is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify_languages(docs, train_language_model(docs.filter(_fold(5) != 0)))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier one holds."""
    left = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles are at least 90 % alike."""
    return link_similar(read_table(spark, tables_dir, "documents"), ngram=3, percent=90)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    found = scan_licenses(read_table(spark, tables_dir, "documents"))

    def labels(*columns: str) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.concat(*columns))))

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        labels("phrases.label").alias("base_labels"), labels("phrases.label", "blocks.label").alias("labels"),
        F.coalesce(F.array_max(F.concat("phrases.containment", "blocks.containment")), F.lit(0.0)).alias("score"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and what they decode to, as digests."""
    vocabulary = Vocabulary(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)))
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), vocabulary)
    described = encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                               _sha256("ids").alias("ids_sha256"), "ids")
    return decode_ids(described, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", _sha256("decoded").alias("decoded_sha256"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without lines that an earlier one holds."""
    left = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed to source weights of 1, 2, 3, 1, ..., in three copies at most.

    Within a source, longer documents come in more copies, with the number of binary digits
    of their length, so that the mix trains long contexts without moving the shares.
    """
    mix = mix_sources(read_table(spark, tables_dir, "documents"), F.col("place") % 3 + 1, most=3,
                      preference=F.length(F.bin("size")))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def tokenizer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, tables_dir, "documents"),
                           ByteLevelTokenizer(os.path.join(folder, "byte_bpe_50k.json")),
                           PieceTokenizer(os.path.join(folder, "piece_bpe_32k.model")))
    path = f"{new_work_dir(spark, 'alignment')}/fragments"
    aligned.write.parquet(path)
    aligned = spark.read.parquet(path)
    counts = spark.sparkContext.broadcast(count_links(aligned))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(low, 256) for batch in batches for low in range(0, batch.num_rows, 256)):
            rows = []
            for row in part.to_pylist():
                f = read_fragment(row)
                digest = hashlib.sha256(groups_text(f)).hexdigest() if len(f.a) else ""
                rows.append((row["doc_id"], len(f.a), len(f.b), len(f.ends()[0]), *counts.value.of(f), digest))
            types = [pa.int64()] * 7 + [pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                             names=[c.split()[0] for c in schema.split(", ")])

    schema = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
              "groups_sha256 string")
    return aligned.mapInArrow(describe, schema)
