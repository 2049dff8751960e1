"""Turn a table of raw documents into token ids for training.

``run`` applies the stages in order.  Each works on all that the one before it kept,
which is written as Parquet in the shared work folder and read again, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.byte_bpe import Vocabulary, decode_ids, encode_texts, read_ranks
from tidewire.llm.decontamination import find_benchmark_windows
from tidewire.llm.exact_dedup import find_exact_copies
from tidewire.llm.ngram_jaccard import link_similar
from tidewire.llm.quality_classifier import quality_score, train_quality_model
from tidewire.session import new_work_dir
from tidewire.sources.tables import read_table

# Texts below this score go.  It is low, so that a text in doubt stays.
LEAST_QUALITY = 0.3
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for the given ids; a row without an id stays."""
    return docs.join(ids.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what a classifier trained on the ``labels`` table takes for junk."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality_score(spark, model) >= LEAST_QUALITY)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the row with the largest id."""
    return _without(docs, find_exact_copies(docs).filter("not kept"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts that share 80 % of their 5-word shingles, keep the row with the smallest id."""
    return _without(docs, link_similar(docs, ngram=5, percent=80).filter("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that hold ten consecutive words of a ``benchmark`` item."""
    return _without(docs, find_benchmark_windows(docs, read_table(spark, sf_dir, "benchmark")).filter("size(items) > 0"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, n_tokens, ids (little-endian unsigned 32-bit) and the text they decode to.

    The ids are written before they are decoded.  In one pass, each task would need two
    Python workers, and executors keep their workers in memory for later stages.
    """
    vocabulary = Vocabulary(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)))
    encoded, path = encode_texts(docs, vocabulary), f"{new_work_dir(spark, 'tokens')}/ids"
    encoded.write.parquet(path)
    described = spark.read.schema(encoded.schema).parquet(path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.col("ids").alias("to_decode"))
    return decode_ids(described, vocabulary, ids_col="to_decode").select(
        "doc_id", "n_tokens", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", keep_one_copy),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokenised corpus made from the ``documents`` table of ``sf_dir``."""
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{work}/{k}")
        docs = spark.read.schema(result.schema).parquet(f"{work}/{k}")
    return docs
