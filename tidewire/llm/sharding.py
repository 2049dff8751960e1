"""Assign records to weighted shards by rendezvous hashing.

Every shard gets a score for a record's key, and the highest score wins.  The scores
of different shards don't depend on each other, so one more shard takes records only
into itself, and one less moves only its own.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 100_000


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of a key.  A shard's share of the keys is its share of the weights.

    The score is ``-weight / ln(u)`` with u in (0, 1) from the hash of key and shard.
    """
    def score(shard: int, weight: float) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.lit(float(weight)) / F.ln(u)).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(s, w) for s, w in sorted(weights.items()) if w > 0]
    if not scores:
        raise ValueError("no shard has a positive weight")
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def with_slots(rows: DataFrame, shard_col: str, key_col: str, *,
               rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Adds ``slot``: the row's place in its shard, from 0 without gaps.

    Shards are few and large, so none is numbered in one task: each is cut by key hash
    into blocks of about ``rows_per_block`` rows, blocks are numbered by themselves, and
    each starts where the rows of the blocks before it end.
    """
    blocks = max(1, -(-rows.count() // rows_per_block))
    rows = rows.withColumn("block", F.pmod(F.xxhash64(key_col, F.lit("block")), F.lit(blocks)))
    before = Window.partitionBy(shard_col).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(shard_col, "block").count()
              .select(shard_col, "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy(shard_col, "block").orderBy(*(c for c in rows.columns if c not in (shard_col, "block")))
    return (rows.withColumn("place", F.row_number().over(within) - 1)
            .join(starts, [shard_col, "block"])
            .withColumn("slot", F.col("start") + F.col("place")).drop("block", "place", "start"))


def assign_shards(docs: DataFrame, weights: Mapping[int, float], *, id_col: str = "doc_id",
                  text_col: str = "text", grown: Mapping[int, float] | None = None) -> DataFrame:
    """The shard of every row by its id alone.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, law (``key``:
    id and shards decide), shard, slot, grown_shard (the shard under the weights
    ``grown``, else null).  A null text has no bytes.  Null ids share one shard; rows that
    repeat an id too, each with a slot of its own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.coalesce(F.col(id_col).cast("string"), F.lit("null"))
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        rendezvous_shard(key, weights).alias("shard"),
        (rendezvous_shard(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"))
    return with_slots(rows, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
