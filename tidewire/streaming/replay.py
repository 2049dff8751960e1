"""Replaying a captured topic batch by batch.

A capture is replayed as a live topic would deliver it, in several batches or
newest first.  The topic is read once and written as numbered slices; each slice
is then put into a landing folder, and the stream runs until it has caught up
before the next one follows.  So the order of batches is sure, every slice is
written and read with full parallelism, and however many slices there are, each
message is read twice.  The rows are not changed, only laid out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.sources.frame import MESSAGE_KEY

# Slices of a large topic hold about this many messages.
MESSAGES_PER_SLICE = 50_000_000
# Each slice is written by so many tasks.
TASKS_PER_SLICE = 16


def slice_count(df: DataFrame, least: int) -> int:
    """At least ``least`` slices, and more for a large topic."""
    return max(least, -(-df.count() // MESSAGES_PER_SLICE))


def even_slices(df: DataFrame, slices: int) -> DataFrame:
    """The messages with a ``slice`` of about equal size each; copies stay together."""
    return _numbered(df.repartition(slices * TASKS_PER_SLICE, *MESSAGE_KEY))


def newest_first(df: DataFrame, slices: int) -> DataFrame:
    """The messages with a ``slice`` by descending timestamp; those without one come last."""
    return _numbered(df.repartitionByRange(slices * TASKS_PER_SLICE, F.col("timestamp").desc_nulls_last()))


def by_day(df: DataFrame) -> tuple[DataFrame, int]:
    """The messages with a ``slice`` for each UTC day that has any, and the number of slices.

    Messages of one topic lie together, so that a reader of one topic passes over the rest.
    """
    day = F.floor(F.unix_seconds("timestamp") / 86400)
    days = sorted(r[0] for r in df.select(day).distinct().collect())
    if not days:
        return df.withColumn("slice", F.lit(0)), 0
    place = F.array_position(F.array(*map(F.lit, days)), day) - 1
    return (df.withColumn("slice", place.cast("int"))
            .repartitionByRange(len(days) * TASKS_PER_SLICE, "slice", *MESSAGE_KEY)), len(days)


def _numbered(dealt: DataFrame) -> DataFrame:
    return dealt.withColumn("slice", F.floor(F.spark_partition_id() / TASKS_PER_SLICE).cast("int"))


def replay(sliced: DataFrame, slices: int, staging: str, landing: str, catch_up: Callable[[], object]) -> None:
    """Write ``sliced`` to ``staging`` in one pass, then put slice after slice into
    ``landing`` and let ``catch_up`` run the stream to its end."""
    sliced.write.partitionBy("slice").parquet(staging)
    staged = sliced.sparkSession.read.schema(sliced.schema).parquet(staging)
    for k in range(slices):
        staged.filter(F.col("slice") == k).drop("slice").write.mode("append").parquet(landing)
        catch_up()
