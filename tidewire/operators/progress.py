"""How much of its input every output topic holds, kept up day by day.

What is delivered is stored as bitmaps: one bit for each input offset, one row for
``BITS`` offsets of an output topic and input partition.  A new day of the log is turned
into bitmaps, merged with the stored rows that it touches and written beside them, so the
log of earlier days is never read again.  The report needs only the numbers stored with
the bitmaps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.operators.delivery import acknowledgements

BITS = 32768  # of one of Spark's bitmaps
_PART = ["out_topic", "src_topic", "src_partition"]
_DELIVERED = ("out_topic string, src_topic string, src_partition int, block long, bits binary, lo long, hi long, "
              "acks long, first_time long, known long, day date")


def _block(offset: str) -> Column:
    return F.floor(F.col(offset) / BITS)


def _bitmap(offset: str) -> Column:
    return F.bitmap_construct_agg(F.col(offset) % BITS)


def _union(*kinds: str) -> Column:
    return F.bitmap_or_agg(F.when(F.col("part.kind").isin(*kinds), F.col("part.bits")).otherwise(F.lit(b"")))


def _set_before(bits: str, place: Column) -> Column:
    """How many of the first ``place`` bits are set; a bitmap's first bit is its first byte's lowest."""
    whole = F.floor(place / 8).cast("int")
    last = F.conv(F.hex(F.substring(F.col(bits), whole + 1, F.lit(1))), 16, 10).cast("int")
    mask = F.pow(F.lit(2), place % 8).cast("int") - 1
    return F.bitmap_count(F.substring(F.col(bits), F.lit(1), whole)) + F.bit_count(last.bitwiseAND(mask))


class DeliveryProgress:
    """A store of what is delivered, in the folder ``path``.

    ``captured`` holds the captured messages as bitmaps, with their number and that in earlier
    rows.  ``delivered/day=...`` holds the merged bitmaps of the rows that a day added to, and
    how many messages it added; a row's latest day counts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def start(self, messages: DataFrame) -> None:
        """Store which messages there are: distinct (topic, partition, offset)."""
        earlier = Window.partitionBy("src_topic", "src_partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        (messages.groupBy(F.col("topic").alias("src_topic"), F.col("partition").alias("src_partition"), _block("offset").alias("block"))
         .agg(_bitmap("offset").alias("captured")).withColumn("n", F.bitmap_count("captured"))
         .withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).write.parquet(f"{self.path}/captured"))
        self.spark.createDataFrame([], _DELIVERED).write.partitionBy("day").parquet(f"{self.path}/delivered")

    @property
    def _captured(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/captured")

    @property
    def _delivered(self) -> DataFrame:
        return self.spark.read.schema(_DELIVERED).parquet(f"{self.path}/delivered")

    def add_day(self, log: DataFrame, day: dt.date) -> None:
        """Add the acknowledgements of one day, which must be later than all added before."""
        today = acknowledgements(log).groupBy(*_PART, _block("src_offset").alias("block")).agg(
            _bitmap("src_offset").alias("new"), F.min("src_offset").alias("lo"), F.max("src_offset").alias("hi"),
            F.count("*").alias("acks"))
        stored = self._delivered.groupBy(*_PART, "block").agg(F.max_by("bits", "day").alias("old"))
        captured = self._captured.select("src_topic", "src_partition", "block", "captured")
        parts = [F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("bits")) for kind in ("new", "old", "captured")]
        numbers = ["lo", "hi", "acks"]
        merged = (today.join(stored, [*_PART, "block"], "left").join(captured, ["src_topic", "src_partition", "block"], "left")
                  .select(*_PART, "block", *numbers, F.explode(F.array(*parts)).alias("part")).filter("part.bits is not null")
                  .groupBy(*_PART, "block", *numbers).agg(
                      _union("new", "old").alias("bits"), F.bitmap_count(_union("old")).alias("old"),
                      F.bitmap_count(_union("new", "old", "captured")).alias("all"),
                      F.bitmap_count(_union("old", "captured")).alias("all_before"))
                  .withColumn("first_time", F.bitmap_count("bits") - F.col("old")))
        # A message that is captured doesn't make the union with the captured ones larger.
        known = F.col("first_time") - F.col("all") + F.col("all_before")
        (merged.select(*_PART, "block", "bits", *numbers, "first_time", known.alias("known"))
         .write.parquet(f"{self.path}/delivered/day={day}"))

    def _captured_within(self, spans: DataFrame) -> DataFrame:
        """Per output topic, input partition and day: the captured messages from ``lo`` to ``hi``."""
        keys = [*_PART, "day"]
        ends = F.array(F.struct(F.lit(-1).alias("sign"), F.col("lo").alias("at")),
                       F.struct(F.lit(1).alias("sign"), (F.col("hi") + 1).alias("at")))
        at = spans.select(*keys, F.inline(ends)).withColumn("own_block", _block("at"))
        # The last row at or before the offset's own; there may be no message near it.
        last = (at.join(self._captured.select("src_topic", "src_partition", "block", "n", "earlier"), ["src_topic", "src_partition"])
                .filter("block <= own_block").groupBy(*keys, "sign", "at", "own_block")
                .agg(F.max_by(F.struct("block", "n", "earlier"), "block").alias("last"))
                .select(*keys, "sign", "at", "own_block", "last.*"))
        below = F.col("earlier") + F.when(F.col("block") == F.col("own_block"), _set_before("captured", F.col("at") % BITS)
                                          ).otherwise(F.col("n"))
        return (last.join(self._captured.select("src_topic", "src_partition", "block", "captured"), ["src_topic", "src_partition", "block"])
                .groupBy(*keys).agg(F.sum(F.col("sign") * below).alias("captured")))

    def report(self) -> DataFrame:
        """One row for each day and each output topic with an acknowledgement that day: acks (of
        that day), first_time (messages never delivered before), delivered (up to that day) and
        missing (captured messages between delivered ones that are not delivered yet)."""
        added = self._delivered.groupBy(*_PART, "day").agg(
            F.min("lo").alias("lo"), F.max("hi").alias("hi"), *(F.sum(c).alias(c) for c in ("acks", "first_time", "known")))
        # Every input partition has a place on every day of its output topic.
        days, parts = added.select("out_topic", "day").distinct(), added.select(*_PART).distinct()
        until = Window.partitionBy(*_PART).orderBy("day")
        spans = (days.join(parts, "out_topic").join(added, [*_PART, "day"], "left")
                 .withColumn("lo", F.min("lo").over(until)).withColumn("hi", F.max("hi").over(until))
                 .withColumn("delivered", F.sum("first_time").over(until)).withColumn("known", F.sum("known").over(until)))
        return (spans.join(self._captured_within(spans), [*_PART, "day"], "left").groupBy("out_topic", "day")
                .agg(F.sum("acks").alias("acks"), F.sum("first_time").alias("first_time"), F.sum("delivered").alias("delivered"),
                     F.coalesce(F.sum(F.coalesce("captured", F.lit(0)) - F.col("known")), F.lit(0)).alias("missing")))
