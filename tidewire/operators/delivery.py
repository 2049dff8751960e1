"""Delivery audits over the acknowledgement log of at-least-once sinks.

The delivery log holds one row per output message the broker acknowledged,
with the input message it was made from.  Delivery is at-least-once, so an
input can be acknowledged several times (resends, re-reads after a restart)
and, rarely, not at all.  The log itself may repeat a row; rows with the same
output position are the same acknowledgement and are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.operators.dedup import broadcast_if_small, unique_rows
from tidewire.operators.ordered import count_at_or_above, place_and_later_min

OUT_POSITION = ["out_topic", "out_partition", "out_offset"]
SOURCE = ["src_topic", "src_partition", "src_offset"]


def acknowledgements(log: DataFrame) -> DataFrame:
    """The log with repeated rows of one output position removed."""
    return unique_rows(log.select("run_id", *SOURCE, *OUT_POSITION, "acked_at"))


def duplicate_deliveries(log: DataFrame) -> DataFrame:
    """Inputs published more than once to the same output topic."""
    acks = acknowledgements(log)
    return (acks.groupBy("out_topic", *SOURCE)
            .agg(F.count(F.lit(1)).alias("acks"),
                 F.countDistinct("run_id").alias("runs"),
                 F.min("acked_at").alias("first_acked_at"),
                 F.max("acked_at").alias("last_acked_at"))
            .filter(F.col("acks") >= 2))


def first_deliveries(log: DataFrame) -> DataFrame:
    """An exactly-once view: per input and output topic, the earliest
    acknowledgement (ties: lowest output partition, then offset)."""
    acks = acknowledgements(log)
    kept = F.min_by(F.struct("run_id", "out_partition", "out_offset", "acked_at"),
                    F.struct("acked_at", "out_partition", "out_offset"))
    return (acks.groupBy("out_topic", *SOURCE).agg(kept.alias("k"))
            .select("out_topic", *SOURCE, "k.run_id", "k.out_partition", "k.out_offset",
                    "k.acked_at"))


def lost_messages(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Captured messages inside an output's acknowledged span with no
    acknowledgement to that output.

    ``messages``: distinct (topic, partition, offset, timestamp).  A span is the
    smallest to greatest source offset acknowledged for (out_topic, src_topic,
    src_partition) by any run.
    """
    acks = acknowledgements(log)
    spans = (acks.groupBy("out_topic", "src_topic", "src_partition")
             .agg(F.min("src_offset").alias("lo"), F.max("src_offset").alias("hi")))
    spans = broadcast_if_small(spans)
    candidates = messages.join(
        spans,
        (messages["topic"] == spans["src_topic"]) & (messages["partition"] == spans["src_partition"])
        & messages["offset"].between(spans["lo"], spans["hi"]))
    candidates = candidates.select("out_topic", "src_topic", "src_partition",
                                   F.col("offset").alias("src_offset"), "timestamp")
    delivered = acks.select("out_topic", *SOURCE).distinct()
    return candidates.join(delivered, ["out_topic", *SOURCE], "left_anti")


def delivery_audit(log: DataFrame, message_keys: DataFrame) -> DataFrame:
    """Per run: messages in its ranges, delivered once, repeatedly or never.

    A run's range in a source partition is the smallest to greatest source
    offset it acknowledged there.  ``message_keys``: distinct (topic,
    partition, offset) of the capture.  Acknowledgements of messages missing
    from the capture are not counted.
    """
    acks = acknowledgements(log)
    ranges = (acks.groupBy("run_id", "src_topic", "src_partition")
              .agg(F.min("src_offset").alias("lo"), F.max("src_offset").alias("hi")))
    keys = message_keys.select("topic", "partition", "offset")
    ids = ["run_id", "topic", "partition", "bound"]
    bounds = (ranges.select("run_id", F.col("src_topic").alias("topic"),
                            F.col("src_partition").alias("partition"),
                            F.lit("lo").alias("bound"), F.col("lo").alias("threshold"))
              .unionByName(ranges.select("run_id", F.col("src_topic").alias("topic"),
                                         F.col("src_partition").alias("partition"),
                                         F.lit("hi").alias("bound"),
                                         (F.col("hi") + 1).alias("threshold"))))
    counts = count_at_or_above(keys, bounds, ["topic", "partition"], ids)
    expected = (counts.groupBy("run_id")
                .agg(F.sum(F.when(F.col("bound") == "lo", F.col("count"))
                           .otherwise(-F.col("count"))).alias("expected")))
    present = acks.join(keys.withColumnRenamed("topic", "src_topic")
                        .withColumnRenamed("partition", "src_partition")
                        .withColumnRenamed("offset", "src_offset"), SOURCE, "left_semi")
    per_message = present.groupBy("run_id", *SOURCE).agg(F.count(F.lit(1)).alias("acks"))
    per_run = (per_message.groupBy("run_id")
               .agg(F.sum(F.when(F.col("acks") == 1, 1).otherwise(0)).alias("once"),
                    F.sum(F.when(F.col("acks") >= 2, 1).otherwise(0)).alias("repeated"),
                    F.sum("acks").alias("acked_rows")))
    runs = acks.select("run_id").distinct()
    out = runs.join(expected, "run_id", "left").join(per_run, "run_id", "left").fillna(
        0, ["expected", "once", "repeated", "acked_rows"])
    return out.select(
        "run_id",
        F.col("expected").cast("long").alias("expected"),
        F.col("once").cast("long").alias("once"),
        F.col("repeated").cast("long").alias("repeated"),
        (F.col("expected") - F.col("once") - F.col("repeated")).cast("long").alias("lost"),
        (F.col("acked_rows") - F.col("once") - F.col("repeated")).cast("long").alias("extra_acks"))


def delivery_latency(log: DataFrame, messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per run and output topic: how long after a message's own timestamp its
    first acknowledgement came, as approximate quantiles (milliseconds).

    ``messages``: distinct (topic, partition, offset, timestamp).  Sketches are
    combined map-side, so a hot run or topic costs nothing extra.
    """
    firsts = (acknowledgements(log).groupBy("run_id", "out_topic", *SOURCE)
              .agg(F.min("acked_at").alias("first_acked_at")))
    keyed = messages.select(F.col("topic").alias("src_topic"), F.col("partition").alias("src_partition"),
                            F.col("offset").alias("src_offset"), "timestamp")
    lat = firsts.join(keyed, SOURCE).select(
        "run_id", "out_topic",
        ((F.unix_micros("first_acked_at") - F.unix_micros("timestamp")) / 1000.0).alias("ms"))
    q = F.percentile_approx("ms", [0.5, 0.9, 0.99], accuracy)
    return (lat.groupBy("run_id", "out_topic")
            .agg(F.count(F.lit(1)).alias("delivered"), q.alias("q"), F.max("ms").alias("max_ms"))
            .select("run_id", "out_topic", "delivered", F.col("q")[0].alias("p50_ms"),
                    F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms"), "max_ms"))


def run_summary(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Per submitted run: its state and duration, and what it delivered."""
    acks = acknowledgements(log)
    per_run = acks.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("acks"),
        F.countDistinct("out_topic", *SOURCE).alias("delivered"),
        F.min("acked_at").alias("first_acked_at"),
        F.max("acked_at").alias("last_acked_at"))
    duration = (F.unix_micros("ended_at") - F.unix_micros("submitted_at")) / 1_000_000
    return (runs.select("run_id", "entry", "end_state", "submitted_at", "ended_at",
                        duration.alias("duration_s"))
            .join(per_run, "run_id", "left")
            .select("run_id", "entry", "end_state", "submitted_at", "ended_at", "duration_s",
                    F.coalesce("acks", F.lit(0)).alias("acks"),
                    F.coalesce("delivered", F.lit(0)).alias("delivered"),
                    "first_acked_at", "last_acked_at"))


def restart_redeliveries(settings: DataFrame, runs: DataFrame, log: DataFrame) -> DataFrame:
    """Per run with a predecessor: how many source messages it acknowledged
    to an output topic that the predecessor had already acknowledged there.

    A run's predecessor is the previous run (by submission time, then id) of
    the same entry point on the same input topic.  ``settings`` holds each
    run's resolved input topic.
    """
    order = Window.partitionBy("entry", "input_topic").orderBy("submitted_at", "run_id")
    chained = (settings.select("run_id", "entry", "input_topic")
               .join(runs.select("run_id", "submitted_at", "end_state"), "run_id")
               .withColumn("previous_run_id", F.lag("run_id").over(order))
               .withColumn("previous_end_state", F.lag("end_state").over(order))
               .filter(F.col("previous_run_id").isNotNull())
               .select("run_id", "previous_run_id", "previous_end_state"))
    delivered = acknowledgements(log).select("run_id", "out_topic", *SOURCE).distinct()
    mine = delivered.join(chained, "run_id")
    before = delivered.select(F.col("run_id").alias("previous_run_id"), "out_topic", *SOURCE)
    again = (mine.join(before, ["previous_run_id", "out_topic", *SOURCE])
             .groupBy("run_id").agg(F.count(F.lit(1)).alias("redelivered")))
    totals = mine.groupBy("run_id").agg(F.count(F.lit(1)).alias("delivered"))
    return (chained.join(totals, "run_id", "left").join(again, "run_id", "left")
            .select("run_id", "previous_run_id", "previous_end_state",
                    F.coalesce("delivered", F.lit(0)).alias("delivered"),
                    F.coalesce("redelivered", F.lit(0)).alias("redelivered")))


def key_order(log: DataFrame, keyed: DataFrame) -> DataFrame:
    """The place of every delivered message among those of its key, and whether a newer one
    was acknowledged before it.

    ``keyed``: distinct (topic, partition, offset, key) of the messages with a key.  Places
    go by input offset, per output topic, input partition and key (compared as bytes).
    """
    firsts = log.groupBy("out_topic", *SOURCE).agg(F.min("acked_at").alias("first_acked_at"))
    rows = firsts.join(keyed.select(F.col("topic").alias("src_topic"), F.col("partition").alias("src_partition"),
                                    F.col("offset").alias("src_offset"), "key"), SOURCE)
    placed = place_and_later_min(rows, ["out_topic", "src_topic", "src_partition", "key"], "src_offset", "first_acked_at")
    return placed.select("out_topic", *SOURCE, F.hex("key").alias("key_hex"), F.col("place").cast("long").alias("seq"),
                         "first_acked_at",
                         F.coalesce(F.col("later_min") < F.col("first_acked_at"), F.lit(False)).alias("overtaken"))
