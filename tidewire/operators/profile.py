"""Profiles of a capture: partitions, payload sizes, validity and copies.

All are aggregates over narrow projections (keys, flags, lengths); payload
bytes are read once to compute a length or a flag and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions.text import is_valid_utf8
from tidewire.sources.frame import MESSAGE_KEY

# Byte lengths at which an Avro length prefix (the varint of 2n) grows a byte.
PREFIX_WIDTH_LIMITS = (64, 8192, 1048576)
# percentile_approx accuracy: rank error at most n / accuracy, here n / 10000.
QUANTILE_ACCURACY = 10000


def partition_stats(capture: DataFrame) -> DataFrame:
    """Per (topic, partition): messages, offset and time ranges, tombstones,
    keyed messages and distinct keys (compared as bytes)."""
    msgs = capture.select(*MESSAGE_KEY, "key", "timestamp",
                          F.col("value").isNull().alias("is_null")).distinct()
    return (msgs.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.min("timestamp").alias("min_ts"), F.max("timestamp").alias("max_ts"),
                 F.count_if("is_null").alias("null_values"),
                 F.count("key").alias("keyed"),
                 F.countDistinct("key").alias("distinct_keys")))


def _sizes(capture: DataFrame) -> DataFrame:
    return capture.select(*MESSAGE_KEY, F.octet_length("value").cast("long").alias("L")).distinct()


def payload_profile(capture: DataFrame) -> DataFrame:
    """Per topic: messages, tombstones, payload bytes and counts by the width
    of the Avro length prefix each payload needs."""
    a, b, c = PREFIX_WIDTH_LIMITS
    L = F.col("L")
    return (_sizes(capture).groupBy("topic")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(L.isNull()).alias("null_values"),
                 F.coalesce(F.sum(L), F.lit(0)).cast("long").alias("bytes"),
                 F.count_if(L < a).alias("w1"),
                 F.count_if((L >= a) & (L < b)).alias("w2"),
                 F.count_if((L >= b) & (L < c)).alias("w3"),
                 F.count_if(L >= c).alias("w4"),
                 F.max(L).alias("max_bytes")))


def payload_quantiles(capture: DataFrame) -> DataFrame:
    """Per topic with payloads: approximate p50/p90/p99 of payload length
    (mergeable sketches, combined map-side), exact count and maximum."""
    sizes = _sizes(capture).filter(F.col("L").isNotNull())
    q = F.percentile_approx("L", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (sizes.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("L").alias("max_bytes"))
            .select("topic", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"), "max_bytes"))


def unfit_reason() -> Column:
    """Why the record encoders can't carry a message's value faithfully
    (null_value, invalid_utf8, empty_value); null when they can."""
    v = F.col("value")
    return (F.when(v.isNull(), "null_value")
            .when(~is_valid_utf8(v), "invalid_utf8")
            .when(F.octet_length(v) == 0, "empty_value"))


def validation_reasons(capture: DataFrame) -> DataFrame:
    """Per distinct message: topic, partition, offset, reason (null when the
    message is fine) and byte length."""
    return capture.select(*MESSAGE_KEY, unfit_reason().alias("reason"),
                          F.octet_length("value").cast("int").alias("bytes")).distinct()


def capture_copies(capture: DataFrame) -> DataFrame:
    """Messages held on more than one row: copies, and whether all copies are
    equal in every column (nulls equal to nulls).

    One aggregate over digests of the rows, combined before it is shuffled.  A hash passes
    over nulls, so each value is hashed together with whether it is null."""
    rest = [F.transform(c, lambda h: F.struct(h["key"].isNull(), h["key"], h["value"].isNull(), h["value"]))
            if c == "headers" else F.col(c) for c in capture.columns if c not in MESSAGE_KEY]
    values = [v for c in rest for v in (c.isNull(), c)]
    digest = F.struct(F.xxhash64(*values), F.xxhash64(F.lit(1), *values))
    return (capture.select(*MESSAGE_KEY, digest.alias("digest")).groupBy(*MESSAGE_KEY)
            .agg(F.count(F.lit(1)).alias("copies"), (F.min("digest") == F.max("digest")).alias("identical"))
            .filter("copies > 1"))


def hourly_volume(capture: DataFrame) -> DataFrame:
    """Per topic and hour of message time: messages, payload bytes and
    tombstones, to size triggers and sinks."""
    # UTC hours by epoch arithmetic, whatever the session time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    msgs = capture.select(*MESSAGE_KEY, hour.alias("hour"),
                          F.octet_length("value").cast("long").alias("L")).distinct()
    return (msgs.groupBy("topic", "hour")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.coalesce(F.sum("L"), F.lit(0)).cast("long").alias("bytes"),
                 F.count_if(F.col("L").isNull()).alias("null_values")))
