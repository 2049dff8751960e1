"""Batch jobs over the captured topics (table ``topic_messages``).

Each job reads ``<tables_dir>/topic_messages.parquet`` and returns a DataFrame
with one row per distinct message unless said otherwise.  The ``*_SQL``
constants state the same results in DuckDB SQL over views named after the
tables; they serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.avro import framed, name_job_datum, registry_frame_header
from tidewire.functions.json import name_job_json
from tidewire.functions.text import DEFAULT_PREFIX, prefix_text
from tidewire.operators import offsets, payments, profile
from tidewire.operators.dedup import distinct_messages
from tidewire.operators.messages import distinct_values, message_keys, message_texts
from tidewire.plans import sql_text as S
from tidewire.session import new_work_dir
from tidewire.sources.capture import read_capture
from tidewire.sources.frame import FRAME_COLUMNS, MESSAGE_KEY
from tidewire.streaming.sinks import VersionedOutput

CAPTURE = "topic_messages"
JSON_LABEL = "PublishJsonJob"
AVRO_LABEL = "PublishAvroJob"


def capture(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    """The capture table, frame-checked, optionally for one topic."""
    return read_capture(spark, f"{tables_dir.rstrip('/')}/{CAPTURE}.parquet", topic)


# Distinct messages of the capture, as a SQL subquery.
_DISTINCT_SQL = ('(SELECT DISTINCT topic, "partition", "offset", value FROM topic_messages)')


def topic_scan(spark: SparkSession, tables_dir: str, in_topic: str = "orders-v2") -> DataFrame:
    """One topic read as a message source: the frame columns of each distinct
    message, bytes unchanged."""
    msgs = distinct_values(capture(spark, tables_dir, in_topic),
                           extra=["key", "timestamp", "timestampType"])
    return msgs.select(*FRAME_COLUMNS)


TOPIC_SCAN_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM topic_messages WHERE topic = 'orders-v2'
"""


def value_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct message's value as UTF-8 text, invalid bytes repaired."""
    return message_texts(capture(spark, tables_dir))


VALUE_DECODE_SQL = f"""
SELECT topic AS src_topic, "partition" AS src_partition, "offset" AS src_offset,
       {S.utf8_text('value')} AS text
FROM {_DISTINCT_SQL}
"""


def prefix_value(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """``prefix`` + text of every distinct message; a null value gives prefix + 'null'."""
    t = message_texts(capture(spark, tables_dir))
    return t.select("src_topic", "src_partition", "src_offset",
                    prefix_text("text", prefix).alias("value"))


PREFIX_VALUE_SQL = f"""
SELECT topic AS src_topic, "partition" AS src_partition, "offset" AS src_offset,
       'modified value:' || coalesce({S.utf8_text('value')}, 'null') AS value
FROM {_DISTINCT_SQL}
"""


def wrap_record(spark: SparkSession, tables_dir: str, label: str = JSON_LABEL) -> DataFrame:
    """The fixed two-field record of every message: Name = text, Job = label."""
    t = message_texts(capture(spark, tables_dir))
    return t.select("src_topic", "src_partition", "src_offset",
                    F.col("text").alias("Name"), F.lit(label).alias("Job"))


WRAP_RECORD_SQL = f"""
SELECT topic AS src_topic, "partition" AS src_partition, "offset" AS src_offset,
       {S.utf8_text('value')} AS "Name", 'PublishJsonJob' AS "Job"
FROM {_DISTINCT_SQL}
"""


def encode_json(spark: SparkSession, tables_dir: str, label: str = JSON_LABEL) -> DataFrame:
    """The record of every message as one-line JSON text."""
    t = message_texts(capture(spark, tables_dir))
    return t.select("src_topic", "src_partition", "src_offset",
                    name_job_json("text", label).alias("value"))


ENCODE_JSON_SQL = f"""
SELECT topic AS src_topic, "partition" AS src_partition, "offset" AS src_offset,
       '{{"Name": ' || {S.json_string(S.utf8_text('value'))} || ', "Job": "PublishJsonJob"}}' AS value
FROM {_DISTINCT_SQL}
"""


def encode_avro(spark: SparkSession, tables_dir: str, label: str = AVRO_LABEL) -> DataFrame:
    """Bare Avro datum (upper-case hex) of every non-null message's record."""
    t = message_texts(capture(spark, tables_dir)).filter(F.col("text").isNotNull())
    return t.select("src_topic", "src_partition", "src_offset",
                    F.hex(name_job_datum("text", label)).alias("value_hex"))


ENCODE_AVRO_SQL = f"""
SELECT topic AS src_topic, "partition" AS src_partition, "offset" AS src_offset,
       {S.avro_string_hex(S.utf8_text('value'))} || {S.avro_string_hex_const(AVRO_LABEL)} AS value_hex
FROM {_DISTINCT_SQL} WHERE value IS NOT NULL
"""


def encode_framed_avro(spark: SparkSession, tables_dir: str, schema_id: int = 258,
                       label: str = AVRO_LABEL) -> DataFrame:
    """Registry wire format of every non-null message: 00, the 4-byte id, the datum."""
    t = message_texts(capture(spark, tables_dir)).filter(F.col("text").isNotNull())
    return t.select("src_topic", "src_partition", "src_offset",
                    F.hex(framed(schema_id, name_job_datum("text", label))).alias("value_hex"))


ENCODE_FRAMED_AVRO_SQL = f"""
SELECT topic AS src_topic, "partition" AS src_partition, "offset" AS src_offset,
       '{registry_frame_header(258).hex().upper()}' || {S.avro_string_hex(S.utf8_text('value'))}
       || {S.avro_string_hex_const(AVRO_LABEL)} AS value_hex
FROM {_DISTINCT_SQL} WHERE value IS NOT NULL
"""


def message_validation(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Check every message before encoding: messages the record encoders cannot
    carry faithfully go to a quarantine folder with a reason, all others pass
    on unchanged to a clean folder.  Returns the quarantine, read back."""
    root = work_dir or new_work_dir(spark, "message_validation")
    cap = capture(spark, tables_dir)
    v = profile.validation_reasons(cap)
    bad = v.filter(F.col("reason").isNotNull()).select(
        F.col("topic").alias("src_topic"), F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"), "reason", "bytes")
    bad.write.mode("errorifexists").parquet(f"{root}/quarantine")
    held = spark.read.parquet(f"{root}/quarantine")
    clean = distinct_messages(cap.filter(profile.unfit_reason().isNull()), MESSAGE_KEY)
    clean.write.mode("errorifexists").parquet(f"{root}/clean")
    return held


MESSAGE_VALIDATION_SQL = f"""
SELECT * FROM (
  SELECT topic AS src_topic, "partition" AS src_partition, "offset" AS src_offset,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN try(decode(value)) IS NULL THEN 'invalid_utf8'
              WHEN octet_length(value) = 0 THEN 'empty_value' END AS reason,
         CAST(octet_length(value) AS INTEGER) AS bytes
  FROM {_DISTINCT_SQL}) WHERE reason IS NOT NULL
"""


def capture_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Messages the capture holds more than once, with the number of copies
    and whether the copies are identical.

    The de-duplicated capture (one row per message, all columns) is written to
    ``out_dir`` (default: a new folder under the checkpoint root) first, so
    later jobs can read it instead of de-duplicating again.
    """
    cap = capture(spark, tables_dir)
    target = out_dir or new_work_dir(spark, "capture_dedup")
    distinct_messages(cap, MESSAGE_KEY).write.mode("errorifexists").parquet(target)
    return profile.capture_copies(cap)


CAPTURE_DEDUP_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies,
       count(DISTINCT (key, value, "timestamp", "timestampType", headers)) = 1 AS identical
FROM topic_messages GROUP BY ALL HAVING count(*) > 1
"""


def topic_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per captured partition: counts, ranges, tombstones and keys."""
    return profile.partition_stats(capture(spark, tables_dir))


TOPIC_PARTITION_STATS_SQL = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset,
       max("offset") AS last_offset, min("timestamp") AS min_ts, max("timestamp") AS max_ts,
       count(*) FILTER (WHERE value IS NULL) AS null_values, count(key) AS keyed,
       count(DISTINCT key) AS distinct_keys
FROM (SELECT DISTINCT topic, "partition", "offset", key, "timestamp", value IS NULL AS n, value
      FROM topic_messages) GROUP BY ALL
"""


def payload_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: payload counts and bytes by Avro length-prefix width."""
    return profile.payload_profile(capture(spark, tables_dir))


PAYLOAD_SIZE_PROFILE_SQL = f"""
SELECT topic, count(*) AS messages, count(*) FILTER (WHERE L IS NULL) AS null_values,
       coalesce(sum(L), 0)::BIGINT AS bytes,
       count(*) FILTER (WHERE L < 64) AS w1, count(*) FILTER (WHERE L >= 64 AND L < 8192) AS w2,
       count(*) FILTER (WHERE L >= 8192 AND L < 1048576) AS w3,
       count(*) FILTER (WHERE L >= 1048576) AS w4, max(L)::BIGINT AS max_bytes
FROM (SELECT topic, octet_length(value) AS L FROM {_DISTINCT_SQL}) GROUP BY topic
"""


def payload_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: approximate payload-length quantiles, exact count and max."""
    return profile.payload_quantiles(capture(spark, tables_dir))


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing offsets inside each captured partition."""
    return offsets.offset_gaps(message_keys(capture(spark, tables_dir)))


OFFSET_GAP_REPORT_SQL = """
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end,
       "offset" - prev - 1 AS missing
FROM (SELECT topic, "partition", "offset",
             lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages))
WHERE "offset" > prev + 1
"""


def out_of_order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages older than an earlier-offset message of the same partition."""
    return offsets.late_messages(message_keys(capture(spark, tables_dir), ["timestamp"]))


OUT_OF_ORDER_MESSAGES_SQL = """
SELECT topic AS src_topic, "partition" AS src_partition, "offset" AS src_offset, "timestamp",
       prior_max, epoch_us(prior_max) - epoch_us("timestamp") AS lateness_us
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_messages))
WHERE "timestamp" < prior_max
"""


def prefix_backfill(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The prefix job as one batch over every captured topic.

    Writes one folder per input topic (``topic=<name>``) under a fresh
    ``run_id=`` folder of ``out_dir`` (default: a new folder under the
    checkpoint root) and returns what this run wrote, read back.  Readers of
    ``out_dir`` take the latest run (:meth:`VersionedOutput.read_latest`), so
    a rerun replaces the output rather than adding to it, without deleting
    anything.
    """
    t = message_texts(capture(spark, tables_dir))
    rows = t.select("src_topic", "src_partition", "src_offset",
                    prefix_text("text", prefix).alias("value"))
    out = VersionedOutput.create(spark, "prefix_backfill", out_dir)
    out.write(rows.withColumn("topic", F.col("src_topic")), partition_by=["topic"])
    return out.read_own().select("src_topic", "src_partition", "src_offset", "value")


PREFIX_BACKFILL_SQL = PREFIX_VALUE_SQL


def topic_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and hour of message time: messages, bytes and tombstones."""
    return profile.hourly_volume(capture(spark, tables_dir))


TOPIC_HOURLY_VOLUME_SQL = """
SELECT topic, to_timestamp(floor(epoch_us("timestamp") / 3600000000) * 3600) AS hour,
       count(*) AS messages,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM topic_messages)
GROUP BY ALL
"""


def latest_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The captured topics compacted: the last message of each key by offset,
    without keys whose last message is a tombstone."""
    last = F.max_by(F.struct("offset", "timestamp", "value"), "offset")
    return (capture(spark, tables_dir).filter(F.col("key").isNotNull())
            .groupBy("topic", "partition", "key").agg(last.alias("last"))
            .filter(F.col("last.value").isNotNull())
            .select("topic", "partition", F.hex("key").alias("key_hex"), "last.offset", "last.timestamp",
                    F.hex("last.value").alias("value_hex")))


LATEST_BY_KEY_SQL = """
SELECT topic, "partition", hex(key) AS key_hex, "offset", "timestamp", hex(value) AS value_hex
FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS place
      FROM topic_messages WHERE key IS NOT NULL)
WHERE place = 1 AND value IS NOT NULL
"""


def typed_payments(spark: SparkSession, tables_dir: str, in_topic: str = "payments", out_dir: str | None = None) -> DataFrame:
    """The JSON payments of a topic as a typed table; broken messages are set aside with the reason."""
    msgs = distinct_values(capture(spark, tables_dir, in_topic), extra=["timestamp"])
    return payments.typed_payments(msgs, out_dir or new_work_dir(spark, "typed_payments"))
