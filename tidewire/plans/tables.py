"""The message jobs run over other tables viewed as topics.

``events`` (many short payloads), ``documents`` (long multilingual texts) and
``pages`` (raw HTML) are mapped onto the message frame by
:mod:`tidewire.sources.tables`, then go through exactly the transforms the
streaming jobs use.  Every row of the table is one message; repeats are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.text import DEFAULT_PREFIX
from tidewire.operators.registry import resolve_subject
from tidewire.plans import sql_text as S
from tidewire.sources.tables import documents_topic, events_topic, pages_topic, read_table
from tidewire.streaming import jobs

JSON_LABEL = "PublishJsonJob"
AVRO_LABEL = "PublishAvroJob"


def events_as_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events table in the message frame, key and value shown as text."""
    frame = events_topic(spark, tables_dir)
    return frame.select(F.col("key").cast("string").alias("key"),
                        F.col("value").cast("string").alias("value"),
                        "topic", "partition", "offset", "timestamp", "timestampType")


EVENTS_AS_TOPIC_SQL = """
SELECT CAST(user_id AS VARCHAR) AS key, props AS value, 'events' AS topic,
       CAST(((user_id % 4) + 4) % 4 AS INTEGER) AS "partition", event_id AS "offset",
       timezone('UTC', ts) AS "timestamp", 0 AS "timestampType"
FROM events
"""


def _prefixed(frame: DataFrame, prefix: str) -> DataFrame:
    out = jobs.prefix_transform(prefix)(frame)
    return out.select("src_partition", "src_offset", "value")


def prefix_events(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The prefix job's data path over events: prefix every payload."""
    return _prefixed(events_topic(spark, tables_dir), prefix)


PREFIX_EVENTS_SQL = """
SELECT CAST(((user_id % 4) + 4) % 4 AS INTEGER) AS src_partition, event_id AS src_offset,
       'modified value:' || coalesce(props, 'null') AS value
FROM events
"""


def prefix_pages(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The prefix job over pages: prefix every page's HTML."""
    return _prefixed(pages_topic(spark, tables_dir), prefix)


PREFIX_PAGES_SQL = """
SELECT CAST(((page_id % 4) + 4) % 4 AS INTEGER) AS src_partition, page_id AS src_offset,
       'modified value:' || coalesce(html, 'null') AS value
FROM pages
"""


def json_events(spark: SparkSession, tables_dir: str, label: str = JSON_LABEL) -> DataFrame:
    """The JSON job over events: many short messages."""
    return jobs.json_transform(label)(events_topic(spark, tables_dir)).select("src_offset", "value")


JSON_EVENTS_SQL = f"""
SELECT event_id AS src_offset,
       '{{"Name": ' || {S.json_string('props')} || ', "Job": "PublishJsonJob"}}' AS value
FROM events
"""


def json_documents(spark: SparkSession, tables_dir: str, label: str = JSON_LABEL) -> DataFrame:
    """The JSON job over documents: long multilingual messages, kept whole."""
    return jobs.json_transform(label)(documents_topic(spark, tables_dir)).select("src_offset", "value")


JSON_DOCUMENTS_SQL = f"""
SELECT doc_id AS src_offset,
       '{{"Name": ' || {S.json_string('text')} || ', "Job": "PublishJsonJob"}}' AS value
FROM documents
"""


def _avro_hex(frame: DataFrame, label: str) -> DataFrame:
    out = jobs.avro_transform(label)(frame)
    return out.select("src_offset", F.hex("value").alias("value_hex"))


def avro_documents(spark: SparkSession, tables_dir: str, label: str = AVRO_LABEL) -> DataFrame:
    """The Avro job over documents: multi-byte length prefixes."""
    return _avro_hex(documents_topic(spark, tables_dir), label)


AVRO_DOCUMENTS_SQL = f"""
SELECT doc_id AS src_offset,
       CASE WHEN text IS NULL THEN error('null in a required field: Name')
            ELSE {S.avro_string_hex('text')} || {S.avro_string_hex_const(AVRO_LABEL)} END AS value_hex
FROM documents
"""


def avro_pages(spark: SparkSession, tables_dir: str, label: str = AVRO_LABEL) -> DataFrame:
    """The Avro job over pages: raw HTML payloads."""
    return _avro_hex(pages_topic(spark, tables_dir), label)


AVRO_PAGES_SQL = f"""
SELECT page_id AS src_offset,
       CASE WHEN html IS NULL THEN error('null in a required field: Name')
            ELSE {S.avro_string_hex('html')} || {S.avro_string_hex_const(AVRO_LABEL)} END AS value_hex
FROM pages
"""


def registry_avro_events(spark: SparkSession, tables_dir: str,
                         subject: str = "orders-v2-out-value", label: str = "j") -> DataFrame:
    """The registry Avro job over events, against a subject of the registry table."""
    schema = resolve_subject(read_table(spark, tables_dir, "registry_schemas"), subject)
    out = jobs.registry_transform(schema, label)(events_topic(spark, tables_dir))
    return out.select("src_offset", F.hex("value").alias("value_hex"))


# Current schema of orders-v2-out-value: Name ["string","null"], Job string,
# Dept ["string","null"]; schema id 113.
REGISTRY_AVRO_EVENTS_SQL = f"""
SELECT event_id AS src_offset,
       '00' || printf('%08X', (SELECT id FROM registry_schemas
                               WHERE subject = 'orders-v2-out-value' AND NOT deleted
                               ORDER BY version DESC LIMIT 1))
       || CASE WHEN props IS NULL THEN '02' ELSE '00' || {S.avro_string_hex('props')} END
       || {S.avro_string_hex_const('j')} || '02' AS value_hex
FROM events
"""
