"""Message-level operators: from a captured topic to distinct decoded texts.

Every job sees one row per message.  A capture may repeat a message, so the
capture is de-duplicated on (topic, partition, offset) before anything is
counted or encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions.text import decode_utf8
from tidewire.operators.dedup import distinct_messages
from tidewire.sources.frame import MESSAGE_KEY


def distinct_values(capture: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per message: topic, partition, offset, value and ``extra`` columns."""
    cols = MESSAGE_KEY + ["value"] + list(extra or [])
    return distinct_messages(capture.select(*cols), MESSAGE_KEY)


def message_texts(capture: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per message with its value decoded as UTF-8 text.

    Columns: src_topic, src_partition, src_offset, text, then ``extra``.
    """
    msgs = distinct_values(capture, extra)
    return msgs.select(
        F.col("topic").alias("src_topic"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        decode_utf8("value").alias("text"),
        *(extra or []))


def message_keys(capture: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct (topic, partition, offset) plus narrow ``extra`` columns that are
    equal on copies; no payload is read."""
    return capture.select(*MESSAGE_KEY, *(extra or [])).distinct()
