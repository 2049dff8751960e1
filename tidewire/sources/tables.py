"""Any table viewed as a topic.

Maps chosen columns of a table onto the message frame so that every job runs
on it unchanged: the payload column becomes ``value`` (UTF-8 bytes), an id
becomes the ``offset``, and a key column spreads rows over a fixed number of
partitions by its non-negative remainder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.sources.frame import FRAME_COLUMNS

DEFAULT_PARTITIONS = 4


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def wall_clock_as_utc(ts: Column) -> Column:
    """A timestamp without time zone read as UTC, whatever the session zone."""
    return F.make_timestamp(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
        F.extract(F.lit("SECOND"), ts), F.lit("UTC"))


def table_as_topic(df: DataFrame, *, topic: str, value: str, offset: str,
                   partition_of: str | None = None, key: str | None = None,
                   timestamp: Column | None = None,
                   partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """The rows of ``df`` as messages of ``topic``.

    ``partition_of`` (default: the offset column) picks the partition as its
    non-negative remainder by ``partitions``; a null gives a null partition.
    ``key``, when given, is rendered as text.  Every row is kept, repeats included.
    """
    part_src = F.col(partition_of or offset)
    key_col = F.col(key).cast("string").cast("binary") if key else F.lit(None).cast("binary")
    ts_col = timestamp if timestamp is not None else F.lit(None).cast("timestamp")
    return df.select(
        key_col.alias("key"),
        F.col(value).cast("string").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(part_src, F.lit(partitions)).cast("int").alias("partition"),
        F.col(offset).cast("long").alias("offset"),
        ts_col.alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ).select(*FRAME_COLUMNS)


def events_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``events`` table as topic ``events``: key and partition from
    ``user_id``, payload ``props``, offset ``event_id``, time ``ts`` as UTC.

    The table's own column named ``value`` is a number, not the payload.
    """
    events = read_table(spark, tables_dir, "events")
    ts = F.col("ts")
    # A time-zone-less column is read as UTC; a zoned one is already an instant.
    stamp = wall_clock_as_utc(ts) if dict(events.dtypes)["ts"] == "timestamp_ntz" else ts
    return table_as_topic(events, topic="events", value="props", offset="event_id",
                          partition_of="user_id", key="user_id", timestamp=stamp)


def documents_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table as topic ``documents``: payload ``text``, offset ``doc_id``."""
    docs = read_table(spark, tables_dir, "documents")
    return table_as_topic(docs, topic="documents", value="text", offset="doc_id")


def pages_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``pages`` table as topic ``pages``: payload ``html``, offset ``page_id``."""
    pages = read_table(spark, tables_dir, "pages")
    return table_as_topic(pages, topic="pages", value="html", offset="page_id")
