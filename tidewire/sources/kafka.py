"""Kafka transport for live topics.

Thin option builders around Spark's own Kafka source and sink, so a job can
swap a captured topic for a live one.  They need the ``spark-sql-kafka``
package on the classpath at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def source_options(broker: str, topic: str, max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options to read every partition of ``topic`` from its earliest offset.

    Spark's streaming Kafka source starts at the latest offset by default, so
    ``startingOffsets`` is set explicitly.  Offsets are tracked in the query's
    checkpoint, not committed to a consumer group.  A query whose unread offsets
    the broker has already deleted fails instead of skipping them.
    """
    opts = {
        "kafka.bootstrap.servers": broker,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "includeHeaders": "true",
    }
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def sink_options(broker: str, topic: str) -> dict[str, str]:
    """Options to publish value-only messages to ``topic``."""
    return {"kafka.bootstrap.servers": broker, "topic": topic}


def read_kafka_stream(spark: SparkSession, broker: str, topic: str,
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A live topic as a streaming DataFrame in the message frame."""
    return (spark.readStream.format("kafka")
            .options(**source_options(broker, topic, max_offsets_per_trigger))
            .load())


def write_kafka_batch(df: DataFrame, broker: str, topic: str) -> None:
    """Publish the ``value`` column of a batch; no key, headers or partitioner."""
    (df.select("value").write.format("kafka")
     .options(**sink_options(broker, topic)).save())
