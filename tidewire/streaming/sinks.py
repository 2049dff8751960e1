"""Sinks for published messages, side outputs and batch outputs.

Two transports share one interface, ``write_batch(df, batch_id)``, so a
streaming job can fan one micro-batch out to several of them:

* :class:`FolderTopic` -- an output topic held in a folder of Parquet files,
  one sub-folder per micro-batch.  Besides the published ``key``/``value`` it
  keeps the source coordinates of each message, so deliveries can be audited.
* :class:`KafkaTopic` -- a live topic, written with Spark's Kafka sink, value
  only (no key, headers or partitioner).

Written from ``foreachBatch`` they are at-least-once: a micro-batch replayed
after a failure is written again and readers drop the repeats.  A job with a
single sink streams into it directly (``stream_writer``): Spark's file sink
is then exactly-once through its metadata log, and its Kafka sink
at-least-once.  Nothing here deletes data: reruns and replays only ever add
files.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewire.session import new_work_dir
from tidewire.sources import kafka


_SOURCE = "src_topic string, src_partition int, src_offset long"
# What a folder topic holds; named when reading, as a topic may have no message yet.
PUBLISHED = f"key binary, value binary, topic string, {_SOURCE}, src_timestamp timestamp"


def published(df: DataFrame, out_topic: str) -> DataFrame:
    """Shape ``df`` (``value`` plus ``src_*`` lineage columns) as published
    messages of ``out_topic``: value as bytes, no key, lineage kept."""
    value = F.col("value")
    if dict(df.dtypes)["value"] == "string":
        value = F.encode(value, "UTF-8")
    lineage = [c for c in df.columns if c.startswith("src_")]
    return df.select(F.lit(None).cast("binary").alias("key"), value.alias("value"),
                     F.lit(out_topic).alias("topic"), *lineage)


@dataclass
class FolderTopic:
    """An output topic held in ``path``."""
    path: str
    topic: str

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        (published(df, self.topic).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy("batch_id").parquet(self.path))

    def stream_writer(self, df: DataFrame):
        """A streaming writer publishing ``df`` straight into the folder
        (Spark's file sink: exactly-once through its metadata log)."""
        return published(df, self.topic).writeStream.format("parquet").option("path", self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Everything published so far, repeats included."""
        return spark.read.schema(PUBLISHED).parquet(self.path)


@dataclass
class KafkaTopic:
    """A live output topic on ``broker``."""
    broker: str
    topic: str

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        kafka.write_kafka_batch(published(df, self.topic).select("value"), self.broker, self.topic)

    def stream_writer(self, df: DataFrame):
        """A streaming writer publishing ``df``'s values with Spark's Kafka sink."""
        return (published(df, self.topic).select("value").writeStream.format("kafka")
                .options(**kafka.sink_options(self.broker, self.topic)))


@dataclass
class FolderTable:
    """A side output (quarantine, tap log) kept as Parquet, one sub-folder per batch.

    ``columns`` are read besides the source coordinates, also while there are no rows."""
    path: str
    columns: str

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy("batch_id").parquet(self.path))

    def stream_writer(self, df: DataFrame):
        return df.writeStream.format("parquet").option("path", self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(f"{_SOURCE}, {self.columns}").parquet(self.path)


class ConsoleTap:
    """The print side output, made safe at scale.

    Each micro-batch prints a bounded sample of values and the batch's full
    counts to the driver's standard output; with ``log_path`` every decoded
    input value is also written to that folder (the complete side output).
    Null values are printed as NULL and never fail the job.
    """

    def __init__(self, log_path: str | None, sample_rows: int = 20):
        self.log = FolderTable(log_path, "text string, is_null boolean, is_empty boolean") if log_path else None
        self.sample_rows = sample_rows
        self.counts: list[dict] = []

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """``df``: src_topic, src_partition, src_offset, text (decoded value)."""
        obs = Observation(f"tap_{batch_id}_{uuid.uuid4().hex[:6]}")
        rows = df.select("src_topic", "src_partition", "src_offset", "text",
                         F.col("text").isNull().alias("is_null"),
                         (F.length("text") == 0).alias("is_empty"))
        rows = rows.observe(obs, F.count(F.lit(1)).alias("values"),
                            F.count_if("is_null").alias("null_values"),
                            F.count_if(F.coalesce(F.col("is_empty"), F.lit(False))).alias("empty_values"))
        if self.log is not None:
            self.log.write_batch(rows, batch_id)
        else:
            rows.write.format("noop").mode("overwrite").save()
        counts = dict(obs.get)
        self.counts.append({"batch_id": batch_id, **counts})
        sample = df.select("text").limit(self.sample_rows).collect()
        print(f"[tap] batch {batch_id}: {counts['values']} values "
              f"({counts['null_values']} null, {counts['empty_values']} empty)")
        for row in sample:
            print("NULL" if row["text"] is None else row["text"])


class VersionedOutput:
    """A batch output folder where each run adds a new version.

    Runs write under ``run_id=<id>`` (append only); readers see the latest run,
    so a rerun replaces the visible output without deleting the old one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.run_id = int(time.time() * 1000) * 1000 + uuid.uuid4().int % 1000

    @classmethod
    def create(cls, spark: SparkSession, name: str, root: str | None = None) -> "VersionedOutput":
        return cls(spark, root or new_work_dir(spark, name))

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> None:
        (df.withColumn("run_id", F.lit(self.run_id).cast("long"))
         .write.mode("append").partitionBy("run_id", *(partition_by or [])).parquet(self.root))

    def read_own(self) -> DataFrame:
        """The rows this run wrote (partition pruning reads only its folder)."""
        df = self.spark.read.parquet(self.root)
        return df.filter(F.col("run_id") == F.lit(self.run_id)).drop("run_id")

    def read_latest(self) -> DataFrame:
        """Rows of the newest run under the root, whoever wrote it."""
        df = self.spark.read.parquet(self.root)
        latest = df.agg(F.max("run_id")).first()[0]
        return df.filter(F.col("run_id") == F.lit(latest)).drop("run_id")
