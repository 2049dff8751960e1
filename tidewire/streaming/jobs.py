"""The four message jobs as Structured Streaming queries.

A job reads an input topic as a stream from its earliest message, applies a
per-message transform and publishes the result.  Transforms are plain
DataFrame -> DataFrame functions over the message frame, so they run the same
way on a micro-batch, a backfill or a live topic:

* prefix   -- ``modified value:`` + text
* json     -- the record (Name = text, Job = label) as one-line JSON
* avro     -- the same record as a bare Avro datum
* registry -- the record in a registry subject's current schema, framed with
              the schema id; the schema is resolved and checked once, before
              the stream starts

Delivery is at-least-once: progress is kept in a checkpoint folder and every
micro-batch is published before it is recorded, so a stop between the two
replays that batch on restart and never loses it.  No watermark is set, so late
and out-of-order messages pass like any other.

One read feeds every branch of a job: the micro-batch is persisted once and
written to each sink (and the console tap) in turn.  A job with a single sink
and no per-batch checks streams straight into that sink instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions.avro import framed, name_job_datum
from tidewire.functions.json import name_job_json
from tidewire.functions.text import DEFAULT_PREFIX, decode_utf8, prefix_text
from tidewire.operators.registry import RegistrySchema, registry_datum

Transform = Callable[[DataFrame], DataFrame]


LINEAGE = ["src_topic", "src_partition", "src_offset", "src_timestamp"]


def source_texts(frame: DataFrame) -> DataFrame:
    """The lineage columns (source topic, partition, offset and timestamp) and
    the decoded text of each message."""
    return frame.select(F.col("topic").alias("src_topic"),
                        F.col("partition").alias("src_partition"),
                        F.col("offset").alias("src_offset"),
                        F.col("timestamp").alias("src_timestamp"),
                        decode_utf8("value").alias("text"))


def map_values(fn: Callable[[Column], Column]) -> Transform:
    """A transform applying ``fn`` to each message's decoded text.

    ``fn`` maps the text column to the output value (text or bytes); it may
    capture constants and change the type.  This is the extension point every
    job below is built on.  Use built-in column functions for speed; for
    arbitrary Python see :func:`python_map_values`.
    """
    def run(frame: DataFrame) -> DataFrame:
        t = source_texts(frame)
        return t.select(*LINEAGE, fn(F.col("text")).alias("value"))
    return run


def python_map_values(fn: Callable[[str | None], str | None]) -> Transform:
    """:func:`map_values` for an arbitrary Python function of one text.

    Runs as an Arrow-batched pandas UDF: whole column batches cross to Python,
    not single rows.  Slower than column expressions; use only when the logic
    cannot be written with them.
    """
    @F.pandas_udf("string")
    def apply(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fn(None if pd.isna(t) else t), na_action=None)

    return map_values(apply)


def prefix_transform(prefix: str = DEFAULT_PREFIX) -> Transform:
    return map_values(lambda text: prefix_text(text, prefix))


def mirror_transform() -> Transform:
    """Values unchanged as text (re-encoded as UTF-8 on publishing)."""
    return map_values(lambda text: text)


def json_transform(label: str) -> Transform:
    return map_values(lambda text: name_job_json(text, label))


def avro_transform(label: str) -> Transform:
    return map_values(lambda text: name_job_datum(text, label))


def registry_transform(schema: RegistrySchema, label: str) -> Transform:
    return map_values(lambda text: framed(schema.id, registry_datum(schema, text, label)))


def fail_on_null_values(message: str) -> Callable[[DataFrame], None]:
    """A pre-publish check: raise before anything of the batch is published
    when a message has a null value (the record's Name cannot be null)."""
    def check(batch: DataFrame) -> None:
        if batch.filter(F.col("value").isNull()).limit(1).count() > 0:
            raise ValueError(message)
    return check


@dataclass
class Branch:
    """One output of a job: a transform and the sink it publishes to."""
    name: str
    transform: Transform
    sink: object  # anything with write_batch(df, batch_id)
    keep: Callable[[DataFrame], DataFrame] | None = None  # row filter on the frame


@dataclass
class StreamJob:
    """A streaming job: one source stream fanned out to branches."""
    source: DataFrame
    branches: list[Branch]
    checkpoint: str
    tap: object | None = None
    checks: list[Callable[[DataFrame], None]] = field(default_factory=list)
    after_publish: Callable[[int], None] | None = None
    query_name: str | None = None

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        shared = len(self.branches) + (1 if self.tap else 0) + len(self.checks) > 1
        if shared:
            batch = batch.persist()
        try:
            for check in self.checks:
                check(batch)
            if self.tap is not None:
                self.tap.write_batch(source_texts(batch), batch_id)
            for branch in self.branches:
                rows = branch.keep(batch) if branch.keep else batch
                branch.sink.write_batch(branch.transform(rows), batch_id)
            if self.after_publish is not None:
                self.after_publish(batch_id)
        finally:
            if shared:
                batch.unpersist()

    def _direct(self) -> bool:
        """One sink and nothing else to do per batch: stream straight into it."""
        return (len(self.branches) == 1 and self.tap is None and not self.checks
                and self.after_publish is None
                and hasattr(self.branches[0].sink, "stream_writer"))

    def start(self, available_now: bool = True, processing_time: str | None = None):
        if self._direct():
            branch = self.branches[0]
            rows = branch.keep(self.source) if branch.keep else self.source
            writer = branch.sink.stream_writer(branch.transform(rows))
        else:
            writer = self.source.writeStream.foreachBatch(self._process)
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.query_name:
            writer = writer.queryName(self.query_name)
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run_until_caught_up(self) -> None:
        """Process everything available now, then stop; errors are raised."""
        query = self.start(available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def run_with_restarts(make_job: Callable[[], StreamJob], max_restarts: int = 5) -> int:
    """Run a job to the end, starting it again on the same checkpoint after
    each failure.  Returns the number of restarts that were needed."""
    restarts = 0
    while True:
        try:
            make_job().run_until_caught_up()
            return restarts
        except Exception:
            restarts += 1
            if restarts > max_restarts:
                raise
