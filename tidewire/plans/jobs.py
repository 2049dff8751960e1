"""The streaming message jobs, run over a captured topic.

Each function streams ``<tables_dir>/topic_messages.parquet`` from its
earliest message with ``availableNow`` (process everything there is, then
stop), publishes to folder topics under a fresh work folder, and returns what
the sinks hold, read back.  Delivery is at-least-once, so the read-back drops
repeats of the same source message.

The work folder lives under the shared checkpoint root unless ``work_dir`` is
given.  To run a job against live topics instead, build the same
:class:`~tidewire.streaming.jobs.StreamJob` with
:func:`~tidewire.sources.kafka.read_kafka_stream` and
:class:`~tidewire.streaming.sinks.KafkaTopic`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.text import DEFAULT_PREFIX
from tidewire.operators.dedup import distinct_messages, materialize_small
from tidewire.operators.messages import distinct_values
from tidewire.operators.payments import payment_rows
from tidewire.operators.registry import SchemaError, first_versions, resolve_subject
from tidewire.operators.settings import ENTRY_DEFAULTS, NO_VALUE, run_settings
from tidewire.plans import sql_text as S
from tidewire.session import new_work_dir
from tidewire.sources.capture import read_capture, read_capture_stream, read_files_stream
from tidewire.sources.tables import read_table
from tidewire.streaming import jobs, pipelines, replay
from tidewire.streaming.guard import SchemaGuard
from tidewire.streaming.sinks import ConsoleTap, FolderTable, FolderTopic
from tidewire.streaming.totals import PaymentTotals

CAPTURE = "topic_messages"
SOURCE_KEY = ["src_topic", "src_partition", "src_offset"]
# A backlog is processed in micro-batches of about this many input bytes, so a
# batch that is persisted for several branches stays a bounded share of the data.
MAX_BYTES_PER_TRIGGER = 256 << 30


@dataclass
class _Folders:
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def topic(self, name: str) -> str:
        return f"{self.root}/topics/{name}"

    def side(self, name: str) -> str:
        return f"{self.root}/{name}"


def _folders(spark: SparkSession, name: str, work_dir: str | None) -> _Folders:
    return _Folders(work_dir or new_work_dir(spark, name))


def _capture_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/{CAPTURE}.parquet"


def _read_back(spark: SparkSession, sink: FolderTopic | FolderTable) -> DataFrame:
    """What a sink holds, one row per source message."""
    return distinct_messages(sink.read(spark).drop("batch_id"), SOURCE_KEY)


def _run_single(spark: SparkSession, tables_dir: str, name: str, in_topic: str, out_topic: str,
                transform: jobs.Transform, work_dir: str | None) -> DataFrame:
    f = _folders(spark, name, work_dir)
    sink = FolderTopic(f.topic(out_topic), out_topic)
    jobs.StreamJob(source=_stream(spark, tables_dir, in_topic),
                   branches=[jobs.Branch(out_topic, transform, sink)],
                   checkpoint=f.checkpoint).run_until_caught_up()
    return _read_back(spark, sink)


def _stream(spark: SparkSession, tables_dir: str, in_topic: str) -> DataFrame:
    return read_capture_stream(spark, _capture_path(tables_dir), in_topic,
                               max_bytes_per_trigger=MAX_BYTES_PER_TRIGGER)


def prefix_job(spark: SparkSession, tables_dir: str, in_topic: str = "payments",
               out_topic: str = "payments-out", prefix: str = DEFAULT_PREFIX,
               work_dir: str | None = None) -> DataFrame:
    """The prefix job: print every input value (console tap) and publish
    each value with the prefix to ``out_topic``."""
    f = _folders(spark, "prefix_job", work_dir)
    sink = FolderTopic(f.topic(out_topic), out_topic)
    pipelines.prefix_pipeline(_stream(spark, tables_dir, in_topic), sink, f.checkpoint, prefix,
                              tap=ConsoleTap(f.side("tap"))).run_until_caught_up()
    return _read_back(spark, sink).select("src_partition", "src_offset",
                                          F.col("value").cast("string").alias("value"))


def json_job(spark: SparkSession, tables_dir: str, in_topic: str = "payments",
             out_topic: str = "payments-out", label: str = pipelines.JSON_JOB_NAME,
             work_dir: str | None = None) -> DataFrame:
    """The default entry job: publish each value wrapped in the two-field
    record as one-line JSON text."""
    f = _folders(spark, "json_job", work_dir)
    sink = FolderTopic(f.topic(out_topic), out_topic)
    pipelines.json_pipeline(_stream(spark, tables_dir, in_topic), sink, f.checkpoint,
                            label).run_until_caught_up()
    return _read_back(spark, sink).select("src_partition", "src_offset",
                                          F.col("value").cast("string").alias("value"))


def avro_job(spark: SparkSession, tables_dir: str, in_topic: str = "audit-trail",
             out_topic: str = "audit-trail-out", label: str = pipelines.AVRO_JOB_NAME,
             work_dir: str | None = None) -> DataFrame:
    """Publish each value as a bare Avro datum of (Name, Job).  A null value
    fails the job before anything of its batch is published."""
    f = _folders(spark, "avro_job", work_dir)
    sink = FolderTopic(f.topic(out_topic), out_topic)
    pipelines.avro_pipeline(_stream(spark, tables_dir, in_topic), sink, f.checkpoint,
                            label).run_until_caught_up()
    return _read_back(spark, sink).select("src_partition", "src_offset",
                                          F.hex("value").alias("value_hex"))


def _quarantine(f: _Folders) -> FolderTable:
    return FolderTable(f.side("quarantine"), "src_timestamp timestamp, reason string")


def _without_nulls(transform: jobs.Transform, sink: FolderTopic, quarantine: FolderTable) -> list[jobs.Branch]:
    """Branches that publish messages with a value and set the others aside."""
    def set_aside(frame: DataFrame) -> DataFrame:
        return jobs.source_texts(frame).select(*jobs.LINEAGE, F.lit("null_value").alias("reason"))

    return [jobs.Branch("ok", transform, sink, keep=lambda b: b.filter(F.col("value").isNotNull())),
            jobs.Branch("quarantine", set_aside, quarantine, keep=lambda b: b.filter(F.col("value").isNull()))]


def avro_job_with_quarantine(spark: SparkSession, tables_dir: str, in_topic: str = "payments",
                             out_topic: str = "payments-out", label: str = "PublishAvroJob",
                             work_dir: str | None = None) -> DataFrame:
    """The Avro job made safe at scale: messages with a null value go to a
    quarantine folder with a reason instead of stopping the stream."""
    f = _folders(spark, "avro_job_with_quarantine", work_dir)
    sink = FolderTopic(f.topic(out_topic), out_topic)
    quarantine = _quarantine(f)
    job = jobs.StreamJob(source=_stream(spark, tables_dir, in_topic), checkpoint=f.checkpoint,
                         branches=_without_nulls(jobs.avro_transform(label), sink, quarantine))
    job.run_until_caught_up()
    ok = _read_back(spark, sink).select("src_partition", "src_offset", F.lit("ok").alias("status"),
                                        F.hex("value").alias("value_hex"))
    held = _read_back(spark, quarantine).select("src_partition", "src_offset",
                                                F.col("reason").alias("status"),
                                                F.lit(None).cast("string").alias("value_hex"))
    return ok.unionByName(held)


def registry_avro_job(spark: SparkSession, tables_dir: str, label: str = pipelines.REGISTRY_JOB_NAME,
                      in_topic: str = "chat-lines", subject: str = "chat-lines-out-value",
                      out_topic: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Publish each value as a record in the subject's current schema, framed
    with the schema id.  The schema is resolved and checked before the stream
    starts; an unknown subject or unusable schema fails right there."""
    schema = resolve_subject(read_table(spark, tables_dir, "registry_schemas"), subject)
    out_topic = out_topic or subject.removesuffix("-value")
    f = _folders(spark, "registry_avro_job", work_dir)
    sink = FolderTopic(f.topic(out_topic), out_topic)
    pipelines.registry_avro_pipeline(_stream(spark, tables_dir, in_topic), sink, f.checkpoint,
                                     schema, label).run_until_caught_up()
    return _read_back(spark, sink).select("src_partition", "src_offset",
                                          F.hex("value").alias("value_hex"))


def topic_mirror(spark: SparkSession, tables_dir: str, in_topic: str = "legacy-feed",
                 out_topic: str = "legacy-feed-out", work_dir: str | None = None) -> DataFrame:
    """Copy values unchanged (as UTF-8 text) to ``out_topic``."""
    out = _run_single(spark, tables_dir, "topic_mirror", in_topic, out_topic,
                      jobs.mirror_transform(), work_dir)
    return out.select("src_partition", "src_offset", F.hex("value").alias("value_hex"))


def topic_sink(spark: SparkSession, tables_dir: str, in_topic: str = "orders-v2",
               out_topic: str = "orders-v2-out", work_dir: str | None = None) -> DataFrame:
    """Write text values to ``out_topic`` as value-only messages; returns the
    output topic read back."""
    out = _run_single(spark, tables_dir, "topic_sink", in_topic, out_topic,
                      jobs.mirror_transform(), work_dir)
    return out.select("topic", "key", F.hex("value").alias("value_hex"))


def fanout_job(spark: SparkSession, tables_dir: str, in_topic: str = "chat-lines",
               prefix: str = DEFAULT_PREFIX, work_dir: str | None = None) -> DataFrame:
    """One read feeds an unchanged branch, a prefixed branch and the console tap."""
    f = _folders(spark, "fanout_job", work_dir)
    raw = FolderTopic(f.topic(f"{in_topic}-raw"), f"{in_topic}-raw")
    prefixed = FolderTopic(f.topic(f"{in_topic}-prefixed"), f"{in_topic}-prefixed")
    job = jobs.StreamJob(
        source=_stream(spark, tables_dir, in_topic),
        branches=[jobs.Branch("raw", jobs.mirror_transform(), raw),
                  jobs.Branch("prefixed", jobs.prefix_transform(prefix), prefixed)],
        checkpoint=f.checkpoint,
        # The raw branch already keeps every unchanged value; the tap only
        # prints a bounded sample and the counts.
        tap=ConsoleTap(None))
    job.run_until_caught_up()

    def branch(sink: FolderTopic, name: str) -> DataFrame:
        return _read_back(spark, sink).select(F.lit(name).alias("branch"), "src_partition",
                                              "src_offset", F.col("value").cast("string").alias("value"))
    return branch(raw, "raw").unionByName(branch(prefixed, "prefixed"))


def console_tap(spark: SparkSession, tables_dir: str, in_topic: str = "payments",
                sample_rows: int = 20, work_dir: str | None = None) -> DataFrame:
    """Watch a topic's unmodified values: a bounded sample per batch is
    printed, every value goes to the tap log, and the full counts come back."""
    f = _folders(spark, "console_tap", work_dir)
    tap = ConsoleTap(f.side("tap"), sample_rows)
    job = jobs.StreamJob(source=_stream(spark, tables_dir, in_topic),
                         branches=[], checkpoint=f.checkpoint, tap=tap)
    job.run_until_caught_up()
    logged = distinct_messages(tap.log.read(spark).drop("batch_id"), SOURCE_KEY)
    return logged.agg(F.count(F.lit(1)).alias("messages"),
                      F.count_if("is_null").alias("null_values"),
                      F.count_if(F.coalesce("is_empty", F.lit(False))).alias("empty_values")) \
        .select(F.lit(in_topic).alias("topic"), "messages", "null_values", "empty_values")


def late_data_passthrough(spark: SparkSession, tables_dir: str, in_topic: str = "sensor-feed",
                          work_dir: str | None = None) -> DataFrame:
    """Stream a topic with no watermark and show every message passes, late
    and out-of-order ones included, timestamps unchanged."""
    f = _folders(spark, "late_data_passthrough", work_dir)
    passed = FolderTable(f.side("passed"), "timestamp timestamp, timestampType int")

    def stamps(frame: DataFrame) -> DataFrame:
        return frame.select(F.col("topic").alias("src_topic"), F.col("partition").alias("src_partition"),
                            F.col("offset").alias("src_offset"), "timestamp", "timestampType")

    job = jobs.StreamJob(source=_stream(spark, tables_dir, in_topic),
                         branches=[jobs.Branch("passed", stamps, passed)], checkpoint=f.checkpoint)
    job.run_until_caught_up()
    return _read_back(spark, passed).select("src_partition", "src_offset", "timestamp", "timestampType")


def _prefix_from_landing(spark: SparkSession, f: _Folders, landing: str, out_topic: str,
                         prefix: str, after_publish=None) -> tuple[jobs.StreamJob, FolderTopic]:
    sink = FolderTopic(f.topic(out_topic), out_topic)
    job = jobs.StreamJob(source=read_capture_stream(spark, landing, max_bytes_per_trigger=MAX_BYTES_PER_TRIGGER),
                         branches=[jobs.Branch(out_topic, jobs.prefix_transform(prefix), sink)],
                         checkpoint=f.checkpoint, after_publish=after_publish)
    return job, sink


def restart_after_stop(spark: SparkSession, tables_dir: str, in_topic: str = "payments",
                       batches: int = 4, stop_after_batch: int = 1,
                       prefix: str = DEFAULT_PREFIX, work_dir: str | None = None) -> DataFrame:
    """Stop the streaming prefix job after it published a batch and before it
    recorded it, restart it on the same checkpoint until caught up, and return
    the sink's rows with repeats removed: nothing may be missing."""
    f = _folders(spark, "restart_after_stop", work_dir)
    landing = f.side("landing")
    messages = read_capture(spark, _capture_path(tables_dir), in_topic)
    state = {"stopped": False}

    def stop_once(batch_id: int) -> None:
        if batch_id == stop_after_batch and not state["stopped"]:
            state["stopped"] = True
            raise RuntimeError(f"stopped after publishing batch {batch_id}")

    def make() -> jobs.StreamJob:
        job, _ = _prefix_from_landing(spark, f, landing, f"{in_topic}-out", prefix, stop_once)
        return job

    slices = replay.slice_count(messages, batches)
    replay.replay(replay.even_slices(messages, slices), slices, f.side("slices"), landing,
                  lambda: jobs.run_with_restarts(make))
    sink = FolderTopic(f.topic(f"{in_topic}-out"), f"{in_topic}-out")
    return _read_back(spark, sink).select("src_partition", "src_offset",
                                          F.col("value").cast("string").alias("value"))


def newest_first_replay(spark: SparkSession, tables_dir: str, in_topic: str = "sensor-feed",
                        batches: int = 4, prefix: str = DEFAULT_PREFIX,
                        work_dir: str | None = None) -> DataFrame:
    """Replay a topic newest messages first, in several batches, through the
    streaming prefix job; nothing is held back or dropped for lateness."""
    f = _folders(spark, "newest_first_replay", work_dir)
    landing = f.side("landing")
    messages = read_capture(spark, _capture_path(tables_dir), in_topic)

    def catch_up() -> None:
        job, _ = _prefix_from_landing(spark, f, landing, f"{in_topic}-out", prefix)
        job.run_until_caught_up()

    slices = replay.slice_count(messages, batches)
    replay.replay(replay.newest_first(messages, slices), slices, f.side("slices"), landing, catch_up)
    return _read_back(spark, FolderTopic(f.topic(f"{in_topic}-out"), f"{in_topic}-out")).select("src_partition", "src_offset",
                                          F.col("src_timestamp").alias("timestamp"),
                                          F.col("value").cast("string").alias("value"))


def _latest_runs(spark: SparkSession, tables_dir: str, registry_job_name: str) -> list:
    """Settings of the last submitted run of each output topic, one row a topic."""
    runs = read_table(spark, tables_dir, "job_runs").filter(F.col("entry").isin(*ENTRY_DEFAULTS))
    settings = run_settings(runs, registry_job_name).join(runs.select("run_id", "submitted_at"), "run_id")
    latest = F.max_by(F.struct(*settings.columns), F.struct("submitted_at", "run_id"))
    return settings.filter("output_topic is not null").groupBy("output_topic").agg(latest.alias("run")).select("run.*").collect()


def _transform_of(run, registry: DataFrame) -> tuple[jobs.Transform, bool]:
    """What a run does with each message, and whether it can publish a null value."""
    label = NO_VALUE if run["label"] is None else run["label"]
    if run["entry"] == "ModifyKafkaMessageJob":
        return jobs.prefix_transform(), True
    if run["entry"] == "PublishJsonJob":
        return jobs.json_transform(label), True
    if run["entry"] == "PublishGenericAvroJob":
        return jobs.avro_transform(label), False
    schema = resolve_subject(registry, run["subject"])
    name = next(f for f in schema.fields if f.name == "Name")
    return jobs.registry_transform(schema, label), name.null_index is not None


def rerun_latest_jobs(spark: SparkSession, tables_dir: str, registry_job_name: str = pipelines.REGISTRY_JOB_NAME,
                      work_dir: str | None = None) -> DataFrame:
    """Rebuild every output topic: run its last submitted job again, with the arguments it was
    given, over its whole input topic.

    Each job is a stream of its own with its own checkpoint and is named after the run's job
    name.  They run one after another, as several may have the same name.  A run that can't
    start, because its subject is missing or unfit, or that fails, doesn't keep the others
    from running; its reason is in the folder ``failed``.  Messages that a record can't hold
    are set aside and come back with a null value.
    """
    f = _folders(spark, "rerun_latest_jobs", work_dir)
    registry = read_table(spark, tables_dir, "registry_schemas")
    columns = ["output_topic", "run_id", "src_partition", "src_offset", "value_hex"]
    results = spark.createDataFrame([], "output_topic string, run_id long, src_partition int, src_offset long, value_hex string")
    failed = []
    for run in _latest_runs(spark, tables_dir, registry_job_name):
        own = _Folders(f"{f.root}/runs/{run['run_id']}")
        sink, quarantine = FolderTopic(own.topic("out"), run["output_topic"]), _quarantine(own)
        try:
            transform, holds_null = _transform_of(run, registry)
            branches = [jobs.Branch("out", transform, sink)] if holds_null else _without_nulls(transform, sink, quarantine)
            jobs.StreamJob(source=_stream(spark, tables_dir, run["input_topic"]), branches=branches,
                           checkpoint=own.checkpoint, query_name=run["job_name"]).run_until_caught_up()
        except (SchemaError, StreamingQueryException) as reason:
            failed.append((run["run_id"], run["output_topic"], str(reason)))
            continue
        found = _read_back(spark, sink).withColumn("value_hex", F.hex("value"))
        if not holds_null:
            found = found.unionByName(_read_back(spark, quarantine), allowMissingColumns=True)
        results = results.unionByName(found.withColumn("output_topic", F.lit(run["output_topic"]))
                                      .withColumn("run_id", F.lit(run["run_id"])).select(*columns))
    (spark.createDataFrame(failed, "run_id long, output_topic string, reason string")
     .write.mode("append").parquet(f.side("failed")))
    return results


def guarded_registry_jobs(messages: DataFrame, history: DataFrame, label: str = pipelines.REGISTRY_JOB_NAME,
                          subject_suffix: str = "-out-value", work_dir: str | None = None) -> DataFrame:
    """Run the registry job on every topic, day by day, while its subject gains new versions.

    ``history`` has subject, version, id, schema and ``since``, the time from which a version is
    current.  A job pins the first version of its subject; if that is missing or unfit, the
    topic has no rows.  It stops before the first day by which a version has moved ``Name`` or
    ``Job``.  Each topic is a stream with its own checkpoint, so one that stops doesn't keep
    the others from running, and what it holds back can follow later.  Why a topic stopped or
    didn't start is in the folder ``stopped``.

    Returns one row per message: src_topic, src_partition, src_offset, status (``published``,
    ``set_aside`` for a null value that the schema can't hold, or ``held``) and value_hex.
    """
    spark = messages.sparkSession
    f = _folders(spark, "guarded_registry_jobs", work_dir)
    history = materialize_small(history, "registry_history")[0]
    first = {s.subject: s for s in first_versions(history)}
    topics = sorted(r[0] for r in messages.select("topic").distinct().collect())
    own = {t: _Folders(f"{f.root}/topics/{k}") for k, t in enumerate(topics)}
    landing, guards, branches, stopped = f.side("landing"), {}, {}, {}
    for topic in topics:
        subject = f"{topic}{subject_suffix}"
        if subject not in first:
            stopped[topic] = f"not started: {subject} has no first version that the job can use"
            continue
        guards[topic] = SchemaGuard(history, first[subject])
        sink, transform = FolderTopic(own[topic].topic("out"), f"{topic}-out"), jobs.registry_transform(first[subject], label)
        branches[topic] = [jobs.Branch("published", transform, sink)] if first[subject].holds_null else \
            _without_nulls(transform, sink, _quarantine(own[topic]))
        for branch in branches[topic]:  # so that a sink can be read if the topic stops at once
            branch.sink.write_batch(branch.transform(messages.limit(0)), -1)

    def catch_up() -> None:
        """All topics that still run, at the same time."""
        queries = {topic: jobs.StreamJob(
            source=read_capture_stream(spark, landing, topic, max_bytes_per_trigger=MAX_BYTES_PER_TRIGGER),
            branches=branches[topic], checkpoint=own[topic].checkpoint, checks=[guard]).start()
            for topic, guard in guards.items()}
        for topic, query in queries.items():
            try:
                query.awaitTermination()
            except StreamingQueryException:
                if guards[topic].stopped_by is None:
                    raise
                stopped[topic] = f"stopped: {guards.pop(topic).stopped_by}"

    sliced, slices = replay.by_day(messages.filter(F.col("topic").isin(list(branches))))
    replay.replay(sliced, slices, f.side("slices"), landing, catch_up)
    spark.createDataFrame(list(stopped.items()), "topic string, reason string").write.mode("append").parquet(f.side("stopped"))

    results = spark.createDataFrame([], "src_topic string, src_partition int, src_offset long, status string, value_hex string")
    for branch in (b for own_branches in branches.values() for b in own_branches):
        aside = isinstance(branch.sink, FolderTable)
        results = results.unionByName(_read_back(spark, branch.sink).select(
            *SOURCE_KEY, F.lit("set_aside" if aside else "published").alias("status"),
            (F.lit(None).cast("string") if aside else F.hex("value")).alias("value_hex")))
    held = messages.filter(F.col("topic").isin([t for t in branches if t in stopped])).select(
        F.col("topic").alias("src_topic"), F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset")).distinct()
    return results.unionByName(held.join(results, SOURCE_KEY, "left_anti").select(
        *SOURCE_KEY, F.lit("held").alias("status"), F.lit(None).cast("string").alias("value_hex")))


def delivered_payment_totals(spark: SparkSession, tables_dir: str, out_topic: str = "payments-out",
                             work_dir: str | None = None) -> DataFrame:
    """Running totals per account of the payments delivered to ``out_topic``, each counted once
    although the log repeats messages.  A later run on the same ``work_dir`` goes on from there."""
    f = _folders(spark, "delivered_payment_totals", work_dir)
    payments = payment_rows(distinct_values(read_capture(spark, _capture_path(tables_dir)), extra=["timestamp"]))
    path = new_work_dir(spark, "payments")
    payments.write.parquet(path)
    totals = PaymentTotals(spark, f.side("totals"), f.checkpoint)
    log = read_files_stream(spark, f"{tables_dir.rstrip('/')}/delivery_log.parquet", max_bytes_per_trigger=MAX_BYTES_PER_TRIGGER)
    totals.catch_up(log, spark.read.schema(payments.schema).parquet(path), out_topic)
    return totals.read()


def _topic_sql(topic: str, columns: str, where: str = "") -> str:
    """Reference SQL over the distinct messages of one captured topic."""
    return (f"SELECT {columns} FROM (SELECT DISTINCT topic, \"partition\", \"offset\", value, "
            f"\"timestamp\", \"timestampType\" FROM topic_messages WHERE topic = '{topic}') {where}")


_TEXT = S.utf8_text("value")

PREFIX_JOB_SQL = _topic_sql(
    "payments", f"\"partition\" AS src_partition, \"offset\" AS src_offset, "
    f"'modified value:' || coalesce({_TEXT}, 'null') AS value")

JSON_JOB_SQL = _topic_sql(
    "payments", f"\"partition\" AS src_partition, \"offset\" AS src_offset, "
    f"'{{\"Name\": ' || {S.json_string(_TEXT)} || ', \"Job\": \"PublishJsonJob\"}}' AS value")

AVRO_JOB_SQL = _topic_sql(
    "audit-trail", f"\"partition\" AS src_partition, \"offset\" AS src_offset, "
    f"CASE WHEN value IS NULL THEN error('null in a required field: Name') "
    f"ELSE {S.avro_string_hex(_TEXT)} || {S.avro_string_hex_const('PublishAvroJob')} END AS value_hex")

AVRO_JOB_WITH_QUARANTINE_SQL = _topic_sql(
    "payments", f"\"partition\" AS src_partition, \"offset\" AS src_offset, "
    f"CASE WHEN value IS NULL THEN 'null_value' ELSE 'ok' END AS status, "
    f"CASE WHEN value IS NULL THEN NULL ELSE {S.avro_string_hex(_TEXT)} || "
    f"{S.avro_string_hex_const('PublishAvroJob')} END AS value_hex")

TOPIC_MIRROR_SQL = _topic_sql(
    "legacy-feed", f"\"partition\" AS src_partition, \"offset\" AS src_offset, "
    f"hex(encode({_TEXT})) AS value_hex")

TOPIC_SINK_SQL = _topic_sql(
    "orders-v2", f"'orders-v2-out' AS topic, CAST(NULL AS BLOB) AS key, hex(encode({_TEXT})) AS value_hex")

FANOUT_JOB_SQL = (
    _topic_sql("chat-lines", f"'raw' AS branch, \"partition\" AS src_partition, "
               f"\"offset\" AS src_offset, {_TEXT} AS value")
    + " UNION ALL "
    + _topic_sql("chat-lines", f"'prefixed' AS branch, \"partition\" AS src_partition, "
                 f"\"offset\" AS src_offset, 'modified value:' || coalesce({_TEXT}, 'null') AS value"))

CONSOLE_TAP_SQL = _topic_sql(
    "payments", "'payments' AS topic, count(*) AS messages, "
    "count(*) FILTER (WHERE value IS NULL) AS null_values, "
    "count(*) FILTER (WHERE octet_length(value) = 0) AS empty_values")

LATE_DATA_PASSTHROUGH_SQL = _topic_sql(
    "sensor-feed", "\"partition\" AS src_partition, \"offset\" AS src_offset, "
    "\"timestamp\", \"timestampType\"")

RESTART_AFTER_STOP_SQL = PREFIX_JOB_SQL

NEWEST_FIRST_REPLAY_SQL = _topic_sql(
    "sensor-feed", f"\"partition\" AS src_partition, \"offset\" AS src_offset, \"timestamp\", "
    f"'modified value:' || coalesce({_TEXT}, 'null') AS value")
