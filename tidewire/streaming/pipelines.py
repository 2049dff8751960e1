"""The four jobs as reusable pipelines: source, transform, sinks, checkpoint.

Each builder returns a :class:`~tidewire.streaming.jobs.StreamJob` for any
source stream in the message frame and any sink with ``write_batch``; its
keyword arguments are the jobs' settings.  :func:`kafka_pipeline` wires one to
live topics from the settings the jobs take on their command line (input
topic, output topic, broker, job name).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewire.functions.text import DEFAULT_PREFIX
from tidewire.operators.registry import RegistrySchema, resolve_subject
from tidewire.sources.kafka import read_kafka_stream
from tidewire.streaming import jobs
from tidewire.streaming.sinks import ConsoleTap, KafkaTopic

# The label each entry point writes into the record's Job field by default.
JSON_JOB_NAME = "PublishJsonJob"
AVRO_JOB_NAME = "PublishAvroJob"
REGISTRY_JOB_NAME = "ConfluentAvroPubSubJob"


def prefix_pipeline(source: DataFrame, sink, checkpoint: str, prefix: str = DEFAULT_PREFIX,
                    tap: ConsoleTap | None = None, extra_sinks=()) -> jobs.StreamJob:
    """Print each input value (``tap``) and publish it with ``prefix``.
    ``extra_sinks`` receive the unchanged values (the identity branch)."""
    branches = [jobs.Branch("prefixed", jobs.prefix_transform(prefix), sink)]
    branches += [jobs.Branch(f"raw{i}", jobs.mirror_transform(), s) for i, s in enumerate(extra_sinks)]
    return jobs.StreamJob(source=source, branches=branches, checkpoint=checkpoint, tap=tap)


def json_pipeline(source: DataFrame, sink, checkpoint: str,
                  job_name: str = JSON_JOB_NAME) -> jobs.StreamJob:
    """Publish each value as the record (Name = value, Job = job name) in JSON text."""
    return jobs.StreamJob(source=source, checkpoint=checkpoint,
                          branches=[jobs.Branch("json", jobs.json_transform(job_name), sink)])


def avro_pipeline(source: DataFrame, sink, checkpoint: str,
                  label: str = AVRO_JOB_NAME) -> jobs.StreamJob:
    """Publish each value as a bare Avro datum; a null value stops the job
    before its batch is published."""
    return jobs.StreamJob(source=source, checkpoint=checkpoint,
                          branches=[jobs.Branch("avro", jobs.avro_transform(label), sink)],
                          checks=[jobs.fail_on_null_values("null in a required field: Name")])


def registry_avro_pipeline(source: DataFrame, sink, checkpoint: str, schema: RegistrySchema,
                           label: str) -> jobs.StreamJob:
    """Publish each value framed in the registry wire format under ``schema``
    (resolved and checked before this call)."""
    name = next(f for f in schema.fields if f.name == "Name")
    checks = [] if name.null_index is not None else \
        [jobs.fail_on_null_values("null in a required field: Name")]
    return jobs.StreamJob(source=source, checkpoint=checkpoint, checks=checks,
                          branches=[jobs.Branch("registry", jobs.registry_transform(schema, label), sink)])


def kafka_pipeline(spark: SparkSession, kind: str, *, broker: str, input_topic: str,
                   output_topic: str, checkpoint: str, job_name: str | None = None,
                   registry: DataFrame | None = None, subject: str | None = None,
                   max_offsets_per_trigger: int | None = None) -> jobs.StreamJob:
    """One of ``prefix``, ``json``, ``avro``, ``registry`` on live topics.

    ``registry`` is the registry table and ``subject`` defaults to
    ``<output_topic>-value``; the schema is resolved before anything starts.
    ``job_name`` also names the streaming query.
    """
    job = _kafka_job(spark, kind, broker, input_topic, output_topic, checkpoint, job_name, registry, subject,
                     max_offsets_per_trigger)
    job.query_name = job_name
    return job


def _kafka_job(spark: SparkSession, kind: str, broker: str, input_topic: str, output_topic: str, checkpoint: str,
               job_name: str | None, registry: DataFrame | None, subject: str | None,
               max_offsets_per_trigger: int | None) -> jobs.StreamJob:
    if kind not in ("prefix", "json", "avro", "registry"):
        raise ValueError(f"unknown pipeline {kind!r}")
    if kind == "registry" and registry is None:
        raise ValueError("the registry job needs the registry table")
    source = read_kafka_stream(spark, broker, input_topic, max_offsets_per_trigger)
    sink = KafkaTopic(broker, output_topic)
    if kind == "prefix":
        return prefix_pipeline(source, sink, checkpoint,
                               tap=ConsoleTap(f"{checkpoint.rstrip('/')}-tap"))
    if kind == "json":
        return json_pipeline(source, sink, checkpoint, job_name or JSON_JOB_NAME)
    if kind == "avro":
        return avro_pipeline(source, sink, checkpoint, job_name or AVRO_JOB_NAME)
    schema = resolve_subject(registry, subject or f"{output_topic}-value")
    return registry_avro_pipeline(source, sink, checkpoint, schema, job_name or REGISTRY_JOB_NAME)
