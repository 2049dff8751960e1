"""Streaming jobs: golden pairs, restarts, replay order, fan-out and reruns."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidewire.plans import jobs, topics
from tidewire.sources import kafka
from tidewire.sources.frame import FrameError

UTC = dt.timezone.utc
HEADER = pa.list_(pa.struct([("key", pa.string()), ("value", pa.binary())]))
FRAME = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                   ("partition", pa.int32()), ("offset", pa.int64()),
                   ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
                   ("headers", HEADER)])
# Two sample messages with repeated, null and empty headers.
README_HEADERS = [{"key": "header1", "value": b"header value"}, {"key": "nullheader", "value": None},
                  {"key": "emptyheader", "value": b""}, {"key": "header1", "value": b"duplicateIsOk"}]


def write_capture(folder, rows):
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist(rows, schema=FRAME)
    pq.write_table(table, os.path.join(folder, "topic_messages.parquet"))
    return folder


def msg(offset, value, topic="t", partition=0, ts=None, headers=None):
    return {"key": None, "value": value, "topic": topic, "partition": partition, "offset": offset,
            "timestamp": ts or dt.datetime(2026, 6, 1, tzinfo=UTC), "timestampType": 0,
            "headers": headers}


def test_golden_pairs_through_the_streaming_prefix_job(spark, tmp_path):
    folder = write_capture(str(tmp_path / "in"), [
        msg(0, b"hello there", headers=README_HEADERS),
        msg(1, b"general Kenobi", headers=README_HEADERS)])
    out = jobs.prefix_job(spark, folder, in_topic="t", out_topic="t-out", work_dir=str(tmp_path / "w"))
    assert sorted(r["value"] for r in out.collect()) == [
        "modified value:general Kenobi", "modified value:hello there"]


def test_odd_values_stream_like_batch(spark, tmp_path):
    # Made-up payloads for the test: empty, null, invalid UTF-8, escapes, a repeated message.
    rows = [msg(0, b""), msg(1, None), msg(2, bytes.fromhex("61FF62")), msg(3, "a \"".encode()),
            msg(3, "a \"".encode()), msg(7, "  tab\there \n".encode())]
    folder = write_capture(str(tmp_path / "in"), rows)
    streamed = {(r[0], r[1]): r[2] for r in jobs.json_job(
        spark, folder, in_topic="t", work_dir=str(tmp_path / "w")).collect()}
    batch = {(r["src_partition"], r["src_offset"]): r["value"]
             for r in topics.encode_json(spark, folder).collect()}
    assert streamed == batch
    assert streamed[(0, 1)] == '{"Name": null, "Job": "PublishJsonJob"}'
    assert streamed[(0, 2)] == '{"Name": "a�b", "Job": "PublishJsonJob"}'
    assert streamed[(0, 3)] == '{"Name": "a\\u2028\\"", "Job": "PublishJsonJob"}'


def test_avro_job_fails_on_a_null_value_before_publishing(spark, tmp_path):
    folder = write_capture(str(tmp_path / "in"), [msg(0, b"ok"), msg(1, None)])
    with pytest.raises(Exception, match="null in a required field"):
        jobs.avro_job(spark, folder, in_topic="t", work_dir=str(tmp_path / "w"))
    assert not os.path.exists(tmp_path / "w" / "topics" / "audit-trail-out")


def test_restart_after_stop_loses_nothing(spark, tiny, tmp_path):
    work = str(tmp_path / "w")
    out = jobs.restart_after_stop(spark, tiny, in_topic="payments", batches=4, work_dir=work)
    expected = topics.prefix_value(spark, tiny).filter(F.col("src_topic") == "payments")
    assert out.count() == expected.count()
    assert out.join(expected, ["src_partition", "src_offset", "value"], "left_anti").count() == 0
    raw = spark.read.parquet(f"{work}/topics/payments-out")
    # The stopped batch was published twice: once before the stop, once on restart.
    assert raw.count() > out.count()
    assert raw.select("batch_id").distinct().count() >= 3


def test_newest_first_replay_delivers_newest_batches_first(spark, tiny, tmp_path):
    work = str(tmp_path / "w")
    out = jobs.newest_first_replay(spark, tiny, in_topic="sensor-feed", batches=4, work_dir=work)
    assert out.count() == topics.capture(spark, tiny, "sensor-feed").select(
        "partition", "offset").distinct().count()
    sink = f"{work}/topics/sensor-feed-out"
    # The file sink's commit log names the files each micro-batch added.
    log_dir = os.path.join(sink, "_spark_metadata")
    spans = []
    for name in sorted((n for n in os.listdir(log_dir) if n.isdigit()), key=int):
        with open(os.path.join(log_dir, name)) as fh:
            files = [json.loads(line)["path"] for line in fh.read().splitlines()[1:]]
        if files:
            r = spark.read.parquet(*files).agg(F.min("src_timestamp").alias("lo"),
                                               F.max("src_timestamp").alias("hi")).first()
            if r["lo"] is not None:
                spans.append((int(name), r["lo"], r["hi"]))
    assert len(spans) >= 3
    for (_, lo, _), (_, _, hi_next) in zip(spans, spans[1:]):
        assert hi_next <= lo


def test_fanout_branches_see_the_same_messages(spark, tiny, tmp_path):
    out = jobs.fanout_job(spark, tiny, work_dir=str(tmp_path / "w"))
    raw = out.filter("branch = 'raw'").select("src_partition", "src_offset")
    pre = out.filter("branch = 'prefixed'").select("src_partition", "src_offset")
    assert raw.count() == pre.count() > 0
    assert raw.exceptAll(pre).count() == 0
    joined = out.filter("branch = 'raw'").alias("r").join(
        out.filter("branch = 'prefixed'").alias("p"), ["src_partition", "src_offset"])
    bad = joined.filter(F.concat(F.lit("modified value:"), F.coalesce("r.value", F.lit("null")))
                        != F.col("p.value"))
    assert bad.count() == 0


def test_console_tap_logs_every_value(spark, tmp_path):
    folder = write_capture(str(tmp_path / "in"), [msg(0, b"a"), msg(1, None), msg(2, b""), msg(2, b"")])
    out = jobs.console_tap(spark, folder, in_topic="t", sample_rows=2, work_dir=str(tmp_path / "w"))
    assert [tuple(r) for r in out.collect()] == [("t", 3, 1, 1)]
    assert spark.read.parquet(str(tmp_path / "w" / "tap")).count() == 4


def test_prefix_backfill_rerun_replaces_output(spark, tiny, tmp_path):
    out_dir = str(tmp_path / "backfill")
    first = topics.prefix_backfill(spark, tiny, out_dir=out_dir).count()
    second = topics.prefix_backfill(spark, tiny, out_dir=out_dir).count()
    assert first == second > 0
    written = spark.read.parquet(out_dir)
    assert written.select("run_id").distinct().count() == 2
    assert written.select("topic").distinct().count() == 6
    from tidewire.streaming.sinks import VersionedOutput
    latest = VersionedOutput(spark, out_dir).read_latest()
    assert latest.count() == second
    assert written.agg(F.max("run_id")).first()[0] > written.agg(F.min("run_id")).first()[0]


def test_frame_is_checked_before_reading(spark, tmp_path):
    bad = tmp_path / "bad"
    bad.mkdir()
    pq.write_table(pa.table({"value": [b"x"], "topic": ["t"]}), str(bad / "topic_messages.parquet"))
    with pytest.raises(FrameError):
        topics.topic_scan(spark, str(bad))
    with pytest.raises(FrameError):
        jobs.prefix_job(spark, str(bad), in_topic="t", work_dir=str(tmp_path / "w"))


def test_kafka_options():
    src = kafka.source_options("b:9092", "in", max_offsets_per_trigger=1000)
    assert src["startingOffsets"] == "earliest"
    assert src["subscribe"] == "in" and src["kafka.bootstrap.servers"] == "b:9092"
    assert src["maxOffsetsPerTrigger"] == "1000"
    assert src["failOnDataLoss"] == "true"
    assert kafka.sink_options("b:9092", "out") == {"kafka.bootstrap.servers": "b:9092", "topic": "out"}


def test_map_values_is_the_extension_point(spark, tmp_path):
    from tidewire.streaming import jobs as J
    from tidewire.streaming.sinks import FolderTopic
    from tidewire.sources.capture import read_capture_stream

    folder = write_capture(str(tmp_path / "in"), [msg(0, b"abc"), msg(1, None), msg(2, "é".encode())])
    upper = FolderTopic(str(tmp_path / "upper"), "upper")
    py = FolderTopic(str(tmp_path / "py"), "py")
    J.StreamJob(source=read_capture_stream(spark, f"{folder}/topic_messages.parquet", "t"),
                branches=[J.Branch("upper", J.map_values(F.upper), upper),
                          J.Branch("py", J.python_map_values(lambda t: None if t is None else t[::-1] * 2), py)],
                checkpoint=str(tmp_path / "ck")).run_until_caught_up()

    def values(sink):
        return {r["src_offset"]: None if r["value"] is None else bytes(r["value"]).decode()
                for r in sink.read(spark).collect()}
    assert values(upper) == {0: "ABC", 1: None, 2: "É"}
    assert values(py) == {0: "cbacba", 1: None, 2: "éé"}


def test_kafka_pipeline_rejects_unknown_kinds_and_a_missing_registry(spark):
    from tidewire.streaming.pipelines import kafka_pipeline
    live = {"broker": "b:1", "input_topic": "i", "output_topic": "o", "checkpoint": "/x"}
    with pytest.raises(ValueError, match="unknown pipeline 'nope'"):
        kafka_pipeline(spark, "nope", **live)
    with pytest.raises(ValueError, match="needs the registry table"):
        kafka_pipeline(spark, "registry", **live)


@pytest.mark.parametrize("job", ["prefix_job", "json_job", "avro_job", "avro_job_with_quarantine", "topic_mirror",
                                 "topic_sink", "fanout_job", "late_data_passthrough", "restart_after_stop",
                                 "newest_first_replay"])
def test_topic_without_messages_gives_no_rows(spark, tmp_path, job):
    folder = write_capture(str(tmp_path / "in"), [msg(0, b"a")])
    out = getattr(jobs, job)(spark, folder, in_topic="silent", work_dir=str(tmp_path / "w"))
    assert out.collect() == []


def test_tap_of_a_topic_without_messages_counts_zero(spark, tmp_path):
    folder = write_capture(str(tmp_path / "in"), [msg(0, b"a")])
    out = jobs.console_tap(spark, folder, in_topic="silent", work_dir=str(tmp_path / "w"))
    assert [tuple(r) for r in out.collect()] == [("silent", 0, 0, 0)]


def test_quarantine_without_null_values_is_empty(spark, tmp_path):
    folder = write_capture(str(tmp_path / "in"), [msg(0, b"a"), msg(1, b"b")])
    out = jobs.avro_job_with_quarantine(spark, folder, in_topic="t", work_dir=str(tmp_path / "w"))
    assert sorted(r["status"] for r in out.collect()) == ["ok", "ok"]


def test_replay_keeps_messages_without_a_timestamp(spark, tmp_path):
    rows = [msg(k, b"v", ts=dt.datetime(2026, 6, 1 + k, tzinfo=UTC)) for k in range(6)]
    rows[3]["timestamp"] = None
    folder = write_capture(str(tmp_path / "in"), rows)
    out = jobs.newest_first_replay(spark, folder, in_topic="t", work_dir=str(tmp_path / "w"))
    assert sorted(r["src_offset"] for r in out.collect()) == list(range(6))


def test_capture_folder_named_like_a_file_streams(spark, tiny, tmp_path):
    """A capture written by Spark is a folder; its name may still end in .parquet."""
    folder = tmp_path / "tables"
    topics.capture(spark, tiny, "legacy-feed").write.parquet(str(folder / "topic_messages.parquet"))
    out = jobs.topic_mirror(spark, str(folder), work_dir=str(tmp_path / "w"))
    assert out.count() == topics.topic_scan(spark, tiny, "legacy-feed").count()


def test_rerun_on_the_same_checkpoint_publishes_nothing_new(spark, tiny, tmp_path):
    work = str(tmp_path / "w")
    first = jobs.json_job(spark, tiny, work_dir=work).count()
    sink = f"{work}/topics/payments-out"
    published = spark.read.parquet(sink).count()
    second = jobs.json_job(spark, tiny, work_dir=work).count()
    assert first == second > 0
    assert spark.read.parquet(sink).count() == published


def test_capture_laid_out_by_topic_prunes_and_matches(spark, tiny, tmp_path):
    from tidewire.sources.capture import read_capture, write_capture
    tables = tmp_path / "tables"
    write_capture(topics.capture(spark, tiny), str(tables / "topic_messages.parquet"))
    pruned = read_capture(spark, str(tables / "topic_messages.parquet"), "payments")
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(topic" in plan and "(topic#" in plan
    key = ["topic", "partition", "offset"]
    assert pruned.select(*key).exceptAll(
        topics.capture(spark, tiny, "payments").select(*key)).count() == 0
    streamed = jobs.prefix_job(spark, str(tables), work_dir=str(tmp_path / "w"))
    batch = topics.prefix_value(spark, tiny).filter("src_topic = 'payments'")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch.select("src_partition", "src_offset", "value")).count() == 0
