"""Reruns of submitted jobs, replay passes and copies that differ only in nulls."""

import datetime as dt

from pyspark.sql import functions as F

from tidewire.operators.profile import capture_copies
from tidewire.plans import jobs, topics
from tidewire.sources.frame import FRAME_WITH_HEADERS
from tidewire.streaming import replay

UTC = dt.timezone.utc


def test_latest_run_of_each_topic_is_run_again(spark, tmp_path):
    """Made-up runs: a JSON job replaced by an Avro one, a registry job without its subject."""
    at = dt.datetime(2026, 6, 1, tzinfo=UTC)
    values = [b"a", None, b"\xff"]
    capture = [(None, v, "in", 0, k, at, 0, None) for k, v in enumerate(values) for _ in range(2)]
    spark.createDataFrame(capture, FRAME_WITH_HEADERS).write.parquet(str(tmp_path / "topic_messages.parquet"))
    runs = [(1, "PublishJsonJob", ["--inputTopic", "in", "--outputTopic", "x"], at),
            (2, "PublishGenericAvroJob", ["--inputTopic", "in", "--outputTopic", "x"], at),
            (3, "PublishJsonJob", ["--inputTopic", "in", "--outputTopic", "X", "--jobName", "j"], at),
            (4, "ConfluentAvroPubSubJob", ["--inputTopic", "in", "--outputTopic", "r"], at),
            (5, "ModifyKafkaMessageJob", ["--inputTopic", "silent", "--outputTopic", "s"], at), (6, "Other", [], at)]
    spark.createDataFrame(runs, "run_id long, entry string, args array<string>, submitted_at timestamp").write.parquet(
        str(tmp_path / "job_runs.parquet"))
    spark.createDataFrame([], "subject string, version int, id int, schema string, deleted boolean").write.parquet(
        str(tmp_path / "registry_schemas.parquet"))
    work = str(tmp_path / "work")
    got = {(r.output_topic, r.src_offset): (r.run_id, r.value_hex and bytes.fromhex(r.value_hex))
           for r in jobs.rerun_latest_jobs(spark, str(tmp_path), work_dir=work).collect()}
    label = b"\x1cPublishAvroJob"
    assert got == {
        ("x", 0): (2, b"\x02a" + label), ("x", 1): (2, None), ("x", 2): (2, b"\x06\xef\xbf\xbd" + label),
        ("X", 0): (3, b'{"Name": "a", "Job": "j"}'), ("X", 1): (3, b'{"Name": null, "Job": "j"}'),
        ("X", 2): (3, '{"Name": "�", "Job": "j"}'.encode())}
    assert [(r.run_id, r.output_topic) for r in spark.read.parquet(f"{work}/failed").collect()] == [(4, "r")]


def test_replay_slices_hold_every_message_once_in_order(spark, tiny):
    feed = topics.capture(spark, tiny, "sensor-feed")
    for cut in (replay.even_slices, replay.newest_first):
        sliced = cut(feed, 5).select("slice", "partition", "offset", "timestamp").collect()
        assert len(sliced) == feed.count() and {r.slice for r in sliced} == set(range(5))
    spans = {}
    for r in sliced:
        low, high = spans.get(r.slice, (r.timestamp, r.timestamp))
        spans[r.slice] = min(low, r.timestamp), max(high, r.timestamp)
    assert all(spans[k][0] >= spans[k + 1][1] for k in range(4))


def test_copies_that_differ_in_null_headers_are_not_identical(spark):
    """One header a=b, and two headers a and b without values."""
    row = [None, b"v", "t", 0]
    rows = [(*row, 1, None, 0, [("a", b"b")]), (*row, 1, None, 0, [("a", None), ("b", None)]),
            (*row, 2, None, 0, [("a", None)]), (*row, 2, None, 0, [("a", None)]),
            (*row, 3, None, 0, None), (*row, 3, None, 0, [])]
    copies = capture_copies(spark.createDataFrame(rows, FRAME_WITH_HEADERS))
    assert {r.offset: r.identical for r in copies.select("offset", F.col("identical")).collect()} == {1: False, 2: True, 3: False}
