"""Jobs without reference SQL, checked against plain-Python brute force."""

import json
import os

import pyarrow.parquet as pq
import pytest

from tests import reference as R
from tidewire.plans import delivery, jobs, registry, topics


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pandas()


def distinct_messages(folder):
    tm = table(folder, "topic_messages")
    return tm.drop_duplicates(["topic", "partition", "offset"])


def rank_ok(values, got, q, n):
    """``got`` occurs among ``values`` and its rank is within 0.01 n of q n."""
    s = sorted(values)
    if got not in s:
        return False
    lo = s.index(got) + 1
    hi = len(s) - s[::-1].index(got)
    target = q * n
    return lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_payload_size_quantiles(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    msgs = distinct_messages(path)
    got = {r["topic"]: r for r in topics.payload_size_quantiles(spark, path).collect()}
    for topic, grp in msgs.groupby("topic"):
        sizes = [len(v) for v in grp["value"] if v is not None]
        if not sizes:
            assert topic not in got
            continue
        row = got[topic]
        assert row["n"] == len(sizes) and row["max_bytes"] == max(sizes)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert rank_ok(sizes, row[col], q, len(sizes)), (topic, col)


def test_delivery_latency(spark, tiny):
    log = table(tiny, "delivery_log").drop_duplicates()
    msgs = distinct_messages(tiny)[["topic", "partition", "offset", "timestamp"]]
    firsts = log.groupby(["run_id", "out_topic", "src_topic", "src_partition", "src_offset"],
                         as_index=False)["acked_at"].min()
    j = firsts.merge(msgs, left_on=["src_topic", "src_partition", "src_offset"],
                     right_on=["topic", "partition", "offset"])
    j["ms"] = (j["acked_at"] - j["timestamp"]).dt.total_seconds() * 1000
    got = {(r["run_id"], r["out_topic"]): r for r in delivery.delivery_latency(spark, tiny).collect()}
    assert len(got) == j.groupby(["run_id", "out_topic"]).ngroups
    for key, grp in j.groupby(["run_id", "out_topic"]):
        row = got[key]
        vals = [round(v, 3) for v in grp["ms"]]
        assert row["delivered"] == len(vals)
        assert round(row["max_ms"], 3) == max(vals)
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            assert rank_ok(vals, round(row[col], 3), q, len(vals)), (key, col)


def _current(folder, subject):
    reg = table(folder, "registry_schemas")
    live = reg[(reg["subject"] == subject) & (~reg["deleted"])]
    row = live.sort_values("version").iloc[-1]
    return row["id"], json.loads(row["schema"])["fields"]


def _py_record(fields, text, label):
    parts = []
    for f in fields:
        v = R.json_string(text) if f["name"] == "Name" else (
            R.json_string(label) if f["name"] == "Job" else "null")
        parts.append(f'"{f["name"]}": {v}')
    return "{" + ", ".join(parts) + "}"


def _py_datum(fields, text, label):
    out = b""
    for f in fields:
        t = f["type"]
        value = text if f["name"] == "Name" else (label if f["name"] == "Job" else None)
        if isinstance(t, list):
            if value is None:
                out += R.varint(2 * t.index("null"))
            else:
                out += R.varint(2 * t.index("string")) + R.avro_string(value)
        else:
            out += R.avro_string(value)
    return out


def test_wrap_registry_record_on_a_usable_subject(spark, tiny):
    _, fields = _current(tiny, "chat-lines-out-value")
    msgs = distinct_messages(tiny)
    msgs = msgs[msgs["topic"] == "chat-lines"]
    expected = {(r.partition, r.offset): _py_record(fields, R.decode(r.value), "j")
                for r in msgs.itertuples()}
    got = {(r[0], r[1]): r[2] for r in registry.wrap_registry_record(
        spark, tiny, in_topic="chat-lines", subject="chat-lines-out-value", label="j").collect()}
    assert got == expected


def test_registry_avro_job_on_a_usable_subject(spark, tiny, tmp_path):
    schema_id, fields = _current(tiny, "chat-lines-out-value")
    msgs = distinct_messages(tiny)
    msgs = msgs[msgs["topic"] == "chat-lines"]
    header = b"\x00" + int(schema_id).to_bytes(4, "big")
    expected = {(r.partition, r.offset): (header + _py_datum(fields, R.decode(r.value), "j")).hex().upper()
                for r in msgs.itertuples()}
    got = {(r[0], r[1]): r[2] for r in jobs.registry_avro_job(
        spark, tiny, label="j", in_topic="chat-lines", subject="chat-lines-out-value",
        work_dir=str(tmp_path / "w")).collect()}
    assert got == expected


def test_registry_jobs_fail_on_a_null_value_in_a_plain_string_name(spark, tiny, tmp_path):
    # payments has null values and payments-out-value's current Name is a plain string.
    plain = {"in_topic": "payments", "subject": "payments-out-value"}
    assert distinct_messages(tiny).query("topic == 'payments'")["value"].isna().any()
    with pytest.raises(Exception, match="null in a required field"):
        registry.wrap_registry_record(spark, tiny, **plain).collect()
    with pytest.raises(Exception, match="null in a required field"):
        jobs.registry_avro_job(spark, tiny, **plain, work_dir=str(tmp_path / "w"))


def test_unknown_subject_fails_before_any_output(spark, tiny, tmp_path):
    from tidewire.operators.registry import SchemaError
    with pytest.raises(SchemaError):
        jobs.registry_avro_job(spark, tiny, subject="payments-OUT-value", work_dir=str(tmp_path / "w"))
    assert not os.path.exists(tmp_path / "w")


def test_json_republish_labels_on_odd_arguments(spark, tmp_path):
    """Made-up runs whose --jobName is repeated, followed by another key, last, or single-dash."""
    import datetime as dt

    import pyarrow as pa

    from tests.reference import same_rows
    from tests.test_reference_sql import duck

    t0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    argsets = [["--jobName", "a", "--jobName", "b c"], ["--jobName", "x", "--jobName", "--broker", "h"],
               ["--broker", "h", "--jobName"], ["-jobName", "-7"], ["--jobname", "wrong case"], []]
    runs = pa.table({"run_id": pa.array(range(1, len(argsets) + 1), pa.int64()),
                     "entry": ["PublishJsonJob"] * len(argsets),
                     "args": pa.array(argsets, pa.list_(pa.string())),
                     "submitted_at": [t0] * len(argsets), "ended_at": [None] * len(argsets),
                     "end_state": pa.array([None] * len(argsets), pa.string())})
    n = len(argsets)
    log = pa.table({"run_id": pa.array(range(1, n + 1), pa.int64()), "src_topic": ["t"] * n,
                    "src_partition": pa.array([0] * n, pa.int32()),
                    "src_offset": pa.array(range(n), pa.int64()), "out_topic": ["o"] * n,
                    "out_partition": pa.array([0] * n, pa.int32()),
                    "out_offset": pa.array(range(n), pa.int64()), "acked_at": [t0] * n})
    caps = pa.table({"key": pa.array([None] * n, pa.binary()),
                     "value": pa.array([f"m{i}".encode() for i in range(n)], pa.binary()),
                     "topic": ["t"] * n, "partition": pa.array([0] * n, pa.int32()),
                     "offset": pa.array(range(n), pa.int64()), "timestamp": [t0] * n,
                     "timestampType": pa.array([0] * n, pa.int32())})
    for name, tbl in (("job_runs", runs), ("delivery_log", log), ("topic_messages", caps)):
        pq.write_table(tbl, str(tmp_path / f"{name}.parquet"))
    got = delivery.json_republish_by_run(spark, str(tmp_path)).toPandas()
    expected = duck(str(tmp_path)).execute(delivery.JSON_REPUBLISH_BY_RUN_SQL).df()
    assert same_rows(got, expected)
    labels = dict(zip(got["run_id"], got["value"]))
    assert labels[1].endswith('"Job": "b c"}') and labels[2].endswith('"Job": "__NO_VALUE_KEY"}')
    assert labels[3].endswith('"Job": "__NO_VALUE_KEY"}') and labels[4].endswith('"Job": "-7"}')
    assert labels[5].endswith('"Job": "PublishJsonJob"}')
