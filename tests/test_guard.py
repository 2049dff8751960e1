"""Registry jobs that stop before a schema version moves the fields they fill."""

import datetime as dt
import json

from tests.reference import avro_string
from tidewire.plans.jobs import guarded_registry_jobs
from tidewire.sources.frame import FRAME_WITH_HEADERS

FIRST = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def record(*names, kind="record", name_type="string"):
    return json.dumps({"type": kind, "name": "R", "fields": [
        {"name": n, "type": name_type if n == "Name" else "string" if n == "Job" else ["null", "string"]} for n in names]})


def test_topics_stop_each_by_itself(spark, tmp_path):
    """Made-up topics of four days; day 3 has no message of ``gap``."""
    held_null = record("Name", "Job", name_type=["null", "string"])
    versions = {
        "steady": [record("Name", "Job"), record("Name", "Job", "more")],
        "swapped": [held_null, record("Name", "Job"), record("Job", "Name")],
        "gap": [record("Name", "Job"), record("Name", "Job"), record("name", "Job"), record("Name", "Job")],
        "odd": [record("Name", "Job"), '"string"'],
        "unfit": [record("Name"), record("Name", "Job")],
        "late": [record("Name", "Job"), record("more", "Name", "Job")],
    }
    history = [(f"{t}-out-value", 3 + k, 10 * k + 1, schema, FIRST + dt.timedelta(days=k if t != "late" else -k))
               for t, own in versions.items() for k, schema in enumerate(own)]
    rows = [(None, None if hour else b"v%d" % day, topic, 0, 2 * day + hour, FIRST + dt.timedelta(days=day, hours=hour), 0, None)
            for topic in [*versions, "unknown"] for day in range(4) for hour in (0, 1) if (topic, day) != ("gap", 2)]
    got = {(r.src_topic, r.src_offset): (r.status, r.value_hex) for r in guarded_registry_jobs(
        spark.createDataFrame(rows + rows[:9], FRAME_WITH_HEADERS),
        spark.createDataFrame(history, "subject string, version int, id int, schema string, since timestamp"),
        label="j", work_dir=str(tmp_path)).collect()}

    stop = {"steady": 9, "swapped": 2, "gap": 2, "odd": 1, "late": 0}
    head, label = b"\0\0\0\0\1", avro_string("j")
    expected = {}
    for _, value, topic, _, offset, *_ in rows:
        if topic not in stop:
            continue
        if offset // 2 >= stop[topic]:
            expected[topic, offset] = ("held", None)
        elif topic == "swapped":
            name = b"\0" if value is None else b"\2" + avro_string(value.decode())
            expected[topic, offset] = ("published", (head + name + label).hex().upper())
        elif value is None:
            expected[topic, offset] = ("set_aside", None)
        else:
            expected[topic, offset] = ("published", (head + avro_string(value.decode()) + label).hex().upper())
    assert got == expected
    reasons = {r.topic: r.reason for r in spark.read.parquet(f"{tmp_path}/stopped").collect()}
    assert set(reasons) == {"swapped", "gap", "odd", "late", "unfit", "unknown"}
    assert reasons["odd"].endswith("is no record") and reasons["unfit"].startswith("not started")
