"""Payloads in the registry wire format, written by hand for the tests and read back."""

import json

import pytest
from pyspark.sql import functions as F

from tests.reference import avro_string, varint
from tidewire.operators.registry_reader import read_registry_avro, registry_record

OTHERS = [{"name": "E", "type": "enum", "symbols": ["x", "y"]}, {"type": "array", "items": "int"}, {"type": "map", "values": "bytes"},
          {"name": "X", "type": "fixed", "size": 3}, "double", "boolean", {"name": "R", "type": "record", "fields": [
              {"name": "e", "type": "E"}, {"name": "next", "type": ["null", "R"]}]}]


def record(*fields):
    return json.dumps({"type": "record", "name": "P", "namespace": "n", "fields": [{"name": n, "type": t} for n, t in fields]})


SCHEMAS = [
    ("s", 1, 7, record(("Name", "string"), ("Job", "string")), False),
    ("s", 2, 300, record(("Job", "string"), ("Name", ["string", "null"])), True),
    ("s", 3, 9, record(("Name", "string"), ("Job", "string"), ("More", ["null", *OTHERS])), False),
    ("s", 4, 10, record(("Name", "int"), ("Job", "string")), False),
    ("s", 5, 11, '"string"', False),
]


def frame(schema_id, *parts):
    return b"\0" + schema_id.to_bytes(4, "big") + b"".join(parts)


A, J = avro_string("é 1"), avro_string("j")
UNREAD = ("rejected", None, None, None)
CASES = [
    (None, ("tombstone", None, None, None)), (b"", UNREAD), (b"\0\0\0", UNREAD), (b"text", UNREAD),
    (frame(7, A, J), ("ok", 7, "é 1", "j")), (frame(7, A, J, b"\0"), UNREAD), (frame(7, A, J)[:-1], UNREAD), (frame(8, A, J), UNREAD),
    (b"\1" + frame(7, A, J)[1:], UNREAD), (frame(7, b"\2\xff", J), UNREAD), (frame(7, b"\1", J), UNREAD), (frame(7, b"\xff" * 12), UNREAD),
    (frame(300, J, varint(0), A), ("ok", 300, "é 1", "j")), (frame(300, J, varint(2)), ("ok", 300, None, "j")), (frame(300, J, varint(4)), UNREAD),
    (frame(9, A, J, varint(0)), ("ok", 9, "é 1", "j")), (frame(9, A, J, varint(2), varint(2)), ("ok", 9, "é 1", "j")),
    (frame(9, A, J, varint(2), varint(4)), UNREAD),
    (frame(9, A, J, varint(4), varint(4), varint(2), varint(4), varint(1), varint(2), varint(6), varint(0)), ("ok", 9, "é 1", "j")),
    (frame(9, A, J, varint(6), varint(2), avro_string("k"), varint(4), b"ab", varint(0)), ("ok", 9, "é 1", "j")),
    (frame(9, A, J, varint(8), b"abc"), ("ok", 9, "é 1", "j")), (frame(9, A, J, varint(8), b"ab"), UNREAD),
    (frame(9, A, J, varint(10), b"12345678"), ("ok", 9, "é 1", "j")), (frame(9, A, J, varint(12), b"\2"), UNREAD),
    (frame(9, A, J, varint(14), varint(0), varint(2), varint(2), varint(0)), ("ok", 9, "é 1", "j")),
    (frame(10, varint(2), J), UNREAD), (frame(11, A), UNREAD),
]


@pytest.fixture(scope="module")
def registry(spark):
    return spark.createDataFrame(SCHEMAS, "subject string, version int, id int, schema string, deleted boolean")


def test_each_payload_is_read_with_its_own_schema(spark, registry):
    rows = spark.createDataFrame([(k, p) for k, (p, _) in enumerate(CASES)], "k int, value binary")
    got = {r.k: tuple(r.r) for r in rows.select("k", registry_record(F.col("value"), registry).alias("r")).collect()}
    for k, (payload, expected) in enumerate(CASES):
        assert got[k] == expected, payload


def test_rejected_payloads_keep_their_bytes(spark, registry, tmp_path):
    rows = spark.createDataFrame([(k, p) for k, (p, _) in enumerate(CASES)], "k int, value binary")
    out = read_registry_avro(rows, registry, str(tmp_path / "out"))
    assert out.columns == ["k", "status", "schema_id", "name", "job"] and out.count() == len(CASES)
    held = {r.k: bytes(r.value) for r in spark.read.parquet(str(tmp_path / "out" / "quarantined=true")).collect()}
    assert held == {k: p for k, (p, e) in enumerate(CASES) if e == UNREAD}
