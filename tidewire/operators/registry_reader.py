"""Reading back what the registry job publishes.

A payload is a zero byte, the 4-byte id of the schema it was written with, and one Avro
datum of that schema.  Messages of one topic may use several schema versions, so each is
read with its own.  Only a schema that the registry job can use is accepted, whether or
not its version was deleted since.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.operators.registry import usable_versions

OK, TOMBSTONE, REJECTED = "ok", "tombstone", "rejected"
RECORD = "status string, schema_id int, name string, job string"


class _Datum:
    """Reads Avro values from bytes; anything that is no such value raises ValueError."""

    def __init__(self, data: bytes, at: int):
        self.data, self.at = data, at

    def take(self, n: int) -> bytes:
        if n < 0 or self.at + n > len(self.data):
            raise ValueError("cut off")
        self.at += n
        return self.data[self.at - n:self.at]

    def long(self) -> int:
        value = shift = 0
        while True:
            byte, = self.take(1)
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return (value >> 1) ^ -(value & 1)
            if shift >= 70:
                raise ValueError("number too long")


Read = Callable[[_Datum], object]


def _one_of(options: list) -> Callable[[_Datum], object]:
    def read(d: _Datum):
        index = d.long()
        if not 0 <= index < len(options):
            raise ValueError("no such branch")
        return options[index]
    return read


def _blocks(item: Read) -> Read:
    """Arrays and maps: blocks of items, each with its count, until an empty one."""
    def read(d: _Datum) -> list:
        out = []
        while count := d.long():
            if count < 0:  # followed by the block's size in bytes
                count = -count
                d.long()
            for _ in range(count):
                before = d.at
                out.append(item(d))
                if d.at == before and count > len(d.data):
                    raise ValueError("more items than bytes")
        return out
    return read


def _reader(schema, named: dict[str, Read], space: str = "") -> Read:
    """A function that reads one value of ``schema`` (parsed JSON)."""
    if isinstance(schema, list):
        branch = _one_of([_reader(s, named, space) for s in schema])
        return lambda d: branch(d)(d)
    kind = schema["type"] if isinstance(schema, dict) else schema
    if isinstance(kind, (dict, list)):
        return _reader(kind, named, space)
    plain = {
        "null": lambda d: None, "int": _Datum.long, "long": _Datum.long, "boolean": lambda d: [False, True][d.take(1)[0]],
        "float": lambda d: struct.unpack("<f", d.take(4))[0], "double": lambda d: struct.unpack("<d", d.take(8))[0],
        "bytes": lambda d: d.take(d.long()), "string": lambda d: d.take(d.long()).decode()}
    if kind in plain:
        return plain[kind]
    if kind == "array":
        return _blocks(_reader(schema["items"], named, space))
    if kind == "map":
        value = _reader(schema["values"], named, space)
        return _blocks(lambda d: (plain["string"](d), value(d)))
    if kind not in ("record", "enum", "fixed"):  # the name of a type defined before
        name = kind if "." in kind else f"{space}.{kind}"
        return lambda d: named[name](d)
    space = schema["name"].rpartition(".")[0] or schema.get("namespace", space)
    name = f"{space}.{schema['name'].rpartition('.')[2]}"
    if kind == "enum":
        named[name] = _one_of(schema["symbols"])
    elif kind == "fixed":
        named[name] = lambda d: d.take(schema["size"])
    else:
        fields: list[tuple[str, Read]] = []
        named[name] = lambda d: {field: read(d) for field, read in fields}
        fields += [(f["name"], _reader(f["type"], named, space)) for f in schema["fields"]]
    return named[name]


def _read_payload(payload: bytes | None, readers: dict[int, Read]) -> dict:
    if payload is None:
        return {"status": TOMBSTONE}
    try:
        zero, schema_id = struct.unpack_from(">bi", payload)
        datum = _Datum(payload, 5)
        record = readers[schema_id](datum) if zero == 0 else None
    except (ValueError, KeyError, IndexError, struct.error, RecursionError):
        return {"status": REJECTED}
    if record is None or datum.at != len(payload):
        return {"status": REJECTED}
    return {"status": OK, "schema_id": schema_id, "name": record["Name"], "job": record["Job"]}


def registry_record(payload: Column, registry: DataFrame) -> Column:
    """A struct (status, schema_id, name, job) for each published payload.

    status is ``tombstone`` for a null, ``ok`` for a framed record, ``rejected`` for anything
    else; only ``ok`` fills the other fields.  ``registry`` is read once, on the driver.
    """
    schemas = {v.id: v.schema for v in usable_versions(registry)}
    built: dict[int, Read] = {}
    kind = pa.struct([("status", pa.string()), ("schema_id", pa.int32()), ("name", pa.string()), ("job", pa.string())])

    @F.arrow_udf(RECORD)
    def read(payloads: pa.Array) -> pa.Array:
        if not built:
            built.update({i: _reader(json.loads(text), {}) for i, text in schemas.items()})
        return pa.array([_read_payload(p, built) for p in payloads.to_pylist()], kind)

    return read(payload)


def read_registry_avro(payloads: DataFrame, registry: DataFrame, path: str) -> DataFrame:
    """Decode the ``value`` of each message and keep what can't be read.

    Everything is written under ``path`` in one pass: readable messages in the folder
    ``quarantined=false``, rejected ones with their unchanged bytes in ``quarantined=true``.
    Returns both, read back: the other columns of ``payloads``, status, schema_id, name, job.
    """
    others = [c for c in payloads.columns if c != "value"]
    read = payloads.withColumn("_r", registry_record(F.col("value"), registry))
    rejected = F.col("status") == REJECTED
    rows = read.select(*others, "_r.*", "value").withColumn("value", F.when(rejected, F.col("value"))).withColumn(
        "quarantined", rejected)
    rows.write.partitionBy("quarantined").parquet(path)
    return payloads.sparkSession.read.schema(rows.schema).parquet(path).drop("value", "quarantined")
