"""Avro binary encoding as Spark column expressions.

Only what string records need: a string is its byte count written as an Avro
long, then its UTF-8 bytes; a union is the branch index as an Avro long, then
the value (nothing for null); a record is its fields concatenated in schema
order.  An Avro long is zig-zag encoded (2n for n >= 0) and written as a
base-128 little-endian varint, with the high bit set on all but the last byte.

Everything is built from ``concat``/``hex``/``unhex`` and bit arithmetic, so it
stays inside whole-stage code generation; the ``spark-avro`` package is not
needed.
"""

from __future__ import annotations

import struct

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewire.functions.text import utf8_bytes

# Spark strings and binaries are shorter than 2 GiB, so 2n < 2^32 and a length
# prefix never needs more than five varint bytes.
_LENGTH_VARINT_BYTES = 5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def varint_hex(z: Column, max_bytes: int = _LENGTH_VARINT_BYTES) -> Column:
    """Upper-case hex of the base-128 varint of a non-negative long."""
    z = z.cast("long")
    digits = []
    for i in range(max_bytes):
        group = F.shiftright(z, 7 * i).bitwiseAND(F.lit(127))
        more = F.when(F.shiftright(z, 7 * (i + 1)) > 0, F.lit(128)).otherwise(F.lit(0))
        byte_hex = F.lpad(F.hex(group.bitwiseOR(more)), 2, "0")
        # Byte i exists when i = 0 or any bit at or above 7i is set.
        digits.append(byte_hex if i == 0 else F.when(z >= (1 << (7 * i)), byte_hex))
    return F.concat_ws("", *digits)


def avro_long_bytes(n: Column) -> Column:
    """Avro encoding of a non-negative long: the varint of 2n."""
    return F.unhex(varint_hex(n.cast("long") * 2))


def avro_string(text: Column | str) -> Column:
    """Avro encoding of a string: its UTF-8 byte count, then the bytes.

    Null in gives null out; callers decide whether that is an error.
    """
    raw = utf8_bytes(_col(text))
    return F.concat(avro_long_bytes(F.octet_length(raw)), raw)


def avro_long_literal(n: int) -> bytes:
    """The same encoding for a constant, computed once on the driver."""
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        if z >> 7:
            out.append((z & 127) | 128)
            z >>= 7
        else:
            out.append(z)
            return bytes(out)


def avro_string_literal(text: str) -> bytes:
    """Avro encoding of a constant string."""
    raw = text.encode("utf-8")
    return avro_long_literal(len(raw)) + raw


def require_non_null(value: Column, encoded: Column, message: str) -> Column:
    """``encoded``, or a task failure when ``value`` is null.

    A null in a required Avro field cannot be written; failing is the only
    faithful outcome, and it fails the whole job.
    """
    return F.when(value.isNull(), F.raise_error(F.lit(message)).cast("binary")).otherwise(encoded)


def name_job_datum(text: Column | str, label: str) -> Column:
    """Bare Avro datum of the record (Name: string, Job: string).

    Name is the text and must not be null; Job is the constant label.
    """
    text = _col(text)
    return require_non_null(
        text,
        F.concat(avro_string(text), F.lit(avro_string_literal(label))),
        "null in a required field: Name",
    )


def registry_frame_header(schema_id: int) -> bytes:
    """The registry wire-format header: a zero byte, then the 4-byte big-endian id."""
    return struct.pack(">bi", 0, schema_id)


def framed(schema_id: int, datum: Column) -> Column:
    """A datum framed for a schema registry consumer."""
    return F.concat(F.lit(registry_frame_header(schema_id)), datum)
