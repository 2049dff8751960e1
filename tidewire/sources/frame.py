"""The message frame: the columns every topic source yields.

They are the columns of Spark's Kafka source, so a transform cannot tell a live
broker from a captured topic held in Parquet, and one job definition serves
both.  ``headers`` is optional; it is an array of (key, value) pairs rather than
a map because header keys may repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

HEADER_TYPE = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
]))

FRAME_FIELDS = [
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
]
FRAME_COLUMNS = [f.name for f in FRAME_FIELDS]
FRAME_SCHEMA = T.StructType(FRAME_FIELDS)
FRAME_WITH_HEADERS = T.StructType(FRAME_FIELDS + [T.StructField("headers", HEADER_TYPE)])

# Identity of one message: the same (topic, partition, offset) is the same message.
MESSAGE_KEY = ["topic", "partition", "offset"]


class FrameError(ValueError):
    """A source does not have the message frame's columns and types."""


def check_frame(schema: T.StructType) -> None:
    """Raise :class:`FrameError` unless ``schema`` carries the frame columns.

    Extra columns are allowed; ``headers``, when present, must have the header type.
    Nullability is not checked: a captured file may declare columns nullable.
    """
    by_name = {f.name: f.dataType for f in schema.fields}
    problems = []
    for field in FRAME_FIELDS:
        found = by_name.get(field.name)
        if found is None:
            problems.append(f"missing column {field.name}")
        elif found != field.dataType:
            problems.append(f"{field.name} is {found.simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if "headers" in by_name and _strip_nullability(by_name["headers"]) != _strip_nullability(HEADER_TYPE):
        problems.append(f"headers is {by_name['headers'].simpleString()}, "
                        f"expected {HEADER_TYPE.simpleString()}")
    if problems:
        raise FrameError("not a message frame: " + "; ".join(problems))


def _strip_nullability(dt: T.DataType) -> str:
    return dt.simpleString()


def as_frame(df: DataFrame, with_headers: bool = False) -> DataFrame:
    """Check ``df`` and keep only the frame columns, in frame order."""
    check_frame(df.schema)
    cols = FRAME_COLUMNS + (["headers"] if with_headers and "headers" in df.columns else [])
    return df.select(*cols)
