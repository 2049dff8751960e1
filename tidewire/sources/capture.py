"""Captured topics: a Parquet table of messages read as a topic.

A capture holds one row per captured message in the message frame.  It can be
read as a batch (backfills, audits) or as a stream from its earliest offset,
which is how a live topic is replayed offline.

At scale a capture is best laid out with one folder per topic
(:func:`write_capture`): a job on one topic then reads only that topic's
folder (partition pruning) instead of filtering every file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.sources.frame import FRAME_COLUMNS, check_frame


def _stream_location(probe: DataFrame, path: str) -> tuple[str, str | None]:
    """A streaming file source needs a folder: a single file becomes its
    folder plus a file-name filter; a folder (even one named ``*.parquet``)
    is used as it is."""
    clean = path.rstrip("/")
    if not clean.endswith(".parquet") or "/" not in clean:
        return path, None
    folder, name = clean.rsplit("/", 1)
    files = probe.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").rsplit("/", 1)[-1] == name:
        return folder, name
    return path, None


def read_capture(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Batch read of a capture, frame-checked, optionally for one topic.

    The topic filter is pushed down to the Parquet scan.
    """
    df = spark.read.parquet(path)
    check_frame(df.schema)
    if topic is not None:
        df = df.filter(F.col("topic") == F.lit(topic))
    return df


def read_files_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a Parquet file or folder from its first file on.

    The schema is taken from the files once.  New files dropped into the folder later are
    picked up as new micro-batches.  A backlog is cut into micro-batches of at most
    ``max_files_per_trigger`` files or about ``max_bytes_per_trigger`` bytes (set one).
    """
    probe = spark.read.parquet(path)
    folder, name = _stream_location(probe, path)
    # By default Spark passes over files a week older than the newest one it has seen.
    reader = spark.readStream.schema(probe.schema).option("maxFileAge", "3650d")
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(folder)


def read_capture_stream(spark: SparkSession, path: str, topic: str | None = None,
                        max_files_per_trigger: int | None = None,
                        max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a capture from its earliest message (see :func:`read_files_stream`).

    Its schema is checked against the frame before the stream starts.  No watermark is set:
    late and out-of-order messages pass like any other.
    """
    df = read_files_stream(spark, path, max_files_per_trigger, max_bytes_per_trigger)
    check_frame(df.schema)
    return df if topic is None else df.filter(F.col("topic") == F.lit(topic))


def write_capture(frame: DataFrame, path: str) -> None:
    """Append messages in the message frame to a capture at ``path``, one
    folder per topic (``topic=<name>``).  Nothing already there is changed."""
    check_frame(frame.schema)
    extra = ["headers"] if "headers" in frame.columns else []
    (frame.select(*FRAME_COLUMNS, *extra).write.mode("append")
     .partitionBy("topic").parquet(path))
