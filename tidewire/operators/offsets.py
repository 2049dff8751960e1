"""Consumer positions, restarts, lag, and the order of offsets in a capture.

Commits record, per run and input partition, the offset of the next message
to read.  A commit may be logged twice; a run restarted without its checkpoint
commits positions lower than its predecessor's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.operators.dedup import materialize_small
from tidewire.operators.ordered import count_at_or_above, prior_max

PARTITION = ["topic", "partition"]
# Commits of one partition are scanned in windows of one hour of commit time.
COMMIT_BUCKET_MICROS = 3_600_000_000


def _latest(commits: DataFrame, group: list[str]) -> DataFrame:
    """The commit with the latest committed_at per group, ties broken by the
    greatest next_offset."""
    win = F.max_by(F.struct("next_offset", "committed_at"),
                   F.struct("committed_at", "next_offset"))
    return (commits.groupBy(*group).agg(win.alias("w"))
            .select(*group, "w.next_offset", "w.committed_at"))


def resume_positions(commits: DataFrame) -> DataFrame:
    """Per (run, topic, partition): the position a restart of that run resumes from."""
    return _latest(commits, ["run_id", *PARTITION])


def resume_after_stop(runs: DataFrame, commits: DataFrame, message_keys: DataFrame) -> DataFrame:
    """Per stopped run (FAILED or CANCELED) and committed partition: its resume
    position and how many captured messages a restart must read from there."""
    stopped = runs.filter(F.col("end_state").isin("FAILED", "CANCELED")).select("run_id", "end_state")
    positions = resume_positions(commits).join(stopped, "run_id")
    pending = count_at_or_above(
        message_keys, positions.withColumnRenamed("next_offset", "threshold"),
        PARTITION, ["run_id", *PARTITION], out="pending")
    return (positions.join(pending, ["run_id", *PARTITION])
            .select("run_id", "end_state", "topic", "partition",
                    F.col("next_offset").alias("resume_offset"), "pending"))


def consumer_lag(message_keys: DataFrame, commits: DataFrame) -> DataFrame:
    """Per captured partition: end offset, latest committed position over all
    runs, the lag between them and the messages at or after that position."""
    ends = message_keys.groupBy(*PARTITION).agg((F.max("offset") + 1).alias("end_offset"))
    latest = _latest(commits, PARTITION).select(*PARTITION, F.col("next_offset").alias("committed_offset"))
    # One row per partition: written once, then used for the thresholds and the output.
    parts, _ = materialize_small(ends.join(latest, PARTITION, "left"), "partition_ends")
    pending = count_at_or_above(
        message_keys, parts.select(*PARTITION, F.col("committed_offset").alias("threshold")),
        PARTITION, PARTITION, out="pending")
    return (parts.join(pending, PARTITION)
            .select("topic", "partition", "end_offset", "committed_offset",
                    (F.col("end_offset") - F.col("committed_offset")).alias("lag"), "pending"))


def commit_regressions(commits: DataFrame) -> DataFrame:
    """Commits whose position is below the greatest position committed
    earlier (strictly) for the same partition, by any run.  ``commits`` is a
    scan of the commit log."""
    distinct = commits.select("run_id", *PARTITION, "next_offset", "committed_at").distinct()
    timed = distinct.withColumn("_t", F.unix_micros("committed_at"))
    scanned = prior_max(timed, PARTITION, "_t", "next_offset",
                        bucket_width=COMMIT_BUCKET_MICROS, out="previous_max")
    return (scanned.filter(F.col("next_offset") < F.col("previous_max"))
            .select("run_id", "topic", "partition", "next_offset", "committed_at", "previous_max",
                    (F.col("previous_max") - F.col("next_offset")).alias("rewound")))


def offset_gaps(message_keys: DataFrame) -> DataFrame:
    """Runs of missing offsets between consecutive captured offsets of a partition."""
    scanned = prior_max(message_keys.select(*PARTITION, "offset"), PARTITION, "offset", "offset",
                        out="_prev")
    return (scanned.filter(F.col("offset") > F.col("_prev") + 1)
            .select("topic", "partition",
                    (F.col("_prev") + 1).alias("gap_start"),
                    (F.col("offset") - 1).alias("gap_end"),
                    (F.col("offset") - F.col("_prev") - 1).alias("missing")))


def late_messages(messages: DataFrame) -> DataFrame:
    """Messages older than some message with a smaller offset in the same
    partition.  ``messages``: distinct (topic, partition, offset, timestamp)."""
    timed = messages.withColumn("_t", F.unix_micros("timestamp"))
    scanned = prior_max(timed, PARTITION, "offset", "_t", out="_prior")
    return (scanned.filter(F.col("_t") < F.col("_prior"))
            .select(F.col("topic").alias("src_topic"), F.col("partition").alias("src_partition"),
                    F.col("offset").alias("src_offset"), "timestamp",
                    F.timestamp_micros("_prior").alias("prior_max"),
                    (F.col("_prior") - F.col("_t")).alias("lateness_us")))
