"""De-duplication of captured messages, and small written summaries.

A capture may hold the same message (same topic, partition and offset) on
several identical rows.  They are dropped by one shuffle on that key, at every
size, so a plan never changes with the number of files or splits.  A job that
reads a capture often should read the de-duplicated copy that ``capture_dedup``
writes instead of paying for that shuffle each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidewire.session import new_work_dir

# Largest number of rows a computed summary may have to be broadcast.  A key row
# is tens of bytes, so this bounds a broadcast to tens of megabytes.
BROADCAST_MAX_ROWS = 1_000_000


def materialize_small(df: DataFrame, name: str = "summary") -> tuple[DataFrame, int]:
    """Write ``df`` as a table under the shared checkpoint folder, read it
    back and count its rows.

    Computes ``df`` once and cuts the lineage, so later stages neither
    recompute it nor lose it with an executor.  The count is observed while
    writing, so it costs no extra job.  Only meant for summaries that are small
    compared to the data.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    rows = Observation(f"{name}_rows")
    df.observe(rows, F.count(F.lit(1)).alias("n")).write.parquet(path)
    return spark.read.parquet(path), rows.get["n"]


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    Beyond the bound no hint is added and the planner picks a shuffle join
    (AQE still broadcasts at run time if the measured size is small).
    """
    saved, n = materialize_small(df)
    return F.broadcast(saved) if n <= max_rows else saved


def distinct_messages(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct ``keys`` value; rows sharing a key must be copies."""
    return df.dropDuplicates(keys)


def unique_rows(df: DataFrame) -> DataFrame:
    """Distinct rows of a narrow projection.

    For projections without payload columns a hash aggregate over all columns
    is cheapest; copies collapse map-side before the shuffle.
    """
    return df.distinct()
