"""Bounded batches of texts for the parts of an operator that run in Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20
_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Hand rows to Python about ``BATCH_BYTES`` at a time, unless the session sets a bound itself.

    By default Spark counts rows only, so 10,000 long texts would be in memory at once, in
    the JVM and in Python.
    """
    if spark.conf.get(_SETTING, None) is None:
        spark.conf.set(_SETTING, str(BATCH_BYTES))
