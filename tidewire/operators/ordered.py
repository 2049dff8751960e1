"""Ordered scans inside a group without putting the group in one task.

A Kafka partition is the natural group for offset questions (gaps, late
messages, positions), but one partition can hold a large share of all rows, so
a window partitioned by (topic, partition) would sort that share in a single
task.  The helpers here cut the order key into fixed-width buckets instead:

* the ordered work runs per (group, bucket), whose size is bounded by the
  bucket width when the order key is unique (offsets are);
* what crosses bucket borders is carried by a tiny per-bucket summary with one
  row per bucket, scanned in order per group (for counts: per-bucket and
  per-block histograms).

All results are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2^20 offsets per bucket: at most about a million rows sorted together.
OFFSET_BUCKET_BITS = 20


def prior_max(df: DataFrame, group: list[str], order: str, value: str,
              bucket_width: int = 1 << OFFSET_BUCKET_BITS,
              out: str = "prior_max") -> DataFrame:
    """Add ``out`` = greatest ``value`` over rows of the same group whose
    ``order`` (a long) is strictly smaller; null when there is none.

    Ties in ``order`` never see each other.
    """
    b = "_bucket"
    rows = df.withColumn(b, F.floor(F.col(order) / F.lit(bucket_width)).cast("long"))
    within = (Window.partitionBy(*group, b).orderBy(F.col(order).cast("long"))
              .rangeBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_in_bucket", F.max(value).over(within))
    earlier = (Window.partitionBy(*group).orderBy(b)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = (rows.groupBy(*group, b).agg(F.max(value).alias("_bucket_max"))
             .withColumn("_carry", F.max("_bucket_max").over(earlier))
             .drop("_bucket_max"))
    joined = rows.join(carry, [*group, b], "left")
    return (joined.withColumn(out, F.greatest("_in_bucket", "_carry"))
            .drop(b, "_in_bucket", "_carry"))


def count_at_or_above(keys: DataFrame, thresholds: DataFrame, group: list[str],
                      ids: list[str], order: str = "offset", threshold: str = "threshold",
                      bucket_width: int = 1 << OFFSET_BUCKET_BITS, out: str = "count") -> DataFrame:
    """For every threshold row, how many ``keys`` rows of the same group have
    ``order`` >= ``threshold``.

    ``keys`` must be distinct.  ``thresholds`` has ``ids`` (unique per row),
    ``group`` and ``threshold``; a null threshold counts every row of its group.

    Keys and thresholds are laid in one order per bucket and counted from the
    top, and each bucket adds the keys of the buckets above it.  So the work is
    linear in both, however many thresholds a group has.
    """
    lowest = F.lit(-(1 << 62)).cast("long")
    names = [f"_g{i}" for i in range(len(group))]
    groups = [F.col(g).alias(n) for g, n in zip(group, names)]
    marks = (thresholds.select(*groups, F.coalesce(F.col(threshold).cast("long"), lowest).alias("_at"),
                               F.lit(0).alias("_key"), F.struct(*ids).alias("_id")))
    rows = (keys.select(*groups, F.col(order).cast("long").alias("_at"), F.lit(1).alias("_key"))
            .unionByName(marks, allowMissingColumns=True)
            .withColumn("_bucket", F.floor(F.col("_at") / F.lit(bucket_width)).cast("long")))
    from_top = (Window.partitionBy(*names, "_bucket").orderBy(F.col("_at").desc())
                .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    above = (Window.partitionBy(*names).orderBy(F.col("_bucket").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    carried = (rows.groupBy(*names, "_bucket").agg(F.sum("_key").alias("_n"))
               .withColumn("_carried", F.coalesce(F.sum("_n").over(above), F.lit(0))).drop("_n"))
    counted = rows.withColumn("_own", F.sum("_key").over(from_top)).filter("_key = 0")
    return (counted.join(carried, [*names, "_bucket"])
            .select("_id.*", (F.col("_own") + F.col("_carried")).cast("long").alias(out)))


def place_and_later_min(df: DataFrame, group: list[str], order: str, value: str,
                        bucket_width: int = 1 << OFFSET_BUCKET_BITS) -> DataFrame:
    """Add ``place``, a row's number in its group by ``order`` (a long, unique in the group),
    from 1, and ``later_min``, the least ``value`` of the rows after it (null for the last)."""
    b = "_bucket"
    rows = df.withColumn(b, F.floor(F.col(order) / F.lit(bucket_width)).cast("long"))
    # What comes later is gathered from the end: a running minimum, where a frame that
    # reaches to the end would be computed anew for each row.
    before = (Window.unboundedPreceding, -1)
    later = Window.partitionBy(*group, b).orderBy(F.desc(order)).rowsBetween(*before)
    across = Window.partitionBy(*group)
    carry = (rows.groupBy(*group, b).agg(F.count("*").alias("_n"), F.min(value).alias("_least"))
             .select(*group, b, F.sum("_n").over(across.orderBy(b).rowsBetween(Window.unboundedPreceding, 0)).alias("_so_far"),
                     F.min("_least").over(across.orderBy(F.desc(b)).rowsBetween(*before)).alias("_later")))
    return (rows.withColumn("_n_after", F.count("*").over(later))
            .withColumn("_after", F.min(value).over(later))
            .join(carry, [*group, b])
            .withColumn("place", F.col("_so_far") - F.col("_n_after"))
            .withColumn("later_min", F.least("_after", "_later"))
            .drop(b, "_n_after", "_after", "_so_far", "_later"))
