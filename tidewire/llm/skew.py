"""Joins in which few keys may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# No more keys than this can each hold more than their share of the rows.
MOST_COMMON_KEYS = 100_000
COMMON_ROWS = 1_000


def join_counted(rows: DataFrame, unique: DataFrame, keys: list[str], spread_by: str, total: int,
                 common_rows: int = COMMON_ROWS) -> DataFrame:
    """Inner join of ``rows`` with ``unique``, whose column ``n`` says how many rows hold each key.

    A key of more than ``common_rows`` rows (or more, in a large table) is cut into parts
    by the column ``spread_by`` of ``rows``, and its row of ``unique`` is repeated for each,
    so no task gets more than a part.  ``total`` is the sum of ``n``; so at most
    ``MOST_COMMON_KEYS`` keys are cut, and these are broadcast.  ``unique`` is read twice.
    """
    part_rows = max(common_rows, total // MOST_COMMON_KEYS)
    unique = unique.withColumn("_parts", F.ceil(F.col("n") / part_rows)).drop("n")
    common = F.broadcast(unique.filter("_parts > 1").select(*keys, "_parts"))
    part = F.coalesce(F.pmod(F.xxhash64(spread_by), "_parts"), F.lit(0).cast("long"))
    return (rows.join(common, keys, "left").withColumn("_part", part).drop("_parts")
            .join(unique.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))).drop("_parts"),
                  [*keys, "_part"]).drop("_part"))


def join_unique(rows: DataFrame, unique: DataFrame, keys: list[str], n_rows: int,
                common_rows: int = COMMON_ROWS) -> DataFrame:
    """Inner join of ``rows`` with ``unique``, which has each value of ``keys`` once at most.

    Keys that more than ``common_rows`` rows hold (or more, in a large table) are joined
    where the rows are, against a broadcast of at most ``MOST_COMMON_KEYS`` rows; only the
    others are shuffled by key.  ``n_rows`` is the number of ``rows``, which are read twice.
    """
    limit = max(common_rows, n_rows // MOST_COMMON_KEYS)
    common = rows.groupBy(*keys).agg(F.count("*").alias("_n")).filter(F.col("_n") > limit).drop("_n")
    common = F.broadcast(common.join(unique, keys))
    rest = rows.join(common.select(*keys), keys, "left_anti").join(unique, keys)
    return rows.join(common, keys).unionByName(rest)
