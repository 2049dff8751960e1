"""Sums along a linked list that is spread over many machines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.session import new_work_dir

# A list this short is ranked in one task.
SHORT_LIST = 250_000


def _sum_to_end(weights: list[str]):
    """Every entry's weights summed from it to the end, by doubling how far each one sees."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        ids = table["id"].to_numpy()
        order = np.argsort(ids)
        after = np.append(np.full(len(ids), len(ids)), len(ids))
        has_next = np.asarray(table["next"].is_valid())
        to = table["next"].fill_null(0).to_numpy()
        after[:-1][has_next] = order[np.searchsorted(ids, to[has_next], sorter=order)]
        sums = [np.append(table[w].to_numpy(), 0) for w in weights]
        while (after[:-1] < len(ids)).any():
            sums = [s + s[after] * (after < len(ids)) for s in sums]
            after = after[after]
        yield pa.RecordBatch.from_arrays([pa.array(ids), *(pa.array(s[:-1]) for s in sums)], names=["id", *weights])
    return run


def sum_to_end(entries: DataFrame, weights: list[str], short_list: int = SHORT_LIST) -> DataFrame:
    """For each entry of a linked list, its ``weights`` (long) summed from it to the end.

    ``entries`` has id and next (long; null for the last one) and should be a written table.

    Each turn, every entry draws a side.  One that draws 0 and is followed by one that drew 1
    takes it over, with its weights and its next entry, so about a quarter goes and a turn is
    one shuffle.  What is left when the list is short is ranked in one task; then the entries
    that were taken over get their sums from their owners, last turn first.
    """
    spark = entries.sparkSession
    work = new_work_dir(spark, "ranking")
    columns = ["id", "next", *weights]
    entries, taken_over = entries.select(*columns), []

    def side(entry: str) -> Column:
        return F.xxhash64(F.col(entry), F.lit(len(taken_over))) % 2 == 0

    while entries.count() > short_list:
        goes_on = F.col("next").isNotNull() & ~side("id") & side("next")
        entry = F.struct(*columns)
        met = (entries.withColumn("at", F.when(goes_on, F.col("next")).otherwise(F.col("id"))).groupBy("at")
               .agg(F.max(F.when(F.col("id") == F.col("at"), entry)).alias("own"),
                    F.max(F.when(F.col("id") != F.col("at"), entry)).alias("owner")))
        path = f"{work}/turn-{len(taken_over)}"
        met.write.parquet(path)
        met = spark.read.parquet(path)
        taken_over.append(met.filter("owner is not null").select(
            F.col("at").alias("id"), F.col("owner.id").alias("owner"), *(F.col(f"owner.{w}").alias(w) for w in weights)))
        entries = met.select(
            F.coalesce("owner.id", "own.id").alias("id"), F.col("own.next").alias("next"),
            *((F.col(f"own.{w}") + F.coalesce(f"owner.{w}", F.lit(0))).alias(w) for w in weights))

    result = "id long, " + ", ".join(f"{w} long" for w in weights)
    ranked = entries.coalesce(1).mapInArrow(_sum_to_end(weights), result)
    for turn, gone in reversed(list(enumerate(taken_over))):
        path = f"{work}/ranked-{turn}"
        ranked.write.parquet(path)
        ranked = spark.read.schema(result).parquet(path)
        owner = ranked.select(F.col("id").alias("owner"), *(F.col(w).alias(f"_{w}") for w in weights))
        ranked = ranked.union(gone.join(owner, "owner").select(
            "id", *((F.col(f"_{w}") - F.col(w)).alias(w) for w in weights)))
    return ranked
