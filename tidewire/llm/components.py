"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.session import checkpoint_root


# So few edges are resolved in one task.
FEW_EDGES = 1_000_000


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """node and component of all edges at once: the higher of two linked roots hangs from the lower."""
    edges = pa.Table.from_batches(list(batches), pa.schema([("a", pa.int64()), ("b", pa.int64())]))
    nodes, at = np.unique(np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]), return_inverse=True)
    a, b = np.split(at, 2)
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[root])], names=["node", "component"])


def connected_components(edges: DataFrame, few_edges: int = FEW_EDGES) -> DataFrame:
    """node and component (its smallest node) of every node of ``edges`` (a, b).

    At most ``few_edges`` edges are resolved in one task.  With more, each turn links every
    node's larger neighbours, then its smaller ones, to the smallest node it knows, until
    nothing changes; components end as stars.  The number of turns grows with the logarithm
    of the component's diameter.  A node's neighbours are never gathered: only their minimum
    is, partial minima first.
    """
    checkpoint_root(edges.sparkSession)
    edges = (edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    if edges.count() <= few_edges:
        return edges.coalesce(1).mapInArrow(_resolve, "node long, component long")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        edges = (small.filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", "least")).distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b")).distinct())
