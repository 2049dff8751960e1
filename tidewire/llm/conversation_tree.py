"""The tree of all conversation beginnings, and what sharing them would save.

Conversations that begin with the same turns share a path from the root.  What lies below
a node is found from an Euler tour, which enters every node before its subtree and leaves
it afterwards: sums along the tour, taken where a node is left and entered, differ by the
sum over its subtree.  The tour is a linked list that is ranked in parallel, so neither a
deep nor a wide tree needs more turns than others of its size.

Turns are known by two 64-bit hashes of place, role and text.  A beginning is known by the
exclusive or of its turns' hashes, which can be put together from parts of any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.llm.list_ranking import SHORT_LIST, sum_to_end
from tidewire.llm.skew import join_unique
from tidewire.session import new_work_dir

# Turns of one conversation, or children of one node, that are put in order together.
PART = 100_000
# Ids that are joined as one text.
IDS_PER_TEXT = 4096

_NODE = ["depth", "hash1", "hash2"]


def _carried(rows: DataFrame, group: str, part: str, sums: dict[str, Column]) -> DataFrame:
    """Each sum (an aggregate) over the earlier parts of a row's group, null for the first part."""
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    merge = {"n": F.sum, "hash1": F.bit_xor, "hash2": F.bit_xor}
    return (rows.groupBy(group, part).agg(*(v.alias(k) for k, v in sums.items()))
            .select(group, part, *(merge[k](k).over(earlier).alias(f"before_{k}") for k in sums))
            .filter(F.col(f"before_{next(iter(sums))}").isNotNull()))


def _beginnings(turns: DataFrame) -> DataFrame:
    """Each turn's conversation, depth (from 1), the hashes of the beginning that it ends and
    of the one before it, and the bytes of its text."""
    content = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    rows = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(*content).alias("own1"), F.xxhash64(F.lit(1), *content).alias("own2"),
        F.octet_length(content[1]).cast("long").alias("bytes"))
    rows = rows.withColumn("part", F.coalesce(F.floor(F.col("turn") / PART).cast("long"), F.lit(-(1 << 62))))
    within = Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_first(), "own1", "own2")
    rows = (rows.withColumn("depth", F.row_number().over(within))
            .join(_carried(rows, "conv_id", "part", {"n": F.count("*")}), ["conv_id", "part"], "left")
            .withColumn("depth", F.col("depth") + F.coalesce("before_n", F.lit(0))))
    placed = rows.select("conv_id", "depth", "bytes", F.floor(F.col("depth") / PART).alias("part"),
                         F.xxhash64("depth", "own1").alias("own1"), F.xxhash64("depth", "own2").alias("own2"))
    so_far = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    before = _carried(placed, "conv_id", "part", {"hash1": F.bit_xor("own1"), "hash2": F.bit_xor("own2")})
    hashes = [F.bit_xor(f"own{k}").over(so_far).alias(f"hash{k}") for k in (1, 2)]
    whole = [F.col(f"hash{k}").bitwiseXOR(F.coalesce(f"before_hash{k}", F.lit(0))).alias(f"hash{k}") for k in (1, 2)]
    return (placed.select("*", *hashes).join(before, ["conv_id", "part"], "left")
            .select("conv_id", "depth", "bytes", "own1", "own2", *whole)
            .select("conv_id", "bytes", *_NODE, F.col("hash1").bitwiseXOR(F.col("own1")).alias("above1"),
                    F.col("hash2").bitwiseXOR(F.col("own2")).alias("above2")))


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts, which come in order, joined by commas."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(
            [*node, digest.hexdigest()], [pa.int64()] * 3 + [pa.string()], strict=True)], names=[*_NODE, "ends_sha256"])

    for batch in batches:
        for *key, ids in zip(*(batch[c].to_pylist() for c in [*_NODE, "ids"]), strict=True):
            if key == node:
                digest.update(b"," + ids.encode())
            else:
                if node is not None:
                    yield row()
                node, digest = key, hashlib.sha256(ids.encode())
    if node is not None:
        yield row()


def _ends(last: DataFrame) -> DataFrame:
    """Per node, the digest of the ids of the conversations that end there."""
    texts = (last.groupBy(*_NODE, F.floor(F.col("conv_id") / IDS_PER_TEXT).alias("part"))
             .agg(F.concat_ws(",", F.sort_array(F.collect_list("conv_id")).cast("array<string>")).alias("ids")))
    return (texts.repartition(*_NODE).sortWithinPartitions(*_NODE, "part")
            .mapInArrow(_hash_ids, "depth long, hash1 long, hash2 long, ends_sha256 string"))


def _tour(nodes: DataFrame, n_nodes: int) -> tuple[DataFrame, DataFrame]:
    """The Euler tour (entry 2n enters node n, 2n + 1 leaves it) and each node's number of children."""
    parts = 1 + n_nodes // PART
    children = nodes.filter("parent is not null").select("node", "parent", F.pmod("hash1", F.lit(parts)).alias("part"))
    heads = children.groupBy("parent", "part").agg(F.min("node").alias("head"), F.count("*").alias("n"))
    families = heads.groupBy("parent").agg(F.sum("n").alias("n_children"), F.min_by("head", "part").alias("first_child"))
    in_order = Window.partitionBy("parent").orderBy("part")
    beside = Window.partitionBy("parent", "part").orderBy("node")
    siblings = (children.withColumn("sibling", F.lead("node").over(beside))
                .join(heads.select("parent", "part", F.lead("head").over(in_order).alias("next_head")), ["parent", "part"])
                .select("node", F.coalesce("sibling", "next_head").alias("sibling")))
    linked = (nodes.join(siblings, "node", "left")
              .join(families.withColumnRenamed("parent", "node"), "node", "left"))
    enter = F.struct((2 * F.col("node")).alias("id"),
                     F.coalesce(2 * F.col("first_child"), 2 * F.col("node") + 1).alias("next"),
                     F.col("first_child").isNull().cast("long").alias("leaves"),
                     ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    leave = F.struct((2 * F.col("node") + 1).alias("id"),
                     F.coalesce(2 * F.col("sibling"), 2 * F.col("parent") + 1).alias("next"),
                     F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    return linked.select(F.inline(F.array(enter, leave))), families.select(F.col("parent").alias("node"), "n_children")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, *,
                      short_list: int = SHORT_LIST) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text.  Turns go by ``turn``, null first; those with
    the same number go by their hashes.  A null role or text is empty.  ``conversations``
    lists further conv_ids, which may have no turns.  Rows without conv_id are left out;
    without any conversation the result is empty.

    Columns: conv_id (the smallest of those that begin so), depth (turns), parent_conv_id
    (null at the root), n_convs, n_children, n_leaves (nodes without children in the subtree,
    itself included), saved_tokens (bytes of text in the subtree that more than one
    conversation holds, but for one copy), ends_sha256 (digest of the ids, joined by commas,
    of the conversations that end here).
    """
    spark = turns.sparkSession
    work = new_work_dir(spark, "tree")
    long_ids = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    _beginnings(long_ids).write.parquet(f"{work}/beginnings")
    rows = spark.read.parquet(f"{work}/beginnings")
    listed = [rows.select("conv_id", *_NODE)]
    no_turns = [F.lit(0).cast("long").alias(c) for c in _NODE]
    if conversations is not None:
        listed.append(conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), *no_turns))
    last = (listed[0] if len(listed) == 1 else listed[0].union(listed[1])).groupBy("conv_id").agg(
        F.max(F.struct(*_NODE)).alias("last")).select("conv_id", "last.*")
    last.write.parquet(f"{work}/last")
    last = spark.read.parquet(f"{work}/last")

    root = last.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.lit(0).cast("long").alias("bytes"),
                    *(F.lit(None).cast("long").alias(c) for c in ("above1", "above2"))).filter("n_convs > 0")
    nodes = (rows.groupBy(*_NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("bytes").alias("bytes"),
                                      F.first("above1").alias("above1"), F.first("above2").alias("above2"))
             .unionByName(root.select("*", *no_turns)))
    nodes.withColumn("node", F.monotonically_increasing_id()).write.parquet(f"{work}/nodes")
    nodes = spark.read.parquet(f"{work}/nodes")
    n_nodes = nodes.count()
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("hash1").alias("above1"), F.col("hash2").alias("above2"),
                         F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    placed = join_unique(nodes.filter("depth > 0"), above, ["depth", "above1", "above2"], n_nodes).unionByName(
        nodes.filter("depth = 0"), allowMissingColumns=True)
    placed.write.parquet(f"{work}/placed")
    placed = spark.read.schema(placed.schema).parquet(f"{work}/placed")

    tour, families = _tour(placed, n_nodes)
    tour.write.parquet(f"{work}/tour")
    sums = sum_to_end(spark.read.schema(tour.schema).parquet(f"{work}/tour"), ["leaves", "saved"], short_list)
    # Sums run from an entry to the end, so where a node is entered they are larger.
    sign = F.when(F.col("id") % 2 == 0, 1).otherwise(-1)
    below = sums.groupBy(F.floor(F.col("id") / 2).alias("node")).agg(
        F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved_tokens"))
    return (placed.join(below, "node").join(families, "node", "left").join(_ends(last), _NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
