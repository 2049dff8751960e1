"""Mix the documents of several sources to target weights, in words.

How many words each source gives is settled first.  Within a source, every document has
an expected number of copies.  Its whole part is taken for sure; the rest is a chance
below one, drawn for all documents of the source together by Pareto order sampling: each
gets a random number u, and those with the smallest odds of u over the odds of their
chance are taken until the source has the words that it lacks.

Only sizes and random numbers are ranked, never texts, and no source is sorted in one
task: counts by rank bucket show in which bucket the last word falls, and only that
bucket is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.operators.dedup import broadcast_if_small
from tidewire.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"
# A bucket of ranks holds about this many documents at most.
DOCS_PER_BUCKET = 1_000_000
# Chances this close to a whole number are that number.
_EXACT = 1e-9


def share_out(items: DataFrame, group: list[str], amount: str, weight: str, room: str, out: str) -> DataFrame:
    """Add ``out``: ``amount`` (equal within a group) shared by weight, each share at most
    its ``room``; what is over goes to the others by weight.  Weights are above 0.

    Items fill up in order of room over weight.  For each item the level is found at which
    exactly those before it are full; the highest one that fits its own item is right.
    """
    in_order = Window.partitionBy(*group).orderBy(F.col(room) / F.col(weight))
    full = F.coalesce(F.sum(room).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum(weight).over(in_order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.col(amount) - full) / open_weight
    fits = F.max(F.when(F.col("_level") * F.col(weight) <= F.col(room), F.col("_level"))).over(Window.partitionBy(*group))
    return (items.withColumn("_level", level).withColumn("_level", fits)
            .withColumn(out, F.coalesce(F.least(F.col("_level") * F.col(weight), room), F.col(room)).cast("double"))
            .drop("_level"))


def _copies(totals: DataFrame, weight: Column, volume: float, most: float) -> DataFrame:
    """Per source and preference: the source's size and target, the copies that are certain
    and the chance of one more; ``lacking`` is what a source still needs after the certain ones."""
    sources = (totals.groupBy("source").agg(F.sum("words").alias("source_size"))
               .withColumn("place", F.row_number().over(
                   Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1)
               .withColumn("weight", weight.cast("double")))
    everything = Window.partitionBy(F.lit(0))
    targets = share_out(
        sources.filter("source_size > 0 and weight > 0").withColumn("room", most * F.col("source_size"))
        .withColumn("all", F.sum("source_size").over(everything) * F.lit(volume)).withColumn("one", F.lit(0)),
        ["one"], "all", "weight", "room", "target").select("source", "source_size", "target")
    wanted = (totals.filter("words > 0 and preference > 0").withColumnRenamed("source", "_s")
              .join(targets, F.col("_s").eqNullSafe(F.col("source"))).drop("_s")
              .withColumn("pull", F.col("preference") * F.col("words")).withColumn("room", most * F.col("words")))
    expected = F.col("words_wanted") / F.col("words") + _EXACT
    planned = (share_out(wanted, ["source"], "target", "pull", "room", "words_wanted")
               .withColumn("certain", F.floor(expected))
               .withColumn("chance", F.greatest(expected - F.col("certain") - 2 * _EXACT, F.lit(0.0))))
    lacking = F.col("target") - F.sum(F.col("certain") * F.col("words")).over(Window.partitionBy("source"))
    return planned.select("source", "preference", "certain", "chance", lacking.alias("lacking")), sources.select(
        "source", F.col("source_size").cast("long").alias("source_size")).join(
        targets.select(F.col("source").alias("_s"), "target"), F.col("source").eqNullSafe(F.col("_s")), "left").select(
        "source", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"))


def _fill_gaps(left: DataFrame) -> DataFrame:
    """Rows that close what is still open in their source (``gap``, less than one document).

    One document of each size, sizes in steps of a ninth, is on offer; from the largest down,
    each that still fits is taken.
    """
    offers = (left.groupBy("source", F.floor(F.log2("size") * 8).alias("step"))
              .agg(F.min(F.struct("size", "draw", "row")).alias("offer"), F.first("gap").alias("gap"))
              .groupBy("source").agg(F.sort_array(F.collect_list("offer"), asc=False).alias("offers"), F.first("gap").alias("gap")))

    def take(done: Column, offer: Column) -> Column:
        fits = offer["size"] <= done["gap"]
        return F.struct(F.when(fits, done["gap"] - offer["size"]).otherwise(done["gap"]).alias("gap"),
                        F.when(fits, F.array_append(done["rows"], offer["row"])).otherwise(done["rows"]).alias("rows"))

    start = F.struct(F.col("gap"), F.array().cast("array<long>").alias("rows"))
    return offers.select(F.explode(F.aggregate("offers", start, take)["rows"]).alias("row"))


def mix_sources(docs: DataFrame, weight: Column, *, volume: float = 1.0, most: int = 3,
                preference: Column | None = None, seed: int = 0, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source",
                docs_per_bucket: int = DOCS_PER_BUCKET) -> DataFrame:
    """How often each document is taken into the mix.

    ``weight`` gives a source's weight from its columns source, source_size (words) and
    place (from 0, by code point, null last).  The mix has ``volume`` times the words of all
    sources, and no document more than ``most`` copies: a source that can't fill its share
    leaves the rest to the others.  ``preference`` (a number with few distinct values, from
    the column ``size``) says how much likelier a document is than others of its source.

    Returns one row per input row: doc_id, source, size (its words), source_size, target (of
    its source), copies.  A source's words stay below its target by less than one document, and
    by about its smallest if it has documents of many sizes.  The same rows and seed always give the
    same mix; of rows equal in id, source and text, which ones are taken doesn't show.
    Null ids and sources are values like others; null and empty texts have no words and are
    never taken.
    """
    spark = docs.sparkSession
    sized = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("draw"))
    sized = sized.withColumn("preference", (F.lit(1) if preference is None else preference).cast("double"))
    # A table of some tens of bytes a document, so that texts are read once.
    work = new_work_dir(spark, "mix")
    sized.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{work}/sizes")
    sized = spark.read.parquet(f"{work}/sizes")

    totals = sized.groupBy("source", "preference").agg(F.sum("size").alias("words"))
    copies, sources = (broadcast_if_small(t) for t in _copies(totals, weight, volume, most))

    u = (F.shiftrightunsigned("draw", 12) + 0.5) / float(1 << 52)
    rank = F.log(u / (1 - u)) - F.log(F.col("chance") / (1 - F.col("chance")))
    # A unit of this scale never holds more than a quarter of the documents.
    steps = 1 + sized.count() // (4 * docs_per_bucket)
    drawn = (sized.filter("size > 0").withColumnsRenamed({"source": "_s", "preference": "_p"})
             .join(copies, F.col("_s").eqNullSafe(F.col("source")) & (F.col("_p") == F.col("preference")))
             .filter("chance > 0").select("row", "source", "size", "draw", "lacking", rank.alias("rank"))
             .withColumn("bucket", F.floor(F.col("rank") * steps)))

    so_far = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    edges = (drawn.groupBy("source", "bucket").agg(F.sum("size").alias("words"), F.first("lacking").alias("lacking"))
             .withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0)))
             .filter("before <= lacking").groupBy("source")
             .agg(F.max("bucket").alias("edge"), F.max("before").alias("before")))
    edges = broadcast_if_small(edges.withColumnRenamed("source", "_s"))
    placed = drawn.join(edges, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s")
    whole = placed.filter("bucket < edge").select("row")
    order = Window.partitionBy("source").orderBy("rank", "row").rowsBetween(Window.unboundedPreceding, 0)
    last = (placed.filter("bucket = edge").withColumn("sum", F.col("before") + F.sum("size").over(order))
            .withColumn("fits", F.col("sum") <= F.col("lacking")))
    last.write.parquet(f"{work}/edge")
    last = spark.read.parquet(f"{work}/edge")
    gaps = (last.groupBy("source").agg(F.first("lacking").alias("_l"), F.max("before").alias("_b"),
                                       F.max(F.when(F.col("fits"), F.col("sum"))).alias("_t"))
            .select(F.col("source").alias("_s"), (F.col("_l") - F.coalesce("_t", "_b")).alias("gap")))
    left = placed.filter("bucket > edge").select("row", "source", "size", "draw").union(
        last.filter("not fits").select("row", "source", "size", "draw"))
    fill = _fill_gaps(left.join(broadcast_if_small(gaps), F.col("source").eqNullSafe(F.col("_s"))).filter("size <= gap"))
    taken = whole.union(last.filter("fits").select("row")).union(fill).withColumn("more", F.lit(1))

    counted = (sized.join(taken, "row", "left").withColumnsRenamed({"source": "_s", "preference": "_p"})
               .join(copies.select(F.col("source").alias("_c"), "preference", "certain"),
                     F.col("_s").eqNullSafe(F.col("_c")) & (F.col("_p") == F.col("preference")) & (F.col("size") > 0), "left")
               .join(sources, F.col("_s").eqNullSafe(F.col("source"))))
    return counted.select("doc_id", "source", "size", "source_size", "target",
                          (F.coalesce("certain", F.lit(0)) + F.coalesce("more", F.lit(0))).cast("int").alias("copies"))
