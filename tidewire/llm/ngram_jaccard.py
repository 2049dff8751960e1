"""Group near-copies with an exact Jaccard join on word n-grams.

Two documents link when the sets of their word n-grams are similar enough.  Ordered by
rarity, such sets share one of their first few n-grams, the prefix; so documents are
indexed by these, and only those that meet in a list can link.

Relations between sets save most of the work that is left:

* In a list, documents are compared by size and by position in the prefix first, which
  rules out most pairs without a look at their texts.
* Every set has a mark: for each of its bits, whether the set holds an odd number of
  n-grams with that bit.  Sets differ in at least as many n-grams as marks in bits, so most
  pairs that can't link are found out by their marks.  One of fixed size travels with each
  document; one that grows with the set screens what is left.  Only the texts of pairs that
  pass both move at all.
* Each list has a hub, the document with the fewest rarer n-grams before the shared one.
  All others are compared with the hub only: with one of their hubs first, and with the
  rest only while these are in another group.  A document that links to the hub takes over
  what is known of the hub: its group.  Those left outside are compared with a few
  witnesses, and after that only with documents of the same hub that are still in another
  group.  So a group of thousands of near-copies takes thousands of comparisons, not
  millions, and still no link between groups is lost.

The order needs no exact counts, just the same order everywhere, so n-grams are counted
in a sketch of fixed size, over all documents.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.llm.batches import bound_batches
from tidewire.llm.components import connected_components
from tidewire.llm.packing import binary, joined
from tidewire.llm.words import BETWEEN_SPACES, LOWER, find_words, hash_ranges, hash_windows, texts
from tidewire.session import new_work_dir

# With fewer slots, common n-grams of a large corpus look as rare as others.
SLOT_BITS = 22
SEGMENTS = 256
MARKS = [f"mark{k}" for k in range(16)]  # of 64 bits each
WITNESSES = 8
# So few pairs are sent to the texts, and only texts of these pairs are shuffled.
FEW_PAIRS = 500_000


def _sets(column: pa.Array, size: int) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """The sorted distinct n-grams of every text; one n-gram if it has fewer words than that."""
    for part in texts(column):
        lower = LOWER[part.data]
        words = find_words(lower, part.offsets, BETWEEN_SPACES)
        hashes = hash_ranges(lower, words.starts, words.ends)
        grams = hash_windows(hashes, size)
        yield part.rows, [
            np.unique(grams[low:high - size + 1]) if high - low >= size else hash_windows(hashes[low:high], max(high - low, 1))
            for low, high in zip(words.first, words.first[1:], strict=False)]


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _mark(grams: np.ndarray, bits: int) -> np.ndarray:
    return np.packbits(np.bincount((grams % np.uint64(bits)).astype(np.int64), minlength=bits) & 1)


def _wide_mark(grams: np.ndarray) -> bytes:
    """A mark of at least two bits for each n-gram."""
    return _mark(grams, max(64, 1 << (2 * len(grams)).bit_length())).tobytes()


def _packed(counts: np.ndarray) -> bytes:
    """Compressed counts, their lowest bytes first: nearly all others are 0."""
    return zlib.compress(counts.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()


def _describe(size: int):
    """A row for each document, and at a task's end rows with its part of the sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(1 << SLOT_BITS, np.uint32)
        names = ["doc_id", "n_shingles", "set_key", "wide", "segment", "counts", *MARKS]
        for batch in batches:
            for rows, sets in _sets(batch.column(1), size):
                for own in sets:
                    np.add.at(sketch, _slots(own), 1)
                keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
                     pa.array([_wide_mark(s) for s in sets], pa.binary()), pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary()),
                     *(pa.array(m) for m in np.stack([_mark(s, 64 * len(MARKS)).view(np.int64) for s in sets]).T)], names=names)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(SEGMENTS, pa.int64()), pa.nulls(SEGMENTS, pa.int64()), pa.nulls(SEGMENTS, pa.binary()), pa.nulls(SEGMENTS, pa.binary()),
             pa.array(range(SEGMENTS), pa.int32()),
             pa.array([_packed(s) for s in np.split(sketch, SEGMENTS)], pa.binary()),
             *(pa.nulls(SEGMENTS, pa.int64()) for _ in MARKS)], names=names)
    return run


def _add_up(group: pa.Table) -> pa.Table:
    total = np.zeros((1 << SLOT_BITS) // SEGMENTS, np.int64)
    for counts in group["counts"]:
        total += _unpacked(counts.as_py())
    total = np.minimum(total, np.iinfo(np.uint32).max).astype(np.uint32)
    return pa.table([group["segment"][:1], pa.array([total.tobytes()], pa.binary())], names=["segment", "counts"])


def _index(size: int, percent: int, buckets: int, shared):
    """Prefixes, packed by bucket of the n-gram: for each entry n-gram, document, set size and position."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for rows, sets in _sets(batch.column(1), size):
                grams, places, seen = [], [], {}
                for k, own in enumerate(sets):
                    # Copies in the same run of texts are one entry.
                    first = seen.setdefault(hashlib.blake2b(own.tobytes(), digest_size=16).digest(), k)
                    length = len(own) - -(-percent * len(own) // 100) + 1 if len(own) and first == k else 0
                    order = np.lexsort((own, shared.value[_slots(own)]))[:length]
                    grams.append(own[order])
                    places.append(np.arange(length, dtype=np.int32))
                document = np.repeat(np.arange(len(sets)), [len(g) for g in grams])
                gram, place = np.concatenate(grams), np.concatenate(places)
                bucket = (gram % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                each = np.arange(buckets + 1)
                cut = np.searchsorted(bucket[order], each)
                lengths = np.array([len(s) for s in sets], np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(each[:-1], pa.int32()), binary(gram[order], cut), binary(ids[rows][document[order]], cut),
                     binary(lengths[document[order]], cut), binary(place[order], cut)],
                    names=["bucket", "grams", "docs", "sizes", "places"])
    return run


def _lists(percent: int):
    """Members of the lists that a link can come from, each with its list's hub."""
    def run(group: pa.Table) -> pa.Table:
        gram, doc = joined(group["grams"], np.uint64), joined(group["docs"], np.int64)
        size, place = joined(group["sizes"], np.int32).astype(np.int64), joined(group["places"], np.int32).astype(np.int64)

        # By n-gram and size: without a neighbour of similar size, a member can't link.
        order = np.lexsort((size, gram))
        near = (gram[order][1:] == gram[order][:-1]) & (100 * size[order][:-1] >= percent * size[order][1:])
        kept = order[np.append(near, False) | np.append(False, near)] if len(order) else order
        order = kept[np.lexsort((doc[kept], place[kept], gram[kept]))]
        gram, doc, size, place = gram[order], doc[order], size[order], place[order]
        new = np.ones(len(order), bool)
        new[1:] = gram[1:] != gram[:-1]
        hub = np.flatnonzero(new)[np.cumsum(new) - 1] if len(order) else order
        # A list of two is one pair; if their positions rule it out, neither can link here.
        left = (100 + percent) * np.minimum(size - place, size[hub] - place[hub])
        possible = left >= percent * (size + size[hub])
        length = np.diff(np.append(np.flatnonzero(new), len(order)))
        hopeless = (length == 2) & ~np.minimum.reduceat(possible, np.flatnonzero(new)) if len(order) else length > 0
        kept = ~np.repeat(hopeless, length)
        return pa.table({"gram": gram.view(np.int64), "doc": doc, "size": size, "place": place, "hub": doc[hub],
                         "hub_size": size[hub], "hub_place": place[hub]}).filter(pa.array(kept))
    return run


def _can_link(percent: int, size: str, place: str, other_size: str, other_place: str) -> Column:
    """Whether enough n-grams are left from the shared one on, in both sets."""
    return F.expr(f"{100 + percent} * least({size} - {place}, {other_size} - {other_place})"
                  f" >= {percent} * ({size} + {other_size})")


def _marks_allow(percent: int, one: str, other: str) -> Column:
    """Whether two marks, and the sets' sizes beside them, differ little enough for a link."""
    differ = " + ".join(f"bit_count({one}.{m} ^ {other}.{m})" for m in MARKS)
    sizes = f"{one}.n_shingles, {other}.n_shingles"
    return F.expr(f"100 * least({sizes}) >= {percent} * greatest({sizes})"
                  f" and {100 + percent} * ({differ}) <= {100 - percent} * ({one}.n_shingles + {other}.n_shingles)")


def _differing_bits(one: bytes, other: bytes) -> int:
    """Bits in which two marks differ, the longer one folded to the length of the shorter."""
    one, other = sorted((np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    return int(np.bitwise_count(one ^ np.bitwise_xor.reduce(other.reshape(-1, len(one)))).sum())


def _screen(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, size_a, wide_a, size_b, wide_b = (c.to_pylist() for c in batch.columns)
            possible = [(100 + percent) * _differing_bits(x, y) <= (100 - percent) * (m + n)
                        for x, y, m, n in zip(wide_a, wide_b, size_a, size_b, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(possible, pa.bool_()))
    return run


def _compare(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ones, others = ([s for _, sets in _sets(batch.column(k), size) for s in sets] for k in (2, 3))
            shared = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(ones, others, strict=True)])
            total = np.array([len(a) + len(b) for a, b in zip(ones, others, strict=True)]) - shared
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(100 * shared >= percent * total, pa.bool_())],
                names=["a", "b", "linked"])
    return run


def _with_both(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the columns of ``table`` for either doc_id, as ``text_a`` and ``text_b``.

    Most pairs have their hub, the smaller id, in common: its row moves once for all of them.
    """
    few = pairs.count() <= FEW_PAIRS

    def side(end: str) -> DataFrame:
        return table.select(F.col("doc_id").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in table.columns if c != "doc_id"))

    one, other = (F.broadcast(p) if few else p for p in (pairs, pairs.select("b")))
    return side("a").join(one, "a").join(side("b").join(other, "b", "left_semi"), "b")


def _apart(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """``pairs`` (a, b) that ``links`` leave in two groups, with the smaller group as low and the other as high."""
    groups = connected_components(links)
    for end in "ab":
        group = groups.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}"))
        pairs = pairs.join(group, end, "left").withColumn(f"group_{end}", F.coalesce(f"group_{end}", end))
    return pairs.filter("group_a != group_b").select(
        "a", "b", F.least("group_a", "group_b").alias("low"), F.greatest("group_a", "group_b").alias("high"))


def link_similar(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", ngram: int = 3,
                 percent: int = 90) -> DataFrame:
    """The group of every document under links of Jaccard similarity ``percent`` or more.

    Words are what stands between ASCII white space, A-Z lower-cased.  A set holds the
    distinct runs of ``ngram`` words; a text with fewer words is one run, and one without
    words, or a null, has an empty set and links with nothing.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id
    that links lead to).  Rows that repeat an id are one document; rows without an id
    keep a null component.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    work = new_work_dir(spark, "similar")
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{work}/{name}")
        return spark.read.schema(table.schema).parquet(f"{work}/{name}")

    described = written(docs.mapInArrow(
        _describe(ngram), "doc_id long, n_shingles long, set_key binary, wide binary, segment int, counts binary, "
        + ", ".join(f"{m} long" for m in MARKS)), "sets")
    sketch = (described.filter("segment is not null").select("segment", "counts").groupBy("segment")
              .applyInArrow(_add_up, "segment int, counts binary").toArrow().sort_by("segment"))
    rarity = spark.sparkContext.broadcast(joined(sketch["counts"], np.uint32))

    known = docs.filter("doc_id is not null")
    members = written(known.mapInArrow(
        _index(ngram, percent, buckets, rarity), "bucket int, grams binary, docs binary, sizes binary, places binary")
        .groupBy("bucket").applyInArrow(
            _lists(percent), "gram long, doc long, size long, place long, hub long, hub_size long, hub_place long"),
        "lists")
    # Documents with the same set are one node, named by the smallest id.
    sets = described.filter("segment is null")
    classes = sets.filter("doc_id is not null and set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("node"))
    sets = written(sets.join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", "node", F.when(F.col("doc_id") == F.col("node"), F.struct("n_shingles", *MARKS)).alias("mark")),
        "nodes")

    def marked(column: str) -> DataFrame:
        return sets.filter("doc_id = node").select(F.col("node").alias(column), F.col("mark").alias(f"{column}_mark")).distinct()

    # What a document has in common with a hub: the best position at which they met.
    def best(met: DataFrame, can_link: str | Column) -> DataFrame:
        return met.filter("doc != hub").groupBy("doc", "hub").agg(F.max(can_link).alias("can_link"))

    met = best(members, _can_link(percent, "size", "place", "hub_size", "hub_place"))
    for end in ("doc", "hub"):
        node = sets.filter("node is not null").select(F.col("doc_id").alias(end), "node").distinct()
        met = met.join(node, end).drop(end).withColumnRenamed("node", end)
    met = (best(met, "can_link").join(marked("doc"), "doc").join(marked("hub"), "hub")
           .withColumn("can_link", F.col("can_link") & _marks_allow(percent, "doc_mark", "hub_mark")))
    # A hub that met one document, and can't link to it, has nothing to say.
    busy = met.groupBy("hub").agg((F.count("*") > 1).alias("busy"))
    met = written(met.drop("hub_mark").join(busy, "hub").filter("can_link or busy").drop("busy"), "met")

    def screened(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs (doc, other), each once, that the wide marks allow to link."""
        pairs = written(pairs.select(F.greatest("other", "doc").alias("a"), F.least("other", "doc").alias("b")).distinct(),
                        f"{name}-met")
        sized = described.filter("doc_id is not null").select("doc_id", F.col("n_shingles").alias("size"), "wide")
        return written(_with_both(pairs, sized).select("a", "b", "size_a", "wide_a", "size_b", "wide_b")
                       .mapInArrow(_screen(percent), "a long, b long"), f"{name}-pairs").distinct()

    def compared(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs (a, b) that link."""
        return written(_with_both(pairs, known).select("a", "b", "text_a", "text_b").mapInArrow(
            _compare(ngram, percent), "a long, b long, linked boolean").filter("linked").select("a", "b"), f"{name}-links")

    def joining(links: DataFrame, pairs: DataFrame, name: str) -> DataFrame:
        """``links`` and those of ``pairs`` that join groups.

        Each group is compared by one pair first, with the smallest other group that it has a
        pair with.  The other pairs are compared only if their groups are still apart.
        """
        first = written(_apart(pairs, links).groupBy("high").agg(F.min(F.struct("low", "a", "b")).alias("pair"))
                        .select("pair.a", "pair.b"), f"{name}-one")
        links = links.union(compared(first, f"{name}-one"))
        rest = written(_apart(pairs.join(first, ["a", "b"], "left_anti"), links).select("a", "b"), f"{name}-rest")
        return links.union(compared(rest, f"{name}-rest"))

    def grouped(links: DataFrame) -> DataFrame:
        """``met`` with the groups that the links found so far make."""
        groups, table = connected_components(links), met
        for end in ("doc", "hub"):
            group = groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group"))
            table = table.join(group, end, "left").withColumn(f"{end}_group", F.coalesce(f"{end}_group", end))
        return table

    # Near-copies share many hubs, and one link is enough to bring a document into their group.
    links = compared(screened(met.filter("can_link").groupBy("doc").agg(F.min("hub").alias("other")), "first"), "first")
    outside = F.col("doc_group") != F.col("hub_group")
    other = F.struct(F.col("doc").alias("other"), F.col("doc_group").alias("other_group"), F.col("doc_mark").alias("other_mark"))
    for turn in ("hub", "witness", "other"):
        now = written(grouped(links), f"{turn}-groups")
        if turn == "hub":
            pairs = now.filter(outside & F.col("can_link")).select("doc", F.col("hub").alias("other"))
            links = joining(links, screened(pairs, turn), turn)
            continue
        if turn == "witness":
            # A few of those that met the hub, half of them from outside its group.
            drawn = [F.struct(F.xxhash64("doc", F.lit(k)).alias("draw"), other.alias("other")) for k in range(WITNESSES)]
            others = now.groupBy("hub").agg(F.array(*(
                F.min(F.when(outside, d) if k % 2 else d) for k, d in enumerate(drawn))).alias("drawn")).select(
                "hub", F.explode(F.array_distinct("drawn.other")).alias("other")).select("hub", "other.*")
        else:
            others = now.select("hub", other.alias("other")).select("hub", "other.*")
        pairs = (now.filter(outside).join(others, "hub").filter("doc_group != other_group")
                 .filter(_marks_allow(percent, "doc_mark", "other_mark")))
        links = joining(links, screened(pairs, turn), turn)

    groups = connected_components(links)
    return (sets.join(groups, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id")))
