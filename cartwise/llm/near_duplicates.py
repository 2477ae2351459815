"""Exact Jaccard join of word-shingle sets through parity sketches.

Sets of similar size are sketched alike: the shingle hashes are dealt to the
sketch's cells and XOR-ed there. One shingle that two sets do not share changes
one cell at most, so the number of differing cells never exceeds the symmetric
difference. Two sets that link can differ in ``d`` shingles at most; hence of
``B`` cells at least ``B - d`` agree, and if every set offers its ``d + 1``
fullest cells as keys, linked sets meet on at least one. Candidates are then
compared by a second sketch of one parity bit per cell, whose Hamming distance is
also at most the symmetric difference, and what is left is verified on the full sets.

Keys that many sets share (a family of near copies) are never expanded to all
pairs. Each such group is described by its base, the elements that more than half
of its sets hold. Two sets link only if their differences from the base are few
for their sizes, or partly the same. In the first case both also link with the
one set of the group that lies closest to the base for its size; in the second they
share a difference, and few sets share the same rare one. So every set is joined
to that closest one if it can be, and the differences are the keys of the next round.

Only connections count, so after each round the sets that links already join,
directly or through others, are told apart no more: their pairs are skipped, and
a group that holds nothing else is done.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.llm.common import append_columns, discard, staged
from cartwise.llm.components import connected_components
from cartwise.llm.shingles import mix, shingle_set
from cartwise.session import ship_package

BAND_RATIO = 1.6
#: Groups of up to this many sets are compared pair by pair; each later round allows four times as many.
SMALL_GROUP = 8
#: Buckets in which the frequency of shingles is counted, a power of two.
COUNT_BUCKETS = 1 << 20


@dataclass(frozen=True)
class Similarity:
    """Links need ``den * intersection >= num * union``."""

    num: int = 8
    den: int = 10

    def most_apart(self, a, b):
        """Largest symmetric difference of linked sets with ``a`` and ``b`` elements."""
        return (a + b) * (self.den - self.num) // (self.den + self.num)


def band_of(size: int) -> int:
    return int(np.log(size) / np.log(BAND_RATIO) + 1e-9)


def band_top(band: int) -> int:
    """Largest size in a band."""
    top = int(BAND_RATIO ** (band + 1)) + 1
    while band_of(top) > band:
        top -= 1
    return top


def sketch_keys(elements: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Keys of a sorted set: its fullest sketch cells, per size band where it can have partners."""
    size, keys = len(elements), []
    if not size:
        return elements
    for band in range(band_of(size), band_of(size * similarity.den // similarity.num) + 1):
        top = band_top(band)
        apart = int(similarity.most_apart(top, top))
        if not apart:  # only equal sets link
            continue
        cells = apart + 1 + (apart + 1) // 2
        cell = ((elements >> np.uint64(32)) * np.uint64(cells)) >> np.uint64(32)
        first = np.flatnonzero(np.diff(cell, prepend=np.uint64(cells)))
        held = np.diff(first, append=size)
        value = mix(np.bitwise_xor.reduceat(mix(elements), first) + mix(cell[first] + np.uint64(band << 40)))
        if cells - len(first):  # cells that hold nothing come last in the order
            empty = np.setdiff1d(np.arange(cells, dtype=np.uint64), cell[first])
            value = np.concatenate([value, mix(empty + np.uint64(band << 40))])
            held = np.concatenate([held, np.zeros(len(empty), held.dtype)])
        keys.append(value[np.lexsort((value, -held))[:apart + 1]])
    return np.unique(np.concatenate(keys)) if keys else elements[:0]


def parity_sketch(elements: np.ndarray) -> np.ndarray:
    """Two to four bits per element, in 64-bit words: each holds the parity of the elements dealt to it.

    Twice as many bits hold the same sketch: XOR-ing their halves gives the shorter one.
    """
    bits = max(64, 1 << (2 * len(elements) - 1).bit_length())
    place = (mix(elements + np.uint64(2)) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(place, minlength=bits) & 1).astype(np.uint8), bitorder="little").view(np.int64)


def shingle_keys(docs: DataFrame, k: int, similarity: Similarity, doc_id: str, text: str) -> DataFrame:
    """Per document: set size, a hash that names its shingle set (null if empty), its parity sketch and its keys."""
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        sizes, names, sketches, keys = [], [], [], []
        for value in batch.column(1).to_pylist():
            elements = shingle_set(value, k)
            sizes.append(len(elements))
            names.append(set_name(elements) if len(elements) else None)
            sketches.append(parity_sketch(elements))
            keys.append(sketch_keys(elements, similarity).view(np.int64))
        return [pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(sketches, pa.list_(pa.int64())),
                pa.array(keys, pa.list_(pa.int64()))]

    return append_columns(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
        [T.StructField("n_shingles", T.LongType()), T.StructField("node", T.LongType()),
         T.StructField("sketch", T.ArrayType(T.LongType())), T.StructField("keys", T.ArrayType(T.LongType()))], compute).drop("text")


def set_name(elements: np.ndarray) -> int:
    return int(mix(np.array([mix(elements + np.uint64(1)).sum() + np.uint64(len(elements))], np.uint64)).view(np.int64)[0])


def _meet(limit: int):
    """Over rows sorted by key: pairs within small groups; members of larger groups as they are.

    A partition's first and last key may go on in another partition, so those
    groups count as large. Memory stays within one batch and ``limit`` rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 5), np.int64)  # key, node, open, lead, part: the group that may go on
        large: int | None = None  # its key, once it is known to be large
        start = True

        def groups(rows: np.ndarray, last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, large, start
            if not len(rows):
                return
            rows = rows[np.append(True, (np.diff(rows[:, :2], axis=0) != 0).any(axis=1))]  # copies of one text
            first = np.flatnonzero(np.diff(rows[:, 0], prepend=~rows[0, 0]))
            size = np.diff(first, append=len(rows))
            group = np.repeat(np.arange(len(first)), size)
            big = size > limit
            big[0] |= start or rows[0, 0] == large
            whole = np.ones(len(first), bool)
            if last or big[-1]:
                big[-1] = True
                large, held = int(rows[-1, 0]), rows[:0]
            else:
                large, held, whole[-1] = None, rows[first[-1]:], False
            start = start and len(first) == 1
            out = rows[(big & whole)[group]]
            yield _record(out[:, 0], out[:, 1], out[:, 1], out[:, 2], out[:, 3], out[:, 4])
            few = rows[(~big & whole & (size > 1))[group]]
            for shift in range(1, min(limit, len(few))):
                a, b = few[:-shift], few[shift:]
                met = (a[:, 0] == b[:, 0]) & (a[:, 4] != b[:, 4]) & ((a[:, 2] | b[:, 2]) > 0) & ((a[:, 3] | b[:, 3]) > 0)
                if not (a[:, 0] == b[:, 0]).any():
                    break
                a, b = a[met, 1], b[met, 1]
                yield _record(None, np.minimum(a, b), np.maximum(a, b), *[np.zeros(len(a), np.int64)] * 3)

        for batch in batches:
            rows = np.column_stack([batch.column(k).to_numpy().astype(np.int64) for k in range(5)])
            yield from groups(np.concatenate([held, rows]), False)
        yield from groups(held, True)
    return run


def _record(key: np.ndarray | None, a: np.ndarray, b: np.ndarray, opened: np.ndarray, lead: np.ndarray,
            part: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.nulls(len(a), pa.int64()) if key is None else pa.array(key), pa.array(a), pa.array(b),
         pa.array(opened.astype(np.int32)), pa.array(lead.astype(np.int32)), pa.array(part)],
        ["key", "a", "b", "open", "lead", "part"])


def meetings(keyed: DataFrame, limit: int, name: str) -> tuple[DataFrame, DataFrame]:
    """Candidate pairs (a < b) of small key groups, and (node, pivot) rows of large ones.

    ``part`` names the component that a set is known to belong to; sets of one
    part need not meet. Where ``open``, ``lead`` and ``part`` are missing, every set may
    meet every other.
    """
    # Constants are added after the shuffle; without a fixed number of partitions, small rounds run in few tasks.
    ranged = keyed.repartitionByRange("key", "node").sortWithinPartitions("key", "node")
    if "part" not in keyed.columns:
        ranged = ranged.withColumns({"open": F.lit(1), "lead": F.lit(1), "part": F.col("node")})
    met = staged(ranged.select("key", "node", "open", "lead", "part")
                 .mapInArrow(_meet(limit), "key long, a long, b long, open int, lead int, part long"), name)
    large = met.where("key is not null").select("key", F.col("a").alias("node"), "open", "lead", "part")
    useful = (large.groupBy("key").agg(F.min("node").alias("pivot"), F.min("part").alias("part"), F.max("part").alias("other"),
                                       F.max("open").alias("o"), F.max("lead").alias("l"), F.count("*").alias("n"))
              .where("part < other and o = 1 and l = 1").select("key", "pivot", "n"))
    members = staged(large.join(useful, "key"), name)
    cut = members.where(F.col("n") <= limit)  # small groups at the edge of a partition
    a, b = (cut.select("key", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "open", "lead", "part")]) for side in "ab")
    pairs = (met.where("key is null").select("a", "b")
             .unionByName(a.join(b, "key").where("node_a < node_b and part_a <> part_b and open_a + open_b > 0 and lead_a + lead_b > 0")
                          .select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))).distinct())
    members = members.where(F.col("n") > limit)
    # Groups of one family overlap; taking the smallest pivot around gives most of them the same one.
    near = members.groupBy("node").agg(F.min("pivot").alias("near"))
    shared = members.join(near, "node").groupBy("key").agg(F.min("near").alias("pivot"))
    stars = members.select("key", "node").join(shared, "key").select("node", "pivot").distinct()
    return pairs, stars


@dataclass
class Differences:
    """How one set differs from the base of its group.

    Two sets of weights that add up to zero or less link. ``ranked`` holds the
    differences to choose keys from, and ``own`` keys are offered as they are. For a
    set that is ``far`` from the base they are enough, so it has no ranked ones.
    """

    weight: int
    far: bool
    own: np.ndarray
    ranked: np.ndarray


def group_bases(members: DataFrame) -> DataFrame:
    """Per group (pivot), the elements that more than half of its sets hold."""
    held = members.select("pivot", F.explode("elements").alias("e")).groupBy("pivot", "e").agg(F.count("*").alias("held"))
    return (held.join(members.groupBy("pivot").agg(F.count("*").alias("n")), "pivot").where("2 * held > n")
            .groupBy("pivot").agg(F.collect_list("e").alias("base")))


def element_counts(sets: DataFrame) -> np.ndarray:
    """How many sets hold an element, counted for buckets of elements. The table has a fixed size."""
    found = (sets.select(F.explode("elements").alias("e")).groupBy(F.col("e").bitwiseAND(F.lit(COUNT_BUCKETS - 1)).alias("bucket"))
             .agg(F.count("*").alias("n")).toArrow())
    counts = np.zeros(COUNT_BUCKETS, np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def differences(x: np.ndarray, base: np.ndarray, similarity: Similarity, salt: np.uint64, counts: np.ndarray) -> Differences:
    """Compare a set with the base of its group.

    A partner shares at least ``least`` elements with ``x``. If fewer of them can lie in
    the base, some are elements that only ``x`` and its partner add to it. So ``x`` offers
    its additions, those in rare buckets first, but for the last that must be shared; a
    partner close to the base has few additions and offers them all.
    """
    added = np.setdiff1d(x, base, assume_unique=True)
    own = mix(mix(added) ^ salt)
    inside = len(x) - len(added)
    apart = len(added) + len(base) - inside
    weight = apart * (similarity.den + similarity.num) - len(x) * (similarity.den - similarity.num)
    shared = -(-len(x) * similarity.num // similarity.den) - inside
    if shared >= 1:
        rare = np.lexsort((own, counts[added & np.uint64(COUNT_BUCKETS - 1)]))
        return Differences(weight, True, own[rare[:len(added) - shared + 1]], own[:0])
    missing = np.setdiff1d(base, x, assume_unique=True)
    return Differences(weight, False, own, np.concatenate([own, mix(mix(missing + np.uint64(1)) ^ salt)]))


_COMPARED = "node long, pivot long, weight long, far boolean, own array<long>, ranked array<long>"


def _compare(similarity: Similarity, counts: Broadcast):
    """Rows (node, pivot, set, base) to the differences of the set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for k in range(batch.num_rows):
                x, base = (batch.column(c)[k].values.to_numpy().view(np.uint64) for c in (2, 3))
                found.append(differences(x, base, similarity, np.uint64(batch.column(1)[k].as_py() & (2**64 - 1)), counts.value))
            keys = lambda name: pa.array([getattr(f, name).view(np.int64) for f in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([f.weight for f in found], pa.int64()),
                 pa.array([f.far for f in found], pa.bool_()), keys("own"), keys("ranked")],
                ["node", "pivot", "weight", "far", "own", "ranked"])
    return run


def with_closest(compared: DataFrame, similarity: Similarity) -> DataFrame:
    """Add the set ``closest`` to the base of each group, whether a set is ``linked`` with it, and ``n_keep``.

    Linked sets ``x`` and ``y`` share at least (weight of x + weight of y) / 2 (den + num)
    differences. No weight is below the closest set's, and pairs that are both linked with
    that set need not meet; so ``least`` is the number that ``x`` shares with any partner
    that matters. In an order common to all, the first ``n_keep`` differences of both then
    have one in common. Groups in which all sets are linked offer nothing.
    """
    groups = compared.groupBy("pivot").agg(F.min(F.struct("weight", "node")).alias("low"), F.max("weight").alias("high"))
    groups = groups.select("pivot", F.col("low.node").alias("closest"), F.col("low.weight").alias("low"), "high")
    linked = F.col("weight") + F.col("low") <= 0
    needed = F.col("weight") + F.when(linked, 1 - F.col("low")).otherwise(F.col("low"))
    least = F.ceil(needed / (2 * (similarity.den + similarity.num)))
    keep = F.when(F.col("high") + F.col("low") > 0, F.greatest(F.lit(0), F.size("ranked") - least + 1)).otherwise(0)
    return (compared.join(groups, "pivot").withColumns({"linked": linked, "n_keep": keep.cast("int"), "done": F.col("high") + F.col("low") <= 0})
            .drop("low", "high"))


def offered_differences(compared: DataFrame) -> DataFrame:
    """The keys (key, node, open, lead) that sets offer after their comparison with a base.

    Sets near a base rank their differences from it, the rarest in its group first.
    """
    compared = compared.where("not done").withColumn("open", (~F.col("linked")).cast("int"))
    own = compared.select(F.explode("own").alias("key"), "node", "open", F.col("far").cast("int").alias("lead"), "far")
    near = compared.where("not far")
    each = near.select("node", "pivot", F.explode("ranked").alias("key"))
    counted = each.join(each.groupBy("key").agg(F.count("*").alias("n")), "key")
    ranked = counted.groupBy("node", "pivot").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("ranked"))
    first = (near.select("node", "pivot", "open", "n_keep").join(ranked, ["node", "pivot"])
             .select("node", "open", F.explode(F.slice("ranked", 1, F.col("n_keep"))).alias("d"))
             .select(F.col("d.key").alias("key"), "node", "open", F.lit(1).alias("lead")))
    # A key may be among both; it then leads if it does in one of them.
    close = first.unionByName(own.where("not far").drop("far")).groupBy("key", "node").agg(F.max("open").alias("open"), F.max("lead").alias("lead"))
    return own.where("far").drop("far").unionByName(close)


def _sets(docs: DataFrame, wanted: DataFrame, k: int, doc_id: str, text: str) -> DataFrame:
    """The full shingle sets of the wanted nodes, read again from one document of each."""
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        sets = [shingle_set(value, k) for value in batch.column(1).to_pylist()]
        return [pa.array([set_name(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))]

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(
        wanted.select("doc_id", F.col("node").alias("wanted")), "doc_id")
    found = append_columns(texts, [T.StructField("node", T.LongType()), T.StructField("elements", T.ArrayType(T.LongType()))], compute)
    # Another text of the same doc_id is not the wanted set; equal rows lie together, so this needs no shuffle.
    return found.where("node = wanted").dropDuplicates(["doc_id", "node"]).select("node", "elements")


def near_duplicate_components(docs: DataFrame, k: int = 5, similarity: Similarity = Similarity(), doc_id: str = "doc_id",
                              text: str = "text") -> DataFrame:
    """Group documents whose shingle sets link, directly or through others.

    Returns one row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id that links reach, the own one included). Documents without
    words link with nothing. Equal texts always link; repeated rows of one
    doc_id keep their own rows. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sized = staged(shingle_keys(docs, k, similarity, doc_id, text), "near-duplicate-keys")
    limit = SMALL_GROUP
    pairs, stars = meetings(sized.where("node is not null").select(F.explode("keys").alias("key"), "node"), limit, "near-duplicate-meetings")
    sketches = staged(sized.where("node is not null").select("node", "sketch", F.col("n_shingles").alias("size")).dropDuplicates(["node"]), "near-duplicate-sketches")
    with_keys, sized = sized, staged(sized.drop("keys", "sketch"), "near-duplicate-sizes")
    discard(with_keys)
    pairs = staged(_likely(pairs, sketches, similarity), "near-duplicate-pairs")
    nodes = reduce(DataFrame.unionByName, [pairs.select(F.col("a").alias("node")), pairs.select(F.col("b").alias("node")),
                                           stars.select("node")]).distinct()
    # Aggregated before the join, so that many copies of one text shrink before they are shuffled.
    wanted = sized.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(nodes, "node")
    sets = staged(_sets(docs, wanted, k, doc_id, text), "near-duplicate-sets")
    links = staged(_verified(pairs, sets, similarity), "near-duplicate-links")
    if not stars.isEmpty():  # later rounds only concern sets of large groups
        all_sets, sets = sets, staged(sets.join(stars, "node", "left_semi"), "near-duplicate-sets")
        discard(all_sets)
        counts = spark.sparkContext.broadcast(element_counts(sets))
    while not stars.isEmpty():
        members = stars.join(sets, "node")
        compared = staged(
            members.join(group_bases(members), "pivot", "left")
            .select("node", "pivot", "elements", F.coalesce("base", F.array().cast("array<long>")).alias("base"))
            .mapInArrow(_compare(similarity, counts), _COMPARED), "near-duplicate-differences")
        compared = with_closest(compared, similarity)
        found = connected_components(links.unionByName(
            compared.where("linked").select(F.col("closest").alias("a"), F.col("node").alias("b"))))
        limit *= 4
        keyed = (offered_differences(compared).join(found, "node", "left")
                 .withColumn("part", F.coalesce("component", "node")))
        pairs, stars = meetings(keyed, limit, "near-duplicate-meetings")
        links = staged(found.select(F.col("component").alias("a"), F.col("node").alias("b"))
                       .unionByName(_verified(_likely(pairs, sketches, similarity), sets, similarity)), "near-duplicate-links")
    found = connected_components(links)
    grouped = (sized.select("doc_id", "n_shingles", "node").join(found, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    first = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(first, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _likely(pairs: DataFrame, sketches: DataFrame, similarity: Similarity) -> DataFrame:
    """The candidate pairs whose sketches do not rule out a link. A sketch has a thirtieth of the size of its set."""
    side = lambda s: sketches.select(F.col("node").alias(s), F.col("sketch").alias(f"sketch_{s}"), F.col("size").alias(f"size_{s}"))
    half = lambda s, start: F.slice(s, start, (F.size(s) / 2).cast("int"))
    fold = lambda s, other: F.when(F.size(s) > F.size(other), F.zip_with(half(s, F.lit(1)), half(s, (F.size(s) / 2 + 1).cast("int")),
                                                                         lambda p, q: p.bitwiseXOR(q))).otherwise(F.col(s))
    distance = F.aggregate(F.zip_with(fold("sketch_a", "sketch_b"), fold("sketch_b", "sketch_a"), lambda p, q: F.bit_count(p.bitwiseXOR(q))),
                           F.lit(0), lambda total, n: total + n)
    within = lambda apart: apart * (similarity.den + similarity.num) <= (F.col("size_a") + F.col("size_b")) * (similarity.den - similarity.num)
    # Sets of sizes that can link have sketches of the same length, or one of half the other's.
    return pairs.join(side("a"), "a").join(side("b"), "b").where(within(F.abs(F.col("size_a") - F.col("size_b")))).where(within(distance)).select("a", "b")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """The candidate pairs whose full sets reach the similarity."""
    a = sets.select(F.col("node").alias("a"), F.col("elements").alias("x"))
    b = sets.select(F.col("node").alias("b"), F.col("elements").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return (pairs.join(a, "a").join(b, "b").withColumn("shared", shared)
            .where(similarity.den * F.col("shared") >= similarity.num * (F.size("x") + F.size("y") - F.col("shared")))
            .select("a", "b"))
