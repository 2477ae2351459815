"""The trie of conversation prefixes, built from fingerprints instead of texts.

A conversation may be a fork: the first turns of another one, then its own turns.
Many such conversations share prefixes, which a language model has to read only
once. This module finds every distinct prefix without writing out a rebuilt text.

A sequence of turns has the fingerprint (n, f) with f the sum of turn_i * B^i
modulo a prime. Fingerprints form a monoid, (n, f) * (m, g) = (n + m, f + B^n g), so the
prefix of a fork is the base's head times its own suffix, and a very long
conversation can be summed up in parts that different tasks hold. Prefixes with
equal fingerprints are then compared turn by turn through references to the stored
turns; should two different ones meet, everything is done again with another B.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.common import join_groups, staged
from cartwise.session import ship_package

#: The largest primes below 2^31; one fingerprint part for each.
PRIMES = (2147483647, 2147483629, 2147483587)
PARTS = range(len(PRIMES))
WORD = r"[^\x20\x09-\x0D]+"
NODE = ["depth", "print_a", "print_b"]


def powers(base: int, exponents: np.ndarray, prime: int) -> np.ndarray:
    """``base`` to the power of each exponent, modulo a prime below 2^31."""
    result, square, left = np.ones(len(exponents), np.int64), base, exponents.copy()
    while left.any():
        result = np.where(left & 1, result * square % prime, result)
        square, left = square * square % prime, left >> 1
    return result


def _scan(bases: tuple[int, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number the turns of each conversation in a partition, and sum up their words and fingerprints."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        last, carried = None, np.zeros(2 + len(PRIMES), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("conv_id").to_numpy()
            starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
            sizes = np.diff(np.r_[starts, len(ids)])
            if ids[0] != last:
                carried[:] = 0
            offset = np.where(np.arange(len(starts)) == 0, carried[0], 0)
            position = np.arange(len(ids)) - np.repeat(starts - offset, sizes) + 1
            within = lambda values, before: (total := np.cumsum(values)) - np.repeat((total - values)[starts] - np.r_[before, np.zeros(len(starts) - 1, np.int64)], sizes)
            words = within(batch.column("n_words").to_numpy(), carried[1])
            columns, ends = [position, words], [position[-1], words[-1]]
            for p in PARTS:
                term = batch.column(f"turn_{p}").to_numpy() * powers(bases[p], position, PRIMES[p]) % PRIMES[p]
                upto = within(term, carried[2 + p]) % PRIMES[p]
                columns += [upto, (upto - term) % PRIMES[p]]
                ends.append(upto[-1])
            last, carried = ids[-1], np.array(ends, np.int64)
            kept = [batch.column(c) for c in ("conv_id", "role", "text", "n_words")]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), part, np.int32)), *kept, *[pa.array(c) for c in columns]], names=_NUMBERED)
    return run


_NUMBERED = ["part", "conv_id", "role", "text", "n_words", "position", "words", *[f"{c}_{p}" for p in PARTS for c in ("upto", "before")]]


def _numbered_turns(turns: DataFrame, bases: tuple[int, ...]) -> DataFrame:
    """Every turn with its position and, of its conversation up to it, the words and the fingerprint.

    Turns are dealt by ranges of (conversation, turn), so a long conversation lies in
    several partitions. Their results are joined with the monoid's product.
    """
    spark = turns.sparkSession
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", text("role").alias("role"), text("text").alias("text"))
    # Ranges by the start of the text agree with the order by the text itself.
    ranged = (rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "conv_id", "turn", "role", F.left("text", F.lit(32)))
              .sortWithinPartitions("conv_id", "turn", "role", "text"))
    hashed = ranged.select("conv_id", "role", "text", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"),
                           *[F.pmod(F.xxhash64(F.lit(bases[p]), "role", "text"), F.lit(PRIMES[p])).alias(f"turn_{p}") for p in PARTS])
    numbers = "position long, words long, " + ", ".join(f"upto_{p} long, before_{p} long" for p in PARTS)
    stored = staged(hashed.mapInArrow(_scan(bases), f"part int, conv_id long, role string, text string, n_words long, {numbers}"), "trie-turns")

    pieces = stored.groupBy("conv_id", "part").agg(F.max_by(F.struct("position", "words", *[f"upto_{p}" for p in PARTS]), "position").alias("sum"))
    several = pieces.withColumn("n", F.count("*").over(Window.partitionBy("conv_id"))).where("n > 1")
    # At most two conversations a partition go on in another one.
    carried, held, last = [], None, None
    for row in several.orderBy("conv_id", "part").collect():
        held = held if row.conv_id == last else (0, 0) + (0,) * len(PRIMES)
        factors = [pow(bases[p], held[0], PRIMES[p]) for p in PARTS]
        carried.append((row.conv_id, row.part, *held, *factors))
        held = (held[0] + row.sum[0], held[1] + row.sum[1], *[(held[2 + p] + factors[p] * row.sum[2 + p]) % PRIMES[p] for p in PARTS])
        last = row.conv_id
    if not carried:
        return stored.drop("part")
    names = ["c_position", "c_words", *[f"c_{p}" for p in PARTS], *[f"factor_{p}" for p in PARTS]]
    offsets = spark.createDataFrame(carried, "conv_id long, part int, " + ", ".join(f"{n} long" for n in names))
    joined = stored.join(F.broadcast(offsets), ["conv_id", "part"], "left")
    moved = {c: F.col(c) + F.coalesce(f"c_{c}", F.lit(0)) for c in ("position", "words")}
    for p in PARTS:
        for c in (f"upto_{p}", f"before_{p}"):
            moved[c] = F.when(F.col(f"c_{p}").isNull(), F.col(c)).otherwise((F.col(f"c_{p}") + F.col(f"factor_{p}") * F.col(c)) % PRIMES[p])
    return joined.withColumns(moved).drop("part", *names)


def _power(base: int, exponent: Column, prime: int) -> Column:
    """``base`` to a non-negative power, modulo ``prime``."""
    squares = [pow(base, 1 << bit, prime) for bit in range(40)]
    step = lambda held, at: F.when(exponent.bitwiseAND(at["bit"]) != 0, held * at["square"] % prime).otherwise(held)
    table = F.array(*[F.struct(F.lit(1 << b).cast("long").alias("bit"), F.lit(s).cast("long").alias("square")) for b, s in enumerate(squares)])
    return F.when(exponent == 0, F.lit(1).cast("long")).otherwise(F.aggregate(table, F.lit(1).cast("long"), step))


def _prints(parts: list[Column], names: tuple[str, str]) -> list[Column]:
    """Three fingerprint parts packed into two numbers."""
    return [(F.shiftleft(parts[0], 31) + parts[1]).alias(names[0]), parts[2].alias(names[1])]


def _members(turns: DataFrame, forks: DataFrame, bases: tuple[int, ...]) -> DataFrame:
    """One row per conversation and each of its prefixes.

    It holds the fingerprints of the prefix and of its parent, the words before and
    up to its last turn, and the stored turn that this last turn is.
    """
    wanted = ["position", "words", *[f"upto_{p}" for p in PARTS]]
    at = lambda prefix: turns.select(F.col("conv_id").alias(f"{prefix}_id"), *[F.col(c).alias(f"{prefix}_{c}") for c in wanted])
    lengths = turns.groupBy("conv_id").agg(F.max("position").alias("length"))
    sized = (forks.join(lengths, "conv_id", "left").join(lengths.select(F.col("conv_id").alias("base_id"), F.col("length").alias("base_length")), "base_id", "left")
             .withColumns({c: F.coalesce(c, F.lit(0)) for c in ("length", "base_length")})
             .withColumn("taken", F.least("head", "base_length")).withColumn("skipped", F.least("head", "length")))
    joined = (sized.join(at("head"), (F.col("base_id") == F.col("head_id")) & (F.col("taken") == F.col("head_position")), "left")
              .join(at("own"), (F.col("conv_id") == F.col("own_id")) & (F.col("skipped") == F.col("own_position")), "left"))
    held = staged(joined.select(
        "conv_id", "base_id", "taken", "skipped", "length", (F.col("taken") + F.col("length") - F.col("skipped")).alias("full"),
        F.coalesce("head_words", F.lit(0)).alias("head_words"), F.coalesce("own_words", F.lit(0)).alias("own_words"),
        *[F.coalesce(f"head_upto_{p}", F.lit(0)).alias(f"head_{p}") for p in PARTS],
        *[F.coalesce(f"own_upto_{p}", F.lit(0)).alias(f"own_{p}") for p in PARTS],
        # The suffix moves towards the start when the base has fewer turns than the head should.
        *[_power(pow(bases[p], -1, PRIMES[p]), F.col("skipped") - F.col("taken"), PRIMES[p]).alias(f"shift_{p}") for p in PARTS]), "trie-forks")

    light = turns.drop("role", "text")
    suffix = join_groups(light, held.where("length > skipped"), ["conv_id"], "length", "position", "inner").where("position > skipped")
    product = lambda c: [(F.col(f"head_{p}") + F.col(f"shift_{p}") * F.pmod(F.col(f"{c}_{p}") - F.col(f"own_{p}"), F.lit(PRIMES[p])) % PRIMES[p]) % PRIMES[p]
                         for p in PARTS]
    words = F.col("head_words") + F.col("words") - F.col("own_words")
    columns = lambda conv, depth, upto, before, words, source: [
        conv.alias("conv_id"), depth.cast("long").alias("depth"), *_prints(upto, ("print_a", "print_b")), *_prints(before, ("above_a", "above_b")),
        (words - F.col("n_words")).alias("words_before"), words.alias("words"), source.alias("source_id"), F.col("position").alias("source_position"),
        (depth == F.col("full")).alias("ends")]
    own = suffix.select(*columns(F.col("conv_id"), F.col("taken") + F.col("position") - F.col("skipped"), product("upto"), product("before"), words, F.col("conv_id")))
    plain = lambda c: [F.col(f"{c}_{p}") for p in PARTS]
    heads = held.where("taken > 0").select(F.col("conv_id").alias("fork_id"), F.col("base_id").alias("conv_id"), "full",
                                          F.explode(F.sequence(F.lit(1).cast("long"), "taken")).alias("position"))
    head = (light.join(heads, ["conv_id", "position"])
            .select(*columns(F.col("fork_id"), F.col("position"), plain("upto"), plain("before"), F.col("words"), F.col("conv_id"))))
    none = F.lit(None).cast("long")
    root = held.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in NODE], none.alias("above_a"), none.alias("above_b"),
                       F.lit(0).cast("long").alias("words_before"), F.lit(0).cast("long").alias("words"), none.alias("source_id"),
                       none.alias("source_position"), (F.col("full") == 0).alias("ends"))
    return staged(own.unionByName(head).unionByName(root), "trie-members")


def _all_equal(members: DataFrame, nodes: DataFrame, turns: DataFrame) -> bool:
    """Whether the prefixes of each node are equal: the same parent, and last turns with the same role and text."""
    if not nodes.where("NOT one_parent").isEmpty():
        return False
    doubtful = nodes.where("NOT one_source").select(*NODE, "n_convs")
    sources = join_groups(members.select(*NODE, "source_id", "source_position", "conv_id"), doubtful, NODE, "n_convs", "conv_id", "inner") \
        .select(*NODE, "source_id", "source_position").distinct()
    texts = turns.select(F.col("conv_id").alias("source_id"), F.col("position").alias("source_position"), F.struct("role", "text").alias("said"))
    said = sources.join(texts, ["source_id", "source_position"]).groupBy(*NODE).agg(F.min("said").alias("least"), F.max("said").alias("most"))
    return said.where("least <> most").isEmpty()


def _id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted ids of each node to texts, one per batch that holds some."""
    for batch in batches:
        if batch.num_rows:
            keys = np.stack([batch.column(c).to_numpy() for c in NODE])
            ids = batch.column("conv_id")
            edges = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(0), True])
            yield pa.RecordBatch.from_arrays([*[pa.array(k[edges[:-1]]) for k in keys], ids.take(pa.array(edges[:-1])),
                                              pa.array([",".join(map(str, ids[a:b].to_pylist())) for a, b in zip(edges, edges[1:])])], [*NODE, "first_id", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the id lists of each node, which arrive in order, without holding them together."""
    node, state = None, None
    done: list[tuple] = []
    for batch in batches:
        for *key, ids in zip(*[batch.column(c).to_pylist() for c in [*NODE, "ids"]]):
            if key == node:
                state.update(b",")
            else:
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256()
            state.update(ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], d)) for d in done], _DIGEST)
        done = []
    if node:
        yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], (*node, state.hexdigest())))], _DIGEST)


_DIGEST = pa.schema([*[(c, pa.int64()) for c in NODE], ("ends_sha256", pa.string())])


def _end_digests(members: DataFrame) -> DataFrame:
    """Per node where conversations end, the digest of their ids in ascending order."""
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = "depth long, print_a long, print_b long"
    lists = (members.where("ends").select(*NODE, "conv_id").repartitionByRange(parts, *NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
             .mapInArrow(_id_lists, f"{key}, first_id long, ids string"))
    return lists.repartition(parts, *NODE).sortWithinPartitions(*NODE, "first_id").mapInArrow(_digests, f"{key}, ends_sha256 string")


def prefix_trie(turns: DataFrame, forks: DataFrame, seed: int = 1) -> DataFrame:
    """The trie over rebuilt conversations, one row per distinct prefix.

    ``turns`` holds conv_id, turn, role and text; ``forks`` holds conv_id, base_id and
    head: a conversation consists of the first ``head`` turns of ``base_id`` (all, if it
    has fewer), then of its own turns after its first ``head``. Turns follow each other
    by turn (null first), then role and text; a null role or text is empty, a repeated
    row is a turn said twice. Turns and forks without a conversation id are ignored, and
    so are further forks of the same conversation.

    Returns conv_id (smallest member), depth, parent_conv_id, n_convs (members),
    n_children, n_leaves (childless prefixes at or below this one), saved_tokens and
    ends_sha256. ``saved_tokens`` counts the words, at or below this prefix, that need not
    be read again because a conversation shares them with one of smaller id.
    ``ends_sha256`` is the SHA-256 of the ascending ids that end here, joined by commas.
    Without conversations the result is empty.
    """
    ship_package(turns.sparkSession)
    forks = forks.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long")).agg(
        F.min(F.struct(F.col("base_id").cast("long").alias("base_id"), F.greatest("head", F.lit(0)).cast("long").alias("head"))).alias("fork")) \
        .select("conv_id", "fork.*")
    while True:
        chosen = random.Random(seed)
        bases = tuple(chosen.randrange(2, p - 1) for p in PRIMES)
        stored = _numbered_turns(turns, bases)
        members = _members(stored, forks, bases)
        above = F.struct("above_a", "above_b")
        source = F.struct("source_id", "source_position")
        nodes = staged(members.groupBy(*NODE).agg(
            F.min("conv_id").alias("least_id"), F.count("*").alias("n_convs"), F.min("above_a").alias("above_a"), F.min("above_b").alias("above_b"),
            F.min(above).eqNullSafe(F.max(above)).alias("one_parent"), F.min(source).eqNullSafe(F.max(source)).alias("one_source")), "trie-nodes")
        if _all_equal(members, nodes, stored):
            break
        seed += 1
    return _summed(members, nodes)


def _summed(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add to each node what its subtree holds, by sums over its members.

    A member brings the words between this node and the deepest one that it shares
    with a smaller id, and a leaf if it is the smallest id that ends in a childless one.
    So no walk over the levels is needed, however deep the trie is.
    """
    children = (nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("above_a").alias("print_a"), F.col("above_b").alias("print_b"))
                .agg(F.count("*").alias("n_children")))
    family = staged(nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-family")
    shared = join_groups(members.select(*NODE, "conv_id", "words"), family.where("n_convs > 1").select(*NODE, "least_id", "n_convs"), NODE, "n_convs", "conv_id", "inner")
    read_before = shared.where("least_id < conv_id").groupBy("conv_id").agg(F.max("words").alias("read_before"))
    leaves = family.where("n_children = 0").select(F.col("least_id").alias("conv_id"), F.lit(1).alias("leaf"))
    lengths = members.groupBy("conv_id").agg(F.count("*").alias("n_nodes"))
    brought = staged(lengths.join(read_before, "conv_id", "left").join(leaves, "conv_id", "left").where("read_before > 0 OR leaf = 1"), "trie-brought")
    sums = (join_groups(members.select(*NODE, "conv_id", "words_before"), brought, ["conv_id"], "n_nodes", "depth", "inner")
            .groupBy(*NODE).agg(F.sum(F.greatest(F.coalesce("read_before", F.lit(0)) - F.col("words_before"), F.lit(0))).alias("saved_tokens"),
                                F.count("leaf").alias("n_leaves")))
    parents = family.where("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("print_a").alias("above_a"), F.col("print_b").alias("above_b"),
                                                    F.col("least_id").alias("parent_conv_id"), F.col("n_children").alias("siblings"))
    placed = join_groups(family, parents, ["depth", "above_a", "above_b"], "siblings", "print_a")
    return (placed.join(sums, NODE, "left").join(_end_digests(members), NODE, "left").select(
        F.col("least_id").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
