"""Hard negatives for contrastive training, mined with exact table-lookup scoring.

For every anchor the miner finds its best-scoring rows of the same label (the
positives) and, per positive, the best-scoring rows of other labels whose score
comes close to the positive's without exceeding it.

Scores are inner products of whole-number vectors. Per anchor and group of eight
dimensions, a table holds the sum of every subset of the anchor's eight
components. A candidate is stored as bit planes: byte g of plane b holds bit b of
its components 8g to 8g+7. Such a byte is the index of a subset sum, so a score is
one lookup per byte, added up with one shift per plane, and never an estimate.

Anchors and candidates meet block by block; only the best rows of each anchor
leave a task, so neither side has to fit into one process.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.common import staged
from cartwise.session import ship_package

#: Most rows of each side that meet in one task.
ANCHOR_BLOCK, CANDIDATE_BLOCK = 8_192, 65_536
#: Size of the score matrices inside a task.
ANCHOR_TILE, CANDIDATE_TILE = 256, 4_096
LEAST, MOST = -(2**63), 2**63 - 1


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of at most ``width`` whole numbers as rows, filled up with zeros."""
    lengths = np.array([len(v) for v in column], dtype=np.int64)
    out = np.zeros((len(lengths), width), dtype=np.int64)
    values = [c.flatten() for c in column.chunks] if isinstance(column, pa.ChunkedArray) else [column.flatten()]
    out[np.arange(width) < lengths[:, None]] = np.concatenate([v.to_numpy(zero_copy_only=False) for v in values] or [[]])
    return out


def bit_planes(vectors: np.ndarray, n_planes: int) -> np.ndarray:
    """Bytes (row, plane, group) of two's-complement numbers; the last plane holds the signs."""
    bits = (vectors[:, None, :] >> np.arange(n_planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray, dtype: type) -> np.ndarray:
    """Table (group, subset, anchor): the sum of the anchor's components that the subset's bits name."""
    groups = anchors.reshape(len(anchors), -1, 8).astype(dtype)
    sums = np.zeros((groups.shape[1], 256, len(anchors)), dtype)
    for bit in range(8):
        half = 1 << bit
        sums[:, half:2 * half] = sums[:, :half] + groups[:, :, bit].T[:, None, :]
    return sums


def lookup_scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products (candidate, anchor) from subset sums and bit planes."""
    found = np.empty((len(planes), sums.shape[2]), sums.dtype)

    def plane(b: int) -> np.ndarray:
        total = sums[0][planes[:, b, 0]]
        for g in range(1, len(sums)):
            np.take(sums[g], planes[:, b, g], axis=0, out=found)
            total += found
        return total

    score = -plane(planes.shape[1] - 1)
    for b in range(planes.shape[1] - 2, -1, -1):
        score <<= 1
        score += plane(b)
    return score


def _pack(width: int, n_planes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            planes = bit_planes(_matrix(batch.column("vector"), width), n_planes).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array([p.tobytes() for p in planes], pa.binary())],
                                             ["vec_id", "label", "planes"])
    return run


def _best(rows: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The k best (anchor, slot, id, score) rows of each anchor and slot: highest score first, then smallest id."""
    order = np.lexsort((rows[2], -rows[3], rows[1], rows[0]))
    rows = [r[order] for r in rows]
    new = np.flatnonzero(np.r_[True, (np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)][:len(order)])
    first = np.repeat(new, np.diff(np.r_[new, len(order)]))
    return [r[np.arange(len(order)) - first < k] for r in rows]


def _match(width: int, n_planes: int, dtype: type, same_label: bool, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Score one block of anchors against one block of candidates, keeping the k best per anchor and score band."""
    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        result = []
        candidates = candidates.sort_by("vec_id")
        ids, labels = (candidates.column(c).to_numpy() for c in ("vec_id", "label"))
        planes = np.frombuffer(b"".join(candidates.column("planes").to_pylist()), np.uint8).reshape(len(ids), n_planes, -1)
        for start in range(0, anchors.num_rows if len(ids) else 0, ANCHOR_TILE):
            tile = anchors.slice(start, ANCHOR_TILE)
            own, own_label = (tile.column(c).to_numpy() for c in ("vec_id", "label"))
            sums = subset_sums(_matrix(tile.column("vector"), width), dtype)
            bands = tile.column("bands").to_pylist()
            slots = max(map(len, bands))
            bounds = np.array([[(b["least"], b["most"]) for b in held] + [(MOST, LEAST)] * (slots - len(held)) for held in bands],
                              dtype=np.int64).reshape(len(own), slots, 2)
            least, most = bounds[..., 0].copy(), bounds[..., 1]
            best = [np.zeros(0, np.int64)] * 4
            for at in range(0, len(ids), CANDIDATE_TILE):
                part = slice(at, at + CANDIDATE_TILE)
                scores = lookup_scores(sums, planes[part])
                fit = ((labels[part, None] == own_label) == same_label) & (ids[part, None] != own)
                found = [best]
                for slot in range(slots):
                    c, a = np.nonzero(fit & (scores >= least[:, slot]) & (scores <= most[:, slot]))
                    found.append([a, np.full(len(a), slot), ids[part][c], scores[c, a].astype(np.int64)])
                best = _best([np.concatenate(column) for column in zip(*found)], k)
                # Later candidates have larger ids, so they must beat the k-th score, not equal it.
                full = np.flatnonzero((best[0][k - 1:] == best[0][:len(best[0]) - k + 1]) & (best[1][k - 1:] == best[1][:len(best[1]) - k + 1])) + k - 1
                least[best[0][full], best[1][full]] = best[3][full] + 1
            result.append([own[best[0]], *best[1:]])
        columns = [np.concatenate(c) for c in zip(*result)] if result else [np.zeros(0, np.int64)] * 4
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], names=["anchor_id", "slot", "vec_id", "score"])
    return run


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5,
                        least_percent: int = 80) -> DataFrame:
    """The hardest negatives of each anchor's best positives.

    ``vectors`` holds vec_id, label and vector, an array of whole numbers;
    ``is_anchor`` is a condition on its columns. Of an anchor's other rows, those
    of its label with the ``n_positives`` highest inner products are its
    positives. Of the rows with other labels that score at most as much as a
    positive and at least ``least_percent`` percent of it, the ``n_negatives`` best
    are its negatives. Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. Rows with a null id, label, vector or component take no part.
    Of rows that share an id, the one with the smallest label, then vector, counts.
    A shorter vector counts as zero beyond its end. Scores must fit 64 bits. An
    empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False))
    rows = staged(vectors.where(usable).withColumn("anchor", F.coalesce(is_anchor, F.lit(False)))
                  .select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"),
                                                                          "anchor").alias("held"))
                  .groupBy("vec_id").agg(F.min("held").alias("held")).select("vec_id", "held.*"), "negative-vectors")
    count, n_anchors, width, low, high = rows.agg(
        F.count("*"), F.count_if("anchor"), F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    width = max(8, math.ceil((width or 0) / 8) * 8)
    largest = max(abs(low or 0), abs(high or 0))
    n_planes = largest.bit_length() + 1
    dtype = np.int32 if width * largest * largest < 2**31 else np.int64

    blocks = max(1, math.ceil(n_anchors / ANCHOR_BLOCK))
    # Small tables are cut finer, so that every core has a share.
    chunks = max(1, math.ceil(count / CANDIDATE_BLOCK), min(spark.sparkContext.defaultParallelism, math.ceil(count / CANDIDATE_TILE)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    number = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    packed = staged(rows.select("vec_id", "label", "vector").mapInArrow(_pack(width, n_planes), "vec_id long, label long, planes binary"), "negative-planes")
    candidates = packed.withColumn("chunk", number(chunks)).withColumn("block", every(blocks)).groupBy("block", "chunk")

    def match(anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
        placed = anchors.withColumn("block", number(blocks)).withColumn("chunk", every(chunks)).groupBy("block", "chunk")
        found = placed.cogroup(candidates).applyInArrow(_match(width, n_planes, dtype, same_label, k),
                                                        "anchor_id long, slot long, vec_id long, score long")
        order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    band = lambda least, most: F.struct(least.alias("least"), most.alias("most"))
    anchors = rows.where("anchor").select("vec_id", "label", "vector")
    positives = staged(match(anchors.withColumn("bands", F.array(band(F.lit(LEAST), F.lit(MOST)))), True, n_positives)
                       .select("anchor_id", (F.col("rank") - 1).cast("long").alias("slot"), F.col("vec_id").alias("positive_id"),
                               F.col("score").alias("positive_score")), "negative-positives")
    # A negative share of a negative score exceeds it, so the band of such a positive is empty.
    least = F.ceil(F.col("positive_score").cast("decimal(20,0)") * least_percent / 100).cast("long")
    bands = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("slot", band(least, F.col("positive_score")).alias("band")))).alias("held"))
    asked = anchors.join(bands.select("vec_id", F.col("held.band").alias("bands")), "vec_id")
    return (match(asked, False, n_negatives).join(positives, ["anchor_id", "slot"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
