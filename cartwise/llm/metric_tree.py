"""Exact top-k inner-product search with a paged metric tree.

Vectors are routed to the nearest of about sqrt(n) pivots and cut into pages of
bounded size. A page stores its centre, its covering radius and each vector's
distance from the centre; a pivot stores the radius that covers its pages. For
a query, no vector in a ball scores more than the centre's score plus the
query's length times the radius. The search first visits the ball with the best
bound, which fixes a score to beat, then only the balls and vectors whose
stored distances still allow it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.common import staged
from cartwise.session import ship_package

PAGE_SIZE = 256
QUERY_BLOCK = 128
PAGE = "node int, page long, centre array<double>, radius double, ids array<long>, apart array<double>, vectors array<double>"


def _rows(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def _route(pivots: dict[int, tuple[np.ndarray, np.ndarray]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.array([len(v) for v in batch.column(1)])
            for dimension in np.unique(size):
                part = batch.filter(pa.array(size == dimension))
                vectors, (numbers, centres) = _rows(part.column(1)), pivots[int(dimension)]
                away = (vectors**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * vectors @ centres.T
                nearest = away.argmin(1)
                distance = np.sqrt(np.maximum(away[np.arange(len(away)), nearest], 0))
                yield pa.RecordBatch.from_arrays([pa.array(numbers[nearest].astype(np.int32)), pa.array(distance), *part.columns],
                                                 ["node", "distance", "vec_id", "vector"])
    return run


def _page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut rows that arrive by node and distance into pages."""
    for batch in batches:
        nodes = batch.column(0).to_numpy()
        edges = np.flatnonzero(np.diff(nodes, prepend=-1, append=-1))
        out = []
        for first, last in zip(edges, edges[1:]):
            for at in range(first, last, PAGE_SIZE):
                part = batch.slice(at, min(PAGE_SIZE, last - at))
                ids, vectors = part.column(2).to_numpy(), _rows(part.column(3))
                centre = vectors.mean(0)
                apart = np.sqrt(((vectors - centre)**2).sum(1))
                out.append({"node": int(nodes[first]), "page": int(ids[0]), "centre": centre, "radius": float(apart.max()),
                            "ids": ids, "apart": apart, "vectors": vectors.ravel()})
        yield pa.RecordBatch.from_pylist(out, pa.schema([
            ("node", pa.int32()), ("page", pa.int64()), ("centre", pa.list_(pa.float64())), ("radius", pa.float64()),
            ("ids", pa.list_(pa.int64())), ("apart", pa.list_(pa.float64())), ("vectors", pa.list_(pa.float64()))]))


def _visit(k: int):
    """Score query blocks against pages: rows (queries, their vectors, scores to beat, page) to the best k of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                get = lambda c: batch.column(batch.schema.get_field_index(c))[r]
                numpy = lambda c: get(c).values.to_numpy(zero_copy_only=False)
                queries, least, ids, apart, centre = (numpy(c) for c in ("queries", "least", "ids", "apart", "centre"))
                q, vectors = _rows(get("query_vectors").values), numpy("vectors").reshape(len(ids), -1)
                length, from_centre = np.sqrt((q**2).sum(1)), q @ centre
                slack = 1e-9 * (1 + np.abs(least) + np.abs(from_centre) + length * (1 + get("radius").as_py()))
                able = np.flatnonzero(from_centre + length * get("radius").as_py() + slack >= least)
                found = [[], [], []]
                for a in able:
                    near = np.flatnonzero(from_centre[a] + length[a] * apart + slack[a] >= least[a])
                    near = near[ids[near] != queries[a]]
                    scores = np.rint(vectors[near] @ q[a]).astype(np.int64)
                    best = np.lexsort((ids[near], -scores))[:k]
                    best = best[scores[best] >= least[a]]
                    for column, value in zip(found, (np.full(len(best), queries[a]), ids[near][best], scores[best])):
                        column.append(value)
                if able.size:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in found], ["query_id", "vec_id", "score"])
    return run


def _bounds(nodes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]], first_only: bool):
    """The nodes each query must visit: the one with the best bound, or all others that can beat its score."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visits = []
            for vector, least, done in zip(*(batch.column(k) for k in (1, 2, 3))):
                q = vector.values.to_numpy(zero_copy_only=False)
                numbers, centres, radii = nodes[len(q)]
                bound = centres @ q + np.sqrt(q @ q) * radii
                bound += 1e-9 * (1 + np.abs(bound))
                visits.append(numbers[[bound.argmax()]] if first_only else numbers[(bound >= least.as_py()) & (numbers != done.as_py())])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(visits, pa.list_(pa.int32()))],
                                             ["query_id", "vector", "least", "done", "visits"])
    return run


def _search(queries: DataFrame, pages: DataFrame, nodes: dict, k: int, first_only: bool) -> tuple[DataFrame, DataFrame]:
    planned = staged(queries.mapInArrow(_bounds(nodes, first_only),
                                        "query_id long, vector array<double>, least double, done int, visits array<int>"), "search-plan")
    each = planned.select("query_id", "vector", "least", F.explode("visits").alias("node"))
    block = F.floor(F.row_number().over(Window.partitionBy("node").orderBy("query_id")) / QUERY_BLOCK)
    blocks = each.withColumn("block", block).groupBy("node", "block").agg(
        F.collect_list(F.struct("query_id", "vector", "least")).alias("held")).select(
        "node", F.col("held.query_id").alias("queries"), F.col("held.vector").alias("query_vectors"), F.col("held.least").alias("least"))
    # A query's vector is repeated for every node it visits, which Spark's size estimate leaves out: it would broadcast the blocks.
    return planned, blocks.hint("merge").join(pages, "node").mapInArrow(_visit(k), "query_id long, vec_id long, score long")


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` largest inner products of each query with all other vectors.

    Vectors hold whole numbers as doubles, so scores are exact. Returns query_id,
    rank, vec_id, score; ties go to the smaller vec_id. Vectors that are null,
    empty or hold a null, NaN or infinite component take no part, a vector is
    only compared with those of its length, and repeated rows count once.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = lambda df: df.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector")).where(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0) & whole).distinct()
    stored = staged(usable(vectors), "search-vectors")
    sizes = {r[0]: r[1] for r in stored.groupBy(F.size("vector")).count().collect()}
    pivots, start = {}, 0
    for dimension, count in sorted(sizes.items()):  # about sqrt(n) pivots in all
        chosen = (stored.where(F.size("vector") == dimension).orderBy(F.xxhash64("vec_id"), "vec_id")
                  .limit(int(np.ceil(np.sqrt(count) / 4))).select("vector").distinct().collect())
        pivots[dimension] = (np.arange(start, start + len(chosen)), np.array([r[0] for r in chosen]))
        start += len(chosen)
    result = "query_id long, rank int, vec_id long, score long"
    if not pivots:
        return spark.createDataFrame([], result)
    routed = stored.mapInArrow(_route(pivots), "node int, distance double, vec_id long, vector array<double>")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pages = staged(routed.repartitionByRange(parts, "node", "distance", "vec_id").sortWithinPartitions("node", "distance", "vec_id")
                   .mapInArrow(_page, PAGE), "search-pages")
    away = F.sqrt(F.aggregate(F.zip_with("centre", "pivot", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
    centres = spark.createDataFrame([(int(n), [float(x) for x in c]) for numbers, rows in pivots.values() for n, c in zip(numbers, rows)],
                                    "node int, pivot array<double>")
    radii = {r[0]: r[1] for r in pages.select("node", "centre", "radius").join(centres, "node")
             .groupBy("node").agg(F.max(away + F.col("radius"))).collect()}
    nodes = {}
    for dimension, (numbers, rows) in pivots.items():
        used = np.array([n in radii for n in numbers])
        nodes[dimension] = (numbers[used].astype(np.int32), rows[used], np.array([radii[n] for n in numbers[used]]))

    asked = usable(queries).where(F.size("vector").isin(list(nodes))).dropDuplicates(["vec_id"]) \
        .select(F.col("vec_id").alias("query_id"), "vector", F.lit(float("-inf")).alias("least"), F.lit(-1).alias("done"))
    planned, found = _search(asked, pages, nodes, k, True)
    first = staged(found, "search-first")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    beat = first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("beat"))
    again = planned.join(beat, "query_id", "left").select("query_id", "vector", F.coalesce("beat", "least").alias("least"), F.col("visits")[0].alias("done"))
    rest = _search(again, pages, nodes, k, False)[1]
    return (first.unionByName(rest).distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
