"""Recommendations from purchase counts alone, by matrix factorisation.

The user-product matrix of purchase counts, with zeros where nothing was bought, is
approximated by its largest singular vectors. Unlike solvers that read a count as the
confidence in a yes-or-no preference, this keeps how often a product is bought, which
is what the next basket depends on most.

The decomposition works on dense product numbers; everything that leaves this module
is keyed by the tables' own ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.mllib.linalg import Vectors, VectorUDT
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.operators.retrieval import exact_top_k
from cartwise.operators.sampling import dense_index
from cartwise.schemas import EMBEDDING
from cartwise.sources.sinks import stage

FACTORS = 64
#: The product factors pass through the driver: 8 bytes for each of them and each product.
MOST_PRODUCTS = 2_000_000


def fit_factors(pairs: DataFrame, rank: int = FACTORS) -> tuple[DataFrame, DataFrame]:
    """Factors of users and products, learned from (user_id, product_id, pair_count).

    Returns (user_id, embedding) and (product_id, embedding), each with ``rank``
    values. Their dot product approximates how often the user bought the product.
    """
    spark = pairs.sparkSession
    index = stage(dense_index(pairs, "product_id", "product"), "factor-index").select(F.col("id").alias("product_id"), "idx")
    n = index.count()
    if n > MOST_PRODUCTS:
        raise ValueError(f"{n} products; at most {MOST_PRODUCTS} fit the driver")
    empty = lambda c: spark.createDataFrame([], T.StructType([T.StructField(c, T.LongType()), T.StructField("embedding", EMBEDDING)]))
    if n == 0:
        return empty("user_id"), empty("product_id")
    bought = F.sort_array(F.collect_list(F.struct(F.col("idx").cast("int").alias("idx"), F.col("pair_count").cast("double").alias("n"))))
    rows = stage(pairs.join(index, "product_id").groupBy("user_id").agg(bought.alias("bought"))
                 .select("user_id", F.col("bought.idx").alias("items"), F.col("bought.n").alias("counts")), "factor-rows")
    sparse = stage(spark.createDataFrame(rows.select("items", "counts").rdd.map(lambda r: (Vectors.sparse(n, r["items"], r["counts"]),)),
                                         T.StructType([T.StructField("counts", VectorUDT())])), "factor-vectors")
    # The solver passes over the rows many times, so they stay in memory, or on disk where that is short.
    sparse.persist()
    found = RowMatrix(sparse, 0, n).computeSVD(min(rank, n)).V.toArray()
    sparse.unpersist()
    factors = np.zeros((n, rank), np.float32)
    factors[:, :found.shape[1]] = found
    shared = spark.sparkContext.broadcast(factors)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [c.values.to_numpy() @ shared.value[i.values.to_numpy()] for i, c in zip(batch.column("items"), batch.column("counts"))]
            yield pa.RecordBatch.from_arrays([batch.column("user_id"), pa.array([v.astype(np.float32) for v in vectors], pa.list_(pa.float32()))],
                                             ["user_id", "embedding"])

    def own_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("product_id"), pa.array(list(shared.value[batch.column("idx").to_numpy()]), pa.list_(pa.float32()))],
                                             ["product_id", "embedding"])

    return (rows.mapInArrow(project, "user_id long, embedding array<float>"),
            index.mapInArrow(own_factors, "product_id long, embedding array<float>"))


def recommend_from_factors(users: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Every user's ``k`` products with the highest dot product of their factors."""
    return exact_top_k(users, products, k, "dot").select("user_id", F.col("retrieval_rank").alias("rank"), "product_id", "score")
