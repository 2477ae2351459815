"""How far two models differ: in their vectors, and in what those vectors retrieve."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.operators.retrieval import exact_top_k, usable_vectors
from cartwise.schemas import EMBEDDING_DIM


def vector_parity(first: DataFrame, second: DataFrame, id_col: str = "user_id") -> DataFrame:
    """One row: ids with a usable vector in both tables or only one, mean and largest absolute difference.

    The errors cover all values of the vectors that both tables hold, position by position.
    """
    a = usable_vectors(first, id_col).withColumnRenamed("embedding", "_a")
    b = usable_vectors(second, id_col).withColumnRenamed("embedding", "_b")
    apart = F.zip_with("_a", "_b", lambda x, y: F.abs(x.cast("double") - y.cast("double")))
    rows = a.join(b, id_col, "full_outer").select(
        F.col("_a").isNotNull().alias("in_a"), F.col("_b").isNotNull().alias("in_b"),
        F.aggregate(apart, F.lit(0.0), lambda s, x: s + x).alias("total"), F.array_max(apart).alias("largest"))
    both = F.col("in_a") & F.col("in_b")
    return rows.agg(F.count_if(both).alias("n_both"), F.count_if(~F.col("in_b")).alias("n_only_first"), F.count_if(~F.col("in_a")).alias("n_only_second"),
                    (F.avg("total") / EMBEDDING_DIM).alias("mae"), F.max("largest").alias("max_abs_error"))


def retrieval_parity(first: DataFrame, second: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """One row: for users of both tables, the mean share of common products in their k nearest, and how many agree on the nearest."""
    ids = usable_vectors(first, "user_id").join(usable_vectors(second, "user_id").select("user_id"), "user_id", "left_semi").select("user_id")
    found = lambda vectors: exact_top_k(usable_vectors(vectors, "user_id").join(ids, "user_id", "left_semi"), items, k).select(
        "user_id", "product_id", "retrieval_rank")
    a, b = found(first), found(second).withColumnRenamed("retrieval_rank", "other_rank")
    per_user = a.join(b, ["user_id", "product_id"], "left").groupBy("user_id").agg(
        (F.count("other_rank") / F.count(F.lit(1))).alias("common"), F.max((F.col("retrieval_rank") == 1) & F.col("other_rank").eqNullSafe(1)).cast("double").alias("same"))
    return per_user.agg(F.avg("common").alias("mean_overlap"), F.avg("same").alias("same_first_share"))
