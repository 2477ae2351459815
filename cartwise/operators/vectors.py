"""Vector-table audits and 8-bit quantisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.expressions import dot, is_usable_vector
from cartwise.operators.catalog import distinct_products
from cartwise.schemas import EMBEDDING_DIM


def quantization_params(vectors: DataFrame) -> DataFrame:
    """One row: lo, hi, scale and zero point over all valid vectors.

    Only per-vector min/max reach the final (single-row) aggregate, with
    partial aggregation on every partition.
    """
    valid = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") == EMBEDDING_DIM))
    agg = valid.agg(F.min(F.array_min("embedding")).cast("double").alias("_lo"),
                    F.max(F.array_max("embedding")).cast("double").alias("_hi"))
    lo = F.least(F.coalesce("_lo", F.lit(0.0)), F.lit(0.0))
    hi = F.greatest(F.coalesce("_hi", F.lit(0.0)), F.lit(0.0))
    scale = F.when(hi > lo, (hi - lo) / F.lit(255.0)).otherwise(F.lit(1.0))
    zero = F.least(F.greatest(F.bround(-lo / scale, 0), F.lit(0.0)), F.lit(255.0)).cast("int")
    return agg.select(lo.alias("lo"), hi.alias("hi"), scale.alias("scale"), zero.alias("zero_point"))


def quantize_vectors(vectors: DataFrame) -> DataFrame:
    """Unsigned 8-bit codes with one scale and zero point for the whole table.

    ``code = clamp(round_half_even(v / scale) + zero_point, 0, 255)``. The
    global parameters are one aggregated row, read once and applied as literals.
    """
    params = quantization_params(vectors).first()
    scale, zero_point = float(params["scale"]), int(params["zero_point"])
    valid = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") == EMBEDDING_DIM))
    codes = F.transform("embedding", lambda v: F.least(F.greatest(
        F.bround(v.cast("double") / F.lit(scale), 0) + F.lit(zero_point), F.lit(0.0)), F.lit(255.0)).cast("int"))
    return valid.select("product_id", codes.alias("codes"), F.lit(scale).alias("scale"),
                        F.lit(zero_point).alias("zero_point"))


def dequantize(codes: F.Column, scale: F.Column, zero_point: F.Column) -> F.Column:
    return F.transform(codes, lambda c: (c - zero_point).cast("double") * scale)


def quantization_error(vectors: DataFrame) -> DataFrame:
    """Mean and max absolute error between original and dequantized values."""
    q = quantize_vectors(vectors)
    orig = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") == EMBEDDING_DIM))
    joined = orig.select("product_id", "embedding").join(q, "product_id")
    errs = F.zip_with("embedding", dequantize(F.col("codes"), F.col("scale"), F.col("zero_point")),
                      lambda a, b: F.abs(a.cast("double") - b))
    per_vec = joined.select(F.aggregate(errs, F.lit(0.0), lambda acc, x: acc + x).alias("_sum"),
                            F.array_max(errs).alias("_max"))
    return per_vec.agg(F.count(F.lit(1)).alias("n_vectors"),
                       (F.sum("_sum") / (F.count(F.lit(1)) * F.lit(EMBEDDING_DIM))).alias("mae"),
                       F.max("_max").alias("max_abs_error"))


def _coverage(entity: str, ids: DataFrame, vectors: DataFrame, id_col: str) -> DataFrame:
    """Entity and vector counts from one full outer join on id and one aggregate."""
    ent = (ids.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()
           .withColumn("_entity", F.lit(True)))
    vec = (vectors.select(F.col(id_col).alias("id"), is_usable_vector("embedding").alias("_ok"))
           .groupBy("id").agg(F.count(F.lit(1)).alias("_rows"), F.count(F.when(F.col("_ok"), 1)).alias("_valid")))
    joined = ent.join(vec, "id", "full_outer")
    is_entity = F.coalesce(F.col("_entity"), F.lit(False))
    rows = F.coalesce(F.col("_rows"), F.lit(0))
    valid = F.coalesce(F.col("_valid"), F.lit(0))
    return joined.agg(
        F.count(F.when(is_entity, 1)).alias("n_entities"),
        F.max(F.when(is_entity, F.col("id"))).alias("max_id"),
        F.coalesce(F.sum(rows), F.lit(0)).cast("long").alias("n_vectors"),
        F.coalesce(F.sum(valid), F.lit(0)).cast("long").alias("n_valid"),
        F.count(F.when(is_entity & (valid == 0), 1)).alias("n_missing"),
        F.coalesce(F.sum(F.when(~is_entity, rows)), F.lit(0)).cast("long").alias("n_orphan"),
    ).select(F.lit(entity).alias("entity"), "n_entities", "max_id", "n_vectors", "n_valid",
             "n_missing", "n_orphan", (F.col("n_missing") == 0).alias("covered"))


def embedding_coverage(products: DataFrame, product_vectors: DataFrame, orders: DataFrame,
                       user_vectors: DataFrame) -> DataFrame:
    return (_coverage("product", distinct_products(products.select("product_id")), product_vectors, "product_id")
            .unionByName(_coverage("user", orders.select("user_id"), user_vectors, "user_id")))


def vector_freshness(users: DataFrame, cached: DataFrame, as_of: str, ttl_seconds: int = 600) -> DataFrame:
    """Per user: fresh, expired, unusable or missing cache state, counted per state."""
    ts = F.lit(as_of).cast("timestamp")
    ids = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    c = cached.select("user_id", "embedding", "cached_at")
    joined = ids.join(c, "user_id", "left")
    usable = is_usable_vector("embedding")
    fresh = (F.col("cached_at") <= ts) & (ts < F.col("cached_at") + F.make_dt_interval(secs=F.lit(ttl_seconds)))
    state = (F.when(F.col("cached_at").isNull(), "missing")
             .when(~usable, "unusable")
             .when(fresh, "fresh")
             .otherwise("expired"))
    counts = joined.groupBy(state.alias("state")).agg(F.count(F.lit(1)).alias("n"))
    all_states = users.sparkSession.createDataFrame([(s,) for s in ("fresh", "expired", "unusable", "missing")],
                                                    "state string")
    return (all_states.join(counts, "state", "left")
            .select("state", F.coalesce("n", F.lit(0)).cast("long").alias("n_users")))


def score_pairs(pairs: DataFrame, user_vectors: DataFrame, product_vectors: DataFrame) -> DataFrame:
    """Dot-product logit for (user_id, product_id) pairs; null when a vector is missing or unusable."""
    u = user_vectors.where(is_usable_vector("embedding")).select("user_id", F.col("embedding").alias("_u"))
    p = product_vectors.where(is_usable_vector("embedding")).select("product_id", F.col("embedding").alias("_p"))
    return (pairs.join(u, "user_id", "left").join(p, "product_id", "left")
            .select("user_id", "product_id",
                    F.when(F.col("_u").isNotNull() & F.col("_p").isNotNull(), dot("_u", "_p")).alias("logit")))
