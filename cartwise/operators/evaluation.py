"""Offline ranking metrics: precision, recall and NDCG at k.

Predictions and truth stay in long form. Hits come from an equi-join on
(user, product), so no per-order list is ever materialised, and per-order
metrics are one aggregation keyed by order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.expressions import idcg_at_k, rank_discount, safe_div


def ground_truth_lines(holdout_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct (order, user, product) of the held-out baskets; orders without a user drop out."""
    return (holdout_lines.where(F.col("product_id").isNotNull())
            .select("order_id", "product_id").distinct()
            .join(orders.select("order_id", "user_id"), "order_id"))


def ground_truth_baskets(truth_lines: DataFrame) -> DataFrame:
    """One row per held-out order with its ascending product array."""
    return (truth_lines.groupBy("order_id", "user_id")
            .agg(F.sort_array(F.collect_list("product_id")).alias("products"))
            .withColumn("n_items", F.size("products")))


def order_sizes(truth_lines: DataFrame) -> DataFrame:
    return truth_lines.groupBy("order_id", "user_id").agg(F.count(F.lit(1)).alias("n_items"))


def metrics_per_order(predictions: DataFrame, truth_lines: DataFrame, k: int = 10,
                      rank_col: str = "rank", stage_col: str | None = None,
                      stages: list[str] | None = None) -> DataFrame:
    """Per held-out order: hits, precision, recall and NDCG at k.

    ``predictions`` has ``user_id``, ``product_id`` and a 1-based rank column;
    rows beyond rank k are ignored. Precision divides by k even when fewer
    than k are predicted. With ``stage_col``, several ranked lists (one per
    name in ``stages``) are scored at once and every order appears per stage.
    """
    keys = [stage_col] if stage_col else []
    top = (predictions.where(F.col(rank_col) <= k)
           .select(*keys, "user_id", "product_id", F.col(rank_col).alias("_rank")))
    hits = (truth_lines.select("order_id", "user_id", "product_id")
            .join(top, ["user_id", "product_id"])
            .groupBy(*keys, "order_id")
            .agg(F.count(F.lit(1)).alias("hits"), F.sum(rank_discount("_rank")).alias("dcg")))
    sizes = order_sizes(truth_lines)
    if stage_col:
        sizes = sizes.withColumn(stage_col, F.explode(F.array(*[F.lit(s) for s in stages or []])))
    per_order = sizes.join(hits, [*keys, "order_id"], "left")
    hits_col = F.coalesce(F.col("hits"), F.lit(0)).cast("int")
    return per_order.select(
        *keys, "order_id", "user_id", hits_col.alias("hits"),
        (hits_col / F.lit(float(k))).alias(f"precision_at_{k}"),
        safe_div(hits_col, F.col("n_items")).alias(f"recall_at_{k}"),
        safe_div(F.coalesce(F.col("dcg"), F.lit(0.0)), idcg_at_k(F.col("n_items"), k)).alias(f"ndcg_at_{k}"))


def summarize(per_order: DataFrame, k: int = 10, key_cols: tuple[str, ...] = ()) -> DataFrame:
    """Unweighted means over orders (0 when there are none)."""
    aggs = [F.count(F.lit(1)).alias("n_orders")] + [
        F.coalesce(F.avg(f"{m}_at_{k}"), F.lit(0.0)).alias(f"{m}_at_{k}") for m in ("precision", "recall", "ndcg")]
    return per_order.groupBy(*key_cols).agg(*aggs)


def pool_recall(pool: DataFrame, truth_lines: DataFrame) -> DataFrame:
    """Per held-out order, how many basket products the candidate pool contains."""
    hits = (truth_lines.join(pool.select("user_id", "product_id").distinct(), ["user_id", "product_id"])
            .groupBy("order_id").agg(F.count(F.lit(1)).alias("pool_hits")))
    per_order = order_sizes(truth_lines).join(hits, "order_id", "left").fillna(0, ["pool_hits"])
    return per_order.withColumn("recall", F.col("pool_hits") / F.col("n_items"))
