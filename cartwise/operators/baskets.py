"""What is bought together, and what is due to be bought again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.operators.features import held_by_order


def baskets(lines: DataFrame) -> DataFrame:
    """Distinct (order, product) pairs, held by order."""
    return held_by_order(lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id")).distinct()


def bought_together(lines: DataFrame, k: int = 10) -> DataFrame:
    """For every product, the ``k`` products whose orders overlap most with its own.

    Similarity is the number of orders with both, divided by those with either. Each
    unordered pair is counted once per order and summed up before the shuffle by pair,
    so a product in nearly every basket spreads over as many keys as it has partners.
    The self-join reads both sides from one exchange, and Spark splits an order that is
    far larger than the rest.
    """
    held = baskets(lines)
    first, second = held.select("order_id", F.col("product_id").alias("a")), held.select("order_id", F.col("product_id").alias("b"))
    both = first.join(second, "order_id").where(F.col("a") < F.col("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_both"))
    sizes = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    counted = (both.join(sizes.select(F.col("product_id").alias("a"), F.col("n").alias("n_a")), "a")
               .join(sizes.select(F.col("product_id").alias("b"), F.col("n").alias("n_b")), "b"))
    scored = counted.select("a", "b", "n_both", (F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))).alias("similarity"))
    side = lambda product, partner: F.struct(F.col(product).alias("product_id"), F.col(partner).alias("partner_id"))
    pairs = scored.select(F.explode(F.array(side("a", "b"), side("b", "a"))).alias("pair"), "n_both", "similarity").select("pair.*", "n_both", "similarity")
    order = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "partner_id")
    return (pairs.withColumn("partner_rank", F.row_number().over(order)).where(F.col("partner_rank") <= k)
            .select("product_id", "partner_rank", "partner_id", "n_both", "similarity"))


def purchase_calendar(orders: DataFrame) -> DataFrame:
    """Each order's day, counted from the user's first order, and the day of the user's latest one."""
    user = Window.partitionBy("user_id")
    day = F.sum(F.coalesce("days_since_prior_order", F.lit(0.0))).over(user.orderBy("order_number"))
    return orders.select("order_id", "user_id", day.alias("day")).withColumn("last_day", F.max("day").over(user))


def replenishment_due(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """The usual days between a user's purchases of a product, and whether that time has passed again.

    Covers products bought in at least two orders. "Now" is the day of the user's
    latest order of any kind.
    """
    bought = baskets(lines).join(purchase_calendar(orders), "order_id")
    repeated = (bought.groupBy("user_id", "product_id")
                .agg(F.count(F.lit(1)).alias("n_orders"), F.min("day").alias("first"), F.max("day").alias("latest"), F.max("last_day").alias("last_day"))
                .where(F.col("n_orders") >= 2))
    gap, since = (F.col("latest") - F.col("first")) / (F.col("n_orders") - 1), F.col("last_day") - F.col("latest")
    return repeated.select("user_id", "product_id", "n_orders", gap.alias("avg_gap_days"), since.alias("days_since_last"), (since >= gap).alias("is_due"))
