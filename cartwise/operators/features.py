"""History features built from order lines.

All per-user and per-product features are rolled up from one aggregate per
(user, product) pair, so the interaction table is shuffled once on that key
and every later roll-up runs over the much smaller pair table. Partial
(map-side) aggregation keeps a hot product or hot user from landing whole in
one task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.expressions import clamp, safe_div
from cartwise.operators.catalog import distinct_products

# Constant economics the offline ranker code assumes for every product.
OFFLINE_PRICE, OFFLINE_MARGIN, OFFLINE_STOCK = 4.0, 1.5, 120
# Lines that one task deduplicates and sorts, at about 400 bytes of memory each.
LINES_PER_TASK = 1_000_000


def tasks_for(lines: DataFrame) -> int:
    """Partitions that hold no more than about ``LINES_PER_TASK`` of the lines each."""
    return max(lines.sparkSession.sparkContext.defaultParallelism, math.ceil(lines.count() / LINES_PER_TASK))


def held_by_order(lines: DataFrame) -> DataFrame:
    """The lines dealt by order id, in as many partitions as their number asks for.

    Lines compress so well that partitions sized by their shuffled bytes would
    hold too many rows for one task's memory.
    """
    return lines.repartition(tasks_for(lines), "order_id")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines with exact repeated rows counted once.

    Lines are hash-partitioned by order id first: the deduplication then runs
    inside those partitions without a second exchange, and a following join
    with the orders table on order id reuses the same partitioning, so the
    largest table is shuffled once for both steps.
    """
    return held_by_order(lines.select("order_id", "product_id", "add_to_cart_order", "reordered")).distinct()


def interactions(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct lines with their user and order number; lines of unknown orders drop out."""
    o = orders.select("order_id", "user_id", "order_number")
    return distinct_lines(lines).join(o, "order_id")


def join_catalog(bought: DataFrame, catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """``bought`` with the columns of each row's product; ``catalog`` has one row per product.

    A product in more than ``LINES_PER_TASK`` of the ``lines`` that ``bought`` comes
    from gets several copies of its catalog row, and its orders are dealt over them,
    so that no task has to take all purchases of a bestseller. There are fewer such
    products than tasks. Dealing the small catalog sets the number of partitions of
    a shuffled join, and costs little where the catalog is broadcast.
    """
    parts = tasks_for(lines)
    counts = lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    hot = [(r["product_id"], math.ceil(r["n"] / LINES_PER_TASK)) for r in counts.where(F.col("n") > LINES_PER_TASK).collect()]
    if not hot:
        return bought.join(catalog.repartition(parts, "product_id"), "product_id", "left")
    copies = F.broadcast(lines.sparkSession.createDataFrame(hot, "product_id long, _copies int"))
    n = F.coalesce("_copies", F.lit(1))
    dealt = bought.join(copies, "product_id", "left").withColumn("_copy", F.pmod(F.xxhash64("order_id"), n).cast("int"))
    copied = catalog.join(copies, "product_id", "left").withColumn("_copy", F.explode(F.sequence(F.lit(0), n - 1)))
    return dealt.drop("_copies").join(copied.drop("_copies").repartition(parts, "product_id", "_copy"), ["product_id", "_copy"], "left").drop("_copy")


def with_product_attributes(interactions_df: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    p = distinct_products(products.select("product_id", "aisle_id", "department_id", "margin"))
    return join_catalog(interactions_df, p, lines)


def clean_interactions(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Complete interaction rows: known order, known product with aisle and department."""
    joined = with_product_attributes(
        interactions(lines.where(F.col("product_id").isNotNull()), orders), products, lines)
    return (joined.dropna(subset=["product_id", "user_id", "order_number", "aisle_id", "department_id"])
            .select("order_id", "product_id", "add_to_cart_order", "reordered", "user_id",
                    "order_number", "aisle_id", "department_id", "margin"))


def user_profiles(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Mean known margin and number of lines with a known margin, per user."""
    joined = with_product_attributes(interactions(lines, orders), products, lines)
    return (joined.groupBy("user_id")
            .agg(F.avg("margin").alias("avg_margin_preference"),
                 F.count("margin").alias("total_purchases")))


def pair_stats(clean: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per (user, product): number of lines and latest order number.

    ``tasks`` deals the pairs over that many partitions. There are nearly as many
    pairs as lines, so a fixed number would hold more of them with every line.
    """
    if tasks:
        clean = clean.repartition(tasks, "user_id", "product_id")
    return (clean.groupBy("user_id", "product_id")
            .agg(F.count(F.lit(1)).alias("pair_count"),
                 F.max("order_number").alias("last_order")))


def user_stats(pairs: DataFrame) -> DataFrame:
    """Per user: line count and latest order number among the user's lines."""
    return (pairs.groupBy("user_id")
            .agg(F.sum("pair_count").alias("user_total"),
                 F.max("last_order").alias("user_max_order")))


def product_reorder_ratio(clean: DataFrame) -> DataFrame:
    return clean.groupBy("product_id").agg(F.avg(F.col("reordered").cast("double")).alias("reorder_ratio"))


def category_affinity_table(clean: DataFrame, category: str, tasks: int | None = None) -> DataFrame:
    """Share of each user's lines in each value of ``category``.

    The user total is a window over the already-aggregated (user, category)
    rows, so the window sorts at most one row per category per user. ``tasks``
    deals the users over that many partitions, for the counts and the totals.
    """
    if tasks:
        clean = clean.select("user_id", category).repartition(tasks, "user_id")
    counts = clean.groupBy("user_id", category).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("user_id"))
    return counts.select("user_id", category, (F.col("n") / total).alias("affinity"))


def department_affinity(clean: DataFrame, tasks: int | None = None) -> DataFrame:
    return category_affinity_table(clean, "department_id", tasks)


def aisle_affinity(clean: DataFrame, tasks: int | None = None) -> DataFrame:
    return category_affinity_table(clean, "aisle_id", tasks)


@dataclass
class FeatureStore:
    """The five history feature tables, keyed by typed ids."""

    pair_stats: DataFrame
    user_stats: DataFrame
    product_reorder_ratio: DataFrame
    department_affinity: DataFrame
    aisle_affinity: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "pair_stats": self.pair_stats,
            "user_stats": self.user_stats,
            "product_reorder_ratio": self.product_reorder_ratio,
            "department_affinity": self.department_affinity,
            "aisle_affinity": self.aisle_affinity,
        }


def load_feature_store(spark, path: str) -> FeatureStore:
    """Read the five feature tables written under ``path`` (one Parquet folder each)."""
    return FeatureStore(**{name: spark.read.parquet(f"{path}/{name}") for name in
                           ("pair_stats", "user_stats", "product_reorder_ratio", "department_affinity",
                            "aisle_affinity")})


def build_feature_store(clean: DataFrame, tasks: int | None = None) -> FeatureStore:
    pairs = pair_stats(clean, tasks)
    return FeatureStore(
        pair_stats=pairs,
        user_stats=user_stats(pairs),
        product_reorder_ratio=product_reorder_ratio(clean),
        department_affinity=department_affinity(clean, tasks),
        aisle_affinity=aisle_affinity(clean, tasks),
    )


def recency(user_max_order: F.Column, last_order: F.Column) -> F.Column:
    """``clamp(1 - (user_max_order - last_order) / max(user_max_order, 1), 0, 1)``."""
    raw = F.lit(1.0) - safe_div(user_max_order - last_order, F.greatest(user_max_order, F.lit(1)))
    return clamp(raw, 0.0, 1.0)


def candidate_history_features(candidates: DataFrame, store: FeatureStore, products: DataFrame) -> DataFrame:
    """Attach the five history features to (user_id, product_id) candidates.

    Missing values default to 0, except ``user_max_order`` which defaults to 1.
    Category affinity uses the catalog aisle and department of the candidate.
    """
    attrs = distinct_products(products.select("product_id", "aisle_id", "department_id"))
    df = (candidates
          .join(store.pair_stats, ["user_id", "product_id"], "left")
          .join(store.user_stats, "user_id", "left")
          .join(store.product_reorder_ratio, "product_id", "left")
          .join(attrs, "product_id", "left")
          .join(store.department_affinity.withColumnRenamed("affinity", "dept_affinity"),
                ["user_id", "department_id"], "left")
          .join(store.aisle_affinity.withColumnRenamed("affinity", "aisle_aff"),
                ["user_id", "aisle_id"], "left"))
    pair_count = F.coalesce(F.col("pair_count"), F.lit(0)).cast("double")
    user_total = F.coalesce(F.col("user_total"), F.lit(0)).cast("double")
    user_max = F.coalesce(F.col("user_max_order"), F.lit(1))
    last = F.coalesce(F.col("last_order"), F.lit(0))
    never_bought = F.col("pair_count").isNull()
    return (df
            .withColumn("user_product_frequency", pair_count)
            .withColumn("user_product_reorder_ratio", F.coalesce(F.col("reorder_ratio"), F.lit(0.0)))
            .withColumn("user_product_recency",
                        F.when(never_bought, F.lit(0.0)).otherwise(recency(user_max, last)))
            .withColumn("category_affinity",
                        (F.coalesce(F.col("dept_affinity"), F.lit(0.0))
                         + F.coalesce(F.col("aisle_aff"), F.lit(0.0))) / F.lit(2.0))
            .withColumn("user_item_share", safe_div(pair_count, user_total)))


def feature_store_pairs(store: FeatureStore, products: DataFrame) -> DataFrame:
    """Every bought (user, product) pair with its history features."""
    attrs = distinct_products(products.select("product_id", "aisle_id", "department_id"))
    df = (store.pair_stats
          .join(store.user_stats, "user_id")
          .join(store.product_reorder_ratio, "product_id", "left")
          .join(attrs, "product_id", "left")
          .join(store.department_affinity.withColumnRenamed("affinity", "dept_affinity"),
                ["user_id", "department_id"], "left")
          .join(store.aisle_affinity.withColumnRenamed("affinity", "aisle_aff"),
                ["user_id", "aisle_id"], "left"))
    return df.select(
        "user_id", "product_id", "pair_count", "last_order", "user_total", "user_max_order",
        F.coalesce(F.col("reorder_ratio"), F.lit(0.0)).alias("reorder_ratio"),
        recency(F.col("user_max_order"), F.col("last_order")).alias("recency"),
        safe_div(F.col("pair_count"), F.col("user_total")).alias("item_share"),
        ((F.coalesce(F.col("dept_affinity"), F.lit(0.0)) + F.coalesce(F.col("aisle_aff"), F.lit(0.0)))
         / F.lit(2.0)).alias("category_affinity"))


def purchased_sets(clean: DataFrame) -> DataFrame:
    """Ascending distinct products per user.

    Deduplicating by (user, product) first keeps the collected set per user
    bounded by the catalog size rather than by the user's line count.
    """
    pairs = clean.select("user_id", "product_id").distinct()
    return (pairs.groupBy("user_id")
            .agg(F.sort_array(F.collect_list("product_id")).alias("products"))
            .withColumn("n_products", F.size("products")))


def observed_products(clean: DataFrame) -> DataFrame:
    """Smallest aisle and department seen per purchased product, with constant economics."""
    return (clean.groupBy("product_id")
            .agg(F.min("aisle_id").alias("aisle_id"), F.min("department_id").alias("department_id"))
            .select("product_id", "aisle_id", "department_id",
                    F.lit(OFFLINE_PRICE).alias("price"), F.lit(OFFLINE_MARGIN).alias("margin"),
                    F.lit(OFFLINE_STOCK).alias("stock")))


def product_popularity(lines: DataFrame) -> DataFrame:
    """Products ranked by the number of distinct lines that contain them.

    The rank is a global row number over (count desc, product id), computed
    with range partitioning and per-partition offsets, so no single task
    sorts the whole product table.
    """
    from cartwise.operators.sampling import global_row_number
    counts = (distinct_lines(lines).where(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("n_lines")))
    numbered = global_row_number(counts, [F.desc("n_lines"), F.asc("product_id")], "_idx")
    return numbered.select("product_id", "n_lines", (F.col("_idx") + 1).cast("int").alias("popularity_rank"))


def user_top_items(pairs: DataFrame, k: int = 80) -> DataFrame:
    """Each user's k most bought products (ties by product id).

    ``row_number() <= k`` lets Spark apply a per-partition group limit before
    the window sort, so a user with a very long history costs O(k) per task.
    """
    w = Window.partitionBy("user_id").orderBy(F.desc("pair_count"), F.asc("product_id"))
    return (pairs.withColumn("item_rank", F.row_number().over(w))
            .where(F.col("item_rank") <= k)
            .select("user_id", F.col("item_rank").cast("int").alias("item_rank"), "product_id", "pair_count"))


def history_candidates(users: DataFrame, top_items: DataFrame, popular_ids: list[int], k: int = 80) -> DataFrame:
    """Own most-bought products first, then popular products not yet listed, up to k.

    ``popular_ids`` are the k most popular products in order (a list of at
    most k ids): a user with h history items can exclude at most h of them and
    needs only k - h, so the global top k always suffices.
    """
    hist = (top_items.join(users, "user_id", "left_semi")
            .select("user_id", F.col("item_rank").alias("retrieval_rank"), "product_id",
                    F.lit("history").alias("source")))
    n_hist = hist.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_hist"))
    popular = F.array(*[F.lit(int(p)).cast("long") for p in popular_ids]) if popular_ids \
        else F.array().cast("array<bigint>")
    offered = (users.select("user_id")
               .select("user_id", F.posexplode(popular).alias("pop_pos", "product_id"))
               .join(hist.select("user_id", "product_id"), ["user_id", "product_id"], "left_anti")
               .join(n_hist, "user_id", "left")
               .withColumn("n_hist", F.coalesce("n_hist", F.lit(0))))
    w = Window.partitionBy("user_id").orderBy("pop_pos")
    fill = (offered.withColumn("retrieval_rank", (F.col("n_hist") + F.row_number().over(w)).cast("int"))
            .where(F.col("retrieval_rank") <= k)
            .select("user_id", "retrieval_rank", "product_id", F.lit("popular").alias("source")))
    return hist.unionByName(fill)


def reorder_rate_by_department(clean: DataFrame, departments: DataFrame) -> DataFrame:
    """Volume, buyers, products and reorder share per department.

    Distinct users and products come from (department, user) and
    (department, product) pre-aggregates rather than a per-group set.
    """
    base = (clean.groupBy("department_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.avg(F.col("reordered").cast("double")).alias("reorder_rate")))
    users = (clean.select("department_id", "user_id").distinct()
             .groupBy("department_id").agg(F.count(F.lit(1)).alias("n_users")))
    prods = (clean.select("department_id", "product_id").distinct()
             .groupBy("department_id").agg(F.count(F.lit(1)).alias("n_products")))
    names = departments.select("department_id", "department").dropDuplicates(["department_id"])
    return (base.join(users, "department_id").join(prods, "department_id")
            .join(names, "department_id", "left")
            .select("department_id", "department", "n_lines", "n_users", "n_products", "reorder_rate"))
