"""Dense indexes, reproducible splits and in-batch negative sampling.

Global numbering uses range partitioning plus per-partition offsets rather
than a window without ``partitionBy`` (which would pull every row into one
task). Random choices come from ``xxhash64`` of the row key and a seed, so
the result does not depend on partitioning, retries or execution order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.operators.catalog import distinct_products
from cartwise.sources.sinks import stage


def global_row_number(df: DataFrame, order_cols: list, name: str = "row_idx",
                      num_partitions: int | None = None) -> DataFrame:
    """Number rows from 0 in the order of ``order_cols`` (which must be unique).

    Rows are range-partitioned and sorted within partitions; each row's index
    is its position in the partition plus the row count of all earlier
    partitions. Only the per-partition counts (one row per partition) are
    combined globally. The partitioned rows are written once before the counts
    are taken, so positions and offsets come from the same evaluation (range
    bounds are sampled and could differ between two evaluations).
    """
    sort_exprs = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *sort_exprs)
              .sortWithinPartitions(*sort_exprs)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    ranged = ranged.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33))
    ranged = stage(ranged, "row-number")
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos"))
            .drop("_part", "_pos", "_offset"))


def dense_index(ids: DataFrame, id_col: str, kind: str) -> DataFrame:
    """Dense 0-based index of distinct non-null ids, ascending by id."""
    distinct = ids.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()
    return (global_row_number(distinct, ["id"], "idx")
            .select(F.lit(kind).alias("kind"), "id", "idx"))


def user_and_product_index(orders: DataFrame, products: DataFrame) -> DataFrame:
    return dense_index(orders, "user_id", "user").unionByName(dense_index(products, "product_id", "product"))


def decode_ids(encoded: DataFrame, index: DataFrame, idx_col: str, id_col: str) -> DataFrame:
    """Replace dense indexes by the raw ids they stand for; an unknown index gives a null id."""
    ids = index.select(F.col("idx").alias(idx_col), F.col("id").alias(id_col))
    return encoded.join(ids, idx_col, "left").drop(idx_col)


def encode_tower_pairs(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each distinct prior line's raw user id with the product's dense catalog index.

    Products absent from the catalog share index 0 with the lowest catalog id.
    """
    from cartwise.operators.features import interactions, join_catalog
    idx = dense_index(distinct_products(products.select("product_id")), "product_id", "product")
    # Lines are deduplicated inside the order-id shuffle that the join with
    # orders reuses; the final distinct is clustered by order id as well.
    pairs = (interactions(lines.where(F.col("product_id").isNotNull()), orders)
             .select("order_id", "product_id", "user_id").distinct())
    return (join_catalog(pairs, idx.select(F.col("id").alias("product_id"), F.col("idx").alias("product_idx")), lines)
            .select("order_id", "product_id", "user_id",
                    F.coalesce(F.col("product_idx"), F.lit(0)).cast("long").alias("product_idx")))


def keyed_hash(seed: int, *cols) -> F.Column:
    """A 64-bit hash of the given key columns and a seed."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def train_validation_split(pairs: DataFrame, fraction: float = 0.8, seed: int = 42,
                           key_cols: tuple[str, ...] = ("order_id", "product_id")) -> DataFrame:
    """Label rows 'train' or 'validation', with exactly ``floor(fraction * n)`` train rows.

    Rows are ordered by a seeded hash of their key (ties broken by the key
    itself), numbered globally, and the first ``floor(fraction * n)`` are train.
    """
    hashed = pairs.withColumn("_h", keyed_hash(seed, *key_cols))
    numbered = global_row_number(hashed, ["_h", *key_cols], "_rank")
    n_train = int(fraction * numbered.count())
    return (numbered.withColumn("split", F.when(F.col("_rank") < n_train, F.lit("train"))
                                .otherwise(F.lit("validation")))
            .drop("_h", "_rank"))


def in_batch_negatives(pairs: DataFrame, batch_size: int = 4096, seed: int = 42,
                       user_col: str = "user_id", item_col: str = "product_idx",
                       key_cols: tuple[str, ...] = ("order_id", "product_id")) -> DataFrame:
    """Positive pairs plus one negative each, drawn by permuting items within a batch.

    Rows are shuffled by a seeded hash into batches of ``batch_size`` (the last
    may be shorter). Within a batch, each row's user is paired with the item
    of the row at the same position in a second, differently seeded order, so
    every batch's negative items are a permutation of its positive items.
    Accidental positives stay labelled 0.
    """
    hashed = pairs.withColumn("_h", keyed_hash(seed, *key_cols))
    numbered = global_row_number(hashed, ["_h", *key_cols], "_rank")
    # One shuffle collects each batch twice: in its own order and in the one that negatives are drawn in.
    row = F.struct("_rank", F.col(user_col).alias("user_id"), F.col(item_col).alias("product_id"))
    drawn = F.struct(keyed_hash(seed + 1, *key_cols).alias("_h2"), *key_cols, F.col(item_col).alias("_item"))
    batches = (numbered.groupBy(F.floor(F.col("_rank") / batch_size).cast("long").alias("batch_id"))
               .agg(F.sort_array(F.collect_list(row)).alias("own"), F.sort_array(F.collect_list(drawn)).alias("drawn")))
    both = batches.select("batch_id", F.explode(F.arrays_zip("own", "drawn")).alias("r"))
    return both.select("batch_id", F.col("r.own.user_id").alias("user_id"), F.explode(F.array(
        F.struct(F.col("r.own.product_id").alias("product_id"), F.lit(1).alias("label")),
        F.struct(F.col("r.drawn._item").alias("product_id"), F.lit(0).alias("label")))).alias("p")).select("batch_id", "user_id", "p.*")
