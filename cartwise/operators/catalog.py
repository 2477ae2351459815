"""Catalog operators: economics, constraint checks, vector upserts and markdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.expressions import round_half_even

PRODUCT_COLUMNS = ["product_id", "product_name", "aisle_id", "department_id", "price", "margin", "stock"]

# Ranges of the simulated economics: price 5.00-50.00, margin 10%-30% of price, stock 50-500.
PRICE_CENTS_MIN, PRICE_CENTS_SPAN = 500, 4501
MARGIN_BP_MIN, MARGIN_BP_SPAN = 1000, 2001
STOCK_MIN, STOCK_SPAN = 50, 451

# Markdown rule: 5% off when stock is strictly above 100, with an assumed (not modelled) 8.2% uplift.
MARKDOWN_THRESHOLD = 100
MARKDOWN_DISCOUNT = 0.05
MARKDOWN_UPLIFT_PERCENT = 8.2


def distinct_products(products: DataFrame) -> DataFrame:
    """One row per product id; repeated product rows are exact copies."""
    return products.dropDuplicates(["product_id"])


def _keyed_draw(key: F.Column, multiplier: int, span: int, seed: int) -> F.Column:
    """A deterministic pseudo-random integer in ``[0, span)`` from the key and seed.

    Reducing the key first keeps the arithmetic inside 64 bits for any id.
    """
    return F.pmod(F.pmod(key, F.lit(span)) * F.lit(multiplier) + F.lit(seed), F.lit(span))


def fill_economics(products: DataFrame, seed: int = 42) -> DataFrame:
    """Keep supplied price, margin and stock; fill gaps from the product id and seed."""
    pid = F.col("product_id")
    filled_price = (F.lit(PRICE_CENTS_MIN) + _keyed_draw(pid, 7919, PRICE_CENTS_SPAN, seed)) / F.lit(100.0)
    margin_fraction = (F.lit(MARGIN_BP_MIN) + _keyed_draw(pid, 104729, MARGIN_BP_SPAN, seed)) / F.lit(10000.0)
    filled_stock = (F.lit(STOCK_MIN) + _keyed_draw(pid, 1299709, STOCK_SPAN, seed)).cast("int")
    return (products
            .withColumn("price", F.coalesce(F.col("price"), filled_price))
            .withColumn("margin", F.coalesce(F.col("margin"),
                                             round_half_even(F.col("price") * margin_fraction, 2)))
            .withColumn("stock", F.coalesce(F.col("stock"), filled_stock)))


def enrich_catalog(products: DataFrame, seed: int = 42) -> DataFrame:
    """One row per product with price, margin and stock always present."""
    return fill_economics(distinct_products(products.select(*PRODUCT_COLUMNS)), seed)


def catalog_violations(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Constraint violations of a catalog load, one row per (check, table, key).

    ``products`` are the raw rows (enriched row by row, not deduplicated), so
    exact repeats count as duplicate keys.
    """
    def as_key(c: str) -> F.Column:
        return F.col(c).cast("string").alias("key_value")

    def duplicates(df: DataFrame, table: str, key: str) -> DataFrame:
        return (df.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1")
                .select(F.lit("duplicate_key").alias("check"), F.lit(table).alias("table_name"),
                        as_key(key), F.col("count").alias("n_rows")))

    def flagged(df: DataFrame, cond: F.Column, check: str, table: str, key: str) -> DataFrame:
        return (df.where(cond).groupBy(as_key(key)).count()
                .select(F.lit(check).alias("check"), F.lit(table).alias("table_name"),
                        "key_value", F.col("count").alias("n_rows")))

    p = products.select("product_id", "aisle_id", "department_id", "price", "margin")
    a = aisles.select("aisle_id", "aisle")
    d = departments.select("department_id", "department")
    known_aisles = a.select("aisle_id").where("aisle_id is not null").distinct()
    known_depts = d.select("department_id").where("department_id is not null").distinct()

    missing_aisle = p.where(F.col("aisle_id").isNotNull()).join(known_aisles, "aisle_id", "left_anti")
    missing_dept = p.where(F.col("department_id").isNotNull()).join(known_depts, "department_id", "left_anti")
    parts = [
        duplicates(p, "products", "product_id"),
        duplicates(a, "aisles", "aisle_id"),
        duplicates(d, "departments", "department_id"),
        flagged(missing_aisle, F.lit(True), "missing_aisle", "products", "product_id"),
        flagged(missing_dept, F.lit(True), "missing_department", "products", "product_id"),
        flagged(p, F.col("product_id").isNull() | F.col("price").isNull() | F.col("margin").isNull(),
                "not_null", "products", "product_id"),
        flagged(a, F.col("aisle_id").isNull() | F.col("aisle").isNull(), "not_null", "aisles", "aisle_id"),
        flagged(d, F.col("department_id").isNull() | F.col("department").isNull(),
                "not_null", "departments", "department_id"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def attach_embeddings(catalog: DataFrame, vectors: DataFrame, dim: int = 64) -> DataFrame:
    """Upsert vectors into the catalog's ``embedding`` column by product id.

    A new vector wins only if it is non-null with exactly ``dim`` values;
    otherwise the previous embedding stays. Ids absent from the catalog add
    nothing (left join from the catalog side).
    """
    if "embedding" not in catalog.columns:
        catalog = catalog.withColumn("embedding", F.lit(None).cast("array<float>"))
    fresh = (vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") == dim))
             .select("product_id", F.col("embedding").alias("new_embedding")))
    return (catalog.join(fresh, "product_id", "left")
            .withColumn("embedding", F.coalesce("new_embedding", "embedding"))
            .drop("new_embedding"))


def markdown_prices(products: DataFrame, threshold: int = MARKDOWN_THRESHOLD,
                    discount: float = MARKDOWN_DISCOUNT,
                    uplift_percent: float = MARKDOWN_UPLIFT_PERCENT) -> DataFrame:
    """Recommended price per product with a known price and stock.

    ``expected_revenue_uplift_percent`` is an assumed constant, not a demand model.
    """
    base = (distinct_products(products.select("product_id", "price", "stock"))
            .where(F.col("price").isNotNull() & F.col("stock").isNotNull()))
    disc = F.when(F.col("stock") > threshold, F.lit(discount)).otherwise(F.lit(0.0))
    return (base
            .withColumn("discount", disc)
            .select("product_id",
                    F.col("price").alias("base_price"),
                    F.col("stock").alias("inventory_level"),
                    round_half_even(F.col("price") * (F.lit(1.0) - F.col("discount")), 2)
                    .alias("recommended_price"),
                    F.when(F.col("discount") > 0, F.lit(uplift_percent)).otherwise(F.lit(0.0))
                    .alias("expected_revenue_uplift_percent"),
                    (F.col("discount") > 0).alias("is_marked_down")))


def markdown_summary_by_department(products: DataFrame, departments: DataFrame) -> DataFrame:
    """Discounted products per department and the list-price value given up at current stock."""
    depts = distinct_products(products.select("product_id", "department_id"))
    marked = markdown_prices(products).join(depts, "product_id")
    value = F.when(F.col("is_marked_down"),
                   (F.col("base_price") - F.col("recommended_price")) * F.col("inventory_level"))
    agg = (marked.groupBy("department_id")
           .agg(F.count(F.lit(1)).alias("n_products"),
                F.count(F.when(F.col("is_marked_down"), 1)).alias("n_marked_down"),
                F.coalesce(F.sum(value), F.lit(0.0)).alias("markdown_value")))
    names = departments.select("department_id", "department").dropDuplicates(["department_id"])
    return (agg.join(names, "department_id", "left")
            .select("department_id", "department", "n_products", "n_marked_down", "markdown_value"))
