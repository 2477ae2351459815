"""Explicit schemas of every input and stored table.

Reading with a fixed schema (instead of inference) keeps types stable across
files and lets the Parquet reader prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import types as T

EMBEDDING_DIM = 64

EMBEDDING = T.ArrayType(T.FloatType())

DEPARTMENTS = T.StructType([
    T.StructField("department_id", T.IntegerType()),
    T.StructField("department", T.StringType()),
])

AISLES = T.StructType([
    T.StructField("aisle_id", T.IntegerType()),
    T.StructField("aisle", T.StringType()),
])

GROCERY_PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("aisle_id", T.IntegerType()),
    T.StructField("department_id", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("margin", T.DoubleType()),
    T.StructField("stock", T.IntegerType()),
])

PRODUCT_VECTORS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("embedding", EMBEDDING),
])

BASKET_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("eval_set", T.StringType()),
    T.StructField("order_number", T.IntegerType()),
    T.StructField("order_dow", T.IntegerType()),
    T.StructField("order_hour_of_day", T.IntegerType()),
    T.StructField("days_since_prior_order", T.DoubleType()),
])

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("add_to_cart_order", T.IntegerType()),
    T.StructField("reordered", T.IntegerType()),
])

USER_VECTORS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("embedding", EMBEDDING),
    T.StructField("cached_at", T.TimestampType()),
])

# What the 8-bit model returns for users.
INT8_USER_VECTORS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("embedding", EMBEDDING),
])

# One delivered CSV file per row.
CATALOG_EXPORTS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

GROUP_ASSIGNMENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("experiment_id", T.StringType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("assigned_at", T.TimestampType()),
])

RAW_EVENTS = T.StructType([
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("file_seq", T.IntegerType()),
])

REQUEST_LOG = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("client_ip", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("backend", T.StringType()),
])

# Event log row after validation (batch and streaming share it).
EVENTS = T.StructType([
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("file_seq", T.IntegerType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("experiment_group", T.StringType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("margin", T.DoubleType()),
    T.StructField("reject_reason", T.StringType()),
])

TABLES: dict[str, T.StructType] = {
    "departments": DEPARTMENTS,
    "aisles": AISLES,
    "grocery_products": GROCERY_PRODUCTS,
    "product_vectors": PRODUCT_VECTORS,
    "basket_orders": BASKET_ORDERS,
    "prior_lines": ORDER_LINES,
    "train_lines": ORDER_LINES,
    "user_vectors": USER_VECTORS,
    "int8_user_vectors": INT8_USER_VECTORS,
    "catalog_exports": CATALOG_EXPORTS,
    "group_assignments": GROUP_ASSIGNMENTS,
    "raw_events": RAW_EVENTS,
    "request_log": REQUEST_LOG,
}
