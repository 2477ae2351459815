"""Shared inputs and parameters of the batch jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import evaluation, features
from cartwise.sources.tables import read_table

# Time at which sticky assignments and cached vectors are resolved by default.
DEFAULT_AS_OF = "2026-03-16 00:00:00"
# Start of hour 0 of the hourly event drop files.
EVENT_FEED_EPOCH = "2026-03-02 00:00:00"
HISTORY_POOL = 80
SERVING_POOL = 100
TRAINING_POOL = 200
TOP_K = 10


class Inputs:
    """Lazily built inputs shared by the jobs of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def products(self) -> DataFrame:
        return self.table("grocery_products")

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("basket_orders")

    @cached_property
    def prior(self) -> DataFrame:
        return self.table("prior_lines")

    @cached_property
    def holdout(self) -> DataFrame:
        return self.table("train_lines")

    @cached_property
    def clean(self) -> DataFrame:
        return features.clean_interactions(self.prior, self.orders, self.products)

    @cached_property
    def store(self) -> features.FeatureStore:
        return features.build_feature_store(self.clean, features.tasks_for(self.prior))

    @cached_property
    def truth_lines(self) -> DataFrame:
        return evaluation.ground_truth_lines(self.holdout, self.orders)

    @cached_property
    def popularity(self) -> DataFrame:
        return features.product_popularity(self.prior)

    def top_popular_ids(self, k: int) -> list[int]:
        """The k most popular product ids in rank order (a bounded collect of k rows)."""
        rows = (self.popularity.where(F.col("popularity_rank") <= k)
                .orderBy("popularity_rank").select("product_id").collect())
        return [r["product_id"] for r in rows]

    @cached_property
    def evaluation_users(self) -> DataFrame:
        return self.truth_lines.select("user_id").distinct()

    def history_candidates(self, k: int = HISTORY_POOL) -> DataFrame:
        top_items = features.user_top_items(self.store.pair_stats, k)
        return features.history_candidates(self.evaluation_users, top_items, self.top_popular_ids(k), k)
