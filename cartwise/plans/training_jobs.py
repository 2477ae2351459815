"""Training-data jobs: dense ids, tower pairs, splits and negatives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import sampling
from cartwise.plans.common import Inputs


def dense_index(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return sampling.user_and_product_index(t.orders, t.products)


def tower_pairs(t: Inputs) -> DataFrame:
    return sampling.encode_tower_pairs(t.prior, t.orders, t.products)


def encode_tower_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tower_pairs(Inputs(spark, data_dir))


def train_validation_split(spark: SparkSession, data_dir: str, fraction: float = 0.8, seed: int = 42) -> DataFrame:
    pairs = tower_pairs(Inputs(spark, data_dir))
    return sampling.train_validation_split(pairs, fraction, seed).select("order_id", "product_id", "user_id", "split")


def in_batch_negatives(spark: SparkSession, data_dir: str, batch_size: int = 4096, seed: int = 42) -> DataFrame:
    pairs = tower_pairs(Inputs(spark, data_dir))
    return sampling.in_batch_negatives(pairs, batch_size, seed)
