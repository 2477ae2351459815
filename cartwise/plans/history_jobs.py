"""History jobs: interactions, profiles, the feature store and popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cartwise.operators import baskets, features, sampling
from cartwise.plans.common import DEFAULT_AS_OF, HISTORY_POOL, TOP_K, Inputs
from cartwise.session import new_work_dir
from cartwise.sources import sinks
from cartwise.sources.tables import read_basket_csv

PROFILE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("avg_margin_preference", T.DoubleType()),
    T.StructField("total_purchases", T.LongType()),
])


def clean_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).clean


def build_user_profiles(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                        out_dir: str | None = None, profile_table: str | None = None) -> DataFrame:
    """Profiles from prior history: written as headered CSV, then stored with ``last_active``.

    The stored table is upserted by user id: the new profiles replace rows of
    the same users in ``profile_table`` (when given), and the result is
    written as a new snapshot of the profile table.
    """
    out_dir = out_dir or new_work_dir(spark, "profiles")
    t = Inputs(spark, data_dir)
    profiles = features.user_profiles(t.prior, t.orders, t.products)
    csv_path = f"{out_dir}/user_profiles_csv"
    sinks.write_csv(profiles, csv_path)
    stamped = sinks.stamp(read_basket_csv(spark, csv_path, PROFILE_SCHEMA), "last_active", as_of)
    if profile_table:
        stamped = sinks.upsert_by_key(spark.read.parquet(profile_table), stamped, ["user_id"])
    path = sinks.write_snapshot(stamped, out_dir, "user_profiles")
    return spark.read.parquet(path)


def pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).store.pair_stats


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).store.user_stats


def product_reorder_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).store.product_reorder_ratio


def department_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).store.department_affinity


def aisle_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).store.aisle_affinity


def build_feature_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Persist the five feature tables and the id dictionaries; return pairs with features.

    The clean interactions are written once and every feature table is built
    from that written copy, so the joins of the raw inputs run a single time.
    """
    out_dir = out_dir or new_work_dir(spark, "feature-store")
    t = Inputs(spark, data_dir)
    clean_path = f"{out_dir}/clean_interactions"
    t.clean.write.mode("errorifexists").parquet(clean_path)
    clean = spark.read.parquet(clean_path)
    store = features.build_feature_store(clean, features.tasks_for(clean))
    for name, df in store.tables().items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    ids = sampling.user_and_product_index(t.orders, t.products)
    ids.write.mode("errorifexists").partitionBy("kind").parquet(f"{out_dir}/id_dictionary")
    saved = features.FeatureStore(**{name: spark.read.parquet(f"{out_dir}/{name}") for name in store.tables()})
    return features.feature_store_pairs(saved, t.products)


def purchased_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.purchased_sets(Inputs(spark, data_dir).clean)


def observed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.observed_products(Inputs(spark, data_dir).clean)


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).popularity


def user_top_items(spark: SparkSession, data_dir: str, k: int = HISTORY_POOL) -> DataFrame:
    return features.user_top_items(Inputs(spark, data_dir).store.pair_stats, k)


def reorder_rate_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return features.reorder_rate_by_department(t.clean, t.table("departments"))


def bought_together(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """For every product, the products most often in the same orders, for a "bought together" shelf."""
    return baskets.bought_together(Inputs(spark, data_dir).prior, k)


def replenishment_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat purchases per user and product, and whether the usual gap has passed again."""
    t = Inputs(spark, data_dir)
    return baskets.replenishment_due(t.prior, t.orders)
