"""A saved index of product vectors that grows with the catalog and is searched without building it again.

The index folder holds the k-means cells, one Parquet folder per delivery of
products with their cells, a small sample of users, and how many products a search
has to look at. That depth is measured again on the sample after each delivery.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import retrieval
from cartwise.sources.sinks import stage, write_json_records, write_snapshot

INDEXED = "product_id bigint, embedding array<float>, cell int"
DEPTH = "n_products long, depth long, k int, target_recall double"
SAMPLE_USERS = 256


def build_index(items: DataFrame, users: DataFrame, path: str, k: int = 100, target_recall: float = 0.95) -> None:
    """Save an index of ``items`` (product_id, embedding) in the new folder ``path``.

    There are about sqrt(n) cells. Searches are made deep enough for ``target_recall``
    of the ``k`` nearest products, as measured on a sample of ``users``.
    """
    feats = stage(retrieval.cell_features(items), "index-items")
    n_items = feats.count()
    if not n_items:
        raise ValueError("an index needs at least one product to form its cells")
    model = retrieval.fit_cells(feats, max(1, round(math.sqrt(n_items))))
    model.save(f"{path}/cells")
    users.select("user_id", "embedding").orderBy(F.xxhash64("user_id"), "user_id").limit(SAMPLE_USERS).write.parquet(f"{path}/users")
    write_snapshot(retrieval.cells_of(model, feats), path, "products")
    _measure_depth(items.sparkSession, path, model, k, target_recall)


def _measure_depth(spark: SparkSession, path: str, model: KMeansModel, k: int, target_recall: float) -> None:
    held, users = indexed_products(spark, path), spark.read.parquet(f"{path}/users")
    centers, sizes = retrieval.centers_and_sizes(model, held)
    depth = retrieval.calibrate_probe(users, held, centers, sizes, k, target_recall, SAMPLE_USERS)
    write_snapshot(spark.createDataFrame([(int(sizes.sum()), depth, k, target_recall)], DEPTH), path, "depth", fmt="json")


def _depth(spark: SparkSession, path: str) -> Row:
    """The depth measured on the largest catalog."""
    return (spark.read.schema(DEPTH).option("recursiveFileLookup", True).json(f"{path}/depth")
            .orderBy(F.desc("n_products"), F.desc("depth")).first())


def indexed_products(spark: SparkSession, path: str) -> DataFrame:
    """All products of a saved index with their cells."""
    return spark.read.schema(INDEXED).option("recursiveFileLookup", True).parquet(f"{path}/products")


def add_products(items: DataFrame, path: str) -> None:
    """Put new products into the cells of a saved index. Products that it holds already stay as they are."""
    spark = items.sparkSession
    new = items.join(indexed_products(spark, path).select("product_id"), "product_id", "left_anti")
    model = KMeansModel.load(f"{path}/cells")
    write_snapshot(retrieval.cells_of(model, retrieval.cell_features(new)), path, "products")
    built = _depth(spark, path)
    _measure_depth(spark, path, model, built.k, built.target_recall)


def search_index(users: DataFrame, path: str, k: int = 100, scored: Observation | None = None) -> DataFrame:
    """Approximate k nearest products by cosine distance for every user (user_id, embedding).

    ``scored`` observes the number of ``pairs`` whose distance is computed.
    """
    spark = users.sparkSession
    held = indexed_products(spark, path)
    centers, sizes = retrieval.centers_and_sizes(KMeansModel.load(f"{path}/cells"), held)
    return retrieval.search_cells(users, held, centers, sizes, k, _depth(spark, path).depth, scored=scored)


def search_and_report(users: DataFrame, path: str, out_dir: str, k: int = 100) -> DataFrame:
    """Search a saved index, write every user's products to ``out_dir`` and, beside them, the share of pairs scored."""
    spark, scored = users.sparkSession, Observation()
    found = write_snapshot(search_index(users, path, k, scored), out_dir, "candidates")
    pairs = users.count() * indexed_products(spark, path).count()
    report = [(scored.get["pairs"] or 0, pairs)]
    write_json_records(spark.createDataFrame(report, "pairs_scored bigint, pairs bigint")
                       .withColumn("scored_share", F.try_divide("pairs_scored", "pairs")), f"{out_dir}/search_report")
    return spark.read.parquet(found)
