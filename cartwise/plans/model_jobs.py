"""Two-tower jobs: training, validation loss, user and product embeddings, cache refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.expressions import is_usable_vector
from cartwise.operators import catalog, evaluation, factors, ltr, ranking, retrieval, sampling, towers
from cartwise.plans import retrieval_jobs
from cartwise.plans.common import DEFAULT_AS_OF, HISTORY_POOL, SERVING_POOL, TOP_K, Inputs
from cartwise.session import new_work_dir
from cartwise.sources import sinks

_TRAINED: dict[tuple[str, str, int, int], tuple[towers.TowerModel, list[dict]]] = {}


def _product_index(t: Inputs) -> DataFrame:
    return (sampling.dense_index(catalog.distinct_products(t.products.select("product_id")), "product_id", "product")
            .select(F.col("id").alias("product_id"), F.col("idx").alias("product_idx")))


def fit(spark: SparkSession, data_dir: str, epochs: int = 3, seed: int = 42,
        out_dir: str | None = None) -> tuple[towers.TowerModel, list[dict]]:
    """Train the towers on an 80/20 split of tower pairs; report losses per epoch; save the weights.

    The fitted model is kept for the session so the embedding jobs reuse it.
    """
    key = (spark.sparkContext.applicationId, data_dir, epochs, seed)
    if key in _TRAINED:
        return _TRAINED[key]
    out_dir = out_dir or new_work_dir(spark, "two-tower-model")
    t = Inputs(spark, data_dir)
    pairs = sampling.encode_tower_pairs(t.prior, t.orders, t.products)
    split = sampling.train_validation_split(pairs, 0.8, seed)
    split.write.mode("errorifexists").parquet(f"{out_dir}/split")
    split = spark.read.parquet(f"{out_dir}/split")
    train_rows = sampling.in_batch_negatives(split.where(F.col("split") == "train"), 4096, seed)
    valid_rows = sampling.in_batch_negatives(split.where(F.col("split") == "validation"), 4096, seed + 7)
    valid_rows.write.mode("errorifexists").parquet(f"{out_dir}/validation_pairs")
    valid_rows = spark.read.parquet(f"{out_dir}/validation_pairs")
    report = []

    def log(epoch: int, train_loss: float, model: towers.TowerModel) -> None:
        users = towers.embed_users(valid_rows.select("user_id"), model)
        items = towers.embed(valid_rows.select(F.col("product_id").alias("product_idx")).distinct(), "product_idx",
                             model.item_embeddings, "product_idx", model.item_dense, model.seed, 2)
        loss = towers.validation_loss(valid_rows, users, items).first()
        report.append({"epoch": epoch + 1, "train_loss": train_loss, "validation_loss": loss["validation_loss"]})

    model, _ = towers.fit_two_tower(train_rows, epochs=epochs, min_steps=256, seed=seed, work_dir=f"{out_dir}/train",
                                    on_epoch=log)
    model.save(f"{out_dir}/weights")
    spark.createDataFrame(report, "epoch int, train_loss double, validation_loss double") \
        .coalesce(1).write.mode("errorifexists").json(f"{out_dir}/validation_report")
    _TRAINED[key] = (model, report)
    return model, report


def train_two_tower(spark: SparkSession, data_dir: str, epochs: int = 3) -> DataFrame:
    """User vectors for every user in the pairs and product vectors for every catalog product."""
    model, _ = fit(spark, data_dir, epochs)
    t = Inputs(spark, data_dir)
    bought = t.prior.where(F.col("product_id").isNotNull()).select("order_id").distinct()
    users = towers.embed_users(t.orders.join(bought, "order_id", "left_semi"), model)
    products = towers.embed_products(_product_index(t), model)
    return (users.select(F.lit("user").alias("entity"), F.col("user_id").alias("id"), "embedding")
            .unionByName(products.select(F.lit("product").alias("entity"), F.col("product_id").alias("id"),
                                         "embedding")))


def two_tower_validation_loss(spark: SparkSession, data_dir: str, epochs: int = 3) -> DataFrame:
    _, report = fit(spark, data_dir, epochs)
    return spark.createDataFrame(report, "epoch int, train_loss double, validation_loss double")


def embed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = fit(spark, data_dir)
    return towers.embed_users(Inputs(spark, data_dir).orders.select("user_id").where("user_id is not null"), model)


def publish_product_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the product tower over the catalog and upsert the vectors into a new catalog snapshot."""
    out_dir = out_dir or new_work_dir(spark, "catalog-tower-vectors")
    model, _ = fit(spark, data_dir)
    t = Inputs(spark, data_dir)
    vectors = towers.embed_products(_product_index(t), model)
    updated = catalog.attach_embeddings(catalog.distinct_products(t.products), vectors)
    path = sinks.write_snapshot(updated.select(*catalog.PRODUCT_COLUMNS, "embedding"), out_dir, "products")
    return spark.read.parquet(path)


def refresh_user_vectors(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, ttl_seconds: int = 600,
                         out_dir: str | None = None) -> DataFrame:
    """Keep fresh cached vectors; recompute missing or expired ones with the user tower; write the cache back."""
    out_dir = out_dir or new_work_dir(spark, "user-vector-cache")
    model, _ = fit(spark, data_dir)
    t = Inputs(spark, data_dir)
    ts = F.lit(as_of).cast("timestamp")
    users = t.orders.select("user_id").where("user_id is not null").distinct()
    cached = t.table("user_vectors")
    fresh = (cached.where(is_usable_vector("embedding", require_nonzero=False)
                          & (F.col("cached_at") <= ts)
                          & (ts < F.col("cached_at") + F.make_dt_interval(secs=F.lit(ttl_seconds))))
             .join(users, "user_id", "left_semi")
             .select("user_id", "embedding", "cached_at", F.lit("cache").alias("source")))
    stale = users.join(fresh.select("user_id"), "user_id", "left_anti")
    inferred = (towers.embed_users(stale, model)
                .select("user_id", "embedding", ts.alias("cached_at"), F.lit("model_inference").alias("source")))
    result = fresh.unionByName(inferred)
    path = sinks.write_snapshot(result, out_dir, "user_vectors")
    return spark.read.parquet(path)


# ---- learned ranker ----------------------------------------------------------------------------
# Every ranker is trained on the features of the candidates it is going to order.

def _with_target(features: DataFrame, t: Inputs) -> DataFrame:
    """Candidates of users with a held-out basket, marked by whether it holds the product."""
    bought = t.truth_lines.select("user_id", "product_id").distinct()
    return (features.join(bought.select("user_id").distinct(), "user_id", "left_semi")
            .join(bought.withColumn("target", F.lit(1)), ["user_id", "product_id"], "left")
            .withColumn("target", F.coalesce("target", F.lit(0))))


def train_ranker(spark: SparkSession, data_dir: str, n_trees: int = 250) -> DataFrame:
    """Ranker scores of the training candidates of every fifth user, whose baskets it did not see."""
    rows = retrieval_jobs.ranking_training_set(spark, data_dir)
    held_out = F.pmod("user_id", F.lit(5)) == 0
    model_dir = ltr.fit_lambdamart(rows.where(~held_out), ranking.FEATURE_ORDER, n_trees=n_trees)
    return ltr.score_candidates(rows.where(held_out), model_dir).select("user_id", "product_id", F.col("relevance").alias("score"))


def evaluate_ml_rerank_stage(spark: SparkSession, data_dir: str, n_trees: int = 250) -> DataFrame:
    """Metrics at 10 of the learned ranker reordering each held-out order's 80 history candidates.

    Two rankers are fitted, each on half of the users, and each orders the
    candidates of the other half, so that no basket judges a ranker that saw it.
    """
    t = Inputs(spark, data_dir)
    features = ranking.evaluation_candidate_features(t.history_candidates(), t.store, t.products, HISTORY_POOL)
    rows = sinks.stage(_with_target(features, t).withColumn("half", F.pmod(F.xxhash64("user_id"), F.lit(2))), "rerank-rows")
    scored = [ltr.score_candidates(rows.where(F.col("half") == half), ltr.fit_lambdamart(
        rows.where(F.col("half") != half), ranking.FEATURE_ORDER, n_trees=n_trees)) for half in (0, 1)]
    ranked = ranking.stage_top_k(scored[0].unionByName(scored[1]), "relevance", TOP_K)
    return (evaluation.summarize(evaluation.metrics_per_order(ranked, t.truth_lines, TOP_K), TOP_K)
            .select(F.lit("retrieval_plus_ml_rerank").alias("stage"), "n_orders", "precision_at_10",
                    "recall_at_10", "ndcg_at_10"))


def recommend_with_ranker(spark: SparkSession, data_dir: str, n_trees: int = 250, k: int = TOP_K) -> DataFrame:
    """Top-k for all users with a vector: ranker relevance blended with margin and stock under A/B weights."""
    t = Inputs(spark, data_dir)
    served = retrieval.knn_cosine(t.table("user_vectors"), t.products, t.table("product_vectors"), SERVING_POOL)
    features = sinks.stage(ranking.serving_candidate_features(served, t.store, t.products), "ranker-candidates")
    model_dir = ltr.fit_lambdamart(_with_target(features, t), ranking.FEATURE_ORDER, n_trees=n_trees)
    scored = ltr.score_candidates(features, model_dir).select("user_id", "product_id", "retrieval_rank", "relevance")
    return ranking.blend_and_rank(scored, t.products, F.col("relevance"), k)


def factor_recommendations(spark: SparkSession, data_dir: str, k: int = TOP_K, out_dir: str | None = None) -> DataFrame:
    """Every buyer's best products by factorised purchase counts; the factors are saved under the tables' own ids."""
    out_dir = out_dir or new_work_dir(spark, "purchase-factors")
    pairs = sinks.stage(Inputs(spark, data_dir).store.pair_stats, "factor-counts")
    users, products = (spark.read.parquet(sinks.write_snapshot(f, out_dir, n)) for f, n in zip(factors.fit_factors(pairs), ("users", "products")))
    return factors.recommend_from_factors(users, products, k)
