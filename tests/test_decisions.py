"""Baskets, lift, model parity and factor recommendations on small rows and whole tables."""

import os

import pytest
from pyspark.sql import functions as F

from cartwise.operators import baskets, decisions, factors, parity
from cartwise.plans import model_jobs
from cartwise.plans.common import Inputs

EVENT = "experiment_group string, user_id long, product_id long, event_type string, revenue double, margin double, arrived_at timestamp"


def test_a_product_in_every_basket_and_a_huge_basket_count_in_full(spark):
    lines = spark.range(400).select((F.col("id") % 40).alias("order_id"), (F.col("id") % 37 + 2).alias("product_id"))
    everywhere = spark.range(40).select(F.col("id").alias("order_id"), F.lit(1).cast("long").alias("product_id"))
    huge = spark.range(600).select(F.lit(99).cast("long").alias("order_id"), (F.col("id") + 1).alias("product_id"))
    rows = lines.union(everywhere).union(everywhere).union(huge)
    held = {}
    for order, product in rows.collect():
        held.setdefault(product, set()).add(order)
    got = {}
    for r in baskets.bought_together(rows).collect():
        got.setdefault(r.product_id, []).append((r.partner_rank, r.partner_id, r.n_both, r.similarity))
    for product in (1, 2, 38, 600):
        scored = sorted(((-len(held[product] & o) / len(held[product] | o), p) for p, o in held.items() if p != product and held[product] & o))[:10]
        assert sorted(got[product]) == [(i + 1, p, len(held[product] & held[p]), -s) for i, (s, p) in enumerate(scored)]


def test_lift_example(spark):
    import datetime as dt
    at = dt.datetime(2026, 3, 3)
    rows = [("control", 1, 1, "purchase", 10.0, 2.0, at), ("control", 2, 1, "view", 0.0, 9.0, at), ("margin_boost", 1, 1, "purchase", 30.0, 4.0, at),
            ("margin_boost", 1, 1, "purchase", 30.0, 4.0, at), ("margin_boost", 3, 1, "purchase", 40.0, 6.0, at)]
    got = {r.metric: r for r in decisions.experiment_lift(spark.createDataFrame(rows, EVENT)).collect()}
    revenue = got["revenue"]  # units of control: 10 and 0, of margin_boost: 60 and 40
    assert (revenue.n_control, revenue.n_boost, revenue.mean_control, revenue.mean_boost, revenue.lift) == (2, 2, 5.0, 50.0, 45.0)
    assert revenue.standard_error == pytest.approx((50 / 2 + 200 / 2) ** 0.5) and revenue.significant is True
    assert got["margin"].mean_control == 1.0 and got["conversion"].lift == 0.5 and got["conversion"].significant is False
    few = decisions.experiment_lift(spark.createDataFrame(rows[:3], EVENT).where("user_id = 1")).collect()
    assert [(r.n_control, r.n_boost, r.standard_error, r.ci_low, r.significant) for r in few] == [(1, 1, None, None, None)] * 3
    none = decisions.experiment_lift(spark.createDataFrame([], EVENT)).collect()
    assert [(r.n_control, r.mean_control, r.lift) for r in none] == [(0, None, None)] * 3


def test_a_vector_table_equals_itself(spark, sf001):
    t = Inputs(spark, sf001)
    vectors, items = t.table("user_vectors"), t.table("product_vectors").where(F.size("embedding") == 64)
    same = parity.vector_parity(vectors, vectors).first()
    assert (same.n_only_first, same.n_only_second, same.mae, same.max_abs_error) == (0, 0, 0.0, 0.0) and same.n_both > 0
    items = items.where(F.exists("embedding", lambda x: x != 0))
    assert tuple(parity.retrieval_parity(vectors, vectors, items).first()) == (1.0, 1.0)
    assert tuple(parity.vector_parity(vectors.limit(0), vectors.limit(0)).first()) == (0, 0, 0, None, None)


def test_factors_beat_the_most_popular_products(spark, sf001, tmp_path):
    t = Inputs(spark, sf001)
    got = model_jobs.factor_recommendations(spark, sf001, out_dir=str(tmp_path)).cache()
    users = t.store.pair_stats.select("user_id").distinct()
    assert got.count() == got.select("user_id", "product_id").distinct().count() == 10 * users.count()
    truth = t.truth_lines.select("user_id", "product_id").distinct().join(users, "user_id", "left_semi").cache()
    popular = users.crossJoin(t.popularity.where("popularity_rank <= 10").select("product_id"))

    def recall(listed):
        found = truth.join(listed.select("user_id", "product_id", F.lit(1).alias("hit")), ["user_id", "product_id"], "left")
        return found.groupBy("user_id").agg((F.count("hit") / F.count(F.lit(1))).alias("r")).agg(F.avg("r")).first()[0]

    assert recall(got) > recall(popular) + 0.03
    saved = spark.read.parquet(os.path.join(str(tmp_path), "products"))
    assert saved.join(t.store.pair_stats, "product_id", "left_semi").count() == saved.count() > 0


def test_factors_of_tiny_and_empty_tables(spark):
    pairs = spark.createDataFrame([(2**40, 2**41, 3), (2**40, 7, 1), (5, 7, 2)], "user_id long, product_id long, pair_count long")
    rows = factors.recommend_from_factors(*factors.fit_factors(pairs)).collect()
    assert {(r.user_id, r.rank): r.product_id for r in rows} == {(2**40, 1): 2**41, (2**40, 2): 7, (5, 1): 7, (5, 2): 2**41}
    assert factors.fit_factors(pairs.limit(0))[0].count() == 0
