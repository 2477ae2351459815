"""Hot keys and approximate statistics."""


import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cartwise.operators import baskets, experiments, features, requests
from cartwise.plans import request_jobs


def test_approx_percentiles_within_rank_error(spark, sf001):
    got = request_jobs.approx_latency_percentiles(spark, sf001).collect()
    log = spark.read.parquet(f"{sf001}/request_log.parquet").select("path", "latency_ms").toPandas()
    for r in got:
        values = np.sort(log.loc[log["path"] == r.path, "latency_ms"].to_numpy())
        n = len(values)
        assert r.n_requests == n
        assert r.p50_ms <= r.p95_ms <= r.p99_ms
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_funnel_with_a_hot_user_matches_pandas(spark):
    # Made-up events for the test: user 1 holds a third of all rows.
    rng = np.random.default_rng(11)
    types = ["view", "click", "cart_add", "purchase"]
    rows = []
    for i in range(6000):
        user = 1 if i % 3 == 0 else int(rng.integers(2, 400))
        rows.append((user, types[int(rng.integers(0, 4))], ["control", "margin_boost"][user % 2],
                     float(round(rng.random() * 20, 2))))
    events = spark.createDataFrame(rows, "user_id bigint, event_type string, experiment_group string, revenue double")
    got = {r.experiment_group: r for r in experiments.experiment_results(events).collect()}
    pdf = pd.DataFrame(rows, columns=["user_id", "event_type", "experiment_group", "revenue"])
    for group, part in pdf.groupby("experiment_group"):
        r = got[group]
        counts = part["event_type"].value_counts()
        assert r.users == part["user_id"].nunique()
        assert (r.views, r.clicks, r.cart_adds, r.purchases) == tuple(int(counts.get(t, 0)) for t in types)
        assert r.revenue == round(float(part["revenue"].sum()), 2)


def test_exact_p99_with_a_hot_group(spark):
    rng = np.random.default_rng(5)
    values = np.round(rng.lognormal(3, 1, 20000), 3)
    rows = [("GET", "/hot" if i % 3 else f"/p{i % 7}", 200, float(v)) for i, v in enumerate(values)]
    log = spark.createDataFrame(rows, "method string, path string, status int, latency_ms double")
    got = {r.path: r.p99_ms for r in requests.latency_summary(log, ["method", "path", "status"]).collect()}
    pdf = pd.DataFrame(rows, columns=["method", "path", "status", "latency_ms"])
    for path, part in pdf.groupby("path"):
        assert abs(got[path] - float(np.percentile(part["latency_ms"], 99))) < 1e-9 * max(1.0, got[path])


def test_order_lines_are_dealt_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(features, "LINES_PER_TASK", 50)
    parts = spark.sparkContext.defaultParallelism + 3
    lines = spark.range(50 * parts).selectExpr("id div 4 as order_id", "id % 9 as product_id", "1 as add_to_cart_order", "0 as reordered")
    twice = lines.unionByName(lines.where("order_id = 1"))
    for dealt in (features.distinct_lines(twice), baskets.baskets(twice)):
        assert dealt.rdd.getNumPartitions() >= parts
        assert dealt.count() == 50 * parts


def test_purchases_of_a_bestseller_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(features, "LINES_PER_TASK", 50)
    lines = spark.createDataFrame([(o, p, 1, 0) for o in range(400) for p in (1, 2 + o)],
                                  "order_id bigint, product_id bigint, add_to_cart_order int, reordered int")
    orders = spark.createDataFrame([(o, o % 9, o) for o in range(400)], "order_id bigint, user_id bigint, order_number int")
    products = spark.createDataFrame([(p, p % 5, p % 3, 1.0) for p in range(1, 402)],
                                     "product_id bigint, aisle_id bigint, department_id bigint, margin double")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = features.clean_interactions(lines, orders, products).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    assert len(rows) == 800 and all(r.aisle_id == r.product_id % 5 for r in rows)
    tasks = [r.task for r in rows if r.product_id == 1]
    assert max(tasks.count(t) for t in set(tasks)) < 300


def test_catalog_join_gets_more_tasks_with_more_lines(spark, monkeypatch):
    monkeypatch.setattr(features, "LINES_PER_TASK", 50)
    lines = spark.range(2000).selectExpr("id as order_id", "id % 97 as product_id")
    catalog = spark.range(97).selectExpr("id as product_id", "id % 5 as aisle_id")
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold") if spark.conf.get(k, None)}
    try:
        for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"):
            spark.conf.set(name, "-1")
        joined = features.join_catalog(lines, catalog, lines)
        assert joined.rdd.getNumPartitions() >= 40
        assert joined.where("aisle_id = product_id % 5").count() == 2000
    finally:
        for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"):
            spark.conf.set(name, before[name]) if name in before else spark.conf.unset(name)


def test_pair_counts_are_dealt_over_the_given_tasks(spark):
    clean = spark.range(3000).selectExpr("id % 100 as user_id", "id % 70 as product_id", "id as order_number")
    pairs = features.pair_stats(clean, 40)
    assert pairs.rdd.getNumPartitions() == 40
    assert sorted(pairs.collect()) == sorted(features.pair_stats(clean).collect())


def test_affinity_counts_are_dealt_over_the_given_tasks(spark):
    clean = spark.range(3000).selectExpr("id % 100 as user_id", "id % 7 as aisle_id", "id % 3 as department_id")
    for table in (features.aisle_affinity, features.department_affinity):
        dealt = table(clean, 37)
        assert dealt.rdd.getNumPartitions() == 37
        assert dealt.exceptAll(table(clean)).isEmpty() and dealt.count() == table(clean).count()
