"""Worked examples with hand-derived expected values, on small rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cartwise.functions.expressions import idcg_at_k, normalize_token, round_half_even
from cartwise.operators import catalog, evaluation, experiments, features, requests


def _products(spark):
    rows = [(10, "a", 1, 1, 4.0, 1.0, 100), (11, "b", 2, 1, 4.0, 2.0, 100),
            (12, "c", 3, 2, 4.0, 4.0, 100), (13, "d", 1, 1, 4.0, 3.0, 100)]
    return spark.createDataFrame(rows, "product_id bigint, product_name string, aisle_id int, department_id int, "
                                       "price double, margin double, stock int")


def test_history_features_example(spark):
    orders = spark.createDataFrame([(1, 1, "prior", 1, 0, 0, None), (2, 1, "prior", 2, 0, 0, 1.0)],
                                   "order_id bigint, user_id bigint, eval_set string, order_number int, "
                                   "order_dow int, order_hour_of_day int, days_since_prior_order double")
    lines = spark.createDataFrame([(1, 10, 1, 0), (1, 11, 2, 0), (2, 10, 1, 1), (2, 12, 2, 0),
                                   (2, 12, 2, 0)],  # an exact repeat counts once
                                  "order_id bigint, product_id bigint, add_to_cart_order int, reordered int")
    products = _products(spark)
    clean = features.clean_interactions(lines, orders, products)
    store = features.build_feature_store(clean)
    cands = spark.createDataFrame([(1, 1, p) for p in (10, 11, 12, 13)] + [(99, 1, 10)],
                                  "user_id bigint, retrieval_rank int, product_id bigint")
    got = {(r.user_id, r.product_id): r for r in
           features.candidate_history_features(cands, store, products).collect()}
    expected = {10: (2, 0.5, 1.0, 0.625, 0.5), 11: (1, 0.0, 0.5, 0.5, 0.25),
                12: (1, 0.0, 1.0, 0.25, 0.25), 13: (0, 0.0, 0.0, 0.625, 0.0)}
    for pid, (freq, ratio, rec, aff, share) in expected.items():
        r = got[(1, pid)]
        assert r.user_product_frequency == freq
        assert r.user_product_reorder_ratio == pytest.approx(ratio)
        assert r.user_product_recency == pytest.approx(rec)
        assert r.category_affinity == pytest.approx(aff)
        assert r.user_item_share == pytest.approx(share)
    unknown = got[(99, 10)]
    assert (unknown.user_product_frequency, unknown.user_product_recency, unknown.category_affinity,
            unknown.user_item_share) == (0, 0.0, 0.0, 0.0)
    assert unknown.user_product_reorder_ratio == pytest.approx(0.5)
    profile = features.user_profiles(lines, orders, products).collect()[0]
    assert profile.total_purchases == 4 and profile.avg_margin_preference == pytest.approx(2.0)
    affinity = features.department_affinity(clean).groupBy("user_id").agg(F.sum("affinity").alias("s")).collect()
    assert all(r.s == pytest.approx(1.0) for r in affinity)


def test_markdown_example(spark):
    products = spark.createDataFrame([(1, 49.99, 150), (2, 49.99, 101), (3, 49.99, 100), (4, None, 500),
                                      (5, 10.0, None)], "product_id bigint, price double, stock int")
    got = {r.product_id: r for r in catalog.markdown_prices(products).collect()}
    assert set(got) == {1, 2, 3}
    assert [got[i].recommended_price for i in (1, 2, 3)] == [47.49, 47.49, 49.99]
    assert [got[i].expected_revenue_uplift_percent for i in (1, 2, 3)] == [8.2, 8.2, 0.0]
    assert [got[i].is_marked_down for i in (1, 2, 3)] == [True, True, False]


def test_round_half_even_matches_python(spark):
    prices = [c / 100 for c in range(500, 5001)]
    df = spark.createDataFrame([(p,) for p in prices], "p double")
    got = [r.r for r in df.select(round_half_even(F.col("p") * 0.95, 2).alias("r")).collect()]
    assert got == [round(p * 0.95, 2) for p in prices]


def test_assign_groups_example(spark):
    users = spark.createDataFrame([(0,), (1001,), (-3,)], "user_id bigint")
    got = {r.user_id: r for r in experiments.assign_groups(users).collect()}
    assert [got[u].group_name for u in (0, 1001, -3)] == ["control", "margin_boost", "margin_boost"]
    assert got[1001].variant_label == "B (Margin Boost)" and got[0].variant_label == "A (Control)"
    assert (got[0].w_relevance, got[0].w_margin, got[0].w_inventory) == (0.92, 0.05, 0.03)


def test_normalize_token_strips_unicode_space(spark):
    df = spark.createDataFrame([(" Click ",), ("\tVIEW\n",), ("refund",), (" view　",)], "s string")
    assert [r.t for r in df.select(normalize_token("s").alias("t")).collect()] == ["click", "view", "refund", "view"]


def _raw(spark, payloads):
    ts = dt.datetime(2026, 3, 2, 1, 0, 0)
    return spark.createDataFrame([(ts, p, 0) for p in payloads], "arrived_at timestamp, payload string, file_seq int")


def test_validate_events_rules(spark):
    # Payloads made up for the test, covering each rejection rule and the accepted spellings.
    payloads = [
        '{"user_id": 7, "product_id": 3, "event_type": " Click ", "experiment_group": "CONTROL"}',
        '{"user_id": "8", "product_id": "-4", "event_type": "\\tVIEW\\n", "experiment_group": "margin_boost", '
        '"revenue": 2.5, "margin": 1, "context": {"revenue": "x"}}',
        '{"user_id": 7, "product_id": 3, "event_type": "refund", "experiment_group": "control"}',
        '{"user_id": 7, "product_id": 3, "event_type": "view", "experiment_group": "treatment"}',
        '{"user_id": "u7", "product_id": 3, "event_type": "view", "experiment_group": "control"}',
        '{"user_id": 7, "product_id": 3.5, "event_type": "view", "experiment_group": "control"}',
        '{"user_id": 7, "product_id": 3, "event_type": "view", "experiment_group": "control", "revenue": null}',
        '{"user_id": 7, "product_id": 3, "event_type": "view", "experiment_group": "control", "margin": "1.0"}',
        '{"user_id": 7, "product_id": 3, "event_ty',
        '[1, 2]',
        '{"user_id": 99999999999999999999, "product_id": 3, "event_type": "view", "experiment_group": "control"}',
        '{"product_id": 3, "event_type": "view", "experiment_group": "control"}',
        '{"user_id": 7, "product_id": 3, "event_type": 5, "experiment_group": "control"}',
        '{"user_id": 12.0, "product_id": 3, "event_type": "view", "experiment_group": "control"}',
    ]
    rows = experiments.validate_events(_raw(spark, payloads)).collect()
    reasons = [r.reject_reason for r in rows]
    assert reasons == [None, None, "bad_event_type", "bad_group", "bad_user_id", "bad_product_id",
                       "bad_revenue", "bad_margin", "bad_json", "bad_json", "bad_user_id", "bad_user_id",
                       "bad_event_type", "bad_user_id"]
    first, second = rows[0], rows[1]
    assert (first.user_id, first.product_id, first.event_type, first.experiment_group) == (7, 3, "click", "control")
    assert (first.revenue, first.margin) == (0.0, 0.0)
    assert (second.user_id, second.product_id, second.event_type, second.revenue, second.margin) == \
        (8, -4, "view", 2.5, 1.0)
    assert all(r.user_id is None and r.event_type is None for r in rows[2:])


def test_experiment_results_zero_denominators(spark):
    events = spark.createDataFrame([(1, "purchase", "control", 5.0), (1, "purchase", "control", 5.0)],
                                   "user_id bigint, event_type string, experiment_group string, revenue double")
    r = experiments.experiment_results(events).first()
    assert (r.ctr_percent, r.click_to_cart_percent, r.view_to_purchase_percent) == (0.0, 0.0, 0.0)
    assert r.conversion_rate == 2.0 and r.revenue == 10.0 and r.users == 1


def test_history_candidates_example(spark):
    users = spark.createDataFrame([(1,), (2,)], "user_id bigint")
    top = spark.createDataFrame([(1, 1, 10, 5), (1, 2, 11, 3)], "user_id bigint, item_rank int, product_id bigint, "
                                                                "pair_count bigint")
    got = features.history_candidates(users, top, [12, 10, 13, 14], k=4).collect()
    lists = {}
    for r in sorted(got, key=lambda r: (r.user_id, r.retrieval_rank)):
        lists.setdefault(r.user_id, []).append((r.product_id, r.source))
    assert lists[1] == [(10, "history"), (11, "history"), (12, "popular"), (13, "popular")]
    assert lists[2] == [(12, "popular"), (10, "popular"), (13, "popular"), (14, "popular")]


def test_ranking_metrics_example(spark):
    preds = spark.createDataFrame([(1, p, i + 1) for i, p in enumerate([1, 2, 3, 4])],
                                  "user_id bigint, product_id bigint, rank int")
    truth = spark.createDataFrame([(100, 1, p) for p in (2, 4, 9)] + [(200, 2, 5)],
                                  "order_id bigint, user_id bigint, product_id bigint")
    got = {r.order_id: r for r in evaluation.metrics_per_order(preds, truth, 10).collect()}
    r = got[100]
    assert r.hits == 2 and r.precision_at_10 == pytest.approx(0.2)
    assert r.recall_at_10 == pytest.approx(2 / 3)
    assert r.ndcg_at_10 == pytest.approx(0.498189, abs=1e-6)
    assert (got[200].hits, got[200].ndcg_at_10) == (0, 0.0)


def test_idcg(spark):
    df = spark.createDataFrame([(0,), (3,), (20,)], "n int")
    got = [r.v for r in df.select(idcg_at_k(F.col("n"), 10).alias("v")).collect()]
    assert got[0] == 0.0
    assert got[1] == pytest.approx(sum(1 / math.log2(i + 1) for i in range(1, 4)))
    assert got[2] == pytest.approx(sum(1 / math.log2(i + 1) for i in range(1, 11)))


def test_p99_interpolation_example(spark):
    log = spark.createDataFrame([("GET", "/a", 200, float(v)) for v in (1, 2, 3, 4, 100)],
                                "method string, path string, status int, latency_ms double")
    r = requests.latency_summary(log, ["method", "path", "status"]).first()
    assert r.n_requests == 5 and r.mean_ms == pytest.approx(22.0) and r.p99_ms == pytest.approx(96.16)


def _requests_df(spark, rows):
    return spark.createDataFrame(rows, "ts timestamp, client_ip string, method string, path string, status int, "
                                       "latency_ms double, backend string")


def test_throttle_example(spark):
    base = dt.datetime(2026, 3, 2, 0, 0, 0)
    rows = [(base + dt.timedelta(seconds=s), "10.0.0.1", "GET", "/x", 200, float(i), None)
            for i, s in enumerate([0, 10, 20, 60, 65, 70])]
    got = requests.throttle_requests(_requests_df(spark, rows), limit=2, window_seconds=60).collect()
    got = sorted(got, key=lambda r: r.ts)
    assert [r.admitted for r in got] == [True, True, False, True, False, True]


def _brute_force_throttle(rows, limit, window):
    by_client = {}
    for r in sorted(rows, key=lambda r: (r[1], r[0], r[2], r[3], r[4], r[5])):
        by_client.setdefault(r[1], []).append(r)
    out = {}
    for client, rs in by_client.items():
        admitted_times = []
        for r in rs:
            t = r[0]
            live = [a for a in admitted_times if a > t - dt.timedelta(seconds=window)]
            ok = len(live) < limit
            if ok:
                admitted_times.append(t)
            out[(r[0], r[1], r[5])] = ok
    return out


def test_throttle_matches_brute_force_with_hot_client(spark):
    import random
    rnd = random.Random(7)
    base = dt.datetime(2026, 3, 2, 0, 0, 0)
    rows = []
    for i in range(3000):
        hot = rnd.random() < 0.4
        client = "10.0.0.99" if hot else f"10.0.0.{rnd.randint(1, 6)}"
        offset = rnd.uniform(0, 600) if hot else rnd.uniform(0, 3600)
        rows.append((base + dt.timedelta(seconds=round(offset, 3)), client, "GET", "/p", 200, float(i), None))
    got = requests.throttle_requests(_requests_df(spark, rows), limit=5, window_seconds=60).collect()
    expected = _brute_force_throttle(rows, 5, 60)
    assert len(got) == len(rows)
    assert {(r.ts, r.client_ip, r.latency_ms): r.admitted for r in got} == expected


def test_enrich_fills_within_ranges(spark):
    rows = [(i, None, None, None, None, None, None) for i in range(1, 400)] + [(1000, "x", 1, 1, 9.99, 1.0, 0)]
    products = spark.createDataFrame(rows, "product_id bigint, product_name string, aisle_id int, "
                                           "department_id int, price double, margin double, stock int")
    got = catalog.enrich_catalog(products).collect()
    kept = [r for r in got if r.product_id == 1000][0]
    assert (kept.price, kept.margin, kept.stock) == (9.99, 1.0, 0)
    for r in got:
        assert 5.0 <= r.price <= 50.0 and round(r.price, 2) == r.price
        if r.product_id != 1000:
            assert 0.1 * r.price - 0.005 <= r.margin <= 0.3 * r.price + 0.005
            assert 50 <= r.stock <= 500
    again = {r.product_id: (r.price, r.margin, r.stock) for r in catalog.enrich_catalog(products).collect()}
    assert again == {r.product_id: (r.price, r.margin, r.stock) for r in got}
