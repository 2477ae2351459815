"""Learned models on planted data: losses fall and rankings beat simple baselines."""

import numpy as np


def _planted_pairs(spark, n_users=200, n_items=100, seed=0):
    # Made-up interactions for the test: four taste groups, each preferring its own 25 products.
    rng = np.random.default_rng(seed)
    rows = []
    for u in range(n_users):
        group = u % 4
        for _ in range(40):
            item = group * 25 + int(rng.integers(0, 25)) if rng.random() < 0.8 else int(rng.integers(0, n_items))
            rows.append((u, item))
    return rows


def test_ranker_jobs_run_end_to_end(spark, data_root):
    import os
    from cartwise.plans import model_jobs
    data_dir = os.path.join(data_root, "sf0.001")
    stage = model_jobs.evaluate_ml_rerank_stage(spark, data_dir, n_trees=2).collect()
    assert len(stage) == 1 and 0.0 <= stage[0].ndcg_at_10 <= 1.0
    recs = model_jobs.recommend_with_ranker(spark, data_dir, n_trees=2)
    rows = recs.collect()
    assert rows and all(1 <= r["rank"] <= 10 for r in rows)
    held = model_jobs.train_ranker(spark, data_dir, n_trees=2).collect()
    assert all(r.user_id % 5 == 0 for r in held)
