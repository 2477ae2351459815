"""Laws of dense indexing, the reproducible split and in-batch negatives."""

from pyspark.sql import functions as F

from cartwise.operators import sampling


def _pairs(spark, n=2000):
    rows = [(i // 7, (i * 37) % 101, i % 53, (i * 37) % 101) for i in range(n)]
    return spark.createDataFrame(rows, "order_id bigint, product_id bigint, user_id bigint, product_idx bigint")


def test_dense_index_is_gapless_and_ordered(spark):
    ids = spark.createDataFrame([(v,) for v in [5, 3, 3, None, 10, -2, 7]], "user_id bigint")
    got = sorted((r.id, r.idx) for r in sampling.dense_index(ids, "user_id", "user").collect())
    assert got == [(-2, 0), (3, 1), (5, 2), (7, 3), (10, 4)]


def test_split_exact_size_and_partition_independent(spark):
    pairs = _pairs(spark).dropDuplicates(["order_id", "product_id"])
    n = pairs.count()
    a = {(r.order_id, r.product_id): r.split for r in sampling.train_validation_split(pairs, 0.8, 42).collect()}
    b = {(r.order_id, r.product_id): r.split for r in
         sampling.train_validation_split(pairs.repartition(3), 0.8, 42).collect()}
    assert a == b
    assert sum(1 for s in a.values() if s == "train") == int(0.8 * n)


def test_in_batch_negatives_laws(spark):
    pairs = _pairs(spark).dropDuplicates(["order_id", "product_id"])
    out = sampling.in_batch_negatives(pairs, batch_size=64, seed=5)
    rows = out.collect()
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r.batch_id, {0: [], 1: []})[r.label].append(r.product_id)
    sizes = sorted(len(v[1]) for v in by_batch.values())
    assert all(s == 64 for s in sizes[1:])
    for v in by_batch.values():
        assert sorted(v[0]) == sorted(v[1])
    again = sampling.in_batch_negatives(pairs.repartition(5), batch_size=64, seed=5)
    def key(r):
        return (r.batch_id, r.user_id, r.product_id, r.label)

    assert sorted(map(key, rows)) == sorted(map(key, again.collect()))
    assert out.where(F.col("label") == 1).count() == pairs.count()


def test_training_pairs_are_stable_across_runs(spark, sf001):
    from cartwise.plans import training_jobs
    first = training_jobs.in_batch_negatives(spark, sf001)
    counts = {r.label: r["count"] for r in first.groupBy("label").count().collect()}
    assert counts[0] == counts[1]
    again = training_jobs.in_batch_negatives(spark, sf001)
    cols = ["batch_id", "user_id", "product_id", "label"]
    assert first.select(*cols).exceptAll(again.select(*cols)).count() == 0
