"""Request-log analysis: sliding-window rate limiting and latency statistics."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.session import ship_package

REQUEST_COLUMNS = ["ts", "client_ip", "method", "path", "status", "latency_ms"]
# Order that makes the replay deterministic for requests with equal timestamps.
TIE_ORDER = ["ts", "method", "path", "status", "latency_ms"]


def throttle_segments(requests: DataFrame, key: str, window_seconds: int) -> DataFrame:
    """Tag each request with the start of its activity segment.

    A segment ends at a pause of at least ``window_seconds`` with no request
    of that key: after such a pause no admitted request is still inside the
    window, so segments can be replayed independently and in parallel. The
    segment starts are found from per-(key, window-sized bucket) minimum and
    maximum timestamps, so the only ordered pass is over one row per key and
    bucket, never over the raw requests of a hot key.
    """
    w_us = window_seconds * 1_000_000
    us = F.unix_micros(F.col("ts"))
    with_bucket = requests.withColumn("_bucket", F.floor(us / F.lit(w_us)).cast("long"))
    buckets = (with_bucket.groupBy(key, "_bucket")
               .agg(F.min(us).alias("_first"), F.max(us).alias("_last")))
    prev = buckets.select(key, (F.col("_bucket") + 1).alias("_bucket"), F.col("_last").alias("_prev_last"))
    flagged = (buckets.join(prev, [key, "_bucket"], "left")
               .withColumn("_starts", F.col("_prev_last").isNull()
                           | (F.col("_prev_last") <= F.col("_first") - F.lit(w_us))))
    seg = F.max(F.when(F.col("_starts"), F.col("_first"))).over(
        Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0))
    bucket_segments = flagged.select(key, "_bucket", seg.alias("_segment"))
    return with_bucket.join(bucket_segments, [key, "_bucket"]).drop("_bucket")


def _replay_sliding_window(limit: int, window_seconds: int, key: str):
    """Replay over partitions sorted by (key, segment, tie order), keeping O(limit) state."""
    window_us = window_seconds * 1_000_000

    def replay(batches):
        ring = np.empty(max(limit, 1), dtype=np.int64)
        head = count = 0
        current = None
        for pdf in batches:
            times = pdf["_us"].to_numpy()
            keys = pdf[key].to_numpy()
            segments = pdf["_segment"].to_numpy()
            admitted = np.zeros(len(pdf), dtype=bool)
            for i in range(len(pdf)):
                marker = (keys[i], segments[i])
                if marker != current:
                    current, head, count = marker, 0, 0
                t = times[i]
                while count and ring[head] <= t - window_us:
                    head = (head + 1) % limit
                    count -= 1
                if count < limit:
                    ring[(head + count) % limit] = t
                    count += 1
                    admitted[i] = True
            pdf = pdf.assign(admitted=admitted)
            yield pdf[REQUEST_COLUMNS + ["admitted"]]

    return replay


THROTTLE_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("client_ip", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("admitted", T.BooleanType()),
])


def throttle_requests(requests: DataFrame, limit: int = 50, window_seconds: int = 60,
                      key: str = "client_ip", num_partitions: int | None = None) -> DataFrame:
    """Replay a sliding-window limit: admit a request if fewer than ``limit``
    admitted requests of its key lie in the preceding ``window_seconds``.

    Rejected requests use no quota, which makes the rule sequential per key; a
    windowed count would be wrong because it also counts rejects. Requests are
    hash-partitioned by (key, activity segment) and sorted within partitions
    (a spillable JVM sort), then replayed by ``mapInPandas`` with at most
    ``limit`` timestamps of state, so no group is ever held in memory whole.
    """
    spark = requests.sparkSession
    ship_package(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    segmented = throttle_segments(requests.select(*REQUEST_COLUMNS), key, window_seconds)
    ordered = (segmented.withColumn("_us", F.unix_micros("ts"))
               .repartition(parts, key, "_segment")
               .sortWithinPartitions(key, "_segment", *TIE_ORDER))
    return ordered.mapInPandas(_replay_sliding_window(limit, window_seconds, key), THROTTLE_SCHEMA)


def sortable_bucket(x: F.Column, per_octave: int = 4096) -> F.Column:
    """A monotone integer bucket of a double (finer than 1/per_octave relative width).

    Buckets preserve order, so the bucket holding a given rank can be found
    from bucket counts alone.
    """
    mag = F.floor(F.log2(F.abs(x)) * F.lit(per_octave)).cast("long") + F.lit(1 << 20)
    return (F.when(x > 0, mag).when(x < 0, -mag).otherwise(F.lit(0))).cast("long")


def exact_quantiles(df: DataFrame, keys: list[str], value: str, q: float, name: str) -> DataFrame:
    """Exact quantile with linear interpolation at position ``q * (n - 1)`` per group.

    Instead of sorting each group (a hot group would land whole in one task),
    this counts values per (group, monotone bucket), locates the buckets that
    hold the two order statistics with a running sum over bucket counts, and
    then counts exact values only inside those buckets. Both passes are
    aggregations with map-side combining; the ordered passes see one row per
    bucket or per distinct value in the target bucket.
    """
    v = F.col(value)
    base = df.select(*keys, v.cast("double").alias("_v")).where(F.col("_v").isNotNull())
    base = base.withColumn("_b", sortable_bucket(F.col("_v")))
    counts = base.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"))
    wk = Window.partitionBy(*keys)
    wb = wk.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    located = (counts.withColumn("_n", F.sum("_c").over(wk))
               .withColumn("_cum", F.sum("_c").over(wb))
               .withColumn("_pos", F.lit(q) * (F.col("_n") - 1))
               .withColumn("_lo", F.floor("_pos").cast("long"))
               .withColumn("_hi", F.least(F.col("_lo") + 1, F.col("_n") - 1))
               .withColumn("_start", F.col("_cum") - F.col("_c")))
    def in_bucket(rank: F.Column) -> F.Column:
        return (F.col("_start") <= rank) & (rank < F.col("_cum"))

    targets = located.where(in_bucket(F.col("_lo")) | in_bucket(F.col("_hi"))).select(
        *keys, "_b", "_start", "_lo", "_hi", "_pos", "_n")
    values = (base.join(targets.select(*keys, "_b", "_start"), [*keys, "_b"])
              .groupBy(*keys, "_b", "_start", "_v").agg(F.count(F.lit(1)).alias("_vc")))
    wv = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (values.withColumn("_vcum", F.col("_start") + F.sum("_vc").over(wv))
              .withColumn("_vstart", F.col("_vcum") - F.col("_vc")))
    params = targets.select(*keys, "_lo", "_hi", "_pos").dropDuplicates(keys)
    picked = (ranked.join(params, keys)
              .groupBy(*keys, "_pos", "_lo")
              .agg(F.max(F.when((F.col("_vstart") <= F.col("_lo")) & (F.col("_lo") < F.col("_vcum")),
                                F.col("_v"))).alias("_vlo"),
                   F.max(F.when((F.col("_vstart") <= F.col("_hi")) & (F.col("_hi") < F.col("_vcum")),
                                F.col("_v"))).alias("_vhi")))
    frac = F.col("_pos") - F.col("_lo")
    return picked.select(*keys, (F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo"))).alias(name))


def latency_summary(log: DataFrame, keys: list[str], q: float = 0.99) -> DataFrame:
    """Count, mean and exact interpolated p99 latency per key."""
    stats = log.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_requests"), F.avg("latency_ms").alias("mean_ms"))
    p = exact_quantiles(log, keys, "latency_ms", q, "p99_ms")
    return stats.join(p, keys, "left")


def backend_latency_ratio(log: DataFrame, reference_backend: str = "fp32") -> DataFrame:
    rows = log.where(F.col("backend").isNotNull() & (F.col("status") == 200))
    summary = latency_summary(rows, ["backend"])
    # One row per backend, so this unpartitioned window is over a handful of rows.
    ref = F.max(F.when(F.col("backend") == reference_backend, F.col("mean_ms"))).over(Window.partitionBy())
    return (summary.withColumn("_ref", ref)
            .select("backend", "n_requests", "mean_ms", "p99_ms",
                    F.when(F.col("_ref") > 0, F.col("mean_ms") / F.col("_ref")).alias("ratio_to_fp32")))


def approx_latency_percentiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 per path from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of n), so memory does not grow with the log.
    """
    qs = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (log.groupBy("path")
            .agg(F.count(F.lit(1)).alias("n_requests"), qs.alias("_q"))
            .select("path", "n_requests", F.col("_q")[0].alias("p50_ms"),
                    F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms")))
