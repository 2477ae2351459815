"""Per-key stateful streams: the request rate limiter and sticky experiment assignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from cartwise.operators import experiments as ex
from cartwise.operators.requests import REQUEST_COLUMNS, THROTTLE_SCHEMA, TIE_ORDER
from cartwise.session import ship_package
from cartwise.streaming.commits import batch_writer, committed, latest_per_key
from cartwise.streaming.events import DEFAULT_LATENESS, validate_stream

REQUEST_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()), T.StructField("client_ip", T.StringType()),
    T.StructField("method", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("status", T.IntegerType()), T.StructField("latency_ms", T.DoubleType()),
    T.StructField("backend", T.StringType()),
])


def read_request_files(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", False).parquet(source_dir))


def _throttle_state_fn(limit: int, window_seconds: int):
    window_us = window_seconds * 1_000_000

    def step(key, pdfs, state):
        recent = list(state.get[0]) if state.exists else []
        parts = list(pdfs)
        if not parts:
            return
        pdf = pd.concat(parts).sort_values(TIE_ORDER, kind="mergesort").reset_index(drop=True)
        times = pdf["ts"].astype("datetime64[us]").astype("int64").to_numpy()
        admitted = np.zeros(len(pdf), dtype=bool)
        for i, t in enumerate(times):
            recent = [r for r in recent if r > t - window_us]
            if len(recent) < limit:
                recent.append(int(t))
                admitted[i] = True
        state.update((recent,))
        pdf["admitted"] = admitted
        yield pdf[REQUEST_COLUMNS + ["admitted"]]

    return step


def throttle_request_stream(stream: DataFrame, out_root: str, checkpoint: str, limit: int = 50,
                            window_seconds: int = 60) -> None:
    """Sliding-window admission per client, carried across micro-batches.

    State per client is the list of its admitted timestamps still inside the
    window (at most ``limit`` values). Rows must arrive in time order, as the
    request log is written.
    """
    ship_package(stream.sparkSession)
    state_schema = T.StructType([T.StructField("recent", T.ArrayType(T.LongType()))])
    decided = (stream.select(*REQUEST_COLUMNS).groupBy("client_ip")
               .applyInPandasWithState(_throttle_state_fn(limit, window_seconds), THROTTLE_SCHEMA, state_schema,
                                       "append", GroupStateTimeout.NoTimeout))
    query = (decided.writeStream.outputMode("append")
             .foreachBatch(batch_writer(out_root, lambda batch, _: {"decisions": batch}))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_throttle_decisions(spark: SparkSession, out_root: str) -> DataFrame:
    return committed(spark, out_root, "decisions", THROTTLE_SCHEMA).drop("_batch_id")


# ---- sticky assignment -------------------------------------------------------------------------

TTL_US = ex.ASSIGNMENT_TTL_SECONDS * 1_000_000


def parity(user_id: int) -> str:
    return ex.GROUPS[user_id % len(ex.GROUPS)]


def apply_requests(user_id: int, group: str | None, assigned_us: int | None, n_new: int,
                   times_us) -> tuple[str | None, int | None, int]:
    """Apply requests (in time order) to one user's assignment state."""
    for t in times_us:
        if group is not None and assigned_us is not None and assigned_us <= t < assigned_us + TTL_US:
            continue
        group, assigned_us, n_new = parity(user_id), int(t), n_new + 1
    return group, assigned_us, n_new


STICKY_OUT = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("group_name", T.StringType()),
    T.StructField("assigned_us", T.LongType()), T.StructField("n_new", T.LongType()),
    T.StructField("pending", T.ArrayType(T.LongType())), T.StructField("requested", T.ArrayType(T.LongType())),
    T.StructField("late", T.BooleanType()),
])
#: Users share state in this many groups, because every call of a keyed state function takes milliseconds, whatever
#: it does. The number is part of a checkpoint: users would lose their state if it changed.
STATE_GROUPS = 1024
#: ``until_us``: when neither the assignment nor the stored one that it replaced can hold any more; 0 before there is one.
STICKY_STATE = T.StructType([T.StructField("users", T.ArrayType(T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("group_name", T.StringType()), T.StructField("assigned_us", T.LongType()),
    T.StructField("until_us", T.LongType()), T.StructField("pending", T.ArrayType(T.LongType())),
])))])


def _advance(user_id: int, now: tuple, stored: tuple[str, int] | None, requested: list[int], watermark_us: int) -> tuple[tuple | None, tuple | None]:
    """Apply the requests of one user that the watermark has passed.

    ``now`` is (group, assigned_us, until_us, pending). Returns what is left of it, None once the assignment has
    expired, and the row to emit, if anything happened.
    """
    group, assigned_us, until_us, pending = now
    if not until_us and stored:
        group, assigned_us = stored
        until_us = assigned_us + TTL_US
    in_time = [t for t in requested if t > watermark_us]
    ready = sorted(t for t in pending if t <= watermark_us)
    pending = sorted([t for t in pending if t > watermark_us] + in_time)
    group, assigned_us, n_new = apply_requests(user_id, group, assigned_us, 0, ready)
    if group is not None:
        until_us = max(until_us, assigned_us + TTL_US)
    emitted = (user_id, group, assigned_us, n_new, pending, requested, len(in_time) < len(requested)) if requested or ready else None
    return (group, assigned_us, until_us, pending) if pending or until_us > watermark_us else None, emitted


def _sticky_fn(key, pdfs, state):
    """Advance all users of a group, and wake up when the next of them has something to do."""
    watermark_us = state.getCurrentWatermarkMs() * 1000
    users = {u[0]: tuple(u[1:]) for u in state.get[0]} if state.exists else {}
    requested: dict[int, list[int]] = {}
    stored: dict[int, tuple[str, int]] = {}
    for pdf in pdfs:
        for user_id, t_us, group, assigned_us in zip(*(pdf[c].tolist() for c in ("user_id", "t_us", "init_group", "init_us"))):
            requested.setdefault(user_id, []).append(t_us)
            if group is not None and user_id not in stored:
                stored[user_id] = (group, int(assigned_us))
    left, out = [], []
    for user_id in users.keys() | requested.keys():
        now, emitted = _advance(user_id, users.get(user_id, (None, None, 0, [])), stored.get(user_id), requested.get(user_id, []), watermark_us)
        if now:
            left.append((user_id, *now))
        if emitted:
            out.append(emitted)
    if left:
        state.update((left,))
        wake_us = min(pending[0] if pending else until_us for *_, until_us, pending in left)
        state.setTimeoutTimestamp(max(wake_us // 1000 + 1, state.getCurrentWatermarkMs() + 1))
    elif state.exists:
        state.remove()
    if out:
        yield pd.DataFrame(out, columns=STICKY_OUT.names).astype({"assigned_us": "Int64"})


def sticky_assignment_stream(stream: DataFrame, initial: DataFrame, out_root: str, checkpoint: str,
                             experiment_id: str = ex.DEFAULT_EXPERIMENT, lateness: str = DEFAULT_LATENESS) -> None:
    """Per-user assignment state driven by valid events, applied in event-time order.

    Requests that arrive out of order wait in the user's state until the
    watermark passes them, then are applied in time order. What changes is
    emitted, with the times of the batch's requests. State is removed when its
    assignment expires, so it holds the users of about the last week only. The
    stored assignment of a user enters with the user's first request through a
    stream-static join.

    Requests older than the watermark are not applied here, but emitted and
    marked as late; :func:`read_sticky_states` replays the users that have any.
    """
    ship_package(stream.sparkSession)
    init = (initial.where(F.col("experiment_id") == experiment_id)
            .select("user_id", F.col("group_name").alias("init_group"), F.unix_micros("assigned_at").alias("init_us")))
    timed = (ex.valid_events(validate_stream(stream))
             .select("user_id", "arrived_at", F.unix_micros("arrived_at").alias("t_us"))
             .withWatermark("arrived_at", lateness))
    # Keyed state drops rows whose event time is behind the watermark. The function tells late requests
    # apart itself, so it gets an event time that never is.
    requests = (timed.withColumn("event_time", F.greatest("arrived_at", F.lit("2200-01-01").cast("timestamp")))
                .withMetadata("event_time", timed.schema["arrived_at"].metadata)
                .drop("arrived_at").join(init, "user_id", "left"))
    states = (requests.withColumn("user_group", F.pmod(F.xxhash64("user_id"), F.lit(STATE_GROUPS))).groupBy("user_group")
              .applyInPandasWithState(_sticky_fn, STICKY_OUT, STICKY_STATE, "update",
                                      GroupStateTimeout.EventTimeTimeout))
    query = (states.writeStream.outputMode("update")
             .foreachBatch(batch_writer(out_root, lambda batch, _: {"states": batch}))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _finish_pending(pdf: pd.DataFrame) -> pd.DataFrame:
    out = []
    for row in pdf.itertuples(index=False):
        pending = sorted(int(t) for t in (row.pending if row.pending is not None else []))
        group = row.group_name if isinstance(row.group_name, str) else None
        assigned = int(row.assigned_us) if pd.notna(row.assigned_us) else None
        group, assigned, n_new = apply_requests(int(row.user_id), group, assigned, int(row.n_new), pending)
        out.append((int(row.user_id), group, assigned, n_new))
    return pd.DataFrame(out, columns=["user_id", "group_name", "assigned_us", "n_new"])


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Assignments from requests sorted by user and time; only one user's assignment is held at a time."""
    user, now = None, (None, None, 0)
    row = lambda: pd.DataFrame({"user_id": [user], "group_name": [now[0]], "assigned_us": [now[1]], "n_new": [now[2]]})
    for pdf in batches:
        for user_id, rows in pdf.groupby("user_id", sort=False):
            if user_id != user:
                if user is not None:
                    yield row()
                stored = rows.iloc[0]
                user = int(user_id)
                now = (None, None, 0) if pd.isna(stored["init_group"]) else (stored["init_group"], int(stored["init_us"]), 0)
            now = apply_requests(user, *now, rows["t_us"].to_numpy())
    if user is not None:
        yield row()


def read_sticky_states(spark: SparkSession, out_root: str, initial: DataFrame,
                       experiment_id: str = ex.DEFAULT_EXPERIMENT) -> DataFrame:
    """Final state per user: the last emitted state with its pending requests applied,
    plus users of the initial state that made no request.

    Users with a late request are replayed from the times of all their requests.
    """
    schema = "user_id bigint, group_name string, assigned_us bigint, n_new bigint"
    stored = initial.where(F.col("experiment_id") == experiment_id)
    emitted = committed(spark, out_root, "states", STICKY_OUT)
    totals = emitted.groupBy("user_id").agg(F.sum("n_new").alias("n_new"), F.max("late").alias("late"))
    latest = latest_per_key(emitted.drop("n_new", "late", "requested"), ["user_id"]).join(totals.where("not late"), "user_id")
    finished = (latest.repartition("user_id").select("user_id", "group_name", "assigned_us", "n_new", "pending")
                .mapInPandas(lambda it: (_finish_pending(p) for p in it), schema))
    replayed = (emitted.join(totals.where("late").select("user_id"), "user_id")
                .select("user_id", F.explode("requested").alias("t_us"))
                .join(stored.select("user_id", F.col("group_name").alias("init_group"), F.unix_micros("assigned_at").alias("init_us")),
                      "user_id", "left")
                .repartition("user_id").sortWithinPartitions("user_id", "t_us").mapInPandas(_replay, schema))
    streamed = finished.unionByName(replayed).select(
        "user_id", "group_name", F.timestamp_micros("assigned_us").alias("assigned_at"), "n_new")
    untouched = (stored.join(emitted.select("user_id"), "user_id", "left_anti")
                 .select("user_id", "group_name", "assigned_at", F.lit(0).cast("long").alias("n_new")))
    return streamed.unionByName(untouched)
