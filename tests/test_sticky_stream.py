"""Sticky assignment from a stream: expiring state, late requests and restarts."""

import datetime as dt
import json
import os
import shutil

import pandas as pd
from pyspark.sql import functions as F

from cartwise.operators import experiments as ex
from cartwise.schemas import RAW_EVENTS
from cartwise.streaming import state

START = dt.datetime(2026, 3, 2)
#: Made-up deliveries: (user, day of the request) per drop file. User 1 comes back after two weeks, and one of
#: user 2's requests is delivered eighteen days late. User 6's stored assignment starts after the first request.
DROPS = [[(1, 0), (2, 1), (6, 0)], [(3, 6), (2, 5)], [(3, 12), (6, 13)], [(1, 15), (4, 16)], [(4, 19), (2, 1.5), (5, 19)], [(5, 24)]]
STORED = [(2, "treatment", -6.75), (6, "treatment", 8), (9, "control", 0)]


def _time(day):
    return START + dt.timedelta(days=day)


def _drop(spark, inbox, number):
    rows = [(_time(day), json.dumps({"user_id": user, "product_id": 1, "event_type": "view", "experiment_group": "control"}), number)
            for user, day in DROPS[number]]
    frame = spark.createDataFrame(rows, "arrived_at timestamp, payload string, file_seq int")
    frame.select([F.col(f.name).cast(f.dataType) for f in RAW_EVENTS.fields]).coalesce(1).write.parquet(f"{inbox}/drop-{number}")


def test_sticky_state_expires_and_late_requests_count(spark, tmp_path):
    inbox, out, checkpoint, earlier = (str(tmp_path / p) for p in ("inbox", "out", "checkpoint", "earlier"))
    initial = spark.createDataFrame([(ex.DEFAULT_EXPERIMENT, u, g, _time(d)) for u, g, d in STORED],
                                    "experiment_id string, user_id long, group_name string, assigned_at timestamp")

    def run(folder):
        source = spark.readStream.schema(RAW_EVENTS).option("maxFilesPerTrigger", 1).parquet(f"{inbox}/*")
        state.sticky_assignment_stream(source, initial, out, folder)

    for number in range(3):
        _drop(spark, inbox, number)
        run(checkpoint)
    # The process dies after the output's marker, before Spark notes the last batch as done.
    last = str(max(int(f) for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()))
    shutil.copytree(checkpoint, earlier,
                    ignore=lambda d, names: [n for n in names if d.endswith("commits") and n.strip(".").split(".")[0] == last])
    for number in range(3, len(DROPS)):
        _drop(spark, inbox, number)
        run(earlier)

    expected = {u: (g, _time(d), 0) for u, g, d in STORED}
    for user, day in sorted((r for drop in DROPS for r in drop), key=lambda r: r[1]):
        group, assigned, n = expected.get(user, (None, None, 0))
        if group is None or not assigned <= _time(day) < assigned + dt.timedelta(days=7):
            expected[user] = (state.parity(user), _time(day), n + 1)
    got = state.read_sticky_states(spark, out, initial).withColumn("assigned_at", F.date_format("assigned_at", "yyyy-MM-dd HH:mm:ss"))
    assert {r.user_id: (r.group_name, r.assigned_at, r.n_new) for r in got.collect()} == {
        u: (g, str(t), n) for u, (g, t, n) in expected.items()}
    states = spark.read.format("statestore").load(earlier).select(F.explode("value.groupState.users").alias("u"))
    held = [r.user_id for r in states.select("u.user_id").collect()]
    assert sorted(held) == [1, 4, 5]


class _State:
    """Keyed state as a stream hands it to its function, held in memory."""

    value, timeout, exists = None, None, False

    @property
    def get(self):
        return self.value

    def getCurrentWatermarkMs(self):
        return 1_000

    def setTimeoutTimestamp(self, at):
        self.timeout = at

    def update(self, value):
        self.value, self.exists = value, True


def test_one_call_advances_many_users():
    held = _State()
    held.update(([(1, None, None, 0, [900_000]), (2, None, None, 0, [3_000_000])],))
    batch = pd.DataFrame({"user_id": [3, 4, 3], "t_us": [5_000_000, 2_000_000, 4_000_000], "init_group": [None, "treatment", None],
                          "init_us": [None, 500_000, None]})
    rows = {r.user_id: r for out in state._sticky_fn((7,), iter([batch]), held) for r in out.itertuples()}
    assert {u: (r.group_name, r.n_new, r.pending) for u, r in rows.items()} == {
        1: (state.parity(1), 1, []), 3: (None, 0, [4_000_000, 5_000_000]), 4: ("treatment", 0, [2_000_000])}
    assert {u[0] for u in held.value[0]} == {1, 2, 3, 4} and held.timeout == 2_001
