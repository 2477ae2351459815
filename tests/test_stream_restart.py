"""Streams that stop at the worst moments and start again give the batch result."""

import datetime as dt
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from cartwise.operators import experiments as ex
from cartwise.schemas import RAW_EVENTS

START = dt.datetime(2026, 3, 2)


def _drop(spark, inbox, number, users):
    """One made-up drop file with a view by each user."""
    rows = [(START + dt.timedelta(hours=number, seconds=u), json.dumps({
        "user_id": u, "product_id": 1, "event_type": "view", "experiment_group": "control", "revenue": 1.5, "margin": 0.5}), number)
        for u in users]
    frame = spark.createDataFrame(rows, "arrived_at timestamp, payload string, file_seq int")
    frame.select([F.col(f.name).cast(f.dataType) for f in RAW_EVENTS.fields]).coalesce(1).write.parquet(f"{inbox}/drop-{number}")


def test_event_validation_examples(spark):
    """Made-up malformed payloads."""
    good = {"user_id": "12", "product_id": 1, "event_type": "view", "experiment_group": "control"}
    text = json.dumps(good)
    cases = {text: None, json.dumps(good | {"user_id": "12\n"}): "bad_user_id", text + " x": "bad_json", text + "]": "bad_json",
             text + ",{}": "bad_json", text + "],[{}": "bad_json", text + ",5],[": "bad_json", " " + text + "\n": None,
             json.dumps(good | {"revenue": 1e30}): None}
    raw = spark.createDataFrame([(START, p, 0) for p in cases], "arrived_at timestamp, payload string, file_seq int")
    checked = ex.validate_events(raw)
    assert sorted(str(r.reject_reason) for r in checked.collect()) == sorted(map(str, cases.values()))
    assert ex.experiment_results(ex.valid_events(checked)).first()["revenue"] == 1e30


def test_csv_export_by_header_name(spark, tmp_path):
    from cartwise.sources.tables import read_basket_csv
    (tmp_path / "products.csv").write_text('extra, Product_Name ,product_id\n1,"Tea, ""green""",7\n2,Milk,x\n')
    got = read_basket_csv(spark, str(tmp_path / "products.csv"), spark.createDataFrame([], "product_id bigint, product_name string, stock int").schema)
    assert [tuple(r) for r in got.collect()] == [(7, 'Tea, "green"', None), (None, "Milk", None)]


def test_dense_ids_decode(spark):
    from cartwise.operators.sampling import decode_ids, dense_index
    index = dense_index(spark.createDataFrame([(30,), (10,), (20,)], "product_id long"), "product_id", "product")
    encoded = spark.createDataFrame([(0,), (2,), (9,)], "product_idx long")
    assert {r.product_id for r in decode_ids(encoded, index, "product_idx", "product_id").collect()} == {10, 30, None}
