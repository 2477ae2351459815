"""Request-log jobs: rate-limit replay and latency reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import requests
from cartwise.sources.tables import read_table


def throttle_requests(spark: SparkSession, data_dir: str, limit: int = 50, window_seconds: int = 60) -> DataFrame:
    return requests.throttle_requests(read_table(spark, data_dir, "request_log"), limit, window_seconds)


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_table(spark, data_dir, "request_log")
    return requests.latency_summary(log, ["method", "path", "status"])


def backend_latency_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.backend_latency_ratio(read_table(spark, data_dir, "request_log"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.approx_latency_percentiles(read_table(spark, data_dir, "request_log"))
