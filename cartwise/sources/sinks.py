"""Writers for snapshots, appends, reports and all-or-nothing publishes.

Writers never delete or overwrite an existing folder: each publish goes to a
new folder, and a commit marker written last tells readers a set of tables is
complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_MARKER = "_committed"


def write_snapshot(df: DataFrame, root: str, table: str, partition_by: list[str] | None = None,
                   fmt: str = "parquet") -> str:
    """Write ``df`` as a new snapshot folder of ``table`` and return its path."""
    path = f"{root.rstrip('/')}/{table}/snapshot={uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet table (creating it on first use)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_together(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> str:
    """Write several tables under one new folder, then a commit marker.

    Readers treat a folder without the marker as absent, so either all tables
    of the publish are visible or none is.
    """
    folder = f"{root.rstrip('/')}/publish={uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    marker = spark.createDataFrame([(name,) for name in tables], "table_name string")
    marker.coalesce(1).write.mode("errorifexists").json(f"{folder}/{COMMIT_MARKER}")
    return folder


def write_csv(df: DataFrame, path: str) -> None:
    """Headered CSV with quote escaping that round-trips through ``read_basket_csv``."""
    (df.write.mode("errorifexists")
       .option("header", True).option("escape", '"').csv(path))


def write_json_records(df: DataFrame, path: str) -> None:
    """One JSON record per row (used for small reports)."""
    df.coalesce(1).write.mode("errorifexists").json(path)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the checkpoint root and read it back.

    Used where an expensive derived table (such as the parsed event feed)
    feeds filters and several consumers: reading the written copy cuts the
    lineage and stops the optimizer from re-evaluating the derivation inside
    every pushed-down predicate.
    """
    from cartwise.session import new_work_dir
    path = f"{new_work_dir(df.sparkSession, name)}/data"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def upsert_by_key(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``updates`` replace rows of ``current`` with the same key.

    Expressed as an anti-join plus union, so it needs no table format with
    MERGE support and shuffles each side once on the key.
    """
    kept = current.join(updates.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def stamp(df: DataFrame, column: str, ts: str | None) -> DataFrame:
    value = F.lit(ts).cast("timestamp") if ts else F.current_timestamp()
    return df.withColumn(column, value)
