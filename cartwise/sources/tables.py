"""Readers for the raw exports and stored tables.

Every reader applies an explicit schema, so the Parquet/CSV scan prunes the
columns a job does not use and pushes its filters into the file reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan one stored table (Parquet) with its fixed schema."""
    schema = schema or schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_basket_csv(spark: SparkSession, path: str, schema: T.StructType,
                    columns: list[str] | None = None) -> DataFrame:
    """Read a headered CSV export with quoted fields.

    Fields are matched to the schema by header name, whatever their order, case
    or padding; other columns are ignored. ``escape='"'`` keeps names that hold
    a doubled quote and a comma in one field. A value that does not fit its type
    is null, as is a column that the file lacks.
    """
    raw = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    found = {c.strip().lower(): c for c in reversed(raw.columns)}
    wanted = [schema[c] for c in columns or schema.fieldNames()]
    return raw.select(*[
        (F.col(f"`{found[f.name.lower()]}`").try_cast(f.dataType) if f.name.lower() in found
         else F.lit(None).cast(f.dataType)).alias(f.name) for f in wanted])
