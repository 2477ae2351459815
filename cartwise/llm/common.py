"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cartwise.session import new_work_dir, ship_package


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage, so a lost executor never recomputes earlier stages,
    and every later reader sees the same rows.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[written] = path
    return written


#: Folders that this process wrote, by the table that reads them.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def discard(table: DataFrame) -> None:
    """Delete what :func:`staged` wrote for this very table, once nothing reads it any more."""
    jvm, spark = table.sparkSession.sparkContext._jvm, table.sparkSession
    path = jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def append_columns(df: DataFrame, fields: list[T.StructField],
                   compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """Append columns that Python computes from each Arrow batch.

    An input column that has the name of a new one is replaced.
    """
    ship_package(df.sparkSession)
    new = {f.name.lower() for f in fields}
    held = [c for c in df.columns if c.lower() not in new]
    schema = T.StructType([df.schema[c] for c in held] + fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(batch.schema.get_field_index(c)) for c in held] + compute(batch)
            yield pa.RecordBatch.from_arrays(
                [a if a.type == f.type else a.cast(f.type) for a, f in zip(columns, arrow)], names=arrow.names)

    return df.mapInArrow(run, schema)


def doc_bucket(doc_id: str, modulus: int):
    """A stable split of documents: CRC-32 of the id's decimal text, modulo ``modulus``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, spread_by: str, how: str = "left") -> DataFrame:
    """Join rows with the one row of ``groups`` that has their key, although a few keys may hold most rows.

    ``size`` is the column of ``groups`` that counts a key's rows. Keys with more
    than a thousandth of all rows, of which there are fewer than a thousand, are
    dealt over all shuffle partitions by ``spread_by``.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = F.col(size) * 1000 > total
    marked = rows.join(F.broadcast(groups.where(hot).select(*keys, F.lit(True).alias("_hot"))), keys, "left")
    dealt = marked.withColumn("_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(spread_by), F.lit(parts))).otherwise(0).cast("int"))
    salts = F.when(hot, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(groups.withColumn("_salt", F.explode(salts)), [*keys, "_salt"], how).drop("_hot", "_salt")
