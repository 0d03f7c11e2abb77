"""Scans of landed raw collections.

A landed collection is a Parquet dataset named after the collection, for
example `<folder>/raw_carts.parquet`. Scans use the declared schema, so Spark
prunes columns and pushes filters into the Parquet reader, and a missing or
empty collection still yields a typed, empty DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopstar.schemas import RAW_SCHEMAS

log = logging.getLogger(__name__)


def collection_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def read_collection(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a landed collection under its declared schema.

    Exports land without the prefix `raw_`, so `raw_users` may also be stored as
    `users`. A collection that is absent yields an empty DataFrame with the schema.
    """
    schema = schema or RAW_SCHEMAS[name]
    path = collection_path(folder, name)
    if not _exists(spark, path):
        path = collection_path(folder, name.removeprefix("raw_"))
    if not _exists(spark, path):
        log.warning("collection %s not found at %s; returning an empty table", name, path)
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def collection_scan(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Full scan of a named collection with every stored field, warning when it holds no documents.

    Without documents the declared schema is given. The emptiness probe reads at most one row, so it costs one small job and
    never a full count.
    """
    path = collection_path(folder, name)
    df = spark.read.parquet(path) if _exists(spark, path) else read_collection(spark, folder, name, schema)
    if df.isEmpty():
        log.warning("collection %s is empty", name)
    return df


def raw_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_collection(spark, folder, "raw_users")


def raw_products(spark: SparkSession, folder: str) -> DataFrame:
    return read_collection(spark, folder, "raw_products")


def raw_carts(spark: SparkSession, folder: str) -> DataFrame:
    return read_collection(spark, folder, "raw_carts")
