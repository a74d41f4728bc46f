"""Parquet folders as tables: resolve, check and describe them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from idrelease.sources.catalog import catalog_from_schemas
from idrelease.sources.tables import register_folders


class ParquetFolder:
    """A folder holding one Parquet dataset per table, named ``<table>.parquet``.

    ``table(name)`` reads a table lazily; column pruning and filters reach the
    Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str, *, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix

    def path(self, table: str) -> str:
        return f"{self.root}/{table}{self.suffix}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    __call__ = table


def _local_name(path: str) -> str:
    """A file's address as Arrow takes it."""
    scheme, colon, rest = path.partition(":")
    if not colon or scheme == "file":
        return "/" + (rest if colon else path).lstrip("/")
    return path.replace("s3a:", "s3:", 1)


def _column_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted column names of each Parquet file, read from its footer alone."""
    for batch in batches:
        names = []
        for path in batch["path"].to_pylist():
            store, file = fs.FileSystem.from_uri(_local_name(path))
            with store.open_input_file(file) as opened:
                names.append(sorted(pq.read_schema(opened).names))
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.list_(pa.string()))], names=["names"])


def folder_schema(spark: SparkSession, path: str):
    """Schema of a Parquet folder; raises naming the folder when its files disagree.

    Spark merges the schemas of all files, which fails where types conflict.
    A merged schema hides columns that some files lack, so the tasks of a job
    also compare the column names in the files' footers.
    """
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(path).schema
    except Exception as exc:
        raise ValueError(f"files under {path} disagree on schema: {exc}") from exc
    files = spark.read.format("binaryFile").load(path).select("path")
    if files.mapInArrow(_column_names, "names array<string>").distinct().limit(2).count() > 1:
        raise ValueError(f"files under {path} disagree on schema: some lack columns that others have")
    return merged


def catalog_from_files(
    spark: SparkSession,
    folders: Mapping[str, str],
    *,
    table_catalog: str,
    table_schema: str,
    register: bool = True,
) -> DataFrame:
    """Column metadata of Parquet folders, optionally registered as tables.

    Each folder's schema is checked first; with ``register`` each folder then
    becomes table ``table_schema.<name>`` in the session catalog.
    """
    schemas = {table: folder_schema(spark, path) for table, path in folders.items()}
    if register:
        register_folders(spark, folders, table_schema)
    return catalog_from_schemas(
        spark, schemas, table_catalog=table_catalog, table_schema=table_schema
    )
