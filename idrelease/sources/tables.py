"""Stored tables: replace, read back and register.

A stored table is an external Parquet table whose data lives in a fresh
folder per write under the session's storage root.  The new data is written
completely before the catalog entry is switched to it, so a failed write
leaves the previous table whole, and a rerun never meets leftovers of a
stopped run.  The previous data folders are left in place for the operator's
retention policy; the catalog only ever points at one complete version.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from idrelease.session import STORAGE_ROOT_CONF, storage_root


def quote_name(name: str) -> str:
    """Quote each part of a dotted table name with backticks."""
    return ".".join(f"`{part.strip('`')}`" for part in name.split("."))


def _split(name: str) -> tuple[str | None, str]:
    parts = [p.strip("`") for p in name.split(".")]
    return (".".join(parts[:-1]) or None), parts[-1]


def ensure_database(spark: SparkSession, database: str) -> None:
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def new_version_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    database, table = _split(name)
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    base = root or storage_root(spark)
    return f"{base}/{database or 'default'}/{table}/v{stamp}-{uuid.uuid4().hex[:12]}"


def replace_table(df: DataFrame, name: str, *, root: str | None = None) -> DataFrame:
    """Store ``df`` as table ``name``, replacing the rows and schema of any earlier table.

    The query runs and its rows are written before the old table is touched.
    Only external tables are replaced: dropping one leaves its files in
    place, while dropping a managed table would delete files this library did
    not write, so a managed table of that name is refused before any work.
    Returns the stored table read back by name.
    """
    spark = df.sparkSession
    database, _ = _split(name)
    if database:
        ensure_database(spark, database)
    if table_exists(spark, name) and table_location(spark, name) is None:
        raise ValueError(f"{name} is a managed table; it is not replaced, to keep its files")
    path = new_version_path(spark, name, root)
    df.write.mode("errorifexists").parquet(path)
    _require_files(spark, path, df.schema)
    _point_table(spark, name, path, df.schema)
    return spark.table(quote_name(name))


def _require_files(spark: SparkSession, path: str, schema: StructType) -> None:
    """Refuse a folder without files, since Spark writes one even for no rows.

    Executors that do not share the folder leave their files on their own disks.
    """
    if not spark.read.schema(schema).parquet(path).inputFiles():
        raise FileNotFoundError(
            f"no written file is in {path}; name a folder that the whole cluster shares in {STORAGE_ROOT_CONF}"
        )


def _columns(schema: StructType) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in schema]


def _point_table(spark: SparkSession, name: str, path: str, schema: StructType) -> None:
    """Let the external table ``name`` show the files at ``path``.

    With unchanged columns this is one catalog change, so the name always leads
    to a whole table.  Other columns need a new entry in place of the old one.
    """
    if table_exists(spark, name):
        if _columns(spark.table(quote_name(name)).schema) == _columns(schema):
            spark.sql(f"ALTER TABLE {quote_name(name)} SET LOCATION '{path}'")
            spark.catalog.refreshTable(quote_name(name))
            return
        spark.sql(f"DROP TABLE {quote_name(name)}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def load_table(
    spark: SparkSession,
    name: str,
    columns: Iterable[str],
    *,
    order_by: Iterable[str] | None = None,
) -> DataFrame:
    """Read the given columns of a stored table, optionally ordered."""
    df = spark.table(quote_name(name)).select(*[f"`{c}`" for c in columns])
    if order_by:
        df = df.orderBy(*order_by)
    return df


def load_release_list(
    spark: SparkSession,
    name: str,
    columns: Iterable[str] = ("tin", "vtin", "cnt_bene_id", "cnt_clm_id"),
    *,
    order_by: str = "tin",
) -> DataFrame:
    """The release columns of a stored release table, ordered by identifier."""
    return load_table(spark, name, columns, order_by=[order_by])


def register_parquet_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Make the Parquet folder at ``path`` readable as table ``name``.

    An external table of that name is pointed at the folder and shows its
    columns.  A managed table is refused, since its own rows would be lost.
    """
    database, _ = _split(name)
    if database:
        ensure_database(spark, database)
    if table_exists(spark, name) and table_location(spark, name) is None:
        raise ValueError(f"{name} is a managed table; it is not pointed at {path}, to keep its files")
    _point_table(spark, name, path, spark.read.parquet(path).schema)
    return spark.table(quote_name(name))


def table_location(spark: SparkSession, name: str) -> str | None:
    """Folder of an external table; None for a managed or missing table."""
    try:
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").collect()
    except AnalysisException:
        return None
    info = {r["col_name"]: r["data_type"] for r in rows}
    if info.get("Type", "").upper() != "EXTERNAL":
        return None
    return info.get("Location")


def register_folders(
    spark: SparkSession, folders: Mapping[str, str], database: str
) -> dict[str, DataFrame]:
    """Register each named Parquet folder as ``database.name``."""
    return {
        table: register_parquet_table(spark, f"{database}.{table}", path)
        for table, path in folders.items()
    }
