"""Column metadata in information-schema shape, and discovery over it.

Discovery works on a DataFrame of column metadata (``table_catalog``,
``table_schema``, ``table_name``, ``column_name``, ``ordinal_position``,
``data_type``, ``is_nullable``).  Such a frame can come from a stored
metadata table, from the Spark catalog of a database, or from the schemas of
Parquet folders.  Its size grows with the number of tables, not with rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("table_catalog", T.StringType(), False),
        T.StructField("table_schema", T.StringType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("ordinal_position", T.IntegerType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("is_nullable", T.StringType(), False),
    ]
)


def _lowered(names: Iterable[str]) -> list[str]:
    wanted = sorted({n.lower() for n in names})
    if not wanted:
        raise ValueError("no column names to look for")
    return wanted


def _scope(catalog: DataFrame, table_catalog: str | None, table_schema: str | None):
    cond = F.lit(True)
    if table_catalog is not None:
        cond = cond & (F.col("table_catalog") == F.lit(table_catalog))
    if table_schema is not None:
        cond = cond & (F.col("table_schema") == F.lit(table_schema))
    return cond


def discover_columns(
    catalog: DataFrame,
    names: Iterable[str],
    *,
    table_catalog: str | None = None,
    table_schema: str | None = None,
    tables: Iterable[str] | None = None,
) -> DataFrame:
    """(table_name, column_name) pairs whose column is one of ``names``.

    Names match whole and without regard to case, so ``tax_num_hash`` does not
    match ``tax_num``.  Catalog and schema match exactly.  A table with two
    wanted columns gives two rows.  Rows are ordered by table, then column.
    """
    cond = _scope(catalog, table_catalog, table_schema) & F.lower(F.col("column_name")).isin(
        _lowered(names)
    )
    if tables is not None:
        cond = cond & F.lower(F.col("table_name")).isin(_lowered(tables))
    return catalog.where(cond).select("table_name", "column_name").orderBy(
        "table_name", "column_name"
    )


def source_schema_check(
    catalog: DataFrame,
    names: Iterable[str],
    carry: Iterable[str] = ("bene_id", "clm_id"),
    *,
    table_catalog: str | None = None,
    table_schema: str | None = None,
) -> DataFrame:
    """One row per discovered source with its identifier type and the carried columns it has.

    Output columns: ``table_name``, ``column_name``, ``tin_type`` and one
    boolean ``has_<column>`` per carried column.
    """
    carry = list(carry)
    scoped = catalog.where(_scope(catalog, table_catalog, table_schema))
    sources = scoped.where(F.lower(F.col("column_name")).isin(_lowered(names))).select(
        "table_name", "column_name", F.col("data_type").alias("tin_type")
    )
    present = (
        scoped.where(F.lower(F.col("column_name")).isin(_lowered(carry)))
        .groupBy("table_name")
        .agg(
            *[
                F.max(F.lower(F.col("column_name")) == F.lit(c.lower())).alias(f"has_{c}")
                for c in carry
            ]
        )
    )
    return (
        sources.join(present, "table_name", "left")
        .select(
            "table_name",
            "column_name",
            "tin_type",
            *[F.coalesce(F.col(f"has_{c}"), F.lit(False)).alias(f"has_{c}") for c in carry],
        )
        .orderBy("table_name", "column_name")
    )


def require_complete_sources(check_rows: list, carry: Iterable[str]) -> None:
    """Raise naming every source that lacks a carried column, or when there is none."""
    carry = list(carry)
    if not check_rows:
        raise ValueError("no source table has a wanted identifier column")
    missing = sorted(
        {
            f"{r['table_name']} (lacks {', '.join(c for c in carry if not r[f'has_{c}'])})"
            for r in check_rows
            if not all(r[f"has_{c}"] for c in carry)
        }
    )
    if missing:
        raise ValueError("source tables lack counted columns: " + "; ".join(missing))


def sql_type_name(data_type: T.DataType) -> str:
    """Upper-case SQL name of a Spark type, e.g. ``STRING`` or ``ARRAY<STRING>``."""
    return data_type.simpleString().upper()


def catalog_from_schemas(
    spark: SparkSession,
    schemas: Mapping[str, T.StructType],
    *,
    table_catalog: str,
    table_schema: str,
) -> DataFrame:
    """Metadata rows for tables given by name and schema, in file column order."""
    rows = [
        (table_catalog, table_schema, table, field.name, pos, sql_type_name(field.dataType), "YES")
        for table, schema in schemas.items()
        for pos, field in enumerate(schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def catalog_from_spark(
    spark: SparkSession,
    database: str,
    *,
    table_catalog: str | None = None,
    include_temporary: bool = False,
) -> DataFrame:
    """Metadata rows for the tables of one Spark database, read from the catalog API.

    Session views are listed by ``listTables`` too; they are skipped unless
    ``include_temporary`` is set.
    """
    label = table_catalog or spark.catalog.currentCatalog()
    schemas = {}
    for table in spark.catalog.listTables(database):
        if table.isTemporary and not include_temporary:
            continue
        schemas[table.name] = spark.table(f"`{database}`.`{table.name}`").schema
    return catalog_from_schemas(spark, schemas, table_catalog=label, table_schema=database)
