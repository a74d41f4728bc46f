"""Turn identifier columns of many tables into one stacked record set.

A *source* is a (table, identifier column) pair.  Each source row with a
non-NULL identifier becomes one record ``(tin, bene_id, clm_id)``.  A table
with two identifier columns is read once; its rows are expanded into one
record per column with ``inline``, which gives the same records as reading the
table once per column.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TableResolver = Callable[[str], DataFrame]


@dataclass(frozen=True)
class SourceTable:
    """One table and the identifier columns found in it."""

    table_name: str
    id_columns: tuple[str, ...]
    frame: DataFrame


def group_pairs(pairs: Iterable[tuple[str, str]]) -> dict[str, tuple[str, ...]]:
    """Group (table, column) pairs by table, keeping first-seen order and dropping repeats."""
    grouped: dict[str, list[str]] = {}
    for table, column in pairs:
        cols = grouped.setdefault(table, [])
        if column not in cols:
            cols.append(column)
    return {t: tuple(c) for t, c in grouped.items()}


def source_tables(
    pairs: Iterable[tuple[str, str]], resolve: TableResolver
) -> list[SourceTable]:
    """Resolve each table of the discovered pairs once."""
    return [
        SourceTable(table, cols, resolve(table)) for table, cols in group_pairs(pairs).items()
    ]


def validate_sources(sources: Sequence[SourceTable], carry: Iterable[str]) -> None:
    """Raise naming every table that lacks an identifier or carried column."""
    if not sources:
        raise ValueError("no source table has a wanted identifier column")
    problems = []
    for src in sources:
        have = {c.lower() for c in src.frame.columns}
        lacking = [c for c in (*src.id_columns, *carry) if c.lower() not in have]
        if lacking:
            problems.append(f"{src.table_name} (lacks {', '.join(lacking)})")
    if problems:
        raise ValueError("source tables lack required columns: " + "; ".join(problems))


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def align_columns(
    df: DataFrame,
    id_column: str,
    carry: Sequence[str] = ("bene_id", "clm_id"),
    *,
    alias: str = "tin",
) -> DataFrame:
    """Rename one identifier column to ``alias`` as text and keep the carried columns."""
    return df.select(_quoted(id_column).cast("string").alias(alias), *[_quoted(c) for c in carry])


def drop_null_ids(df: DataFrame, column: str = "tin") -> DataFrame:
    """Drop records whose identifier is NULL; NULL carried values stay."""
    return df.where(F.col(column).isNotNull())


def _common_types(frames: Sequence[DataFrame]) -> dict[str, T.DataType]:
    types: dict[str, set] = {}
    for df in frames:
        for field in df.schema.fields:
            types.setdefault(field.name, set()).add(field.dataType.simpleString())
    return {name: T.StringType() for name, kinds in types.items() if len(kinds) > 1}


def union_sources(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack aligned record sets, keeping duplicates (UNION ALL).

    A column whose type differs between inputs is cast to text in every input
    first, so a numeric source never forces the others to a number and their
    leading zeros survive.
    """
    frames = list(frames)
    if not frames:
        raise ValueError("no sources to stack")
    recast = _common_types(frames)
    if recast:
        frames = [
            df.select(
                *[
                    _quoted(c).cast(recast[c]).alias(c) if c in recast else _quoted(c)
                    for c in df.columns
                ]
            )
            for df in frames
        ]
    return functools.reduce(lambda a, b: a.unionByName(b), frames)


def scan_table(
    src: SourceTable,
    carry: Sequence[str],
    *,
    alias: str = "tin",
    tag: bool = False,
) -> DataFrame:
    """One record per row and identifier column of one table, NULL identifiers included.

    With ``tag`` the records carry ``table_name`` and ``column_name``.
    """
    carried = [_quoted(c) for c in carry]
    if len(src.id_columns) == 1:
        (column,) = src.id_columns
        tags = (
            [F.lit(src.table_name).alias("table_name"), F.lit(column).alias("column_name")]
            if tag
            else []
        )
        return src.frame.select(*tags, _quoted(column).cast("string").alias(alias), *carried)
    entries = []
    for column in src.id_columns:
        fields = [F.lit(column).alias("column_name")] if tag else []
        entries.append(F.struct(*fields, _quoted(column).cast("string").alias(alias)))
    exploded = src.frame.select(F.inline(F.array(*entries)), *carried)
    tags = [F.lit(src.table_name).alias("table_name"), F.col("column_name")] if tag else []
    return exploded.select(*tags, F.col(alias), *carried)


def scan_sources(
    sources: Sequence[SourceTable],
    carry: Sequence[str] = ("bene_id", "clm_id"),
    *,
    alias: str = "tin",
    tag: bool = False,
) -> DataFrame:
    """Every source table read once, one record per row and identifier column."""
    if not sources:
        raise ValueError("no sources to stack")
    return union_sources([scan_table(s, carry, alias=alias, tag=tag) for s in sources])


def stack_sources(
    sources: Sequence[SourceTable],
    carry: Sequence[str] = ("bene_id", "clm_id"),
    *,
    alias: str = "tin",
    tag: bool = False,
) -> DataFrame:
    """Stacked records with a non-NULL identifier, duplicates kept."""
    return drop_null_ids(scan_sources(sources, carry, alias=alias, tag=tag), alias)


def staging_view(df: DataFrame, name: str = "temp_tin_records") -> DataFrame:
    """Register ``df`` as a session view, replacing any earlier one, and return it by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(f"`{name}`")
