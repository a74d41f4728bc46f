"""Counts, coverage and ordered views of a release list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idrelease.session import checkpoint_dir


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    """One row holding the number of rows; an empty input gives 0."""
    return df.agg(F.count(F.lit(1)).alias(name))


def token_audit(df: DataFrame, token_column: str = "vtin") -> DataFrame:
    """Total, non-NULL and NULL token counts in one row."""
    token = F.col(token_column)
    return df.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count(token).alias("non_null_vtins"),
        F.count_if(token.isNull()).alias("null_vtins"),
    )


def coverage(df: DataFrame, token_column: str = "vtin") -> DataFrame:
    """Token coverage in one row, with distinct tokens and an unrounded success rate.

    ``success_pct`` is NULL for an empty input.  ``distinct_vtins`` below
    ``non_null_vtins`` means tokens collide.
    """
    token = F.col(token_column)
    stats = df.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count(token).alias("non_null_vtins"),
        F.count_if(token.isNull()).alias("null_vtins"),
        F.count_distinct(token).alias("distinct_vtins"),
    )
    return stats.withColumn(
        "success_pct",
        F.try_divide(F.col("non_null_vtins").cast("double") * F.lit(100.0), F.col("total_records")),
    )


def split_by_outcome(df: DataFrame, token_column: str = "vtin") -> tuple[DataFrame, DataFrame]:
    """Rows that received a token, and rows whose token is NULL."""
    token = F.col(token_column)
    return df.where(token.isNotNull()), df.where(token.isNull())


def with_outcome(df: DataFrame, token_column: str = "vtin", name: str = "has_token") -> DataFrame:
    """Add a boolean telling whether the row received a token."""
    return df.withColumn(name, F.col(token_column).isNotNull())


def top_k(
    df: DataFrame,
    k: int = 10,
    *,
    by: str = "cnt_bene_id",
    tie: str = "tin",
    token_column: str | None = "vtin",
) -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties broken by ``tie`` ascending.

    Planned as TakeOrderedAndProject: every partition keeps its own top ``k``.
    """
    if token_column:
        df = df.where(F.col(token_column).isNotNull())
    return df.orderBy(F.col(by).desc(), F.col(tie).asc()).limit(k)


def examples(
    df: DataFrame, n: int = 5, *, id_column: str = "tin", token_column: str = "vtin"
) -> DataFrame:
    """The first ``n`` successful (identifier, token) pairs in identifier order."""
    return (
        df.where(F.col(token_column).isNotNull())
        .select(id_column, token_column)
        .orderBy(id_column)
        .limit(n)
    )


def preview(df: DataFrame, n: int = 10, *, order_by: str = "tin") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order."""
    return df.orderBy(order_by).limit(n)


def with_position(
    df: DataFrame,
    order: Sequence,
    *,
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows 1, 2, 3 ... in the given total order, without a single-task window.

    The frame is range-partitioned on the order and checkpointed, which fixes
    its partitions.  Each row's place in its partition is then added to the
    rows of the partitions before.  ``order`` must be a total order for the
    numbering to be repeatable.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    # The id holds the partition above bit 33 and the place in it, from 0, below.
    placed = ranged.withColumn("_at", F.monotonically_increasing_id())
    part = F.shiftright("_at", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("_before") + 1
    # One row per partition.
    numbered = placed.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.select(place.alias(name), *[f"`{c}`" for c in df.columns])
