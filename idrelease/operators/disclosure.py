"""Small-cell suppression, sentinel removal and reports on what they removed.

All functions take the per-identifier summary of
:func:`idrelease.operators.counts.distinct_counts`.  That summary has one row
per identifier, so everything here works on data that is already reduced.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def suppress_small_cells(
    summary: DataFrame, count_column: str = "cnt_bene_id", threshold: int = 10
) -> DataFrame:
    """Keep groups whose count is strictly greater than ``threshold``."""
    return summary.where(F.col(count_column) > F.lit(threshold))


def _not_sentinel(column: str, values: Sequence[str]) -> Column:
    col = F.col(column)
    if not values:
        return F.lit(True)
    return col.isNull() | ~col.isin(list(values))


def exclude_values(
    summary: DataFrame, column: str = "tin", values: Iterable[str] = ("000000000",)
) -> DataFrame:
    """Drop rows whose identifier equals one of ``values`` exactly; nothing is trimmed."""
    return summary.where(_not_sentinel(column, list(values)))


def with_placeholder(
    df: DataFrame,
    name: str = "vtin",
    *,
    width: int = 20,
    after: str = "tin",
) -> DataFrame:
    """Insert a column of ``width`` spaces right after column ``after``."""
    cols = []
    for c in df.columns:
        cols.append(F.col(f"`{c}`"))
        if c == after:
            cols.append(F.lit(" " * width).alias(name))
    return df.select(*cols)


def released(
    summary: DataFrame,
    *,
    count_column: str = "cnt_bene_id",
    threshold: int = 10,
    id_column: str = "tin",
    sentinels: Sequence[str] = ("000000000",),
) -> DataFrame:
    """Summary rows that pass both the threshold and the sentinel rule."""
    return exclude_values(
        suppress_small_cells(summary, count_column, threshold), id_column, sentinels
    )


def release_flag(
    count: Column, tin: Column, threshold: int, sentinels: Sequence[str]
) -> Column:
    """Boolean expression: a group with this count and identifier is released."""
    keep = count > F.lit(threshold)
    if sentinels:
        keep = keep & (tin.isNull() | ~tin.isin(list(sentinels)))
    return keep


def suppressed_groups(
    summary: DataFrame,
    *,
    count_column: str = "cnt_bene_id",
    threshold: int = 10,
    id_column: str = "tin",
    sentinels: Sequence[str] = ("000000000",),
) -> DataFrame:
    """Rows withheld from the release, with ``reason`` 'small_cell' or 'sentinel'."""
    small = F.col(count_column) <= F.lit(threshold)
    reason = F.when(small, F.lit("small_cell")).otherwise(F.lit("sentinel"))
    withheld = small | F.col(id_column).isin(list(sentinels)) if sentinels else small
    return summary.where(withheld).withColumn("reason", reason)


def suppression_summary(
    summary: DataFrame,
    *,
    count_column: str = "cnt_bene_id",
    count_columns: Sequence[str] = ("cnt_bene_id", "cnt_clm_id"),
    records_column: str = "n_records",
    threshold: int = 10,
    id_column: str = "tin",
    sentinels: Sequence[str] = ("000000000",),
) -> DataFrame:
    """One row: records, summary size, rows removed by each rule, and what is kept.

    ``summary`` must carry the per-identifier record count in
    ``records_column``.  Sums are 0, not NULL, when nothing is released.
    """
    count = F.col(count_column)
    tin = F.col(id_column)
    is_sentinel = tin.isin(list(sentinels)) if sentinels else F.lit(False)
    keep = release_flag(count, tin, threshold, sentinels)
    bene, clm = count_columns
    return summary.agg(
        F.coalesce(F.sum(records_column), F.lit(0)).cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("summary_tins"),
        F.count_if(count <= F.lit(threshold)).alias("small_cell_tins"),
        F.count_if(is_sentinel & (count > F.lit(threshold))).alias("sentinel_tins"),
        F.count_if(keep).alias("released_tins"),
        F.coalesce(F.sum(F.when(keep, F.col(bene))), F.lit(0)).cast("bigint").alias(
            "released_bene_sum"
        ),
        F.coalesce(F.sum(F.when(keep, F.col(clm))), F.lit(0)).cast("bigint").alias(
            "released_clm_sum"
        ),
    )


def group_size_histogram(
    summary: DataFrame,
    *,
    count_column: str = "cnt_bene_id",
    records_column: str = "n_records",
) -> DataFrame:
    """Per distinct count value: how many groups have it and how many records they hold."""
    return summary.groupBy(count_column).agg(
        F.count(F.lit(1)).alias("tins"),
        F.sum(records_column).cast("bigint").alias("records"),
    )


def threshold_sweep(
    summary: DataFrame,
    thresholds: Iterable[int] = range(0, 51),
    *,
    count_column: str = "cnt_bene_id",
    count_columns: Sequence[str] = ("cnt_bene_id", "cnt_clm_id"),
    id_column: str = "tin",
    sentinels: Sequence[str] = ("000000000",),
) -> DataFrame:
    """Release size and count sums for each candidate threshold.

    Each summary row is mapped to the number of thresholds below its count,
    and only those few buckets (one more than there are thresholds) are
    aggregated; a suffix sum over the buckets then gives every threshold at
    once, with no join between thresholds and groups.
    """
    ts = sorted({int(t) for t in thresholds})
    if not ts:
        raise ValueError("no thresholds given")
    spark = summary.sparkSession
    bene, clm = count_columns
    count = F.col(count_column)
    below = F.size(F.filter(F.array(*[F.lit(t) for t in ts]), lambda t: t < count))
    buckets = (
        exclude_values(summary, id_column, sentinels)
        .groupBy(below.alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(bene).alias("b"),
            F.sum(clm).alias("c"),
        )
    )
    grid = spark.createDataFrame([(i, t) for i, t in enumerate(ts)], "idx int, threshold int")
    # A row in bucket k has count above thresholds ts[0..k-1]; threshold i
    # keeps every bucket k > i.  The grid has one row per threshold, so the
    # window below sorts a frame of that size only.
    suffix = Window.orderBy(F.col("idx").desc()).rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.join(buckets, grid["idx"] + 1 == buckets["bucket"], "left")
    return filled.select(
        F.col("threshold"),
        F.sum(F.coalesce(F.col("n"), F.lit(0))).over(suffix).cast("bigint").alias(
            "released_tins"
        ),
        F.sum(F.coalesce(F.col("b"), F.lit(0))).over(suffix).cast("bigint").alias(
            "released_bene_sum"
        ),
        F.sum(F.coalesce(F.col("c"), F.lit(0))).over(suffix).cast("bigint").alias(
            "released_clm_sum"
        ),
    )
