"""Profiles of stacked records: identifier formats, sizes and heavy identifiers.

The estimates use sketches that merge map-side: each task builds a small
HyperLogLog sketch per group and only the sketches are shuffled, so a group
holding a third of all records costs one sketch per task, not its records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idrelease.session import checkpoint_dir

# Format classes of identifier text, checked in this order.
SENTINEL_CLASS = "sentinel"
NINE_DIGITS_CLASS = "nine_digits"
EMPTY_CLASS = "empty"
OTHER_CLASS = "other"


def format_class(tin: Column, sentinels: Sequence[str] = ("000000000",)) -> Column:
    """'sentinel', 'nine_digits' (nine ASCII digits), 'empty' or 'other'."""
    return (
        F.when(tin.isin(list(sentinels)), F.lit(SENTINEL_CLASS))
        .when(tin.rlike(r"^[0-9]{9}\z"), F.lit(NINE_DIGITS_CLASS))
        .when(tin == F.lit(""), F.lit(EMPTY_CLASS))
        .otherwise(F.lit(OTHER_CLASS))
    )


def tin_format_profile(
    records: DataFrame, *, id_column: str = "tin", sentinels: Sequence[str] = ("000000000",)
) -> DataFrame:
    """Records and distinct identifiers per format class; nothing is cleaned."""
    tin = F.col(id_column)
    return records.groupBy(format_class(tin, sentinels).alias("format_class")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(tin).alias("distinct_tins"),
    )


def _estimate(col: str, lg_k: int) -> Column:
    # A sketch leaves out empty text, so every value gets a letter in front.
    value = F.concat(F.lit("v"), F.col(col).cast("string"))
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double")


def approx_distinct_counts(
    records: DataFrame,
    *,
    by: str = "tin",
    columns: Sequence[str] = ("bene_id", "clm_id"),
    names: Sequence[str] = ("est_bene", "est_clm"),
    lg_k: int = 14,
) -> DataFrame:
    """Per group, HyperLogLog estimates of the distinct non-NULL values of each column.

    With ``lg_k=14`` the relative standard error is about 0.8%; small groups
    are counted almost exactly.  Never use these in place of exact counts in a
    release.
    """
    return records.groupBy(by).agg(*[_estimate(c, lg_k).alias(n) for c, n in zip(columns, names)])


def approx_cardinality_profile(
    records: DataFrame,
    *,
    columns: Sequence[str] = ("tin", "bene_id", "clm_id"),
    names: Sequence[str] = ("est_tins", "est_benes", "est_claims"),
    lg_k: int = 18,
) -> DataFrame:
    """One row: exact record count and distinct-value estimates (about 0.2% error)."""
    return records.agg(
        F.count(F.lit(1)).alias("records"),
        *[_estimate(c, lg_k).alias(n) for c, n in zip(columns, names)],
    )


def group_size_quantiles(
    df: DataFrame,
    column: str = "cnt_bene_id",
    probabilities: Sequence[float] = (0.5, 0.9, 0.99),
    *,
    accuracy: int = 10_000,
) -> DataFrame:
    """One row per probability with an approximate quantile that occurs in the data.

    ``percentile_approx`` keeps a mergeable summary per task; its rank error
    is at most 1/accuracy of the row count.  An empty input gives NULLs.
    """
    ps = [float(p) for p in probabilities]
    q = F.percentile_approx(F.col(column), ps, accuracy)
    one = df.agg(q.alias("q"))
    return one.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(p).alias("p"), F.col("q")[i].cast("bigint").alias("value"))
                    for i, p in enumerate(ps)
                ]
            )
        )
    )


def heavy_hitters(
    records: DataFrame,
    *,
    id_column: str = "tin",
    min_share: float = 0.0095,
) -> DataFrame:
    """Identifiers holding at least ``min_share`` of all records, with their share.

    Counts per identifier are combined map-side, so the shuffle carries one
    partial count per identifier and task.  The total comes from the same
    per-identifier counts, summed in a second small pass.
    """
    checkpoint_dir(records.sparkSession)
    counts = records.groupBy(id_column).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.checkpoint(eager=True)
    total = counts.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return counts.select(id_column, F.lit(None).cast("double").alias("est_share")).limit(0)
    return counts.select(
        id_column, (F.col("n") / F.lit(float(total))).alias("est_share")
    ).where(F.col("est_share") >= F.lit(min_share))
