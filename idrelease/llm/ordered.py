"""Running sums and running maxima over ordered rows, also where one key holds most rows.

A window partitioned by key puts a whole key into one task.  Here the rows are
first dealt into contiguous ranges of (keys, order), so a large key spans
several ranges.  Each range is scanned on its own, and what the earlier ranges
of the same key add up to is carried in from a table of one row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idrelease.llm.storage import stored
from idrelease.llm.text import free_names


def running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    *,
    sums: dict[str, str] | None = None,
    latest: dict[str, str] | None = None,
) -> DataFrame:
    """``df`` with running values of each key's rows, the row itself included.

    ``sums`` maps a new column to the column it adds up.  ``latest`` maps a new
    column to one whose greatest value so far is wanted; with a struct that
    starts with the order columns, that is the latest row that has a value.
    ``order`` should tell the rows of a key apart: rows equal in keys and order
    stay in one range and follow each other in any order.  Null keys form a key.
    """
    sums, latest = sums or {}, latest or {}
    span, first, at, key, before = free_names(df, "span", "first_span", "at", "key", "before")
    measures = {out: (F.sum, source) for out, source in sums.items()}
    measures |= {out: (F.max, source) for out, source in latest.items()}
    dealt = stored(df.repartitionByRange(*keys, *order).withColumn(span, F.spark_partition_id()))
    by_key = Window.partitionBy(*keys).orderBy(span)
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        dealt.groupBy(*keys, span)
        .agg(*[f(source).alias(out) for out, (f, source) in measures.items()])
        .withColumn(first, F.min(span).over(Window.partitionBy(*keys)))
        .select(*keys, span, first, *[f(out).over(earlier).alias(out) for out, (f, _) in measures.items()])
        # Only the first key of a range can have begun in an earlier one.
        .where(F.col(span) > F.col(first))
        .select(F.col(span).alias(at), F.struct(*keys).alias(key), F.struct(*measures).alias(before))
    )
    within = Window.partitionBy(*keys, span).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    here = dealt.select("*", *[f(source).over(within).alias(out) for out, (f, source) in measures.items()])
    same = (F.col(span) == F.col(at)) & F.struct(*keys).eqNullSafe(F.col(key))
    joined = here.join(carried, same, "left")
    totals = {out: F.coalesce(F.col(f"{before}.{out}"), F.lit(0)) + F.coalesce(F.col(out), F.lit(0)) for out in sums}
    totals |= {out: F.greatest(F.col(f"{before}.{out}"), F.col(out)) for out in latest}
    return joined.select(*df.columns, *[total.alias(out) for out, total in totals.items()])
