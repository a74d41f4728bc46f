"""Exact distinct counts per identifier.

``count(DISTINCT a), count(DISTINCT b) GROUP BY tin`` is planned by Catalyst as
an Expand, a partial aggregate that removes repeats map-side, a shuffle keyed
on (tin, value) and a second aggregate keyed on tin.  The big shuffle is
therefore spread by value, so one identifier that holds a third of all records
is still split across tasks; the second shuffle only moves per-partition
partial counts.  ``collect_set`` would instead hold a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_counts(
    records: DataFrame,
    by: str | Sequence[str] = "tin",
    columns: Sequence[str] = ("bene_id", "clm_id"),
    *,
    prefix: str = "cnt_",
    records_column: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """One row per group with the exact number of distinct non-NULL values of each column.

    With ``records_column`` the row also holds the number of records of the
    group, repeats included.  The values are dealt out to the session's shuffle
    partitions, or to ``tasks`` tasks.  A number that follows the number of
    records keeps the memory of each task the same, however many there are.
    """
    keys = [by] if isinstance(by, str) else list(by)
    if tasks:
        return _counts_in_tasks(records, keys, columns, prefix, records_column, tasks)
    aggs = [F.count_distinct(F.col(c)).alias(prefix + c) for c in columns]
    if records_column:
        aggs.append(F.count(F.lit(1)).alias(records_column))
    return records.groupBy(*keys).agg(*aggs)


def _counts_in_tasks(
    records: DataFrame,
    keys: list[str],
    columns: Sequence[str],
    prefix: str,
    records_column: str | None,
    tasks: int,
) -> DataFrame:
    """Each record gives a row per column, with that column's value alone; equal rows meet in one task."""
    names = [f"_value_{i}" for i in range(len(columns))]
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("_kind"),
                *[F.when(F.lit(i == j), F.col(c)).alias(names[j]) for j, c in enumerate(columns)],
            )
            for i in range(len(columns))
        ]
    )
    distinct = [*keys, "_kind", *names]
    values = (
        records.select(*keys, F.inline(entries))
        .repartition(tasks, *distinct)
        .groupBy(*distinct)
        .agg(F.count(F.lit(1)).alias("_records"))
    )
    aggs = [F.count(name).alias(prefix + c) for name, c in zip(names, columns)]
    if records_column:
        first = F.when(F.col("_kind") == 0, F.col("_records")).otherwise(0)
        aggs.append(F.sum(first).alias(records_column))
    return values.groupBy(*keys).agg(*aggs)


def per_source_counts(
    tagged_records: DataFrame,
    summary: DataFrame,
    *,
    by: str = "tin",
    columns: Sequence[str] = ("bene_id", "clm_id"),
    prefix: str = "cnt_",
    source_prefix: str = "src_",
    short_names: dict[str, str] | None = None,
) -> DataFrame:
    """Distinct counts within each (table, column) source beside the cross-source totals.

    ``tagged_records`` carries ``table_name`` and ``column_name``; ``summary``
    is :func:`distinct_counts` of the same records.  Every identifier has at
    most one row per source, so the join on the identifier is not skewed.
    """
    short_names = short_names or {}
    per_source = tagged_records.groupBy(by, "table_name", "column_name").agg(
        *[
            F.count_distinct(F.col(c)).alias(source_prefix + short_names.get(c, c))
            for c in columns
        ]
    )
    return per_source.join(summary, by, "inner").select(
        by,
        "table_name",
        "column_name",
        *[source_prefix + short_names.get(c, c) for c in columns],
        *[prefix + c for c in columns],
    )


#: Sources that one mask holds; the sign bit stays free.
MASK_BITS = 63


def per_source_counts_one_pass(
    tagged_records: DataFrame,
    sources: Sequence[tuple[str, str]],
    *,
    by: str = "tin",
    columns: Sequence[str] = ("bene_id", "clm_id"),
    prefix: str = "cnt_",
    source_prefix: str = "src_",
    short_names: dict[str, str] | None = None,
) -> DataFrame:
    """The result of :func:`per_source_counts`, reading the records once.

    ``sources`` lists the (table, column) pairs the records are tagged with,
    each given one bit in one of as many masks as they need.  Records are grouped by (identifier,
    column, value) with the ``bit_or`` of their source bits: a hash
    aggregate with a map-side partial, spread by value.  The set bits are
    expanded to per-source rows and counted, and each value credits its
    total to its lowest source bit, so a window over the identifier's
    per-source rows (at most one per source) sums the totals.  A marker
    entry per record keeps sources whose counted columns are all NULL.
    """
    pairs = list(dict.fromkeys((t, c) for t, c in sources))
    if not pairs:
        raise ValueError("there are no sources to count")
    short_names = short_names or {}
    sid = None
    for i, (t, c) in enumerate(pairs):
        hit = (F.col("table_name") == F.lit(t)) & (F.col("column_name") == F.lit(c))
        sid = F.when(hit, F.lit(i)) if sid is None else sid.when(hit, F.lit(i))
    # A record of an unlisted source would have no bit and drop out of every count.
    sid = sid.otherwise(F.raise_error(F.lit("a record is tagged with a source not in the list")))
    marker = "\x00row"
    entries = F.array(
        F.struct(F.lit(marker).alias("_kind"), F.lit("").alias("_value")),
        *[F.struct(F.lit(c).alias("_kind"), F.col(c).cast("string").alias("_value")) for c in columns],
    )
    masks = range(-(-len(pairs) // MASK_BITS))
    bit = F.expr(f"shiftleft(1L, _sid % {MASK_BITS})")
    by_value = (
        tagged_records.where(F.col(by).isNotNull())
        .select(by, sid.alias("_sid"), F.inline(entries))
        .where(F.col("_value").isNotNull())
        .groupBy(by, "_kind", "_value")
        .agg(*[F.bit_or(F.when(F.floor(F.col("_sid") / MASK_BITS) == m, bit).otherwise(0)).alias(f"_mask_{m}") for m in masks])
    )
    held = F.array(*[f"_mask_{m}" for m in masks])
    places = F.sequence(F.lit(0), F.lit(len(pairs) - 1))
    ids = F.filter(
        places,
        lambda i: F.getbit(F.get(held, F.floor(i / MASK_BITS).cast("int")), i % MASK_BITS) == 1,
    )
    kind = F.col("_kind")
    owned = F.col("_sid") == F.col("_low")
    per_source = (
        by_value.select(by, "_kind", ids.alias("_ids"))
        .select(by, "_kind", F.get("_ids", F.lit(0)).alias("_low"), F.explode("_ids").alias("_sid"))
        .groupBy(by, "_sid")
        .agg(
            *[
                F.count_if(kind == F.lit(c)).alias(source_prefix + short_names.get(c, c))
                for c in columns
            ],
            *[F.count_if((kind == F.lit(c)) & owned).alias(f"_own_{i}") for i, c in enumerate(columns)],
        )
    )
    names = F.array(*[F.struct(F.lit(t).alias("t"), F.lit(c).alias("c")) for t, c in pairs])
    picked = F.element_at(names, F.col("_sid") + 1)
    whole = Window.partitionBy(by)
    return per_source.select(
        by,
        picked["t"].alias("table_name"),
        picked["c"].alias("column_name"),
        *[source_prefix + short_names.get(c, c) for c in columns],
        *[F.sum(f"_own_{i}").over(whole).cast("bigint").alias(prefix + c)
          for i, c in enumerate(columns)],
    )


def source_record_counts(
    scanned: DataFrame,
    *,
    id_column: str = "tin",
    carry: Sequence[str] = ("bene_id", "clm_id"),
    null_names: dict[str, str] | None = None,
) -> DataFrame:
    """Per (table, column) source: rows read, records with an identifier, NULL counts.

    ``scanned`` holds every source row, NULL identifiers included, tagged with
    ``table_name`` and ``column_name``.
    """
    null_names = null_names or {}
    tin = F.col(id_column)
    return scanned.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(tin).alias("records"),
        F.count_if(tin.isNull()).alias("null_tin"),
        *[
            F.count_if(tin.isNotNull() & F.col(c).isNull()).alias(
                "null_" + null_names.get(c, c)
            )
            for c in carry
        ],
        F.count_distinct(tin).alias("distinct_tins"),
    )
