"""Releases over receipt time: as of a cutoff, crossing times and daily progress.

Every function takes stacked records that carry the receipt timestamp of
their claim row.  Counts only grow as claims arrive, so an identifier, once
released, stays released.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idrelease.operators.counts import distinct_counts
from idrelease.operators.disclosure import release_flag, released

_DAY_MICROS = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int"))


def _instant(cutoff: _dt.datetime) -> Column:
    if cutoff.tzinfo is None:
        raise ValueError("the cutoff must carry a time zone")
    return F.lit(cutoff.astimezone(_dt.timezone.utc))


def received_by(records: DataFrame, cutoff: _dt.datetime, ts_column: str = "clm_rcvd_ts"):
    """Records whose claim was received at or before ``cutoff``."""
    return records.where(F.col(ts_column) <= _instant(cutoff))


def release_as_of(
    records: DataFrame,
    cutoff: _dt.datetime,
    *,
    ts_column: str = "clm_rcvd_ts",
    id_column: str = "tin",
    columns: Sequence[str] = ("bene_id", "clm_id"),
    threshold: int = 10,
    sentinels: Sequence[str] = ("000000000",),
) -> DataFrame:
    """The release list as it stood at ``cutoff``, counting only claims received by then."""
    summary = distinct_counts(received_by(records, cutoff, ts_column), id_column, columns)
    return released(
        summary, count_column="cnt_" + columns[0], threshold=threshold,
        id_column=id_column, sentinels=sentinels,
    )


def crossing_times(
    records: DataFrame,
    *,
    ts_column: str = "clm_rcvd_ts",
    id_column: str = "tin",
    person_column: str = "bene_id",
    threshold: int = 10,
    sentinels: Sequence[str] = ("000000000",),
    salt_buckets: int = 64,
) -> DataFrame:
    """Per released identifier, the first receipt time at which it passed ``threshold``.

    A person counts from the first receipt of any of their records.  People are
    first added up by receipt time, so a crossing lies within an identifier's
    first threshold+1 times.  To keep a very large identifier from landing in
    one task, its times are split into ``salt_buckets`` hash buckets, and each
    bucket keeps only its first threshold+1.  ``bene_at_cross`` counts everyone
    first received at or before the crossing time, ties included.
    """
    tin, person, ts = F.col(id_column), F.col(person_column), F.col(ts_column)
    wanted = tin.isNotNull() & person.isNotNull() & ~tin.isin(list(sentinels))
    arrivals = (
        records.where(wanted)
        .groupBy(id_column, person_column)
        .agg(F.min(ts).alias("crossed_ts"))
        .groupBy(id_column, "crossed_ts")
        .agg(F.count("*").alias("people"))
    )
    bucket = F.pmod(F.xxhash64("crossed_ts"), F.lit(salt_buckets))
    in_bucket = Window.partitionBy(id_column, bucket).orderBy("crossed_ts")
    so_far = Window.partitionBy(id_column).orderBy("crossed_ts").rowsBetween(Window.unboundedPreceding, 0)
    return (
        arrivals.withColumn("nth", F.row_number().over(in_bucket))
        .where(F.col("nth") <= threshold + 1)
        .withColumn("bene_at_cross", F.sum("people").over(so_far))
        .where((F.col("bene_at_cross") > threshold) & (F.col("bene_at_cross") - F.col("people") <= threshold))
        .select(id_column, "crossed_ts", "bene_at_cross")
    )


def daily_progress(
    records: DataFrame,
    crossings: DataFrame,
    *,
    ts_column: str = "clm_rcvd_ts",
) -> DataFrame:
    """Per receipt date: records received and identifiers releasable from all received so far.

    Both inputs are first reduced to one row per date, so the running sum
    runs over the calendar span, not over records.
    """
    daily = records.groupBy(utc_date(F.col(ts_column)).alias("rcvd_date")).agg(
        F.count(F.lit(1)).alias("records_received")
    )
    crossed = crossings.groupBy(utc_date(F.col("crossed_ts")).alias("rcvd_date")).agg(
        F.count(F.lit(1)).alias("_new")
    )
    running = Window.orderBy("rcvd_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.join(crossed, "rcvd_date", "left").select(
        "rcvd_date",
        "records_received",
        F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(running).cast("bigint").alias(
            "released_tins"
        ),
    )


def late_arrival_impact(
    records: DataFrame,
    cutoff: _dt.datetime,
    *,
    ts_column: str = "clm_rcvd_ts",
    id_column: str = "tin",
    person_column: str = "bene_id",
    threshold: int = 10,
    sentinels: Sequence[str] = ("000000000",),
) -> DataFrame:
    """Identifiers released at the cutoff or at the end, with both counts, in one pass."""
    early = F.col(ts_column) <= _instant(cutoff)
    counts = records.groupBy(id_column).agg(
        F.count_distinct(F.when(early, F.col(person_column))).alias("bene_at_cutoff"),
        F.count_distinct(F.col(person_column)).alias("bene_final"),
    )
    tin = F.col(id_column)
    flagged = counts.select(
        id_column,
        "bene_at_cutoff",
        "bene_final",
        release_flag(F.col("bene_at_cutoff"), tin, threshold, sentinels).alias(
            "released_at_cutoff"
        ),
        release_flag(F.col("bene_final"), tin, threshold, sentinels).alias("released_final"),
    )
    return flagged.where(F.col("released_at_cutoff") | F.col("released_final"))
