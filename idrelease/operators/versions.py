"""Monthly versions of a public list, of which no two single out a few people."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idrelease.operators.timeline import utc_date


def monthly_changes(
    records: DataFrame, *, threshold: int = 10, sentinels: Sequence[str] = ("000000000",), ts_column: str = "clm_rcvd_ts"
) -> DataFrame:
    """When each identifier's published counts appear or change: ``tin, month_end, until, cnt_bene_id, cnt_clm_id``.

    Counts are published once there are more than ``threshold`` beneficiaries.
    They are replaced once more than ``threshold`` others have come since.  So the
    difference between any two versions is none or a large group.  ``until`` is
    the month in which the row is replaced, NULL for the last one.

    Every beneficiary and claim is first reduced to the month of its first
    receipt, so an identifier has one entry for each month at most.
    """
    month = F.last_day(utc_date(F.col(ts_column)))
    values = F.array(
        F.struct(F.lit("bene").alias("kind"), F.col("bene_id").alias("value")),
        F.struct(F.lit("clm").alias("kind"), F.col("clm_id").cast("string").alias("value")),
    )
    arrivals = (
        records.where(F.col("tin").isNotNull() & ~F.col("tin").isin(list(sentinels)))
        .select("tin", month.alias("month_end"), F.inline(values))
        .where(F.col("value").isNotNull())
        .groupBy("tin", "kind", "value")
        .agg(F.min("month_end").alias("month_end"))
        .groupBy("tin", "month_end")
        .agg(F.count_if(F.col("kind") == "bene").alias("bene"), F.count_if(F.col("kind") == "clm").alias("clm"))
        .groupBy("tin")
        .agg(F.sort_array(F.collect_list(F.struct("month_end", "bene", "clm"))).alias("months"))
    )
    zero = F.lit(0).cast("bigint")
    none = F.array().cast("array<struct<month_end:date,cnt_bene_id:bigint,cnt_clm_id:bigint>>")
    start = F.struct(zero.alias("bene"), zero.alias("clm"), zero.alias("shown"), none.alias("changes"))

    def add(state, new):
        bene, clm = state["bene"] + new["bene"], state["clm"] + new["clm"]
        due = bene - state["shown"] > threshold  # nothing shown yet counts as zero
        change = F.struct(new["month_end"].alias("month_end"), bene.alias("cnt_bene_id"), clm.alias("cnt_clm_id"))
        return F.struct(
            bene.alias("bene"),
            clm.alias("clm"),
            F.when(due, bene).otherwise(state["shown"]).alias("shown"),
            F.when(due, F.concat(state["changes"], F.array(change))).otherwise(state["changes"]).alias("changes"),
        )

    changes = F.aggregate("months", start, add, lambda state: state["changes"])
    return (
        arrivals.select("tin", changes.alias("changes"))
        .select("tin", "changes", F.posexplode("changes").alias("place", "change"))
        .select("tin", "change.month_end", F.get("changes", F.col("place") + 1)["month_end"].alias("until"), "change.cnt_bene_id", "change.cnt_clm_id")
    )


def version_at(changes: DataFrame, month_end) -> DataFrame:
    """The whole list as published at the end of a month."""
    return changes.where((F.col("month_end") <= month_end) & (F.col("until").isNull() | (F.col("until") > month_end)))
