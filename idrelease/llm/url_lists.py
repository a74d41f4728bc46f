"""Filtering of web captures by the URL lists that were in force when each was fetched.

Lists change: a domain is put on one on some day and taken off on another.
These dated entries become validity intervals.  A capture is then joined, as of
its fetch time, with the intervals of its host and of every domain above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idrelease.llm.ordered import running
from idrelease.llm.urls import host_of, parent_domains


def list_intervals(entries: DataFrame) -> DataFrame:
    """``(list, kind, domain, valid_from, valid_to)`` from dated entries; ``valid_to`` is null while open.

    ``entries`` has ``list``, ``kind`` ("block" or "allow"), ``domain``,
    ``changed`` (timestamp) and ``listed`` (whether it was put on or taken off).
    An entry holds from its time until the next of the same list, kind and
    domain.  Of entries at one time, taking off wins.  Repeats change nothing,
    and entries that lack any value are left out.
    """
    whole = entries.dropna(subset=["list", "kind", "domain", "changed", "listed"])
    key = ["list", "kind", "domain"]
    by_time = Window.partitionBy(*key).orderBy("changed")
    return (
        whole.withColumn("domain", F.lower(F.regexp_replace("domain", r"^\.+|\.+$", "")))
        .groupBy(*key, "changed")
        .agg(F.bool_and("listed").alias("listed"))
        .withColumn("before", F.coalesce(F.lag("listed").over(by_time), F.lit(False)))
        .where(F.col("listed") != F.col("before"))
        .withColumn("valid_to", F.lead("changed").over(by_time))
        .where("listed")
        .select(*key, F.col("changed").alias("valid_from"), "valid_to")
    )


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``(capture_id, host, fetched, blocks, allows, allowed)``, a row for each capture.

    ``captures`` has ``capture_id`` (unique), ``url`` and ``fetched``.
    ``blocks`` and ``allows`` count the list entries in force at that time for
    the host or a domain above it, from the moment an interval begins and no
    longer when it ends.  A capture is allowed unless it is blocked and no
    entry allows it.  Without a host or a fetch time no entry applies.  Rows
    repeated whole give one row.  Captures without a capture_id are judged like
    others and told apart by host and time.

    Entries and captures are laid out by domain and time, and running counts
    say how many intervals are open at each capture.  So no capture meets more
    than its own domains, however often those were listed.
    """
    intervals = list_intervals(entries).withColumns(
        {"block": (F.col("kind") == "block").cast("long"), "allow": (F.col("kind") == "allow").cast("long")}
    )
    turns = intervals.select("domain", F.col("valid_from").alias("at"), "block", "allow").unionByName(
        intervals.where(F.col("valid_to").isNotNull()).select(
            "domain", F.col("valid_to").alias("at"), (-F.col("block")).alias("block"), (-F.col("allow")).alias("allow")
        )
    )
    hosted = captures.select("capture_id", host_of(F.col("url")).alias("host"), "fetched")
    hosted = hosted.distinct().withColumn("visit", F.xxhash64("host", "fetched"))
    domains = hosted.select(
        "capture_id", "visit", F.col("fetched").alias("at"), F.explode(parent_domains(F.col("host"))).alias("domain")
    )
    nothing = F.lit(0).cast("long")
    timeline = (
        turns.groupBy("domain", "at")
        .agg(F.sum("block").alias("block"), F.sum("allow").alias("allow"))
        .withColumns({"capture_id": F.lit(None).cast("long"), "visit": F.lit(None).cast("long")})
        .unionByName(domains.where(F.col("at").isNotNull()).withColumns({"block": nothing, "allow": nothing}))
    )
    # List entries have no visit and sort first, so what begins or ends at a time counts for captures of that time.
    counted = running(timeline, ["domain"], ["at", "visit", "capture_id"], sums={"blocks": "block", "allows": "allow"})
    found = (
        counted.where(F.col("visit").isNotNull() & ((F.col("blocks") > 0) | (F.col("allows") > 0)))
        .groupBy(F.col("capture_id").alias("id"), F.col("visit").alias("seen"))
        .agg(F.sum("blocks").alias("blocks"), F.sum("allows").alias("allows"))
    )
    return (
        hosted.join(found, F.col("capture_id").eqNullSafe(F.col("id")) & (F.col("visit") == F.col("seen")), "left")
        .drop("id", "visit", "seen")
        .fillna(0, ["blocks", "allows"])
        .withColumn("allowed", (F.col("blocks") == 0) | (F.col("allows") > 0))
    )
