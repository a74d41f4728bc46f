"""Placement of documents on shards by a consistent-hash ring with bounded loads.

Shards own the stretches of a ring that end at their virtual nodes, and a
document belongs where its doc_id falls.  A shard takes no more than its even
share of all rows.  Documents beyond that go on clockwise to shards with room,
so counts differ by at most one, while most documents keep their place when
shards come or go.

Only counts per ring position decide who goes where.  That plan has a fixed
size, whatever the number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idrelease.llm.storage import stored

#: Virtual nodes of a shard.
REPLICAS = 64


def _bits(shards: int, replicas: int) -> int:
    """Bits of a ring position: at least four positions for each virtual node."""
    return (4 * shards * replicas).bit_length()


def _position(key: Column, bits: int) -> Column:
    """Where a hash falls: its leading bits, so a finer ring keeps the order of a coarser one."""
    return F.shiftrightunsigned(key, 64 - bits)


def ring(spark: SparkSession, shards: int, replicas: int = REPLICAS) -> DataFrame:
    """``(position, shard)``: the owner of each position is the next virtual node clockwise."""
    bits = _bits(shards, replicas)
    nodes = (
        spark.range(shards * replicas)
        .select((F.col("id") % shards).cast("int").alias("shard"), F.floor(F.col("id") / shards).alias("replica"))
        .groupBy(_position(F.xxhash64("shard", "replica"), bits).alias("id"))
        .agg(F.min("shard").alias("node"))
    )
    # Read backwards, the next node clockwise is the last one seen; behind the last node comes the first.
    backwards = Window.orderBy(F.desc("id")).rowsBetween(Window.unboundedPreceding, 0)
    first = F.min_by("node", F.when(F.col("node").isNotNull(), F.col("id"))).over(Window.partitionBy())
    owner = F.coalesce(F.last("node", True).over(backwards), first)
    return spark.range(1 << bits).join(nodes, "id", "left").select(F.col("id").alias("position"), owner.alias("shard"))


def _before(order: Window, column: str) -> Column:
    return F.coalesce(F.sum(column).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def placement(counts: DataFrame, owners: DataFrame, shards: int) -> DataFrame:
    """Which shard and slots the documents of each position get.

    ``counts`` has ``position`` and ``rows``.  A row of the result says that
    the position's documents ranked ``from_rank`` up to ``to_rank`` lie on
    ``shard`` from ``from_slot`` on.
    """
    everything, shard = Window.partitionBy(), Window.partitionBy("shard")
    clockwise, in_shard = Window.orderBy("position"), shard.orderBy("position")
    total = F.sum("rows").over(everything)
    loads = (
        owners.join(counts, "position", "left")
        .fillna(0, ["rows"])
        .withColumn("quota", F.floor(total / shards) + (F.col("shard") < total % shards).cast("long"))
        .withColumn("stay", F.greatest(F.lit(0), F.least("rows", F.col("quota") - _before(in_shard, "rows"))))
        .withColumn("leave", F.col("rows") - F.col("stay"))
        # A shard spreads its room evenly over its positions.
        .withColumn("room", F.greatest(F.lit(0), F.col("quota") - F.sum("rows").over(shard)))
        .withColumn("nth", F.row_number().over(in_shard).cast("long"))
        .withColumn("spots", F.count("*").over(shard))
        .withColumn("free", F.expr("nth * room div spots - (nth - 1) * room div spots"))
        # Leavers and room balance over the ring.  Counted from where leavers are
        # fewest against room, the nth leaver always comes before the nth free place.
        .withColumn("excess", F.sum(F.col("leave") - F.col("free")).over(clockwise))
        .withColumn("start", F.min(F.struct("excess", "position")).over(everything)["position"])
        .withColumn("turn", F.struct(F.col("position") <= F.col("start"), "position"))
    )
    around = Window.orderBy("turn")
    loads = stored(
        loads.select(
            "position",
            "shard",
            "stay",
            "leave",
            "free",
            _before(around, "leave").alias("leavers"),
            _before(around, "free").alias("places"),
            F.sum("leave").over(everything).alias("all"),
        )
    )
    leaving = loads.where("leave > 0").select(
        F.col("leavers").alias("at"), F.struct("position", "stay", "leavers").alias("source"), F.lit(None).cast("int").alias("to"), "all"
    )
    free = loads.where("free > 0").select(
        F.col("places").alias("at"), F.lit(None).cast(leaving.schema["source"].dataType).alias("source"), F.col("shard").alias("to"), "all"
    )
    so_far = Window.orderBy("at")
    last = F.lead("at").over(so_far)
    moved = (
        leaving.unionByName(free)
        .groupBy("at")
        .agg(F.max("source").alias("source"), F.max("to").alias("to"), F.max("all").alias("all"))
        .select(
            "at",
            F.coalesce(last, "all").alias("end"),
            F.last("source", True).over(so_far).alias("source"),
            F.last("to", True).over(so_far).alias("shard"),
        )
        .select(
            "source.position",
            "shard",
            (F.col("source.stay") + F.col("at") - F.col("source.leavers")).alias("from_rank"),
            (F.col("source.stay") + F.col("end") - F.col("source.leavers")).alias("to_rank"),
        )
    )
    staying = loads.where("stay > 0").select(
        "position", "shard", F.lit(0).cast("long").alias("from_rank"), F.col("stay").alias("to_rank")
    )
    filled = Window.partitionBy("shard").orderBy("position", "from_rank")
    return (
        staying.unionByName(moved)
        .withColumn("length", F.col("to_rank") - F.col("from_rank"))
        .withColumn("from_slot", _before(filled, "length"))
        .drop("length")
    )


def shard_documents(docs: DataFrame, shards: int = 40, replicas: int = REPLICAS) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)``, a row for each row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 16; a null text counts as empty.
    Shards are numbered from 0 and so are the slots of each, without gaps.
    Rows without a doc_id are placed by their text.  Rows repeated whole get
    slots of their own.  No documents give no rows.
    """
    owners = ring(docs.sparkSession, shards, replicas)
    text = F.coalesce("text", F.lit(""))
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64(text))
    keyed = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            key.alias("key"),
            _position(key, _bits(shards, replicas)).alias("position"),
        )
    )
    plan = placement(keyed.groupBy("position").agg(F.count("*").alias("rows")), owners, shards)
    in_position = Window.partitionBy("position").orderBy("key", "doc_id", "text_crc32", "size")
    ranked = keyed.withColumn("rank", F.row_number().over(in_position) - 1)
    return (
        # The plan has at most three rows for each position of the ring.
        ranked.join(F.broadcast(plan), "position")
        .where((F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")))
        .select("doc_id", "size", "text_crc32", "shard", (F.col("from_slot") + F.col("rank") - F.col("from_rank")).alias("slot"))
    )
