"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words.  A document's expected number of
copies is its source's target over its source's size.  Laid end to end, the
expected copies of a source's documents cover a line; with one random offset, a
document is emitted once for every whole number its stretch crosses.  Documents
lie in order of size, so the words taken differ from the target by no more than
about the largest document.  Of several offsets, each source has the one that
comes nearest to its target, which matters where it has few documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idrelease.llm.ordered import running
from idrelease.llm.storage import stored
from idrelease.llm.text import words

#: Expected copies are counted in millionths, so that sums over billions of documents stay exact.
PARTS = 1_000_000

#: Offsets tried for each source: a random one and others at even distances from it.
TRIES = 20


def source_targets(
    sized: DataFrame, *, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """``(source, source_size, target)`` for documents with ``source`` and ``size``.

    Sources in code-point order, null last, weigh ``weights`` in turn.  They
    share ``share`` times all words by weight; no target passes ``most`` times
    its source's size, and what is over goes to the others by weight.

    With the sources ordered by size over weight, the first ones are full and
    the rest share what is left.  What one unit of weight gets rises for each
    source rightly taken as full and falls after that, so the greatest is right.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), number % len(weights))
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    full = most * F.col("source_size")
    filled = F.coalesce(F.sum(full).over(before), F.lit(0.0))
    weighed = F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = (share * F.sum("source_size").over(everything) - filled) / (F.sum("weight").over(everything) - weighed)
    return (
        sources.withColumn("weight", weight)
        .withColumn("level", level)
        .select(
            "source",
            "source_size",
            F.least(full, F.max("level").over(everything) * F.col("weight")).alias("target"),
        )
    )


def _crossed(offset: str) -> str:
    """SQL for the whole numbers that a document's stretch crosses."""
    return f"((place * rate + {offset}) div {PARTS} - ((place - 1) * rate + {offset}) div {PARTS})"


def mix_sources(
    docs: DataFrame,
    *,
    weights: Sequence[int] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
    carry: Sequence[str] = (),
) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies, *carry)``, a row for each document.

    ``size`` counts words; a null or empty text has none and is never copied.
    ``copies`` is 0 or more and at most ``most`` rounded up.  Reruns with one
    ``seed`` agree.  Rows repeated whole count as documents of their own.  No
    documents give no rows.  ``carry`` names further columns to hand through;
    they also order documents of one size and doc_id.
    """
    # Stored, so that the texts are read once.
    size = F.size(words(F.col("text"))).cast("long").alias("size")
    sized = stored(docs.select("doc_id", "source", size, *carry))
    targets = source_targets(sized, weights=weights, share=share, most=most)
    placed = running(
        sized.withColumn("one", F.when(F.col("size") > 0, 1).otherwise(0).cast("long")),
        ["source"],
        ["size", "doc_id", *carry],
        sums={"place": "one"},
    )
    # Whole numbers keep a stretch of two copies from crossing a third boundary.
    rate = F.floor(F.try_divide("target", "source_size") * PARTS)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(PARTS))
    lined = stored(
        placed.join(targets, placed["source"].eqNullSafe(targets["source"]), "left")
        .drop(targets["source"])
        .withColumns({"rate": rate, "offset": offset})
    )
    offsets = [f"offset + {n * PARTS // TRIES}" for n in range(TRIES)]
    misses = [F.struct(F.abs(F.expr(f"sum(size * {_crossed(o)})") - F.max("target")), F.expr(f"max({o})").alias("offset")) for o in offsets]
    nearest = lined.groupBy(F.col("source").alias("of")).agg(F.array_min(F.array(*misses))["offset"].alias("nearest"))
    return lined.join(nearest, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.when(F.col("size") > 0, F.expr(_crossed("nearest"))).otherwise(0).cast("long").alias("copies"),
        *carry,
    )
