"""Exact duplicates found by naming blocks of text with integers.

A text is cut into blocks of a fixed size.  The distinct blocks of the corpus
are sorted, and each gets a whole number as its name.  Then neighbouring names
are paired, and the distinct pairs are named the same way, until one name is
left for each document.  Two documents have the same name only if their texts
are the same: blocks and pairs are compared themselves, never their hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idrelease.llm.storage import stored
from idrelease.llm.text import SPACES

#: Bytes in a block.
BLOCK = 8192


def _normal(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, "")


def _named(parts: DataFrame, what: list[str]) -> DataFrame:
    """``parts`` with the columns ``what`` replaced by the integer that names their value.

    Distinct values are dealt out by hash, sorted in each partition and counted
    through.  A global sort would send samples of the blocks to one place.
    """
    distinct = parts.select(*what).distinct().sortWithinPartitions(*what)
    names = stored(distinct.withColumn("name", F.monotonically_increasing_id()))
    return stored(parts.join(names, what).drop(*what))


def block_names(texts: DataFrame) -> DataFrame:
    """``(doc_id, version, name)``: equal ``name`` exactly where the binary ``body`` is equal.

    ``texts`` has ``doc_id``, ``version`` and ``body``; rows equal in the first
    two must have the same body, and give one row.
    """
    last = F.greatest(F.ceil(F.length("body") / BLOCK) - 1, F.lit(0))
    blocks = texts.select(
        "doc_id",
        "version",
        F.explode(F.transform(F.sequence(F.lit(0).cast("long"), last), lambda i: F.struct(
            i.alias("at"), F.substring(F.col("body"), (i * BLOCK + 1).cast("int"), F.lit(BLOCK)).alias("block")
        ))).alias("part"),
    )
    parts = _named(stored(blocks.select("doc_id", "version", "part.*")), ["block"])
    longest = parts.agg(F.max("at")).first()[0] or 0
    for _ in range(longest.bit_length()):
        side = F.col("at") % 2
        pairs = parts.groupBy("doc_id", "version", F.floor(F.col("at") / 2).alias("at")).agg(
            F.max(F.when(side == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("right"),
        )
        parts = _named(stored(pairs), ["left", "right"])
    return parts.select("doc_id", "version", "name").distinct()


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``, a row for each row of ``docs``.

    Texts are equal if they are identical without white space; a null text
    counts as empty.  Of equal texts, the one with the most code points stays,
    then the one of the smallest doc_id (null first).  Rows repeated whole
    share their verdict.  ``text_sha256`` is the hash of the text without white
    space.  No documents give no rows.

    A text whose length and checksum no other text has can have no duplicate.
    Only the others are named, and the names alone decide.
    """
    body = _normal(F.col("text"))
    prints = stored(
        docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("chars"), body.alias("body")).select(
            "doc_id",
            "chars",
            F.octet_length("body").alias("bytes"),
            F.xxhash64("body").alias("checksum"),
            F.sha2("body", 256).alias("text_sha256"),
        )
    )
    screen = ["bytes", "checksum"]
    repeated = stored(prints.groupBy(*screen).count().where(F.col("count") > 1).select(*screen))
    suspects = stored(prints.join(repeated, screen, "left_semi"))
    wanted = suspects.select(F.col("doc_id").alias("wanted")).distinct()
    texts = (
        docs.select("doc_id", "text")
        # This list grows with the corpus, so it is never broadcast.
        .join(wanted.hint("merge"), F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
        .select("doc_id", _normal(F.col("text")).alias("body"))
        .select("doc_id", F.sha2("body", 256).alias("version"), F.col("body").cast("binary").alias("body"))
    )
    names = block_names(texts).withColumnRenamed("doc_id", "named")
    same = F.col("doc_id").eqNullSafe(F.col("named")) & (F.col("text_sha256") == F.col("version"))
    known = stored(suspects.join(names, same).drop("named", "version"))
    groups = stored(
        known.groupBy("name").agg(
            F.min(F.struct((-F.col("chars")).alias("fewer"), "doc_id")).alias("best"), F.count("*").alias("group_size")
        )
    )
    shared = known.join(groups, "name").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"),
        "text_sha256",
    )
    alone = prints.join(repeated, screen, "left_anti").select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "text_sha256",
    )
    return alone.unionByName(shared)
