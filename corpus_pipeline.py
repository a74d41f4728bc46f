"""From raw documents to packed training windows, in five stages.

Each stage takes the documents that the one before has kept and, but for the
last, returns documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idrelease.llm.line_dedup import dedup_lines
from idrelease.llm.packing import pack_documents
from idrelease.llm.quality_classifier import score_quality, train_quality
from idrelease.llm.simhash import near_duplicates
from idrelease.llm.source_mix import mix_sources
from idrelease.llm.storage import numbered, stored
from idrelease.llm.text import free_names

#: Documents that score less are rejected.
GOOD = 0.7


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a classifier trained on the labelled ones does not reject."""
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(score_quality("text", model) >= GOOD)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the passages that repeat earlier ones; those left without text go."""
    cut = dedup_lines(docs)
    emptied = (F.col("removed_lines") > 0) & (F.trim("text") == "")
    return cut.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, the one of the smallest doc_id (null last).

    Rows are judged one by one, also where doc_id is null or repeated.
    """
    row, version = free_names(docs, "row", "version")
    rows = numbered(docs, row)
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), shingle=3, radius=2)
    named = rows.select(row, F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text").alias(version), row).alias("rank"))
    first = (
        groups.join(named.hint("merge"), groups["doc_id"] == named[row])
        .groupBy("component_id")
        .agg(F.min("rank").alias("rank"))
        .select(F.col(f"rank.{row}").alias(row))
    )
    return rows.join(stored(first).hint("merge"), row, "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them.

    Each row has its own number of copies, also where doc_id is null or repeated.
    """
    row, version, copies = free_names(docs, "row", "version", "copies")
    rows = numbered(docs, row)
    mixed = mix_sources(rows.withColumn(version, F.xxhash64("text")), carry=[version, row])
    taken = mixed.where("copies > 0").select(row, F.col("copies").alias(copies))
    times = F.explode(F.sequence(F.lit(1), F.col(copies)))
    return rows.join(taken.hint("merge"), row).select(*docs.columns, times.alias(copies)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in training windows."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeated_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written out before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
