"""Ready-made jobs over a folder of Parquet tables, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idrelease.llm.exact_dedup import exact_duplicates
from idrelease.llm.lexical_search import search_documents
from idrelease.llm.line_dedup import dedup_lines
from idrelease.llm.packing import pack_documents
from idrelease.llm.pieces import encode_documents
from idrelease.llm.quality_classifier import held_out, score_quality, train_quality
from idrelease.llm.quality_rules import judge_documents
from idrelease.llm.sharding import shard_documents
from idrelease.llm.simhash import as_hex, near_duplicates
from idrelease.llm.source_mix import mix_sources
from idrelease.llm.storage import stored
from idrelease.llm.token_alignment import align_documents, count_links


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text counts and whether the quality rules keep it."""
    return judge_documents(_table(spark, root, "documents"), _table(spark, root, "labels"))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """All documents with passages repeated anywhere in the corpus cut out."""
    return dedup_lines(_table(spark, root, "documents"))


def simhash_near_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and its component of near-duplicates."""
    found = near_duplicates(_table(spark, root, "documents"), shingle=3, radius=2)
    return found.select("doc_id", as_hex("fingerprint").alias("fingerprint"), "component_id")


def exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of all that have its text."""
    return exact_duplicates(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document gives to a mix of 1.5 times the corpus."""
    mixed = mix_sources(_table(spark, root, "documents"))
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "source",
        "copies",
    )


def packing(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every tokenised document with its place in a training window."""
    return pack_documents(_table(spark, root, "documents")).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step_group",
    )


def sharding(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard of 40, equal in rows, and its slot there."""
    return shard_documents(_table(spark, root, "documents"), 40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, from a classifier that never saw the held-out quarter's labels."""
    docs = _table(spark, root, "documents")
    model = train_quality(docs, _table(spark, root, "labels").where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), score_quality("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int")
    )


def lexical_search(spark: SparkSession, root: str) -> DataFrame:
    """For each benchmark item, the 50 documents that match its terms best."""
    return search_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How every document's tokens by two vocabularies match, and how common their links are."""
    groups = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_documents(_table(spark, root, "documents")).withColumn("groups_sha256", groups).drop("groups")
    return count_links(stored(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def piece_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SentencePiece ids and the text they decode to, as checksums."""
    return encode_documents(_table(spark, root, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
