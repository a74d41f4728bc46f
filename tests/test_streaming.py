"""The streaming release: exact counts across batches, resume after a stop, no double counting."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from idrelease.functions.tokens import hmac_tokenizer, token_value
from idrelease.jobs import first_step
from idrelease.streaming.release import (
    StreamTables,
    exact_glob,
    start_release_stream,
    stored,
    stream_sources,
)
from oracle import rows_of, sql_rows

KEY = b"fixture-key"  # public test key


def _split_into_files(spark, src, dest, parts):
    df = spark.read.parquet(src).withColumn("_part", F.pmod(F.xxhash64("clm_id"), F.lit(parts)))
    for p in range(parts):
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(dest)


def test_exact_glob():
    assert exact_glob("/a/b/c.parquet") == "/a/b/{c.parquet}"
    assert exact_glob("/a/b/dir/") == "/a/b/{dir}"


def test_stream_resumes_without_double_counting(spark, small_root):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    tables = {}
    for table, cols in (
        ("carrier_claim_lines", ("tax_num",)),
        ("dme_claim_lines", ("owng_prvdr_tin_num", "tax_num")),
        ("institutional_claims", ("owng_prvdr_tin_num",)),
    ):
        dest = os.path.join(scratch, table)
        _split_into_files(spark, os.path.join(small_root, f"{table}.parquet"), dest, 3)
        tables[table] = (dest, cols)
    kept = StreamTables(os.path.join(scratch, "run"), "idrelease.resumed")

    def start():
        return start_release_stream(
            spark, stream_sources(spark, tables, max_files_per_trigger=1), kept,
            tokenizer=hmac_tokenizer(KEY), available_now=False,
        )

    first = start()
    while first.lastProgress is None:
        first.awaitTermination(0.2)
    first.stop()
    partial = stored(spark, kept.summary)
    whole = sql_rows(small_root, first_step.DISTINCT_COUNTS_SQL)
    assert 0 < partial.agg(F.sum("cnt_clm_id")).first()[0] < sum(row[2] for row in whole)
    early = {r["tin"]: r["vtin"] for r in stored(spark, kept.tokens).collect()}

    second = start()
    second.processAllAvailable()
    second.stop()
    assert rows_of(stored(spark, kept.summary)) == whole
    assert rows_of(stored(spark, kept.release)) == sql_rows(small_root, first_step.RELEASED_COUNTS_SQL)
    tokens = stored(spark, kept.tokens).collect()
    assert len({r["tin"] for r in tokens}) == len(tokens) == len(rows_of(stored(spark, kept.release)))
    assert all(r["vtin"] == token_value(KEY, r["tin"]) for r in tokens)
    assert early.items() <= {r["tin"]: r["vtin"] for r in tokens}.items()


def test_a_resumed_stream_that_lost_its_tables_fails(spark, small_root):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    claims = os.path.join(scratch, "claims")
    _split_into_files(spark, os.path.join(small_root, "carrier_claim_lines.parquet"), claims, 2)
    kept = StreamTables(os.path.join(scratch, "run"), "idrelease.lost")

    def run():
        sources = stream_sources(spark, {"carrier_claim_lines": (claims, ("tax_num",))})
        query = start_release_stream(spark, sources, kept)
        query.awaitTermination()

    run()
    spark.sql(f"DROP TABLE {kept.changes}")
    _split_into_files(spark, os.path.join(small_root, "carrier_claim_lines.parquet"), claims, 1)
    with pytest.raises(StreamingQueryException, match="TABLE_OR_VIEW_NOT_FOUND"):
        run()


@pytest.mark.parametrize("merge_every", [2, 20])
def test_later_batches_add_to_what_is_stored(spark, merge_every):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    claims, kept = os.path.join(scratch, "claims"), StreamTables(os.path.join(scratch, "run"), f"idrelease.added_{merge_every}")

    def deliver(tins, people, **options):
        rows = [(tin, f"p{i}", f"{tin}-{i}") for tin in tins for i in people]
        spark.createDataFrame(rows, "tax_num string, bene_id string, clm_id string").coalesce(1).write.mode("append").parquet(claims)
        query = start_release_stream(spark, stream_sources(spark, {"claims": (claims, ("tax_num",))}), kept, merge_every=merge_every, **options)
        query.awaitTermination()
        stored(spark, kept.summary)
        return set(spark.table(kept.changes).inputFiles())

    many = [f"T{i}" for i in range(200)]
    first = deliver(many, range(10))
    assert stored(spark, kept.release).count() == 0
    second = deliver(["T1", "000000000"], range(5, 20), tokenizer=hmac_tokenizer(KEY))
    third = deliver(["T2"], range(5, 11), tokenizer=hmac_tokenizer(b"another made-up key"))
    assert first < second and (second < third) == (merge_every > 2)
    assert stored(spark, kept.summary).count() == 201
    tokens = {tuple(r) for r in stored(spark, kept.tokens).collect()}
    assert tokens == {("T1", token_value(KEY, "T1"), 20, 20), ("T2", token_value(b"another made-up key", "T2"), 11, 11)}
    deliver(["T3"], range(3), tokenizer=hmac_tokenizer(KEY), threshold=15)
    assert [r["tin"] for r in stored(spark, kept.release).collect()] == ["T1"]
