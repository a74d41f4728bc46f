"""Incremental merges equal a full rebuild, repeated batches change nothing, retries are safe."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from idrelease.jobs.common import CLAIMS, timed_records
from idrelease.jobs.first_step import RELEASE_LIST_SQL, DISTINCT_COUNTS_SQL
from idrelease.plans.incremental import IncrementalRelease
from oracle import rows_of, sql_rows

CUT = dt.datetime(2025, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
LATER = dt.datetime(2026, 6, 30, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)


def test_merges_equal_rebuild_and_repeat_is_detected(spark, small_root):
    spec = replace(CLAIMS, output_database="incremental_test")
    records = timed_records(spark, small_root)
    ts = F.col("clm_rcvd_ts")
    state = IncrementalRelease(spark, spec, prefix="t1", buckets=4)
    state.initialize(records.where(ts <= F.lit(CUT)))
    first = records.where((ts > F.lit(CUT)) & (ts <= F.lit(LATER)))
    second = records.where(ts > F.lit(LATER))
    assert not state.merge(first, 1).repeated
    outcome = state.merge(second, 2)
    assert not outcome.repeated
    # The same rows arriving again are recognised and change nothing.
    again = state.merge(second, 3)
    assert again.repeated and again.new_pairs == 0
    assert rows_of(state.summary()) == sql_rows(small_root, DISTINCT_COUNTS_SQL)
    assert rows_of(state.release()) == sql_rows(small_root, RELEASE_LIST_SQL)


def test_retry_after_partial_merge(spark, small_root):
    spec = replace(CLAIMS, output_database="incremental_retry")
    records = timed_records(spark, small_root)
    ts = F.col("clm_rcvd_ts")
    state = IncrementalRelease(spark, spec, prefix="t2", buckets=4)
    state.initialize(records.where(ts <= F.lit(CUT)))
    rest = records.where(ts > F.lit(CUT))
    state.merge(rest, 1)
    # Forget the batch log entry, as if the run had stopped just before it:
    # the same batch id merged again must leave every count as it is.
    spark.sql(f"DROP TABLE {state.batches_table}")
    state.merge(rest, 1)
    assert rows_of(state.summary()) == sql_rows(small_root, DISTINCT_COUNTS_SQL)
    assert rows_of(state.release()) == sql_rows(small_root, RELEASE_LIST_SQL)


def test_compaction_keeps_rows_and_later_merges_exact(spark, small_root):
    spec = replace(CLAIMS, output_database="incremental_compact")
    records = timed_records(spark, small_root)
    ts = F.col("clm_rcvd_ts")
    state = IncrementalRelease(spark, spec, prefix="t3", buckets=4)
    state.initialize(records.where(ts <= F.lit(CUT)))
    state.merge(records.where((ts > F.lit(CUT)) & (ts <= F.lit(LATER))), 1)
    pairs = spark.table(state.pairs_table)
    before = rows_of(pairs)
    files_before = len(pairs.inputFiles())
    state.compact()
    compacted = spark.table(state.pairs_table)
    assert rows_of(compacted) == before
    assert len(compacted.inputFiles()) <= 4 < files_before
    # The compacted state keeps its bucketing, and merging goes on exactly.
    state.merge(records.where(ts > F.lit(LATER)), 2)
    assert rows_of(state.summary()) == sql_rows(small_root, DISTINCT_COUNTS_SQL)
    assert rows_of(state.release()) == sql_rows(small_root, RELEASE_LIST_SQL)
    desc = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {state.pairs_table}").collect()}
    assert desc.get("Num Buckets") == "4"


def test_pair_state_is_bucketed_by_the_triple_and_read_in_place(spark, small_root):
    spec = replace(CLAIMS, output_database="incremental_layout")
    records = timed_records(spark, small_root)
    ts = F.col("clm_rcvd_ts")
    state = IncrementalRelease(spark, spec, prefix="t4", buckets=8)
    state.initialize(records.where(ts <= F.lit(CUT)))
    desc = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {state.pairs_table}").collect()}
    assert desc.get("Bucket Columns") == "[`tin`, `kind`, `value`]"
    # With broadcasting off, the anti-join of a batch against the state
    # shuffles only the batch side: one exchange, none above the state scan.
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        batch = spark.createDataFrame([("123456789", "b", "x")], "tin string, kind string, value string")
        joined = batch.join(spark.table(state.pairs_table), ["tin", "kind", "value"], "left_anti")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def made_up_state(spark, name: str) -> IncrementalRelease:
    return IncrementalRelease(spark, replace(CLAIMS, output_database="incremental_stops"), prefix=name, buckets=2)


def made_up_claims(spark, people: range):
    """Invented claims of one taxpayer id, one for each person."""
    rows = [("123456789", f"BN{i}", i) for i in people]
    return spark.createDataFrame(rows, "tin string, bene_id string, clm_id long")


def people_counted(state: IncrementalRelease) -> int:
    return state.summary().first()["cnt_bene_id"]


def test_loading_the_first_records_twice_releases_nothing_more(spark):
    state = made_up_state(spark, "twice")
    state.initialize(made_up_claims(spark, range(6)))
    assert state.initialize(made_up_claims(spark, range(6))).repeated
    assert people_counted(state) == 6 and state.release().isEmpty()
    with pytest.raises(ValueError, match="batch 0"):
        state.initialize(made_up_claims(spark, range(7)))


def test_a_batch_number_stands_for_one_batch(spark):
    state = made_up_state(spark, "reused")
    state.initialize(made_up_claims(spark, range(1)))
    state.merge(made_up_claims(spark, range(1, 2)), 1)
    with pytest.raises(ValueError, match="batch 1"):
        state.merge(made_up_claims(spark, range(2, 3)), 1)
    state.merge(made_up_claims(spark, range(2, 3)), 2)
    assert people_counted(state) == 3


@pytest.mark.parametrize("step", ["_append", "_store", "_summed"])
def test_a_stopped_batch_is_finished_before_the_next(spark, monkeypatch, step):
    state = made_up_state(spark, f"stopped{step}")
    state.initialize(made_up_claims(spark, range(1)))
    whole = getattr(state, step)

    def stop(df, *args, **kwargs):
        if step != "_append" or args[0] == state.pairs_table:
            raise OSError("stopped")
        return whole(df, *args, **kwargs)

    monkeypatch.setattr(state, step, stop)
    with pytest.raises(OSError):
        state.merge(made_up_claims(spark, range(1, 2)), 1)
    monkeypatch.undo()
    with pytest.raises(RuntimeError, match="batch 1 is unfinished"):
        state.merge(made_up_claims(spark, range(2, 3)), 2)
    state.merge(made_up_claims(spark, range(1, 2)), 1)
    state.merge(made_up_claims(spark, range(2, 3)), 2)
    assert people_counted(state) == 3


def test_a_stopped_batch_is_finished_without_its_delivery_and_then_corrected(spark, monkeypatch):
    state = made_up_state(spark, "corrected")
    state.initialize(made_up_claims(spark, range(1)))

    def stop(*args):
        raise OSError("stopped")

    monkeypatch.setattr(state, "_store", stop)
    with pytest.raises(OSError):
        state.merge(made_up_claims(spark, range(1, 3)), 1)
    monkeypatch.undo()
    corrected = made_up_claims(spark, range(1, 4))
    with pytest.raises(ValueError, match="batch 1"):
        state.merge(corrected, 1)
    assert state.finish().batch_id == 1 and people_counted(state) == 3
    assert state.finish() is None
    state.merge(corrected, 2)
    assert people_counted(state) == 4
