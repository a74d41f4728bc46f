"""Properties of the release: insensitive to repeats, order and splitting; monotone in the threshold."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from idrelease.operators.counts import distinct_counts
from idrelease.operators.disclosure import released, threshold_sweep
from idrelease.operators.reports import coverage, with_position
from idrelease.sources.files import catalog_from_files, folder_schema
from idrelease.jobs.common import timed_records
from oracle import rows_of

import pytest


def test_repeats_order_and_splits_change_no_count(spark, small_root):
    records = timed_records(spark, small_root)
    base = rows_of(distinct_counts(records))
    doubled = records.unionByName(records.sample(fraction=0.3, seed=5))
    shuffled = doubled.repartition(13, F.rand(seed=1)).sortWithinPartitions(F.rand(seed=2))
    assert rows_of(distinct_counts(shuffled)) == base


def test_raising_the_threshold_only_removes(spark, small_root):
    summary = distinct_counts(timed_records(spark, small_root))
    previous = None
    for t in (5, 10, 11, 20):
        kept = {r["tin"] for r in released(summary, threshold=t).collect()}
        if previous is not None:
            assert kept <= previous
        previous = kept
    sweep = [r["released_tins"] for r in threshold_sweep(summary).orderBy("threshold").collect()]
    assert sweep == sorted(sweep, reverse=True)


def test_coverage_parts_add_up(spark):
    df = spark.createDataFrame([("a", "x"), ("b", None), ("c", "x"), ("d", "y")], "tin string, vtin string")
    row = coverage(df).first()
    assert row["non_null_vtins"] + row["null_vtins"] == row["total_records"] == 4
    assert row["distinct_vtins"] == 2 and row["success_pct"] == 75.0
    empty = coverage(df.limit(0)).first()
    assert empty["total_records"] == 0 and empty["success_pct"] is None


def test_folders_whose_files_disagree_are_named(spark):
    folder = tempfile.mkdtemp(prefix="mixed-schema-")
    spark.createDataFrame([(1, "a")], "id bigint, tin string").write.mode("append").parquet(folder)
    spark.createDataFrame([("x", "a")], "id string, tin string").write.mode("append").parquet(folder)
    with pytest.raises(ValueError, match=os.path.basename(folder)):
        folder_schema(spark, folder)


def test_catalog_from_files_registers_tables(spark, small_root):
    path = os.path.join(small_root, "dme_claim_lines.parquet")
    meta = catalog_from_files(
        spark, {"dme_claim_lines": path}, table_catalog="cat", table_schema="files_test"
    )
    assert spark.table("files_test.dme_claim_lines").count() == spark.read.parquet(path).count()
    cols = [r["column_name"] for r in meta.orderBy("ordinal_position").collect()]
    assert cols == spark.read.parquet(path).columns


def test_rerun_gives_the_same_tables(spark, small_root):
    from idrelease.jobs import first_step

    first = rows_of(first_step.build_release_list(spark, small_root))
    second = rows_of(first_step.build_release_list(spark, small_root))
    assert first == second and first


@pytest.mark.parametrize("order", [("a", "b"), ("b", "a")])
def test_a_column_missing_from_one_file_is_found_in_either_order(spark, tmp_path, order):
    for name, columns in zip(order, (["x"], ["x", "y"])):
        pq.write_table(pa.table({c: [1] for c in columns}), tmp_path / f"{name}.parquet")
    with pytest.raises(ValueError, match=str(tmp_path)):
        folder_schema(spark, str(tmp_path))


def test_positions_have_no_gaps_over_many_partitions(spark):
    rows = spark.range(0, 1000).selectExpr("id * 7919 % 1000 AS id").repartition(5)
    numbered = with_position(rows, [F.col("id").desc()], partitions=7)
    assert sorted(tuple(r) for r in numbered.collect()) == [(i + 1, 999 - i) for i in range(1000)]
    assert with_position(rows.limit(0), [F.col("id")]).count() == 0
