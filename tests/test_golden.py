"""Hand-built claims with known answers: thresholds, cross-table counts and failure paths."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from idrelease.functions.tokens import hmac_tokenizer, tolerant_tokenizer
from idrelease.plans.release import (
    TokenCoverageError,
    build_release,
    pseudonymize_release,
    stacked_records,
    discover_sources,
)
from idrelease.plans.spec import ReleaseSpec
from idrelease.sources.catalog import catalog_from_schemas
from idrelease.sources.tables import replace_table

KEY = b"fixture-key"  # public test key


def rows(tin, lo, hi, *, bene=True, claim="own"):
    out = []
    for i in range(lo, hi + 1):
        b = f"b{i}" if bene else None
        c = {"own": f"c{i}", "first": "c1", "none": None}[claim]
        out.append((tin, b, c))
    return out


def golden_tables(spark):
    one = (
        rows("111111111", 1, 10) + rows("222222222", 1, 11) + rows("333333333", 1, 6)
        + rows("444444444", 1, 6) + rows("555555555", 1, 10) + [("555555555", None, "c11")]
        + rows("666666666", 1, 11, claim="first") + rows("999999999", 1, 11, claim="none")
        + rows("000000000", 1, 12) + rows("", 1, 11) + rows(None, 1, 12)
    )
    two = rows("333333333", 6, 11) + rows("444444444", 1, 6)
    both = [(t, t, b, c) for t, b, c in rows("012345678", 1, 11)] + [
        ("777777777", "888888888", b, c) for _, b, c in rows("x", 1, 11)
    ]
    return {
        "t_one": spark.createDataFrame(one, "tax_num string, bene_id string, clm_id string"),
        "t_two": spark.createDataFrame(
            two, "owng_prvdr_tin_num string, bene_id string, clm_id string"
        ),
        "t_both": spark.createDataFrame(
            both, "tax_num string, owng_prvdr_tin_num string, bene_id string, clm_id string"
        ),
        "t_decoy": spark.createDataFrame([("b1",)], "bene_id string"),
    }


SPEC = ReleaseSpec(table_catalog="fx", table_schema="claims", output_database="golden")


def setup(spark, tables=None, spec=SPEC):
    tables = tables or golden_tables(spark)
    catalog = catalog_from_schemas(
        spark, {n: df.schema for n, df in tables.items()}, table_catalog="fx", table_schema="claims"
    )
    return catalog, tables.__getitem__


EXPECTED = {
    "111111111": (10, 10), "222222222": (11, 11), "333333333": (11, 11), "444444444": (6, 6),
    "555555555": (10, 11), "666666666": (11, 1), "999999999": (11, 0), "012345678": (11, 11),
    "777777777": (11, 11), "888888888": (11, 11), "000000000": (12, 12), "": (11, 11),
}
RELEASED = {"222222222", "333333333", "666666666", "999999999", "012345678", "777777777",
            "888888888", ""}


def test_golden_counts_and_release(spark):
    catalog, resolve = setup(spark)
    result = build_release(spark, SPEC, catalog, resolve)
    assert result.records.count() == 145
    summary = {r["tin"]: (r["cnt_bene_id"], r["cnt_clm_id"]) for r in result.summary.collect()}
    assert summary == EXPECTED
    release = result.release.collect()
    assert {r["tin"] for r in release} == RELEASED
    assert all(r["vtin"] == " " * 20 for r in release)
    assert result.release.columns == ["tin", "vtin", "cnt_bene_id", "cnt_clm_id"]


def test_both_columns_of_one_table_are_sources(spark):
    catalog, resolve = setup(spark)
    sources = discover_sources(catalog, SPEC, resolve)
    assert {(s.table_name, s.id_columns) for s in sources} == {
        ("t_both", ("owng_prvdr_tin_num", "tax_num")),
        ("t_one", ("tax_num",)),
        ("t_two", ("owng_prvdr_tin_num",)),
    }


def test_only_decoy_raises_and_writes_nothing(spark):
    tables = {"t_decoy": golden_tables(spark)["t_decoy"]}
    catalog, resolve = setup(spark, tables)
    before = spark.catalog.listDatabases()
    with pytest.raises(ValueError):
        build_release(spark, SPEC, catalog, resolve, write=True)
    assert spark.catalog.listDatabases() == before


def test_source_without_claim_column_is_named(spark):
    tables = golden_tables(spark)
    tables["t_two"] = tables["t_two"].drop("clm_id")
    catalog, resolve = setup(spark, tables)
    with pytest.raises(ValueError, match="t_two"):
        build_release(spark, SPEC, catalog, resolve, write=True)


def test_everything_suppressed_stores_empty_list_with_schema(spark):
    spec = replace(SPEC, threshold=1000, output_database="golden_empty")
    catalog, resolve = setup(spark, spec=spec)
    result = build_release(spark, spec, catalog, resolve, write=True)
    stored = spark.table(spec.table(spec.release_table))
    assert stored.count() == 0
    assert stored.columns == ["tin", "vtin", "cnt_bene_id", "cnt_clm_id"]
    tokens = pseudonymize_release(spark, result.release, spec, hmac_tokenizer(KEY), write=True)
    assert tokens.stopped and tokens.written == ()
    assert not spark.catalog.tableExists(spec.table(spec.token_table))
    assert tokens.coverage.first()["success_pct"] is None


def test_failing_generator_below_minimum_stores_nothing(spark):
    def always(_):
        raise RuntimeError("made-up failure for the test")

    spec = replace(SPEC, min_success_pct=50.0, output_database="golden_guard")
    catalog, resolve = setup(spark, spec=spec)
    release = build_release(spark, spec, catalog, resolve).release
    with pytest.raises(TokenCoverageError):
        pseudonymize_release(spark, release, spec, tolerant_tokenizer(always), write=True)
    assert not spark.catalog.tableExists(spec.table(spec.token_table))
    kept = pseudonymize_release(
        spark, release, replace(spec, min_success_pct=None), tolerant_tokenizer(always), write=True
    )
    assert kept.stats["total_records"] == 8 and kept.stats["null_vtins"] == 8


def test_nine_digit_generator_gives_seven_of_eight(spark):
    def nine_digits(tin):
        if len(tin) != 9 or not tin.isdigit():
            raise ValueError("made-up rejection for the test")
        return tin

    catalog, resolve = setup(spark)
    release = build_release(spark, SPEC, catalog, resolve).release
    result = pseudonymize_release(spark, release, SPEC, tolerant_tokenizer(nine_digits))
    assert (result.stats["non_null_vtins"], result.stats["null_vtins"]) == (7, 1)
    assert result.stats["success_pct"] == pytest.approx(87.5)


def test_numeric_source_keeps_other_leading_zeros(spark):
    tables = golden_tables(spark)
    tables["t_two"] = spark.createDataFrame(
        [(333333333, f"b{i}", f"c{i}") for i in range(6, 12)],
        "owng_prvdr_tin_num bigint, bene_id string, clm_id string",
    )
    catalog, resolve = setup(spark, tables)
    records = stacked_records(discover_sources(catalog, SPEC, resolve), SPEC)
    tins = {r["tin"] for r in records.select("tin").distinct().collect()}
    assert "012345678" in tins and "333333333" in tins


def test_replace_table_replaces_rows_and_schema(spark):
    name = "golden_replace.target"
    replace_table(spark.createDataFrame([(1, "a", 2.0)], "x int, y string, z double"), name)
    out = replace_table(spark.createDataFrame([("k",)], "tin string"), name)
    assert out.columns == ["tin"] and [r["tin"] for r in out.collect()] == ["k"]
    again = replace_table(spark.table(name), name)
    assert [r["tin"] for r in again.collect()] == ["k"]


def test_failed_query_leaves_previous_table(spark):
    name = "golden_replace.kept"
    replace_table(spark.createDataFrame([("a",)], "tin string"), name)
    broken = spark.createDataFrame([("x",)], "v string").select(
        F.raise_error(F.lit("made-up failure for the test")).alias("tin")
    )
    with pytest.raises(Exception):
        replace_table(broken, name)
    assert [r["tin"] for r in spark.table(name).collect()] == ["a"]


def test_managed_table_is_not_replaced(spark):
    name = "golden_replace.managed"
    spark.sql("CREATE DATABASE IF NOT EXISTS golden_replace")
    spark.createDataFrame([("m",)], "tin string").write.mode("overwrite").saveAsTable(name)
    files = spark.table(name).inputFiles()
    with pytest.raises(ValueError, match="managed"):
        replace_table(spark.createDataFrame([("n",)], "tin string"), name)
    assert [r["tin"] for r in spark.table(name).collect()] == ["m"]
    assert spark.table(name).inputFiles() == files


def test_dry_run_changes_no_catalog_and_caches_nothing(spark):
    catalog, resolve = setup(spark, spec=replace(SPEC, output_database="golden_dry"))
    spec = replace(SPEC, output_database="golden_dry")
    before = {(t.database, t.name) for t in spark.catalog.listTables()}
    dbs = {d.name for d in spark.catalog.listDatabases()}
    result = build_release(spark, spec, catalog, resolve, write=False)
    tokens = pseudonymize_release(spark, result.release, spec, hmac_tokenizer(KEY), write=False)
    assert tokens.preview.count() == 8
    assert {(t.database, t.name) for t in spark.catalog.listTables()} == before
    assert {d.name for d in spark.catalog.listDatabases()} == dbs
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def every_table(spark) -> set[tuple[str, str]]:
    return {(db.name, t.name) for db in spark.catalog.listDatabases() for t in spark.catalog.listTables(db.name)}


def test_token_dry_run_job_changes_no_database(spark, small_root):
    from idrelease.jobs import second_step

    before = every_table(spark), {db.name for db in spark.catalog.listDatabases()}
    assert second_step.token_dry_run(spark, small_root, key=KEY).count() == 10
    assert (every_table(spark), {db.name for db in spark.catalog.listDatabases()}) == before


def test_second_step_leaves_its_reports(spark, small_root):
    from idrelease.jobs import second_step
    from idrelease.jobs.common import CLAIMS

    tokens = second_step.build_token_list(spark, small_root, key=KEY)
    name = CLAIMS.table(CLAIMS.token_table)
    coverage = spark.table(f"{name}_coverage").first()
    assert coverage["total_records"] == coverage["non_null_vtins"] == tokens.count()
    assert spark.table(f"{name}_top").count() == 10
    pairs = {(r["tin"], r["vtin"]) for r in tokens.collect()}
    shown = [tuple(r) for r in spark.table(f"{name}_examples").collect()]
    assert len(shown) == 5 and set(shown) <= pairs


def test_repointed_table_shows_the_new_columns(spark, tmp_path):
    from idrelease.sources.tables import register_parquet_table

    spark.createDataFrame([("a",)], "tin string").write.parquet(f"{tmp_path}/old")
    spark.createDataFrame([("b", 1)], "tin string, n long").write.parquet(f"{tmp_path}/new")
    register_parquet_table(spark, "golden_replace.folder", f"{tmp_path}/old")
    register_parquet_table(spark, "golden_replace.folder", f"{tmp_path}/new")
    assert [tuple(r) for r in spark.table("golden_replace.folder").collect()] == [("b", 1)]
    spark.sql("CREATE DATABASE IF NOT EXISTS golden_replace")
    spark.createDataFrame([("m",)], "tin string").write.mode("overwrite").saveAsTable("golden_replace.owned")
    with pytest.raises(ValueError, match="managed"):
        register_parquet_table(spark, "golden_replace.owned", f"{tmp_path}/new")


def test_live_catalog_passes_over_session_views(spark, small_root):
    from idrelease.jobs import first_step
    from oracle import assert_same

    spark.createDataFrame([("123456789", "p", 1)], "tax_num string, bene_id string, clm_id long").createOrReplaceTempView(
        "view_with_tax_num"
    )
    assert_same(first_step.live_catalog_release(spark, small_root), small_root, first_step.RELEASE_LIST_SQL)
    spark.catalog.dropTempView("view_with_tax_num")
