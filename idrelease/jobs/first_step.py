"""Jobs of the first release step over a folder of claims extracts.

Each job takes ``(spark, root)`` and returns a DataFrame.  Sources are found
in the folder's column metadata for the claims schema; see
:mod:`idrelease.jobs.common`.  The ``*_SQL`` constants state the same results
in plain SQL over the tables by name, as a cross-check of the jobs.
"""

from __future__ import annotations

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idrelease.jobs.common import CLAIMS, CLAIMS_TABLES, claims_run
from idrelease.operators import disclosure
from idrelease.operators import counts as counting
from idrelease.operators.reports import with_position
from idrelease.plans.release import build_release, release_list
from idrelease.sources import catalog as meta
from idrelease.sources.files import ParquetFolder
from idrelease.sources.stack import (
    align_columns as align,
    drop_null_ids as drop_nulls,
    scan_sources,
    staging_view as register_view,
    union_sources as union_all,
)
from idrelease.sources.tables import register_folders
from idrelease.sources.tables import replace_table as store

# Stacked records of the four identifier columns of the claims schema.
RECORDS_SQL = """
WITH records AS (
  SELECT tax_num AS tin, bene_id, clm_id FROM carrier_claim_lines WHERE tax_num IS NOT NULL
  UNION ALL
  SELECT owng_prvdr_tin_num, bene_id, clm_id FROM dme_claim_lines WHERE owng_prvdr_tin_num IS NOT NULL
  UNION ALL
  SELECT tax_num, bene_id, clm_id FROM dme_claim_lines WHERE tax_num IS NOT NULL
  UNION ALL
  SELECT owng_prvdr_tin_num, bene_id, clm_id FROM institutional_claims WHERE owng_prvdr_tin_num IS NOT NULL
),
summary AS (
  SELECT tin, COUNT(DISTINCT bene_id) AS cnt_bene_id, COUNT(DISTINCT clm_id) AS cnt_clm_id,
         COUNT(*) AS n_records
  FROM records GROUP BY tin
)
"""

DISCOVER_COLUMNS_SQL = """
SELECT table_name, column_name FROM column_catalog
WHERE table_catalog = 'medwh' AND table_schema = 'claims_cy2025'
  AND lower(column_name) IN ('tax_num', 'owng_prvdr_tin_num')
ORDER BY table_name, column_name
"""

MULTI_TABLE_SCAN_SQL = """
SELECT 'carrier_claim_lines' AS table_name, 'tax_num' AS column_name, tax_num AS tin, bene_id, clm_id
FROM carrier_claim_lines
UNION ALL SELECT 'dme_claim_lines', 'owng_prvdr_tin_num', owng_prvdr_tin_num, bene_id, clm_id FROM dme_claim_lines
UNION ALL SELECT 'dme_claim_lines', 'tax_num', tax_num, bene_id, clm_id FROM dme_claim_lines
UNION ALL SELECT 'institutional_claims', 'owng_prvdr_tin_num', owng_prvdr_tin_num, bene_id, clm_id
FROM institutional_claims
"""

STACKED_RECORDS_SQL = RECORDS_SQL + "SELECT tin, bene_id, clm_id FROM records"

ALIGN_COLUMNS_SQL = "SELECT owng_prvdr_tin_num AS tin, bene_id, clm_id FROM dme_claim_lines"

DROP_NULL_IDS_SQL = (
    "SELECT tax_num AS tin, bene_id, clm_id FROM carrier_claim_lines WHERE tax_num IS NOT NULL"
)

DISTINCT_COUNTS_SQL = RECORDS_SQL + "SELECT tin, cnt_bene_id, cnt_clm_id FROM summary"

RELEASED_COUNTS_SQL = RECORDS_SQL + (
    "SELECT tin, cnt_bene_id, cnt_clm_id FROM summary WHERE cnt_bene_id > 10 AND tin <> '000000000'"
)

SUPPRESS_SMALL_CELLS_SQL = (
    RECORDS_SQL + "SELECT tin, cnt_bene_id, cnt_clm_id FROM summary WHERE cnt_bene_id > 10"
)

EXCLUDE_SENTINELS_SQL = (
    RECORDS_SQL + "SELECT tin, cnt_bene_id, cnt_clm_id FROM summary WHERE tin <> '000000000'"
)

RELEASE_LIST_SQL = RECORDS_SQL + """
SELECT tin, '                    ' AS vtin, cnt_bene_id, cnt_clm_id
FROM summary WHERE cnt_bene_id > 10 AND tin <> '000000000'
"""

SUPPRESSION_SUMMARY_SQL = RECORDS_SQL + """
SELECT CAST(COALESCE(SUM(n_records), 0) AS BIGINT) AS records,
       COUNT(*) AS summary_tins,
       CAST(COUNT(*) FILTER (WHERE cnt_bene_id <= 10) AS BIGINT) AS small_cell_tins,
       CAST(COUNT(*) FILTER (WHERE cnt_bene_id > 10 AND tin = '000000000') AS BIGINT) AS sentinel_tins,
       CAST(COUNT(*) FILTER (WHERE cnt_bene_id > 10 AND tin <> '000000000') AS BIGINT) AS released_tins,
       CAST(COALESCE(SUM(cnt_bene_id) FILTER (WHERE cnt_bene_id > 10 AND tin <> '000000000'), 0) AS BIGINT)
         AS released_bene_sum,
       CAST(COALESCE(SUM(cnt_clm_id) FILTER (WHERE cnt_bene_id > 10 AND tin <> '000000000'), 0) AS BIGINT)
         AS released_clm_sum
FROM summary
"""

SUPPRESSED_GROUPS_SQL = RECORDS_SQL + """
SELECT tin, cnt_bene_id, cnt_clm_id,
       CASE WHEN cnt_bene_id <= 10 THEN 'small_cell' ELSE 'sentinel' END AS reason
FROM summary WHERE cnt_bene_id <= 10 OR tin = '000000000'
"""

GROUP_SIZE_HISTOGRAM_SQL = RECORDS_SQL + """
SELECT cnt_bene_id, COUNT(*) AS tins, CAST(SUM(n_records) AS BIGINT) AS records
FROM summary GROUP BY cnt_bene_id
"""

THRESHOLD_SWEEP_SQL = RECORDS_SQL + """
SELECT CAST(t.threshold AS INTEGER) AS threshold,
       CAST(COUNT(s.tin) AS BIGINT) AS released_tins,
       CAST(COALESCE(SUM(s.cnt_bene_id), 0) AS BIGINT) AS released_bene_sum,
       CAST(COALESCE(SUM(s.cnt_clm_id), 0) AS BIGINT) AS released_clm_sum
FROM range(0, 51) AS t(threshold)
LEFT JOIN summary s ON s.cnt_bene_id > t.threshold AND s.tin <> '000000000'
GROUP BY t.threshold
"""

SOURCE_RECORD_COUNTS_SQL = "WITH scanned AS (" + MULTI_TABLE_SCAN_SQL + """)
SELECT table_name, column_name, COUNT(*) AS rows_read, COUNT(tin) AS records,
       CAST(COUNT(*) FILTER (WHERE tin IS NULL) AS BIGINT) AS null_tin,
       CAST(COUNT(*) FILTER (WHERE tin IS NOT NULL AND bene_id IS NULL) AS BIGINT) AS null_bene,
       CAST(COUNT(*) FILTER (WHERE tin IS NOT NULL AND clm_id IS NULL) AS BIGINT) AS null_clm,
       COUNT(DISTINCT tin) AS distinct_tins
FROM scanned GROUP BY table_name, column_name
"""

PER_TABLE_TIN_COUNTS_SQL = RECORDS_SQL + ", scanned AS (" + MULTI_TABLE_SCAN_SQL + """)
SELECT p.tin, p.table_name, p.column_name, p.src_bene, p.src_clm, s.cnt_bene_id, s.cnt_clm_id
FROM (SELECT tin, table_name, column_name, COUNT(DISTINCT bene_id) AS src_bene,
             COUNT(DISTINCT clm_id) AS src_clm
      FROM scanned WHERE tin IS NOT NULL GROUP BY tin, table_name, column_name) p
JOIN summary s USING (tin)
"""

SOURCE_SCHEMA_CHECK_SQL = """
WITH scoped AS (
  SELECT * FROM column_catalog WHERE table_catalog = 'medwh' AND table_schema = 'claims_cy2025'
)
SELECT s.table_name, s.column_name, s.data_type AS tin_type,
       EXISTS (SELECT 1 FROM scoped c WHERE c.table_name = s.table_name AND lower(c.column_name) = 'bene_id')
         AS has_bene_id,
       EXISTS (SELECT 1 FROM scoped c WHERE c.table_name = s.table_name AND lower(c.column_name) = 'clm_id')
         AS has_clm_id
FROM scoped s WHERE lower(s.column_name) IN ('tax_num', 'owng_prvdr_tin_num')
"""

RANKED_RELEASE_SQL = RECORDS_SQL + """
SELECT row_number() OVER (ORDER BY cnt_bene_id DESC, tin) AS position,
       tin, '                    ' AS vtin, cnt_bene_id, cnt_clm_id
FROM summary WHERE cnt_bene_id > 10 AND tin <> '000000000'
"""




def discover_columns(spark: SparkSession, root: str) -> DataFrame:
    """(table, column) pairs of the claims schema holding an identifier column."""
    catalog = ParquetFolder(spark, root).table("column_catalog")
    return meta.discover_columns(
        catalog, CLAIMS.id_names, table_catalog=CLAIMS.table_catalog,
        table_schema=CLAIMS.table_schema,
    )


def source_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Each discovered source with its identifier type; raises if one lacks a counted column."""
    catalog = ParquetFolder(spark, root).table("column_catalog")
    check = meta.source_schema_check(
        catalog, CLAIMS.id_names, CLAIMS.carry,
        table_catalog=CLAIMS.table_catalog, table_schema=CLAIMS.table_schema,
    )
    meta.require_complete_sources(check.collect(), CLAIMS.carry)
    return check


def multi_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every source row once per discovered identifier column, tagged, NULLs included."""
    run = claims_run(spark, root)
    return scan_sources(run.sources, CLAIMS.carry, tag=True)


def staging_view(spark: SparkSession, root: str) -> DataFrame:
    """The stacked records registered as session view ``temp_tin_records``."""
    run = claims_run(spark, root)
    return register_view(run.records(), CLAIMS.staging_view)


def align_columns(spark: SparkSession, root: str) -> DataFrame:
    """The equipment lines in record shape on their owning-provider identifier."""
    dme = ParquetFolder(spark, root).table("dme_claim_lines")
    return align(dme, "owng_prvdr_tin_num", CLAIMS.carry)


def drop_null_ids(spark: SparkSession, root: str) -> DataFrame:
    """Clinician lines in record shape on their billing identifier, NULL identifiers dropped."""
    carrier = ParquetFolder(spark, root).table("carrier_claim_lines")
    return drop_nulls(align(carrier, "tax_num", CLAIMS.carry))


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """One aligned record set per discovered pair, stacked with duplicates kept."""
    run = claims_run(spark, root)
    frames = [
        drop_nulls(align(src.frame, column, CLAIMS.carry))
        for src in run.sources
        for column in src.id_columns
    ]
    return union_all(frames)


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct beneficiaries and claims per identifier over all sources."""
    return claims_run(spark, root).summary()


def suppress_small_cells(spark: SparkSession, root: str) -> DataFrame:
    """Summary rows with more than ten distinct beneficiaries."""
    return disclosure.suppress_small_cells(
        claims_run(spark, root).summary(), CLAIMS.count_column, CLAIMS.threshold
    )


def exclude_sentinels(spark: SparkSession, root: str) -> DataFrame:
    """Summary rows whose identifier is not the all-zero placeholder."""
    return disclosure.exclude_values(
        claims_run(spark, root).summary(), CLAIMS.id_alias, CLAIMS.sentinels
    )


def placeholder_token(spark: SparkSession, root: str) -> DataFrame:
    """The release list with a twenty-space token column."""
    return release_list(claims_run(spark, root).summary(), CLAIMS)


def suppression_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: how many groups each rule removed and what the release keeps."""
    summary = claims_run(spark, root).summary(records_column="n_records")
    return disclosure.suppression_summary(
        summary, count_column=CLAIMS.count_column, count_columns=CLAIMS.count_columns,
        threshold=CLAIMS.threshold, sentinels=CLAIMS.sentinels,
    )


def suppressed_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups withheld from the release, with the reason."""
    return disclosure.suppressed_groups(
        claims_run(spark, root).summary(), count_column=CLAIMS.count_column,
        threshold=CLAIMS.threshold, sentinels=CLAIMS.sentinels,
    )


def group_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Groups and records per distinct-beneficiary count."""
    summary = claims_run(spark, root).summary(records_column="n_records")
    return disclosure.group_size_histogram(summary, count_column=CLAIMS.count_column)


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Release size for every threshold from 0 to 50."""
    return disclosure.threshold_sweep(
        claims_run(spark, root).summary(), range(0, 51),
        count_column=CLAIMS.count_column, count_columns=CLAIMS.count_columns,
        sentinels=CLAIMS.sentinels,
    )


def source_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, records and missing identifiers per discovered source."""
    run = claims_run(spark, root)
    scanned = scan_sources(run.sources, CLAIMS.carry, tag=True)
    return counting.source_record_counts(
        scanned, carry=CLAIMS.carry, null_names={"bene_id": "bene", "clm_id": "clm"}
    )


def per_table_tin_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per identifier and source: counts within the source beside the cross-source totals."""
    run = claims_run(spark, root)
    short = {"bene_id": "bene", "clm_id": "clm"}
    pairs = [(src.table_name, c) for src in run.sources for c in src.id_columns]
    return counting.per_source_counts_one_pass(
        run.records(tag=True), pairs, columns=CLAIMS.carry, short_names=short
    )


def release_dry_run(spark: SparkSession, root: str) -> DataFrame:
    """The computed release list; no table or view is created, changed or dropped."""
    run = claims_run(spark, root)
    return build_release(spark, CLAIMS, run.catalog, run.folder, write=False).release


def build_release_list(spark: SparkSession, root: str) -> DataFrame:
    """Whole first step: store the summary and the release list; return the stored list."""
    run = claims_run(spark, root)
    result = build_release(spark, CLAIMS, run.catalog, run.folder, write=True)
    return result.release


def live_catalog_release(spark: SparkSession, root: str) -> DataFrame:
    """Whole first step on tables that the session's own catalog lists.

    The extracts are registered in a database of their own, and their
    identifier columns are found in the catalog's metadata.  Session views and
    other databases are passed over.
    """
    folder = ParquetFolder(spark, root)
    database = f"claims_{hashlib.sha256(folder.root.encode()).hexdigest()[:12]}"
    register_folders(spark, {table: folder.path(table) for table in CLAIMS_TABLES}, database)
    catalog = meta.catalog_from_spark(spark, database)
    spec = replace(CLAIMS, table_catalog=None, table_schema=database, output_database=f"{database}_release")
    return build_release(spark, spec, catalog, lambda table: spark.table(f"{database}.{table}"), write=True).release


def replace_table(spark: SparkSession, root: str) -> DataFrame:
    """Store the per-identifier summary, replacing any table of that name; read it back."""
    summary = claims_run(spark, root).summary()
    return store(summary, CLAIMS.table(CLAIMS.summary_table))


def ranked_release(spark: SparkSession, root: str) -> DataFrame:
    """The release list numbered by beneficiaries descending, then identifier."""
    release = release_list(claims_run(spark, root).summary(), CLAIMS)
    return with_position(release, [F.col(CLAIMS.count_column).desc(), F.col(CLAIMS.id_alias).asc()])
