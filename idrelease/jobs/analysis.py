"""Jobs that profile, compare and link the release over a folder of claims extracts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from idrelease.functions.tokens import hmac_tokenizer
from idrelease.jobs import first_step
from idrelease.jobs.common import CLAIMS, CLAIMS_TABLES, claims_run, prior_release, timed_records
from idrelease.operators import compare, graph, profile, timeline
from idrelease.plans.release import release_list
from idrelease.sources.files import ParquetFolder, catalog_from_files as describe_folders

# The receipt cutoff of the claims cycle: end of the service year, in UTC.
CYCLE_CUTOFF = _dt.datetime(2025, 12, 31, 23, 59, 59, 999999, tzinfo=_dt.timezone.utc)

TIMED_RECORDS_SQL = """
WITH records AS (
  SELECT tax_num AS tin, bene_id, clm_id, clm_rcvd_ts FROM carrier_claim_lines WHERE tax_num IS NOT NULL
  UNION ALL
  SELECT owng_prvdr_tin_num, bene_id, clm_id, clm_rcvd_ts FROM dme_claim_lines
  WHERE owng_prvdr_tin_num IS NOT NULL
  UNION ALL
  SELECT tax_num, bene_id, clm_id, clm_rcvd_ts FROM dme_claim_lines WHERE tax_num IS NOT NULL
  UNION ALL
  SELECT owng_prvdr_tin_num, bene_id, clm_id, clm_rcvd_ts FROM institutional_claims
  WHERE owng_prvdr_tin_num IS NOT NULL
)
"""

TIN_FORMAT_PROFILE_SQL = first_step.RECORDS_SQL + """
SELECT format_class, COUNT(*) AS records, COUNT(DISTINCT tin) AS distinct_tins
FROM (SELECT tin, CASE WHEN tin = '000000000' THEN 'sentinel'
                       WHEN regexp_full_match(tin, '[0-9]{9}') THEN 'nine_digits'
                       WHEN tin = '' THEN 'empty' ELSE 'other' END AS format_class
      FROM records) GROUP BY format_class
"""

CATALOG_FROM_FILES_SQL = """
SELECT table_catalog, table_schema, table_name, column_name, ordinal_position, data_type, is_nullable
FROM column_catalog WHERE table_catalog = 'medwh' AND table_schema = 'claims_cy2025'
"""

RELEASE_AS_OF_CUTOFF_SQL = TIMED_RECORDS_SQL + """
SELECT tin, COUNT(DISTINCT bene_id) AS cnt_bene_id, COUNT(DISTINCT clm_id) AS cnt_clm_id
FROM records WHERE clm_rcvd_ts <= TIMESTAMPTZ '2025-12-31 23:59:59.999999+00'
GROUP BY tin HAVING COUNT(DISTINCT bene_id) > 10 AND tin <> '000000000'
"""

LATE_ARRIVAL_IMPACT_SQL = TIMED_RECORDS_SQL + """
SELECT tin, bene_at_cutoff, bene_final,
       bene_at_cutoff > 10 AND tin <> '000000000' AS released_at_cutoff,
       bene_final > 10 AND tin <> '000000000' AS released_final
FROM (SELECT tin,
             COUNT(DISTINCT CASE WHEN clm_rcvd_ts <= TIMESTAMPTZ '2025-12-31 23:59:59.999999+00'
                                 THEN bene_id END) AS bene_at_cutoff,
             COUNT(DISTINCT bene_id) AS bene_final
      FROM records GROUP BY tin)
WHERE (bene_at_cutoff > 10 OR bene_final > 10) AND tin <> '000000000'
"""

RELEASE_CROSSING_TIME_SQL = TIMED_RECORDS_SQL + """,
firsts AS (
  SELECT tin, bene_id, MIN(clm_rcvd_ts) AS first_ts FROM records
  WHERE bene_id IS NOT NULL GROUP BY tin, bene_id
),
kth AS (
  SELECT tin, first_ts AS crossed_ts FROM (
    SELECT tin, first_ts, row_number() OVER (PARTITION BY tin ORDER BY first_ts, bene_id) AS rn
    FROM firsts) WHERE rn = 11 AND tin <> '000000000'
)
SELECT k.tin, k.crossed_ts, COUNT(*) AS bene_at_cross
FROM kth k JOIN firsts f ON f.tin = k.tin AND f.first_ts <= k.crossed_ts
GROUP BY k.tin, k.crossed_ts
"""

DAILY_RELEASE_PROGRESS_SQL = RELEASE_CROSSING_TIME_SQL.replace(
    "SELECT k.tin, k.crossed_ts, COUNT(*) AS bene_at_cross",
    ", crossings AS (SELECT k.tin, k.crossed_ts, COUNT(*) AS bene_at_cross",
).replace("GROUP BY k.tin, k.crossed_ts\n", "GROUP BY k.tin, k.crossed_ts)\n") + """
SELECT d.rcvd_date, d.records_received,
       CAST((SELECT COUNT(*) FROM crossings c
             WHERE CAST(timezone('UTC', c.crossed_ts) AS DATE) <= d.rcvd_date) AS BIGINT)
         AS released_tins
FROM (SELECT CAST(timezone('UTC', clm_rcvd_ts) AS DATE) AS rcvd_date, COUNT(*) AS records_received
      FROM records GROUP BY 1) d
"""

TIN_NPI_CLUSTERS_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT tax_num AS tin, prf_npi AS npi FROM carrier_claim_lines
  WHERE tax_num IS NOT NULL AND tax_num <> '000000000' AND prf_npi IS NOT NULL
),
links AS (
  SELECT DISTINCT a.tin AS a, b.tin AS b FROM edges a JOIN edges b ON a.npi = b.npi
),
reach(a, b) AS (
  SELECT a, b FROM links
  UNION
  SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
),
clusters AS (SELECT a AS tin, MIN(b) AS cluster_id FROM reach GROUP BY a)
SELECT c.tin, c.cluster_id,
       CAST((SELECT COUNT(*) FROM clusters x WHERE x.cluster_id = c.cluster_id) AS BIGINT) AS cluster_tins,
       CAST((SELECT COUNT(DISTINCT e.npi) FROM edges e JOIN clusters x ON e.tin = x.tin
             WHERE x.cluster_id = c.cluster_id) AS BIGINT) AS cluster_npis
FROM clusters c
"""

RELEASE_CHANGE_REPORT_SQL = """
WITH records AS (
  SELECT tax_num AS tin, bene_id, clm_id FROM carrier_claim_lines WHERE tax_num IS NOT NULL
  UNION ALL SELECT owng_prvdr_tin_num, bene_id, clm_id FROM dme_claim_lines WHERE owng_prvdr_tin_num IS NOT NULL
  UNION ALL SELECT tax_num, bene_id, clm_id FROM dme_claim_lines WHERE tax_num IS NOT NULL
  UNION ALL SELECT owng_prvdr_tin_num, bene_id, clm_id FROM institutional_claims
  WHERE owng_prvdr_tin_num IS NOT NULL
),
cur AS (
  SELECT tin, COUNT(DISTINCT bene_id) AS b, COUNT(DISTINCT clm_id) AS c FROM records GROUP BY tin
  HAVING COUNT(DISTINCT bene_id) > 10 AND tin <> '000000000'
)
SELECT COALESCE(cur.tin, p.tin) AS tin,
       CASE WHEN cur.tin IS NOT NULL AND p.tin IS NOT NULL THEN 'kept'
            WHEN cur.tin IS NOT NULL THEN 'new' ELSE 'dropped' END AS status,
       p.cnt_bene_id AS prior_bene, cur.b AS current_bene, p.cnt_clm_id AS prior_clm, cur.c AS current_clm
FROM cur FULL OUTER JOIN prior_vtin_list p ON cur.tin = p.tin
"""


def tin_format_profile(spark: SparkSession, root: str) -> DataFrame:
    """Records and distinct identifiers per format class of the stacked identifiers."""
    return profile.tin_format_profile(claims_run(spark, root).records(), sentinels=CLAIMS.sentinels)


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimates of distinct beneficiaries and claims per identifier."""
    return profile.approx_distinct_counts(claims_run(spark, root).records())


def approx_cardinality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact record count and estimated distinct identifiers, beneficiaries and claims."""
    return profile.approx_cardinality_profile(claims_run(spark, root).records())


def approx_group_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of released group sizes."""
    release = release_list(claims_run(spark, root).summary(), CLAIMS)
    return profile.group_size_quantiles(release, CLAIMS.count_column, (0.5, 0.9, 0.99))


def approx_heavy_tins(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers holding about one percent or more of all stacked records."""
    return profile.heavy_hitters(claims_run(spark, root).records(), min_share=0.0095)


def catalog_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Column metadata of the claims extracts read from their Parquet files."""
    folder = ParquetFolder(spark, root)
    return describe_folders(
        spark,
        {t: folder.path(t) for t in CLAIMS_TABLES},
        table_catalog=CLAIMS.table_catalog,
        table_schema=CLAIMS.table_schema,
    )


def release_as_of_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """The release list counting only claims received by the cycle cutoff."""
    return timeline.release_as_of(
        timed_records(spark, root), CYCLE_CUTOFF,
        threshold=CLAIMS.threshold, sentinels=CLAIMS.sentinels,
    )


def late_arrival_impact(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers whose release late claims changed, with counts at the cutoff and at the end."""
    return timeline.late_arrival_impact(
        timed_records(spark, root, extra=("clm_rcvd_ts",)), CYCLE_CUTOFF,
        threshold=CLAIMS.threshold, sentinels=CLAIMS.sentinels,
    )


def release_crossing_time(spark: SparkSession, root: str) -> DataFrame:
    """Per released identifier, the receipt time it first passed the threshold."""
    return timeline.crossing_times(
        timed_records(spark, root), threshold=CLAIMS.threshold, sentinels=CLAIMS.sentinels
    )


def daily_release_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per receipt date, records received and identifiers releasable so far."""
    records = timed_records(spark, root)
    crossings = timeline.crossing_times(
        records, threshold=CLAIMS.threshold, sentinels=CLAIMS.sentinels
    )
    return timeline.daily_progress(records, crossings)


def tin_npi_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers clustered through shared clinician numbers."""
    lines = ParquetFolder(spark, root).table("carrier_claim_lines")
    return graph.tin_npi_clusters(lines, sentinels=CLAIMS.sentinels)


def release_change_report(spark: SparkSession, root: str) -> DataFrame:
    """This cycle's release list against last cycle's stored list."""
    current = release_list(claims_run(spark, root).summary(), CLAIMS)
    return compare.release_change_report(current, prior_release(spark, root))


def vtin_npi_crosswalk(spark: SparkSession, root: str, *, key: bytes) -> DataFrame:
    """Released identifiers' tokens linked to the clinicians billing under them."""
    current = release_list(claims_run(spark, root).summary(), CLAIMS)
    lines = ParquetFolder(spark, root).table("carrier_claim_lines")
    return compare.token_crosswalk(lines, current, hmac_tokenizer(key, width=CLAIMS.token_width))
