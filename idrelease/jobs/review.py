"""Jobs that list pairs of identifiers for a person to review; nothing is corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idrelease.jobs import first_step
from idrelease.jobs.common import CLAIMS, claims_run, timed_records
from idrelease.operators.counts import distinct_counts
from idrelease.operators.pairs import keying_error_evidence, keying_errors, mostly_shared
from idrelease.operators.successions import heaviest_first_matching, net_moves
from idrelease.plans.release import release_list
from idrelease.session import checkpoint_dir
from idrelease.sources.files import ParquetFolder

MISKEYED_TIN_CANDIDATES_SQL = first_step.RECORDS_SQL + """,
tins AS (
  SELECT tin, COUNT(DISTINCT clm_id) AS clms FROM records
  WHERE regexp_full_match(tin, '[0-9]+') AND tin <> '000000000' GROUP BY tin
),
pairs AS (
  SELECT a.tin AS tin_a, b.tin AS tin_b, a.clms AS clm_a, b.clms AS clm_b,
         CASE WHEN length(a.tin) <> length(b.tin) THEN 'missing'
              WHEN hamming(a.tin, b.tin) = 1 THEN 'wrong' ELSE 'swapped' END AS error
  FROM tins a JOIN tins b ON a.tin < b.tin AND damerau_levenshtein(a.tin, b.tin) = 1
),
billed AS (SELECT DISTINCT tax_num AS tin, prf_npi AS npi FROM carrier_claim_lines WHERE prf_npi IS NOT NULL),
shared AS (
  SELECT tin_a, tin_b, COUNT(*) AS npis FROM pairs JOIN billed x ON x.tin = tin_a JOIN billed y ON y.tin = tin_b AND y.npi = x.npi
  GROUP BY tin_a, tin_b
)
SELECT tin_a, tin_b, error, clm_a, clm_b, COALESCE(npis, 0) AS shared_npis FROM pairs LEFT JOIN shared USING (tin_a, tin_b)
"""

SHARED_BENEFICIARY_TINS_SQL = first_step.RECORDS_SQL + """,
people AS (SELECT DISTINCT tin, bene_id FROM records WHERE bene_id IS NOT NULL AND tin <> '000000000'),
sizes AS (SELECT tin, COUNT(*) AS n FROM people GROUP BY tin HAVING COUNT(*) > 10),
shared AS (
  SELECT a.tin AS tin_a, b.tin AS tin_b, COUNT(*) AS n FROM people a JOIN people b ON a.bene_id = b.bene_id AND a.tin < b.tin
  GROUP BY a.tin, b.tin
)
SELECT tin_a, tin_b, a.n AS bene_a, b.n AS bene_b, s.n AS shared_bene
FROM shared s JOIN sizes a ON a.tin = tin_a JOIN sizes b ON b.tin = tin_b WHERE 2 * s.n > LEAST(a.n, b.n)
"""


def miskeyed_tin_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of identifiers that one keying error turns into each other.

    Each has the claims of both and the clinicians who billed under both, which speak for an error.
    """
    checkpoint_dir(spark)
    tin = F.col("tin")
    digits = timed_records(spark, root, extra=()).where(tin.rlike(r"\A[0-9]+\z") & ~tin.isin(list(CLAIMS.sentinels)))
    claims = distinct_counts(digits, "tin", ("clm_id",)).checkpoint()
    billed = (
        ParquetFolder(spark, root)
        .table("carrier_claim_lines")
        .where(F.col("tax_num").isNotNull() & F.col("prf_npi").isNotNull())
        .select(F.col("tax_num").alias("tin"), F.col("prf_npi").alias("value"))
        .distinct()
    )
    pairs = keying_error_evidence(keying_errors(claims), billed)
    return (
        pairs.join(claims.select(F.col("tin").alias("tin_a"), F.col("cnt_clm_id").alias("clm_a")), "tin_a")
        .join(claims.select(F.col("tin").alias("tin_b"), F.col("cnt_clm_id").alias("clm_b")), "tin_b")
        .select("tin_a", "tin_b", "error", "clm_a", "clm_b", F.col("shared").alias("shared_npis"))
    )


def shared_beneficiary_tins(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of released identifiers where over half of the smaller one's beneficiaries are also the other's."""
    run = claims_run(spark, root)
    people = run.records().where(F.col("bene_id").isNotNull()).select("tin", F.col("bene_id").alias("value")).distinct()
    release = release_list(run.summary(), CLAIMS).select("tin")
    return mostly_shared(people.join(release, "tin", "left_semi")).select(
        "tin_a", "tin_b", F.col("n_a").alias("bene_a"), F.col("n_b").alias("bene_b"), F.col("shared").alias("shared_bene")
    )


def tin_successions(spark: SparkSession, root: str) -> DataFrame:
    """Which released identifier took over from which, with the clinicians who moved."""
    release = release_list(claims_run(spark, root).summary(), CLAIMS).select("tin")
    stays = (
        ParquetFolder(spark, root)
        .table("carrier_claim_lines")
        .where(F.col("tax_num").isNotNull() & F.col("prf_npi").isNotNull())
        .groupBy(F.col("prf_npi").alias("npi"), F.col("tax_num").alias("tin"))
        .agg(F.min("line_from_dt").alias("first_dt"), F.max("line_from_dt").alias("last_dt"))
        .join(release, "tin", "left_semi")
    )
    checkpoint_dir(spark)
    return heaviest_first_matching(net_moves(stays.checkpoint()))
