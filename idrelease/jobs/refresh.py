"""Incremental refresh of the stored release over the claims extracts."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idrelease.jobs.analysis import CYCLE_CUTOFF
from idrelease.jobs.common import CLAIMS, timed_records
from idrelease.operators.timeline import received_by, utc_date
from idrelease.plans.incremental import IncrementalRelease

INCREMENTAL_RELEASE_REFRESH_SQL = """
WITH records AS (
  SELECT tax_num AS tin, bene_id, clm_id FROM carrier_claim_lines WHERE tax_num IS NOT NULL
  UNION ALL SELECT owng_prvdr_tin_num, bene_id, clm_id FROM dme_claim_lines WHERE owng_prvdr_tin_num IS NOT NULL
  UNION ALL SELECT tax_num, bene_id, clm_id FROM dme_claim_lines WHERE tax_num IS NOT NULL
  UNION ALL SELECT owng_prvdr_tin_num, bene_id, clm_id FROM institutional_claims
  WHERE owng_prvdr_tin_num IS NOT NULL
)
SELECT tin, '                    ' AS vtin, COUNT(DISTINCT bene_id) AS cnt_bene_id,
       COUNT(DISTINCT clm_id) AS cnt_clm_id
FROM records GROUP BY tin HAVING COUNT(DISTINCT bene_id) > 10 AND tin <> '000000000'
"""


def incremental_release_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build the stored tables from claims received by the cycle cutoff, then merge
    the later arrivals one receipt quarter at a time; returns the stored release."""
    records = timed_records(spark, root)
    state = IncrementalRelease(spark, CLAIMS, prefix=f"refresh_{uuid.uuid4().hex[:12]}")
    state.initialize(received_by(records, CYCLE_CUTOFF))
    received = F.col("clm_rcvd_ts")
    quarter = F.trunc(utc_date(received), "quarter")
    later = records.where(received > F.lit(CYCLE_CUTOFF))
    quarters = sorted(r[0] for r in later.select(quarter).distinct().collect())
    for batch_id, first in enumerate(quarters, start=1):
        # Plain bounds on the timestamp are pushed down to the scans.
        begin = dt.datetime(first.year, first.month, 1, tzinfo=dt.timezone.utc)
        end = begin.replace(year=first.year + first.month // 10, month=(first.month + 2) % 12 + 1)
        state.merge(later.where((received >= F.lit(begin)) & (received < F.lit(end))), batch_id)
    return state.release()
