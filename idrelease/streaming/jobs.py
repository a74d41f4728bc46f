"""Streaming release jobs over a folder of claims extracts.

Each job streams the three claims extracts from their Parquet folders until
everything available has been processed, then returns the stored result.
Each call starts a new stream; to resume a stopped one, call
:func:`start_release_stream` with the same :class:`StreamTables`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idrelease.functions.tokens import hmac_tokenizer
from idrelease.jobs.common import CLAIMS, CLAIMS_TIN_COLUMNS, timed_records
from idrelease.session import storage_root
from idrelease.sources.files import ParquetFolder
from idrelease.sources.stack import group_pairs
from idrelease.streaming.alerts import CrossingAlerts, start_alert_stream
from idrelease.streaming.release import (
    StreamTables,
    start_release_stream,
    stored,
    stream_sources,
)


def _run(spark: SparkSession, root: str, name: str, *, key: bytes | None = None) -> StreamTables:
    folder = ParquetFolder(spark, root)
    extracts = {t: (folder.path(t), cols) for t, cols in group_pairs(CLAIMS_TIN_COLUMNS).items()}
    tables = StreamTables.fresh(spark, CLAIMS.table(name))
    tokenizer = hmac_tokenizer(key, width=CLAIMS.token_width) if key is not None else None
    query = start_release_stream(
        spark,
        stream_sources(spark, extracts),
        tables,
        carry=CLAIMS.carry,
        threshold=CLAIMS.threshold,
        sentinels=CLAIMS.sentinels,
        tokenizer=tokenizer,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return tables


def stream_tin_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-identifier exact distinct counts kept current by a stream."""
    return stored(spark, _run(spark, root, "streamed_counts").summary)


def stream_release_list(spark: SparkSession, root: str) -> DataFrame:
    """The release list kept current by a stream."""
    return stored(spark, _run(spark, root, "streamed_list").release)


def stream_token_list(spark: SparkSession, root: str, *, key: bytes) -> DataFrame:
    """The release list with tokens issued once per identifier by a stream."""
    return stored(spark, _run(spark, root, "streamed_list", key=key).tokens)


def crossing_alerts_stream(spark: SparkSession, root: str, *, deliveries: int = 4) -> DataFrame:
    """One alert for each identifier that became releasable, with the time when it did.

    The extracts lie in no order, so their records are first delivered in order
    of receipt, as they once arrived.  After each delivery the stream runs
    until nothing new is left, stops, and resumes with the next one.
    """
    received = F.col("clm_rcvd_ts")
    records = timed_records(spark, root).where(F.col("bene_id").isNotNull()).select("tin", "bene_id", received)
    run = f"{storage_root(spark)}/streams/alerts/{uuid.uuid4().hex}"
    first, last = records.agg(F.min(received), F.max(received)).first()
    alerts = CrossingAlerts(spark, CLAIMS.table(f"alerts_{uuid.uuid4().hex[:12]}"))
    if first is None:
        return alerts.sent()
    limits = [first + (last - first) * i / deliveries for i in range(1, deliveries)]
    for begin, end in zip([None, *limits], [*limits, None]):
        some = records if begin is None else records.where(received >= F.lit(begin))
        (some if end is None else some.where(received < F.lit(end))).write.mode("append").parquet(f"{run}/records")
        arriving = spark.readStream.schema(records.schema).parquet(f"{run}/records")
        query = start_alert_stream(arriving, alerts, f"{run}/progress")
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return alerts.sent()


CROSSING_ALERTS_SQL = """
WITH records AS (
  SELECT tax_num AS tin, bene_id, clm_rcvd_ts FROM carrier_claim_lines
  UNION ALL SELECT owng_prvdr_tin_num, bene_id, clm_rcvd_ts FROM dme_claim_lines
  UNION ALL SELECT tax_num, bene_id, clm_rcvd_ts FROM dme_claim_lines
  UNION ALL SELECT owng_prvdr_tin_num, bene_id, clm_rcvd_ts FROM institutional_claims
),
firsts AS (
  SELECT tin, bene_id, min(clm_rcvd_ts) AS first_ts FROM records
  WHERE tin IS NOT NULL AND bene_id IS NOT NULL AND tin <> '000000000' GROUP BY tin, bene_id
)
SELECT tin, first_ts AS crossed_ts FROM firsts
QUALIFY row_number() OVER (PARTITION BY tin ORDER BY first_ts, bene_id) = 11
"""
