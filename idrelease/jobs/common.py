"""Shared set-up of the jobs that run over a folder of Parquet tables.

A job takes ``(spark, root, ...)`` where ``root`` holds one
``<table>.parquet`` dataset per table: the claims extracts, the column
metadata table and last cycle's stored release list.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from idrelease.plans.release import discover_sources, stacked_records, summarize
from idrelease.plans.spec import ReleaseSpec
from idrelease.sources.files import ParquetFolder
from idrelease.sources.stack import SourceTable, source_tables, stack_sources
from idrelease.sources.tables import register_parquet_table

# The release run of the claims warehouse: the schema holding this cycle's
# claims extracts and the two identifier column names looked for in it.
CLAIMS = ReleaseSpec()

CATALOG_TABLE = "column_catalog"
PRIOR_TABLE = "prior_vtin_list"

# The claims extracts with their identifier columns, for jobs that read the
# extracts directly rather than through the column metadata.
CLAIMS_TIN_COLUMNS = (
    ("carrier_claim_lines", "tax_num"),
    ("dme_claim_lines", "owng_prvdr_tin_num"),
    ("dme_claim_lines", "tax_num"),
    ("institutional_claims", "owng_prvdr_tin_num"),
)

# The tables of the claims schema, as Parquet folders.
CLAIMS_TABLES = ("carrier_claim_lines", "institutional_claims", "dme_claim_lines", "bene_summary")

RELEASE_COLUMNS = ("tin", "vtin", "cnt_bene_id", "cnt_clm_id")


@dataclass
class ClaimsRun:
    """Discovered sources of one folder, with lazily built records and summary."""

    spark: SparkSession
    folder: ParquetFolder
    spec: ReleaseSpec
    catalog: DataFrame
    sources: list[SourceTable]

    def records(self, *, tag: bool = False) -> DataFrame:
        return stacked_records(self.sources, self.spec, tag=tag)

    def summary(self, *, records_column: str | None = None) -> DataFrame:
        return summarize(self.records(), self.spec, records_column=records_column)


def claims_run(spark: SparkSession, root: str, spec: ReleaseSpec = CLAIMS) -> ClaimsRun:
    """Discover the identifier sources of ``root`` from its column metadata."""
    folder = ParquetFolder(spark, root)
    catalog = folder.table(CATALOG_TABLE)
    return ClaimsRun(spark, folder, spec, catalog, discover_sources(catalog, spec, folder))


def timed_records(spark: SparkSession, root: str, *, extra=("clm_rcvd_ts",)) -> DataFrame:
    """Stacked records of the claims extracts carrying their receipt timestamp."""
    folder = ParquetFolder(spark, root)
    sources = source_tables(CLAIMS_TIN_COLUMNS, folder)
    return stack_sources(sources, (*CLAIMS.carry, *extra))


def prior_table(spark: SparkSession, root: str, database: str = "idrelease_prior") -> str:
    """Register last cycle's stored release list as a table and return its name.

    The name depends on the folder, so runs over several folders never read each other's list.
    """
    path = ParquetFolder(spark, root).path(PRIOR_TABLE)
    name = f"{database}.{PRIOR_TABLE}_{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    register_parquet_table(spark, name, path)
    return name


def prior_release(spark: SparkSession, root: str) -> DataFrame:
    """The release columns of last cycle's stored list, read from its folder."""
    return ParquetFolder(spark, root).table(PRIOR_TABLE).select(*RELEASE_COLUMNS)
