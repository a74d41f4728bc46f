"""Jobs that publish claims, directory and statistics files under release tokens.

Each stores its file as a table of its own.  ``key`` is the secret of the
tokens; there is no default.  The files about released tokens run both release
steps first.  To make several of them from one release, pass its token table as
``tokens``; it must come from the same claims.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idrelease.functions import tokens as tok
from idrelease.jobs.common import CLAIMS, CLAIMS_TIN_COLUMNS, PRIOR_TABLE, claims_run, timed_records
from idrelease.jobs.second_step import release_end_to_end
from idrelease.operators import publications as pub
from idrelease.operators.counts import distinct_counts
from idrelease.operators.disclosure import released
from idrelease.operators.noise import add_noise, limit_groups
from idrelease.operators.pairs import shared_patients
from idrelease.operators.protection import protected_table, require_protection
from idrelease.operators.timeline import utc_date
from idrelease.operators.versions import monthly_changes, version_at
from idrelease.session import checkpoint_dir
from idrelease.sources.files import ParquetFolder
from idrelease.sources.tables import replace_table

#: The year whose beneficiary rows say where people live.
HOME_YEAR = 2025

#: Per claims table: what makes a row, its day and its paid amount.
EXTRACTS = {
    "carrier_claim_lines": (("clm_id", "line_num"), "line_from_dt", "line_nch_pmt_amt"),
    "institutional_claims": (("clm_id",), "clm_from_dt", "clm_pmt_amt"),
    "dme_claim_lines": (("clm_id", "line_num"), "line_from_dt", "line_pmt_amt"),
}

#: Identifier columns and those that take their tokens.
TOKEN_COLUMNS = {"tax_num": "tax_vtin", "owng_prvdr_tin_num": "owng_prvdr_vtin"}

#: Per claims table: identifier, provider number, provider type, first and last day.
AFFILIATIONS = {
    "carrier_claim_lines": ("tax_num", "prf_npi", "clinician", "line_from_dt", "line_from_dt"),
    "dme_claim_lines": ("tax_num", "sup_npi", "supplier", "line_from_dt", "line_from_dt"),
    "institutional_claims": ("owng_prvdr_tin_num", "prvdr_ccn", "facility", "clm_from_dt", "clm_thru_dt"),
}


def _release_tokens(spark: SparkSession, root: str, key: bytes | None, tokens: DataFrame | None) -> DataFrame:
    """``tokens``, or the token table of a new release under ``key``."""
    if tokens is not None:
        return tokens
    if key is None:
        raise ValueError("a key is needed to make tokens, or a token table made earlier")
    return release_end_to_end(spark, root, key=key)


def tokenised_claims_extract(
    spark: SparkSession, root: str, *, key: bytes | None = None, tokens: DataFrame | None = None
) -> DataFrame:
    """All claims with tokens for identifiers, so that analysts can join them to the public file.

    Each claims table is stored whole under tokens; the columns that they share are returned.
    """
    tokens = _release_tokens(spark, root, key, tokens)
    folder = ParquetFolder(spark, root)
    shared = []
    for table, (row, day, paid) in EXTRACTS.items():
        claims = folder.table(table)
        ids = {column: token for column, token in TOKEN_COLUMNS.items() if column in claims.columns}
        stored = replace_table(pub.tokenised_claims(claims, tokens, ids, row), CLAIMS.table(f"tokenised_{table}"))
        have = set(stored.columns)
        shared.append(
            stored.select(
                F.lit(table).alias("table_name"),
                "clm_id",
                (F.col("line_num") if "line_num" in have else F.lit(0)).alias("line_num"),
                "bene_id",
                *[(F.col(c) if c in have else F.lit(None).cast("string")).alias(c) for c in TOKEN_COLUMNS.values()],
                F.col(day).alias("from_dt"),
                F.col(paid).alias("pmt_amt"),
            )
        )
    return functools.reduce(DataFrame.unionByName, shared)


def provider_affiliation_periods(
    spark: SparkSession, root: str, *, key: bytes | None = None, tokens: DataFrame | None = None, max_gap_days: int = 90
) -> DataFrame:
    """Which clinicians, suppliers and facilities billed under each released token, and when."""
    tokens = _release_tokens(spark, root, key, tokens)
    folder = ParquetFolder(spark, root)
    seen = [
        folder.table(table)
        .where(F.col(tin).isNotNull() & F.col(provider).isNotNull())
        .select(
            F.col(tin).alias("tin"),
            F.lit(kind).alias("provider_type"),
            F.col(provider).alias("provider_id"),
            "clm_id",
            F.least(first, last).alias("first_dt"),
            F.greatest(first, last).alias("last_dt"),
        )
        for table, (tin, provider, kind, first, last) in AFFILIATIONS.items()
    ]
    periods = pub.affiliation_periods(functools.reduce(DataFrame.unionByName, seen), max_gap_days)
    named = periods.join(tokens.select("tin", "vtin"), "tin").select(
        "vtin", "provider_type", "provider_id", "first_dt", "last_dt", "cnt_clm_id"
    )
    return replace_table(named, CLAIMS.table("provider_affiliations"))


def service_area_file(
    spark: SparkSession, root: str, *, key: bytes | None = None, tokens: DataFrame | None = None
) -> DataFrame:
    """Where each released token's beneficiaries live, by state, with no small count derivable."""
    tokens = _release_tokens(spark, root, key, tokens)
    homes = ParquetFolder(spark, root).table("bene_summary").where(F.col("rfrnc_yr") == HOME_YEAR)
    checkpoint_dir(spark)
    areas = pub.service_areas(claims_run(spark, root).records(), homes, tokens, CLAIMS.threshold).checkpoint()
    pub.require_no_small_remainder(areas, tokens, CLAIMS.threshold)
    return replace_table(areas, CLAIMS.table("service_areas"))


def state_by_procedure_file(spark: SparkSession, root: str) -> DataFrame:
    """Beneficiaries by state and procedure with totals, from which no small count can be worked out.

    A total has NULL for the column that it adds up.
    """
    folder = ParquetFolder(spark, root)
    lines = [folder.table(t).select("bene_id", "hcpcs_cd") for t in ("carrier_claim_lines", "dme_claim_lines")]
    homes = folder.table("bene_summary").where(F.col("rfrnc_yr") == HOME_YEAR)
    checkpoint_dir(spark)
    cells = pub.patients_by_service(lines[0].unionByName(lines[1]), homes).checkpoint()
    table = protected_table(cells, "state_cd", "hcpcs_cd", CLAIMS.threshold).checkpoint()
    require_protection(table, "state_cd", "hcpcs_cd", CLAIMS.threshold)
    shown = table.where("shown").select("state_cd", "hcpcs_cd", F.col("n").alias("cnt_bene_id"))
    return replace_table(shown, CLAIMS.table("patients_by_state_and_procedure"))


def service_utilization_file(
    spark: SparkSession, root: str, *, key: bytes | None = None, tokens: DataFrame | None = None
) -> DataFrame:
    """Services per released token and procedure code, without small cells."""
    tokens = _release_tokens(spark, root, key, tokens)
    lines = ParquetFolder(spark, root).table("carrier_claim_lines")
    return replace_table(pub.service_utilization(lines, tokens, CLAIMS.threshold), CLAIMS.table("service_utilization"))


def standardised_tin_release(spark: SparkSession, root: str, *, key: bytes) -> DataFrame:
    """The release list after repairing miskeyed identifiers, one row per organisation.

    Identifiers that can't be repaired are stored with their record counts in a table of their own.
    """
    records = claims_run(spark, root).records().withColumnRenamed("tin", "spelling")
    repaired = records.withColumn("tin", pub.standard_tin(F.col("spelling")))
    quarantined = repaired.where(F.col("tin").isNull()).groupBy(F.col("spelling").alias("tin"))
    replace_table(quarantined.agg(F.count("*").alias("records")), CLAIMS.table("quarantined_identifiers"))
    counts = distinct_counts(repaired.where(F.col("tin").isNotNull()), "tin", (*CLAIMS.carry, "spelling"))
    kept = released(counts, threshold=CLAIMS.threshold, sentinels=CLAIMS.sentinels)
    tokenize = tok.hmac_tokenizer(key, width=CLAIMS.token_width)
    release = tok.fill_token(kept.withColumnRenamed("cnt_spelling", "spellings"), tokenize)
    return replace_table(release, CLAIMS.table("standardised_release"))


def noisy_public_counts(
    spark: SparkSession, root: str, *, key: bytes, max_tins: int = 5, noise_scale: int = 5
) -> DataFrame:
    """Beneficiaries per token of last cycle's list, with differential privacy for each of them.

    Epsilon is ``max_tins / noise_scale``.  The identifiers are those of a list made
    earlier, so which rows there are says nothing about this cycle's claims.
    Each run draws new noise, so publish one run only.
    """
    tokenize = tok.hmac_tokenizer(key, width=CLAIMS.token_width)
    listed = ParquetFolder(spark, root).table(PRIOR_TABLE).select("tin")
    people = timed_records(spark, root, extra=()).where(F.col("bene_id").isNotNull()).select("tin", "bene_id").distinct()
    counted = limit_groups(people.join(listed, "tin", "left_semi"), max_tins, tokenize)
    counts = listed.join(counted.groupBy("tin").agg(F.count("*").alias("n")), "tin", "left")
    noisy = add_noise(F.coalesce("n", F.lit(0)), noise_scale)
    return replace_table(counts.select(tokenize(F.col("tin")).alias("vtin"), noisy.alias("cnt_bene_id")), CLAIMS.table("noisy_counts"))


def monthly_release_versions(spark: SparkSession, root: str, *, key: bytes) -> DataFrame:
    """When each token's public counts appeared or changed, by month.

    Each month's whole list is stored as a table of its own, ``public_release_<year>_<month>``.
    """
    records = timed_records(spark, root)
    checkpoint_dir(spark)
    changes = monthly_changes(records, threshold=CLAIMS.threshold, sentinels=CLAIMS.sentinels)
    changes = tok.fill_token(changes, tok.hmac_tokenizer(key, width=CLAIMS.token_width)).drop("tin").checkpoint()
    received = utc_date(F.col("clm_rcvd_ts"))
    first, last = records.agg(F.min(received), F.max(received)).first()
    months = [(n // 12, n % 12 + 1) for n in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)] if first else []
    for year, month in months:
        end = F.last_day(F.make_date(F.lit(year), F.lit(month), F.lit(1)))
        version = version_at(changes, end).select("vtin", "cnt_bene_id", "cnt_clm_id")
        replace_table(version, CLAIMS.table(f"public_release_{year}_{month:02}"))
    return changes.select("vtin", "month_end", "cnt_bene_id", "cnt_clm_id")


def shared_patient_file(
    spark: SparkSession, root: str, *, key: bytes | None = None, tokens: DataFrame | None = None, within_days: int = 30
) -> DataFrame:
    """Which released tokens see the same patients one after another, without small counts."""
    tokens = _release_tokens(spark, root, key, tokens).select("tin", "vtin")
    folder = ParquetFolder(spark, root)
    seen = [
        folder.table(table).select("bene_id", F.col(column).alias("tin"), F.col(EXTRACTS[table][1]).alias("day"))
        for table, column in CLAIMS_TIN_COLUMNS
    ]
    visits = functools.reduce(DataFrame.unionByName, seen).where(F.col("bene_id").isNotNull()).distinct()
    pairs = shared_patients(visits.join(tokens, "tin", "left_semi"), threshold=CLAIMS.threshold, within_days=within_days)
    named = pairs.join(tokens.select(F.col("tin").alias("from_tin"), F.col("vtin").alias("from_vtin")), "from_tin").join(
        tokens.select(F.col("tin").alias("to_tin"), F.col("vtin").alias("to_vtin")), "to_tin"
    )
    return replace_table(named.select("from_vtin", "to_vtin", F.col("patients").alias("cnt_bene_id")), CLAIMS.table("shared_patients"))
