"""Files that describe released organisations by token, for readers who must not see identifiers.

``tokens`` is a stored token table with ``tin``, ``vtin`` and ``cnt_bene_id``.
For counts, claims are added up per identifier before they meet it.  Only
``tokenised_claims`` joins row by row; there Spark splits the part of an
identifier with a large share of the claims.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class SmallCellError(RuntimeError):
    """Raised before any write when a small count could be derived from a public file."""


def tokenised_claims(claims: DataFrame, tokens: DataFrame, id_columns: dict[str, str], key: Sequence[str]) -> DataFrame:
    """Each claim row once, its identifier columns replaced by tokens.

    ``id_columns`` maps identifier columns to the names of their token columns.
    Rows equal in ``key`` are copies.  A missing or unreleased identifier gives
    a NULL token, and its row stays.
    """
    rows = claims.dropDuplicates(list(key))
    known = tokens.select("tin", "vtin")
    for column, token in id_columns.items():
        rows = rows.join(known.toDF(column, token), column, "left").drop(column)
    return rows


def affiliation_periods(evidence: DataFrame, max_gap_days: int = 90) -> DataFrame:
    """Periods over which a provider billed under an identifier, with their distinct claims.

    ``evidence`` has ``tin``, ``provider_type``, ``provider_id``, ``clm_id`` and
    the first and last day of service, ``first_dt`` and ``last_dt``.  A day more
    than ``max_gap_days`` after the one before starts a new period.

    Periods are found on one row per provider and first day, which the calendar
    bounds, and claims are then matched to them by that day.
    """
    if max_gap_days < 1:
        raise ValueError("a gap of less than one day would split every stay")
    pair = ["tin", "provider_type", "provider_id"]
    in_order = Window.partitionBy(*pair).orderBy("first_dt")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    starts = F.coalesce(F.date_diff("first_dt", F.max("last_dt").over(earlier)) > max_gap_days, F.lit(True))
    days = (
        evidence.groupBy(*pair, "first_dt")
        .agg(F.max("last_dt").alias("last_dt"))
        .withColumn("starts", starts.cast("int"))
        .withColumn("period", F.sum("starts").over(in_order))
        .select(*pair, "first_dt", "period")
    )
    return (
        evidence.join(days, [*pair, "first_dt"])
        .groupBy(*pair, "period")
        .agg(
            F.min("first_dt").alias("first_dt"),
            F.max("last_dt").alias("last_dt"),
            F.count_distinct("clm_id").alias("cnt_clm_id"),
        )
        .drop("period")
    )


def service_areas(records: DataFrame, homes: DataFrame, tokens: DataFrame, threshold: int = 10) -> DataFrame:
    """Released identifiers' beneficiaries per state, where no small count can be seen or derived.

    ``records`` has ``tin`` and ``bene_id``; ``homes`` has ``bene_id`` and
    ``state_cd``.  Beneficiaries without a state count as 'unknown'.  Cells of
    at most ``threshold`` are withheld.  Where those of an identifier add up to
    no more than that, its total would give them away, so its smallest other
    cell is withheld as well.
    """
    states = homes.groupBy("bene_id").agg(F.min("state_cd").alias("state_cd"))
    cells = (
        records.where(F.col("tin").isNotNull() & F.col("bene_id").isNotNull())
        .select("tin", "bene_id")
        .distinct()
        .join(states, "bene_id", "left")
        .groupBy("tin", F.coalesce("state_cd", F.lit("unknown")).alias("state_cd"))
        .agg(F.count("*").alias("cell"))
    )
    small = F.col("cell") <= threshold
    of_tin = Window.partitionBy("tin")
    withheld = F.sum(F.when(small, F.col("cell")).otherwise(0)).over(of_tin)
    place = F.row_number().over(of_tin.orderBy(small, "cell", "state_cd"))
    return (
        cells.select("*", withheld.alias("withheld"), place.alias("place"))
        .where(~small & ~(F.col("withheld").between(1, threshold) & (F.col("place") == 1)))
        .join(tokens.select("tin", "vtin"), "tin")
        .select("vtin", "state_cd", F.col("cell").alias("cnt_bene_id"))
    )


def require_no_small_remainder(shown: DataFrame, tokens: DataFrame, threshold: int = 10) -> None:
    """Raise where a token's total less its shown cells lies between 1 and ``threshold``."""
    sums = shown.groupBy("vtin").agg(F.sum("cnt_bene_id").alias("shown"))
    left = F.col("cnt_bene_id") - F.coalesce("shown", F.lit(0))
    given_away = tokens.join(sums, "vtin", "left").where((left != 0) & (left <= threshold)).count()
    if given_away:
        raise SmallCellError(f"{given_away} released totals give a withheld count away; nothing was stored")


def patients_by_service(lines: DataFrame, homes: DataFrame) -> DataFrame:
    """``(state_cd, hcpcs_cd, n)``: distinct beneficiaries of each state with each procedure.

    ``lines`` has ``bene_id`` and ``hcpcs_cd``; rows that lack one are left
    out.  Beneficiaries without a state in ``homes`` count as 'unknown'.
    """
    states = homes.groupBy("bene_id").agg(F.min("state_cd").alias("state_cd"))
    return (
        lines.where(F.col("bene_id").isNotNull() & F.col("hcpcs_cd").isNotNull())
        .select("bene_id", "hcpcs_cd")
        .distinct()
        .join(states, "bene_id", "left")
        .groupBy(F.coalesce("state_cd", F.lit("unknown")).alias("state_cd"), "hcpcs_cd")
        .agg(F.count("*").alias("n"))
    )


def service_utilization(lines: DataFrame, tokens: DataFrame, threshold: int = 10) -> DataFrame:
    """Beneficiaries, units and amounts per released identifier and procedure code, without small cells.

    ``lines`` are clinician claim lines; those equal in claim and line number are copies.
    """
    wanted = lines.where(F.col("tax_num").isNotNull() & F.col("hcpcs_cd").isNotNull())
    return (
        wanted.dropDuplicates(["clm_id", "line_num"])
        .groupBy(F.col("tax_num").alias("tin"), "hcpcs_cd")
        .agg(
            F.count_distinct("bene_id").alias("people"),
            F.sum("line_srvc_cnt").alias("srvc_cnt"),
            F.sum("line_alowd_chrg_amt").alias("alowd_amt"),
            F.sum("line_nch_pmt_amt").alias("pmt_amt"),
        )
        .where(F.col("people") > threshold)
        .join(tokens.select("tin", "vtin"), "tin")
        .select("vtin", "hcpcs_cd", F.col("people").alias("cnt_bene_id"), "srvc_cnt", "alowd_amt", "pmt_amt")
    )


def standard_tin(tin: Column) -> Column:
    """The nine digits that a miskeyed identifier stands for, or NULL where they can't be told.

    Full-width digits become plain ones, and white space and hyphens go.
    Missing digits are not guessed.
    """
    plain = F.translate(tin, "０１２３４５６７８９", "0123456789")
    bare = F.regexp_replace(plain, r"[\p{IsWhite_Space}-]", "")
    return F.when(bare.rlike(r"\A[0-9]{9}\z"), bare)
