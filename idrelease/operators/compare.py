"""Comparisons of release lists and links from tokens to clinicians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idrelease.functions.tokens import Tokenizer


def release_change_report(
    current: DataFrame,
    prior: DataFrame,
    *,
    id_column: str = "tin",
    count_columns: Sequence[str] = ("cnt_bene_id", "cnt_clm_id"),
    names: Sequence[str] = ("bene", "clm"),
) -> DataFrame:
    """Identifiers new, dropped or kept between two release lists, with both cycles' counts.

    Both lists hold one row per identifier, so the full outer join on it is
    even.
    """
    cur = current.select(
        id_column, *[F.col(c).alias(f"current_{n}") for c, n in zip(count_columns, names)],
        F.lit(True).alias("_in_current"),
    )
    old = prior.select(
        id_column, *[F.col(c).alias(f"prior_{n}") for c, n in zip(count_columns, names)],
        F.lit(True).alias("_in_prior"),
    )
    joined = cur.join(old, id_column, "full_outer")
    status = (
        F.when(F.col("_in_current").isNotNull() & F.col("_in_prior").isNotNull(), F.lit("kept"))
        .when(F.col("_in_current").isNotNull(), F.lit("new"))
        .otherwise(F.lit("dropped"))
    )
    ordered = []
    for n in names:
        ordered += [F.col(f"prior_{n}"), F.col(f"current_{n}")]
    return joined.select(id_column, status.alias("status"), *ordered)


def token_crosswalk(
    lines: DataFrame,
    release: DataFrame,
    tokenizer: Tokenizer,
    *,
    line_id_column: str = "tax_num",
    link_column: str = "prf_npi",
    id_column: str = "tin",
    carry: Sequence[str] = ("bene_id", "clm_id"),
    token_column: str = "vtin",
    link_name: str = "npi",
) -> DataFrame:
    """Per released identifier's token and linked value, distinct counts on the lines.

    The lines are first reduced to one row per (identifier, link) with exact
    distinct counts, and only that reduced frame meets the release list.
    Tokens are computed once per released identifier.  The raw identifier is
    not in the output.
    """
    tin, link = F.col(line_id_column), F.col(link_column)
    per_link = (
        lines.where(tin.isNotNull() & link.isNotNull())
        .groupBy(tin.alias(id_column), link.alias(link_name))
        .agg(*[F.count_distinct(F.col(c)).alias("cnt_" + c) for c in carry])
    )
    tokens = release.select(id_column, tokenizer(F.col(id_column)).alias(token_column))
    return per_link.join(tokens, id_column).select(
        token_column, link_name, *["cnt_" + c for c in carry]
    )
