"""Tokens carried over from an earlier release.

A release list that was stored by an earlier cycle holds, for every identifier
it released, the token its generator gave.  Reusing those tokens keeps old and
new releases joinable on the token, whatever generator made them.  A caller
who still has that original per-value generator can pass it: it then fills
identifiers whose stored token is missing or blank, and is checked against
every stored token so that a different generator is caught before its tokens
mix with the old ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idrelease.functions.tokens import tolerant_tokenizer
from idrelease.session import checkpoint_dir

STORED = "stored"
GENERATED = "generated"
CONFLICT = "conflict"
MISSING = "missing"


def carried_tokens(
    prior: DataFrame,
    *,
    generator: Callable[[str], str | None] | None = None,
    id_column: str = "tin",
    token_column: str = "vtin",
) -> DataFrame:
    """One row per identifier of ``prior`` with the token the earlier release gave it.

    Columns: the identifier, the token, ``token_source`` and
    ``generator_agrees``.

    * A NULL or all-blank stored token counts as no token.
    * An identifier whose rows hold one distinct stored token keeps it
      (``stored``).  Rows repeated with the same token collapse to one.
    * An identifier whose rows hold two or more distinct stored tokens gets
      no token (``conflict``): no single earlier token can be reproduced.
    * Otherwise the generator, when given, supplies the token
      (``generated``); when it is absent or fails the token stays NULL
      (``missing``).
    * ``generator_agrees`` tells, for stored tokens, whether the generator
      reproduces them; it is NULL without a generator or without a stored
      token.

    Rows with a NULL identifier have nothing to carry and are left out.  The
    work is one aggregation on the identifier, after which the generator runs
    once per identifier in Arrow batches.
    """
    ident = F.col(id_column)
    stored = F.when(F.trim(F.col(token_column)) != "", F.col(token_column))
    per_id = (
        prior.where(ident.isNotNull())
        .select(ident.alias(id_column), stored.alias("_stored"))
        .groupBy(id_column)
        .agg(
            F.count_distinct("_stored").alias("_n_stored"),
            F.min("_stored").alias("_first_stored"),
        )
    )
    n = F.col("_n_stored")
    kept = F.when(n == 1, F.col("_first_stored"))

    if generator is None:
        token = kept
        source = F.when(n == 1, STORED).when(n > 1, CONFLICT).otherwise(MISSING)
        agrees = F.lit(None).cast("boolean")
        return per_id.select(
            id_column,
            token.alias(token_column),
            source.alias("token_source"),
            agrees.alias("generator_agrees"),
        )

    # The generator runs in a projection of its own, once per identifier;
    # the UDF is nondeterministic, so Catalyst does not duplicate the call
    # into the three expressions that read its result.
    generated = per_id.select(
        "*", tolerant_tokenizer(generator)(F.col(id_column)).alias("_generated")
    )
    gen = F.col("_generated")
    token = F.when(n == 1, F.col("_first_stored")).when(n == 0, gen)
    source = (
        F.when(n == 1, STORED)
        .when(n > 1, CONFLICT)
        .when(gen.isNotNull(), GENERATED)
        .otherwise(MISSING)
    )
    agrees = F.when(n == 1, F.coalesce(gen == F.col("_first_stored"), F.lit(False)))
    return generated.select(
        id_column,
        token.alias(token_column),
        source.alias("token_source"),
        agrees.alias("generator_agrees"),
    )


def check_issued_tokens(
    release: DataFrame, issued: DataFrame, generator: Callable[[str], str | None]
) -> tuple[DataFrame, DataFrame]:
    """Tokens of a generator for a release list, held against tokens issued earlier.

    The first frame has ``(tin, vtin, status)`` for every released identifier:
    ``unissued`` without a usable issued token, ``same`` when all of them equal
    the generator's, else ``differs``.  A failed call gives a NULL token.  The
    second has ``(tin, issued_vtin, vtin)`` for every issued token that the
    generator does not reproduce, released now or not.  NULL and blank issued
    tokens are not usable.  The generator runs once per identifier.
    """
    checkpoint_dir(release.sparkSession)
    usable = issued.where(F.col("tin").isNotNull() & (F.trim("vtin") != "")).select("tin", "vtin").distinct()
    known = release.select("tin", F.lit(True).alias("released"), F.lit(None).cast("string").alias("issued")).unionByName(
        usable.select("tin", F.lit(False).alias("released"), F.col("vtin").alias("issued"))
    )
    checked = (
        known.groupBy("tin")
        .agg(F.max("released").alias("released"), F.min("issued").alias("low"), F.max("issued").alias("high"))
        .withColumn("vtin", tolerant_tokenizer(generator)(F.col("tin")))
        .checkpoint()
    )
    same = (F.col("low") == F.col("vtin")) & (F.col("high") == F.col("vtin"))
    status = F.when(F.col("low").isNull(), "unissued").when(same, "same").otherwise("differs")
    missed = (
        usable.withColumnRenamed("vtin", "issued_vtin")
        .join(checked.select("tin", "vtin"), "tin")
        .where(~F.col("issued_vtin").eqNullSafe(F.col("vtin")))
    )
    return checked.where("released").select("tin", "vtin", status.alias("status")), missed


def carry_summary(carried: DataFrame) -> DataFrame:
    """Count of identifiers per token source and how many stored tokens the generator matched."""
    return carried.groupBy("token_source").agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.count(F.when(F.col("generator_agrees"), 1)).alias("n_agree"),
        F.count(F.when(~F.col("generator_agrees"), 1)).alias("n_disagree"),
    )


def token_consistency(
    current: DataFrame,
    prior: DataFrame,
    *,
    id_column: str = "tin",
    token_column: str = "vtin",
) -> DataFrame:
    """Per identifier of either release, whether its token stayed the same.

    ``current`` holds one row per identifier with this cycle's token;
    ``prior`` is an earlier stored list, reduced by :func:`carried_tokens`.
    ``status`` is ``same`` or ``changed`` when both cycles have a token,
    ``unverifiable`` when the identifier is in both but one side lacks a
    token (or the earlier one is in conflict), and ``new`` or ``dropped``
    when it is in one cycle only.  Both sides hold one row per identifier, so
    the full outer join on it is even.
    """
    old = carried_tokens(prior, id_column=id_column, token_column=token_column).select(
        id_column, F.col(token_column).alias("prior_vtin"), F.lit(True).alias("_in_prior")
    )
    cur = current.select(
        id_column, F.col(token_column).alias("current_vtin"), F.lit(True).alias("_in_current")
    )
    joined = cur.join(old, id_column, "full_outer")
    both = F.col("_in_current").isNotNull() & F.col("_in_prior").isNotNull()
    tokens = F.col("current_vtin").isNotNull() & F.col("prior_vtin").isNotNull()
    status = (
        F.when(both & tokens & (F.col("current_vtin") == F.col("prior_vtin")), F.lit("same"))
        .when(both & tokens, F.lit("changed"))
        .when(both, F.lit("unverifiable"))
        .when(F.col("_in_current").isNotNull(), F.lit("new"))
        .otherwise(F.lit("dropped"))
    )
    return joined.select(id_column, status.alias("status"), "prior_vtin", "current_vtin")
