"""Jobs of the second release step: tokens for a stored release list.

Jobs that need a secret take ``key`` (bytes) as a keyword; there is no
default key.  Jobs that apply a caller's own per-value generator take
``generator``.  Last cycle's stored release list stands in for the list that
step one stores.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idrelease.functions import tokens as tok
from idrelease.functions.nine_digits import nine_digit_token
from idrelease.jobs.common import CLAIMS, RELEASE_COLUMNS, claims_run, prior_release, prior_table
from idrelease.jobs.first_step import build_release_list
from idrelease.operators import carry, reports
from idrelease.plans.release import (
    build_release,
    public_release,
    pseudonymize_release,
    release_list,
)
from idrelease.session import checkpoint_dir
from idrelease.sources import tables
from idrelease.sources.files import ParquetFolder

Generator = Callable[[str], str]

LOAD_RELEASE_LIST_SQL = (
    "SELECT tin, vtin, cnt_bene_id, cnt_clm_id FROM prior_vtin_list ORDER BY tin"
)

ROW_COUNT_SQL = "SELECT COUNT(*) AS n FROM prior_vtin_list"

STORED_TABLE_AUDIT_SQL = """
SELECT COUNT(*) AS total_records, COUNT(vtin) AS non_null_vtins,
       CAST(COUNT(CASE WHEN vtin IS NULL THEN 1 END) AS BIGINT) AS null_vtins
FROM prior_vtin_list
"""

OVERWRITE_SCHEMA_SQL = "SELECT tin, vtin, cnt_bene_id, cnt_clm_id FROM prior_vtin_list"

# Stored tokens of the earlier release carried per identifier, without a generator.
CARRIED_TOKENS_SQL = """
WITH per_tin AS (
  SELECT tin, COUNT(DISTINCT CASE WHEN trim(vtin) <> '' THEN vtin END) AS n_stored,
         MIN(CASE WHEN trim(vtin) <> '' THEN vtin END) AS first_stored
  FROM prior_vtin_list WHERE tin IS NOT NULL GROUP BY tin
)
SELECT tin, CASE WHEN n_stored = 1 THEN first_stored END AS vtin,
       CASE WHEN n_stored = 1 THEN 'stored' WHEN n_stored > 1 THEN 'conflict' ELSE 'missing' END
         AS token_source,
       CAST(NULL AS BOOLEAN) AS generator_agrees
FROM per_tin
"""


def load_release_list(spark: SparkSession, root: str) -> DataFrame:
    """The four release columns of the stored list, ordered by identifier."""
    return tables.load_release_list(spark, prior_table(spark, root), RELEASE_COLUMNS)


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the stored list; zero stops the second step before any write."""
    return reports.row_count(spark.table(prior_table(spark, root)))


def stored_table_audit(spark: SparkSession, root: str) -> DataFrame:
    """Total, non-NULL and NULL tokens counted straight from the stored table."""
    return reports.token_audit(spark.table(prior_table(spark, root)), CLAIMS.token_column)


def overwrite_schema(spark: SparkSession, root: str) -> DataFrame:
    """Store the four release columns over a five-column table; read the result back."""
    target = CLAIMS.table(CLAIMS.token_table + "_reshaped")
    tables.replace_table(spark.table(prior_table(spark, root)), target)
    return tables.replace_table(prior_release(spark, root), target)


def carried_release_tokens(
    spark: SparkSession, root: str, *, generator: Generator | None = None
) -> DataFrame:
    """The token the earlier release gave each identifier of its stored list.

    Stored tokens are reused as they are, so old and new releases share
    them; with the earlier release's own ``generator``, identifiers without a
    stored token get one and every stored token is checked against it.
    """
    return carry.carried_tokens(prior_release(spark, root), generator=generator)


def legacy_generator_tokens(spark: SparkSession, root: str, *, generator: Generator) -> DataFrame:
    """This cycle's released identifiers with the first releases' tokens, checked against those issued.

    Issued tokens that the generator does not reproduce are stored in a table of their own.
    """
    release = release_list(claims_run(spark, root).summary(), CLAIMS)
    issued = ParquetFolder(spark, root).table("first_release_tokens")
    tokens, missed = carry.check_issued_tokens(release, issued, generator)
    tables.replace_table(missed, CLAIMS.table("issued_tokens_not_reproduced"))
    return tokens


def token_carry_consistency(spark: SparkSession, root: str, *, key: bytes) -> DataFrame:
    """This cycle's keyed tokens beside the tokens the earlier release stored, per identifier.

    Run before storing a release: any ``changed`` row means the key or the
    generator differs from the earlier cycle's, and the two releases would no
    longer join on the token.
    """
    current = release_list(claims_run(spark, root).summary(), CLAIMS)
    tokens = tok.fill_token(current, tok.hmac_tokenizer(key, width=CLAIMS.token_width))
    return carry.token_consistency(tokens, prior_release(spark, root))


def _distinct_tins(spark: SparkSession, root: str) -> DataFrame:
    return claims_run(spark, root).records().select(CLAIMS.id_alias).distinct()


def keyed_pseudonym(spark: SparkSession, root: str, *, key: bytes, native: bool = False):
    """Every distinct identifier of the claims sources with its keyed token."""
    tokenize = tok.hmac_tokenizer(key, width=CLAIMS.token_width, native=native)
    tins = _distinct_tins(spark, root)
    return tins.select(CLAIMS.id_alias, tokenize(F.col(CLAIMS.id_alias)).alias(CLAIMS.token_column))


def keyed_pseudonym_modulus(
    spark: SparkSession, root: str, *, key: bytes, modulus: int = 1_000_000_007,
    native: bool = False,
) -> DataFrame:
    """Every distinct identifier with its keyed token reduced by ``modulus``."""
    tokenize = tok.hmac_tokenizer(key, width=CLAIMS.token_width, modulus=modulus, native=native)
    tins = _distinct_tins(spark, root)
    return tins.select(CLAIMS.id_alias, tokenize(F.col(CLAIMS.id_alias)).alias(CLAIMS.token_column))


def token_collisions(
    spark: SparkSession, root: str, *, key: bytes, modulus: int = 10007
) -> DataFrame:
    """Token values shared by two or more distinct identifiers under ``modulus``.

    Each token's list holds about (identifiers / modulus) entries on average.
    """
    tokens = keyed_pseudonym_modulus(spark, root, key=key, modulus=modulus)
    return (
        tokens.groupBy(CLAIMS.token_column)
        .agg(
            F.count(F.lit(1)).alias("n_tins"),
            F.array_sort(F.collect_set(CLAIMS.id_alias)).alias("tins"),
        )
        .where(F.col("n_tins") >= 2)
    )


def fill_token(spark: SparkSession, root: str, *, key: bytes) -> DataFrame:
    """The stored list with every token recomputed from its identifier."""
    tokenize = tok.hmac_tokenizer(key, width=CLAIMS.token_width)
    return tok.fill_token(prior_release(spark, root), tokenize)


def build_token_list(spark: SparkSession, root: str, *, key: bytes) -> DataFrame:
    """Whole second step on the stored list; returns the stored token table.

    Its coverage, largest rows and examples are stored in tables beside it.
    """
    tokenize = tok.hmac_tokenizer(key, width=CLAIMS.token_width)
    release = spark.table(prior_table(spark, root)).select(*RELEASE_COLUMNS)
    return pseudonymize_release(spark, release, CLAIMS, tokenize, write=True).tokens


def token_dry_run(spark: SparkSession, root: str, *, key: bytes) -> DataFrame:
    """Preview of the second step: ten rows in identifier order; nothing stored."""
    tokenize = tok.hmac_tokenizer(key, width=CLAIMS.token_width)
    return pseudonymize_release(spark, prior_release(spark, root), CLAIMS, tokenize, write=False).preview


def _tolerant_list(spark: SparkSession, root: str, generator: Generator) -> DataFrame:
    return tok.fill_token(prior_release(spark, root), tok.tolerant_tokenizer(generator))


def tolerant_udf(spark: SparkSession, root: str, *, generator: Generator) -> DataFrame:
    """Identifier and generated token, NULL where the generator failed."""
    tokenize = tok.tolerant_tokenizer(generator)
    prior = prior_release(spark, root)
    return prior.select(CLAIMS.id_alias, tokenize(F.col(CLAIMS.id_alias)).alias(CLAIMS.token_column))


def split_by_outcome(spark: SparkSession, root: str, *, generator: Generator) -> DataFrame:
    """The tokenised list with a flag telling rows with a token from failed rows."""
    return reports.with_outcome(_tolerant_list(spark, root, generator))


def token_coverage(spark: SparkSession, root: str, *, generator: Generator) -> DataFrame:
    """Coverage of a freshly tokenised list."""
    return reports.coverage(_tolerant_list(spark, root, generator))


def mapping_examples(
    spark: SparkSession, root: str, *, generator: Generator, n: int = 5
) -> DataFrame:
    """The first ``n`` successful identifier-token pairs in identifier order."""
    return reports.examples(_tolerant_list(spark, root, generator), n)


def top_tokenized(
    spark: SparkSession, root: str, *, generator: Generator, k: int = 10
) -> DataFrame:
    """The ``k`` tokenised rows with the most beneficiaries, ties by identifier."""
    return reports.top_k(_tolerant_list(spark, root, generator), k)


def coverage_reconciliation(
    spark: SparkSession, root: str, *, generator: Generator
) -> DataFrame:
    """Token statistics of the computed frame beside those of the table stored from it.

    The frame is checkpointed once, so storing and counting cannot
    recompute tokens differently.
    """
    checkpoint_dir(spark)
    frame = _tolerant_list(spark, root, generator).checkpoint(eager=True)
    stored = tables.replace_table(frame, CLAIMS.table(CLAIMS.token_table + "_checked"))
    f = reports.token_audit(frame).first()
    t = reports.token_audit(stored).first()
    row = (
        f["total_records"], f["non_null_vtins"], f["null_vtins"],
        t["total_records"], t["non_null_vtins"], t["null_vtins"],
        tuple(f) == tuple(t),
    )
    return spark.createDataFrame(
        [row],
        "frame_total bigint, frame_non_null bigint, frame_null bigint, table_total bigint, "
        "table_non_null bigint, table_null bigint, consistent boolean",
    )


def token_success_guard(
    spark: SparkSession, root: str, *, generator: Generator, min_success_pct: float = 80.0
) -> DataFrame:
    """Second step with a failure-prone generator; refuses to store below the minimum rate."""
    spec = replace(CLAIMS, min_success_pct=min_success_pct, token_table=CLAIMS.token_table + "_guarded")
    release = spark.table(prior_table(spark, root)).select(*RELEASE_COLUMNS)
    result = pseudonymize_release(
        spark, release, spec, tok.tolerant_tokenizer(generator), write=True
    )
    return result.coverage


def release_end_to_end(spark: SparkSession, root: str, *, key: bytes) -> DataFrame:
    """Both steps: claims to stored summary, release list and token table."""
    run = claims_run(spark, root)
    first = build_release(spark, CLAIMS, run.catalog, run.folder, write=True)
    tokenize = tok.hmac_tokenizer(key, width=CLAIMS.token_width)
    second = pseudonymize_release(spark, first.release, CLAIMS, tokenize, write=True)
    return second.tokens


def public_release_file(spark: SparkSession, root: str, *, key: bytes) -> DataFrame:
    """Both steps, then the token table without identifiers stored as its own table."""
    tokens = release_end_to_end(spark, root, key=key)
    return tables.replace_table(public_release(tokens, CLAIMS), CLAIMS.table(CLAIMS.public_table))


def nine_digit_tokens(spark: SparkSession, root: str, *, key: bytes) -> DataFrame:
    """Each released identifier with a token of the same form, for systems that accept only nine digits."""
    return build_release_list(spark, root).select("tin", nine_digit_token("tin", key).alias("vtin"))
