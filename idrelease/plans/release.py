"""The two release steps as composed DataFrame plans.

Step one discovers the identifier columns, stacks them, counts distinct
beneficiaries and claims per identifier and suppresses small groups and
sentinels.  Step two attaches keyed tokens to the released identifiers,
stores the token table and reports coverage.  Transforms are lazy; only the
``write=True`` paths run actions and change the catalog.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idrelease.functions.tokens import Tokenizer, fill_token
from idrelease.operators.counts import distinct_counts
from idrelease.operators.disclosure import released, with_placeholder
from idrelease.operators.reports import coverage, examples, preview, token_audit, top_k
from idrelease.plans.spec import ReleaseSpec
from idrelease.session import checkpoint_dir
from idrelease.sources.catalog import require_complete_sources, source_schema_check
from idrelease.sources.stack import SourceTable, source_tables, stack_sources, validate_sources
from idrelease.sources.tables import replace_table

TableResolver = Callable[[str], DataFrame]


class TokenCoverageError(RuntimeError):
    """Raised before any write when too few identifiers received a token."""


@dataclass
class ReleaseResult:
    """Frames of step one and the tables it wrote."""

    sources: list[SourceTable]
    records: DataFrame
    summary: DataFrame
    release: DataFrame
    written: tuple[str, ...] = ()

    def ranked(self, spec: ReleaseSpec) -> DataFrame:
        return self.release.orderBy(F.col(spec.count_column).desc(), F.col(spec.id_alias).asc())


@dataclass
class TokenResult:
    """Frames and statistics of step two.

    ``coverage`` describes the computed token frame, ``stored_audit`` the
    stored table (``None`` when nothing was stored).  ``stopped`` is set when
    the loaded list was empty and nothing was computed or written.
    """

    tokens: DataFrame
    coverage: DataFrame
    stored_audit: DataFrame | None
    top: DataFrame
    examples: DataFrame
    preview: DataFrame | None = None
    written: tuple[str, ...] = ()
    stopped: bool = False
    stats: dict = field(default_factory=dict)


def discover_sources(
    catalog: DataFrame, spec: ReleaseSpec, resolve: TableResolver
) -> list[SourceTable]:
    """Find and validate every source before anything is read or written.

    The metadata check runs first and names each table lacking a counted
    column; the resolved frames are then checked against the same rule.
    """
    check = source_schema_check(
        catalog,
        spec.id_names,
        spec.carry,
        table_catalog=spec.table_catalog,
        table_schema=spec.table_schema,
    ).collect()
    require_complete_sources(check, spec.carry)
    sources = source_tables([(r["table_name"], r["column_name"]) for r in check], resolve)
    validate_sources(sources, spec.carry)
    return sources


def stacked_records(
    sources: list[SourceTable], spec: ReleaseSpec, *, tag: bool = False, extra: tuple = ()
) -> DataFrame:
    """Records ``(tin, *carry)`` of every source with a non-NULL identifier."""
    return stack_sources(sources, (*spec.carry, *extra), alias=spec.id_alias, tag=tag)


def summarize(records: DataFrame, spec: ReleaseSpec, *, records_column: str | None = None):
    """Per-identifier exact distinct counts of the carried columns."""
    return distinct_counts(
        records,
        spec.id_alias,
        spec.carry,
        prefix=spec.count_prefix,
        records_column=records_column,
        tasks=spec.count_tasks,
    )


def release_list(summary: DataFrame, spec: ReleaseSpec) -> DataFrame:
    """Released summary rows shaped as (tin, vtin placeholder, counts)."""
    kept = released(
        summary.select(spec.id_alias, *spec.count_columns),
        count_column=spec.count_column,
        threshold=spec.threshold,
        id_column=spec.id_alias,
        sentinels=spec.sentinels,
    )
    return with_placeholder(
        kept, spec.token_column, width=spec.token_width, after=spec.id_alias
    )


def build_release(
    spark: SparkSession,
    spec: ReleaseSpec,
    catalog: DataFrame,
    resolve: TableResolver,
    *,
    write: bool = False,
    root: str | None = None,
) -> ReleaseResult:
    """Step one.  With ``write`` the summary and the release list are stored.

    Without ``write`` this is the dry run: the computed frames are returned
    and no table or view is created, replaced or dropped.  With ``write`` the
    release list is derived from the stored summary, so the aggregation runs
    once.  Each store writes complete new data before the old table is
    replaced, so a rerun after a stop needs no cleanup.
    """
    sources = discover_sources(catalog, spec, resolve)
    records = stacked_records(sources, spec)
    summary = summarize(records, spec)
    release = release_list(summary, spec)
    if not write:
        return ReleaseResult(sources, records, summary, release)
    summary_name = spec.table(spec.summary_table)
    release_name = spec.table(spec.release_table)
    stored_summary = replace_table(summary, summary_name, root=root)
    stored_release = replace_table(release_list(stored_summary, spec), release_name, root=root)
    return ReleaseResult(
        sources, records, stored_summary, stored_release, (summary_name, release_name)
    )


def _rows_frame(spark: SparkSession, rows: list, schema) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def pseudonymize_release(
    spark: SparkSession,
    release: DataFrame,
    spec: ReleaseSpec,
    tokenizer: Tokenizer,
    *,
    write: bool = False,
    root: str | None = None,
) -> TokenResult:
    """Step two: tokens for every row of a release list, computed once.

    An empty list stops before anything is computed or written.  A real run
    checkpoints the token frame (reliably, to the session's checkpoint
    folder), checks ``spec.min_success_pct``, stores the table, recounts its
    statistics from the stored table and fails if they differ.  Coverage, the
    largest rows and, where identifiers may be kept, examples are stored as
    tables named after the token table.  A dry run caches the frame for its
    statistics and preview and releases the cache before returning.
    """
    release = release.select(*spec.release_columns)
    if release.isEmpty():
        empty = release.limit(0)
        return TokenResult(
            tokens=empty,
            coverage=coverage(empty, spec.token_column),
            stored_audit=None,
            top=empty,
            examples=empty.select(spec.id_alias, spec.token_column),
            preview=empty,
            stopped=True,
        )
    tokens = fill_token(
        release, tokenizer, id_column=spec.id_alias, token_column=spec.token_column
    )
    if not write:
        cached = tokens.persist()
        try:
            cov = coverage(cached, spec.token_column)
            cov_rows = cov.collect()
            prev = preview(cached, spec.preview_rows, order_by=spec.id_alias)
            prev_rows = prev.collect()
            top = top_k(cached, spec.top_k, by=spec.count_column, tie=spec.id_alias)
            top_rows = top.collect()
            ex = examples(cached, spec.examples, id_column=spec.id_alias,
                          token_column=spec.token_column)
            ex_rows = ex.collect()
        finally:
            cached.unpersist()
        return TokenResult(
            tokens=tokens,
            coverage=_rows_frame(spark, cov_rows, cov.schema),
            stored_audit=None,
            top=_rows_frame(spark, top_rows, top.schema),
            examples=_rows_frame(spark, ex_rows, ex.schema),
            preview=_rows_frame(spark, prev_rows, prev.schema),
            stats=cov_rows[0].asDict(),
        )
    checkpoint_dir(spark)
    frozen = tokens.checkpoint(eager=True)
    cov = coverage(frozen, spec.token_column)
    stats = cov.first().asDict()
    if spec.min_success_pct is not None:
        pct = stats["success_pct"]
        if pct is None or pct < spec.min_success_pct:
            raise TokenCoverageError(
                f"{stats['non_null_vtins']} of {stats['total_records']} identifiers "
                f"received a token, below the minimum of {spec.min_success_pct}%; "
                "nothing was stored"
            )
    to_store = frozen if spec.keep_id else frozen.drop(spec.id_alias)
    name = spec.table(spec.token_table)
    stored = replace_table(to_store, name, root=root)
    audit = token_audit(stored, spec.token_column)
    counted = audit.first().asDict()
    if any(stats[column] != count for column, count in counted.items()):
        raise TokenCoverageError(f"{name} holds {counted}, but {stats} was computed")
    tie = spec.id_alias if spec.keep_id else spec.token_column
    reports = {
        "coverage": _rows_frame(spark, [tuple(stats.values())], cov.schema),
        "top": top_k(stored, spec.top_k, by=spec.count_column, tie=tie),
    }
    found = examples(frozen, spec.examples, id_column=spec.id_alias, token_column=spec.token_column)
    if spec.keep_id:
        reports["examples"] = found
    kept = {report: replace_table(rows, f"{name}_{report}", root=root) for report, rows in reports.items()}
    return TokenResult(
        tokens=stored,
        coverage=kept["coverage"],
        stored_audit=audit,
        top=kept["top"],
        examples=kept.get("examples", found),
        written=(name, *[f"{name}_{report}" for report in kept]),
        stats=stats,
    )


def public_release(tokens: DataFrame, spec: ReleaseSpec) -> DataFrame:
    """The token table without the raw identifier: token and counts only."""
    return tokens.select(spec.token_column, *spec.count_columns)
