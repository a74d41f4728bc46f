"""Parameters of a release run."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ReleaseSpec:
    """Everything a release run needs to know besides its data.

    ``id_names`` are the identifier column names looked for in the catalog,
    compared without regard to case.  ``carry`` are the columns counted per
    identifier.  A group is released when its distinct ``count_column`` value
    is greater than ``threshold`` and its identifier is not one of
    ``sentinels``.

    ``keep_id=False`` leaves the raw identifier out of the stored token table;
    with ``keep_id=True`` the token table doubles as a lookup that undoes the
    pseudonym and must be kept as sensitive as the source claims.

    ``count_tasks`` is the number of tasks that count distinct values; without
    it they follow the session's shuffle partitions.
    """

    id_names: tuple[str, ...] = ("tax_num", "owng_prvdr_tin_num")
    carry: tuple[str, ...] = ("bene_id", "clm_id")
    table_catalog: str | None = "medwh"
    table_schema: str | None = "claims_cy2025"
    id_alias: str = "tin"
    count_prefix: str = "cnt_"
    threshold_column: str = "bene_id"
    threshold: int = 10
    sentinels: tuple[str, ...] = ("000000000",)
    token_column: str = "vtin"
    token_width: int = 20
    output_database: str = "idrelease"
    summary_table: str = "identifier_counts"
    release_table: str = "release_list"
    token_table: str = "release_tokens"
    public_table: str = "public_release"
    staging_view: str = "temp_tin_records"
    keep_id: bool = True
    min_success_pct: float | None = None
    preview_rows: int = 10
    top_k: int = 10
    examples: int = 5
    count_tasks: int | None = None

    @property
    def count_columns(self) -> tuple[str, ...]:
        return tuple(self.count_prefix + c for c in self.carry)

    @property
    def count_column(self) -> str:
        return self.count_prefix + self.threshold_column

    def table(self, name: str) -> str:
        return f"{self.output_database}.{name}"

    @property
    def release_columns(self) -> tuple[str, ...]:
        return (self.id_alias, self.token_column, *self.count_columns)
