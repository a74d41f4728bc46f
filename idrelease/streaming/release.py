"""Release lists kept current while claim rows keep arriving.

Exact distinct counts survive across micro-batches because the stream keeps
every distinct (identifier, kind, value) triple in Spark's state store:
``dropDuplicates`` on the triple, then a count per identifier.  Both steps
shuffle on keys that spread a large identifier (the triple, then partial
counts per identifier), and the state is checkpointed with the query, so a
restart resumes from saved progress without counting a row twice.  No
watermark is set: a late row, however late, still counts.

Each micro-batch adds only the counts that it changed and the tokens that it
issued, so what a small batch writes is small, whatever is stored already.  The
summary, the release list and the token list are views of these two tables.
Counts only grow, so of two counts the larger is the later, and replaying a
batch after a failure changes nothing.  An identifier keeps the first token it
was given.  Now and then both tables are written anew with one row per identifier.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from idrelease.functions.tokens import Tokenizer, fill_token
from idrelease.session import storage_root
from idrelease.sources.stack import SourceTable, stack_sources
from idrelease.sources.tables import quote_name, replace_table, table_exists, table_location

_BENE, _CLAIM, _MARK = "b", "c", "t"


@dataclass(frozen=True)
class StreamTables:
    """Where a release stream keeps its progress, and the tables and views it keeps current.

    Their names begin with ``prefix``, which may name a database.  They must
    outlive the session for a stream to resume in another one.
    """

    checkpoint: str
    prefix: str

    @property
    def changes(self) -> str:
        """The stored counts: a row for each identifier and each batch that changed them."""
        return f"{self.prefix}_changes"

    @property
    def issued(self) -> str:
        """The stored tokens, one for each identifier."""
        return f"{self.prefix}_issued"

    @property
    def summary(self) -> str:
        return f"{self.prefix}_summary"

    @property
    def release(self) -> str:
        return f"{self.prefix}_release"

    @property
    def tokens(self) -> str:
        return f"{self.prefix}_tokens"

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> "StreamTables":
        """A stream that starts from the first file; its first batch replaces earlier tables."""
        return cls(f"{storage_root(spark)}/streams/{prefix}/{uuid.uuid4().hex}", prefix)


def stream_sources(
    spark: SparkSession,
    tables: dict[str, tuple[str, tuple[str, ...]]],
    *,
    max_files_per_trigger: int | None = None,
) -> list[SourceTable]:
    """Streaming sources over Parquet folders: ``{table: (path, id_columns)}``.

    The schema of each folder is read once from its files.
    """
    sources = []
    for table, (path, columns) in tables.items():
        reader = spark.readStream.schema(spark.read.parquet(path).schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        sources.append(SourceTable(table, tuple(columns), reader.parquet(exact_glob(path))))
    return sources


def exact_glob(path: str) -> str:
    """A glob pattern matching exactly ``path``.

    The file stream source accepts a folder or a glob, not a single file; a
    one-choice brace pattern over the last path element covers both a
    Parquet folder and a single Parquet file.
    """
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{{{name}}}" if head else f"{{{name}}}"


def _triples(records: DataFrame, id_column: str, person: str, claim: str) -> DataFrame:
    entries = F.array(
        F.struct(F.lit(_MARK).alias("kind"), F.lit("").alias("value")),
        F.struct(F.lit(_BENE).alias("kind"), F.col(person).cast("string").alias("value")),
        F.struct(F.lit(_CLAIM).alias("kind"), F.col(claim).cast("string").alias("value")),
    )
    return (
        records.select(id_column, F.inline(entries))
        .where(F.col("value").isNotNull())
        .dropDuplicates([id_column, "kind", "value"])
    )


def running_counts(
    records: DataFrame,
    *,
    id_column: str = "tin",
    carry: Sequence[str] = ("bene_id", "clm_id"),
    prefix: str = "cnt_",
) -> DataFrame:
    """Streaming exact distinct counts per identifier (update output mode)."""
    person, claim = carry
    return _triples(records, id_column, person, claim).groupBy(id_column).agg(
        F.count_if(F.col("kind") == F.lit(_BENE)).alias(prefix + person),
        F.count_if(F.col("kind") == F.lit(_CLAIM)).alias(prefix + claim),
    )


def _add(rows: DataFrame, name: str, batch_id: int, merge_every: int) -> None:
    """Add a batch's rows, which begin with the identifier, to the table ``name``.

    The first batch starts the table; later ones must find it.
    """
    if batch_id % merge_every:
        rows.write.insertInto(quote_name(name))
        return
    if batch_id:
        key, *values = rows.columns
        every = rows.sparkSession.table(quote_name(name)).unionByName(rows)
        rows = every.groupBy(key).agg(*[F.max(value).alias(value) for value in values])
    replace_table(rows, name)


def _show(spark: SparkSession, name: str, query: str) -> None:
    """Let the view ``name`` show ``query``, also where an external table had that name; its files stay."""
    if table_exists(spark, name) and table_location(spark, name) is not None:
        spark.sql(f"DROP TABLE {quote_name(name)}")
    spark.sql(f"CREATE OR REPLACE VIEW {quote_name(name)} AS {query}")


def _text(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def start_release_stream(
    spark: SparkSession,
    sources: list[SourceTable],
    tables: StreamTables,
    *,
    id_column: str = "tin",
    carry: Sequence[str] = ("bene_id", "clm_id"),
    threshold: int = 10,
    sentinels: Sequence[str] = ("000000000",),
    tokenizer: Tokenizer | None = None,
    token_column: str = "vtin",
    available_now: bool = True,
    query_name: str | None = None,
    merge_every: int = 20,
) -> StreamingQuery:
    """Start the stream that keeps the summary, the release list and, with ``tokenizer``, the tokens current.

    Restarting with the same ``tables`` resumes from the checkpoint.  A stream
    that began without ``tokenizer`` may resume with one.  Every ``merge_every``
    batches the stored tables are written anew.
    """
    records = stack_sources(sources, tuple(carry), alias=id_column)
    counts = running_counts(records, id_column=id_column, carry=carry)
    count_columns = ["cnt_" + c for c in carry]

    key, token = quote_name(id_column), quote_name(token_column)
    latest = ", ".join(f"max({c}) AS {c}" for c in map(quote_name, count_columns))
    listed = f"{quote_name(count_columns[0])} > {int(threshold)}"
    if sentinels:
        listed += f" AND {key} NOT IN ({', '.join(map(_text, sentinels))})"

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        _add(batch.select(id_column, *count_columns), tables.changes, batch_id, merge_every)
        _show(session, tables.summary, f"SELECT {key}, {latest} FROM {quote_name(tables.changes)} GROUP BY {key}")
        _show(session, tables.release, f"SELECT * FROM {quote_name(tables.summary)} WHERE {listed}")
        new = session.table(quote_name(tables.release)).select(id_column)
        if tokenizer is None:
            if batch_id == 0:
                _add(new.limit(0).withColumn(token_column, F.lit("")), tables.issued, batch_id, merge_every)
            return
        if batch_id:
            new = new.join(session.table(quote_name(tables.issued)), id_column, "left_anti")
        _add(fill_token(new, tokenizer, id_column=id_column, token_column=token_column), tables.issued, batch_id, merge_every)
        shown = ", ".join([key, token, *map(quote_name, count_columns)])
        joined = f"{quote_name(tables.release)} JOIN {quote_name(tables.issued)} USING ({key})"
        _show(session, tables.tokens, f"SELECT {shown} FROM {joined}")

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", tables.checkpoint)
        .foreachBatch(merge)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stored(spark: SparkSession, name: str) -> DataFrame:
    """The summary, release list or token list of a stream as its last batch left it."""
    tables = StreamTables("", name.rpartition("_")[0])
    for table in (tables.changes, tables.issued):
        spark.catalog.refreshTable(quote_name(table))
    return spark.table(quote_name(name))
