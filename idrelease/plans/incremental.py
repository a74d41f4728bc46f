"""Merge newly arrived claim rows into stored summary and release tables.

Distinct counts cannot be merged from counts alone, so the refresh keeps the
distinct (identifier, kind, value) triples already seen in a pair table,
bucketed by the whole triple.  A batch is reduced to its own distinct
triples; an anti-join on the triple against the stored pairs (only the batch
side is shuffled, the bucketed side stays in place) leaves the triples that
are new; their counts per identifier are the increments.  Bucketing by the
triple rather than the identifier alone keeps an identifier that holds a
large share of all pairs spread over every bucket.  Only identifiers that changed are
recounted, and the summary is rewritten from the old summary plus the
increments.

Every stored row carries the batch that last changed it, and a log says which
batches began and which are finished, with a digest of what each held.  That
makes a merge safe to repeat after a stop at any point:

1. the batch is read once and reduced to its triples, whose count and digest
   are logged as begun;
2. triples that are not stored yet are appended, tagged with the batch;
3. the tagged triples give the increments.  Summary rows that carry the
   batch's tag already have them and stay as they are;
4. the release table is replaced from the summary;
5. the batch is logged as finished.

A finished batch that comes again changes nothing.  A batch number that comes
again with other records is refused, and so is any batch while another one is
unfinished.  The triples of each batch are stored as they arrive, so a stopped
batch can be finished from them when its delivery is gone.  The records received
first are batch 0 and follow the same steps.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idrelease.plans.release import release_list
from idrelease.plans.spec import ReleaseSpec
from idrelease.session import storage_root
from idrelease.sources.tables import (
    ensure_database,
    quote_name,
    replace_table,
    table_exists,
    table_location,
)

_KIND_PERSON, _KIND_CLAIM, _KIND_RECORD = "b", "c", "t"


@dataclass
class MergeOutcome:
    batch_id: int
    repeated: bool
    new_pairs: int
    changed_tins: int


def _triples(records: DataFrame, spec: ReleaseSpec) -> DataFrame:
    person, claim = spec.carry
    entries = F.array(
        F.struct(F.lit(_KIND_RECORD).alias("kind"), F.lit("").alias("value")),
        F.struct(F.lit(_KIND_PERSON).alias("kind"), F.col(person).cast("string").alias("value")),
        F.struct(F.lit(_KIND_CLAIM).alias("kind"), F.col(claim).cast("string").alias("value")),
    )
    return (
        records.where(F.col(spec.id_alias).isNotNull())
        .select(spec.id_alias, F.inline(entries))
        .where(F.col("value").isNotNull())
        .distinct()
    )


def _counts(pairs: DataFrame, spec: ReleaseSpec) -> DataFrame:
    bene, clm = spec.count_columns
    return pairs.groupBy(spec.id_alias).agg(
        F.count_if(F.col("kind") == F.lit(_KIND_PERSON)).alias(bene),
        F.count_if(F.col("kind") == F.lit(_KIND_CLAIM)).alias(clm),
    )


def digest(rows: DataFrame) -> tuple[int, Decimal]:
    """Row count and hash sum of ``rows``, the same in any order."""
    hashes = F.xxhash64(*rows.columns).cast("decimal(38,0)")
    row = rows.agg(F.count("*"), F.coalesce(F.sum(hashes), F.lit(0).cast("decimal(38,0)"))).first()
    return row[0], row[1]


class IncrementalRelease:
    """Stored summary and release tables kept equal to a full rebuild, batch by batch."""

    def __init__(
        self,
        spark: SparkSession,
        spec: ReleaseSpec,
        *,
        prefix: str = "incremental",
        buckets: int | None = None,
        root: str | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.root = root or storage_root(spark)
        db = spec.output_database
        self.pairs_table = f"{db}.{prefix}_pairs"
        self.batches_table = f"{db}.{prefix}_batches"
        self.arrivals_table = f"{db}.{prefix}_arrivals"
        self.summary_table = f"{db}.{prefix}_summary"
        self.release_table = f"{db}.{prefix}_release"

    def _append(self, df: DataFrame, name: str, *, bucketed: bool = False) -> None:
        ensure_database(self.spark, self.spec.output_database)
        writer = df.write.mode("append").format("parquet")
        if bucketed:
            key = (self.spec.id_alias, "kind", "value")
            writer = writer.bucketBy(self.buckets, *key).sortBy(*key)
        if not table_exists(self.spark, name):
            db, table = name.split(".", 1)
            writer = writer.option("path", f"{self.root}/{db}/{table}")
        writer.saveAsTable(name)

    def _store(self, summary: DataFrame) -> None:
        stored = replace_table(summary, self.summary_table, root=self.root)
        release = release_list(stored.drop("last_batch"), self.spec)
        replace_table(release, self.release_table, root=self.root)

    def initialize(self, records: DataFrame) -> MergeOutcome:
        """Build the stored tables from the records received so far, as batch 0."""
        return self.merge(records, 0)

    def _log(self, batch_id: int, size: int, content: Decimal, finished: bool) -> None:
        schema = "batch_id bigint, size bigint, content decimal(38,0), finished boolean"
        row = (batch_id, size, content, finished)
        self._append(self.spark.createDataFrame([row], schema), self.batches_table)

    def _known(self, batch_id: int, size: int, content: Decimal) -> bool:
        """Whether a finished batch held just this; raises where merging would spoil the counts."""
        if not table_exists(self.spark, self.batches_table):
            return False
        # One or two short rows for each batch ever merged.
        log = self.spark.table(self.batches_table).collect()
        finished = {row["batch_id"] for row in log if row["finished"]}
        for row in log:
            same = (row["size"], row["content"]) == (size, content)
            if row["batch_id"] == batch_id and not same:
                raise ValueError(f"batch {batch_id} was merged with other records; give these a new number")
            if row["batch_id"] != batch_id and row["batch_id"] not in finished:
                raise RuntimeError(f"batch {row['batch_id']} is unfinished; merge it again first")
        return any(row["finished"] and (row["size"], row["content"]) == (size, content) for row in log)

    def merge(self, records: DataFrame, batch_id: int) -> MergeOutcome:
        """Merge one batch of records.

        Raises ValueError where ``batch_id`` stands for other records, and
        RuntimeError while an earlier batch is unfinished.
        """
        arrived = f"{self.root}/{self.arrivals_table.replace('.', '/')}_data/{uuid.uuid4().hex}"
        _triples(records, self.spec).write.parquet(arrived)
        triples = self.spark.read.parquet(arrived)
        size, content = digest(triples)
        if self._known(batch_id, size, content):
            return MergeOutcome(batch_id, True, 0, 0)
        place = self.spark.createDataFrame([(batch_id, arrived)], "batch_id bigint, folder string")
        self._append(place, self.arrivals_table)
        self._log(batch_id, size, content, False)
        return self._apply(triples, batch_id, size, content)

    def finish(self) -> MergeOutcome | None:
        """Finish a batch that was stopped, from what had arrived of it; None where there is none.

        A corrected delivery can then be merged under a number of its own.
        """
        if not table_exists(self.spark, self.batches_table):
            return None
        log = self.spark.table(self.batches_table).collect()
        finished = {row["batch_id"] for row in log if row["finished"]}
        stopped = next((row for row in log if row["batch_id"] not in finished), None)
        if stopped is None:
            return None
        arrivals = self.spark.table(self.arrivals_table).where(F.col("batch_id") == stopped["batch_id"])
        triples = self.spark.read.parquet(arrivals.first()["folder"])
        return self._apply(triples, stopped["batch_id"], stopped["size"], stopped["content"])

    def _apply(self, triples: DataFrame, batch_id: int, size: int, content: Decimal) -> MergeOutcome:
        """Steps 2 to 5 of a batch that is logged as begun."""
        spec, tin = self.spec, self.spec.id_alias
        tagged = triples.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if table_exists(self.spark, self.pairs_table):
            tagged = tagged.join(self.spark.table(self.pairs_table), [tin, "kind", "value"], "left_anti")
        self._append(tagged, self.pairs_table, bucketed=True)
        pairs = self.spark.table(self.pairs_table)
        new_pairs = pairs.where(F.col("batch_id") == batch_id)
        if table_exists(self.spark, self.summary_table):
            self._store(self._summed(_counts(new_pairs, spec), batch_id))
        else:
            self._store(_counts(pairs, spec).withColumn("last_batch", F.lit(batch_id).cast("bigint")))
        self._log(batch_id, size, content, True)
        added = new_pairs.agg(F.count("*"), F.count_distinct(tin)).first()
        return MergeOutcome(batch_id, False, *added)

    def _summed(self, increments: DataFrame, batch_id: int) -> DataFrame:
        """The stored summary with a batch's increments, each added once."""
        tin, counts = self.spec.id_alias, self.spec.count_columns
        added = increments.select(tin, *[F.col(c).alias(f"new_{c}") for c in counts], F.lit(batch_id).alias("new_batch"))
        pending = F.col("new_batch").isNotNull() & ~F.col("last_batch").eqNullSafe(F.col("new_batch"))
        total = lambda c: F.coalesce(F.col(c), F.lit(0)) + F.when(pending, F.col(f"new_{c}")).otherwise(0)
        return self.spark.table(self.summary_table).join(added, tin, "full_outer").select(
            tin,
            *[total(c).cast("bigint").alias(c) for c in counts],
            F.coalesce("new_batch", "last_batch").cast("bigint").alias("last_batch"),
        )

    def compact(self) -> str:
        """Rewrite the pair state as one file per bucket and point its table there.

        Every merge appends a few small files to each bucket, so after many
        merges a scan of the state pays for its file count.  Compacting from
        time to time keeps it proportional to the rows.  The rows are written
        to a new folder beside the old one before the table is repointed, so
        a failure leaves the table as it was; earlier folders stay in place.
        Returns the new folder.
        """
        spark = self.spark
        key = (self.spec.id_alias, "kind", "value")
        db, table = self.pairs_table.split(".", 1)
        run = uuid.uuid4().hex[:12]
        path = f"{self.root}/{db}/{table}_compacted/{run}"
        staging = f"{db}.{table}_compact_{run}"
        # The files are read without the table's bucket metadata: on the
        # bucketed table the planner would drop the repartition as already
        # satisfied, and each task would then write to every bucket.
        source = table_location(spark, self.pairs_table)
        if source is None:
            raise ValueError(f"{self.pairs_table} is not an external table")
        (
            spark.read.schema(spark.table(quote_name(self.pairs_table)).schema)
            .parquet(source)
            .repartition(self.buckets, *[F.col(c) for c in key])
            .write.format("parquet")
            .bucketBy(self.buckets, *key)
            .sortBy(*key)
            .option("path", path)
            .saveAsTable(staging)
        )
        spark.sql(f"ALTER TABLE {quote_name(self.pairs_table)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(self.pairs_table)
        # The staging entry names an external folder; dropping it keeps the files.
        spark.sql(f"DROP TABLE {quote_name(staging)}")
        return path

    def summary(self) -> DataFrame:
        return self.spark.table(quote_name(self.summary_table)).drop("last_batch")

    def release(self) -> DataFrame:
        return self.spark.table(quote_name(self.release_table))
