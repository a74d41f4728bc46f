"""Take withdrawn claims out of stored summary and release tables.

The stored evidence says which identifier each claim counts for, and with which
beneficiaries.  It is bucketed by claim and never changes.  A list of withdrawn
claims is first stored under a number of its own.  Its claims give the pairs of
identifier and beneficiary that may have gone.  Only these pairs are looked up
in the rest of the evidence, and only identifiers that lose something get new
counts.

A list that was stopped halfway is finished from its stored claims when the next
one arrives, or by :meth:`RetractableRelease.finish`.  Claims that are withdrawn
again, or that were never received, change nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idrelease.plans.release import release_list
from idrelease.plans.spec import ReleaseSpec
from idrelease.session import storage_root
from idrelease.sources.tables import ensure_database, quote_name, replace_table, table_exists


class RetractableRelease:
    """Stored summary and release tables from which claims can be taken back."""

    def __init__(self, spark: SparkSession, spec: ReleaseSpec, *, prefix: str = "retractable", root: str | None = None):
        self.spark, self.spec, self.root = spark, spec, root or storage_root(spark)
        name = f"{spec.output_database}.{prefix}"
        self.evidence_table, self.withdrawn_table, self.done_table = f"{name}_evidence", f"{name}_withdrawn", f"{name}_done"
        self.summary_table, self.release_table = f"{name}_summary", f"{name}_release"

    def _table(self, name: str) -> DataFrame:
        return self.spark.table(quote_name(name))

    def _append(self, df: DataFrame, name: str) -> None:
        writer = df.write.mode("append").format("parquet")
        if not table_exists(self.spark, name):
            writer = writer.option("path", f"{self.root}/{name.replace('.', '/')}")
        writer.saveAsTable(name)

    def initialize(self, records: DataFrame) -> None:
        """Store the evidence of all records received, and the tables that follow from it."""
        tin, (person, claim) = self.spec.id_alias, self.spec.carry
        ensure_database(self.spark, self.spec.output_database)
        if table_exists(self.spark, self.summary_table):
            raise ValueError(f"{self.summary_table} exists; claims can only be withdrawn from it")
        if not table_exists(self.spark, self.evidence_table):
            buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            (
                records.where(F.col(tin).isNotNull())
                .select(tin, person, claim)
                .repartition(buckets, claim)
                .distinct()
                .write.format("parquet")
                .bucketBy(buckets, claim)
                .sortBy(claim)
                .option("path", f"{self.root}/{self.evidence_table.replace('.', '/')}_{uuid.uuid4().hex[:12]}")
                .saveAsTable(self.evidence_table)
            )
        people, claims = self.spec.count_columns
        counts = self._table(self.evidence_table).groupBy(tin).agg(
            F.count_distinct(person).alias(people), F.count_distinct(claim).alias(claims)
        )
        self._store(counts.withColumn("last_list", F.lit(0).cast("long")))

    def _store(self, summary: DataFrame) -> None:
        stored = replace_table(summary, self.summary_table, root=self.root)
        replace_table(release_list(stored.drop("last_list"), self.spec), self.release_table, root=self.root)

    def _numbers(self, name: str) -> set[int]:
        """The numbers of the lists in a table, one for each list ever received."""
        if not table_exists(self.spark, name):
            return set()
        return {row[0] for row in self._table(name).select("list").distinct().collect()}

    def withdraw(self, claims: DataFrame) -> None:
        """Take out all records of ``claims``, a list of claim ids in its first column."""
        self.finish()
        claim = self.spec.carry[1]
        new = claims.select(F.col(claims.columns[0]).alias(claim)).where(F.col(claim).isNotNull()).distinct()
        if table_exists(self.spark, self.withdrawn_table):
            new = new.join(self._table(self.withdrawn_table), claim, "left_anti")
        number = max(self._numbers(self.withdrawn_table), default=0) + 1
        self._append(new.withColumn("list", F.lit(number).cast("long")), self.withdrawn_table)
        self.finish()

    def finish(self) -> None:
        """Apply every stored list that has not been applied to the end."""
        for number in sorted(self._numbers(self.withdrawn_table) - self._numbers(self.done_table)):
            self._store(self._without(number))
            self._append(self.spark.createDataFrame([(number,)], "list long"), self.done_table)

    def _without(self, number: int) -> DataFrame:
        """The summary after list ``number``; identifiers that have its number already stay as they are."""
        tin, (person, claim), counts = self.spec.id_alias, self.spec.carry, self.spec.count_columns
        evidence, withdrawn = self._table(self.evidence_table), self._table(self.withdrawn_table)
        gone = evidence.join(withdrawn.where(F.col("list") == number).select(claim), claim)
        pairs = gone.where(F.col(person).isNotNull()).select(tin, person).distinct()
        left = (
            evidence.join(withdrawn.where(F.col("list") <= number).select(claim), claim, "left_anti")
            .join(pairs, [tin, person], "left_semi")
            .select(tin, person)
        )
        people = pairs.join(left, [tin, person], "left_anti").groupBy(tin).agg(F.count("*").alias("people_gone"))
        claims = gone.groupBy(tin).agg(F.count_distinct(claim).alias("claims_gone"))
        lost = claims.join(people, tin, "left")
        pending = F.col("claims_gone").isNotNull() & (F.col("last_list") < number)
        taken = [F.when(pending, F.coalesce(c, F.lit(0))).otherwise(0) for c in ("people_gone", "claims_gone")]
        return (
            self._table(self.summary_table)
            .join(lost, tin, "left")
            .select(
                tin,
                *[(F.col(c) - n).cast("long").alias(c) for c, n in zip(counts, taken)],
                F.when(pending, F.lit(number)).otherwise(F.col("last_list")).cast("long").alias("last_list"),
            )
            # An identifier whose claims have all gone is no longer known.
            .where((F.col(counts[0]) > 0) | (F.col(counts[1]) > 0) | (F.col("last_list") == 0))
        )

    def summary(self) -> DataFrame:
        return self._table(self.summary_table).drop("last_list")

    def release(self) -> DataFrame:
        return self._table(self.release_table)
