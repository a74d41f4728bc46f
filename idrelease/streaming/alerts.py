"""One alert for each identifier at the moment it becomes releasable, while claims keep arriving.

Between batches only two things are kept: the alerts sent, and for every other
identifier the at most ``threshold`` beneficiaries it has so far, with the time
of their first claim.  A batch is reduced to the first claim of each
beneficiary, and of these to the earliest few of each identifier, before any
identifier's rows meet in one task.

A batch that is run again after a stop finds its own alerts and sends only those
that are missing.  What it keeps of the beneficiaries is the same as before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from idrelease.session import storage_root
from idrelease.sources.tables import ensure_database, quote_name, replace_table, table_exists


class CrossingAlerts:
    """The stored alerts ``<name>`` and what is still open, ``<name>_open``."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        *,
        threshold: int = 10,
        sentinels: Sequence[str] = ("000000000",),
        root: str | None = None,
    ):
        self.spark, self.name, self.open_name = spark, name, f"{name}_open"
        self.threshold, self.sentinels, self.root = threshold, tuple(sentinels), root or storage_root(spark)

    def _stored(self, name: str, schema: str) -> DataFrame:
        if table_exists(self.spark, name):
            self.spark.catalog.refreshTable(quote_name(name))
            return self.spark.table(quote_name(name))
        return self.spark.createDataFrame([], schema)

    def sent(self) -> DataFrame:
        """All alerts so far: ``tin`` and ``crossed_ts``."""
        return self._stored(self.name, "tin string, crossed_ts timestamp")

    def receive(self, records: DataFrame) -> None:
        """Add the records that arrived, with ``tin``, ``bene_id`` and ``clm_rcvd_ts``, and send the alerts they bring.

        Records without a TIN or beneficiary are skipped.  Earlier calls should
        have had the earlier records: an alert, once sent, stays as it is.
        """
        known = self._stored(self.open_name, "tin string, bene_id string, clm_rcvd_ts timestamp")
        new = records.where(F.col("tin").isNotNull() & F.col("bene_id").isNotNull() & ~F.col("tin").isin(*self.sentinels))
        firsts = (
            new.select("tin", "bene_id", "clm_rcvd_ts")
            .join(self.sent().select("tin"), "tin", "left_anti")
            .unionByName(known)
            .groupBy("tin", "bene_id")
            .agg(F.min("clm_rcvd_ts").alias("clm_rcvd_ts"))
        )
        # Spark keeps the first few of each identifier in every task before it shuffles them.
        place = F.row_number().over(Window.partitionBy("tin").orderBy("clm_rcvd_ts", "bene_id"))
        earliest = firsts.withColumn("place", place).where(F.col("place") <= self.threshold + 1)
        # The new version holds the crossing beneficiary, too, until its alert is stored.
        kept = replace_table(earliest.select("tin", "bene_id", "clm_rcvd_ts"), self.open_name, root=self.root)
        crossed = kept.groupBy("tin").agg(F.count("*").alias("people"), F.max("clm_rcvd_ts").alias("crossed_ts"))
        self._send(crossed.where(F.col("people") > self.threshold).select("tin", "crossed_ts"))

    def _send(self, alerts: DataFrame) -> None:
        unsent = alerts.join(self.sent().select("tin"), "tin", "left_anti")
        writer = unsent.write.mode("append").format("parquet")
        if not table_exists(self.spark, self.name):
            database, _, table = self.name.rpartition(".")
            ensure_database(self.spark, database or "default")
            writer = writer.option("path", f"{self.root}/{database or 'default'}/{table}")
        writer.saveAsTable(self.name)


def start_alert_stream(
    records: DataFrame, alerts: CrossingAlerts, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Start the stream that sends ``alerts`` as ``records`` arrive in order of receipt.

    Started again with the same ``checkpoint``, it goes on where it stopped.
    """
    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, _: alerts.receive(batch))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
