"""Named Parquet tables of one catalogue snapshot."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# Number of partitions that tables are dealt into when read; unset, the files' own splits hold.
# A snapshot that keeps each table in one file gains by it, a large deployment doesn't need it.
READ_CONF = "spark.shelfsync.readPartitions"


class Tables:
    """Reads the catalogue's tables from one folder, ``<folder>/<name>.parquet``.

    Reads are lazy; Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        from shelfsync.session import apply_job_conf
        apply_job_conf(spark)
        self.spark = spark
        self.folder = folder
        # Results a job computes once and several of its steps read (see plans.public_copy).
        self.memo: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """The table, dealt into as many partitions as READ_CONF says, if it is set."""
        df = self.spark.read.parquet(self.path(name))
        parts = self.spark.conf.get(READ_CONF, None)
        return df.repartition(int(parts)) if parts else df

    def bibs(self) -> DataFrame:
        """Stored bibs with a ``record_type`` column."""
        return self.read("bib_records").withColumn("record_type", F.lit("bib"))

    def auths(self) -> DataFrame:
        return self.read("auth_records").withColumn("record_type", F.lit("auth"))

    def records(self) -> DataFrame:
        """Both record types in one frame keyed by (record_type, id)."""
        cols = ["record_type", "id", "updated", "user", "controlfields", "datafields"]
        return self.bibs().select(*cols).unionByName(self.auths().select(*cols))

    def files(self) -> DataFrame:
        return self.read("file_store")

    def history(self) -> DataFrame:
        return self.read("deletion_history")

    def blacklist(self) -> DataFrame:
        return self.read("symbol_blacklist")

    def export_log(self) -> DataFrame:
        return self.read("export_log")

    def queue(self) -> DataFrame:
        return self.read("backlog_queue")

    def callbacks(self) -> DataFrame:
        return self.read("import_callbacks")

    def alerts(self) -> DataFrame:
        return self.read("lag_alerts")

    def target_pages(self) -> DataFrame:
        return self.read("target_pages")


class ChangingTables(Tables):
    """Tables that grow by files of changes: the latest row of a record, file or deletion counts.

    A record whose latest row is older than its deletion is gone, unless it was restored since.
    Each table is merged once, when it is first read, so all steps of a run see the same rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._merged: dict[str, DataFrame] = {}

    def _once(self, name: str, rows: Callable[[], DataFrame]) -> DataFrame:
        from shelfsync.session import materialize
        if name not in self._merged:
            self._merged[name] = materialize(rows())
        return self._merged[name]

    def bibs(self) -> DataFrame:
        stored = super().bibs
        return self._once("bibs", lambda: self._not_deleted(stored()).drop("record_type")).withColumn("record_type", F.lit("bib"))

    def auths(self) -> DataFrame:
        stored = super().auths
        return self._once("auths", lambda: self._not_deleted(stored()).drop("record_type")).withColumn("record_type", F.lit("auth"))

    def files(self) -> DataFrame:
        stored = super().files
        return self._once("files", lambda: _latest(stored(), ["id"], F.coalesce("updated", "timestamp")))

    def history(self) -> DataFrame:
        stored = super().history
        return self._once("history", lambda: _latest(
            stored(), ["record_type", "id"], F.greatest("deleted.time", "restored.time")))

    def _not_deleted(self, records: DataFrame) -> DataFrame:
        gone = self.history().filter(
            F.col("deleted.time").isNotNull() & ~F.coalesce(F.col("restored.time") >= F.col("deleted.time"), F.lit(False))
        ).select("record_type", "id", F.col("deleted.time").alias("gone"))
        latest = _latest(records, ["record_type", "id"], F.col("updated"))
        return latest.join(gone, ["record_type", "id"], "left").filter(
            F.col("gone").isNull() | (F.col("updated") > F.col("gone"))).drop("gone")


def _latest(rows: DataFrame, key: list[str], time: Column) -> DataFrame:
    newest = Window.partitionBy(*key).orderBy(time.desc_nulls_last())
    return rows.withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") == 1).drop("_rn")
