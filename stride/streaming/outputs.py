"""Idempotent outputs for streaming aggregates.

File sinks only accept appends, while running aggregates emit changed rows
(update mode). ``VersionedTable`` stores each micro-batch's changed rows in
its own ``batch_id=<n>`` folder, written with overwrite: when a batch is
replayed after a failure it rewrites the same folder, so nothing is counted
twice. The current value of a key is its row from the greatest batch id, or
the one that is greatest in a column of the rows themselves.

``compact`` folds everything up to a batch into a snapshot folder; reads
then take the newest snapshot plus the batches after it, and partition
pruning skips the older batch folders, so the read cost stays bounded as
the stream runs on. Old batch folders can be removed by a retention policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class VersionedTable:
    """A folder of per-batch updates keyed by ``keys``; ``newest_by`` names the column that orders a key's rows."""

    def __init__(self, path: str, keys: list[str], newest_by: str = "batch_id"):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.newest_by = newest_by

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{self.path}/batch_id={int(batch_id)}")

    def batch_writer(self, compact_every: int | None = None):
        """A ``foreachBatch`` function writing each batch, compacting every ``compact_every`` batches."""
        def write(updates: DataFrame, batch_id: int) -> None:
            self.write_batch(updates, batch_id)
            if compact_every and batch_id > 0 and batch_id % compact_every == 0:
                self.compact(updates.sparkSession)
        return write

    @property
    def snapshot_root(self) -> str:
        return f"{self.path}_snapshots"

    def _latest_snapshot(self, spark: SparkSession, schema: str | None):
        try:
            reader = spark.read if not schema else spark.read.schema(f"{schema}, upto long")
            snaps = reader.parquet(self.snapshot_root)
        except AnalysisException:
            return None, None
        upto = snaps.agg(F.max("upto")).first()[0]
        return snaps.filter(F.col("upto") == upto).drop("upto"), upto

    def _versions(self, spark: SparkSession, schema: str | None):
        reader = spark.read
        if schema:
            reader = reader.schema(f"{schema}, batch_id long")
        try:
            versions = reader.parquet(self.path)
        except AnalysisException:
            if not schema:
                raise
            return spark.createDataFrame([], f"{schema}, batch_id long")
        snapshot, upto = self._latest_snapshot(spark, schema)
        if snapshot is None:
            return versions
        newer = versions.filter(F.col("batch_id") > upto)
        return snapshot.withColumn("batch_id", F.lit(upto).cast("long")).unionByName(newer)

    def current(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """The latest row of every key across all batches written so far."""
        versions = self._versions(spark, schema)
        values = [c for c in versions.columns if c not in self.keys and c != "batch_id"]
        latest = F.max_by(F.struct(*values), F.col(self.newest_by)).alias("_v")
        return versions.groupBy(*self.keys).agg(latest).select(*self.keys, "_v.*")

    def compact(self, spark: SparkSession, schema: str | None = None) -> int | None:
        """Write the current rows as a snapshot covering every batch so far.

        Returns the last batch id the snapshot covers (None when there is
        nothing to compact). Safe to rerun: a snapshot folder is written
        whole with overwrite before any read relies on it.
        """
        try:
            upto = spark.read.parquet(self.path).agg(F.max("batch_id")).first()[0]
        except AnalysisException:
            return None
        if upto is None:
            return None
        current = self.current(spark, schema).checkpoint()
        current.write.mode("overwrite").parquet(f"{self.snapshot_root}/upto={int(upto)}")
        return int(upto)
