"""Streaming jobs: final results equal the batch statement, restarts add nothing."""

from __future__ import annotations

import glob
import tempfile

import pytest
from pyspark.sql import functions as F
from stride.sources.tables import read_table
from stride.streaming import alerts


def _split_records(spark, folder: str) -> tuple[str, str]:
    """Write the stored records as two drops: partitions 0-1, then 2 and up."""
    records = read_table(spark, folder, "change_messages")
    drops = tempfile.mkdtemp(prefix="drops-")
    records.filter(F.col("partition") < 2).write.parquet(f"{drops}/first")
    records.filter(F.col("partition") >= 2).write.parquet(f"{drops}/second")
    return drops, tempfile.mkdtemp(prefix="stream-")


def test_versioned_table_compaction_keeps_the_current_rows(spark):
    from stride.streaming.outputs import VersionedTable
    table = VersionedTable(tempfile.mkdtemp(prefix="versions-") + "/counts", ["employee_id"])
    schema = "employee_id long, created_count long"
    table.write_batch(spark.createDataFrame([(1, 1), (2, 5)], schema), 0)
    table.write_batch(spark.createDataFrame([(1, 2)], schema), 1)
    assert table.compact(spark, schema) == 1
    table.write_batch(spark.createDataFrame([(2, 6), (3, 1)], schema), 2)
    current = sorted(tuple(r) for r in table.current(spark, schema).collect())
    assert current == [(1, 2), (2, 6), (3, 1)]
    table.write_batch(spark.createDataFrame([(3, 4)], schema), 2)
    assert sorted(tuple(r) for r in table.current(spark, schema).collect()) == [(1, 2), (2, 5), (3, 4)]
