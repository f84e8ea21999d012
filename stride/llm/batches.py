"""Batches in which texts reach Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Bytes of one Arrow batch. Spark's own limit counts rows first, and ten thousand texts can be gigabytes.
BATCH_BYTES = 4 * 1024 * 1024


def bound_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``BATCH_BYTES``, so that memory does not follow the length of texts.

    A worker and its executor each hold a few copies of a batch. The setting
    stays on the session, because Spark reads it when a query runs.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
