"""File sinks: CSV export, month-partitioned layout, checked appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class AppendFailed(RuntimeError):
    """Raised when rows could not be appended to a table."""


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """UTF-8 CSV with a header, in the dialect spreadsheet tools read back.

    Quotes are escaped by doubling, nulls and empty strings are blank, and
    surrounding spaces are kept. The output is a
    folder of part files; ``single_file`` coalesces to one, which funnels
    the whole report through one task and suits small reports only.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
        .option("header", True).option("encoding", "UTF-8")
        .option("escape", '"').option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path))


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of an export with the types of ``schema``. Blank text comes back as null."""
    return (spark.read.schema(schema).option("header", True).option("encoding", "UTF-8").option("escape", '"')
            .option("multiLine", True).option("enforceSchema", False)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_by_month(activities: DataFrame, path: str, ts_col: str = "started_at") -> None:
    """Write activities partitioned by start month (``month=yyyy-MM``).

    Dynamic partition overwrite replaces only the months present in the
    input and leaves every other month folder untouched. Rows are
    range-partitioned on the start time, so each task covers a contiguous
    stretch of time and writes files for one or two months, while a busy
    month is still spread over many tasks.
    """
    with_month = activities.withColumn("month", F.date_format(F.col(ts_col), "yyyy-MM"))
    (with_month.repartitionByRange(F.col(ts_col))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("month").parquet(path))


def append_parquet(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table, raising ``AppendFailed`` on any failure."""
    try:
        df.write.mode("append").parquet(path)
    except Exception as exc:
        raise AppendFailed(f"could not append to {path}: {exc}") from exc
