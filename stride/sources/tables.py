"""Reading the scheme's tables from a folder of Parquet files.

Each table lives at ``<folder>/<name>.parquet`` (a file or a folder of
files). Reads are lazy: Catalyst prunes the columns a job does not use and
pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "employees",
    "sport_declarations",
    "route_responses",
    "activities",
    "activity_inserts",
    "change_messages",
    "delivery_attempts",
)


def table_path(folder: str, name: str) -> str:
    """Path of one table of the folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Several tables of the folder, in the order named."""
    return [read_table(spark, folder, n) for n in names]


def footer_max(spark: SparkSession, path: str, column: str):
    """Greatest non-null value of a Parquet column, read from the files' footers.

    With aggregate pushdown on, Spark's V2 Parquet scan answers MAX from the
    min/max statistics of each row group: one footer per file is read, on
    the executors, instead of the column's pages. The two settings are made
    in a child session (its own SQL settings, the same cluster), so the
    caller's session is unchanged. Returns None for a table without rows;
    raises if a file has no statistics for the column, for example a row
    group holding only nulls.
    """
    child = spark.newSession()
    v1_sources = [s for s in child.conf.get("spark.sql.sources.useV1SourceList").split(",")
                  if s.strip().lower() != "parquet"]
    child.conf.set("spark.sql.sources.useV1SourceList", ",".join(v1_sources))
    child.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return child.read.parquet(path).agg(F.max(column)).first()[0]
