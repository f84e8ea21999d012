"""The activity table in a relational database, read and appended over JDBC.

Reads are split into ``num_partitions`` parallel range scans on a numeric
column (the activity id), so no single connection streams the whole table.
Appends write one transaction per partition; check the rows against the
table contract first (``stride.operators.ingest.label_violations``), since
a partition that fails leaves the others committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stride.sinks.files import AppendFailed

# Column names of the activity table in the database, and the names used here.
DATABASE_COLUMNS = {
    "id": "activity_id",
    "id_salarie": "employee_id",
    "date_debut": "started_at",
    "sport_type": "sport",
    "distance_m": "distance_m",
    "temps_ecoule_s": "duration_s",
    "commentaire": "comment",
}
DATABASE_TABLE = "activites_sportives"

# Rows fetched at a time; some drivers otherwise load a partition's whole result into memory.
FETCH_SIZE = 10_000


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int = 1, properties: dict[str, str] | None = None) -> DataFrame:
    """A table as a DataFrame; with a partition column, a parallel range scan.

    Filters and column selections on the result are pushed into the SQL the
    database runs.
    """
    props = {"fetchsize": str(FETCH_SIZE), **(properties or {})}
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def read_activity_table(spark: SparkSession, url: str, num_partitions: int = 8,
                        properties: dict[str, str] | None = None, table: str = DATABASE_TABLE) -> DataFrame:
    """The activity table with this package's column names and types.

    The id range is read first (one small aggregate query) to set the
    bounds of the parallel scan.
    """
    props = dict(properties or {})
    id_column = next(c for c in spark.read.jdbc(url, table, properties=props).columns if c.lower() == "id")
    bounds_sql = f'(SELECT MIN("{id_column}") AS lo, MAX("{id_column}") AS hi FROM {table}) b'
    bounds = spark.read.jdbc(url, bounds_sql, properties=props).first()
    lo, hi = (bounds[0], bounds[1]) if bounds else (None, None)
    if lo is None:
        raw = read_jdbc_table(spark, url, table, properties=props)
    else:
        raw = read_jdbc_table(spark, url, table, f'"{id_column}"', int(lo), int(hi) + 1, num_partitions, props)
    renamed = raw.select(*[F.col(db).alias(ours) for db, ours in _matching(raw.columns)])
    return renamed.select(
        F.col("activity_id").cast("long"), F.col("employee_id").cast("long"),
        F.col("started_at").cast("timestamp_ntz"), F.col("sport").cast("string"),
        F.col("distance_m").cast("int"), F.col("duration_s").cast("int"), F.col("comment").cast("string"))


def _matching(columns: list[str]) -> list[tuple[str, str]]:
    lowered = {c.lower(): c for c in columns}
    return [(lowered[db], ours) for db, ours in DATABASE_COLUMNS.items() if db in lowered]


def append_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to a database table, raising ``AppendFailed`` on any failure."""
    try:
        df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))
    except Exception as exc:
        raise AppendFailed(f"could not append to {table}: {exc}") from exc


def append_activities(activities: DataFrame, url: str, properties: dict[str, str] | None = None,
                      table: str = DATABASE_TABLE, with_ids: bool = False) -> None:
    """Append activity rows under the database's column names.

    Without ``with_ids`` the id column is left out so the database assigns it.
    """
    ours_to_db = {ours: db for db, ours in DATABASE_COLUMNS.items()}
    columns = [c for c in DATABASE_COLUMNS.values() if with_ids or c != "activity_id"]
    append_jdbc_table(activities.select(*[F.col(c).alias(ours_to_db[c]) for c in columns]), url, table, properties)
