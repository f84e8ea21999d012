"""Jobs over delivered workbooks, held as a table of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stride.operators import history
from stride.session import new_work_dir
from stride.sources.tables import read_table
from stride.sources.workbooks import delivery_check, sheet_rows, workbook_rows
from stride.streaming.outputs import VersionedTable

COMPARED = ("commute_mode", "gross_salary", "home_address")


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of all delivered HR and declared-sport workbooks, with file and sheet row."""
    return workbook_rows(sheet_rows(read_table(spark, folder, "workbook_files")))


def _last_rows(rows: DataFrame, prefix: str) -> DataFrame:
    """Each employee's last row by file and sheet row, with the compared columns renamed."""
    last = F.max_by(F.struct(*COMPARED), F.struct("source_file", "source_row")).alias("last")
    return (rows.where("employee_id is not null").groupBy("employee_id").agg(last)
            .select("employee_id", F.lit(True).alias(f"in_{prefix}"), *[F.col(f"last.{c}").alias(f"{prefix}_{c}") for c in COMPARED]))


def hr_workbook_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Who joined, who left, and whose commute mode, salary or address the delivered workbooks change."""
    old = _last_rows(read_table(spark, folder, "employees"), "old")
    new = _last_rows(read_workbooks(spark, folder).where("kind = 'hr'"), "new")
    differs = F.lit(False)
    for column in COMPARED:
        differs = differs | ~F.col(f"old_{column}").eqNullSafe(F.col(f"new_{column}"))
    change = F.when(F.col("in_old").isNull(), "joined").when(F.col("in_new").isNull(), "left").when(differs, "changed")
    return (old.join(new, "employee_id", "full_outer").withColumn("change", change).where("change is not null")
            .select("employee_id", "change", *[f"{side}_{c}" for c in COMPARED for side in ("old", "new")]))


def workbook_delivery_check(spark: SparkSession, folder: str) -> DataFrame:
    """What each delivered workbook holds, and what is wrong with it, before it is used."""
    return delivery_check(read_table(spark, folder, "workbook_files"))


def hr_history(spark: SparkSession, folder: str) -> DataFrame:
    """Dated versions of each employee's salary, commute mode and bonus, from a stored table that deliveries are merged into."""
    table = VersionedTable(f"{new_work_dir(spark, 'hr-history')}/states", ["employee_id"])
    files = read_table(spark, folder, "workbook_files")
    rows = workbook_rows(sheet_rows(files)).where("kind = 'hr'")
    delivered = rows.join(files.select(F.col("path").alias("source_file"), "modified_at"), "source_file").checkpoint()
    history.add_delivery(spark, table, read_table(spark, folder, "employees").withColumn("modified_at", F.lit(None).cast("timestamp")), 0)
    history.add_delivery(spark, table, delivered, 1)
    return history.versions(table.current(spark, history.STATES_SCHEMA), delivered.agg(F.max("modified_at")).first()[0])
