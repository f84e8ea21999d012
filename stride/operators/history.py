"""Dated versions of HR rows, kept across workbook deliveries.

The stored table has one row per employee with all states delivered so far.
A delivery is merged into the employees that it lists and changes; versions
and their dates are derived when the table is read.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stride.operators.benefits import commute_bonus_for
from stride.rules import DEFAULT_RULES, SchemeRules
from stride.streaming.outputs import VersionedTable

STATES = "array<struct<valid_from: timestamp, source_file: string, commute_mode: string, gross_salary: decimal(12,2)>>"
STATES_SCHEMA = f"employee_id long, states {STATES}"


def add_delivery(spark: SparkSession, table: VersionedTable, rows: DataFrame, batch_id: int) -> None:
    """Merge delivered HR rows into the table; employees that they don't change are not written.

    ``modified_at`` dates a row's file (null: valid from the beginning). Of a
    file's rows for one employee the last counts; of undated files, the last
    file. Merging a delivery again changes nothing.
    """
    undated = F.when(F.col("modified_at").isNotNull(), F.col("source_file")).alias("file")
    last = F.max_by(F.struct("source_file", "commute_mode", "gross_salary"), F.struct("source_file", "source_row")).alias("row")
    fresh = (rows.where("employee_id is not null").groupBy("employee_id", "modified_at", undated).agg(last)
             .groupBy("employee_id").agg(F.collect_list(F.struct(
                 F.col("modified_at").alias("valid_from"), "row.source_file", "row.commute_mode", "row.gross_salary")).alias("fresh")))
    stored = table.current(spark, STATES_SCHEMA)
    both = F.array_sort(F.array_distinct(F.concat(F.coalesce("states", F.array().cast(STATES)), F.col("fresh").cast(STATES))), _in_order)
    merged = fresh.join(stored, "employee_id", "left").select("employee_id", "states", both.alias("all"))
    changed = merged.where(~F.col("all").eqNullSafe(F.col("states"))).select("employee_id", F.col("all").alias("states"))
    table.write_batch(changed.checkpoint(), batch_id)


def _in_order(a: Column, b: Column) -> Column:
    """By date, undated ones first, then by file."""
    def key(state: Column) -> Column:
        return F.struct(state["valid_from"], state["source_file"])

    return F.when(key(a) < key(b), -1).when(key(a) > key(b), 1).otherwise(0)


def versions(states: DataFrame, latest: datetime | None, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Each employee's versions, numbered from 1, with the time that they are valid and the bonus then.

    Equal states that follow each other are one version. Employees whom no
    dated file lists have left by the ``latest`` delivery.
    """
    own = F.col("states")
    # Of states with the same date the last one counts.
    dated = F.filter(own, lambda s, i: (i == F.size(own) - 1) | ~F.get(own, i + 1)["valid_from"].eqNullSafe(s["valid_from"]))
    kept = F.col("dated")

    def differs(s: Column, i: Column) -> Column:
        before = F.get(kept, i - 1)
        same = before["commute_mode"].eqNullSafe(s["commute_mode"]) & before["gross_salary"].eqNullSafe(s["gross_salary"])
        return (i == 0) | ~same

    left = F.when(F.forall("states", lambda s: s["valid_from"].isNull()), F.lit(latest).cast("timestamp"))
    return (states.withColumn("dated", dated).withColumn("changes", F.filter("dated", differs))
            .select("employee_id", "changes", left.alias("left_at"), F.posexplode("changes").alias("place", "own"))
            .select("employee_id", (F.col("place") + 1).alias("version"), "own.valid_from",
                    F.coalesce(F.get("changes", F.col("place") + 1)["valid_from"], "left_at").alias("valid_to"),
                    "own.commute_mode", "own.gross_salary",
                    commute_bonus_for(F.col("own.commute_mode"), F.col("own.gross_salary"), rules).alias("commute_bonus")))
