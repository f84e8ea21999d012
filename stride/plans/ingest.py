"""Loading jobs: validate, quarantine, number and append activity batches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stride.operators import ingest as ops
from stride.operators.benefits import wellness_days_for
from stride.rules import DEFAULT_RULES, SchemeRules
from stride.sinks.files import AppendFailed, append_parquet
from stride.session import new_work_dir
from stride.streaming.outputs import VersionedTable
from stride.sources.tables import read_table, table_path

COUNTS_SCHEMA = "employee_id long, activity_count long, wellness_days int"


def append_to_new_table(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Append rows to an activity table below the shared folder and return what it then holds.

    The tables of a folder that is only read stay as they are. Raises
    ``AppendFailed`` if the append fails.
    """
    target = f"{new_work_dir(spark, 'activities')}/activities.parquet"
    append_parquet(rows, target)
    return spark.read.parquet(target)


def activity_contract_violations(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Each incoming batch row labelled with the constraints it breaks."""
    return ops.label_violations(read_table(spark, folder, "activity_inserts"),
                                read_table(spark, folder, "activities"), rules)


def activity_contract_summary(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Incoming rows per broken constraint, plus the clean ones."""
    return ops.contract_summary(activity_contract_violations(spark, folder, rules))


def assign_activity_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive ids after the table's maximum for batch rows without one."""
    return ops.assign_activity_ids(read_table(spark, folder, "activity_inserts"),
                                   read_table(spark, folder, "activities"), table_path(folder, "activities"))


def activity_ingest(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Validate the incoming batch, quarantine its bad rows, append the rest with ids, and return what was appended.

    Both outputs lie below the shared folder; ``ingest_batch`` appends to a
    table of your choice.
    """
    rows, rejected = ops.prepare_ingest(read_table(spark, folder, "activity_inserts"),
                                        read_table(spark, folder, "activities"), rules,
                                        table_path(folder, "activities"))
    rejected.write.mode("overwrite").parquet(f"{new_work_dir(spark, 'quarantine')}/rejected")
    return append_to_new_table(spark, rows)


def ingest_batch(spark: SparkSession, batch: DataFrame, activities_path: str, quarantine_path: str,
                 rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Validate a batch, quarantine bad rows, number the rest and append them.

    Both outputs are checkpointed before anything is written, so the append
    cannot change the rows it is computed from. Raises ``AppendFailed`` if
    the append fails. Returns the appended rows.
    """
    activities = spark.read.parquet(activities_path)
    rows, rejected = ops.prepare_ingest(batch, activities, rules, activities_path)
    rows, rejected = rows.checkpoint(), rejected.checkpoint()
    rejected.write.mode("append").parquet(quarantine_path)
    append_parquet(rows, activities_path)
    return rows


def insert_activities_now(spark: SparkSession, folder: str, now: datetime | None = None) -> DataFrame:
    """The incoming batch, appended with one start time fixed for the run."""
    stamp = now or datetime.now()
    return append_to_new_table(spark, ops.stamp_now(read_table(spark, folder, "activity_inserts"), stamp))


def insert_now(spark: SparkSession, batch: DataFrame, activities_path: str, now: datetime | None = None,
               rules: SchemeRules = DEFAULT_RULES) -> None:
    """Append a batch stamped with the current time to the activity table.

    The stamped rows are checked against the table contract first; any
    violation raises ``ContractViolation`` and nothing is written. Rows
    without an id get the next ids above those of the table and the batch.
    """
    activities = spark.read.parquet(activities_path)
    stamped = ops.stamp_now(batch, now or datetime.now()).checkpoint()
    ops.require_valid(ops.label_violations(stamped, activities, rules))
    given = stamped.filter(F.col("activity_id").isNotNull())
    todo = stamped.filter(F.col("activity_id").isNull()).drop("activity_id")
    highest = max(ops.max_activity_id(activities, activities_path), ops.batch_id_bounds(stamped)[1] or 0)
    numbered = ops.assign_consecutive_ids(todo, [F.col("employee_id").asc_nulls_last()], highest)
    rows = given.unionByName(numbered).select(*ops.as_table_rows()).checkpoint()
    append_parquet(rows, activities_path)


def merged_activity_counts(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Per-employee counts after merging the incoming batch's accepted rows, computed in one pass."""
    return ops.merged_activity_counts(read_table(spark, folder, "activities"),
                                      read_table(spark, folder, "activity_inserts"), rules)


def incremental_activity_counts(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Build the stored counts table, upsert the incoming batch into it, and return it.

    The stored table lives below the shared folder. Returns its current rows
    with ``changed`` marking the employees the batch touched.
    """
    activities = read_table(spark, folder, "activities")
    table = VersionedTable(f"{new_work_dir(spark, 'stored-counts')}/counts", ["employee_id"])
    build_stored_counts(activities, table, rules)
    changed = merge_batch_into_counts(spark, table, read_table(spark, folder, "activity_inserts"), activities, 1, rules)
    marks = changed.select("employee_id", F.lit(True).alias("changed"))
    return table.current(spark, COUNTS_SCHEMA).join(marks, "employee_id", "left").select(
        "employee_id", "activity_count", "wellness_days", F.coalesce(F.col("changed"), F.lit(False)).alias("changed"))


def build_stored_counts(activities: DataFrame, table: VersionedTable, rules: SchemeRules = DEFAULT_RULES) -> None:
    """Write every employee's count as the first batch of the stored counts table."""
    counts = activities.groupBy("employee_id").agg(F.count(F.lit(1)).alias("activity_count"))
    table.write_batch(counts.withColumn("wellness_days", wellness_days_for(F.col("activity_count"), rules)), 0)


def merge_batch_into_counts(spark: SparkSession, table: VersionedTable, batch: DataFrame, activities: DataFrame,
                            batch_id: int, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Upsert a batch's accepted rows into the stored counts table; returns the changed rows.

    Only the changed employees' rows are written, as a batch of their own;
    no stored file is touched. Give each batch a new id, greater than the
    last, and call ``table.compact`` now and then.
    """
    accepted = ops.accepted_rows(ops.label_violations(batch, activities, rules))
    added = accepted.groupBy("employee_id").agg(F.count(F.lit(1)).alias("_added"))
    stored = table.current(spark, COUNTS_SCHEMA)
    count = (F.coalesce(F.col("activity_count"), F.lit(0)) + F.col("_added")).cast("long")
    changed = added.join(stored, "employee_id", "left").select(
        "employee_id", count.alias("activity_count"), wellness_days_for(count, rules).alias("wellness_days")).checkpoint()
    table.write_batch(changed, batch_id)
    return changed


__all__ = ["AppendFailed"]


# Reference SQL (DuckDB dialect, tables as views under their names).

LABELLED_BATCH_CTE_SQL = """
rep AS (SELECT activity_id FROM activity_inserts WHERE activity_id IS NOT NULL
        GROUP BY activity_id HAVING count(*) > 1),
labelled AS (
  SELECT b.*, list_filter([
      CASE WHEN b.employee_id IS NULL THEN 'employee_id_null' END,
      CASE WHEN b.started_at IS NULL THEN 'started_at_null' END,
      CASE WHEN b.sport IS NULL THEN 'sport_null' END,
      CASE WHEN b.duration_s IS NULL THEN 'duration_s_null' END,
      CASE WHEN length(b.sport) > 50 THEN 'sport_too_long' END,
      CASE WHEN b.distance_m NOT BETWEEN -2147483648 AND 2147483647 THEN 'distance_m_out_of_range' END,
      CASE WHEN b.duration_s NOT BETWEEN -2147483648 AND 2147483647 THEN 'duration_s_out_of_range' END,
      CASE WHEN b.activity_id IN (SELECT activity_id FROM rep) THEN 'activity_id_repeated' END,
      CASE WHEN b.activity_id IN (SELECT activity_id FROM activities) THEN 'activity_id_exists' END
    ], lambda x: x IS NOT NULL) AS violations
  FROM activity_inserts b)
"""

ACTIVITY_CONTRACT_VIOLATIONS_SQL = f"""
WITH {LABELLED_BATCH_CTE_SQL}
SELECT upload_file, activity_id, employee_id, started_at, sport, distance_m, duration_s, comment, received_at,
       violations
FROM labelled
"""

ACTIVITY_CONTRACT_SUMMARY_SQL = f"""
WITH {LABELLED_BATCH_CTE_SQL}
SELECT violation, count(*)::BIGINT AS rows FROM (SELECT unnest(violations) AS violation FROM labelled) GROUP BY ALL
UNION ALL
SELECT 'valid', count(*) FILTER (WHERE len(violations) = 0)::BIGINT FROM labelled
"""

ASSIGN_ACTIVITY_IDS_SQL = """
SELECT (SELECT max(activity_id) FROM activities)
       + row_number() OVER (ORDER BY received_at NULLS LAST, upload_file NULLS LAST, started_at NULLS LAST,
                                     employee_id NULLS LAST, sport NULLS LAST, distance_m NULLS LAST,
                                     duration_s NULLS LAST, comment NULLS LAST) AS activity_id,
       upload_file, employee_id, started_at, sport, distance_m, duration_s, comment, received_at
FROM activity_inserts WHERE activity_id IS NULL
"""

INCREMENTAL_ACTIVITY_COUNTS_SQL = f"""
WITH {LABELLED_BATCH_CTE_SQL},
s AS (SELECT employee_id, count(*) AS n FROM activities GROUP BY employee_id),
a AS (SELECT employee_id, count(*) AS n FROM labelled WHERE len(violations) = 0 GROUP BY employee_id)
SELECT coalesce(s.employee_id, a.employee_id) AS employee_id,
       (coalesce(s.n, 0) + coalesce(a.n, 0))::BIGINT AS activity_count,
       (CASE WHEN coalesce(s.n, 0) + coalesce(a.n, 0) >= 15 THEN 5 ELSE 0 END)::INTEGER AS wellness_days,
       coalesce(a.n, 0) > 0 AS changed
FROM s FULL OUTER JOIN a ON a.employee_id = s.employee_id
"""
