"""Reports on how regularly and how widely employees practise sport."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stride.operators import engagement as ops
from stride.session import new_work_dir
from stride.sources.tables import read_table
from stride.streaming.outputs import VersionedTable


def active_week_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee's longest run of weeks with an activity."""
    return ops.active_week_streaks(read_table(spark, folder, "activities"))


def activity_outings(spark: SparkSession, folder: str) -> DataFrame:
    """Activities recorded in pieces, joined into outings."""
    return ops.activity_outings(read_table(spark, folder, "activities"))


def rolling_active_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Employees active in the four weeks up to each day, from a stored table with one row per day."""
    table = VersionedTable(f"{new_work_dir(spark, 'daily-employees')}/daily", ["day"])
    ops.add_to_daily(spark, table, read_table(spark, folder, "activities"), 0)
    return ops.rolling_active_employees(table.current(spark, ops.DAILY_SCHEMA))


def sports_practised_together(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of sports that at least a tenth of the active employees practise."""
    return ops.sports_practised_together(read_table(spark, folder, "activities"))


ACTIVE_WEEK_STREAKS_SQL = """
WITH w AS (SELECT DISTINCT employee_id, date_trunc('week', started_at)::DATE AS week FROM activities),
n AS (SELECT *, week - (7 * row_number() OVER (PARTITION BY employee_id ORDER BY week))::INTEGER AS run FROM w),
r AS (SELECT employee_id, count(*) AS weeks, min(week) AS first_week, max(week) AS last_week FROM n GROUP BY employee_id, run)
SELECT employee_id, weeks, first_week, last_week FROM r
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY weeks DESC, last_week DESC) = 1
"""

ACTIVITY_OUTINGS_SQL = """
WITH a AS (SELECT *, started_at + to_seconds(greatest(duration_s, 0)) AS ends_at FROM activities),
b AS (SELECT *, max(ends_at) OVER (PARTITION BY employee_id ORDER BY started_at, activity_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until FROM a),
o AS (SELECT *, count(*) FILTER (WHERE busy_until IS NULL OR started_at >= busy_until + INTERVAL 2 HOUR)
                OVER (PARTITION BY employee_id ORDER BY started_at, activity_id ROWS UNBOUNDED PRECEDING) AS outing FROM b)
SELECT employee_id, min(started_at) AS started_at, max(ends_at) AS ended_at, count(*) AS activities
FROM o GROUP BY employee_id, outing
"""
