"""Activity-table reports and HR data-quality jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stride.operators import activities as ops
from stride.rules import DEFAULT_RULES, SchemeRules
from stride.sinks.files import write_by_month
from stride.sources.tables import read_table
from stride.session import new_work_dir

HR_DATE_COLUMNS = ("hire_date", "contract_end")


def monthly_activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Activities per employee per start month."""
    return ops.monthly_activity_counts(read_table(spark, folder, "activities"))


def weekly_active_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active employees and activities per Monday-based week."""
    return ops.weekly_active_employees(read_table(spark, folder, "activities"))


def sport_mix_by_business_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Activities per sport text within each business unit."""
    return ops.sport_mix_by_business_unit(read_table(spark, folder, "activities"),
                                          read_table(spark, folder, "employees"))


def approx_monthly_active_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active employees per month."""
    return ops.approx_monthly_active_employees(read_table(spark, folder, "activities"))


def approx_distance_percentiles_by_sport(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distance percentiles per sport text."""
    return ops.approx_distance_percentiles_by_sport(read_table(spark, folder, "activities"))


def activity_end_times(spark: SparkSession, folder: str) -> DataFrame:
    """End time of every activity."""
    return ops.activity_end_times(read_table(spark, folder, "activities"))


def activity_display_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Kilometres and minutes of every activity as messages show them."""
    return ops.activity_display_metrics(read_table(spark, folder, "activities"))


def orphan_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Activities whose employee id is on no HR row."""
    return ops.orphan_activities(read_table(spark, folder, "activities"), read_table(spark, folder, "employees"))


def inactive_employees(spark: SparkSession, folder: str) -> DataFrame:
    """HR employee ids without any activity."""
    return ops.inactive_employees(read_table(spark, folder, "employees"), read_table(spark, folder, "activities"))


def declared_athletes(spark: SparkSession, folder: str) -> DataFrame:
    """Declaration rows with a sport filled in."""
    return ops.declared_athletes(read_table(spark, folder, "sport_declarations"))


def athletes_without_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Employees who declared a sport but have no activity."""
    return ops.athletes_without_activities(read_table(spark, folder, "sport_declarations"),
                                           read_table(spark, folder, "activities"))


def repeated_activity_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of activity rows repeated by a load that ran twice."""
    return ops.repeated_activity_rows(read_table(spark, folder, "activities"))


def deduplicated_activity_counts(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Counts and wellness days after collapsing repeated rows."""
    return ops.deduplicated_activity_counts(read_table(spark, folder, "activities"), rules)


def duplicate_hr_ids(spark: SparkSession, folder: str) -> DataFrame:
    """HR ids on two or more rows, and whether those rows disagree."""
    employees = read_table(spark, folder, "employees")
    content = [c for c in employees.columns if c not in ("employee_id", "source_file", "source_row")]
    return (employees.groupBy("employee_id")
            .agg(F.count(F.lit(1)).alias("hr_rows"), F.count_distinct(F.struct(*content)).alias("_versions"))
            .filter(F.col("hr_rows") >= 2)
            .select("employee_id", "hr_rows", (F.col("_versions") > 1).alias("differing")))


def hr_dates_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """HR datetime columns as ``yyyy-MM-dd HH:mm:ss`` text; null stays null."""
    employees = read_table(spark, folder, "employees")
    return ops.datetimes_to_text(employees).select("source_file", "source_row", *HR_DATE_COLUMNS)


def write_activities_by_month(spark: SparkSession, folder: str, out_path: str) -> None:
    """Rewrite the activity table partitioned by start month at ``out_path``."""
    write_by_month(read_table(spark, folder, "activities"), out_path)


def activities_monthly_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Lay the activity table out by month in the shared folder and read it back.

    Reading the written table with a month filter only lists and scans
    that month's folder.
    """
    out_path = new_work_dir(spark, "activities-by-month")
    write_activities_by_month(spark, folder, out_path)
    schema = read_table(spark, folder, "activities").schema.add("month", "string")
    return spark.read.schema(schema).parquet(out_path).select(*ops.ACTIVITY_COLUMNS, "month")


def overlapping_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Activities that start while the same employee is still busy with another one."""
    return ops.overlapping_activities(read_table(spark, folder, "activities"))


# Reference SQL (DuckDB dialect, tables as views under their names).

MONTHLY_ACTIVITY_COUNTS_SQL = """
SELECT employee_id, date_trunc('month', started_at)::DATE AS month, count(*)::BIGINT AS activity_count
FROM activities GROUP BY ALL
"""

WEEKLY_ACTIVE_EMPLOYEES_SQL = """
SELECT date_trunc('week', started_at)::DATE AS week_start, count(DISTINCT employee_id)::BIGINT AS active_employees,
       count(*)::BIGINT AS activities
FROM activities GROUP BY ALL
"""

SPORT_MIX_BY_BUSINESS_UNIT_SQL = """
WITH unit AS (SELECT employee_id, arg_max({'u': business_unit}, (source_file, source_row)).u AS business_unit
              FROM employees GROUP BY employee_id)
SELECT u.business_unit, a.sport, count(*)::BIGINT AS activities
FROM activities a JOIN unit u ON u.employee_id = a.employee_id GROUP BY ALL
"""

ACTIVITY_END_TIMES_SQL = """
SELECT activity_id, started_at + to_seconds(duration_s) AS ended_at FROM activities
"""

ACTIVITY_DISPLAY_METRICS_SQL = """
SELECT activity_id, CASE WHEN distance_m IS NOT NULL THEN printf('%.1f', distance_m / 1000.0) END AS distance_km,
       round_even(duration_s / 60.0, 0)::BIGINT AS duration_min
FROM activities
"""

ORPHAN_ACTIVITIES_SQL = """
SELECT activity_id, employee_id, started_at, sport, distance_m, duration_s, comment FROM activities a
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = a.employee_id)
"""

INACTIVE_EMPLOYEES_SQL = """
SELECT DISTINCT employee_id FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM activities a WHERE a.employee_id = e.employee_id)
"""

DECLARED_ATHLETES_SQL = """
SELECT source_file, source_row, employee_id, declared_sport FROM sport_declarations WHERE declared_sport IS NOT NULL
"""

ATHLETES_WITHOUT_ACTIVITIES_SQL = """
SELECT DISTINCT employee_id FROM sport_declarations d
WHERE declared_sport IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM activities a WHERE a.employee_id = d.employee_id)
"""

REPEATED_ACTIVITY_ROWS_SQL = """
SELECT min(activity_id) AS first_activity_id, employee_id, count(*)::BIGINT AS copies
FROM activities GROUP BY employee_id, started_at, sport, distance_m, duration_s, comment HAVING count(*) >= 2
"""

DEDUPLICATED_ACTIVITY_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT employee_id, started_at, sport, distance_m, duration_s, comment FROM activities)
SELECT employee_id, count(*)::BIGINT AS activity_count,
       (CASE WHEN count(*) >= 15 THEN 5 ELSE 0 END)::INTEGER AS wellness_days
FROM d GROUP BY employee_id
"""

DUPLICATE_HR_IDS_SQL = """
SELECT employee_id, count(*)::BIGINT AS hr_rows,
       count(DISTINCT (last_name, first_name, business_unit, contract_type, commute_mode, gross_salary,
                       home_address, hire_date, contract_end)) > 1 AS differing
FROM employees GROUP BY employee_id HAVING count(*) >= 2
"""

HR_DATES_AS_TEXT_SQL = """
SELECT source_file, source_row, strftime(hire_date, '%Y-%m-%d %H:%M:%S') AS hire_date,
       strftime(contract_end, '%Y-%m-%d %H:%M:%S') AS contract_end
FROM employees
"""

ACTIVITIES_MONTHLY_LAYOUT_SQL = """
SELECT activity_id, employee_id, started_at, sport, distance_m, duration_s, comment,
       strftime(started_at, '%Y-%m') AS month
FROM activities
"""

OVERLAPPING_ACTIVITIES_SQL = """
SELECT * FROM (
  SELECT activity_id, employee_id, started_at,
         max(started_at + to_seconds(duration_s)) OVER (PARTITION BY employee_id ORDER BY started_at, activity_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
  FROM activities)
WHERE started_at < busy_until
"""
