"""Benefits jobs over a folder of tables: counts, days, bonus, cost and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stride.operators import benefits as ops
from stride.operators.commute import with_audit_flag
from stride.rules import DEFAULT_RULES, SchemeRules
from stride.session import new_work_dir
from stride.sinks.files import export_csv, read_csv_export
from stride.sources.tables import read_table

# Year counted by the yearly wellness report unless another is given.
DEFAULT_YEAR = 2026


def activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Activity rows per employee id, ids absent from HR included."""
    return ops.activity_counts(read_table(spark, folder, "activities"))


def wellness_days(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Wellness days per employee id: 5 for 15 or more activities."""
    return ops.wellness_days(read_table(spark, folder, "activities"), rules)


def employee_activity_stats(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Activity count and wellness days on every HR row, zero without activity."""
    return ops.employee_activity_stats(read_table(spark, folder, "employees"),
                                       read_table(spark, folder, "activities"), rules)


def commute_bonus(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Commute bonus per HR row."""
    return ops.commute_bonus(read_table(spark, folder, "employees"), rules)


def employer_cost(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Salary plus commute bonus per HR row."""
    return ops.employer_cost(read_table(spark, folder, "employees"), rules)


def benefits_report(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """The benefits report: one row per HR row with bonus, cost, count and days."""
    return ops.benefits_report(read_table(spark, folder, "employees"),
                               read_table(spark, folder, "activities"), rules)


def export_benefits_report(spark: SparkSession, folder: str, out_path: str,
                           rules: SchemeRules = DEFAULT_RULES, single_file: bool = False) -> None:
    """Compute the report and export it as CSV with the dashboard's header."""
    export_csv(ops.report_for_export(benefits_report(spark, folder, rules)), out_path, single_file)


def exported_benefits_report(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """The report as the dashboard gets it: exported to the shared folder as CSV and read back."""
    path = f"{new_work_dir(spark, 'report')}/report_csv"
    export_benefits_report(spark, folder, path, rules)
    return read_csv_export(spark, path, ops.report_for_export(benefits_report(spark, folder, rules)).schema)


def audited_benefits_report(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """The report where commuters flagged by the route audit get no bonus."""
    employees = with_audit_flag(read_table(spark, folder, "employees"),
                                read_table(spark, folder, "route_responses"), rules=rules)
    return ops.benefits_report(employees, read_table(spark, folder, "activities"), rules, flag_col="audit_flagged")


def yearly_wellness_days(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
                         rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Wellness days per HR row counting only activities started in ``year``."""
    return ops.yearly_wellness_days(read_table(spark, folder, "employees"),
                                    read_table(spark, folder, "activities"), year, rules)


def benefits_by_business_unit(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Scheme totals per business unit and contract type."""
    return ops.benefits_by_business_unit(benefits_report(spark, folder, rules), rules)


def benefits_by_commute_mode(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Salary and bonus totals per commute-mode text."""
    return ops.benefits_by_commute_mode(read_table(spark, folder, "employees"), rules)


def wellness_progress(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Activities so far and how many more earn the wellness days, per HR id."""
    return ops.wellness_progress(read_table(spark, folder, "employees"),
                                 read_table(spark, folder, "activities"), rules)


# Reference SQL (DuckDB dialect, tables as views under their names): the same
# reports stated directly, used by the tests to check the jobs above.

REWARDED_MODES_SQL = "('Marche/running', 'Vélo/Trottinette/Autres')"

BONUS_EXPR_SQL = f"""(CASE WHEN commute_mode IN {REWARDED_MODES_SQL}
      THEN round(gross_salary * 0.05, 2) ELSE 0 END)::DECIMAL(12,2)"""

ACTIVITY_COUNTS_SQL = """
SELECT employee_id, count(*)::BIGINT AS activity_count FROM activities GROUP BY employee_id
"""

WELLNESS_DAYS_SQL = """
SELECT employee_id, count(*)::BIGINT AS activity_count,
       (CASE WHEN count(*) >= 15 THEN 5 ELSE 0 END)::INTEGER AS wellness_days
FROM activities GROUP BY employee_id
"""

EMPLOYEE_ACTIVITY_STATS_SQL = """
WITH c AS (SELECT employee_id, count(*) AS n FROM activities GROUP BY employee_id)
SELECT e.source_file, e.source_row, e.employee_id, coalesce(c.n, 0)::BIGINT AS activity_count,
       (CASE WHEN coalesce(c.n, 0) >= 15 THEN 5 ELSE 0 END)::INTEGER AS wellness_days
FROM employees e LEFT JOIN c ON c.employee_id = e.employee_id
"""

COMMUTE_BONUS_SQL = f"""
SELECT source_file, source_row, employee_id, commute_mode, gross_salary, {BONUS_EXPR_SQL} AS commute_bonus
FROM employees
"""

EMPLOYER_COST_SQL = f"""
SELECT source_file, source_row, employee_id, {BONUS_EXPR_SQL} AS commute_bonus,
       (gross_salary + {BONUS_EXPR_SQL})::DECIMAL(12,2) AS employer_cost
FROM employees
"""

BENEFITS_REPORT_SQL = f"""
WITH c AS (SELECT employee_id, count(*) AS n FROM activities GROUP BY employee_id)
SELECT e.employee_id, e.last_name, e.first_name, e.business_unit, e.contract_type, e.commute_mode,
       e.gross_salary, {BONUS_EXPR_SQL} AS commute_bonus,
       (e.gross_salary + {BONUS_EXPR_SQL})::DECIMAL(12,2) AS employer_cost,
       coalesce(c.n, 0)::BIGINT AS activity_count,
       (CASE WHEN coalesce(c.n, 0) >= 15 THEN 5 ELSE 0 END)::INTEGER AS wellness_days
FROM employees e LEFT JOIN c ON c.employee_id = e.employee_id
"""

YEARLY_WELLNESS_DAYS_SQL = """
WITH c AS (SELECT employee_id, count(*) AS n FROM activities
           WHERE started_at >= TIMESTAMP '2026-01-01 00:00:00' AND started_at < TIMESTAMP '2027-01-01 00:00:00'
           GROUP BY employee_id)
SELECT e.source_file, e.source_row, e.employee_id, coalesce(c.n, 0)::BIGINT AS activity_count,
       (CASE WHEN coalesce(c.n, 0) >= 15 THEN 5 ELSE 0 END)::INTEGER AS wellness_days
FROM employees e LEFT JOIN c ON c.employee_id = e.employee_id
"""

ROUTED_COMMUTERS_CTE_SQL = f"""
routes AS (
  SELECT home_address,
         CASE WHEN response IS NOT NULL AND json_valid(response)
                   AND json_type(response, '$.rows[0].elements[0].distance.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN json_extract(response, '$.rows[0].elements[0].distance.value')::DOUBLE / 1000 END AS distance_km
  FROM route_responses),
routed AS (
  SELECT e.*, r.distance_km, r.home_address IS NOT NULL AS looked_up,
         (CASE e.commute_mode WHEN 'Marche/running' THEN 15 ELSE 25 END)::INTEGER AS limit_km,
         coalesce(r.distance_km > (CASE e.commute_mode WHEN 'Marche/running' THEN 15 ELSE 25 END), false) AS anomaly,
         r.distance_km IS NULL AS unresolved
  FROM employees e LEFT JOIN routes r ON r.home_address = e.home_address
  WHERE e.commute_mode IN {REWARDED_MODES_SQL})
"""

AUDITED_BENEFITS_REPORT_SQL = f"""
WITH {ROUTED_COMMUTERS_CTE_SQL},
c AS (SELECT employee_id, count(*) AS n FROM activities GROUP BY employee_id),
flagged AS (SELECT source_file, source_row FROM routed WHERE anomaly),
b AS (
  SELECT e.*, (CASE WHEN f.source_file IS NOT NULL THEN 0 ELSE {BONUS_EXPR_SQL} END)::DECIMAL(12,2) AS bonus
  FROM employees e LEFT JOIN flagged f ON f.source_file = e.source_file AND f.source_row = e.source_row)
SELECT b.employee_id, b.last_name, b.first_name, b.business_unit, b.contract_type, b.commute_mode,
       b.gross_salary, b.bonus AS commute_bonus, (b.gross_salary + b.bonus)::DECIMAL(12,2) AS employer_cost,
       coalesce(c.n, 0)::BIGINT AS activity_count,
       (CASE WHEN coalesce(c.n, 0) >= 15 THEN 5 ELSE 0 END)::INTEGER AS wellness_days
FROM b LEFT JOIN c ON c.employee_id = b.employee_id
"""

BENEFITS_BY_BUSINESS_UNIT_SQL = f"""
WITH r AS ({BENEFITS_REPORT_SQL})
SELECT business_unit, contract_type, count(*)::BIGINT AS hr_rows,
       coalesce(sum(commute_bonus), 0)::DECIMAL(22,2) AS bonus_total,
       coalesce(sum(employer_cost), 0)::DECIMAL(22,2) AS employer_cost_total,
       coalesce(sum(wellness_days), 0)::BIGINT AS wellness_days_total,
       count(*) FILTER (WHERE wellness_days = 5)::BIGINT AS with_wellness_days
FROM r GROUP BY business_unit, contract_type
"""

BENEFITS_BY_COMMUTE_MODE_SQL = f"""
SELECT commute_mode, count(*)::BIGINT AS hr_rows,
       coalesce(sum(gross_salary), 0)::DECIMAL(22,2) AS salary_total,
       coalesce(sum({BONUS_EXPR_SQL}), 0)::DECIMAL(22,2) AS bonus_total
FROM employees GROUP BY commute_mode
"""

WELLNESS_PROGRESS_SQL = """
WITH c AS (SELECT employee_id, count(*) AS n FROM activities GROUP BY employee_id),
ids AS (SELECT DISTINCT employee_id FROM employees)
SELECT ids.employee_id, coalesce(c.n, 0)::BIGINT AS activity_count,
       greatest(15 - coalesce(c.n, 0), 0)::BIGINT AS activities_needed
FROM ids LEFT JOIN c ON c.employee_id = ids.employee_id
"""
