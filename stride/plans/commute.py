"""Commute-audit jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stride.operators import addresses
from stride.operators import commute as ops
from stride.plans.benefits import BONUS_EXPR_SQL, REWARDED_MODES_SQL, ROUTED_COMMUTERS_CTE_SQL
from stride.rules import DEFAULT_RULES, SchemeRules
from stride.session import new_work_dir
from stride.sources.tables import read_table


def _routed(spark: SparkSession, folder: str, rules: SchemeRules) -> DataFrame:
    return ops.routed_commuters(read_table(spark, folder, "employees"),
                                read_table(spark, folder, "route_responses"), rules)


def active_commuters(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """HR rows declaring a rewarded commute mode, all columns kept."""
    return ops.active_commuters(read_table(spark, folder, "employees"), rules)


def route_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Kilometres of every stored route lookup."""
    return ops.route_distances(read_table(spark, folder, "route_responses"))


def commuter_routes(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Each rewarded commuter with the route distance of the home address."""
    return ops.commuter_routes(read_table(spark, folder, "employees"),
                               read_table(spark, folder, "route_responses"), rules)


def recovered_route_lookups(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Commuters' addresses whose route is stored under another spelling, so that it need not be bought again."""
    return addresses.recovered_route_lookups(read_table(spark, folder, "employees"), read_table(spark, folder, "route_responses"), rules=rules)


def commute_anomalies(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Commuters whose route exceeds the limit of their mode."""
    return ops.commute_anomalies(_routed(spark, folder, rules))


def anomaly_messages(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """The audit's anomaly messages, without writing anything."""
    return ops.anomaly_messages(_routed(spark, folder, rules), rules)


def run_commute_audit(spark: SparkSession, folder: str, out_folder: str,
                      rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """The full audit: writes anomaly messages, unresolved commutes and the summary row.

    Routes come from the stored lookups, one per distinct address, joined
    to the HR rows once; the routed commuters are checkpointed (into the
    shared checkpoint folder) so the three outputs reuse that one join.
    Returns the summary row.
    """
    routed = _routed(spark, folder, rules).checkpoint()
    ops.anomaly_messages(routed, rules).write.mode("overwrite").parquet(f"{out_folder}/anomalies")
    ops.unresolved_commutes(routed).write.mode("overwrite").parquet(f"{out_folder}/unresolved")
    ops.audit_summary(routed).write.mode("overwrite").parquet(f"{out_folder}/summary")
    return spark.read.parquet(f"{out_folder}/summary")


def commute_audit(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Run the full audit into the shared folder and return its anomaly messages."""
    out = new_work_dir(spark, "commute-audit")
    run_commute_audit(spark, folder, out, rules)
    return spark.read.parquet(f"{out}/anomalies")


def unresolved_commutes(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Commuters whose route distance is unknown, with the reason."""
    return ops.unresolved_commutes(_routed(spark, folder, rules))


def audit_summary(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """One row of audit counts and the all-clear flag."""
    return ops.audit_summary(_routed(spark, folder, rules))


def missing_route_lookups(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Distinct commuter addresses that still need a usable route lookup."""
    return ops.missing_route_lookups(_routed(spark, folder, rules))


def commute_audit_by_business_unit(spark: SparkSession, folder: str,
                                   rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Audit counts and bonus at risk per business unit."""
    return ops.commute_audit_by_business_unit(_routed(spark, folder, rules), rules)


def commute_label_mismatches(spark: SparkSession, folder: str, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """HR rows whose mode misses a rewarded label by case, spaces or Unicode form."""
    return ops.commute_label_mismatches(read_table(spark, folder, "employees"), rules)


def approx_commute_distance_percentiles_by_mode(spark: SparkSession, folder: str,
                                                rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Approximate median and 90th percentile of route distance per rewarded mode."""
    return ops.commute_distance_percentiles(_routed(spark, folder, rules))


# Reference SQL (DuckDB dialect, tables as views under their names).

ACTIVE_COMMUTERS_SQL = f"""
SELECT employee_id, last_name, first_name, business_unit, contract_type, commute_mode, gross_salary,
       home_address, hire_date, contract_end, source_file, source_row
FROM employees WHERE commute_mode IN {REWARDED_MODES_SQL}
"""

ROUTE_DISTANCES_SQL = f"""
WITH {ROUTED_COMMUTERS_CTE_SQL}
SELECT home_address, distance_km FROM routes
"""

COMMUTER_ROUTES_SQL = f"""
WITH {ROUTED_COMMUTERS_CTE_SQL}
SELECT source_file, source_row, employee_id, commute_mode, home_address, distance_km FROM routed
"""

COMMUTE_ANOMALIES_SQL = f"""
WITH {ROUTED_COMMUTERS_CTE_SQL}
SELECT source_file, source_row, employee_id, commute_mode, distance_km, limit_km FROM routed WHERE anomaly
"""

COMMUTE_AUDIT_SQL = f"""
WITH {ROUTED_COMMUTERS_CTE_SQL}
SELECT source_file, source_row, employee_id,
       'Anomalie : ' || concat_ws(' ', nullif(last_name, ''), nullif(first_name, '')) || ' - '
       || (CASE commute_mode WHEN 'Marche/running' THEN 'Marche' ELSE 'Vélo' END)
       || ' (' || distance_km::VARCHAR || ' km > ' || limit_km::VARCHAR || ' km)' AS message
FROM routed WHERE anomaly
"""

UNRESOLVED_COMMUTES_SQL = f"""
WITH {ROUTED_COMMUTERS_CTE_SQL}
SELECT source_file, source_row, employee_id, home_address,
       CASE WHEN home_address IS NULL THEN 'no_address' WHEN NOT looked_up THEN 'no_lookup'
            ELSE 'unusable_response' END AS reason
FROM routed WHERE unresolved
"""

AUDIT_SUMMARY_SQL = f"""
WITH {ROUTED_COMMUTERS_CTE_SQL}
SELECT count(*)::BIGINT AS active_commuters, count(*) FILTER (WHERE anomaly)::BIGINT AS anomalies,
       count(*) FILTER (WHERE unresolved)::BIGINT AS unresolved,
       count(*) FILTER (WHERE anomaly) = 0 AS all_clear
FROM routed
"""

MISSING_ROUTE_LOOKUPS_SQL = f"""
WITH {ROUTED_COMMUTERS_CTE_SQL}
SELECT home_address, count(*)::BIGINT AS commuters FROM routed
WHERE unresolved AND home_address IS NOT NULL GROUP BY home_address
"""

COMMUTE_AUDIT_BY_BUSINESS_UNIT_SQL = f"""
WITH {ROUTED_COMMUTERS_CTE_SQL}
SELECT business_unit, count(*)::BIGINT AS active_commuters,
       count(*) FILTER (WHERE anomaly)::BIGINT AS anomalies,
       count(*) FILTER (WHERE unresolved)::BIGINT AS unresolved,
       coalesce(sum(CASE WHEN anomaly THEN {BONUS_EXPR_SQL} END), 0)::DECIMAL(22,2) AS bonus_at_risk
FROM routed GROUP BY business_unit
"""

COMMUTE_LABEL_MISMATCHES_SQL = f"""
WITH f AS (
  SELECT *, lower(regexp_replace(nfc_normalize(commute_mode), '^\\s+|\\s+$', '', 'g')) AS folded FROM employees
  WHERE commute_mode IS NOT NULL AND commute_mode NOT IN {REWARDED_MODES_SQL})
SELECT source_file, source_row, employee_id, commute_mode,
       CASE folded WHEN 'marche/running' THEN 'Marche/running' ELSE 'Vélo/Trottinette/Autres' END AS intended_mode
FROM f WHERE folded IN ('marche/running', 'vélo/trottinette/autres')
"""
