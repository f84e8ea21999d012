"""Commute audit: declared walking and cycling commutes against route distances.

Routes are looked up once per distinct home address (the stored
``route_responses`` table), never once per HR row, and meet the HR rows in
one equi-join on the exact address text.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stride.functions.routes import route_distance_km
from stride.functions.text import audit_name, shortest_decimal
from stride.operators.benefits import MONEY_TOTAL, commute_bonus_for
from stride.rules import CYCLING_SHORT, DEFAULT_RULES, WALKING_SHORT, SchemeRules

NO_ADDRESS, NO_LOOKUP, UNUSABLE_RESPONSE = "no_address", "no_lookup", "unusable_response"


def active_commuters(employees: DataFrame, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """HR rows whose commute mode is exactly one of the rewarded labels."""
    return employees.filter(F.col("commute_mode").isin(*rules.rewarded_modes))


def limit_km_for(mode: Column, rules: SchemeRules = DEFAULT_RULES) -> Column:
    """Strict distance limit, in kilometres, of a rewarded commute mode (null for others)."""
    return F.when(mode == rules.walking_label, F.lit(rules.walking_limit_km)) \
        .when(mode == rules.cycling_label, F.lit(rules.cycling_limit_km)).cast("int")


def route_distances(route_responses: DataFrame) -> DataFrame:
    """Kilometres of each stored lookup; null when the response is unusable."""
    return route_responses.select("home_address", route_distance_km(F.col("response")).alias("distance_km"))


def latest_routes(route_responses: DataFrame) -> DataFrame:
    """One route per address: the newest lookup, so a repeated lookup never duplicates HR rows.

    The aggregate is hash-partitioned on the address, which is the
    partitioning the following join needs, so it adds no shuffle.
    """
    newest = F.max_by(F.struct(route_distance_km(F.col("response")).alias("distance_km")), F.col("requested_at"))
    return route_responses.groupBy("home_address").agg(newest.alias("_r")).select("home_address", "_r.distance_km")


def routed_commuters(employees: DataFrame, route_responses: DataFrame,
                     rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Active HR rows with ``distance_km``, ``limit_km`` and the lookup outcome.

    Adds ``looked_up`` (a lookup row exists for the exact address),
    ``anomaly`` (distance strictly over the limit) and ``unresolved``
    (distance unknown). A null address never matches a lookup.
    """
    routes = latest_routes(route_responses).withColumn("looked_up", F.lit(True))
    active = active_commuters(employees, rules)
    joined = active.join(routes, "home_address", "left")
    limit = limit_km_for(F.col("commute_mode"), rules)
    return (joined
            .withColumn("looked_up", F.coalesce(F.col("looked_up"), F.lit(False)))
            .withColumn("limit_km", limit)
            .withColumn("anomaly", F.coalesce(F.col("distance_km") > F.col("limit_km"), F.lit(False)))
            .withColumn("unresolved", F.col("distance_km").isNull()))


def with_audit_flag(employees: DataFrame, route_responses: DataFrame, flag_col: str = "audit_flagged",
                    rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Every HR row with a flag set when its rewarded commute exceeds the limit of its mode.

    One left join of the HR rows with the route of their exact address;
    unresolved routes and other modes are not flagged.
    """
    routes = latest_routes(route_responses)
    joined = employees.join(routes, "home_address", "left")
    flagged = F.coalesce(F.col("distance_km") > limit_km_for(F.col("commute_mode"), rules), F.lit(False))
    return joined.withColumn(flag_col, flagged).drop("distance_km")


def commuter_routes(employees: DataFrame, route_responses: DataFrame,
                    rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Rewarded commuters with the route distance of their exact home address."""
    return routed_commuters(employees, route_responses, rules).select(
        "source_file", "source_row", "employee_id", "commute_mode", "home_address", "distance_km")


def commute_anomalies(routed: DataFrame) -> DataFrame:
    """Active rows whose route exceeds the limit of their mode."""
    return routed.filter(F.col("anomaly")).select(
        "source_file", "source_row", "employee_id", "commute_mode", "distance_km", "limit_km")


def anomaly_messages(routed: DataFrame, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """One audit message per anomaly: ``Anomalie : <last> <first> - <label> (<km> km > <limit> km)``."""
    label = F.when(F.col("commute_mode") == rules.walking_label, F.lit(WALKING_SHORT)) \
        .otherwise(F.lit(CYCLING_SHORT))
    message = F.concat(
        F.lit("Anomalie : "), audit_name(F.col("last_name"), F.col("first_name")),
        F.lit(" - "), label, F.lit(" ("), shortest_decimal(F.col("distance_km")),
        F.lit(" km > "), F.col("limit_km").cast("string"), F.lit(" km)"))
    return routed.filter(F.col("anomaly")).select(
        "source_file", "source_row", "employee_id", message.alias("message"))


def unresolved_commutes(routed: DataFrame) -> DataFrame:
    """Active rows whose distance is unknown, with the reason."""
    reason = F.when(F.col("home_address").isNull(), F.lit(NO_ADDRESS)) \
        .when(~F.col("looked_up"), F.lit(NO_LOOKUP)) \
        .otherwise(F.lit(UNUSABLE_RESPONSE))
    return routed.filter(F.col("unresolved")).select(
        "source_file", "source_row", "employee_id", "home_address", reason.alias("reason"))


def audit_summary(routed: DataFrame) -> DataFrame:
    """One row: commuters checked, anomalies, unresolved lookups and the all-clear."""
    counts = routed.agg(
        F.count(F.lit(1)).alias("active_commuters"),
        F.count_if(F.col("anomaly")).alias("anomalies"),
        F.count_if(F.col("unresolved")).alias("unresolved"),
    )
    return counts.withColumn("all_clear", F.col("anomalies") == 0)


def missing_route_lookups(routed: DataFrame) -> DataFrame:
    """Distinct addresses of active commuters that still need a usable lookup."""
    return (routed.filter(F.col("unresolved") & F.col("home_address").isNotNull())
            .groupBy("home_address").agg(F.count(F.lit(1)).alias("commuters")))


def commute_audit_by_business_unit(routed: DataFrame, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Audit counts and the bonus paid to flagged commuters, per business unit."""
    bonus = commute_bonus_for(F.col("commute_mode"), F.col("gross_salary"), rules)
    at_risk = F.when(F.col("anomaly"), bonus)
    return routed.groupBy("business_unit").agg(
        F.count(F.lit(1)).alias("active_commuters"),
        F.count_if(F.col("anomaly")).alias("anomalies"),
        F.count_if(F.col("unresolved")).alias("unresolved"),
        F.coalesce(F.sum(at_risk), F.lit(0)).cast(MONEY_TOTAL).alias("bonus_at_risk"),
    )


def commute_distance_percentiles(routed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of route distance per rewarded mode.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    partial sketches, so it needs no sort of the group.
    """
    known = routed.filter(F.col("distance_km").isNotNull())
    pct = F.percentile_approx("distance_km", [0.5, 0.9], accuracy)
    return known.groupBy("commute_mode").agg(F.count(F.lit(1)).alias("n"), pct.alias("_p")) \
        .select("commute_mode", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


def _composed(text: Column, label: str) -> Column:
    """``text`` in lower case without outer white space, with the accented letters of ``label`` composed."""
    trimmed = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    for letter in sorted({c for form in (label.lower(), label.upper()) for c in form}):
        parts = unicodedata.normalize("NFD", letter)
        if parts != letter:
            trimmed = F.replace(trimmed, F.lit(parts), F.lit(letter))
    return F.lower(trimmed)


def commute_label_mismatches(employees: DataFrame, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """HR rows whose mode misses a rewarded label only by case, outer spaces or Unicode form.

    The comparison runs in the JVM, on rows that are not already an exact label.
    """
    candidates = employees.filter(F.col("commute_mode").isNotNull()
                                  & ~F.col("commute_mode").isin(*rules.rewarded_modes))
    intended = F.lit(None).cast("string")
    for label in reversed(rules.rewarded_modes):
        intended = F.when(_composed(F.col("commute_mode"), label) == label.lower(), F.lit(label)).otherwise(intended)
    return (candidates.withColumn("intended_mode", intended)
            .filter(F.col("intended_mode").isNotNull())
            .select("source_file", "source_row", "employee_id", "commute_mode", "intended_mode"))
