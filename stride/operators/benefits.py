"""Benefits per employee: activity counts, wellness days, commute bonus, cost.

The activity table is the only large input. It is reduced to one row per
employee id with a partial-then-final hash aggregate before it meets the HR
rows, so a very active employee costs one row in the join, not millions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stride.rules import DEFAULT_RULES, SchemeRules

MONEY = "decimal(12,2)"
MONEY_TOTAL = "decimal(22,2)"

REPORT_COLUMNS = (
    "employee_id", "last_name", "first_name", "business_unit", "contract_type",
    "commute_mode", "gross_salary", "commute_bonus", "employer_cost",
    "activity_count", "wellness_days",
)

# Header of the exported report, in the workbook vocabulary the dashboard expects.
REPORT_CSV_HEADER = (
    "ID_salarié", "Nom", "Prénom", "BU", "Type_de_contrat", "Moyen_de_déplacement",
    "Salaire_brut", "prime_sportive_euros", "cout_total_entreprise",
    "nombre_activites", "jours_bien_etre_acquis",
)


def wellness_days_for(count: Column, rules: SchemeRules = DEFAULT_RULES) -> Column:
    """Wellness days earned for a number of activities (threshold inclusive)."""
    return F.when(count >= rules.activity_threshold, F.lit(rules.wellness_days)) \
        .otherwise(F.lit(0)).cast("int")


def commute_bonus_for(mode: Column, salary: Column, rules: SchemeRules = DEFAULT_RULES) -> Column:
    """Bonus of a rewarded commute mode: rate x salary, rounded half up to cents.

    The arithmetic is exact decimal (20004.10 gives 1000.21). A null salary
    gives a null bonus for rewarded modes; any other or null mode gives 0.00.
    """
    rate = F.lit(rules.bonus_rate)
    bonus = F.round(salary.cast(MONEY) * rate, 2).cast(MONEY)
    return F.when(mode.isin(*rules.rewarded_modes), bonus).otherwise(F.lit(0).cast(MONEY))


def employer_cost_for(salary: Column, bonus: Column) -> Column:
    """Yearly cost: salary plus bonus; wellness days are not costed."""
    return (salary + bonus).cast(MONEY)


def activity_counts(activities: DataFrame) -> DataFrame:
    """Rows per employee id over the whole activity table, orphans included."""
    return activities.groupBy("employee_id").agg(F.count(F.lit(1)).alias("activity_count"))


def wellness_days(activities: DataFrame, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Activity count and wellness days per employee id of the activity table."""
    counts = activity_counts(activities)
    return counts.withColumn("wellness_days", wellness_days_for(F.col("activity_count"), rules))


def attach_activity_stats(employees: DataFrame, counts: DataFrame,
                          rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """HR rows with their activity count and wellness days, zero without activity.

    A left outer equi-join: orphan activities drop out and repeated HR ids
    each keep the same figures. ``counts`` has one row per id, so the join
    cannot fan out.
    """
    joined = employees.join(counts, "employee_id", "left")
    count = F.coalesce(F.col("activity_count"), F.lit(0)).cast("long")
    return joined.withColumn("activity_count", count) \
        .withColumn("wellness_days", wellness_days_for(count, rules))


def employee_activity_stats(employees: DataFrame, activities: DataFrame,
                            rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Activity count and wellness days per HR row, zero without activity."""
    stats = attach_activity_stats(employees, activity_counts(activities), rules)
    return stats.select("source_file", "source_row", "employee_id", "activity_count", "wellness_days")


def with_commute_bonus(employees: DataFrame, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """HR rows with their ``commute_bonus`` column."""
    return employees.withColumn(
        "commute_bonus", commute_bonus_for(F.col("commute_mode"), F.col("gross_salary"), rules))


def commute_bonus(employees: DataFrame, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Commute bonus per HR row, from HR data alone."""
    return with_commute_bonus(employees, rules).select(
        "source_file", "source_row", "employee_id", "commute_mode", "gross_salary", "commute_bonus")


def employer_cost(employees: DataFrame, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Gross salary plus commute bonus per HR row."""
    with_bonus = with_commute_bonus(employees, rules)
    return with_bonus.select(
        "source_file", "source_row", "employee_id", "commute_bonus",
        employer_cost_for(F.col("gross_salary"), F.col("commute_bonus")).alias("employer_cost"))


def benefits_report(employees: DataFrame, activities: DataFrame,
                    rules: SchemeRules = DEFAULT_RULES, flag_col: str | None = None) -> DataFrame:
    """The eleven-column benefits report, one row per HR row.

    ``flag_col``, when given, names a boolean column of ``employees`` that
    marks rows whose commute failed the route audit; they are paid no bonus.
    """
    stats = attach_activity_stats(employees, activity_counts(activities), rules)
    bonus = commute_bonus_for(F.col("commute_mode"), F.col("gross_salary"), rules)
    if flag_col is not None:
        bonus = F.when(F.coalesce(F.col(flag_col), F.lit(False)), F.lit(0).cast(MONEY)).otherwise(bonus)
    report = stats.withColumn("commute_bonus", bonus) \
        .withColumn("employer_cost", employer_cost_for(F.col("gross_salary"), F.col("commute_bonus")))
    return report.select(*REPORT_COLUMNS)


def report_for_export(report: DataFrame) -> DataFrame:
    """The report renamed to the exported header."""
    return report.select(*[F.col(c).alias(h) for c, h in zip(REPORT_COLUMNS, REPORT_CSV_HEADER)])


def yearly_wellness_days(employees: DataFrame, activities: DataFrame, year: int,
                         rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Wellness days per HR row counting only activities started in ``year``.

    The half-open wall-clock range is a plain filter on ``started_at``, which
    reaches the Parquet scan (and prunes month partitions of a laid-out table).
    """
    start = F.lit(f"{int(year):04d}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{int(year) + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    in_year = activities.filter((F.col("started_at") >= start) & (F.col("started_at") < end))
    return employee_activity_stats(employees, in_year, rules)


def _money_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_TOTAL)


def benefits_by_business_unit(report: DataFrame, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Scheme totals per business unit and contract type."""
    return report.groupBy("business_unit", "contract_type").agg(
        F.count(F.lit(1)).alias("hr_rows"),
        _money_sum(F.col("commute_bonus")).alias("bonus_total"),
        _money_sum(F.col("employer_cost")).alias("employer_cost_total"),
        F.coalesce(F.sum("wellness_days"), F.lit(0)).cast("long").alias("wellness_days_total"),
        F.count_if(F.col("wellness_days") == rules.wellness_days).alias("with_wellness_days"),
    )


def benefits_by_commute_mode(employees: DataFrame, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Salary and bonus totals per commute-mode text, exposing labels that miss the bonus."""
    with_bonus = with_commute_bonus(employees, rules)
    return with_bonus.groupBy("commute_mode").agg(
        F.count(F.lit(1)).alias("hr_rows"),
        _money_sum(F.col("gross_salary")).alias("salary_total"),
        _money_sum(F.col("commute_bonus")).alias("bonus_total"),
    )


def wellness_progress(employees: DataFrame, activities: DataFrame,
                      rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Per HR employee id: activities so far and how many more earn the days."""
    ids = employees.select("employee_id").distinct()
    joined = ids.join(activity_counts(activities), "employee_id", "left")
    count = F.coalesce(F.col("activity_count"), F.lit(0)).cast("long")
    needed = F.greatest(F.lit(rules.activity_threshold) - count, F.lit(0)).cast("long")
    return joined.select("employee_id", count.alias("activity_count"), needed.alias("activities_needed"))
