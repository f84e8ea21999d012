"""Reports over the activity table: periods, mixes, percentiles, repeats, gaps.

Every aggregate here is a hash aggregate with a map-side partial step, so an
employee holding a large share of all rows is reduced inside each task
before the shuffle. Joins with HR meet one row per employee id, never the
raw activity rows, wherever the report allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stride.functions.text import kilometres_text, whole_minutes
from stride.operators.benefits import wellness_days_for
from stride.rules import DEFAULT_RULES, SchemeRules

ACTIVITY_COLUMNS = ("activity_id", "employee_id", "started_at", "sport",
                    "distance_m", "duration_s", "comment")
CONTENT_COLUMNS = ("employee_id", "started_at", "sport", "distance_m", "duration_s", "comment")


def month_start(ts_col: str = "started_at"):
    """First day of the wall-clock calendar month of a timestamp."""
    return F.trunc(F.col(ts_col).cast("date"), "month")


def week_start(ts_col: str = "started_at"):
    """Monday of the wall-clock week of a timestamp."""
    return F.date_trunc("week", F.col(ts_col)).cast("date")


def datetimes_to_text(df: DataFrame) -> DataFrame:
    """Every date or timestamp column, found by its type, as ``yyyy-MM-dd HH:mm:ss``; null stays null.

    Zone-less values keep their wall clock: formatting them as instants
    would shift those that the session's zone skips.
    """
    kinds = ("timestamp", "timestamp_ntz", "date")
    return df.withColumns({f.name: F.substring(F.col(f.name).cast("timestamp_ntz").cast("string"), 1, 19)
                           for f in df.schema.fields if f.dataType.typeName() in kinds})


def monthly_activity_counts(activities: DataFrame) -> DataFrame:
    """Activities per employee id per calendar month of their start."""
    return activities.groupBy("employee_id", month_start().alias("month")) \
        .agg(F.count(F.lit(1)).alias("activity_count"))


def weekly_active_employees(activities: DataFrame) -> DataFrame:
    """Distinct active employees and rows per Monday-to-Monday week.

    Two explicit aggregation levels, (week, employee) then week, each with
    partial aggregation: a very active employee is one row per week after
    the first level, and no row expansion is needed to mix the distinct
    count with the row count.
    """
    per_employee = activities.groupBy(week_start().alias("week_start"), "employee_id") \
        .agg(F.count(F.lit(1)).alias("_n"))
    return per_employee.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("active_employees"), F.sum("_n").cast("long").alias("activities"))


def approx_monthly_active_employees(activities: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct active employees per month.

    Each group keeps a fixed-size sketch (merged across partitions), so the
    cost does not grow with the number of employees. ``relative_sd`` 0.01
    keeps estimates well within 5% of the exact count.
    """
    return activities.groupBy(month_start().alias("month")).agg(
        F.approx_count_distinct("employee_id", relative_sd).alias("active_employees"))


def approx_distance_percentiles_by_sport(activities: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of distance per sport text."""
    pct = F.percentile_approx("distance_m", [0.5, 0.9, 0.99], accuracy)
    return (activities.filter(F.col("distance_m").isNotNull())
            .groupBy("sport").agg(F.count(F.lit(1)).alias("n"), pct.alias("_p"))
            .select("sport", "n", F.col("_p")[0].cast("int").alias("p50"),
                    F.col("_p")[1].cast("int").alias("p90"), F.col("_p")[2].cast("int").alias("p99")))


def latest_hr_rows(employees: DataFrame, *columns: str) -> DataFrame:
    """One row per HR employee id: the values of its greatest (source_file, source_row)."""
    order = F.struct("source_file", "source_row")
    picked = F.max_by(F.struct(*columns), order)
    return employees.groupBy("employee_id").agg(picked.alias("_v")).select("employee_id", "_v.*")


def sport_mix_by_business_unit(activities: DataFrame, employees: DataFrame) -> DataFrame:
    """Activities per sport text within each business unit.

    Activities are first reduced to (employee, sport) counts, then joined
    to one business unit per employee id (inner: no HR row, no unit).
    """
    per_employee = activities.groupBy("employee_id", "sport").agg(F.count(F.lit(1)).alias("n"))
    units = latest_hr_rows(employees, "business_unit")
    return (per_employee.join(units, "employee_id", "inner")
            .groupBy("business_unit", "sport").agg(F.sum("n").cast("long").alias("activities")))


def activity_end_times(activities: DataFrame) -> DataFrame:
    """Wall-clock end of each activity: start plus elapsed seconds, no zone."""
    ended = F.timestamp_add("SECOND", F.col("duration_s"), F.col("started_at"))
    return activities.select("activity_id", ended.alias("ended_at"))


def activity_display_metrics(activities: DataFrame) -> DataFrame:
    """Kilometres with one decimal and whole minutes, as messages show them."""
    return activities.select(
        "activity_id",
        kilometres_text(F.col("distance_m")).alias("distance_km"),
        whole_minutes(F.col("duration_s")).alias("duration_min"))


def orphan_activities(activities: DataFrame, employees: DataFrame) -> DataFrame:
    """Activities whose employee id is on no HR row (the report drops them)."""
    hr_ids = employees.select("employee_id").distinct()
    return activities.join(hr_ids, "employee_id", "left_anti").select(*ACTIVITY_COLUMNS)


def running_latest(rows: DataFrame, moment: str, name: str, current: bool = False) -> DataFrame:
    """``rows`` plus ``name``: the latest ``moment`` of the same employee's earlier rows, and of this one if ``current``.

    Rows are ordered by start, then id. Each employee's time is cut into
    weeks: the latest moment of all earlier weeks comes from a small
    aggregate, the rest from a window over the week. So not even an employee
    with a large share of all rows is sorted in one task.
    """
    keys = ["employee_id", "_week"]
    weekly = rows.withColumn("_week", week_start())
    before = Window.partitionBy("employee_id").orderBy("_week").rowsBetween(Window.unboundedPreceding, -1)
    carried = (weekly.groupBy(*keys).agg(F.max(moment).alias("_latest"))
               .select(*keys, F.max("_latest").over(before).alias("_carried")))
    own = (Window.partitionBy(*keys).orderBy("started_at", "activity_id")
           .rowsBetween(Window.unboundedPreceding, 0 if current else -1))
    return (weekly.join(carried, keys).withColumn(name, F.greatest("_carried", F.max(moment).over(own)))
            .drop("_week", "_carried"))


def overlapping_activities(activities: DataFrame) -> DataFrame:
    """Activities that start before an earlier one of the same employee has ended, with the latest such end."""
    end = F.timestamp_add("SECOND", F.col("duration_s"), F.col("started_at"))
    ends = activities.select("activity_id", "employee_id", "started_at", end.alias("ends_at"))
    return (running_latest(ends, "ends_at", "busy_until").where("started_at < busy_until")
            .select("activity_id", "employee_id", "started_at", "busy_until"))


def active_employee_ids(activities: DataFrame) -> DataFrame:
    """Distinct employee ids of the activity table (a partial-aggregated distinct)."""
    return activities.select("employee_id").distinct()


def inactive_employees(employees: DataFrame, activities: DataFrame) -> DataFrame:
    """HR employee ids with no activity row at all."""
    hr_ids = employees.select("employee_id").distinct()
    return hr_ids.join(active_employee_ids(activities), "employee_id", "left_anti")


def declared_athletes(declarations: DataFrame) -> DataFrame:
    """Declaration rows whose sport is filled in; only null means missing."""
    return declarations.filter(F.col("declared_sport").isNotNull()) \
        .select("source_file", "source_row", "employee_id", "declared_sport")


def athletes_without_activities(declarations: DataFrame, activities: DataFrame) -> DataFrame:
    """Employee ids with a declared sport and no activity row (ids absent from HR included)."""
    athletes = declared_athletes(declarations).select("employee_id").distinct()
    return athletes.join(active_employee_ids(activities), "employee_id", "left_anti")


def content_keys() -> list[Column]:
    """Grouping keys equal exactly when two rows have the same content.

    The free-text comment, which can run to thousands of characters, enters
    as its SHA-256 digest (null stays null, empty text has its own digest),
    so shuffles carry 32 bytes for it; the other columns are used as they are.
    """
    plain = [F.col(c) for c in CONTENT_COLUMNS if c != "comment"]
    return plain + [F.sha2(F.col("comment"), 256).alias("_comment_digest")]


def repeated_activity_rows(activities: DataFrame) -> DataFrame:
    """Groups of rows equal in every column but the id (a load that ran twice).

    Grouping treats nulls as equal and compares text exactly (the comment
    through its digest).
    """
    groups = activities.groupBy(*content_keys()).agg(
        F.min("activity_id").alias("first_activity_id"), F.count(F.lit(1)).alias("copies"))
    return groups.filter(F.col("copies") >= 2).select("first_activity_id", "employee_id", "copies")


def deduplicated_activity_counts(activities: DataFrame, rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Counts and wellness days after collapsing repeated rows to one."""
    distinct_rows = activities.select(*content_keys()).dropDuplicates()
    counts = distinct_rows.groupBy("employee_id").agg(F.count(F.lit(1)).alias("activity_count"))
    return counts.withColumn("wellness_days", wellness_days_for(F.col("activity_count"), rules))
