"""How regularly, how widely and with whom employees practise sport."""

from __future__ import annotations

from datetime import timedelta
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stride.functions.spelling import plain_text
from stride.operators.activities import running_latest, week_start
from stride.streaming.outputs import VersionedTable

#: Days up to and including a day in which an employee counts as active.
ACTIVE_DAYS = 28

#: Two to this power registers for each sketch: estimates are off by about 0.8%.
SKETCH_SIZE = 14

DAILY_SCHEMA = "day date, employees binary"


def active_week_streaks(activities: DataFrame) -> DataFrame:
    """Each employee's longest run of consecutive active weeks, the latest of equally long ones.

    Activities become one row per employee and week first, so an employee
    costs at most as many rows as there are weeks.
    """
    weeks = activities.select("employee_id", week_start().alias("week")).distinct()
    # Weeks of one run keep their distance to a count that goes up by one.
    place = F.row_number().over(Window.partitionBy("employee_id").orderBy("week"))
    runs = (weeks.withColumn("run", F.date_sub("week", place * 7)).groupBy("employee_id", "run")
            .agg(F.count("*").alias("weeks"), F.min("week").alias("first_week"), F.max("week").alias("last_week")))
    longest = F.max(F.struct("weeks", "last_week", "first_week")).alias("longest")
    return runs.groupBy("employee_id").agg(longest).select("employee_id", "longest.weeks", "longest.first_week", "longest.last_week")


def activity_outings(activities: DataFrame, gap: timedelta = timedelta(hours=2)) -> DataFrame:
    """Activities joined into outings: a new one begins ``gap`` or more after everything before has ended."""
    end = F.timestamp_add("SECOND", F.greatest("duration_s", F.lit(0)), F.col("started_at"))
    rows = activities.select("activity_id", "employee_id", "started_at", end.alias("ends_at"))
    known = running_latest(rows, "ends_at", "busy_until")
    begins = F.col("busy_until").isNull() | (F.col("started_at") >= F.timestamp_add("SECOND", F.lit(int(gap.total_seconds())), F.col("busy_until")))
    opened = known.withColumn("opened_at", F.when(begins, F.col("started_at"))).drop("busy_until")
    return (running_latest(opened, "opened_at", "outing", current=True).groupBy("employee_id", F.col("outing").alias("started_at"))
            .agg(F.max("ends_at").alias("ended_at"), F.count("*").alias("activities")))


def daily_employees(activities: DataFrame) -> DataFrame:
    """For each day a sketch of the employees with an activity started on it."""
    return activities.groupBy(F.col("started_at").cast("date").alias("day")).agg(
        F.hll_sketch_agg("employee_id", SKETCH_SIZE).alias("employees"))


def add_to_daily(spark: SparkSession, table: VersionedTable, activities: DataFrame, batch_id: int) -> None:
    """Add newly loaded activities to the stored daily table: only the days that they started on are written."""
    fresh = daily_employees(activities)
    stored = table.current(spark, DAILY_SCHEMA).select("day", F.col("employees").alias("known"))
    merged = F.when(F.col("known").isNull(), F.col("employees")).otherwise(F.hll_union("employees", "known"))
    table.write_batch(fresh.join(stored, "day", "left").select("day", merged.alias("employees")).checkpoint(), batch_id)


def active_in_period(daily: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """One row with the distinct employees active between two days, from the daily table alone."""
    return (daily.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("employees")), F.lit(0)).alias("active_employees")))


def rolling_active_employees(daily: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """For each day of the daily table, the distinct employees active in the ``days`` up to it.

    One window over the whole table: it has one small row for each day.
    """
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    recent = Window.orderBy(number).rangeBetween(1 - days, 0)
    return daily.select("day", F.hll_sketch_estimate(F.hll_union_agg("employees").over(recent)).alias("active_employees"))


def sports_practised_together(activities: DataFrame, share: float = 0.1) -> DataFrame:
    """Sets of two or more sports that at least ``share`` of all employees practise all of.

    Sports count as the same whatever their case, accents and spaces; each
    distinct label is reduced once. ``lift`` compares the set with what chance
    would give.
    """
    labels = activities.select("sport").distinct()
    spaced = F.trim(F.regexp_replace(plain_text(F.col("sport")), r"\s+", " "))
    practised = (activities.select("employee_id", "sport").distinct().join(labels.select("sport", spaced.alias("label")), "sport")
                 .groupBy("employee_id").agg(F.collect_set("label").alias("items")).checkpoint())
    total = practised.count()
    schema = "sports array<string>, employees long, lift double"
    if not total:
        return activities.sparkSession.createDataFrame([], schema)
    # Half a person below the least count, which a rounded share might miss.
    least = max(ceil(round(share * total, 9)) - 0.5, 0.5) / total
    sets = FPGrowth(itemsCol="items", minSupport=least).fit(practised).freqItemsets
    sets = sets.select(F.array_sort("items").alias("sports"), F.col("freq").alias("employees")).checkpoint()
    alone = (sets.where(F.size("sports") == 1)
             .agg(F.map_from_entries(F.collect_list(F.struct(F.col("sports")[0], F.col("employees") / total))).alias("alone")))
    expected = F.aggregate("sports", F.lit(1.0), lambda product, sport: product * F.element_at("alone", sport))
    return (sets.where(F.size("sports") > 1).crossJoin(F.broadcast(alone))
            .select("sports", "employees", (F.col("employees") / total / expected).alias("lift")))
