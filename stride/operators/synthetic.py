"""Seeded, distributed generation of stand-in activity histories.

Rows are numbered by ``spark.range(n)`` and every random value is a hash
draw of (seed, row number, tag), so the same parameters give the same rows
on any number of partitions, and a recomputed task reproduces its rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stride.functions.draws import choice, uniform_index, uniform_int, uniform_unit
from stride.operators.activities import declared_athletes
from stride.operators.ingest import assign_consecutive_ids

# Sports and comments of the generated history, each drawn with equal probability.
SPORTS = ["Course à pied", "Vélo", "Natation", "Randonnée", "Escalade"]
COMMENTS = ["Super sortie !", "Dur aujourd'hui...", "Reprise du sport :)", "", "Nouveau record perso !"]
CLIMBING, RUNNING = "Escalade", "Course à pied"

HISTORY_DAYS = 365


def sampling_pool(declarations: DataFrame, employees: DataFrame) -> DataFrame:
    """Employee ids eligible for stand-in activities, one row per pool entry.

    Ids of declaration rows with a sport (repeats weigh more); when no row
    declares one, every HR row's id.
    """
    athletes = declared_athletes(declarations).select("employee_id", "source_file", "source_row")
    if not athletes.isEmpty():
        return athletes
    return employees.select("employee_id", "source_file", "source_row")


def indexed_pool(pool: DataFrame) -> tuple[DataFrame, int]:
    """Pool rows numbered 0..size-1 in a fixed order, and the size."""
    order = [F.col("employee_id").asc(), F.col("source_file").asc(), F.col("source_row").asc()]
    numbered = assign_consecutive_ids(pool, order, -1, id_col="pool_index")
    size = pool.count()
    return numbered.select("pool_index", "employee_id"), size


def draws(spark: SparkSession, n: int) -> DataFrame:
    """Row numbers 0..n-1, spread over the default parallelism."""
    return spark.range(0, int(n)).withColumnRenamed("id", "draw")


def sample_employees(spark: SparkSession, pool: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``n`` ids drawn uniformly, with replacement, from the pool rows.

    Each draw picks a pool index; the draws then meet the indexed pool in
    an equi-join on that index (no cross product, no collect).
    """
    numbered, size = indexed_pool(pool)
    if size == 0:
        raise ValueError("the sampling pool is empty")
    picks = draws(spark, n).withColumn("pool_index", uniform_index(seed, F.col("draw"), "employee", F.lit(size)))
    return picks.join(numbered, "pool_index").select("draw", "employee_id")


def start_time(seed: int, row: Column, as_of: datetime) -> Column:
    """``as_of`` - 365 days + d days + h hours, d in 0..364, h in 6..19, time of day kept."""
    base = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    days = uniform_int(seed, row, "day", 0, HISTORY_DAYS - 1) - F.lit(HISTORY_DAYS)
    hours = uniform_int(seed, row, "hour", 6, 19)
    return F.timestamp_add("HOUR", hours, F.timestamp_add("DAY", days, base))


def synthetic_start_times(spark: SparkSession, n: int, as_of: datetime, seed: int) -> DataFrame:
    """``n`` reproducible start times over the year before ``as_of``."""
    return draws(spark, n).select("draw", start_time(seed, F.col("draw"), as_of).alias("started_at"))


def activity_measures(seed: int, row: Column) -> list[Column]:
    """Sport, distance, duration and comment of one generated activity.

    Climbing has no distance and lasts 3600-7200 s; running covers
    3000-15000 m at a pace uniform in 5-7 min/km (duration truncated); the
    other sports cover 10000-50000 m in 1800-7200 s, drawn independently.
    """
    sport = choice(seed, row, "sport", SPORTS)
    run_distance = uniform_int(seed, row, "run_distance", 3000, 15000)
    pace = F.lit(5.0) + F.lit(2.0) * uniform_unit(seed, row, "pace")
    run_duration = F.floor(run_distance * pace * F.lit(60.0) / F.lit(1000.0))
    distance = (F.when(sport == CLIMBING, F.lit(None))
                .when(sport == RUNNING, run_distance)
                .otherwise(uniform_int(seed, row, "distance", 10000, 50000))).cast("int")
    duration = (F.when(sport == CLIMBING, uniform_int(seed, row, "climb_duration", 3600, 7200))
                .when(sport == RUNNING, run_duration)
                .otherwise(uniform_int(seed, row, "duration", 1800, 7200))).cast("int")
    comment = choice(seed, row, "comment", COMMENTS)
    return [sport.alias("sport"), distance.alias("distance_m"), duration.alias("duration_s"),
            comment.alias("comment")]


def synthetic_activities(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """``n`` reproducible sports, distances, durations and comments."""
    return draws(spark, n).select("draw", *activity_measures(seed, F.col("draw")))


def generate_history(spark: SparkSession, pool: DataFrame, n: int, as_of: datetime, seed: int,
                     first_id: int) -> DataFrame:
    """``n`` complete activity rows with ids ``first_id``, ``first_id + 1``, ..."""
    sampled = sample_employees(spark, pool, n, seed)
    row = F.col("draw")
    return sampled.select(
        (F.lit(int(first_id)) + row).cast("long").alias("activity_id"),
        F.col("employee_id").cast("long"),
        start_time(seed, row, as_of).alias("started_at"),
        *activity_measures(seed, row),
    )
