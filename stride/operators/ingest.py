"""Validating and loading activity batches.

The activity table's constraints (five non-null columns, a unique id,
32-bit measures, a sport of at most 50 characters) are checked as column
expressions, so a batch is labelled in one pass instead of failing row by
row at the database.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stride.operators.benefits import wellness_days_for
from stride.rules import DEFAULT_RULES, SchemeRules
from stride.session import shared_root
from stride.sources.tables import footer_max

INT_MIN, INT_MAX = -2147483648, 2147483647

# Constraint names, in the order they are reported.
VIOLATIONS = (
    "employee_id_null", "started_at_null", "sport_null", "duration_s_null", "sport_too_long",
    "distance_m_out_of_range", "duration_s_out_of_range", "activity_id_repeated", "activity_id_exists",
)
VALID = "valid"
TABLE_COLUMNS = ("activity_id", "employee_id", "started_at", "sport", "distance_m", "duration_s", "comment")
BATCH_ORDER = ("received_at", "upload_file", "started_at", "employee_id")


class ContractViolation(ValueError):
    """Raised when rows to append would break the activity table's constraints."""


def require_valid(labelled: DataFrame) -> None:
    """Raise ``ContractViolation`` naming the first broken row's violations, if any."""
    bad = labelled.filter(F.size("violations") > 0).select("violations").limit(1).collect()
    if bad:
        raise ContractViolation(f"rows break the activity table contract, e.g. {list(bad[0]['violations'])}")


def _out_of_range(c: Column) -> Column:
    return c.isNotNull() & ((c < INT_MIN) | (c > INT_MAX))


def batch_id_bounds(batch: DataFrame) -> tuple[int | None, int | None]:
    """Smallest and greatest activity id named in a batch (one small aggregate)."""
    row = batch.agg(F.min("activity_id").alias("lo"), F.max("activity_id").alias("hi")).first()
    return (row["lo"], row["hi"]) if row else (None, None)


def existing_ids_in_range(batch: DataFrame, activities: DataFrame,
                          bounds: tuple[int | None, int | None] | None = None) -> DataFrame:
    """Ids of the table that a batch also names.

    The table side is cut to the batch's id range first; the filter reaches
    the Parquet scan, and because ids grow with insert time, most row groups
    are skipped by their min/max statistics before the semi-join.
    """
    lo, hi = bounds if bounds is not None else batch_id_bounds(batch)
    ids = activities.select("activity_id")
    if lo is None:
        return ids.limit(0)
    ranged = ids.filter(F.col("activity_id").between(lo, hi))
    named = batch.select("activity_id").filter(F.col("activity_id").isNotNull()).distinct()
    return ranged.join(named, "activity_id", "left_semi").distinct()


def label_violations(batch: DataFrame, activities: DataFrame, rules: SchemeRules = DEFAULT_RULES,
                     bounds: tuple[int | None, int | None] | None = None) -> DataFrame:
    """Every batch row with ``violations``: the constraints it breaks, in order.

    Repeated ids are found with an aggregate over the non-null ids only, so
    the many rows without an id never meet in one task.
    """
    repeated = (batch.filter(F.col("activity_id").isNotNull())
                .groupBy("activity_id").agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).select("activity_id", F.lit(True).alias("_repeated")))
    existing = existing_ids_in_range(batch, activities, bounds).withColumn("_exists", F.lit(True))
    with_id = batch.filter(F.col("activity_id").isNotNull()) \
        .join(repeated, "activity_id", "left").join(existing, "activity_id", "left")
    without_id = batch.filter(F.col("activity_id").isNull()) \
        .withColumn("_repeated", F.lit(None).cast("boolean")).withColumn("_exists", F.lit(None).cast("boolean"))
    flagged = with_id.unionByName(without_id)
    checks = [
        F.col("employee_id").isNull(),
        F.col("started_at").isNull(),
        F.col("sport").isNull(),
        F.col("duration_s").isNull(),
        F.coalesce(F.char_length("sport") > rules.max_sport_length, F.lit(False)),
        _out_of_range(F.col("distance_m")),
        _out_of_range(F.col("duration_s")),
        F.coalesce(F.col("_repeated"), F.lit(False)),
        F.coalesce(F.col("_exists"), F.lit(False)),
    ]
    labels = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in zip(VIOLATIONS, checks)]),
                      lambda x: x.isNotNull())
    return flagged.withColumn("violations", labels).select(*batch.columns, "violations")


def contract_summary(labelled: DataFrame) -> DataFrame:
    """Rows per violation that occurs, plus one ``valid`` row (0 if none)."""
    per_violation = labelled.select(F.explode("violations").alias("violation")) \
        .groupBy("violation").agg(F.count(F.lit(1)).alias("rows"))
    valid = labelled.agg(F.count_if(F.size("violations") == 0).alias("rows")) \
        .select(F.lit(VALID).alias("violation"), "rows")
    return per_violation.unionByName(valid)


def assign_consecutive_ids(df: DataFrame, order: list[Column], start: Column | int,
                           id_col: str = "activity_id") -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order`` without a global window.

    Rows are range-partitioned on the order and sorted within each
    partition; a row's position inside its partition comes from
    ``monotonically_increasing_id`` (partition index in the high bits,
    position in the low 33), so numbering needs no further shuffle. The
    offset of a partition is the running total of the sizes of the
    partitions before it; that table has one row per partition, so
    broadcasting it is bounded by the partition count. The partitioned rows
    are written to the checkpoint folder, because range bounds are sampled
    and a second computation could cut them elsewhere. Ties beyond ``order``
    are broken on every column.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    full_order = list(order) + [F.col(c).asc_nulls_last() for c in df.columns]
    part = F.spark_partition_id().cast("long")
    ranged = (df.repartitionByRange(n, *full_order).sortWithinPartitions(*full_order)
              .withColumn("_part", part)
              .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(part, 33)).checkpoint())
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    numbered = ranged.join(F.broadcast(offsets), "_part") \
        .withColumn(id_col, (start_col + F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long"))
    return numbered.drop("_part", "_pos", "_offset")


def max_activity_id(activities: DataFrame, path: str | None = None) -> int:
    """Greatest activity id of the table, 0 for an empty table.

    With ``path``, the Parquet files ``activities`` was read from (without
    a filter), the maximum comes from the files' footer statistics instead
    of a scan of the id column. If any file lacks usable statistics, the
    column is scanned.
    """
    if path is not None:
        try:
            found = footer_max(activities.sparkSession, path, "activity_id")
            return int(found) if found is not None else 0
        except Exception as error:
            if "No min/max found" not in str(error):
                raise
    row = activities.agg(F.max("activity_id").alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def assign_activity_ids(batch: DataFrame, activities: DataFrame, path: str | None = None) -> DataFrame:
    """Batch rows without an id get consecutive ids after the table's maximum.

    Order: ``received_at``, ``upload_file``, ``started_at``, ``employee_id``,
    nulls last. ``path`` is the table's location, if known (see
    ``max_activity_id``).
    """
    todo = batch.filter(F.col("activity_id").isNull()).drop("activity_id")
    order = [F.col(c).asc_nulls_last() for c in BATCH_ORDER]
    numbered = assign_consecutive_ids(todo, order, max_activity_id(activities, path))
    return numbered.select("activity_id", *[c for c in batch.columns if c != "activity_id"])


def accepted_rows(labelled: DataFrame) -> DataFrame:
    """Labelled rows that break no constraint, without the label."""
    return labelled.filter(F.size("violations") == 0).drop("violations")


def rejected_rows(labelled: DataFrame) -> DataFrame:
    """Labelled rows that break at least one constraint, with their violations."""
    return labelled.filter(F.size("violations") > 0)


def prepare_ingest(batch: DataFrame, activities: DataFrame, rules: SchemeRules = DEFAULT_RULES,
                   path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split a batch into (rows to append with ids, rejected rows with violations).

    Given ids are kept; new ids start above both the table's maximum and
    every id in the batch, so they never collide. ``path`` is the table's
    location, if known (see ``max_activity_id``).
    """
    bounds = batch_id_bounds(batch)
    labelled = label_violations(batch, activities, rules, bounds)
    accepted = accepted_rows(labelled)
    given_max = bounds[1]
    start = max(max_activity_id(activities, path), int(given_max) if given_max is not None else 0)
    with_id = accepted.filter(F.col("activity_id").isNotNull())
    todo = accepted.filter(F.col("activity_id").isNull()).drop("activity_id")
    order = [F.col(c).asc_nulls_last() for c in BATCH_ORDER]
    numbered = assign_consecutive_ids(todo, order, start)
    rows = with_id.unionByName(numbered).select(*as_table_rows())
    return rows, rejected_rows(labelled)


def as_table_rows() -> list[Column]:
    """Batch columns cast to the activity table's types (measures as 32-bit)."""
    return [F.col("activity_id").cast("long"), F.col("employee_id").cast("long"),
            F.col("started_at").cast("timestamp_ntz"), F.col("sport").cast("string"),
            F.col("distance_m").cast("int"), F.col("duration_s").cast("int"),
            F.col("comment").cast("string")]


def stamp_now(batch: DataFrame, now: datetime) -> DataFrame:
    """Batch rows with ``started_at`` set to one fixed wall-clock time for the run."""
    stamp = F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return batch.select("activity_id", "employee_id", stamp.alias("started_at"), "sport",
                        "distance_m", "duration_s", "comment")


def merged_activity_counts(activities: DataFrame, batch: DataFrame,
                           rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Stored per-employee counts merged with a batch's accepted rows.

    ``changed`` marks ids with at least one accepted batch row.
    """
    stored = activities.groupBy("employee_id").agg(F.count(F.lit(1)).alias("_stored"))
    accepted = accepted_rows(label_violations(batch, activities, rules))
    added = accepted.groupBy("employee_id").agg(F.count(F.lit(1)).alias("_added"))
    merged = stored.join(added, "employee_id", "full_outer")
    count = (F.coalesce(F.col("_stored"), F.lit(0)) + F.coalesce(F.col("_added"), F.lit(0))).cast("long")
    return merged.select(
        "employee_id", count.alias("activity_count"),
        wellness_days_for(count, rules).alias("wellness_days"),
        (F.coalesce(F.col("_added"), F.lit(0)) > 0).alias("changed"))
