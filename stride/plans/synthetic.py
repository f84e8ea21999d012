"""Generation jobs: stand-in activity histories drawn from the HR tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stride.operators import ingest as ingest_ops
from stride.operators import synthetic as ops
from stride.plans.ingest import append_to_new_table
from stride.rules import DEFAULT_RULES, SchemeRules
from stride.sinks.files import AppendFailed, append_parquet
from stride.sources.tables import read_table, table_path

# Default parameters: a fixed reference time and seed make runs repeatable;
# the default size is one wellness threshold's worth of rows per pool entry,
# so the generated volume grows with the HR tables.
DEFAULT_AS_OF = datetime(2026, 12, 31, 12, 0, 0)
DEFAULT_SEED = 42
ROWS_PER_POOL_ENTRY = 15


def _pool(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sampling_pool(read_table(spark, folder, "sport_declarations"),
                             read_table(spark, folder, "employees"))


def _default_n(pool: DataFrame, n: int | None) -> int:
    return int(n) if n is not None else ROWS_PER_POOL_ENTRY * pool.count()


def sampling_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Employee ids eligible for stand-in activities (repeats weigh more)."""
    return _pool(spark, folder).select("employee_id")


def sampled_employees(spark: SparkSession, folder: str, n: int | None = None,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``n`` reproducible uniform draws from the pool."""
    pool = _pool(spark, folder)
    return ops.sample_employees(spark, pool, _default_n(pool, n), seed)


def synthetic_start_times(spark: SparkSession, folder: str, n: int | None = None,
                          as_of: datetime = DEFAULT_AS_OF, seed: int = DEFAULT_SEED) -> DataFrame:
    """Reproducible start times over the year before ``as_of``."""
    return ops.synthetic_start_times(spark, _default_n(_pool(spark, folder), n), as_of, seed)


def synthetic_activities(spark: SparkSession, folder: str, n: int | None = None,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """Reproducible sport, distance, duration and comment per draw."""
    return ops.synthetic_activities(spark, _default_n(_pool(spark, folder), n), seed)


def activity_history(spark: SparkSession, folder: str, n: int | None = None,
                     as_of: datetime = DEFAULT_AS_OF, seed: int = DEFAULT_SEED,
                     rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Generate a history, check it against the table contract, append it, and return what was appended.

    Ids start above the table's current maximum. The rows are checkpointed
    and labelled with the table's constraints; any violation raises
    ``ContractViolation``. The target lies below the shared folder;
    ``load_activity_history`` appends to a table of your choice.
    """
    pool = _pool(spark, folder)
    activities = read_table(spark, folder, "activities")
    first_id = ingest_ops.max_activity_id(activities, table_path(folder, "activities")) + 1
    rows = ops.generate_history(spark, pool, _default_n(pool, n), as_of, seed, first_id).checkpoint()
    ingest_ops.require_valid(ingest_ops.label_violations(rows, activities, rules))
    return append_to_new_table(spark, rows)


def load_activity_history(spark: SparkSession, declarations: DataFrame, employees: DataFrame,
                          activities_path: str, n: int, as_of: datetime, seed: int,
                          rules: SchemeRules = DEFAULT_RULES) -> DataFrame:
    """Generate ``n`` rows, check them against the table contract, append them.

    The generated rows are checkpointed so the check and the append see the
    same rows; a violation or a failed append raises.
    """
    activities = spark.read.parquet(activities_path)
    pool = ops.sampling_pool(declarations, employees)
    first_id = ingest_ops.max_activity_id(activities, activities_path) + 1
    rows = ops.generate_history(spark, pool, n, as_of, seed, first_id).checkpoint()
    ingest_ops.require_valid(ingest_ops.label_violations(rows, activities, rules))
    append_parquet(rows, activities_path)
    return rows


ContractViolation = ingest_ops.ContractViolation

__all__ = ["AppendFailed", "ContractViolation"]
