"""Row numbers over tables too large, or too skewed, for one window.

The order is cut into blocks: a bounded number of ordered keys, with the
rows of a key dealt over several salts. Counting the blocks gives each its
first rank; rows are then numbered inside their block alone, so neither the
whole table nor a hot key ever meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts into which the rows of one block key are dealt. Offsets hold one small row per key and part at most.
SALTS = 256


def salt(*columns: Column | str, salts: int = SALTS) -> Column:
    """The part of its block that a row belongs to, from a hash of its values."""
    return F.pmod(F.xxhash64(*columns), F.lit(salts)).cast("int")


def first_ranks(counts: DataFrame, group: list[str], block: list[str]) -> DataFrame:
    """``counts`` (one row per block, with ``rows``) plus ``before``: the rows of the group's earlier blocks."""
    earlier = (Window.partitionBy(*group).orderBy(*block)
               .rowsBetween(Window.unboundedPreceding, -1))
    return counts.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))


def number_rows(rows: DataFrame, offsets: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """``rows`` with ``rank``, from 0 within the group: the block's first rank plus the place in the block.

    ``offsets`` has one row per combination of ``keys`` (never null) with
    ``before``. Rows equal in all of ``order`` may swap ranks.
    """
    within = Window.partitionBy(*keys).orderBy(*order)
    return (rows.join(offsets, keys)
            .withColumn("rank", F.col("before") + F.row_number().over(within) - 1)
            .drop("before"))
