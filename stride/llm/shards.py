"""Shards in Hilbert-curve order, so that filters on several columns skip files.

Each column is quantised into ranges of about equal counts. The cell that a
row falls into has a place on a Hilbert curve, which keeps neighbouring cells
together in every dimension. Rows are ordered along the curve and cut into
runs of equal counts: each shard then covers a small range of each column.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stride.llm.ranking import first_ranks, number_rows, salt
from stride.session import shared_root

#: Bits of each dimension's range number, and ranges of values: one number is for null.
BITS = 4
RANGES = (1 << BITS) - 1


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place of each row of ``cells`` (one coordinate per column) on the Hilbert curve through all cells.

    From the highest bit down, the part of the cube that a coordinate lies in
    is turned so that the curve enters and leaves it where its neighbours
    do; the Gray code of the turned bits is the place.
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i in range(n):
            upper = (x[i] >> level & 1).astype(bool)
            swapped = (x[0] ^ x[i]) & below
            x[0] = np.where(upper, x[0] ^ below, x[0] ^ swapped)
            if i:
                x[i] = np.where(upper, x[i], x[i] ^ swapped)
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            place = place << 1 | (x[i] >> level & 1)
    return place


def text_cuts(rows: DataFrame, column: str) -> list[str]:
    """Values that cut the rows, ordered by a text column, into ranges of about equal counts.

    The distinct values are ordered and counted in ranges of their own, so
    only the cuts reach the driver.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.select(F.col(f"`{column}`").alias("value")).where("value is not null").groupBy("value").agg(F.count("*").alias("rows"))
    ordered = (counts.repartitionByRange(parts, "value").withColumn("part", F.spark_partition_id())).checkpoint()
    offsets = first_ranks(ordered.groupBy("part").agg(F.sum("rows").alias("rows")), [], ["part"])
    total = offsets.agg(F.max(F.col("before") + F.col("rows"))).first()[0] or 1
    earlier = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    place = F.col("before") + F.coalesce(F.sum("rows").over(earlier), F.lit(0))
    ranges = (ordered.join(offsets.select("part", "before"), "part").withColumn("range", F.floor(place * RANGES / total))
              .groupBy("range").agg(F.min("value").alias("cut")))
    return sorted((r["cut"] for r in ranges.collect()), key=lambda v: v.encode("utf-8", "surrogatepass"))[1:]


def hilbert_shards(rows: DataFrame, dimensions: list[str], shards: int, key: str = "doc_id") -> DataFrame:
    """Deal ``rows`` into ``shards`` runs along the curve, whose counts differ by one at most.

    Returns ``row`` (the row, as a struct), ``shard`` and ``slot``, the place
    in the shard from 0. The ranges of a dimension come from all rows; nulls
    come before every value. Rows of one cell are ordered by ``key``;
    repeated rows are dealt one by one, and fewer rows than shards leave
    some shards empty.
    """
    shared_root(rows.sparkSession)
    kinds = dict(rows.dtypes)
    numbers = [d for d in dimensions if kinds[d] != "string"]
    steps = [i / RANGES for i in range(1, RANGES)]
    found = rows.agg(F.count("*"), *[F.percentile_approx(F.col(f"`{d}`").cast("double"), steps, 1000) for d in numbers]).first()
    cuts = dict(zip(numbers, found[1:])) | {d: text_cuts(rows, d) for d in dimensions if d not in numbers}

    def range_of(column: str) -> Column:
        """The number of distinct cuts up to a value, from 1; 0 for null."""
        value = F.col(f"`{column}`") if kinds[column] == "string" else F.col(f"`{column}`").cast("double")
        own = [F.lit(c) for c in sorted(set(cuts[column] or []))]
        upto = F.size(F.filter(F.array(*own), lambda c: c <= value)) if own else F.lit(0)
        return F.when(value.isNull(), 0).otherwise(upto + 1)

    cells = [range_of(d) for d in dimensions]

    @F.pandas_udf("int")
    def along_curve(cell: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(cell.to_numpy()), dtype="int32")

    placed = rows.select(F.struct("*").alias("row"), salt(key).alias("part"),
                         along_curve(F.struct(*[c.alias(f"c{i}") for i, c in enumerate(cells)])).alias("place"))
    counts = placed.groupBy("place", "part").agg(F.count("*").alias("rows")).checkpoint()
    total = counts.agg(F.sum("rows")).first()[0] or 0
    offsets = first_ranks(counts, [], ["place", "part"]).drop("rows")
    ranked = number_rows(placed, offsets, ["place", "part"], [f"row.{key}"])
    shard = F.expr(f"(rank * {shards}) div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", shard).withColumn("slot", F.col("rank") - first).select(
        "row", F.col("shard").cast("int").alias("shard"), "slot")


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write one folder per shard below ``path``, rows in curve order, so that file statistics cover narrow ranges."""
    run = F.floor(F.col("slot") / rows_per_file)
    (sharded.withColumn("run", run).repartitionByRange("shard", "run")
     .sortWithinPartitions("shard", "slot").select("shard", "row.*")
     .write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path))
