"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. Its documents then expect
``target / size`` copies each; the running total of expected copies plus one
random offset crosses an integer boundary once per copy to emit. Documents
are taken in order of size, so every size is sampled at the same rate and a
source's total misses its target by about one large document at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stride.llm.ranking import first_ranks, number_rows, salt
from stride.session import shared_root

#: ASCII white space, as a character class: what separates words.
SPACES = r"[\x20\x09-\x0D]+"

#: Expected copies are whole multiples of 2**-UNIT, so that running totals are exact.
UNIT = 20

#: Size classes per doubling of a document's size.
CLASSES = 8


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, SPACES))).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, weight: Column, share: float, most: float) -> DataFrame:
    """Each source's ``target``: its part of ``share`` times all words, by weight, at most ``most`` times its size.

    ``sizes`` has one row per source with ``source_size``; ``weight`` may use
    ``source``, ``source_size`` and ``position`` (0, 1, ... by code point,
    null last). What a full source cannot take is shared by weight among the
    others until none is above its limit. Sources fill up in order of limit
    per weight, so one pass over them in that order finds the common level.
    The sources must be few enough for one task.
    """
    everywhere = Window.partitionBy()
    by_name = everywhere.orderBy(F.col("source").asc_nulls_last())
    filling = everywhere.orderBy(F.try_divide("limit", "weight").asc_nulls_last(), F.col("source").asc_nulls_last())
    weighed = (sizes.withColumn("position", F.row_number().over(by_name) - 1)
               .withColumn("weight", weight.cast("double"))
               .withColumn("limit", F.lit(float(most)) * F.col("source_size")))
    full = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levelled = (weighed
                .withColumn("total", F.lit(float(share)) * F.sum("source_size").over(everywhere))
                .withColumn("level", F.coalesce(F.try_divide(F.col("total") - full, open_weight), F.lit(0.0)))
                .withColumn("is_full", F.col("level") * F.col("weight") >= F.col("limit")))
    level = F.max(F.when(~F.col("is_full"), F.col("level"))).over(everywhere)
    return (levelled.withColumn("common", level)
            .select("source", "source_size",
                    F.when(F.col("is_full"), F.col("limit")).otherwise(F.col("common") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, weight: Column, share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """How often each document appears in the mix.

    Returns one row per row of ``docs``: ``doc`` (the row, as a struct),
    ``size`` (words), ``source_size``, ``target`` and ``copies``, at most
    ``most`` rounded up. Equal inputs give equal mixes. A null source is a
    source of its own; null and empty texts have size 0 and are sampled like
    any other; repeated rows are sampled one by one; an empty table gives an
    empty mix.
    """
    shared_root(docs.sparkSession)
    text_size = word_count(F.col("text"))
    rows = docs.select(
        F.struct("*").alias("doc"), F.col("source"), text_size.alias("size"),
        F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source")).alias("origin"),
        salt("doc_id").alias("part"))
    rows = rows.withColumn("size_class", F.floor(F.log2(F.col("size") + 1) * CLASSES).cast("int"))
    keys = ["origin", "size_class", "part"]
    # A few numbers per source, size class and part; written once, read by the targets and the ranks.
    blocks = (rows.groupBy(*keys)
              .agg(F.first("source").alias("source"), F.count("*").alias("rows"), F.sum("size").alias("words"))
              .checkpoint())
    sizes = blocks.groupBy("origin").agg(F.first("source").alias("source"), F.sum("words").alias("source_size"))
    targets = (source_targets(sizes, weight, share, most)
               .withColumn("origin", F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source")))
               .drop("source"))
    offsets = (first_ranks(blocks.drop("source", "words"), ["origin"], ["size_class", "part"])
               .drop("rows").join(targets, "origin"))
    ranked = number_rows(rows, offsets, keys, ["size", "doc.doc_id", F.xxhash64("doc.text")])
    rate = F.round(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) * (1 << UNIT)).cast("long")
    offset = F.pmod(F.xxhash64(F.lit(seed), "origin"), F.lit(1 << UNIT))
    return (ranked.withColumn("rate", rate).withColumn("offset", offset)
            .withColumn("copies", F.shiftright(F.col("rate") * (F.col("rank") + 1) + F.col("offset"), UNIT)
                        - F.shiftright(F.col("rate") * F.col("rank") + F.col("offset"), UNIT))
            .select("doc", "size", "source_size", "target", "copies"))


def emit_copies(mixed: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it was taken, with their own columns."""
    return (mixed.where("copies > 0")
            .select("doc", F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int"))))
            .select("doc.*"))
