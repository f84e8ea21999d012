"""Merkle manifests: one hash for a whole dataset, and a proof for each row that it belongs there.

Rows are leaves. Three consecutive nodes become their parent's hash, until one
is left: first within each group, then over the groups. A row's proof holds
the other nodes of its run at every level, so anyone with the row, its proof
and the root can tell whether the row was changed.

The tree is built by nesting. A leaf's rank in base three says which runs it
belongs to, so grouping by all digits but the last makes the parents, each
holding its children as structs, and so on. After ``DIGITS`` levels a row holds
a block of leaves of bounded size, and all proofs inside it come from one
expression over the nested structs. The roots of the blocks, one row for
hundreds of leaves, are the leaves of the next round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stride.session import shared_root

#: Nodes that become one parent.
ARITY = 3

#: Levels that are nested in one row, which then holds up to 729 leaves.
DIGITS = 6
BLOCK = ARITY ** DIGITS

PROOF = "array<struct<place: int, others: array<string>>>"


def row_hash(*values: Column) -> Column:
    """SHA-256 of values that can't be confused: each is ``-`` if null, else its length in bytes, ``:`` and itself."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parent(hashes: Column) -> Column:
    return F.sha2(F.array_join(hashes, ""), 256)


def ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with ``at``, their place from 0 in their ``tree``, and ``of``, the nodes of that tree.

    The order is cut into ranges of about equal counts. Counting them gives
    each its first place, so a large tree is never sorted in one task. Rows
    equal in all of ``order`` may swap places.
    """
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (nodes.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order)
              .withColumn("id", F.monotonically_increasing_id()).withColumn("part", F.shiftright("id", 33)).checkpoint())
    runs = placed.groupBy("tree", "part").agg(F.min("id").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("tree")
    runs = runs.select(F.col("tree").alias("run_tree"), F.col("part").alias("run_part"), "first",
                       (F.sum("rows").over(whole.orderBy("part")) - F.col("rows")).alias("before"), F.sum("rows").over(whole).alias("of"))
    return (placed.join(runs, F.col("tree").eqNullSafe(F.col("run_tree")) & (F.col("part") == F.col("run_part")))
            .withColumn("at", F.col("id") - F.col("first") + F.col("before"))
            .drop("id", "part", "run_tree", "run_part", "first", "before"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row for each block of a tree: ``at``, ``of``, its ``hash``, and its nodes nested in ``node``."""
    level = (nodes.withColumn("block", F.floor(F.col("at") / BLOCK)).repartition("tree", "block")
             .select("tree", "block", "of", "at", F.struct("at", "hash", "row").alias("node")))
    for digit in range(DIGITS):
        above = F.floor(F.col("at") / ARITY)
        runs = level.groupBy("tree", "block", "of", above.alias("above")).agg(F.array_sort(F.collect_list("node")).alias("below"))
        # A tree whose nodes have become one is done; the levels that are left hand it on.
        joined = F.when(F.col("of") > ARITY ** digit, _parent(F.col("below.hash"))).otherwise(F.col("below")[0]["hash"])
        level = runs.select("tree", "block", "of", F.col("above").alias("at"),
                            F.struct(F.col("above").alias("at"), joined.alias("hash"), "below").alias("node"))
    return level.select("tree", "at", "of", "node.hash", "node")


def _leaves(node: Column, of: Column, above: Column, level: int) -> Column:
    """Each leaf below ``node`` as a struct of its ``row`` and its ``proof``, from the lowest level to the highest."""
    if level == 0:
        return F.array(F.struct(node["row"].alias("row"), above.alias("proof")))
    below = node["below"]

    def step(child: Column, i: Column) -> Column:
        others = F.filter(below["hash"], lambda _, k: k != i)
        own = F.array(F.struct(i.cast("int").alias("place"), others.alias("others")))
        return _leaves(child, of, F.when(of > ARITY ** (level - 1), F.concat(own, above)).otherwise(above), level - 1)

    return F.flatten(F.transform(below, step))


def _proved(nodes: DataFrame) -> DataFrame:
    """``tree``, ``row``, ``root`` and ``proof`` of ranked nodes."""
    blocks = _blocks(nodes).checkpoint()
    if blocks.where(F.col("of") > BLOCK).isEmpty():
        found = blocks.withColumn("root", F.col("hash")).withColumn("upper", F.array().cast(PROOF))
    else:
        tops = _proved(blocks.select("tree", "at", F.ceil(F.col("of") / BLOCK).alias("of"), "hash", F.col("at").alias("row")))
        tops = tops.select(F.col("tree").alias("top_tree"), F.col("row").alias("top_at"), "root", F.col("proof").alias("upper"))
        found = blocks.join(tops, F.col("tree").eqNullSafe(F.col("top_tree")) & (F.col("at") == F.col("top_at")))
    return (found.select("tree", "root", F.explode(_leaves(F.col("node"), F.col("of"), F.col("upper"), DIGITS)).alias("leaf"))
            .select("tree", "leaf.row", "root", "leaf.proof"))


def with_proofs(rows: DataFrame, leaf: Column, group: str, order: str) -> DataFrame:
    """The tree over ``rows``: ``row`` (a struct), ``leaf``, ``subroot`` of its group, ``root`` and ``proof``.

    ``leaf`` is the hash of a row, ``group`` the column whose values have a
    subtree each; its rows follow ``order``, then ``leaf``. Groups follow
    their values, null first. ``proof`` lists, from the leaf up, the nodes
    beside it (``others``) and its ``place`` among them. Repeated rows are
    leaves of their own; an empty table has no root and gives no rows.

    Every column of ``rows`` travels along: pass only what is needed.
    """
    shared_root(rows.sparkSession)
    nodes = rows.select(F.col(f"`{group}`").alias("tree"), leaf.alias("hash"), F.col(f"`{order}`").alias("key"), F.struct("*").alias("row"))
    nodes = nodes.select("tree", "hash", "key", F.struct("row", "hash").alias("row")).checkpoint()
    groups = _proved(ranked(nodes, ["key", "hash"]).drop("key")).checkpoint()
    roots = groups.groupBy("tree").agg(F.first("root").alias("hash"))
    named = roots.select(F.lit(0).alias("tree"), "hash", F.struct(F.col("tree").alias("name")).alias("row"), F.col("tree").alias("key"))
    tops = _proved(ranked(named, ["key"]).drop("key")).select(
        F.col("row.name").alias("name"), F.col("root").alias("top"), F.col("proof").alias("upper"))
    return groups.join(tops, F.col("tree").eqNullSafe(F.col("name"))).select(
        "row.row", F.col("row.hash").alias("leaf"), F.col("root").alias("subroot"), F.col("top").alias("root"),
        F.concat("proof", "upper").alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to: the true one only if the row is unchanged."""
    def up(node: Column, step: Column) -> Column:
        others, place = step["others"], step["place"]
        return _parent(F.concat(F.slice(others, F.lit(1), place), F.array(node), F.slice(others, place + 1, F.size(others))))

    return F.aggregate(proof, leaf, up)
