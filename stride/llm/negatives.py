"""Hard negatives for embedding models: rows of another label that score almost as high as an anchor's positives.

Scores are inner products of whole-number vectors, so they are exact. Each
vector is cut into segments, of which the mean and the deviation are kept. The
inner product of two segments is the product of their means plus or minus at
most the product of their deviations, times their length. Rows whose bounds
can't bring them into a list are dropped, first by one segment, then by four,
then by sixteen; only the rest is scored.

Anchors are worked off in blocks of bounded size. Each block goes to all rows
where they are, and every task returns its best candidates alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stride.llm.batches import bound_batches
from stride.session import new_work_dir

#: Segments of a vector at each step of the filter.
SEGMENTS = (1, 4, 16)

#: Components of the anchors in one block: 16 MB.
BLOCK = 1 << 21

LONGEST = np.iinfo(np.int64).max


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (``floor(scale * x)`` of each component) of the rows that have all of them."""
    x = F.transform("embedding", lambda c: c.cast("double"))
    usable = F.forall(x, lambda c: F.coalesce(F.abs(scale * c) < float("inf"), F.lit(False)))
    # Doubles from 2 ** 53 on are whole, and may be beyond what floor returns.
    floors = F.transform(x, lambda c: F.when(F.abs(scale * c) < 2.0 ** 53, F.floor(scale * c).cast("double")).otherwise(scale * c))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable)
            .select("vec_id", "label", floors.alias("vector")))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` components; shorter ones end in zeros."""
    sizes = np.fromiter(map(len, vectors), np.int64, len(vectors))
    out = np.zeros((len(vectors), width))
    if len(vectors):
        out[np.arange(width) < sizes[:, None]] = np.concatenate(list(vectors))
    return out


def summaries(vectors: np.ndarray) -> list[np.ndarray]:
    """For each of ``SEGMENTS``: the segments' means and deviations, times the root of the segment's length.

    The first half of the columns are means, the second half deviations, so
    one product gives the middle of the bounds and another half their width.
    """
    found = []
    for count in SEGMENTS:
        length = -(-vectors.shape[1] // count)
        parts = np.pad(vectors, ((0, 0), (0, count * length - vectors.shape[1]))).reshape(len(vectors), count, length)
        mean, deviation = parts.mean(axis=2), parts.std(axis=2)
        found.append(np.concatenate((mean, deviation), axis=1) * np.sqrt(length))
    return found


def bounds(one: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible score of a vector with others, from summaries of the same number of segments."""
    half = len(one) // 2
    middle, width = others[:, :half] @ one[:half], others[:, half:] @ one[half:]
    width += 1e-9 * (width + np.abs(others[:, :half]) @ np.abs(one[:half])) + 1e-6      # more than rounding can amount to
    return middle - width, middle + width


def scores(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact inner products as 64-bit numbers; beyond those, the largest or smallest one."""
    most = float((np.abs(others) @ np.abs(one)).max(initial=0))
    if most < 2 ** 53:
        return (others @ one).astype(np.int64)
    exact = [sum(int(a) * int(b) for a, b in zip(one, other)) for other in others]
    return np.array([min(max(s, -LONGEST), LONGEST) for s in exact], np.int64)


class Best:
    """The first ``count`` candidates of one list: higher scores first, then smaller ids; each counts once."""

    def __init__(self, count: int, least: int, most: int) -> None:
        self.count, self.least, self.most = count, least, most
        self.found = np.empty((0, 2), np.int64)       # score, id

    def add(self, found: np.ndarray, ids: np.ndarray) -> None:
        fits = (found >= self.least) & (found <= self.most)
        if fits.any():
            both = np.concatenate((self.found, np.stack((found[fits], ids[fits]), axis=1)))
            both = both[np.lexsort((both[:, 1], -both[:, 0]))]
            self.found = both[np.append(True, (both[1:] != both[:-1]).any(axis=1))][:self.count]
            if len(self.found) == self.count:
                self.least = max(self.least, int(self.found[-1, 0]))


def _search(rows: DataFrame, lists: pd.DataFrame, width: int, same_label: bool, count: int) -> DataFrame:
    """The first ``count`` rows for each of ``lists``: ``list``, ``vec_id`` and ``score``.

    A list has an anchor (``vec_id``, ``label``, ``vector``) and the ``least``
    and ``most`` score that it takes. Lists of one anchor stand together.
    """
    anchor = lists["anchor"].to_numpy()
    starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])) if len(lists) else np.empty(0, int)
    heads = lists.iloc[starts]
    vectors, labels, own_ids = matrix(heads["vector"], width), heads["label"].to_numpy(), heads["vec_id"].to_numpy()
    known, numbers = summaries(vectors), lists["list"].to_numpy()
    limits = lists[["least", "most"]].to_numpy(object)
    ends = np.append(starts[1:], len(lists))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [Best(count, int(least), int(most)) for least, most in limits]
        for frame in frames:
            ids, marks, batch = frame["vec_id"].to_numpy(), frame["label"].to_numpy(), matrix(frame["vector"], width)
            summed = summaries(batch)
            for i, (start, end) in enumerate(zip(starts, ends)):
                own = best[start:end]
                left = np.flatnonzero((marks == labels[i]) & (ids != own_ids[i]) if same_label else marks != labels[i])
                for level, summary in zip(known, summed):
                    low, high = bounds(level[i], summary[left])
                    left = left[(high >= min(b.least for b in own)) & (low <= max(b.most for b in own))]
                if len(left):
                    found = scores(vectors[i], batch[left])
                    for b in own:
                        b.add(found, ids[left])
        for number, b in zip(numbers, best):
            if len(b.found):
                yield pd.DataFrame({"list": number, "vec_id": b.found[:, 1], "score": b.found[:, 0]})

    found = rows.mapInPandas(search, "list long, vec_id long, score long").distinct()
    order = Window.partitionBy("list").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score lower by a margin.

    An anchor is a row of ``rows`` (``vec_id``, ``label``, ``embedding``) for
    which ``is_anchor`` holds. Its positives are the ``positives`` other rows
    of its label with the highest scores; negatives have another label and
    between ``least`` and ``most`` percent of the positive's score. Ties go
    to the smaller ``vec_id``. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows that lack an id, a label or a finite component take no part, rows
    repeated in all three count once, and short vectors count as if zeros
    followed. Without negatives in the range a positive gives no row.
    """
    spark = rows.sparkSession
    bound_batches(spark)
    work = new_work_dir(spark, "negatives")
    whole = whole_vectors(rows, scale)
    anchors = whole_vectors(rows.where(is_anchor), scale).distinct()
    width = whole.agg(F.max(F.size("vector"))).first()[0] or 1
    blocks = max(1, -(-anchors.count() * width // BLOCK))
    for number in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)) == number).toPandas()
        block = block.assign(anchor=np.arange(len(block)), list=np.arange(len(block)), least=-LONGEST, most=LONGEST)
        found = _search(whole, block, width, True, positives).toPandas()
        # Whole percents: 100 * negative between least * positive and most * positive.
        ranges = [(-(-least * s // 100), most * s // 100) for s in map(int, found["score"])]
        lists = block.iloc[found["list"]].reset_index(drop=True).assign(
            positive_id=found["vec_id"], positive_score=found["score"],
            least=[a for a, _ in ranges], most=[b for _, b in ranges]).sort_values("anchor", ignore_index=True)
        lists["list"] = np.arange(len(lists))
        told = spark.createDataFrame(
            lists[["list", "vec_id", "positive_id", "positive_score"]].astype("int64"),
            "list long, anchor_id long, positive_id long, positive_score long")
        _search(whole, lists, width, False, negatives).join(told, "list").select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")).write.parquet(f"{work}/block={number}")
    return spark.read.parquet(work).drop("block")
