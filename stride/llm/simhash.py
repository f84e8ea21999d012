"""Near-duplicates by SimHash: 64-bit fingerprints within a few bits of each other.

Fingerprints that differ in at most ``distance`` bits are found by pigeonring
filtering. The bits are cut into ``distance + 1`` segments on a ring. Somewhere
on it starts a chain whose first segment agrees, whose first two segments
differ in at most ``floor(2 * distance / segments)`` bits, and so on: each
prefix stays within its share of the distance. The first two steps become
join keys, so only fingerprints that agree there ever meet; where too many do,
the third step splits them further. The rest of the chain prunes them before
the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stride.llm.batches import bound_batches
from stride.session import shared_root

SEED = 42

#: Fingerprints that one task compares with each other at once; fuller buckets are dealt over several tasks.
BUCKET = 4096

#: Fingerprints of a bucket up to which all its pairs are compared in one go with those of other buckets.
FEW = 64


def simhash(text: str | None, words: int) -> int:
    """The 64-bit SimHash of a text's shingles, as a signed number.

    A to Z are lower-cased; words are runs of anything but ASCII white
    space. Shingles count as often as they occur; a text of fewer words is
    one shingle, and one without words, or null, has fingerprint 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(islice(found, k, None) for k in range(min(words, len(found))))))
    ones, count = np.zeros(64, np.int64), 0
    while digests := b"".join(map(xxhash.xxh64_digest, islice(shingles, 1 << 14), repeat(SEED))):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
        count += len(bits)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprint(text: Column, words: int) -> Column:
    """The SimHash of a text column."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return hashed(text)


def _segments(distance: int) -> list[tuple[int, int]]:
    """Lowest bit and width of each of ``distance + 1`` segments."""
    count = distance + 1
    edges = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def chain_keys(fingerprint: Column, distance: int) -> Column:
    """Keys of which two fingerprints within ``distance`` bits share at least one.

    A key is a segment together with a part of the next one. Two segments
    that may differ in ``t`` bits are cut into ``t + 1`` parts, one of which
    then agrees.
    """
    segments = _segments(distance)
    count = len(segments)
    parts = 2 * distance // count + 1
    keys = []
    for i, (low, width) in enumerate(segments):
        head = F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << width) - 1))
        after, room = segments[(i + 1) % count]
        if count == 1:
            return F.array(fingerprint)
        for p in range(parts):
            a, b = room * p // parts, room * (p + 1) // parts
            tail = F.shiftrightunsigned(fingerprint, after + a).bitwiseAND(F.lit((1 << (b - a)) - 1))
            keys.append((F.shiftleft(head, 32).bitwiseOR(F.shiftleft(tail, 8))).bitwiseOR(F.lit(i * parts + p).cast("long")))
    return F.array(*keys)


def finer_keys(fingerprint: Column, key: Column, distance: int) -> Column:
    """Keys that split the bucket of a chain key by the chain's third segment.

    Three segments may differ in ``t`` bits together, so one of ``t + 1`` parts
    of the third agrees. Needs three segments, so a distance of two or more.
    """
    segments = _segments(distance)
    count = len(segments)
    starts, parts = 2 * distance // count + 1, 3 * distance // count + 1
    each = []
    for i in range(count):
        low, width = segments[(i + 2) % count]
        cuts = [width * p // parts for p in range(parts + 1)]
        each.append(F.array(*[F.shiftleft(F.shiftrightunsigned(fingerprint, low + a).bitwiseAND(F.lit((1 << (b - a)) - 1)), 8)
                              .bitwiseOR(F.lit(p).cast("long")) for p, (a, b) in enumerate(zip(cuts, cuts[1:]))]))
    start = F.floor(key.bitwiseAND(F.lit(255)) / starts).cast("int")
    return F.transform(F.get(F.array(*each), start), lambda part: F.xxhash64(key, part))


def _full_buckets(keyed: DataFrame) -> DataFrame:
    """Keys with more fingerprints than a task compares at once, and the ``parts`` to deal them over."""
    return (keyed.groupBy("key").count().where(F.col("count") > BUCKET)
            .select("key", F.ceil(F.col("count") * 2 / BUCKET).cast("int").alias("parts")).checkpoint())


def near(one: np.uint64 | np.ndarray, others: np.ndarray, distance: int) -> np.ndarray:
    """Which of ``others`` pass the chain test and then differ from ``one`` (or its counterpart there) in at most ``distance`` bits."""
    apart = others ^ one
    segments = _segments(distance)
    count = len(segments)
    each = [np.bitwise_count((apart >> np.uint64(low)) & np.uint64((1 << width) - 1)) for low, width in segments]
    able = np.zeros(len(others), bool)
    for i in range(count):
        chain, run = np.ones(len(others), bool), np.zeros(len(others), np.uint8)
        for length in range(1, count + 1):
            run = run + each[(i + length - 1) % count]
            chain &= run <= length * distance // count
        able |= chain
    able[able] = np.bitwise_count(apart[able]) <= distance
    return able


def spanning_links(values: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that join the same fingerprints as all pairs within ``distance`` do, at most one for each.

    Every fingerprint is compared only with those that nothing has reached
    yet, so a dense group costs little more than its size.
    """
    left = values
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            hit = near(one, left, distance)
            if hit.any():
                found = left[hit]
                left = left[~hit]
                reached.extend(found)
                yield from ((int(one), int(x)) for x in found)


def bucket_links(buckets: np.ndarray, values: np.ndarray, distance: int) -> np.ndarray:
    """Links (two columns) that join the fingerprints of each bucket as all near pairs in it do; rows are sorted by bucket.

    Most buckets hold a few fingerprints that are not alike. So each row of a
    small bucket is compared with the next one, then with the one after that,
    for all buckets at once. Only those with several near pairs, and large
    ones, are then looked at one by one.
    """
    _, starts, sizes = np.unique(buckets, return_index=True, return_counts=True)
    own = np.repeat(np.arange(len(starts)), sizes)
    ends = (starts + sizes)[own]
    rows = np.flatnonzero(sizes[own] <= FEW)
    found, apart = [np.empty((0, 2), np.int64)], 1
    while len(rows := rows[rows + apart < ends[rows]]):
        close = rows[near(values[rows], values[rows + apart], distance)]
        found.append(np.stack((close, close + apart), axis=1))
        apart += 1
    pairs = np.concatenate(found)
    count = np.bincount(own[pairs[:, 0]], minlength=len(starts))
    links = [values[pairs[count[own[pairs[:, 0]]] == 1]]]
    for bucket in np.flatnonzero((count > 1) | (sizes > FEW)):
        at = starts[bucket]
        links.append(np.array(list(spanning_links(np.unique(values[at:at + sizes[bucket]]), distance)), np.uint64).reshape(-1, 2))
    return np.concatenate(links)


def linked_fingerprints(classes: DataFrame, distance: int) -> DataFrame:
    """Pairs (``a``, ``b``) of the distinct ``fingerprint`` values that connect all those within ``distance`` bits."""
    shared_root(classes.sparkSession)
    keyed = classes.select("fingerprint", F.explode(chain_keys(F.col("fingerprint"), distance)).alias("key"))
    full = _full_buckets(keyed)
    if distance > 1 and not full.isEmpty():
        key = F.col("key")
        keys = F.when(F.col("parts").isNull(), F.array(key)).otherwise(finer_keys(F.col("fingerprint"), key, distance))
        keyed = keyed.join(full, "key", "left").select("fingerprint", F.explode(keys).alias("key"))
        full = _full_buckets(keyed)
    dealt = (keyed.join(full, "key", "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")))
    # A full bucket's parts meet two by two, each pair of parts in a task of its own.
    met = dealt.select("key", "fingerprint", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda o: F.struct(F.least("own", o).alias("p"), F.greatest("own", o).alias("q")))).alias("pair"))
    spread = (met.select(F.xxhash64("key", "pair.p", "pair.q").alias("bucket"), "fingerprint")
              .repartition("bucket").sortWithinPartitions("bucket"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = np.empty((0, 2), np.int64)
        for frame in frames:
            rows = np.concatenate((rest, frame[["bucket", "fingerprint"]].to_numpy(np.int64)))
            cut = int(np.searchsorted(rows[:, 0], rows[-1, 0])) if len(rows) else 0
            rest = rows[cut:]
            yield links(rows[:cut])
        yield links(rest)

    def links(rows: np.ndarray) -> pd.DataFrame:
        both = bucket_links(rows[:, 0], np.ascontiguousarray(rows[:, 1]).view(np.uint64), distance).view(np.int64)
        return pd.DataFrame({"a": both[:, 0], "b": both[:, 1]})

    return spread.mapInPandas(compare, "a long, b long").where("a <> b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """The smallest value that each linked one reaches: (``node``, ``root``).

    ``links`` are pairs (``a``, ``b``) with a below b in the order wanted.
    In each round every node hands its smallest neighbour to the others
    (alternately to larger and to smaller ones), until nothing changes; the
    links of a round are written to the checkpoint folder.
    """
    shared_root(links.sparkSession)

    def state(edges: DataFrame) -> tuple:
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b")
        least = large.groupBy("b").agg(F.min("a").alias("m"))
        small = (large.join(least, "b").select(F.col("m").alias("a"), F.explode(F.array("a", "b")).alias("b"))
                 .where("a <> b").distinct())
        edges = small.checkpoint()
        now = state(edges)
        if now == before:
            break
        before = now
    return edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))


def _grouped(docs: DataFrame, words: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """Each row's ``doc_id``, ``text_key`` and ``fingerprint``, and for each fingerprint its group's first document.

    A group's first document has the smallest ``doc_id``, or none if no row
    of the group has one. Ids may be null or repeated, so ``text_key`` (a
    hash of the text) tells with the id which text is meant.
    """
    shared_root(docs.sparkSession)
    bound_batches(docs.sparkSession)

    def first(doc_id: str, key: str) -> tuple[Column, Column]:
        return F.min(doc_id).alias("first_id"), F.coalesce(F.min_by(key, doc_id), F.min(key)).alias("first_key")

    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                         fingerprint(F.col("text"), words).alias("fingerprint")).checkpoint()
    classes = hashed.groupBy("fingerprint").agg(*first("doc_id", "text_key")).checkpoint()
    roots = connected(linked_fingerprints(classes.select("fingerprint"), distance))
    # Components are named by fingerprint first; their smallest document names them in the result.
    named = classes.join(roots, classes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", "first_key", F.coalesce("root", "fingerprint").alias("root"))
    firsts = named.groupBy("root").agg(*first("first_id", "first_key"))
    return hashed, named.select("fingerprint", "root").join(firsts, "root")


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """The group of each document: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` it reaches.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits, empty and null texts like any other. Repeated rows stay, with the
    same group; an empty table gives an empty result. Rows without
    ``doc_id`` are grouped, and a group of them alone has none.
    """
    hashed, groups = _grouped(docs, words, distance)
    return hashed.join(groups, "fingerprint").select("doc_id", "fingerprint", F.col("first_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``, once if its row is repeated.

    Different texts of one ``doc_id``, or of none, each stay if they are in groups of their own.
    """
    kept = _grouped(docs, words, distance)[1].select("first_id", "first_key").distinct()
    keyed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_key"))
    return (keyed.join(kept, F.col("own_id").eqNullSafe(F.col("first_id")) & (F.col("own_key") == F.col("first_key")), "left_semi")
            .dropDuplicates(["own_id", "own_key"]).select("doc.*"))
