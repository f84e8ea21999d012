"""Documents whose word shingles are almost the same: an exact Jaccard join that treats small and large sets differently.

Two sets that are similar enough have a certain number of shingles in common.
Small sets list all their subsets of that size: sets that share one are
linked, without a further look. The subsets become too many as sets grow, so
large sets are looked up in inverted lists of their rarest shingles instead,
and candidates found there are compared. The size from which on that is
cheaper is the boundary.

Equal sets are one class from the start. All members of a short list meet. A
long one mostly holds edited copies of one text, which have nearly everything
in common. So its members are described by what sets them apart from the
list's middle, the shingles that most of them have. Those close enough to it
are linked without a look at each other; the rest can only be linked if their
differences overlap, and is looked up in finer lists of those.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stride.llm.batches import bound_batches
from stride.llm.simhash import connected
from stride.session import shared_root

#: Shingles are counted by the last bits of their hashes, so the counts fit in 8 MB at any size of the corpus.
COUNTED = (1 << 22) - 1

#: Documents of one batch that must share a shingle for it to count as common there.
COMMON = 4

#: Pairs for each member of a list up to which all its members meet; longer lists are split. Splitting moves whole sets,
#: so it takes as many more pairs as the sets have more than ``USUAL`` shingles.
FEW_PAIRS, USUAL = 64, 128

#: Members of a list whose sets tell its middle.
FIRST = 9

#: How often lists are split before all members meet in those that are still long.
SPLITS = 3

#: Bits of the smallest and of the largest sketch.
NARROW, WIDE = 256, 1 << 14

#: Most rows, of 64 bits each, in the table of wanted texts that every executor gets. It stays small at any size of the corpus;
#: from some ten million wanted texts on, more and more others pass it too.
MARK_ROWS = 1 << 18


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    A to Z are lower-cased; words are runs of anything but ASCII white
    space. Fewer words are one shingle, none give an empty set.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    length = min(words, len(found))
    mixed = np.full(len(found) - length + 1, length, np.uint64)
    for k in range(length):
        mixed = _mix(mixed + hashes[k:len(found) - length + 1 + k])
    return np.unique(mixed)


def common_count(a: int, b: int, percent: int) -> int:
    """Shingles that sets of ``a`` and ``b`` must have in common to be linked."""
    return -(-percent * (a + b) // (100 + percent))


def partners(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """The sizes (smaller, larger) of pairs that a set of ``size`` can be linked in."""
    yield from ((other, size) for other in range(-(-percent * size // 100), size + 1))
    yield from ((size, other) for other in range(size + 1, 100 * size // percent + 1))


def scanned(size: int, percent: int) -> int:
    """Shingles of a set that are looked up: whoever shares enough with it has one of them."""
    return size - -(-percent * size // 100) + 1


def size_boundary(percent: int) -> int:
    """The first size at which a set has more subsets to list than shingles to look up and compare."""
    size = 1
    while sum(comb(size, common_count(a, b, percent)) for a, b in partners(size, percent)) <= scanned(size, percent) + 2 * size:
        size += 1
    return size


def sketch(shingles: np.ndarray) -> bytes:
    """For each bit, whether an odd number of shingles falls on it.

    Two sketches differ in at most as many bits as the sets in shingles, so
    they tell pairs apart that can't be linked.
    """
    bits = min(WIDE, max(NARROW, 1 << (len(shingles) - 1).bit_length())) if len(shingles) else NARROW
    odd = np.bincount((_mix(shingles) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def differing_bits(one: bytes, other: bytes) -> int:
    """Bits in which two sketches differ; the wider one is folded first."""
    a, b = sorted((np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    while len(b) > len(a):
        b = b[:len(b) // 2] ^ b[len(b) // 2:]
    return int(np.bitwise_count(a ^ b).sum())


def _described(docs: DataFrame, words: int) -> DataFrame:
    """Each document's set: ``n_shingles``, ``owner`` (a hash of the whole set), ``sketch``, and in some rows ``common`` shingles."""
    @F.pandas_udf("n_shingles long, owner long, sketch binary, common array<int>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(t, words) for t in texts]
        owners = [xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets]
        distinct = list(dict(zip(owners, sets)).values())
        counts = np.bincount((np.concatenate(distinct) & np.uint64(COUNTED)).astype(np.int64)) if distinct else np.empty(0)
        common = [np.flatnonzero(counts >= COMMON).astype(np.int32), *[None] * (len(sets) - 1)]
        return pd.DataFrame({"n_shingles": [len(s) for s in sets], "owner": np.array(owners, np.uint64).view(np.int64),
                             "sketch": [sketch(s) for s in sets], "common": common[:len(sets)]})

    return (docs.select("doc_id", F.xxhash64("text").alias("text_key"), describe("text").alias("set"))
            .select("doc_id", "text_key", "set.*"))


def _how_common(described: DataFrame) -> np.ndarray:
    """For each number that ``COUNTED`` leaves of a hash, in how many batches such a shingle was common."""
    found = described.select(F.explode("common").alias("shingle")).groupBy("shingle").count().toPandas()
    counts = np.zeros(COUNTED + 1, np.uint16)
    counts[found["shingle"].to_numpy(int)] = np.minimum(found["count"], 65535)
    return counts


def rarest(shingles: np.ndarray, common: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` shingles in an order that is the same for all sets: rare ones first, then by hash."""
    times = common[(shingles & np.uint64(COUNTED)).astype(np.int64)]
    rare = shingles[times == 0]
    return rare[:count] if len(rare) >= count else shingles[np.lexsort((shingles, times))[:count]]


def middle(sets: list[np.ndarray]) -> np.ndarray:
    """The shingles that more than half of the sets have, sorted."""
    found, counts = np.unique(np.concatenate(sets), return_counts=True)
    return found[2 * counts > len(sets)]


def differences(own: np.ndarray, centre: np.ndarray, common: np.ndarray, percent: int) -> tuple[int, int, int, np.ndarray]:
    """How a set differs from the middle of its list: ``size``, ``excess``, ``leading`` and the differences to look up.

    Two sets are linked if they differ in at most ``(100 - percent) / (100 +
    percent)`` of their sizes' sum. Each one's ``excess`` is what its distance
    to the middle has beyond its own share of that, times ``100 + percent``.
    Linked sets have at least half of their excesses' sum in common among
    their differences; if that is not above zero, they are linked for certain.
    Of two such sets the one with less excess has a common difference among
    its first ``leading`` ones, the other one among those returned.
    """
    added, lost = np.setdiff1d(own, centre, assume_unique=True), np.setdiff1d(centre, own, assume_unique=True)
    size, whole, share = len(added) + len(lost), 100 + percent, 100 - percent
    excess = whole * size - share * len(own)
    largest = share * (100 * len(own) // percent)
    least = max(-largest, excess - 2 * largest)      # of a set that this one can be linked with
    leading, count = (size + 1 - max(1, -(-(excess + other) // (2 * whole))) for other in (excess, least))
    return size, excess, leading, np.concatenate((rarest(added, common, count), lost))[:count]


def subset_keys(shingles: np.ndarray, smaller: int, larger: int, percent: int) -> np.ndarray:
    """A hash of each subset that would link sets of these sizes: the sum of its shingles, without those left out."""
    left_out = len(shingles) - common_count(smaller, larger, percent)
    mixed = _mix(shingles)
    chosen = np.array(list(combinations(range(len(shingles)), left_out)), np.int64)
    return _mix(mixed.sum(dtype=np.uint64) - mixed[chosen].sum(axis=1, dtype=np.uint64) + np.uint64(smaller << 32 | larger))


def _entries(docs: DataFrame, common: np.ndarray, words: int, percent: int) -> DataFrame:
    """Entries of the lists: ``key``, ``owner``, its ``size``, the shingle's ``place`` in it, and for subsets the ``smaller`` size."""
    boundary = size_boundary(percent)
    low = -(-percent * boundary // 100)

    def listed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for frame in frames:
            rows = [np.empty((0, 5), np.int64)]
            for text in frame["text"]:
                own = shingle_set(text, words)
                owner = xxhash.xxh3_64_intdigest(own.tobytes())
                if not len(own) or owner in seen:
                    continue
                seen.add(owner)
                size = len(own)
                keys = []
                if size < boundary:
                    keys += [(subset_keys(own, a, b, percent), None, a) for a, b in partners(size, percent) if b < boundary]
                if size >= low:
                    found = rarest(own, common, scanned(size, percent))
                    keys.append((found, np.arange(len(found)), 0))
                for key, place, smaller in keys:
                    block = np.zeros((len(key), 5), np.int64)
                    block[:, 0] = key.view(np.int64)
                    block[:, 1] = np.array(owner, np.uint64).view(np.int64)
                    block[:, 2], block[:, 3], block[:, 4] = size, 0 if place is None else place, smaller
                    rows.append(block)
            if len(seen) > 1 << 20:
                seen.clear()      # a set that comes again is only listed twice
            yield pd.DataFrame(np.concatenate(rows), columns=["key", "owner", "size", "place", "smaller"])

    return docs.select("text").mapInPandas(listed, "key long, owner long, size int, place int, smaller int")


def _in_several(entries: DataFrame, column: str) -> DataFrame:
    """Entries of lists in which ``column`` has several values."""
    own = Window.partitionBy("key")
    return (entries.select("*", F.min(column).over(own).alias("low"), F.max(column).over(own).alias("high"))
            .where("low <> high").drop("low", "high"))


def _subset_links(entries: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between sets that share a subset; larger sets are only sure to match one of the smaller size."""
    first = F.min(F.struct("size", "owner")).over(Window.partitionBy("key", "smaller"))
    return (entries.where("smaller > 0").select("owner", "smaller", first.alias("first")).where("first.size = smaller")
            .select(F.col("first.owner").alias("a"), F.col("owner").alias("b")).where("a <> b").distinct())


def _first_lists(entries: DataFrame, percent: int) -> DataFrame:
    """The lists of shingles that several sets are in. Small sets have met by their subsets, so they count as one ``group``."""
    group = F.when(F.col("size") < size_boundary(percent), F.lit(0).cast("long")).otherwise(F.col("owner"))
    return (_in_several(entries.where("smaller = 0").select("key", "owner", "size", "place"), "owner").distinct()
            .select("*", group.alias("group"), (F.col("size").cast("long") * (2 * percent)).alias("excess"), F.lit(True).alias("leads")))


def _open_lists(lists: DataFrame, split: bool, percent: int) -> DataFrame:
    """Lists in which sets are left to link: ``key``, the entry as ``one``, if it ``leads``, and if the list is ``long`` enough to ``split``.

    Members are in several groups. Of two linked sets the one with less
    excess leads: its entry leaves room enough for a set of the same excess.
    """
    own = Window.partitionBy("key")
    leads = F.col("leads") & ((F.col("size") - F.col("place")) * (100 + percent) >= F.col("excess"))
    weight = F.greatest(F.lit(1.0), F.avg("size").over(own) / USUAL)
    long = F.lit(split) & (F.count_if("leads").over(own) > FEW_PAIRS * weight)
    return (_in_several(lists, "group").select("*", leads.alias("first"), F.max(leads).over(own).alias("open"), long.alias("long")).where("open")
            .select("key", F.struct("excess", "owner", "size", "place", "group").alias("one"), F.col("first").alias("leads"), "long"))


def _can_match(percent: int) -> Column:
    """Whether two entries of a list leave room for enough common shingles, or differences, these being the first."""
    room = F.least(F.col("one.size") - F.col("one.place"), F.col("other.size") - F.col("other.place"))
    return room * (2 * (100 + percent)) >= F.col("one.excess") + F.col("other.excess")


def _marked(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``row_key``, a hash, is not ``wanted``.

    Each wanted hash sets one bit of a table of limited size. So texts that
    nobody asks for are dropped where they are read, before they are moved.
    """
    place, bit = F.shiftrightunsigned("row_key", 6).bitwiseAND(F.lit(MARK_ROWS - 1)), F.col("row_key").bitwiseAND(F.lit(63)).cast("int")
    marks = wanted.groupBy(place.alias("place")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("marks"))
    return rows.withColumn("place", place).join(F.broadcast(marks), "place").where(F.getbit("marks", bit) == 1).select(rows.columns)


def _sets(owners: DataFrame, classes: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """The shingles (``set``) of each of the distinct ``owner`` values, from one of its texts."""
    @F.pandas_udf("binary")
    def set_of(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, words).tobytes() for t in texts], dtype=object)

    wanted = owners.join(classes, "owner").select("owner", F.xxhash64("first_id", "first_key").alias("row_key")).checkpoint()
    own = docs.select(F.xxhash64("doc_id", F.xxhash64("text")).alias("row_key"), "text")
    return (_marked(own, wanted).join(wanted, "row_key").dropDuplicates(["row_key"])
            .select("owner", set_of("text").alias("set")).checkpoint())


def _compared(pairs: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``) of sets that are similar enough."""
    @F.pandas_udf("boolean")
    def may_match(a: pd.Series, b: pd.Series, sizes: pd.Series) -> pd.Series:
        apart = np.array([differing_bits(x, y) for x, y in zip(a, b)], np.int64)
        return pd.Series((sizes.to_numpy() - apart) * (100 + percent) >= 2 * percent * sizes.to_numpy())

    @F.pandas_udf("boolean")
    def match(a: pd.Series, b: pd.Series) -> pd.Series:
        told = []
        for one, other in zip(a, b):
            x, y = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            told.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(told, dtype=bool)

    def side(name: str, table: DataFrame, *columns: str) -> DataFrame:
        return table.select(F.col("owner").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in columns])

    likely = (pairs.join(side("a", classes, "n_shingles", "sketch"), "a").join(side("b", classes, "n_shingles", "sketch"), "b")
              .where(may_match("a_sketch", "b_sketch", F.col("a_n_shingles") + F.col("b_n_shingles"))).select("a", "b").checkpoint())
    sets = _sets(likely.select(F.explode(F.array("a", "b")).alias("owner")).distinct(), classes, docs, words)
    return (likely.join(side("b", sets, "set"), "b").join(side("a", sets, "set"), "a")
            .where(match("a_set", "b_set")).select("a", "b").checkpoint())


def _split(members: DataFrame, common: np.ndarray, classes: DataFrame, docs: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """For long lists (``key``, ``owner``): links between members close to the middle, and finer lists in which all others meet."""
    @F.pandas_udf("binary")
    def middle_of(sets: pd.Series) -> pd.Series:
        return pd.Series([middle([np.frombuffer(s, np.uint64) for s in own]).tobytes() for own in sets], dtype=object)

    @F.pandas_udf("size int, excess long, leading int, apart array<long>")
    def described(sets: pd.Series, middles: pd.Series) -> pd.DataFrame:
        rows = [differences(np.frombuffer(s, np.uint64), np.frombuffer(m, np.uint64), common, percent) for s, m in zip(sets, middles)]
        return pd.DataFrame([(*row, apart.view(np.int64)) for *row, apart in rows], columns=["size", "excess", "leading", "apart"])

    sets = _sets(members.select("owner").distinct(), classes, docs, words)
    first = members.withColumn("turn", F.row_number().over(Window.partitionBy("key").orderBy("owner"))).where(F.col("turn") <= FIRST)
    middles = first.join(sets, "owner").groupBy("key").agg(F.collect_list("set").alias("sets")).select("key", middle_of("sets").alias("middle"))
    told = (members.join(sets, "owner").join(middles, "key").select("key", "owner", described("set", "middle").alias("told"))
            .select("key", "owner", "told.*").checkpoint())
    nearest = told.groupBy("key").agg(F.min(F.struct("excess", "owner")).alias("nearest"))
    links = (told.join(nearest, "key").where("excess + nearest.excess <= 0 and owner <> nearest.owner")
             .select(F.col("nearest.owner").alias("a"), F.col("owner").alias("b")).distinct().checkpoint())
    finer = (told.select("key", "owner", "size", "excess", "leading", F.posexplode("apart").alias("place", "shingle"))
             .select(F.xxhash64("key", "shingle").alias("key"), "owner", "size", "place", "excess", (F.col("place") < F.col("leading")).alias("leads")))
    return links, _in_several(finer, "owner").checkpoint()


def _linked(entries: DataFrame, common: np.ndarray, classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Every set that is linked with another one (``node``), and the ``root`` of its group."""
    links = _subset_links(entries).checkpoint()
    lists = _first_lists(entries, percent)
    for splits in range(SPLITS + 1):
        named = _open_lists(lists, splits < SPLITS, percent).checkpoint()
        short = named.where("not long")
        met = (short.where("leads").select("key", "one").join(short.select("key", F.col("one").alias("other")), "key")
               .where("one.group <> other.group and (one.excess, one.owner) < (other.excess, other.owner)").where(_can_match(percent)))
        found = met.select(F.least("one.owner", "other.owner").alias("a"), F.greatest("one.owner", "other.owner").alias("b")).distinct()
        links = links.unionByName(_compared(found, classes, docs, words, percent))
        members = named.where("long").select("key", "one.owner")
        done = members.isEmpty()
        if not done:
            certain, finer = _split(members, common, classes, docs, words, percent)
            links = links.unionByName(certain)
        groups = connected(links)
        if done:
            break
        lists = finer.join(groups, finer["owner"] == groups["node"], "left").select(finer["*"], F.coalesce("root", "owner").alias("group"))
    return groups


def jaccard_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of each document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` it reaches.

    Documents are linked if their sets of ``words``-word shingles have at
    least ``percent`` percent of their union in common. Texts without words,
    and null, have an empty set and stay alone. Repeated rows stay, with the
    same group; rows without ``doc_id`` are grouped, and a group of them alone
    has none. An empty table gives an empty result.
    """
    shared_root(docs.sparkSession)
    bound_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    described = _described(docs, words).checkpoint()
    classes = described.where("n_shingles > 0").groupBy("owner", "n_shingles").agg(
        F.min("sketch").alias("sketch"), F.min("doc_id").alias("first_id"),
        F.coalesce(F.min_by("text_key", "doc_id"), F.min("text_key")).alias("first_key")).checkpoint()
    common = _how_common(described)
    entries = _entries(docs, common, words, percent).checkpoint()
    groups = _linked(entries, common, classes, docs, words, percent)
    named = classes.join(groups, classes["owner"] == groups["node"], "left").select(
        "owner", "first_id", F.coalesce("root", "owner").alias("root"))
    firsts = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    ids = named.join(firsts, "root").select("owner", "component_id")
    return (described.join(ids, "owner", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))
