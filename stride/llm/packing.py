"""Packing documents into training sequences, next to documents about the same things.

Documents are tokenized once. What fills whole sequences is cut off at once;
the rest of each document is packed with others. The rests are dealt over
shards by the terms that count most for them, so that related ones meet, and
each shard has a BM25 index of its own. Every rest in turn seeds a
sequence and the index returns the unused rests that share its rarest terms,
which fill the sequence; the last one is cut to fit, and its remainder stays
in the index.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stride.llm.batches import bound_batches
from stride.session import shared_root

#: The split of texts before byte-pair merges that the vocabulary was made with, for texts cut at ``_LAST_SPACE``.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""

#: Rests of documents in one shard, on average.
SHARD = 4096

#: Terms of a rest that decide on its shard.
LEADING = 4

#: Ranges of the second term's place that a shard key tells apart, so that there are about four million keys at most.
SECOND = 64

#: Neighbours returned at a time.
NEIGHBOURS = 16

#: Terms that more than one in so many rests of a shard have are kept as full rows of the index, which add up faster.
FREQUENT = 16

#: Share of the rests in an index that is still unused when the others are taken out of it.
KEPT = 0.8

#: BM25: how soon repeats of a term stop counting, and how much length counts.
K1, B = 1.2, 0.75

#: Unicode's white space; Python's own class has four more characters.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: White space before the last character of its run. That one belongs to what follows, so the text is cut between them,
#: and the pattern needs no look-ahead, which would take a third more time.
_LAST_SPACE = re.compile(f"[{_SPACE}](?=[{_SPACE}][^{_SPACE}])")

#: Found much faster, and in every text that has to be cut.
_TWO_SPACES = re.compile(r"\s\s")


def read_byte_pairs(path: str) -> dict:
    """What a byte-level tokenizer file says: ``ranks`` of byte strings and the ids of ``special`` strings.

    The file spells each byte as one character: printable ones as
    themselves, the others from code point 256 on.
    """
    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    special = {t["content"]: t["id"] for t in told.get("added_tokens", [])}
    ranks = {bytes(spelled[c] for c in piece): i for piece, i in told["model"]["vocab"].items() if piece not in special}
    return {"ranks": ranks, "special": special}


class Tokens:
    """Turns texts into ids (unsigned 16-bit)."""

    def __init__(self, vocabulary: dict) -> None:
        from tiktoken import Encoding

        self.encoding = Encoding("byte pairs", pat_str=PATTERN, mergeable_ranks=vocabulary["ranks"], special_tokens={})
        self.special = vocabulary["special"]
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def encode(self, text: str) -> array:
        """The text's ids; strings of special tokens are those tokens."""
        ids = array("H")
        for part in self.marks.split(text) if self.marks else [text]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            start = 0
            for space in _LAST_SPACE.finditer(part) if _TWO_SPACES.search(part) else ():
                ids += array("H", self.encoding.encode_ordinary(part[start:space.end()]))
                start = space.end()
            ids += array("H", self.encoding.encode_ordinary(part[start:]))
        return ids


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit numbers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def cut_documents(docs: DataFrame, vocabulary: dict, length: int, end: int) -> DataFrame:
    """Each document's ids with ``end`` after them: whole sequences (without their ids), and the rest with its ids."""
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = Tokens(vocabulary)
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = tokens.encode(text or "")
                ids.append(end)
                ids = np.frombuffer(ids, np.uint16)
                for at in range(0, len(ids), length):
                    own = ids[at:at + length]
                    whole = len(own) == length
                    rows.append((doc_id, at, len(own), checksum(own) if whole else 0, len(ids), None if whole else own.tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    # Ids travel as strings: pandas would turn a column with nulls into floats.
    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        cut, "doc_id string, start long, length long, ids_crc32 long, doc_tokens long, ids binary")


def terms_of(rests: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of each rest, all in one: its number, the term, and how often it has it."""
    numbers = np.repeat(np.arange(len(rests), dtype=np.uint64) << np.uint64(16), [len(r) for r in rests])
    held, times = np.unique(numbers | np.concatenate(rests), return_counts=True)
    return (held >> np.uint64(16)).astype(np.int64), (held & np.uint64(0xFFFF)).astype(np.int64), times


def term_weights(rests: DataFrame) -> np.ndarray:
    """BM25's weight of each id, from the number of all rests that have it; 0 if only one has, which then shares it with none."""
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(1 << 16, np.int64)
        for frame in frames:
            if len(frame):
                seen += np.bincount(terms_of([np.frombuffer(i, np.uint16) for i in frame["ids"]])[1], minlength=len(seen))
        terms = np.flatnonzero(seen)
        yield pd.DataFrame({"term": terms, "docs": seen[terms]})

    found = rests.select("ids").mapInPandas(counted, "term int, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toPandas()
    docs = np.zeros(1 << 16)
    docs[found["term"].to_numpy(int)] = found["docs"]
    total = rests.count()
    return np.where(docs > 1, np.log1p((total - docs + 0.5) / (docs + 0.5)), 0).astype(np.float32)


def leading_terms(ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The ``LEADING`` terms that count most for a rest, the first first; repeated if it has fewer."""
    own, times = np.unique(ids, return_counts=True)
    return np.resize(own[np.argsort(-weights[own] * times / (times + K1), kind="stable")[:LEADING]], LEADING)


def _leading(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint16).reshape(-1, LEADING).astype(np.int64)


def linked_terms(rests: DataFrame, weights: np.ndarray) -> np.ndarray:
    """For each term the more common one that it leads most rests with, or itself: a forest of terms about the same things."""
    def paired(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            a, b = (_leading(frame["leading"])[:, i].ravel() for i in np.triu_indices(LEADING, 1))
            rarer = (weights[a] > weights[b]) | ((weights[a] == weights[b]) & (a > b))
            pairs, rows = np.unique((np.where(rarer, a, b) << 16 | np.where(rarer, b, a))[a != b], return_counts=True)
            yield pd.DataFrame({"term": pairs >> 16, "other": pairs & 0xFFFF, "rests": rows})

    found = (rests.select("leading").mapInPandas(paired, "term int, other int, rests long")
             .groupBy("term", "other").agg(F.sum("rests").alias("rests")).where("rests > 1")
             .groupBy("term").agg(F.max(F.struct("rests", "other")).alias("most")).select("term", "most.other").toPandas())
    linked = np.arange(1 << 16)
    linked[found["term"].to_numpy(int)] = found["other"]
    return linked


def places_in_forest(linked: np.ndarray) -> np.ndarray:
    """The place of each term when every term is followed by those linked to it, depth first."""
    below = [[] for _ in linked]
    for term, other in enumerate(linked):
        if term != other:
            below[other].append(term)
    places, left = np.zeros(len(linked), np.int64), [t for t, other in enumerate(linked) if t == other]
    for place in range(len(linked)):
        term = left.pop()
        places[term] = place
        left += below[term]
    return places


def shard_keys(leading: np.ndarray, linked: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A number for each row of ``leading`` terms that is near for related rests.

    It is the place of the term that most of the others are linked with,
    then the range that the next such term lies in.
    """
    above, rows = linked[leading], np.arange(len(leading))
    near = ((above[:, :, None] == above[:, None, :]) | (above[:, :, None] == leading[:, None, :])
            | (leading[:, :, None] == above[:, None, :])).sum(axis=2)
    first = near.argmax(axis=1)
    near[rows, first] = -1
    second = near.argmax(axis=1)
    return places[leading[rows, first]] * SECOND + places[leading[rows, second]] * SECOND // len(places)


def with_shard(rests: DataFrame, weights: np.ndarray, shards: int) -> DataFrame:
    """``rests`` with ``shard``: runs of about equal counts in the order of their shard keys.

    A key with more rests than a shard holds, such as that of a text with
    many copies, is spread evenly over as many shards as it fills.
    """
    if shards == 1:
        return rests.withColumn("shard", F.lit(0).cast("long"))

    @F.pandas_udf("binary")
    def leading(ids: pd.Series) -> pd.Series:
        return pd.Series([leading_terms(np.frombuffer(i, np.uint16), weights).tobytes() for i in ids], dtype=object)

    rests = rests.withColumn("leading", leading("ids")).checkpoint()
    linked = linked_terms(rests, weights)
    places = places_in_forest(linked)

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keys, rows = np.unique(shard_keys(_leading(frame["leading"]), linked, places), return_counts=True)
            yield pd.DataFrame({"key": keys, "rests": rows})

    found = (rests.select("leading").mapInPandas(counted, "key int, rests long")
             .groupBy("key").agg(F.sum("rests").alias("rests")).toPandas().sort_values("key"))
    keys, counts = found["key"].to_numpy(), found["rests"].to_numpy()
    before, total = np.cumsum(counts) - counts, int(counts.sum())

    @F.pandas_udf("long")
    def shard(leading: pd.Series, draw: pd.Series) -> pd.Series:
        own = np.searchsorted(keys, shard_keys(_leading(leading), linked, places))
        return pd.Series((before[own] + draw.to_numpy() % counts[own]) // -(-total // shards))

    return rests.withColumn("shard", shard("leading", F.pmod(F.xxhash64("piece"), F.lit(1 << 40)))).drop("leading")


class Index:
    """A BM25 index over the rests of one shard. Queries are whole rests: every term of the seed counts."""

    def __init__(self, rests: list[np.ndarray], weights: np.ndarray) -> None:
        sizes = np.array([len(r) for r in rests])
        usual = K1 * (1 - B + B * sizes / max(1.0, sizes.mean()))
        owner, term, times = terms_of(rests)
        gains = weights[term] * (times * (K1 + 1) / (times + usual[owner]))
        order = np.argsort(term.astype(np.uint16), kind="stable")
        self.owners, self.gains = owner[order], gains[order]
        self.first = np.searchsorted(term[order], np.arange((1 << 16) + 1))
        self.queries = np.split(term, np.searchsorted(owner, np.arange(1, len(rests))))
        self.members = np.arange(len(rests))
        frequent = np.flatnonzero(np.diff(self.first) * FREQUENT > len(rests))
        self.row = np.full(1 << 16, -1)
        self.row[frequent] = np.arange(len(frequent))
        self.rows = np.zeros((len(frequent), len(rests)), np.float32)
        for row, t in zip(self.rows, frequent):
            span = slice(self.first[t], self.first[t + 1])
            row[self.owners[span]] = self.gains[span]

    def keep(self, unused: np.ndarray) -> None:
        """Forget the rests that are used up, so that they cost no more time. The scores of the others stay."""
        kept = unused[self.members]
        held = kept[self.owners]
        self.first = np.append(0, np.cumsum(held))[self.first]
        self.owners, self.gains = (np.cumsum(kept) - 1)[self.owners[held]], self.gains[held]
        self.rows, self.members = np.compress(kept, self.rows, axis=1), self.members[kept]

    def scores(self, seed: int) -> np.ndarray:
        """The BM25 score of each of ``members`` for the whole seed."""
        own = self.queries[seed]
        row = self.row[own]
        rare = own[row < 0]
        spans = list(map(slice, self.first[rare].tolist(), self.first[rare + 1].tolist()))
        found = self.rows[row[row >= 0]].sum(axis=0, dtype=np.float32).astype(np.float64)
        if spans:
            found += np.bincount(np.concatenate([self.owners[s] for s in spans]),
                                 np.concatenate([self.gains[s] for s in spans]), len(self.members))
        return found

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """The unused rests that match the seed best, the best first."""
        scores = self.scores(seed)
        scores[~unused[self.members]] = 0
        best = np.argpartition(-scores, NEIGHBOURS)[:NEIGHBOURS] if len(scores) > NEIGHBOURS else np.arange(len(scores))
        best = best[scores[best] > 0]
        return self.members[best[np.argsort(-scores[best], kind="stable")]]


def fill_sequences(rests: list[np.ndarray], weights: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Deal all ids of ``rests`` into sequences: (rest, first id, ids, seed of the sequence, offset there).

    A seed goes in whole. If no unused rest has a term in common with it, the
    next ones in order fill its sequence, so only the last one has room left.
    """
    index = Index(rests, weights)
    unused = np.ones(len(rests), bool)
    done = np.zeros(len(rests), np.int64)       # ids of each rest that are already in a sequence
    following = 0
    for seed in range(len(rests)):
        if not unused[seed]:
            continue
        if np.count_nonzero(unused) < KEPT * len(index.members):
            index.keep(unused)
        unused[seed] = False
        at = len(rests[seed]) - int(done[seed])
        yield seed, int(done[seed]), at, seed, 0
        while at < length:
            found = index.neighbours(seed, unused)
            if not len(found):
                while following < len(rests) and not unused[following]:
                    following += 1
                if following == len(rests):
                    break
                found = [following]
            for other in found:
                some = min(length - at, len(rests[other]) - int(done[other]))
                yield int(other), int(done[other]), some, seed, at
                done[other] += some
                at += some
                unused[other] = done[other] < len(rests[other])
                if at == length:
                    break


def pack_documents(docs: DataFrame, vocabulary: dict, length: int = 1024, end: int = 0) -> DataFrame:
    """Pack the tokens of all documents, each followed by id ``end``, into sequences of ``length``.

    Returns one row per piece of a document: ``doc_id``, ``start`` (ids of
    the document before it), ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. Every id is in one
    piece; only the last sequence of a shard has room left. Null texts are
    empty, repeated rows are packed one by one.
    """
    spark = docs.sparkSession
    shared_root(spark)
    bound_batches(spark)
    # Tokenizing is the costly part: its result is kept for the term weights and for packing.
    pieces = cut_documents(docs, vocabulary, length, end).withColumn("piece", F.monotonically_increasing_id()).checkpoint()
    whole = pieces.where("ids is null").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", F.col("piece").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rests = pieces.where("ids is not null")
    weights = term_weights(rests)
    shards = max(1, round(rests.count() / SHARD))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("piece", ignore_index=True)
        ids = [np.frombuffer(i, np.uint16) for i in frame["ids"]]
        rows = pd.DataFrame(fill_sequences(ids, weights, length), columns=["rest", "from", "length", "seed", "offset"])
        own = frame.iloc[rows["rest"]].reset_index(drop=True)
        return pd.DataFrame({
            "doc_id": own["doc_id"], "start": own["start"] + rows["from"], "length": rows["length"],
            "ids_crc32": [checksum(ids[r][a:a + n]) for r, a, n in zip(rows["rest"], rows["from"], rows["length"])],
            "doc_tokens": own["doc_tokens"], "sequence_id": frame["piece"].to_numpy()[rows["seed"]], "offset": rows["offset"]})

    packed = with_shard(rests, weights, shards).groupBy("shard").applyInPandas(pack, whole.schema)
    return whole.unionByName(packed).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
