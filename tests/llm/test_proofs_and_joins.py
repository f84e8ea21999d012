"""Manifests, hard negatives and the Jaccard join against plain recomputations, with odd rows."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from stride.llm import jaccard, manifest
from stride.llm.jaccard import jaccard_groups, size_boundary
from stride.llm.manifest import folded, row_hash, with_proofs
from stride.llm.negatives import bounds, hard_negatives, matrix, summaries

#: Columns whose names the operations use for themselves, too.
CLASHING = "tree string, at int, hash string, row string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.mark.parametrize("digits", [2, 6])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, digits):
    """Made-up rows: groups of many sizes, one without a name, repeated rows, null ids; blocks small enough to have several."""
    monkeypatch.setattr(manifest, "DIGITS", digits)
    monkeypatch.setattr(manifest, "BLOCK", 3 ** digits)
    rows = [(i, group, f"{group} text {i}") for group, size in ((None, 4), ("a", 1), ("b", 9), ("ä", 28), ("z", 3)) for i in range(size)]
    rows += [rows[7], (None, "a", None), (5, "a", "")]
    df = spark.createDataFrame(rows, "id long, source string, text string").select("*", *[F.lit(1).alias(c.split()[0]) for c in CLASHING.split(", ")])
    out = with_proofs(df, row_hash(F.col("id"), F.col("text")), "source", "id")
    told = out.select("row.id", "row.source", "leaf", "subroot", "root", folded(F.col("leaf"), F.col("proof")).alias("up"),
                      folded(F.sha2(F.lit("other"), 256), F.col("proof")).alias("wrong")).collect()

    def field(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {}
    for i, source, text in rows:
        groups.setdefault(source, []).append((i is not None, i or 0, digest(field(i) + field(text))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: plain_root([leaf for *_, leaf in sorted(groups[s])]) for s in names}
    root = plain_root([subroots[s] for s in names])
    assert sorted(r["leaf"] for r in told) == sorted(leaf for own in groups.values() for *_, leaf in own)
    assert all(r["subroot"] == subroots[r["source"]] and r["root"] == r["up"] == root != r["wrong"] for r in told)


def test_manifest_of_nothing(spark):
    none = spark.createDataFrame([], "id long, source string")
    assert with_proofs(none, row_hash(F.col("id")), "source", "id").count() == 0


def plain_negatives(rows: list, anchors: set) -> set:
    """Every triple, by scoring all rows."""
    whole = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, label, v in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for i, label, vector in (r for r in whole if r[0] in anchors):
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), other, own) for other, own, v in whole if other != i)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            found |= {(i, positive, rank, other, -p, -score) for rank, (score, other, _) in enumerate(fits, 1)}
    return found


def test_negatives_equal_those_of_all_pairs(spark, monkeypatch):
    """Made-up vectors: groups of near ones, ties, copies, short, empty, null and infinite ones, and very large numbers."""
    draw = random.Random(6)
    centres = [[draw.gauss(0, 1) for _ in range(20)] for _ in range(4)]
    rows = [(i, draw.randrange(3), [c + draw.gauss(0, 0.5) for c in draw.choice(centres)]) for i in range(300)]
    rows += [(400 + i, draw.randrange(3), rows[i][2]) for i in range(40)] + rows[:20]
    rows += [(500, None, [1.0]), (501, 1, None), (502, 1, [1.0, None]), (503, 1, [math.inf]), (504, 1, [math.nan]), (None, 1, [1.0]),
             (505, 1, []), (506, 2, [0.5, 0.5]), (507, 0, [1e10] * 20), (508, 1, [-1e10] * 20), (510, 2, [-1e-20] * 20)]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("rank", F.lit("x"))
    want = plain_negatives(rows, {r[0] for r in rows if r[0] is not None and r[0] % 10 == 0})
    for block in (1 << 21, 200):        # all anchors at once, and in several blocks
        monkeypatch.setattr("stride.llm.negatives.BLOCK", block)
        got = hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
        assert set(map(tuple, got)) == want and len(got) == len(want) > 500
    assert hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_bounds_hold_and_narrow():
    draw = random.Random(7)
    rows = matrix([[draw.randrange(-300, 300) for _ in range(50)] for _ in range(60)], 50)
    width = []
    for summary in summaries(rows):
        low, high = bounds(summary[0], summary)
        exact = rows @ rows[0]
        assert (low <= exact).all() and (exact <= high).all()
        width.append((high - low).mean())
    assert width == sorted(width, reverse=True)


def shingles(text: str | None, words: int) -> frozenset:
    own = (text or "").encode().lower().split()
    return frozenset(tuple(own[i:i + words]) for i in range(max(1, len(own) - words + 1))) if own else frozenset()


def plain_groups(rows: list, words: int, percent: int) -> dict:
    sets = [(i, shingles(text, words)) for i, text in rows]
    root = list(range(len(rows)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    first = {}
    for k, (i, _) in enumerate(sets):
        if i is not None:
            first[find(k)] = min(i, first.get(find(k), i))
    return {(i, len(s), first.get(find(k))) for k, (i, s) in enumerate(sets)}


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_jaccard_groups_equal_those_of_all_pairs(spark, monkeypatch, words, percent):
    """Made-up texts around the boundary of sizes and far above it, each edited in several places, in chains and dense groups."""
    monkeypatch.setattr(jaccard, "FIRST", 1)
    monkeypatch.setattr(jaccard, "FEW_PAIRS", 0.5)
    draw, texts = random.Random(words), ["", " \n", None, "one", "ONE", "one two", "One  two"]
    for size in [*range(3, 2 * size_boundary(percent), 2), 60, 150, 400]:
        base = [f"w{draw.randrange(500)}" for _ in range(size)]
        for _ in range(7):
            own = list(base)
            for _ in range(draw.randrange(1 + size // 40 + 1)):
                at = draw.randrange(len(own))
                own[at:at + draw.randrange(2)] = [f"x{draw.randrange(50)}"]
            texts.append(" ".join(own))
            base = own if draw.random() < 0.5 else base
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, "one"), (None, texts[-1]), (None, "nowhere else"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").select("*", F.lit(0).alias("key"), F.lit(0).alias("owner"))
    got = jaccard_groups(df, words, percent).collect()
    assert set(map(tuple, got)) == plain_groups(rows, words, percent) and len(got) == len(rows)
    assert jaccard_groups(df.limit(0), words, percent).count() == 0


def test_copies_too_far_apart_to_link_hardly_meet(spark, monkeypatch):
    """Made-up copies of one text, most with so many edits that they are linked with none of the others, and two such copies edited again."""
    draw, pairs = random.Random(8), []
    base = [f"w{i}" for i in range(150)]

    def edited(text: list[str], edits: int) -> list[str]:
        places = set(draw.sample(range(len(text)), edits))
        return [f"x{draw.randrange(10 ** 9)}" if i in places else word for i, word in enumerate(text)]

    texts = [edited(base, draw.choice((1, 3, 3, 3, 4))) for _ in range(400)]
    texts += [edited(text, 1) for text in texts[:2] for _ in range(3)]
    compared = jaccard._compared
    monkeypatch.setattr(jaccard, "_compared", lambda found, *rest: pairs.append(found.count()) or compared(found, *rest))
    rows = list(enumerate(map(" ".join, texts)))
    got = jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert set(map(tuple, got)) == plain_groups(rows, 3, 90)
    assert sum(pairs) < 3 * len(rows)


def test_unwanted_texts_stay_where_they_are_read(spark, monkeypatch):
    """Every wanted row is kept, also when the table of marks is full; with room in it, hardly any other row is."""
    rows = spark.range(20000).select(F.xxhash64("id").alias("row_key"), F.col("id").cast("string").alias("text"))
    wanted = rows.where("text % 100 = 0").select("row_key")
    for most, limit in ((1 << 18, 210), (1, 20000)):
        monkeypatch.setattr(jaccard, "MARK_ROWS", most)
        kept = {r["text"] for r in jaccard._marked(rows, wanted).collect()}
        assert {str(i) for i in range(0, 20000, 100)} <= kept and len(kept) <= limit


def test_lists_are_moved_once(spark):
    """Made-up entries, one listed twice: sets that are alone in a list are dropped, and one shuffle does it all."""
    rows = [(1, 10, 40, 0, 0), (1, 11, 40, 1, 0), (1, 11, 40, 1, 0), (2, 10, 40, 1, 0), (2, 10, 40, 1, 0), (3, 10, 40, 4, 0), (3, 11, 40, 4, 0)]
    entries = spark.createDataFrame(rows, "key long, owner long, size int, place int, smaller int")
    lists = jaccard._open_lists(jaccard._first_lists(entries, 90), True, 90)
    assert sorted((r["key"], r["one"]["owner"], r["leads"], r["long"]) for r in lists.collect()) == [(1, 10, True, False), (1, 11, True, False)]
    plan = lists._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
