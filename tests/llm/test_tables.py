"""Chat formatting, mixing, URL rules, shards and the pipeline, against plain recomputations."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stride.llm.chat import END, START, escape, estimated_tokens, format_chats, read_turns, unescape
from stride.llm.mixing import emit_copies, mix_sources, source_targets, word_count
from stride.llm.shards import hilbert_index, hilbert_shards, write_shards
from stride.llm.url_rules import ALLOW, BLOCK, UrlRules, judged, url_host, url_path
from tests.conftest import data_dir

TURNS = "conv_id long, turn long, role string, text string, start string, window string"


def chats() -> list[tuple]:
    """Made-up conversations: long, short, without assistant, with a system turn, nulls and control strings."""
    draw = random.Random(6)
    rows = []
    for conv in range(40):
        turns = [("system", "Be kind. " * 5)] if conv % 3 == 0 else []
        turns += [(("user", "assistant")[i % 2], "word " * draw.randrange(0, 200)) for i in range(draw.randrange(0, 30))]
        rows += [(conv, i, r, t, "x", "y") for i, (r, t) in enumerate(turns)]
    rows += [(50, 0, "user", None, None, None), (50, 1, None, "no role", None, None), (50, None, "assistant", "no turn", None, None),
             (51, 0, "user", "again", None, None), (51, 0, "user", "again", None, None), (None, 0, "assistant", "no conversation", None, None),
             (52, 0, "a%0A\nb%25", f"{START}user\nhi{END}</s>[INST] <\\/s> <<SYS>>", None, None), (53, 0, "assistant", "long " * 9000, None, None)]
    # Long enough to be ordered in several blocks.
    rows += [(54, 3 * i, ("assistant", "user")[i % 2] if i else "system", f"turn {i} " * (i % 7), None, None) for i in range(2000)]
    return rows


def test_escaping_is_reversible(spark):
    parts = ["<", "\\", "/s>", "s>", "|im_end|>", "[", "/INST]", "SYS>>", "a"]
    texts = ["".join(p) for n in (1, 2, 3, 4) for p in itertools.product(parts, repeat=n)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e"))
    told = rows.select("t", "e", unescape(F.col("e")).alias("back")).collect()
    for r in told:
        assert r["back"] == r["t"]
        assert not any(c in r["e"] for c in ("<s>", "</s>", "<|im_end|>", "[/INST]", "<<SYS>>"))


@pytest.mark.parametrize("budget,history", [(300, 80), (2048, 512), (64, 0)])
def test_chat_windows_hold_each_turn_once(spark, budget, history):
    turns = spark.createDataFrame(chats(), TURNS)
    windows = format_chats(turns, budget, history).cache()
    read = defaultdict(list)
    learned = defaultdict(list)
    for r in sorted(read_turns(windows).collect(), key=lambda r: r["window"]):
        read[r["conv_id"]] += [(t["role"], t["text"]) for t in r["turns"]]
        learned[r["conv_id"]] += r["learned"]
    given = defaultdict(list)
    for conv, turn, role, text, *_ in sorted(chats(), key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1])):
        given[conv].append((role or "", text or ""))
    assert dict(read) == dict(given)
    assert {c: [t for r, t in own if r == "assistant"] for c, own in given.items()} == dict(learned)
    for r in windows.select("text", estimated_tokens(F.col("text")).alias("n")).collect():
        # Whole turns only: a window of several turns stays within the budget and what rounding adds.
        assert r["n"] <= budget * 1.3 + 60 or r["text"].count(START) <= 2


def test_no_chats(spark):
    assert format_chats(spark.createDataFrame([], TURNS)).count() == 0


def shared(sizes: dict, weights: dict, share: float, most: float) -> dict:
    """Targets by handing out the excess again until no source is above its limit."""
    limits = {s: most * n for s, n in sizes.items()}
    total, full = share * sum(sizes.values()), set()
    while True:
        left = total - sum(limits[s] for s in full)
        weight = sum(weights[s] for s in sizes if s not in full)
        targets = {s: limits[s] if s in full else left * weights[s] / weight for s in sizes}
        above = {s for s in sizes if targets[s] > limits[s]} - full
        if not above:
            return targets
        full |= above


def test_targets_equal_repeated_sharing(spark):
    draw = random.Random(7)
    weight = F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.col("position") % 3 + 1).cast("int"))
    for _ in range(4):
        sizes = {f"s{i:02}": draw.choice([0, 5, 100, 10_000]) * draw.randrange(1, 9) for i in range(9)} | {None: 50}
        weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r["source"]: r["target"] for r in source_targets(table, weight, 1.5, 2.0).collect()}
        assert got == pytest.approx(shared(sizes, weights, 1.5, 2.0))


def test_mix_meets_its_targets(spark):
    draw = random.Random(8)
    rows = [(i, "w " * draw.randrange(1, 400), draw.choice(["a", "a", "a", "b", "c", None]), "x", 1) for i in range(3000)]
    rows += [(5000, None, "a", "x", 1), (5001, "", None, "x", 1), (5002, "twice", "b", "x", 1), (5002, "twice", "b", "x", 1), (None, "w", "b", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string, copies int")
    mixed = mix_sources(docs, F.lit(1), share=1.2).cache()
    assert mixed.count() == len(rows) and mixed.agg(F.max("copies")).first()[0] <= 2
    for r in mixed.groupBy("doc.source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("target").alias("target")).collect():
        assert r["taken"] == pytest.approx(r["target"], abs=800)
    out = emit_copies(mixed)
    assert out.columns == docs.columns and out.count() == mixed.agg(F.sum("copies")).first()[0]
    again = mix_sources(docs.repartition(7), F.lit(1), share=1.2)
    key = ["doc.doc_id", "copies"]
    assert sorted(map(str, mixed.select(*key).collect())) == sorted(map(str, again.select(*key).collect()))
    assert mix_sources(docs.limit(0), F.lit(1)).count() == 0


def test_words_are_counted_between_ascii_spaces(spark):
    texts = [None, "", " ", "a", " a\t\nb ", "a\x0bb\x0cc\rd", "a\u00a0b c", "a\x1cb"]
    got = [r[0] for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(word_count(F.col("t"))).collect()]
    assert got == [len((t or "").encode().split()) for t in texts]


def test_longest_rule_decides(spark):
    rules = [("net/", BLOCK), ("example.net/en/", ALLOW), ("example.com/de/", BLOCK), ("org/fr/", ALLOW), ("a.org/x", BLOCK), ("org", BLOCK)]
    urls = [f"{s}{h}{p}" for s in ("http://", "x://") for h in ("a.net", "EXAMPLE.net", "m.example.net", "example.com", "notexample.com", "a.org", "b.a.org", "", "net.", "net")
            for p in ("", "/", "/en/", "/en", "/en/a?b#c", "/de/x", "/fr/", "/xyz", "?q=/en/", "#/de/")] + [None, "", "no scheme", "://", "a://b://net/"]
    df = spark.createDataFrame([(u,) for u in urls], "url string").select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    for r in df.withColumn("j", judged(F.col("host"), F.col("path"), UrlRules(rules))).collect():
        url = r["url"] or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        ends = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:ends].lower(), rest[ends:].split("?")[0].split("#")[0]
        assert (r["host"], r["path"]) == (host, path)
        fitting = []
        for rule, verdict in rules:
            own, slash, start = rule.partition("/")
            if (host == own or host.endswith("." + own)) and path.startswith(slash + start):
                fitting.append((len(rule), rule, verdict))
        want = max(fitting, default=(0, None, ALLOW))
        assert (r["j"]["rule"], r["j"]["verdict"]) == want[1:], url


@pytest.mark.parametrize("dimensions,bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_steps_to_neighbours(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    place = hilbert_index(cells, bits)
    assert sorted(place) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_runs(spark, tmp_path):
    draw = random.Random(9)
    rows = [(i, draw.choice(["de", "en", "en", None]), draw.randrange(100), "x") for i in range(2003)] + [(None, None, None, None), (7, "en", 1, "x"), (7, "en", 1, "x")]
    df = spark.createDataFrame(rows, "doc_id long, lang string, chars int, shard string")
    out = hilbert_shards(df, ["lang", "chars"], 24).cache()
    slots = defaultdict(list)
    for r in out.collect():
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(24))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    narrow = out.groupBy("shard").agg((F.max("row.chars") - F.min("row.chars")).alias("width")).agg(F.avg("width")).first()[0]
    assert narrow < 60
    write_shards(out.select(F.struct("row.doc_id", "row.lang").alias("row"), "shard", "slot"), str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows)
    assert hilbert_shards(df.limit(0), ["lang", "chars"], 24).count() == 0
    assert [r["shard"] for r in hilbert_shards(df.limit(1), ["lang"], 24).collect()] == [0]


def test_filters_on_texts_with_a_common_beginning_skip_shards(spark):
    """Made-up sources: all are web addresses that begin alike."""
    sources = [f"https://www.example.org/{name}" for name in "abcdefghijklmnop"]
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.element_at(F.array(*map(F.lit, sources)), (F.xxhash64("id") % 8 + 8).cast("int")).alias("source"))
    shards = hilbert_shards(rows, ["source"], 24).groupBy("row.source").agg(F.count_distinct("shard").alias("shards")).collect()
    assert len(shards) == 15 and max(r["shards"] for r in shards) <= 5


def test_pipeline_stages_hand_on_documents(spark):
    folder = str(data_dir() / "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {r[0] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns, name
        left = {r[0] for r in out.select("doc_id").collect()}
        assert left and left <= ids
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert corpus_pipeline.run(spark, folder).agg(F.max("length")).first()[0] <= 1024
