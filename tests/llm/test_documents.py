"""Operations on document texts against plain recomputations, with odd rows."""

from __future__ import annotations

import os
import random
import subprocess
import sys
import tempfile
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyspark
import pytest
import xxhash
from pyspark import cloudpickle
from pyspark.sql import functions as F

from stride.llm import language, packing
from stride.llm import simhash as simhash_module
from stride.llm.fingerprints import fingerprint_text, likeness, with_fingerprint
from stride.llm.jaccard import shingle_set
from stride.llm.language import UNKNOWN, ngram_counts, predicted_language, train_language_model
from stride.llm.negatives import summaries
from stride.llm.packing import Tokens, pack_documents, read_byte_pairs, with_shard
from stride.llm.quality import fit_votes, keep_good, measure, measures, verdicts, votes
from stride.llm.simhash import drop_near_duplicates, near_duplicates, simhash, spanning_links
from stride.llm.token_counts import WORD_START, PrefixTrie, read_vocabulary, token_count
from stride.session import shared_root
from tests.conftest import data_dir

#: Columns whose names the operations use for themselves, too.
SCHEMA = "doc_id long, text string, lang string, source string, size string, row string, part int, kept int, fingerprint string"


def words(seed: int, count: int, vocabulary: int = 400) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(count)]


def odd_rows() -> list[tuple]:
    """Made-up documents: copies, near copies, nulls, empty, blank, short, one-word and very long texts."""
    base = words(1, 300)
    near = [*base[:150], "changed", *base[151:]]
    texts = [" ".join(base), " ".join(base), " ".join(near), None, "", " \t\n", "word", "two words", "日本 語 テスト", "x" * 50_000,
             " ".join(words(2, 30_000)), "same " * 500, "line one\n" * 40, "a\x00b <|endoftext|>  c\r\n\n d "]
    rows = [(i, t, "en" if i % 3 else None, "s" if i % 2 else None, "big", "r", 1, 1, "f") for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, "no id here", None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(str(data_dir() / "sf0.01" / "documents.parquet"))


def test_token_counts_equal_the_best_unigram_split(spark, odd, none):
    from tokenizers.models import Unigram

    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = [*vocabulary.items(), *((f"<0x{i:02X}>", -99.0) for i in range(256)), ("<unk>", -50.0)]
    model = Unigram(pieces, len(pieces) - 1, True)
    trie = PrefixTrie(vocabulary)
    for word in {"the", "tokenization", "été", "日本語", "a😀b", "x" * 70, *words(3, 50), "unbelievable,"}:
        assert trie[word] == len(model.tokenize(WORD_START + word)), word
    got = {r["doc_id"]: r["n"] for r in odd.select("doc_id", token_count(F.col("text"), vocabulary).alias("n")).collect()}
    for doc_id, text, *_ in odd_rows():
        assert got[doc_id] == sum(trie[w] for w in (text or "").split())
    assert none.select(token_count(F.col("text"), vocabulary)).count() == 0


def test_very_long_words_are_counted_in_little_memory():
    """Made up: ten million characters without white space."""
    trie = PrefixTrie(read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    for word in ("tokenization日本語x" * 40, "a" * 700, "é😀"):
        assert trie.count_long(word) == trie[word]
    text = "unbelievable" * 250_000
    tracemalloc.start()
    assert trie[text] == trie.count_long(text) > 250_000
    assert tracemalloc.get_traced_memory()[1] < 1_000_000
    tracemalloc.stop()


def shingles(text: str | None) -> set:
    own = (text or "").encode().split()
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def test_fingerprints_estimate_common_shingles(spark):
    rows = []
    for seed in range(120):
        a, b = words(seed, 10 + 15 * seed, 5000), words(seed + 1000, 10 + 15 * seed, 5000)
        keep = len(a) * (seed % 10) // 9
        rows.append((" ".join(a), " ".join(a[:keep] + b[keep:])))
    df = spark.createDataFrame(rows, "a string, b string")
    both = with_fingerprint(with_fingerprint(df, "a", "x"), "b", "y").select("a", "b", likeness("x", "y").alias("near")).collect()
    off = np.array([r["near"] - len(shingles(r["a"]) & shingles(r["b"])) / len(shingles(r["a"]) | shingles(r["b"])) for r in both])
    assert abs(off.mean()) < 0.02 and np.sqrt((off ** 2).mean()) < 0.06 and abs(off).max() < 0.25


def test_fingerprints_of_odd_rows(odd, none):
    out = with_fingerprint(odd, "text", "print").select("*", fingerprint_text(F.col("print")).alias("hex")).collect()
    assert len(out) == len(odd_rows())
    by_text = {}
    for r in out:
        assert by_text.setdefault(r["text"], r["hex"]) == r["hex"]
        assert (r["hex"] == "") == (not shingles(r["text"]))
        assert r["size"] in ("big", None)
    assert with_fingerprint(none, "text", "print").count() == 0


@pytest.mark.parametrize("bucket", [simhash_module.BUCKET, 3])
def test_near_duplicate_groups_equal_those_of_all_pairs(documents, monkeypatch, bucket):
    monkeypatch.setattr(simhash_module, "BUCKET", bucket)        # with 3, many buckets are full
    rows = near_duplicates(documents).orderBy("doc_id").collect()
    prints = np.array([r["fingerprint"] for r in rows], np.int64).view(np.uint64)
    root = list(range(len(rows)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in np.flatnonzero(np.bitwise_count(prints[i + 1:] ^ prints[i]) <= 4) + i + 1:
            a, b = sorted((find(i), find(int(j))))
            root[b] = a
    assert [r["component_id"] for r in rows] == [rows[find(i)]["doc_id"] for i in range(len(rows))]


def test_fingerprints_count_bits_of_all_shingles_in_little_memory():
    """Made-up texts, the last one longer than what is hashed at once."""
    def plain(text: str, size: int) -> int:
        found = text.encode("utf-8", "surrogatepass").lower().split()
        prints = [xxhash.xxh64_intdigest(b" ".join(found[i:i + size]), 42) for i in range(max(1, len(found) - size + 1))]
        value = sum(1 << bit for bit in range(64) if 2 * sum(p >> bit & 1 for p in prints) > len(prints))
        return value - (1 << 64 if value >> 63 else 0)

    long = " ".join(words(12, 70_000))
    for text in ("One", "one Two", "a b c", "a b c d", "Ä É a\x00b  c\r\nd e", "\ud800 x y z w", "same " * 50, long):
        assert simhash(text, 4) == plain(text, 4)
    tracemalloc.start()
    simhash(long, 4)
    assert tracemalloc.get_traced_memory()[1] < 150 * 70_000
    tracemalloc.stop()


def test_links_within_a_dense_group_connect_it():
    draw = np.random.default_rng(5)
    centre = draw.integers(0, 1 << 63, dtype=np.uint64)
    flips = draw.integers(0, 64, (300, 3)).astype(np.uint64)
    values = np.unique(centre ^ np.bitwise_or.reduce(np.uint64(1) << flips, axis=1))
    links = list(spanning_links(values, 4))
    reached = {int(values[0])}
    for _ in range(len(values)):
        reached |= {y for x, y in links if x in reached} | {x for x, y in links if y in reached}
    assert all(bin(x ^ y).count("1") <= 4 for x, y in links)
    near = {int(v) for v in values if any(int(v) != int(w) and bin(int(v) ^ int(w)).count("1") <= 4 for w in values)}
    assert near <= {x for link in links for x in link} and len(links) < len(values)


def test_buckets_without_several_near_pairs_are_compared_at_once(monkeypatch):
    """Made-up fingerprints: buckets of chance company, some with one or several near ones, a repeated one, and a large bucket."""
    draw, rows = np.random.default_rng(9), []
    for bucket in range(400):
        own = draw.integers(0, 1 << 63, 200 if bucket == 7 else 1 + bucket % 6, dtype=np.uint64)
        near = [own[0] ^ np.uint64(1 << k) for k in range({0: 1, 1: 3}.get(bucket % 20, 0))]
        rows += [(bucket, v) for v in [*own, *near, *own[:bucket % 50 == 3]]]
    buckets, values = np.array([b for b, _ in rows]), np.array([v for _, v in rows], np.uint64)
    looked_at = []
    monkeypatch.setattr(simhash_module, "spanning_links", lambda values, distance: looked_at.append(1) or spanning_links(values, distance))
    found = {frozenset(link) for link in simhash_module.bucket_links(buckets, values, 4).tolist() if link[0] != link[1]}
    want = {frozenset(link) for b in range(400) for link in spanning_links(np.unique(values[buckets == b]), 4)}
    assert found == want and len(want) > 60 and len(looked_at) < 40
    assert simhash_module.bucket_links(buckets[:0], values[:0], 4).shape == (0, 2)


def test_near_duplicates_of_odd_rows(odd, none):
    assert simhash(None, 4) == simhash("", 4) == 0 and simhash("A b", 4) == simhash("a  b\n", 4)
    groups = near_duplicates(odd).collect()
    assert len(groups) == len(odd_rows())
    group = {r["doc_id"]: r["component_id"] for r in groups}
    assert group[0] == group[1] == group[2] == 0 and group[3] == group[4] == group[5]
    kept = drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 0 in ids and not {1, 2, 4, 5} & set(ids)
    assert near_duplicates(none).count() == 0 and drop_near_duplicates(none).count() == 0


def test_different_texts_of_one_id_stay(spark):
    one, other, third = (" ".join(words(seed, 80)) for seed in (91, 92, 93))
    rows = [(1, one), (1, other), (None, third), (None, other + " end"), (None, third), (None, None), (2, one)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, one), (1, other), (None, third), (None, None)], key=str)


def test_language_is_right_on_held_out_documents(documents):
    held = F.pmod("doc_id", F.lit(4)) == 0
    model = train_language_model(documents.where(~held))
    told = (documents.where(held & F.col("lang").isNotNull())
            .select("lang", predicted_language(F.col("text"), model).alias("p")).select("lang", "p.*").toPandas().set_axis(["lang", "pred", "score", "rejected"], axis=1))
    assert (told["lang"] == told["pred"]).mean() > 0.97
    assert told["rejected"].mean() < 0.03 and told["score"].between(0, 1).all()


def test_copies_of_a_text_are_learned_once(documents):
    few = documents.where("doc_id < 200")
    once, often = train_language_model(few), train_language_model(few.union(few).union(few.where("doc_id < 20")))
    assert once.languages == often.languages and np.array_equal(once.centroids, often.centroids)


def test_languages_are_clustered_outside_the_calling_process(documents, monkeypatch):
    caller, cluster = os.getpid(), language._cluster

    def elsewhere(*args):
        assert os.getpid() != caller
        return cluster(*args)

    monkeypatch.setattr(language, "_cluster", elsewhere)
    assert train_language_model(documents.limit(200)).languages


def test_a_language_of_many_copies_is_learned(spark):
    """Made-up texts: one language has 50 texts and 20,000 copies of another one."""
    own = {lang: [" ".join(f"{lang}{w[1:]}".translate(str.maketrans("0123456789", letters)) for w in words(i, 40, 60)) for i in range(50)]
           for lang, letters in (("mu", "abcdefghij"), ("zo", "qrstuvwxyz"))}
    rows = spark.createDataFrame([(t, lang) for lang, texts in own.items() for t in texts], "text string, lang string")
    copies = spark.range(20_000).select(F.lit("mumu mama").alias("text"), F.lit("mu").alias("lang"))
    model = train_language_model(rows.union(copies), sample_rows=200)
    assert set(model.languages) == {"mu", "zo"}
    told = model.predict(pd.Series(own["mu"]))
    assert (told["lang"] == "mu").all() and not told["rejected"].any()


def test_two_varieties_of_a_language_have_a_centroid_each(spark):
    """Made-up texts: one language is written in two alphabets, and a few texts are odd."""
    alphabets = ("abcdefghij", "qrstuvwxyz")
    texts = [[" ".join(w[1:].translate(str.maketrans("0123456789", letters)) for w in words(i, 60, 300)) for i in range(100)] for letters in alphabets]
    rows = [(t, "mu") for own in texts for t in own] + [("klmnop " * i, "mu") for i in range(1, 5)]
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    nearest = [Counter(np.argmax(model.centroids @ (np.log1p(ngram_counts(t)) * model.weights)) for t in own) for own in texts]
    assert len(model.languages) == 3 and not set(nearest[0]) & set(nearest[1])


def test_functions_run_on_executors_without_this_package(spark, documents):
    """What is sent to executors is loaded in a Python process that cannot import the package."""
    model = train_language_model(documents.limit(200))
    vocabulary = {"▁a": -1.0, "b": -2.0}
    calls = [(model.predict, pd.Series(["un texte", None])), (simhash, "a b c", 4), (PrefixTrie(vocabulary).__missing__, "ab"),
             (shingle_set, "a b c d", 3), (summaries, np.ones((2, 32))), (measure, "a b c")]
    sent = cloudpickle.dumps(calls)
    code = "import sys, pickle\nfor f, *a in pickle.load(sys.stdin.buffer): f(*a)\nassert 'stride' not in sys.modules"
    # A folder of its own, without the search path of this process.
    plain = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"} | {"PYTHONPATH": os.path.dirname(os.path.dirname(pyspark.__file__))}
    done = subprocess.run([sys.executable, "-c", code], input=sent, env=plain, cwd=tempfile.mkdtemp(), capture_output=True)
    assert done.returncode == 0, done.stderr.decode()


def test_language_of_odd_rows(odd, none):
    for model in (train_language_model(odd), train_language_model(none)):
        told = {r["text"]: r["p"] for r in odd.select("text", predicted_language(F.col("text"), model).alias("p")).collect()}
        assert len(told) == len({r[1] for r in odd_rows()})
        assert told[None]["lang"] == told[""]["lang"] == told[" \t\n"]["lang"] == UNKNOWN and told[None]["rejected"]
    assert told["word"]["lang"] == UNKNOWN


def plain_measures(text: str | None) -> tuple:
    own = (text or "").encode().split()
    own = [w.decode() for w in own]
    if not own:
        return (0, 0, 0, 0, 0)
    windows = Counter(tuple(own[i:i + 3]) for i in range(len(own) - 2))
    repeated = {i + k for i in range(len(own) - 2) if windows[tuple(own[i:i + 3])] > 1 for k in range(3)}
    lines, again = set(), 0
    for line in (text or "").split("\n"):
        if line.encode().split():
            again += line in lines
            lines.add(line)
    return len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text), again, len(repeated)


def test_measures_equal_a_plain_count():
    samples = [r[1] for r in odd_rows()] + ["a b c a b c", "a a a a", "a b", "a b c", "x y\nx y\n\n \nx y", "# <b> é|é", "a\x1cb\x0bc"]
    for text in samples:
        assert measure(text)[:5] == plain_measures(text)


def test_quality_votes_find_bad_documents(spark, documents):
    measured = documents.select("doc_id", measures(F.col("text")).alias("measured"))
    told = verdicts(measured, fit_votes(measured))
    labels = spark.read.parquet(str(data_dir() / "sf0.01" / "labels.parquet"))
    judged = told.where("not base_failed").join(labels, "doc_id").select("kept", "quality").toPandas()
    assert judged["kept"][judged["quality"] == 1].mean() > 0.97
    assert judged["kept"][judged["quality"] == 0].mean() < 0.1


def test_quality_votes_leave_a_clean_corpus_alone(documents):
    measured = documents.select("doc_id", measures(F.col("text")).alias("measured"))
    opposed = F.array_contains(F.array(*votes(F.col("measured"))), -1)
    clean = measured.where(~opposed)
    assert verdicts(clean, fit_votes(clean)).where("not kept and not base_failed").count() == 0


def test_quality_of_odd_rows(odd, none):
    kept = keep_good(odd)
    assert kept.columns == odd.columns
    ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert not ids & {3, 4, 5, 6, 7, 8, 9, 11, 12}
    assert keep_good(none).count() == 0


@pytest.fixture(scope="module")
def byte_pairs():
    return read_byte_pairs(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_tokens_equal_the_tokenizer(byte_pairs):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = Tokens(byte_pairs)
    draw = random.Random(4)
    parts = [" ", "  ", "\n", "\t ", "a", "it's", "Wort", "　", "\xa0", "7", "?!", "<|endoftext|>", "é", "😀", "\r\n"]
    for text in [*(r[1] or "" for r in odd_rows()), *("".join(draw.choices(parts, k=12)) for _ in range(2000))]:
        assert tokens.encode(text).tolist() == exact.encode(text, add_special_tokens=False).ids, repr(text[:80])


def test_neighbours_equal_a_plain_ranking():
    draw = np.random.default_rng(2)
    rests = [draw.zipf(1.3, draw.integers(5, 300)).clip(max=5000).astype(np.uint16) for _ in range(400)]
    has = np.zeros((len(rests), 1 << 16), np.int64)
    for i, r in enumerate(rests):
        np.add.at(has[i], r, 1)
    docs = (has > 0).sum(axis=0)
    weights = np.where(docs > 1, np.log1p((len(rests) - docs + 0.5) / (docs + 0.5)), 0).astype(np.float32)
    lengths = np.array([len(r) for r in rests])
    gains = weights * has * (packing.K1 + 1) / (has + packing.K1 * (1 - packing.B + packing.B * lengths / lengths.mean())[:, None])
    index, unused = packing.Index(rests, weights), np.ones(len(rests), bool)
    found = 0
    for seed in range(0, 400, 10):
        unused[:] = True
        unused[seed] = False
        exact = (gains * (has[seed] > 0)).sum(axis=1) * unused
        found += len(set(index.neighbours(seed, unused)) & set(np.argsort(-exact)[:packing.NEIGHBOURS]))
    assert found >= 0.99 * 40 * packing.NEIGHBOURS


def test_packing_keeps_every_token_once(spark, odd, none, documents, byte_pairs):
    tokens = Tokens(byte_pairs)
    columns = ["doc_id", "text"]
    docs = odd.where("doc_id is not null").select(columns).distinct().unionByName(
        documents.select((F.col("doc_id") + 1000).alias("doc_id"), "text")).cache()
    texts = {r["doc_id"]: np.append(tokens.encode(r["text"] or ""), 0).astype("<u4") for r in docs.collect()}
    pieces = pack_documents(docs, byte_pairs).toPandas().sort_values(["doc_id", "start"])
    assert set(pieces["doc_id"]) == set(texts)
    for doc_id, own in pieces.groupby("doc_id"):
        at = 0
        for p in own.itertuples():
            assert p.start == at and p.doc_tokens == len(texts[doc_id])
            assert p.ids_crc32 == zlib.crc32(texts[doc_id][at:at + p.length].tobytes())
            at += p.length
        assert at == len(texts[doc_id])
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all()
    filled = pieces.groupby("sequence_id")["length"].sum()
    assert filled.max() <= 1024 and (filled < 1024).sum() <= 1
    assert pack_documents(odd, byte_pairs).agg(F.count_distinct("sequence_id")).first()[0] > 0
    assert pack_documents(none, byte_pairs).count() == 0


def test_related_documents_meet_when_there_are_many_shards(spark, byte_pairs, monkeypatch):
    """Made-up documents: 150 subjects with eight words each, in six documents of mostly common words."""
    monkeypatch.setattr(packing, "SHARD", 45)
    draw = random.Random(3)
    names = [p.decode() for p in byte_pairs["ranks"] if p[:1] == b" " and p[1:].isalpha() and p.isascii() and len(p) > 6]
    common, rare = names[:300], draw.sample(names[300:], 1200)
    rows = []
    for i in range(900):
        own = [w for w in rare[i % 150 * 8:i % 150 * 8 + 8] if draw.random() < 0.7]
        text = [*draw.choices(common, k=230), *draw.sample(rare, 4), *own * 3]
        draw.shuffle(text)
        rows.append((i, "".join(text)))
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), byte_pairs).toPandas()
    assert pieces["length"].sum() == pieces.drop_duplicates("doc_id")["doc_tokens"].sum()
    met = pieces.assign(subject=pieces["doc_id"] % 150).groupby(["sequence_id", "subject"])["doc_id"].transform("nunique") > 1
    assert met.groupby(pieces["doc_id"]).any().mean() > 0.7


def test_copies_are_spread_over_shards(spark):
    ids = np.arange(50, dtype=np.uint16).tobytes()
    rests = spark.range(4000).select(F.col("id").alias("piece"), F.lit(ids).alias("ids"))
    shared_root(spark)
    counts = [r["count"] for r in with_shard(rests, np.ones(1 << 16, np.float32), 8).groupBy("shard").count().collect()]
    assert len(counts) == 8 and max(counts) < 650
