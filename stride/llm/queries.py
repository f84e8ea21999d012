"""The pipeline's operations over a folder of tables, one query each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stride.llm.batches import bound_batches
from stride.llm.jaccard import jaccard_groups
from stride.llm.language import predicted_language, train_language_model
from stride.llm.mixing import mix_sources
from stride.llm.packing import pack_documents, read_byte_pairs
from stride.llm.quality import fit_votes, measures, verdicts
from stride.llm.shards import hilbert_shards
from stride.llm.simhash import near_duplicates
from stride.llm.token_counts import read_vocabulary, token_count
from stride.llm.url_rules import ALLOW, BLOCK, UrlRules, judged, url_host, url_path
from stride.session import shared_root
from stride.sources.tables import read_table

#: Hosts and paths to leave out, and exceptions from them.
URL_RULES = [("net/", BLOCK), ("example.net/en/", ALLOW), ("example.com/de/", BLOCK), ("org/fr/", ALLOW)]


def tokenizer_file(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a unigram model of a public vocabulary, to size a corpus before tokenizing it."""
    bound_batches(spark)
    docs = read_table(spark, folder, "documents")
    vocabulary = read_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return docs.select("doc_id", token_count(F.col("text"), vocabulary).alias("n_tokens"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document: sources weigh 3, 1 and 2 in turn and share 150% of all words."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    weight = F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.col("position") % 3 + 1).cast("int"))
    return mix_sources(docs, weight, share=1.5, most=2.0).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of each document: SimHash of four-word shingles, linked at four or fewer differing bits."""
    groups = near_duplicates(read_table(spark, folder, "documents"), words=4, distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest is held out to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_language_model(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), predicted_language(F.col("text"), model).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.rejected"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether their votes keep it."""
    shared_root(spark)
    bound_batches(spark)
    docs = read_table(spark, folder, "documents")
    measured = docs.select("doc_id", measures(F.col("text")).alias("measured")).checkpoint()
    return verdicts(measured, fit_votes(measured)).select(
        "doc_id", "measured.n_words", "measured.word_chars", "measured.n_symbols", "measured.n_dup_lines",
        "measured.n_repeat_words", "base_failed", "kept", "probability")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL lists allow or block each page, and by which rule; pages without a rule are allowed."""
    pages = read_table(spark, folder, "pages").select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    return (pages.withColumn("judged", judged(F.col("host"), F.col("path"), UrlRules(URL_RULES)))
            .select("page_id", "host", "path", "judged.rule", "judged.verdict"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 24 shards of equal counts, which keep language, source and length together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        "lang", "source", F.length(text).alias("chars"))
    return hilbert_shards(docs, ["lang", "source", "chars"], shards=24).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "row.lang", "row.source", "row.chars")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as tokens in sequences of 1024, each filled with documents that share its rare terms."""
    return pack_documents(read_table(spark, folder, "documents"), read_byte_pairs(tokenizer_file("byte_bpe_50k.json")))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles, compared exactly."""
    return jaccard_groups(read_table(spark, folder, "documents"), words=3, percent=90)
