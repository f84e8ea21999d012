"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, as a table with the columns of
``documents``; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stride.llm.language import predicted_language, train_language_model
from stride.llm.mixing import emit_copies, mix_sources
from stride.llm.packing import pack_documents, read_byte_pairs
from stride.llm.quality import keep_good
from stride.llm.queries import tokenizer_file
from stride.llm.simhash import drop_near_duplicates
from stride.session import new_work_dir
from stride.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are near enough to a language of the corpus."""
    model = train_language_model(docs)
    return (docs.select(F.struct("*").alias("doc"), predicted_language(F.col("text"), model).alias("told"))
            .where("not told.rejected").select("doc.*"))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules together take for good."""
    return keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, words=4, distance=4)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: sources weigh 3, 1 and 2 in turn."""
    weight = F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.col("position") % 3 + 1).cast("int"))
    return emit_copies(mix_sources(docs, weight, share=1.5, most=2.0))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in sequences of 1024 tokens."""
    return pack_documents(docs, read_byte_pairs(tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written to the shared folder and read again."""
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
