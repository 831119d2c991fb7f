"""A training corpus from raw documents: known languages, no near-duplicates, no repeated passages, no
benchmark passages, as token ids.

Each stage takes the documents that the stage before it kept. `run` writes every stage's result as
Parquet in the shared folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import byte_bpe, contamination, language, near_duplicates, repeated_text
from shelfscope.llm.numbering import NUMBER, numbered
from shelfscope.llm.queries import table, vocabulary_file
from shelfscope.llm.storage import shared_folder


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any recognisable language: null texts and those without letters.

    Without labelled documents no language can be told from another, and every text with letters stays.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.identify(F.col("text"), spark.sparkContext.broadcast(model))["lang"] != language.UNKNOWN)


def one_of_each_family(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, one with the smallest id; an id may have several texts."""
    rows = numbered(docs)
    copies = near_duplicates.near_duplicates(rows, NUMBER).where("NOT kept").select(F.col("doc_id").alias(NUMBER))
    return rows.join(copies, NUMBER, "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occurred before; every document stays, with what is left of its text."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    rows = numbered(docs).withColumnRenamed("doc_id", "own_id")
    left = repeated_text.remove_repeats(rows, NUMBER, carried=["own_id", *others]).drop("doc_id").withColumnRenamed("own_id", "doc_id")
    left = left.withColumn("text", repeated_text.as_text(F.col("kept")))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages to a notable extent."""
    parts = contamination.benchmark_parts(table(spark, data_dir, "benchmark"))
    return docs.where(~contamination.is_contaminated(contamination.overlap(F.col("text"), parts)))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again."""
    ranks = vocabulary_file("byte_bpe_multi_50k.tiktoken")
    encoded = docs.select("doc_id", "lang", "source", byte_bpe.encode_verified(F.col("text"), ranks).alias("encoded"))
    return encoded.select("doc_id", "lang", "source", "encoded.ids", F.size("encoded.ids").cast("long").alias("n_tokens"), "encoded.intact")


STAGES = [
    ("known languages", known_languages),
    ("one of each family", one_of_each_family),
    ("without repeated passages", without_repeated_passages),
    ("without benchmark passages", without_benchmark),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder."""
    folder = shared_folder(spark, "corpus")
    docs = table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
