"""Jobs over a data folder: each reads its table, applies one operator to every row and returns the result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import byte_bpe, chat, contamination, language, near_duplicates, neighbours, quality
from shelfscope.llm import ranked_search, repeated_text, sharding, token_files, warc
from shelfscope.llm.storage import shared_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file(name: str) -> bytes:
    """A tokenizer file from the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def held_out(id_column: str, parts: int, part: int) -> Column:
    """A fixed share of the documents that training never sees."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % parts == part


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, then read every record back through the index."""
    folder = shared_folder(spark, "archives")
    index = warc.write_archives(table(spark, data_dir, "pages"), folder)
    return warc.read_records(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    model = language.train(docs.where(~held_out("doc_id", 4, 2)))
    found = language.identify(F.col("text"), spark.sparkContext.broadcast(model))
    return docs.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").where(~held_out("doc_id", 3, 1)).select("doc_id", "quality")
    model = quality.train(labels, docs.where(~held_out("doc_id", 3, 1)))
    scored = docs.select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark."""
    parts = contamination.benchmark_parts(table(spark, data_dir, "benchmark"))
    found = table(spark, data_dir, "documents").select("doc_id", contamination.overlap(F.col("text"), parts).alias("found"))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        contamination.is_contaminated(F.col("found")).alias("contaminated"),
    )


def repaired_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation turn with its repaired role, rendered."""
    return chat.repair_conversations(table(spark, data_dir, "conversations"))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files and read them back."""
    folder = shared_folder(spark, "token-ids")
    manifest = token_files.write_token_files(table(spark, data_dir, "documents"), folder, vocabulary_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(manifest, folder).select(
        F.col("id").alias("doc_id"),
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to byte-level BPE ids and decode them again."""
    ranks = vocabulary_file("byte_bpe_multi_50k.tiktoken")
    encoded = table(spark, data_dir, "documents").select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all others."""
    return neighbours.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each that stays."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def text_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages seen before are removed."""
    found = repeated_text.remove_repeats(table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Put every document with its text into a shard; shards have about equal sizes.

    Checksums are taken of the texts as they lie in their shards.
    """
    docs = table(spark, data_dir, "documents")
    placed = sharding.into_shards(docs, shards, shared_folder(spark, "shards"), ["doc_id", "text"])
    return placed.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def documents_for_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs, items = table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    return ranked_search.ranked(docs, items, shared_folder(spark, "search"))
