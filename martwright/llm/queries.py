"""The corpus operators applied to a folder of tables, each to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.decontamination import benchmark_hits, contaminated
from martwright.llm.lexical_search import search_documents
from martwright.llm.packing import pack_documents
from martwright.llm.personal_data import personal_data
from martwright.llm.quality import train_quality_model
from martwright.llm.simhash_dedup import near_duplicate_groups
from martwright.llm.source_divergence import source_divergence
from martwright.llm.source_mixing import mix_sources
from martwright.llm.substring_dedup import remove_repeated_passages
from martwright.llm.token_counts import count_tokens
from martwright.workspace import read_table


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document loses because 50 of them in a row stand in an earlier document too."""
    edited = remove_repeated_passages(read_table(spark, data_dir, "documents"), window=50)
    return edited.select("doc_id", "n_words", "n_removed", "kept_sha256")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in training sequences of 1024 tokens."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the first document of its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items each document repeats 13 words of, and whether they make up a twentieth of it."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), phrase_words=13)
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        contaminated(F.struct("n_hit", "n_words")).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens and words of each document under a unigram model of the vocabulary in TOKENIZER_DIR."""
    return count_tokens(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of each document by a classifier that learnt from two thirds of the labels; ``held_out`` marks the rest."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_quality_model(documents, read_table(spark, data_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data of each kind each document holds, and where."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", personal_data("text").alias("spans"))
    by_pattern = F.filter("spans", lambda span: span["by_pattern"])
    count = lambda kind: F.size(F.filter(by_pattern, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return documents.select(
        "doc_id",
        *map(count, ("email", "ip", "card", "phone")),
        F.sha2(listed(by_pattern), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def term_shares_of_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and the terms that each uses more than usual."""
    return source_divergence(read_table(spark, data_dir, "documents"), least_documents=30)


def documents_like_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), top=10)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the sources, weighted 5, 2 and 1 in turn, takes of each document."""
    mix = mix_sources(read_table(spark, data_dir, "documents"), weights=(5, 2, 1), most_copies=3)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
