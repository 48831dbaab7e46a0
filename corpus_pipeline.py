"""From raw documents to packed training sequences, in five stored stages.

Run it with ``run(spark, folder)`` on a folder that holds the tables
``documents``, ``labels`` and ``benchmark``, or call the stages one by one.
Each stage takes all documents that the stage before it kept. NULL and empty
texts, NULL ids, repeated rows, empty tables and further columns pass every
stage; what becomes of them is said at the stages that decide it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.decontamination import contaminated, with_benchmark_hits
from martwright.llm.packing import pack_documents
from martwright.llm.personal_data import without_personal_data
from martwright.llm.quality import train_quality_model
from martwright.llm.simhash_dedup import near_duplicate_groups
from martwright.workspace import read_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones, holds for bad.

    NULL and empty texts are judged like any other.
    """
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score("text") >= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows with a NULL id stay; rows that share the id of a kept document are that document and stay.
    """
    groups = near_duplicate_groups(docs, shingle_words=4, max_distance=4)
    return docs.join(groups.where("doc_id > component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats 13 words in a row of a benchmark item."""
    found = with_benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"), phrase_words=13, hits_column="__hits")
    return found.where(~contaminated(found["__hits"])).drop("__hits")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind and set ``n_chars`` anew; NULL texts stay as they are."""
    texts = docs.withColumn("text", without_personal_data("text"))
    return texts.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1024 tokens; a document without text is its end token."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated_documents),
    ("personal_data", mask_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
