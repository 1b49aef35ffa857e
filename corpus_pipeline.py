"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the catalog's folder.
All but the last return documents with the columns they got, whatever these are called. An
empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import shared_folder, stored, table
from tidemark.llm.content_sort import exact_groups
from tidemark.llm.mixing import mix_sources, smoothed_weights
from tidemark.llm.packing import pack_in_order
from tidemark.llm.quality import with_repetition
from tidemark.llm.queries import tokenizer
from tidemark.llm.simhash import near_duplicates


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves too much.

    NULL and empty texts have no words and go. Each row is judged on its own, so repeated rows
    stay or go together.
    """
    return with_repetition(docs).where("kept").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the smallest id.

    A NULL text equals an empty one. Of rows that repeat the smallest id one stays, and rows
    without an id stay only where no copy has one.
    """
    return exact_groups(docs).where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Rows are told apart by a key of their own, so repeated and missing ids do not matter: of
    several rows with the smallest id one stays, and rows without an id count as the largest.
    """
    keyed = stored(docs.withColumn("_row", F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.monotonically_increasing_id().alias("number"))), shared_folder(spark, "near-copies"), "keyed")
    groups = near_duplicates(keyed, doc_id="_row").where("doc_id <> component_id").select(F.col("doc_id.number").alias("_number"))
    return keyed.join(groups, F.col("_row.number") == F.col("_number"), "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in the order of the source mixture.

    All rows stay, repeated ones too. NULL is a source like others; NULL and empty texts take
    up a few bytes of the mixture.
    """
    return mix_sources(docs, smoothed_weights(docs)).orderBy("slot", "place", "doc_id").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents and cut them into sequences of binary lengths, each in the mixture's order.

    A NULL or empty text gives one sequence with the end token alone; repeated rows are packed
    each on its own.
    """
    return pack_in_order(docs, tokenizer("word_bpe_49k.json"), shared_folder(spark, "packing"), special_tokens=True)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the catalog's documents, each written to shared storage."""
    folder = shared_folder(spark, "corpus")
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, data_dir), folder, f"stage-{number}")
    return docs
