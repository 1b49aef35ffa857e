"""The operators applied to whole tables of a catalog with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import alignment, attribution, bin_packing, content_sort, extraction, mixing, packing, quality, shards, simhash, token_files, warc
from tidemark.llm.common import table
from tidemark.llm.tokens import read_definition

SHARDS = 24


def tokenizer(name: str) -> str:
    """A tokenizer definition from the folder that TOKENIZER_DIR names."""
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def model(name: str) -> bytes:
    """A sentencepiece model from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition figures of every document and whether the quality rules keep it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.with_repetition(docs).select("doc_id", *quality.MEASURES, "base_failed", "kept")


def binary_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training sequence of the documents, cut to powers of two."""
    pieces = packing.pack_by_length(table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"), special_tokens=True)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's block and slot in a mixture that favours small sources."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, mixing.smoothed_weights(docs))
    return mixed.select("doc_id", "source", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("text_bytes"), "block", "slot", "place")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of all pages, written to Zstandard archives and read back."""
    records = warc.archived(table(spark, data_dir, "pages"), payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it is in."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def tokens_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text."""
    return attribution.section_tokens(table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that every document is in."""
    groups = content_sort.exact_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract_text(table(spark, data_dir, "pages"))


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document lies in the token files, read back from them."""
    return token_files.token_files(table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"), special_tokens=True)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document; shards differ by one row at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = table(spark, data_dir, "documents").select("doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(F.encode(text, "utf-8")).alias("text_crc32"))
    placed = shards.stratified_shards(docs, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def few_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document lies in as few training sequences of one length as can be."""
    pieces = bin_packing.pack_tightly(table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"), special_tokens=True)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a sentencepiece model align in every document."""
    found = alignment.align_tokens(table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"), model("piece_bpe_32k.model"))
    return found.select("doc_id", *alignment.MEASURES, "n_best", "count_sum", "groups_sha256")
