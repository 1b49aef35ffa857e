"""Packing by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are the powers of two in n (whole
sequences of the longest length first). Each piece is a sequence of its own, so none crosses
documents and none needs padding, and training draws batches from one length at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import slices, stored
from tidemark.llm.tokens import text_encoder

ID_BYTES = 4


def binary_pieces(tokens: int, longest: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document, longest first."""
    pieces = [(start, longest) for start in range(0, tokens - longest + 1, longest)]
    start, length = len(pieces) * longest, longest
    while start < tokens:
        length //= 2
        if tokens - start >= length:
            pieces.append((start, length))
            start += length
    return pieces


def cut_to_lengths(docs: DataFrame, tokenizer: str, doc_id: str, text: str, end_id: int, longest: int, *carried: Column, special_tokens: bool = False) -> DataFrame:
    """``doc_id``, ``start``, ``length``, ``ids`` and ``doc_tokens`` of every piece, and the carried columns."""
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    end = end_id.to_bytes(ID_BYTES, "little")
    rows_in = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"), *carried)
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows_in.schema if f.name != "text")
    names = [f.name for f in rows_in.schema if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer, special_tokens)
        for batch in slices(batches):
            rows, starts, lengths, parts, totals = [], [], [], [], []
            for row, value in enumerate(batch.column(1).to_pylist()):
                ids = encode(value) + end
                total = len(ids) // ID_BYTES
                for start, length in binary_pieces(total, longest):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    parts.append(ids[start * ID_BYTES : (start + length) * ID_BYTES])
                    totals.append(total)
            long, at = pa.int64(), pa.array(rows, pa.int32())
            columns = [*(c.take(at) for i, c in enumerate(batch.columns) if i != 1), pa.array(starts, long), pa.array(lengths, long), pa.array(parts, pa.binary()), pa.array(totals, long)]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "start", "length", "ids", "doc_tokens"])

    return rows_in.mapInArrow(run, f"{kept}, start bigint, length bigint, ids binary, doc_tokens bigint")


def pack_by_length(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 1, longest: int = 2048, special_tokens: bool = False) -> DataFrame:
    """One row per sequence: its document, where it starts there, its length and its ids.

    ``tokenizer`` is a tokenizer definition (JSON text); ``longest`` a power of two. Each
    document gets ``end_id`` after its last token, so a NULL or empty text gives one sequence
    of length 1. ``ids`` holds little-endian unsigned 32-bit integers. Rows that repeat an id
    are packed each on its own; other columns are ignored. Sequences of equal length are
    dealt to the same partitions, and Spark splits lengths that hold much of the data.
    Names of special tokens in a text are ordinary text unless ``special_tokens`` is set.
    """
    pieces = cut_to_lengths(docs, tokenizer, doc_id, text, end_id, longest, special_tokens=special_tokens)
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).hint("rebalance", F.col("length"))


def stored_place(docs: DataFrame) -> Column:
    """Where a row of ``docs`` stands in the files it is read from, in the order Spark wrote them.

    Spark reads files in another order than it wrote them. Rows that a join made come from no
    one file; their place is that in the plan.
    """
    file, row = F.input_file_name(), F.monotonically_increasing_id()
    try:
        docs.select(file)
    except AnalysisException as e:
        if e.getCondition() != "MULTI_SOURCES_UNSUPPORTED_FOR_EXPRESSION":
            raise
        return F.struct(row.alias("row"))
    return F.struct(F.length(file).alias("digits"), file.alias("file"), F.input_file_block_start().alias("block"), row.alias("row"))


def pack_in_order(docs: DataFrame, tokenizer: str, folder: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 1, longest: int = 2048, special_tokens: bool = False) -> DataFrame:
    """The sequences of :func:`pack_by_length`, those of each length in the documents' order.

    The order is the one that ``docs`` was written in, so a mixture of sources holds for the
    batches that training draws from any length. ``sequence_id`` ascends with it. Pieces are
    written to ``folder`` on shared storage first, as sorting them would encode texts twice.
    """
    pieces = stored(cut_to_lengths(docs, tokenizer, doc_id, text, end_id, longest, stored_place(docs).alias("place"), special_tokens=special_tokens), folder, "pieces")
    return pieces.sort("length", "place", "start").drop("place").withColumn("sequence_id", F.monotonically_increasing_id())
