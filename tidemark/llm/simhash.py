"""Near duplicates by SimHash fingerprints that differ in few bits.

A fingerprint is cut into three segments. Two fingerprints within two bits leave at least one
segment without errors, and the next segment has at most two, so the pair agrees on one
segment's bits and on one Golay key of the next. Those keys find the candidates. Candidates
are verified exactly, again by equality: two 64-bit strings lie within two bits if and only if
some string is at most one bit from both. At most 65 fingerprints surround such a string, so
no group is ever large, however many copies a text has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import shared_folder, slices, stored
from tidemark.llm.components import connected_components
from tidemark.llm.golay import keys_within_two

SEED = 42
#: (lowest bit, width) of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_DISTANCE = 2


def fingerprint(text: str, shingle: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 if it has no word.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text
    of fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
    digests = np.frombuffer(b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles]), dtype=np.uint8).reshape(-1, 8)
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(digests), 1 << 16):
        votes += np.unpackbits(digests[start : start + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(digests)).view(">i8")[0])


def with_fingerprints(df: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a long) of every row; NULL counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = [fingerprint(t or "", shingle) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], names=["doc_id", "bits"])

    return df.select(F.col(doc_id), F.col(text).cast("string")).mapInArrow(run, f"doc_id {df.schema[doc_id].dataType.simpleString()}, bits bigint")


def golay_keys(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints: (row of the fingerprint, key), without repeats in a row."""
    unsigned = bits.view(np.uint64)
    parts = [((unsigned >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    rows, keys = [], []
    for i, exact in enumerate(parts):
        after = (i + 1) % len(SEGMENTS)
        codes = np.sort(keys_within_two(parts[after], SEGMENTS[after][1]), axis=1)
        new = np.c_[np.ones(len(bits), dtype=bool), codes[:, 1:] != codes[:, :-1]]
        row, column = np.nonzero(new)
        rows.append(row)
        keys.append((i << 34) | (exact[row] << 12) | codes[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def candidates(prints: DataFrame) -> DataFrame:
    """Different fingerprints (``bits``) that share a key with another one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 14):
            bits = batch.column(0).to_numpy(zero_copy_only=False)
            rows, keys = golay_keys(bits)
            yield pa.RecordBatch.from_arrays([pa.array(bits[rows]), pa.array(keys)], names=["bits", "key"])

    keyed = prints.select("bits").mapInArrow(run, "bits bigint, key bigint")
    shared = keyed.groupBy("key").agg(F.min("bits").alias("low"), F.max("bits").alias("high")).where("low <> high").select("key")
    return keyed.join(shared, "key", "left_semi").select("bits").distinct()


def links(found: DataFrame) -> DataFrame:
    """Pairs of fingerprints within two bits that connect all such pairs.

    Each candidate is placed at itself and its 64 one-bit neighbours; those that meet there
    are linked to the smallest of them, which is within two bits of all.
    """
    near = F.concat(F.array(F.lit(0).cast("long")), F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    placed = found.select("bits", F.explode(near).alias("flip")).select("bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("middle"))
    hub = F.min("bits").over(Window.partitionBy("middle"))
    return placed.select("bits", hub.alias("hub")).where("bits <> hub").distinct()


def near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Rows whose fingerprints differ in at most two bits are linked, and ``component_id`` is the
    smallest ``doc_id`` that links lead to. Empty and NULL texts have fingerprint 0 and are
    linked like any other. A NULL ``doc_id`` never names a component unless all are NULL.
    Other columns are ignored.
    """
    folder = shared_folder(df.sparkSession, "near-duplicates")
    marked = stored(with_fingerprints(df, doc_id, text, shingle), folder, "fingerprints")
    prints = marked.groupBy("bits").agg(F.min("doc_id").alias("first"))
    components = connected_components(links(candidates(prints)), folder)
    rooted = prints.join(components, F.col("bits") == F.col("node"), "left").select("bits", "first", F.coalesce("component", "bits").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(names, "root").select("bits", "component_id")
    return marked.join(named, "bits").select("doc_id", as_hex("bits").alias("fingerprint"), "component_id")


def as_hex(bits: str) -> Column:
    return F.lower(F.lpad(F.hex(bits), 16, "0"))
