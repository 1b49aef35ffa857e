"""Aligning the tokens that two tokenizers make of the same text.

Both tokenizers report where their tokens lie in the text. These spans are coarse: a character
of several bytes can be spread over several tokens, which then share its span, and there the
decoded bytes of the tokens tell where each ends. Where tokens of both end at the same byte, the
text is cut into groups, and tokens that share bytes are linked. How many documents hold a
pair of ids linked shows which ids stand for each other.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.llm.common import file_system, shared_folder, slices, stored
from tidemark.llm.tokens import LETTERS, SPACE

#: Punctuation that often follows a word, and the line feed.
AFTER_WORD = ".,;:!?\n"
#: Links after which a task stores a block of documents.
BLOCK = 4_000_000
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def byte_alphabet() -> dict[str, int]:
    """The byte that each character stands for in the vocabulary of a byte-level tokenizer.

    Printable bytes stand for themselves, the others follow in order from U+0100.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(0x100) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def token_ends(spans: list[tuple[int, int]], pieces: list[bytes]) -> list[int]:
    """Where each token ends, from byte spans; tokens that hold part of a span end by their bytes."""
    ends, end = [], 0
    for (start, stop), piece in zip(spans, pieces, strict=True):
        size = len(piece)
        end = stop if stop - start == size else end + size
        ends.append(end)
    return ends


def groups_and_links(a_ids: list[int], a_ends: list[int], b_ids: list[int], b_ends: list[int]) -> tuple[list[str], list[int]]:
    """Groups of tokens between common ends, as ``a1,a2|b1``, and all pairs that share bytes.

    A pair is one number with the first id in its upper half.
    """
    groups, links = [], []
    i = j = 0
    a, b, left, right = a_ids[0], b_ids[0], str(a_ids[0]), str(b_ids[0])
    while True:
        links.append(a << 32 | b)
        over = a_ends[i] - b_ends[j]
        if over <= 0:
            i += 1
        if over >= 0:
            j += 1
        if not over:
            groups.append(f"{left}|{right}")
            if i == len(a_ids):
                return groups, links
            a, b = a_ids[i], b_ids[j]
            left, right = str(a), str(b)
        elif over < 0:
            a = a_ids[i]
            left = f"{left},{a}"
        else:
            b = b_ids[j]
            right = f"{right},{b}"


class Aligner:
    """Aligns whole texts, each with a space before it, stretch by stretch.

    ``a`` is the definition of a byte-level tokenizer, ``b`` a sentencepiece model. A stretch
    is a piece of text at whose ends both tokenizers always end a token: before a space that
    follows other text, and between a letter and punctuation. Stretches repeat, so each is
    aligned once per worker. The table starts anew at ``limit`` stretches and takes over what is
    used again.
    """

    def __init__(self, a: str, b: bytes, limit: int = 300_000, longest: int = 48):
        self.a, self.b = Tokenizer.from_str(a), SentencePieceProcessor(model_proto=b)
        self.a.encode_special_tokens = True
        alphabet = byte_alphabet()
        self.a_bytes = {i: bytes(alphabet.get(c, 0) for c in t) for t, i in self.a.get_vocab(with_added_tokens=False).items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("the sentencepiece model has pieces across words")
        joined = {p[i + 1] for p in pieces for i in range(len(p) - 1) if re.match(f"[{LETTERS}]", p[i])}
        stops = "".join(c for c in AFTER_WORD if c not in joined)
        self.stretches = re.compile(f" ?[{LETTERS}]++(?=[ {stops}]|\\Z)|.+?(?:(?<=[^{SPACE}])(?= )|\\Z)", re.DOTALL)
        self.known: dict[str, tuple | None] = {}
        self.before: dict[str, tuple | None] = {}
        self.limit, self.longest = limit, longest

    def _stretch(self, text: str) -> tuple | None:
        """The alignment of a stretch that is not in the table."""
        result = self.before[text] if text in self.before else self._align(text)
        if len(text) <= self.longest:
            if len(self.known) >= self.limit:
                self.known, self.before = {}, self.known
            self.known[text] = result
        return result

    def _align(self, text: str) -> tuple | None:
        """(tokens of a, of b, groups, links, the groups' text, the pairs); None if bytes differ."""
        data, found = text.encode(), self.a.encode(text, add_special_tokens=False)
        a_ids, a_spans = found.ids, found.offsets
        if len(data) > len(text):
            at = [0, *accumulate(len(c.encode()) for c in text)]
            a_spans = [(at[start], at[stop]) for start, stop in a_spans]
        # After a letter, no space is put before the stretch; the letter is the first token.
        tokens = self.b.encode("a" + text, return_type="proto").pieces[1:]
        b_ids = [t.id for t in tokens]
        a_pieces, b_pieces = [self.a_bytes[i] for i in a_ids], [self.b_bytes[i] for i in b_ids]
        if not b"".join(a_pieces) == data == b"".join(b_pieces):
            return None
        b_ends = token_ends([(t.begin - 1, t.end - 1) for t in tokens], b_pieces)
        groups, links = groups_and_links(a_ids, token_ends(a_spans, a_pieces), b_ids, b_ends)
        return len(a_ids), len(b_ids), len(groups), len(links), ";".join(groups), array("q", links).tobytes()

    def __call__(self, text: str | None) -> tuple[list[int], str, np.ndarray]:
        """``MEASURES``, the digest of the groups, and the linked pairs (first id in the upper half)."""
        parts = [self.known[s] if s in self.known else self._stretch(s) for s in self.stretches.findall(" " + text)] if text else []
        if not parts or None in parts:
            return [0] * 4, "", np.zeros(0, np.int64)
        *counts, groups, pairs = zip(*parts, strict=True)
        return [sum(c) for c in counts], hashlib.sha256(";".join(groups).encode()).hexdigest(), np.frombuffer(b"".join(pairs), np.int64)


@cache
def _aligner(a: str, b: bytes) -> Aligner:
    return Aligner(a, b)


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(values))


class Block:
    """Aligned documents of one file: each names its pairs by their place in the block's list."""

    def __init__(self) -> None:
        self.keys: list[pa.Array] = []
        self.counts: list[list[int]] = []
        self.digests: list[str] = []
        self.links: list[np.ndarray] = []
        self.size = 0

    def add(self, counts: list[int], digest: str, links: np.ndarray) -> None:
        self.counts.append(counts)
        self.digests.append(digest)
        self.links.append(links)
        self.size += len(links) + 100  # documents without links take room too

    def write(self, folder: str) -> pa.RecordBatch:
        """Store the documents; the result names the file, its pairs and the documents with each."""
        pairs, place = np.unique(np.concatenate(self.links), return_inverse=True)
        owner = np.repeat(np.arange(len(self.links)), [len(x) for x in self.links])
        held, times = np.unique(owner * max(len(pairs), 1) + place, return_counts=True)
        owner, place = np.divmod(held, max(len(pairs), 1))
        sizes = np.bincount(owner, minlength=len(self.links))
        columns = [pa.concat_arrays(self.keys), *(pa.array(c, pa.int64()) for c in zip(*self.counts, strict=True)), pa.array(self.digests), _lists(sizes, place.astype(np.uint32)), _lists(sizes, times.astype(np.uint32))]
        rows = pa.RecordBatch.from_arrays(columns, names=["doc_id", *MEASURES, "groups_sha256", "place", "times"])
        path = f"{folder}/{uuid.uuid4().hex}.arrow"
        system, name = file_system(path)
        system.create_dir(name.rpartition("/")[0], recursive=True)
        with system.open_output_stream(name, compression=None) as sink, pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_batch(rows)
        documents = np.bincount(place, minlength=len(pairs))
        return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([pairs]), pa.array([documents])], names=["path", "pairs", "documents"])


def align_tokens(docs: DataFrame, a: str, b: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers align in each document, and how usual its links are.

    ``a`` is the definition of a byte-level tokenizer, which gets the text with a space before
    it, and ``b`` a sentencepiece model, which adds that space itself. Result: ``doc_id``;
    the tokens ``n_a`` and ``n_b``; ``n_groups`` between common ends; ``n_links``, the pairs of
    tokens that share bytes; ``n_best``, the links whose pair of ids is linked in as many
    documents as any pair with the same first id; ``count_sum``, these numbers of documents
    summed over the links; and ``groups_sha256``, the digest of ``a1,a2|b1;a3|b2,b3``.

    NULL and empty texts have no tokens, nor do texts that a tokenizer changes: zeros and an
    empty digest. Names of special tokens are ordinary text. Rows that repeat an id count each
    on its own; other columns are ignored.
    """
    folder = shared_folder(docs.sparkSession, "alignment")
    kind = docs.select(F.col(doc_id).alias("doc_id")).schema[0].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned, block = _aligner(a, b), Block()
        for batch in slices(batches):
            for row, value in enumerate(batch.column(1).to_pylist()):
                block.add(*aligned(value))
                block.keys.append(batch.column(0).slice(row, 1))
                if block.size >= BLOCK:
                    yield block.write(folder)
                    block = Block()
        if block.keys:
            yield block.write(folder)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, counted in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                place, documents, best = (x.to_numpy(zero_copy_only=False) for x in counted.values.flatten())
                order = np.argsort(place)
                documents, best = documents[order], best[order]
                system, name = file_system(path)
                with system.open_input_file(name) as source:
                    for rows in pa.ipc.open_stream(source):
                        ends, places, times = rows["place"].offsets.to_numpy(), rows["place"].values.to_numpy(), rows["times"].values.to_numpy().astype(np.int64)
                        sums = [np.r_[0, np.cumsum(times * x[places])] for x in (best, documents)]
                        columns = [*rows.columns[:5], *(pa.array(s[ends[1:]] - s[ends[:-1]]) for s in sums), rows["groups_sha256"]]
                        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *MEASURES, "n_best", "count_sum", "groups_sha256"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    blocks = stored(rows.mapInArrow(align, "path string, pairs array<bigint>, documents array<bigint>"), folder, "blocks")
    held = blocks.select("path", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "x")).select("path", "place", "x.pairs", "x.documents")
    counts = held.groupBy("pairs").agg(F.sum("documents").alias("documents")).withColumn("a", F.shiftright("pairs", 32))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    rated = counts.join(most, "a").select("pairs", "documents", (F.col("documents") == F.col("most")).cast("int").alias("best"))
    # Each block gets the counts of its own pairs, which are as many as a block can hold.
    known = held.select("path", "place", "pairs").join(rated, "pairs").groupBy("path").agg(F.collect_list(F.struct("place", "documents", "best")).alias("counted"))
    files = blocks.select("path").join(known, "path", "left").select("path", F.coalesce("counted", F.array().cast("array<struct<place:int,documents:bigint,best:int>>")).alias("counted"))
    measures = ", ".join(f"{m} bigint" for m in [*MEASURES, "n_best", "count_sum"])
    return files.repartition(max(1, blocks.count()), "path").mapInArrow(rate, f"doc_id {kind}, {measures}, groups_sha256 string")
