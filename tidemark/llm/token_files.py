"""Token ids in Arrow files of equal-length sequences.

Documents are laid end to end and cut into sequences. Each record batch holds them as
fixed-size lists, so a reader that maps the file finds sequence i by arithmetic and uses its
ids and mask in place. A small column names the documents that end in each sequence, which
makes the files complete in themselves.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import file_system, shared_folder, slices, stored
from tidemark.llm.tokens import text_encoder

SEQUENCES_PER_BATCH = 512


def file_schema(length: int, wide: bool) -> pa.Schema:
    """``ids`` and ``mask`` (true for tokens, false for padding) of each sequence, and ``ends``:
    the documents that end in it, with the position after their last token."""
    ends = pa.list_(pa.struct([("doc_id", pa.int64()), ("position", pa.int32())]))
    return pa.schema([("ids", pa.list_(pa.uint32() if wide else pa.uint16(), length)), ("mask", pa.list_(pa.bool_(), length)), ("ends", ends)])


class SequenceWriter:
    """Appends documents to one Arrow file; the last sequence is padded with zeros."""

    def __init__(self, sink: pa.NativeFile, length: int, wide: bool):
        self.length, self.schema = length, file_schema(length, wide)
        self.kind = np.uint32 if wide else np.uint16
        self.file = pa.ipc.new_file(sink, self.schema)
        self.parts: list[np.ndarray] = []
        self.held = self.tokens = 0
        self.ends: list[tuple[int, int | None]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.parts.append(ids.astype(self.kind))
        self.held += len(ids)
        self.tokens += len(ids)
        self.ends.append((self.held, doc_id))
        if self.held >= self.length * SEQUENCES_PER_BATCH:
            self._write(self.held // self.length)

    def _write(self, sequences: int) -> None:
        ids = np.concatenate(self.parts) if self.parts else np.zeros(0, self.kind)
        size = sequences * self.length
        now, rest = ids[:size], ids[size:]
        mask = np.arange(size) < len(now)
        now = np.pad(now, (0, size - len(now)))
        lists: list[list[dict]] = [[] for _ in range(sequences)]
        later = []
        for end, doc_id in self.ends:
            if end <= size:
                row = (end - 1) // self.length
                lists[row].append({"doc_id": doc_id, "position": end - row * self.length})
            else:
                later.append((end - size, doc_id))
        for start in range(0, sequences, SEQUENCES_PER_BATCH):
            cut = slice(start * self.length, (start + SEQUENCES_PER_BATCH) * self.length)
            columns = [
                pa.FixedSizeListArray.from_arrays(pa.array(now[cut]), self.length),
                pa.FixedSizeListArray.from_arrays(pa.array(mask[cut]), self.length),
                pa.array(lists[start : start + SEQUENCES_PER_BATCH], self.schema.field("ends").type),
            ]
            self.file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))
        self.parts, self.held, self.ends = [rest], len(rest), later

    def close(self) -> None:
        if self.held:
            self._write(-(-self.held // self.length))
        self.file.close()


def read_documents(source: pa.NativeFile) -> Iterator[tuple[int | None, int, int, int]]:
    """(doc_id, start, tokens, CRC-32 of the ids as 32-bit integers) of each document."""
    file = pa.ipc.open_file(source)
    start = tokens = crc = 0
    for number in range(file.num_record_batches):
        batch = file.get_batch(number)
        length = batch.schema.field("ids").type.list_size
        ids = batch.column(0).flatten().to_numpy()
        used = int(np.count_nonzero(batch.column(1).flatten().to_numpy(zero_copy_only=False)))
        at = 0
        for row, ends in enumerate(batch.column(2).to_pylist()):
            for end in ends:
                stop = row * length + end["position"]
                crc = zlib.crc32(ids[at:stop].astype("<u4").tobytes(), crc)
                tokens += stop - at
                yield end["doc_id"], start, tokens, crc
                start, tokens, crc, at = start + tokens, 0, 0, stop
        crc = zlib.crc32(ids[at:used].astype("<u4").tobytes(), crc)
        tokens += used - at


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 0, length: int = 2048, special_tokens: bool = False) -> DataFrame:
    """Write documents in ascending order of id and return the files.

    ``end_id`` follows each document. The result has ``path``, ``start`` (tokens in earlier
    files), ``tokens`` and ``documents``. NULL texts count as empty, NULL ids come first, and
    rows that repeat an id stand side by side, ordered by a hash of their text. Ids take two
    bytes each if the vocabulary allows it. Other columns are ignored. A task that runs twice
    leaves an extra file that the returned list does not name. Names of special tokens in a
    text are ordinary text unless ``special_tokens`` is set.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer, special_tokens)
        wide = max(encode.tokenizer.get_vocab_size(), end_id + 1) > 1 << 16
        path = f"{folder}/tokens-{uuid.uuid4().hex}.arrow"
        system, name = file_system(path)
        system.create_dir(name.rpartition("/")[0], recursive=True)
        first, documents = None, 0
        with system.open_output_stream(name, compression=None) as sink:
            writer = SequenceWriter(sink, length, wide)
            for batch in slices(batches):
                for key, tie, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    first = first or (key, tie)
                    documents += 1
                    writer.add(key, np.append(np.frombuffer(encode(value), "<u4"), np.uint32(end_id)))
            writer.close()
        if first:
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in ((path, pa.string()), (first[0], pa.int64()), (first[1], pa.int64()), (writer.tokens, pa.int64()), (documents, pa.int64()))], names=["path", "first", "tie", "tokens", "documents"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(F.col(text)).alias("tie"), F.col(text).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    files = stored(ordered.mapInArrow(run, "path string, first bigint, tie bigint, tokens bigint, documents bigint"), folder, "files")
    # One row per file: a window over them all stays small.
    earlier = Window.orderBy("first", "tie", "path").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"), "tokens", "documents")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in the files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                system, name = file_system(path)
                with system.open_input_file(name) as source:
                    found = [(d, base + s, n, c) for d, s, n, c in read_documents(source)]
                columns = [pa.array(c, pa.int64()) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # A row stands for a whole file, so the number of tasks follows the files, not the bytes.
    return files.select("path", "start").repartition(max(1, files.count())).mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_files(docs: DataFrame, tokenizer: str, **options) -> DataFrame:
    """Write documents to new token files on shared storage and read them back."""
    return read_token_files(write_token_files(docs, tokenizer, shared_folder(docs.sparkSession, "token-files"), **options))
