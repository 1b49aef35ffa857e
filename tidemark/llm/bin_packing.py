"""Packing documents into few sequences of one length by a configuration linear program.

How many pieces of each length there are is all that packing depends on, and a sequence can
hold only so many lengths. So the whole corpus shrinks to a histogram. A configuration is a
set of lengths that fits into a sequence; the linear program asks how often to use each so
that all pieces are covered by the fewest sequences. It is solved by multiplicative weights:
each length has a price that falls as it gets covered, and a knapsack finds the configuration
of the highest price. Rounding down leaves few pieces over, which go where they fit best.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import file_system, shared_folder, slices, stored
from tidemark.llm.tokens import text_encoder

#: How fast a length's price falls while it gets covered.
RATE = 0.3
#: Part of a length's pieces that one step covers at most.
STEP = 0.5


def best_configuration(prices: np.ndarray) -> np.ndarray:
    """Copies of each length (by index) in the configuration of the highest price.

    The sequence is as long as the largest index. This is the unbounded knapsack.
    """
    size = len(prices) - 1
    best, last = np.zeros(size + 1), np.zeros(size + 1, dtype=np.int64)
    backward = np.zeros(size + 1)  # best, from right to left, so that each step adds two plain slices
    for room in range(1, size + 1):
        values = prices[1 : room + 1] + backward[size - room + 1 : size + 1]
        choice = int(values.argmax())
        if values[choice] > best[room - 1]:
            best[room], last[room] = values[choice], choice + 1
        else:
            best[room] = best[room - 1]
        backward[size - room] = best[room]
    copies, room = np.zeros(size + 1, dtype=np.int64), size
    while room > 0:
        copies[last[room]] += last[room] > 0
        room -= max(last[room], 1)
    return copies


def solve_configurations(counts: np.ndarray) -> list[tuple[np.ndarray, float]]:
    """Configurations and how often to use each, in fractions, to cover ``counts`` pieces per length.

    Long pieces start with the higher price for their size, since short ones fit in anywhere
    and are best kept for the end.
    """
    share = np.arange(len(counts)) / (len(counts) - 1)
    start = share * (1 + share / 2)
    left, found = counts.astype(float), []
    while left.any():
        copies = best_configuration(np.where(left > 0, start * np.exp(RATE * left / np.maximum(counts, 1)), 0))
        used = copies > 0
        times = min((left[used] / copies[used]).min(), STEP * (counts[used] / copies[used]).min())
        left[used] -= times * copies[used]
        left[left < 1e-7 * counts] = 0
        found.append((copies, times))
    return found


@dataclass
class Plan:
    """Places of the pieces of each length below that of a sequence, numbered from 0.

    Run i puts pieces ``first[i]``, ``first[i] + 1``, ... of ``length[i]`` into sequences
    ``sequence[i]``, ``sequence[i] + 1``, ... at ``offset[i]``. Runs are ordered by length and
    first piece. How many there are depends on the number of lengths, not on that of pieces.
    """

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sequence, offset) of pieces given by length and number."""
        run = np.searchsorted(self.length << 44 | self.first, length << 44 | number, side="right") - 1
        return self.sequence[run] + number - self.first[run], self.offset[run]


def plan_packing(counts: np.ndarray) -> Plan:
    """Pack ``counts`` pieces per length (by index) into sequences as long as the largest index."""
    size = len(counts) - 1
    left, placed = counts.astype(np.int64), np.zeros(size + 1, dtype=np.int64)
    runs: list[tuple[int, int, int, int]] = []
    rooms: dict[int, list[tuple[int, int]]] = {}  # free room: (first sequence, number of sequences)
    sequences = 0

    def put(length: int, times: int, sequence: int, offset: int) -> None:
        runs.append((length, int(placed[length]), sequence, offset))
        placed[length] += times
        left[length] -= times

    for copies, times in sorted(solve_configurations(counts), key=lambda c: -c[1]):
        used = copies > 0
        whole = min(int(times + 1e-6), int((left[used] // copies[used]).min()))
        if whole:
            offset = 0
            for length in np.repeat(np.arange(size + 1), copies).tolist():
                put(length, whole, sequences, offset)
                offset += length
            rooms.setdefault(size - offset, []).append((sequences, whole))
            sequences += whole
    for length in range(size, 0, -1):
        while left[length]:
            room = next((r for r in range(length, size + 1) if rooms.get(r)), None)
            if room is None:
                rooms[size] = [(sequences, -(-int(left[length]) // (size // length)))]
                sequences += rooms[size][0][1]
                continue
            first, number = rooms[room].pop()
            times = min(number, int(left[length]))
            if times < number:
                rooms[room].append((first + times, number - times))
            put(length, times, first, size - room)
            rooms.setdefault(room - length, []).append((first, times))
    columns = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)
    return Plan(*columns.T, sequences=sequences)


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, doc_id: str, text: str, end_id: int, size: int, special_tokens: bool) -> DataFrame:
    """Encode documents into files on shared storage; ``path`` and ``firsts`` of each file.

    A document's first piece takes what is left over beside whole sequences; ``firsts`` counts
    these by length. A task that runs twice leaves a file that the result does not name.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer, special_tokens)
        kind = np.uint32 if max(encode.tokenizer.get_vocab_size(), end_id + 1) > 1 << 16 else np.uint16
        path, firsts = f"{folder}/{uuid.uuid4().hex}.arrow", np.zeros(size + 1, dtype=np.int64)
        system, name = file_system(path)
        system.create_dir(name.rpartition("/")[0], recursive=True)
        writer = None
        with system.open_output_stream(name, compression=None) as sink:
            for batch in slices(batches):
                ids = [np.append(np.frombuffer(encode(t), "<u4"), np.uint32(end_id)).astype(kind) for t in batch.column(1).to_pylist()]
                lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
                np.add.at(firsts, (lengths - 1) % size + 1, 1)
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), pa.array(np.concatenate(ids)))
                rows = pa.RecordBatch.from_arrays([batch.column(0), lists], names=["doc_id", "ids"])
                writer = writer or pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd"))
                writer.write_batch(rows)
            if writer:
                writer.close()
        if writer:
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([firsts])], names=["path", "firsts"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return stored(rows.mapInArrow(run, "path string, firsts array<bigint>"), folder, "files")


def read_tokens(source: pa.NativeFile) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Batches of document ids and token ids from a file of encoded documents."""
    for batch in slices(pa.ipc.open_stream(source)):
        ids, ends = batch.column(1).values.to_numpy(), batch.column(1).offsets.to_numpy()
        yield batch.column(0), [ids[a:b].astype("<u4") for a, b in zip(ends[:-1], ends[1:], strict=True)]


def pack_tightly(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 2, size: int = 1024, special_tokens: bool = False) -> DataFrame:
    """One row per piece: its document, place there, ids, and place in a sequence of ``size`` tokens.

    Each document gets ``end_id`` after its last token. Only documents longer than a sequence
    are cut: ``piece`` 0 takes what is left over beside whole sequences. ``sequence_id`` and
    ``offset`` tell where a piece lies; a sequence has no gaps before its end. ``ids`` holds
    little-endian unsigned 32-bit integers. NULL and empty texts are one piece with the end id
    alone. Rows that repeat an id are packed each on its own; other columns are ignored. Names
    of special tokens in a text are ordinary text unless ``special_tokens`` is set.
    """
    folder = shared_folder(docs.sparkSession, "bin-packing")
    files = write_tokens(docs, tokenizer, folder, doc_id, text, end_id, size, special_tokens)
    firsts = files.select("path", F.posexplode("firsts").alias("length", "pieces")).where("pieces > 0")
    counts = np.zeros(size + 1, dtype=np.int64)
    for length, pieces in firsts.groupBy("length").agg(F.sum("pieces")).collect():  # a row per length at most
        counts[length] = pieces
    counts[size] = 0  # whole sequences need no plan
    plan = plan_packing(counts)
    # Pieces are numbered per length through all files; those of full length by their documents.
    earlier = Window.partitionBy("length").orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    numbered = firsts.select("path", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("first"))
    numbered = numbered.groupBy("path").agg(F.collect_list("length").alias("lengths"), F.collect_list("first").alias("numbers"))
    kind = docs.select(F.col(doc_id).alias("doc_id")).schema[0].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                following = np.zeros(size + 1, dtype=np.int64)
                following[file["lengths"]] = file["numbers"]
                yield from placed_pieces(file["path"], following, file["file"])

    def placed_pieces(path: str, following: np.ndarray, file: int) -> Iterator[pa.RecordBatch]:
        whole = plan.sequences + (file << 40)
        system, name = file_system(path)
        with system.open_input_file(name) as source:
            for keys, texts in read_tokens(source):
                rows, pieces, starts, lengths, parts, numbers = [], [], [], [], [], []
                for row, ids in enumerate(texts):
                    head = (len(ids) - 1) % size + 1
                    for piece, start in enumerate([0, *range(head, len(ids), size)]):
                        end = start + size if piece else head
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        lengths.append(end - start)
                        parts.append(ids[start:end].tobytes())
                        if end - start < size:
                            numbers.append(following[head])
                            following[head] += 1
                        else:
                            numbers.append(whole)
                            whole += 1
                length, sequence = np.array(lengths, dtype=np.int64), np.array(numbers, dtype=np.int64)
                offset, short = np.zeros(len(length), dtype=np.int64), length < size
                sequence[short], offset[short] = plan.place(length[short], sequence[short])
                columns = [keys.take(pa.array(rows, pa.int32())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(length), pa.array(parts, pa.binary()), pa.array(sequence), pa.array(offset)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    # A row stands for a whole file, so the number of tasks follows the files, not the bytes.
    order = Window.orderBy("path")
    listed = numbered.withColumn("file", F.row_number().over(order).cast("long"))
    return listed.repartition(max(1, files.count())).mapInArrow(run, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint")
