"""Mixing sources to target weights with Pfair scheduling.

A source of weight w should have placed w * t blocks after t slots of the mix. Its block j
(from 0) is therefore released at slot j / w and due by slot (j + 1) / w, and taking the
released block with the earliest deadline keeps every source less than one block from its
target at all times. Weights are exact fractions, so no error builds up however long the mix
is. The schedule knows blocks, not rows: one task plans it in about two microseconds a block
and holds a few blocks per source, and the rows then find their slots in parallel.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from fractions import Fraction
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import with_names, with_numbered_columns
from tidemark.llm.ranks import bucket_count, shuffled, with_running

#: Slots that a row of the plan holds, and the blocks up to which every executor gets the whole plan.
PLAN_SLOTS, SMALL_PLAN = 256, 4_000_000


def schedule(weights: list[float], blocks: list[int]) -> Iterator[int]:
    """The source of each slot, until all have placed their blocks.

    A source that runs out leaves its slots to the others, which keep their order.
    """
    exact = [Fraction(w) for w in weights]
    scale = lcm(*(w.denominator for w in exact))
    units = [int(w * scale) for w in exact]
    total = sum(units)
    release = [(0, -(-total // u), i) for i, u in enumerate(units) if blocks[i]]
    heapq.heapify(release)
    ready: list[tuple[int, int]] = []
    done = [0] * len(units)
    now = 0
    while release or ready:
        if not ready:
            now = max(now, release[0][0])
        while release and release[0][0] <= now:
            _, due, i = heapq.heappop(release)
            heapq.heappush(ready, (due, i))
        _, i = heapq.heappop(ready)
        yield i
        now += 1
        done[i] = j = done[i] + 1
        if j < blocks[i]:
            heapq.heappush(release, (j * total // units[i], -(-(j + 1) * total // units[i]), i))


def planned_slots(sources: DataFrame) -> DataFrame:
    """``_for``, ``_part`` and ``_slots``: the slots of each source's blocks, ``PLAN_SLOTS`` to a row.

    ``sources`` has one row per source: ``_for``, ``_weight`` and ``_blocks``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if not found:
            return
        names, weights, blocks = (pa.concat_arrays([b.column(i) for b in found]) for i in range(3))
        weights, blocks = weights.to_pylist(), blocks.to_pylist()
        held: list[list[int]] = [[] for _ in weights]
        parts, rows = [0] * len(weights), []

        def batch() -> pa.RecordBatch:
            of, numbers, slots = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([names.take(pa.array(of)), pa.array(numbers, pa.int64()), pa.array(slots, pa.list_(pa.int64()))], names=["_for", "_part", "_slots"])

        for slot, i in enumerate(schedule(weights, blocks)):
            held[i].append(slot)
            if len(held[i]) == PLAN_SLOTS:
                rows.append((i, parts[i], held[i]))
                held[i], parts[i] = [], parts[i] + 1
                if len(rows) == 1_000:
                    yield batch()
                    rows = []
        rows += [(i, parts[i], slots) for i, slots in enumerate(held) if slots]
        if rows:
            yield batch()

    return sources.coalesce(1).mapInArrow(run, f"_for {sources.schema['_for'].dataType.simpleString()}, _part bigint, _slots array<bigint>")


def smoothed_weights(df: DataFrame, source: str = "source", smoothing: float = 0.7) -> dict:
    """Target weights from source sizes in rows, raised to ``smoothing`` to favour small ones."""
    return {r[0]: r[1] ** smoothing for r in df.groupBy(source).count().collect()}


def mix_sources(df: DataFrame, weights: dict, source: str = "source", key: str = "doc_id", text: str = "text", block_bytes: int = 65_536, seed: int = 29) -> DataFrame:
    """Add ``block`` (number within the source) and ``slot`` (place of the block in the mix).

    Sorted by ``slot`` and ``place``, the bytes of the sources follow the target weights to
    within one block (and one row, as rows stay whole) until the first source runs out; the
    others then go on in the same order. No row is repeated or dropped. ``weights`` maps each
    source to a positive number; it is the mixture's configuration and so is held on the
    driver. A source without a weight gets the smallest one, and NULL is a source like others.

    Within a source, rows come in a seeded random order and are cut into blocks of
    ``block_bytes`` of text; a longer row takes up several blocks and stands at its first.
    Input columns named ``block``, ``slot`` or ``place`` are replaced.
    """
    spark = df.sparkSession
    names = df.columns
    df, source, key, text = with_numbered_columns(df, source, key, text)
    size = F.coalesce(F.octet_length(F.col(text).cast("string")), F.lit(0)).cast("long") + 8
    known = df.groupBy(F.col(source).alias("_for")).agg(F.count("*").alias("rows"), F.sum(size).alias("bytes")).collect()
    least = min(weights.values(), default=1)
    sources = [(r[0], float(weights.get(r[0], least)), -(-r["bytes"] // block_bytes)) for r in known]
    kind = df.schema[source].dataType.simpleString()
    plan = planned_slots(spark.createDataFrame(sources, f"_for {kind}, _weight double, _blocks bigint"))
    plan = F.broadcast(plan) if sum(blocks for *_, blocks in sources) <= SMALL_PLAN else plan.hint("merge")
    df = df.withColumn("_source", F.col(source)).withColumn("_order", shuffled(seed, F.col(key), F.col(text)))
    placed = with_running(df, ["_source"], F.pmod("_order", F.lit(bucket_count(sum(r["rows"] for r in known)))), [F.col("_order"), F.col(key)], size)
    placed = placed.withColumn("block", F.expr(f"_before div {block_bytes}"))
    mixed = (
        placed.join(plan, F.col("_source").eqNullSafe(F.col("_for")) & (F.expr(f"block div {PLAN_SLOTS}") == F.col("_part")))
        .withColumn("slot", F.expr(f"_slots[cast(block % {PLAN_SLOTS} as int)]"))
        .withColumn("place", F.col("_before"))
    )
    return with_names(mixed, names, ["block", "slot", "place"])
