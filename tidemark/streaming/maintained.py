"""Feeding a maintained table from a stream.

Each micro-batch is placed by the boundaries that are current when it is written and then
swapped in under its own name, which a table accepts once. So a restart neither loses nor
repeats a batch, and purges, merges and splits between batches keep every row readable.
Feeding and maintenance take turns: a layout has one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.maintenance import settle
from tidemark.plans.store import LayoutStore
from tidemark.sources import storage as ST


def feed(stream: DataFrame, store: LayoutStore, table: str, checkpoint: str, name: str, *, trigger_seconds: int | None = None) -> StreamingQuery:
    """Append ``stream`` to a table of the store; ends when all that is there was taken up,
    unless ``trigger_seconds`` keeps it running.

    ``name`` stands for this stream and its ``checkpoint``: batches are counted per name, so
    a stream that starts anew with another checkpoint needs another name.
    """
    spec = next(t for t in store.tables if t.table_name == table)

    def write(batch: DataFrame, number: int) -> None:
        settle(store)
        placed = ST.place(batch, spec.key_column, store.ranges(), integer=spec.integer)
        ST.swap_files(placed, spec.key_column, store.table_path(table), [], compression=spec.compression, once=f"{name}-{number}")

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if trigger_seconds is None else w.trigger(processingTime=f"{trigger_seconds} seconds")).start()
