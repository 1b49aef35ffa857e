"""Appending a stream of fact rows into range-partitioned storage, exactly once.

Rows are placed into the layout's ranges by a stream-static broadcast join (the same
bucket join as batch placement) and written by Spark's file sink, partitioned by
``part_id``. The sink commits each micro-batch in its metadata log and the checkpoint
records the source offsets, so a stop at any point followed by a restart with the same
checkpoint neither loses nor repeats a batch; readers of the table see committed files
only.

Rows whose range had already expired when they arrived are diverted to a quarantine
table by a second query on the same source with its own checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.ranges import assign_ranges
from tidemark.sources.storage import PART_COL


def expired_since(hi: Column, days_to_keep: int) -> Column:
    """First midnight strictly after hi + days_to_keep days: from then on the range is expired."""
    return F.date_add(F.to_date(F.timestamp_add("DAY", F.lit(days_to_keep), hi)), 1).cast("timestamp_ntz")


def late_flag(hi: Column, arrival: Column, days_to_keep: int) -> Column:
    """True when the range ending at ``hi`` had expired when the row arrived.

    The policy rule: a range expires once hi < (arrival's date at 00:00) - days_to_keep.
    """
    cutoff = F.date_sub(F.to_date(arrival), days_to_keep).cast("timestamp_ntz")
    return hi.isNotNull() & (hi < cutoff)


def _writer(df: DataFrame, path: str, checkpoint: str, partition_by: str | None, available_now: bool, trigger_seconds: int | None):
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(partition_by)
    if available_now:
        w = w.trigger(availableNow=True)
    elif trigger_seconds is not None:
        w = w.trigger(processingTime=f"{trigger_seconds} seconds")
    return w


def ingest_partitioned(
    stream: DataFrame,
    key: str,
    ranges: DataFrame,
    table_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    trigger_seconds: int | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start appending ``stream`` into ``table_path``, one folder per range of ``ranges``."""
    placed = assign_ranges(stream, key, ranges, keep=(PART_COL,))
    w = _writer(placed, table_path, checkpoint, PART_COL, available_now, trigger_seconds)
    if query_name:
        w = w.queryName(query_name)
    return w.start()


def ingest_with_quarantine(
    stream: DataFrame,
    key: str,
    arrival: str,
    ranges: DataFrame,
    days_to_keep: int,
    table_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    *,
    row_id: str,
    available_now: bool = True,
    trigger_seconds: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Store on-time rows by range and divert rows that arrived after their range expired.

    Quarantined rows keep their id, key and arrival time, with the range they fell in and
    the first midnight from which that range counted as expired.
    """
    placed = assign_ranges(stream, key, ranges, keep=(PART_COL, "partition_number", "hi"))
    late = late_flag(F.col("hi"), F.col(arrival), days_to_keep)
    on_time = placed.where(~late).drop("partition_number", "hi")
    quarantined = placed.where(late).select(
        row_id, key, arrival, "partition_number", expired_since(F.col("hi"), days_to_keep).alias("expired_since")
    )
    q1 = _writer(on_time, table_path, f"{checkpoint_root}/table", PART_COL, available_now, trigger_seconds).start()
    q2 = _writer(quarantined, quarantine_path, f"{checkpoint_root}/quarantine", None, available_now, trigger_seconds).start()
    return q1, q2
