"""Per-range statistics of fact tables.

Rows are placed into ranges with :func:`tidemark.operators.ranges.assign_ranges` (a
broadcast bucket join), then aggregated per range. Every aggregate here is algebraic or
two-phase, so Spark combines map-side before the shuffle and a hot device or a hot day
only makes one partial aggregate larger, never one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ranges import assign_ranges


def row_checksum(df: DataFrame) -> Column:
    """Hash of a whole row that also distinguishes where its NULLs are."""
    cols = df.columns
    mask = F.lit(0).cast("long")
    for i, c in enumerate(cols):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << (i % 62))).otherwise(F.lit(0)).cast("long")
    return F.xxhash64(mask, *[F.col(c) for c in cols])


def multiset_checksum(h: Column) -> Column:
    """Order-independent checksum of a multiset of row hashes, as decimal(38,0).

    A sum of 64-bit hashes: equal multisets give equal sums whatever the order, file split
    or storage, and a repeated row adds its hash each time. Summing as decimal(38,0)
    cannot overflow below about 10**19 rows.
    """
    return F.sum(h.cast("decimal(38,0)")).cast("decimal(38,0)")


def range_counts(df: DataFrame, key: str, ranges: DataFrame, *, integer: bool = False, extra=None) -> DataFrame:
    """Rows, min and max key per range that holds rows (plus optional extra aggregates)."""
    placed = assign_ranges(df, key, ranges, integer=integer, keep=("partition_number",))
    aggs = [F.count("*").alias("rows"), F.min(key).alias("min_key"), F.max(key).alias("max_key")]
    if extra:
        aggs += list(extra)
    return placed.groupBy("partition_number").agg(*aggs)


def partition_stats(df: DataFrame, key: str, ranges: DataFrame, *, integer: bool = False, extra=None) -> DataFrame:
    """One row per range, empty ones included: bounds, rows, is_empty, min and max key."""
    counts = range_counts(df, key, ranges, integer=integer, extra=extra)
    # Both sides are bounded by the number of ranges of one layout.
    r = ranges.join(counts, "partition_number", "left")
    return r.withColumn("rows", F.coalesce(F.col("rows"), F.lit(0)).cast("long")).withColumn(
        "is_empty", F.col("rows") == 0
    )


def checksums(df: DataFrame, key: str, ranges: DataFrame) -> DataFrame:
    """Rows and multiset checksum of each non-empty range."""
    h = row_checksum(df)
    placed = assign_ranges(df.withColumn("_h", h), key, ranges, keep=("partition_number",))
    return placed.groupBy("partition_number").agg(
        F.count("*").alias("rows"), multiset_checksum(F.col("_h")).alias("checksum")
    )


def busiest_device(df: DataFrame, key: str, ranges: DataFrame, device: str = "device_id") -> DataFrame:
    """Per range: rows, the device with most rows (ties: smallest id) and its share."""
    placed = assign_ranges(df.select(key, device), key, ranges, keep=("partition_number",))
    per_dev = placed.groupBy("partition_number", device).agg(F.count("*").alias("n"))
    top = per_dev.groupBy("partition_number").agg(
        F.sum("n").alias("rows"),
        F.max(F.struct(F.col("n"), (-F.col(device)).alias("neg"))).alias("_top"),
    )
    return top.select(
        "partition_number",
        F.col("rows").cast("long"),
        (-F.col("_top.neg")).alias("top_device"),
        (F.col("_top.n") / F.col("rows")).alias("top_share"),
    )
