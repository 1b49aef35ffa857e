"""Ranks and running totals inside groups of any size.

A window over a whole group puts it into one task. Here each group is cut into ordered
buckets of bounded size: rows are ranked within their bucket, and a small table of bucket
totals gives what lies before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running(df: DataFrame, groups: list[str], bucket: Column, order: list[Column], value: Column | None = None) -> DataFrame:
    """Add ``_rank`` (from 0), ``_before`` and ``_total`` per group.

    Rows are ordered by ``bucket`` (a long) and then by ``order``; ``_before`` is the sum of
    ``value`` (1 by default) over earlier rows of the group, ``_total`` its sum over the
    group. NULL is a group of its own.
    """
    df = df.withColumn("_bucket", bucket).withColumn("_value", value if value is not None else F.lit(1).cast("long"))
    # A struct is never NULL, so plain equality matches all groups and the join below finds its rows
    # where the window left them. Null-safe equality would shuffle whole rows a second time.
    df = df.withColumn("_group", F.struct(*groups) if groups else F.struct(F.lit(0)))
    sums = df.groupBy("_group", "_bucket").agg(F.count("*").alias("_rows"), F.sum("_value").alias("_sum"))
    whole = Window.partitionBy("_group")
    earlier = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        "_group",
        "_bucket",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before"),
        F.sum("_sum").over(whole).alias("_total"),
    )
    here = Window.partitionBy("_group", "_bucket").orderBy(*order)
    ranked = df.withColumn("_row", F.row_number().over(here)).withColumn("_sum", F.sum("_value").over(here.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        ranked.join(sums, ["_group", "_bucket"])
        .withColumn("_rank", F.col("_rows_before") + F.col("_row") - 1)
        .withColumn("_before", F.col("_sum_before") + F.col("_sum") - F.col("_value"))
        .drop("_group", "_bucket", "_value", "_row", "_sum", "_rows_before", "_sum_before")
    )


def shuffled(seed: int, *columns: Column) -> Column:
    """A seeded random order that depends only on the row."""
    return F.xxhash64(F.lit(seed), *columns)


def bucket_count(rows: int, rows_per_bucket: int = 5_000) -> int:
    return max(1, -(-rows // rows_per_bucket))
