"""Shards that all hold the same mixture of sources.

The rows of each source are put in a seeded random order. A row's fractional rank says how
far through its source it stands, so rows sorted by it interleave all sources in proportion,
and cutting that order into equal runs gives every shard the mixture of the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import with_names, with_numbered_columns
from tidemark.llm.ranks import bucket_count, shuffled, with_running


def stratified_shards(df: DataFrame, shards: int, source: str = "source", key: str = "doc_id", seed: int = 17) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's place there, gapless from 0).

    Shards differ by one row at most, and a shard holds each source's share of its rows but
    for rounding. All rows and columns stay; input columns named ``shard`` or ``slot`` are
    replaced. NULL is a source of its own. Rows with equal keys are ordered by their other
    columns' hash; rows equal in all columns are interchangeable.
    """
    df = df.drop(*(c for c in ("shard", "slot") if c not in (source, key)))
    names = df.columns
    df, source, key = with_numbered_columns(df, source, key)
    rows = df.count()
    buckets = bucket_count(rows)
    hashable = [F.col(f.name) for f in df.schema if not f.dataType.simpleString().startswith(("map", "variant"))]
    df = df.withColumn("_source", F.col(source)).withColumn("_order", shuffled(seed, F.col(key))).withColumn("_tie", F.xxhash64(*hashable))
    within = with_running(df, ["_source"], F.pmod("_order", F.lit(buckets)), [F.col("_order"), F.col(key), F.col("_tie")])
    # Twice the rank plus one over twice the source's rows: exact in integers.
    within = within.withColumn("_through", 2 * F.col("_rank") + 1).withColumn("_whole", 2 * F.col("_total")).drop("_rank", "_before", "_total")
    place = [F.col("_through") / F.col("_whole"), F.col("_order"), F.col(key), F.col("_tie")]
    ordered = with_running(within, [], F.expr(f"_through * {buckets} div _whole"), place)
    placed = (
        ordered.withColumn("shard", F.expr(f"cast(_rank * {shards} div {max(rows, 1)} as int)"))
        .withColumn("slot", F.expr(f"_rank - (shard * {rows}L + {shards - 1}) div {shards}"))
    )
    return with_names(placed, names, ["shard", "slot"])
