"""Bringing a plain table under management: boundaries from its keys, storage by range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.periods import period_add, period_index, period_start
from tidemark.operators.stats import multiset_checksum, row_checksum
from tidemark.plans.store import LayoutStore, TableSpec
from tidemark.sources import storage as ST


def period_boundaries(df: DataFrame, key: str, unit: str) -> DataFrame:
    """The start of every period from that of the smallest key to the one after the largest."""
    span = df.agg(F.min(key).alias("a"), F.max(key).alias("b")).where("a IS NOT NULL")
    steps = F.sequence(F.lit(0).cast("long"), period_index("b", unit) - period_index("a", unit) + 1)
    return span.select("a", F.explode(steps).alias("k")).select(period_add(period_start("a", unit), unit, F.col("k").cast("int")).alias("boundary"))


def onboard(df: DataFrame, key: str, unit: str, root: str, database: str, layout: str, table: str, compression: str | None = None) -> LayoutStore:
    """Store ``df`` by periods of ``unit`` in a new layout store that maintenance accepts.

    NULL keys go to the first range and the last one is empty, so a later split moves no
    row. The stored rows are verified against ``df``, which stays as it is, before the
    table is registered; a table without any key is refused.
    """
    spark = df.sparkSession
    store = LayoutStore(spark, root, database, layout)
    bounds = period_boundaries(df, key, unit).select(F.lit(database).alias("database_name"), F.lit(layout).alias("layout"), "boundary", F.lit(None).cast("long").alias("boundary_key"))
    version = store.publish_boundaries(bounds)
    if store.boundaries().isEmpty():
        raise ValueError(f"{table} has no key to derive boundaries from")
    spec = TableSpec(table, key, False, compression, df.schema.json())
    ST.write_partitioned(df, key, store.ranges(), store.table_path(table), compression=compression)
    stored = ST.read_table(spark, store.table_path(table), df.schema).drop(ST.PART_COL)
    whole = [x.select(row_checksum(x).alias("h")).agg(F.count("*"), multiset_checksum(F.col("h"))).first() for x in (df, stored)]
    if whole[0] != whole[1]:
        raise RuntimeError(f"the stored rows of {table} differ from the source")
    store.tables.append(spec)
    store.mark_placed(version)
    store.save_registry()
    return store
