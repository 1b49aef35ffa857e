"""The plan of a maintenance pass over every valid policy, as one DataFrame.

Nothing is written: the plan lists, per layout, the archive and purge of each expired
range of each maintained table, the merge of each expired boundary but the newest, and
the split of each boundary the horizon needs, with row counts where rows are known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.boundaries import archive_names, future_boundaries
from tidemark.operators.policies import maintained_tables
from tidemark.operators.ranges import classify_ranges, partition_ranges

PLAN_COLUMNS = ["database_name", "layout", "table_name", "action", "boundary", "rows"]


def plan_actions(valid: DataFrame, boundaries: DataFrame, tables: DataFrame, counts: DataFrame, manifest: DataFrame, as_of) -> DataFrame:
    """Actions each valid policy needs at ``as_of``.

    A range whose archive is in ``manifest``, but never with the rows that the range holds now,
    conflicts: it is not purged, and its boundary is not merged away.

    ``counts`` holds known rows per range: database_name, table_name, partition_number,
    rows. Tables it does not cover get NULL rows.
    """
    classified = classify_ranges(partition_ranges(boundaries), valid, as_of)
    exp = classified.where("expired")
    flags = valid.select("database_name", "layout", "is_archive", "is_merge")
    t = maintained_tables(tables).select("database_name", "layout", "table_name")
    per_table = exp.join(flags, ["database_name", "layout"]).join(t, ["database_name", "layout"])
    known = counts.select("database_name", "table_name").distinct().withColumn("_known", F.lit(True))
    per_table = (
        per_table.join(counts, ["database_name", "table_name", "partition_number"], "left")
        .join(known, ["database_name", "table_name"], "left")
        .withColumn("rows", F.when(F.col("_known"), F.coalesce(F.col("rows"), F.lit(0))).cast("long"))
    )
    key = ["database_name", "layout", "table_name", "partition_number"]
    archives = manifest.select("database_name", "table_name", "archive_name", F.col("rows").alias("archived")).distinct()
    named = archive_names(classified, valid.where("is_archive"), tables).select(*key, "archive_name").join(archives, ["database_name", "table_name", "archive_name"])
    conflicts = (
        named.join(per_table.select(*key, "rows"), key).where("rows > 0")
        .groupBy(*key).agg(F.bool_and(F.col("archived") != F.col("rows")).alias("differs")).where("differs").drop("differs")
    )
    purge = per_table.join(conflicts, key, "left_anti").select("database_name", "layout", "table_name", F.lit("purge").alias("action"), F.col("hi").alias("boundary"), "rows")
    archive = per_table.where("is_archive").select(
        "database_name", "layout", "table_name", F.lit("archive").alias("action"), F.col("hi").alias("boundary"), "rows"
    )
    free = exp.join(conflicts, ["database_name", "layout", "partition_number"], "left_anti")
    merge = free.join(flags, ["database_name", "layout"]).where(F.col("is_merge") & ~F.col("newest_expired")).select(
        "database_name", "layout", F.lit(None).cast("string").alias("table_name"), F.lit("merge").alias("action"),
        F.col("hi").alias("boundary"), F.lit(None).cast("long").alias("rows"),
    )
    split = future_boundaries(valid, boundaries, as_of).select(
        "database_name", "layout", F.lit(None).cast("string").alias("table_name"), F.lit("split").alias("action"),
        "boundary", F.lit(None).cast("long").alias("rows"),
    )
    return archive.unionByName(purge).unionByName(merge).unionByName(split).select(*PLAN_COLUMNS)
