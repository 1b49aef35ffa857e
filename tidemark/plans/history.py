"""Reading and checking what a layout store has archived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.lifecycle import ARCHIVE_COL
from tidemark.operators.stats import multiset_checksum, row_checksum
from tidemark.plans.store import LayoutStore, TableSpec
from tidemark.sources import storage as ST


def own_archives(store: LayoutStore, spec: TableSpec) -> DataFrame:
    """Manifest rows of the archives this store wrote for a table; older ones lie elsewhere."""
    return store.manifest().where((F.col("table_name") == spec.table_name) & F.col("archive_file").startswith(store.archive_root(spec.table_name) + "/"))


def read_archives(spark: SparkSession, files: list[str], schema: T.StructType) -> DataFrame:
    """The rows of archives, with the name of each row's archive."""
    columns = T.StructType([f for f in schema.fields if f.name != ST.PART_COL])
    if not files:
        return spark.createDataFrame([], columns.add(ARCHIVE_COL, "string"))
    name = F.regexp_extract("_metadata.file_path", f"{ARCHIVE_COL}=([^/]+)/", 1)
    return spark.read.schema(columns).parquet(*files).withColumn(ARCHIVE_COL, name)


def check_archives(store: LayoutStore) -> DataFrame:
    """Compare every archive, as read back, with the range it was taken from.

    Status is ``match`` if both hold the same rows equally often, else ``differs``. A range
    that was purged counts as empty, and one that was merged away has no partition_number.
    """
    out = None
    summary = [F.count("*").alias("rows"), multiset_checksum(F.col("_h")).alias("checksum")]
    for spec in store.tables:
        listed = own_archives(store, spec).select(ARCHIVE_COL, "boundary", "archive_file")
        archived = read_archives(store.spark, [r["archive_file"] for r in listed.collect()], spec.schema)
        archived = archived.withColumn("_h", row_checksum(archived.drop(ARCHIVE_COL))).groupBy(ARCHIVE_COL).agg(*summary)
        table = store.read(spec)
        ranges = store.ranges().select("partition_number", F.col("hi").alias("boundary"), ST.PART_COL).join(listed, "boundary", "left_semi")
        # Only ranges with an archive are read.
        ids = [int(r[0]) for r in ranges.select(ST.PART_COL).collect()]
        table = table.where(F.col(ST.PART_COL).isin(ids))
        live = table.withColumn("_h", row_checksum(table.drop(ST.PART_COL))).groupBy(ST.PART_COL).agg(*summary)
        live = ranges.join(live.withColumnsRenamed({"rows": "range_rows", "checksum": "range_checksum"}), ST.PART_COL, "left")
        same = (F.col("rows") == F.col("range_rows")) & F.col("checksum").eqNullSafe(F.col("range_checksum"))
        checked = archived.join(listed, ARCHIVE_COL).join(live, "boundary", "left").withColumn("range_rows", F.coalesce("range_rows", F.lit(0)))
        checked = checked.select(
            F.lit(spec.table_name).alias("table_name"), F.col("partition_number").cast("int"), ARCHIVE_COL,
            F.col("rows").alias("archive_rows"), F.col("checksum").alias("archive_checksum"), "range_rows", "range_checksum",
            F.when(same, "match").otherwise("differs").alias("status"),
        )
        out = checked if out is None else out.unionByName(checked)
    return out


def overlapping(archives: list[tuple], lo, hi) -> list[str]:
    """Files of the archives that can hold keys in [lo, hi), from (upper boundary, file).

    Archives of one table do not overlap, so none beyond the first that ends at or after
    ``hi`` can hold such a key.
    """
    ends = [end for end, _ in archives if end >= hi]
    last = min(ends, default=hi)
    return [file for end, file in archives if lo < end <= last]


def only_archived(store: LayoutStore, spec: TableSpec) -> DataFrame:
    """Manifest rows of the archives whose rows are no longer in the table.

    The log says so: the archive's range was purged, and if its rows were restored since, the
    range that took them was purged after that.
    """
    log = store.log().where(F.col("table_name") == spec.table_name)
    purged = log.where("operation = 'purge' AND status = 'purged'").groupBy(F.col("partition_boundary").alias("boundary")).agg(F.max("insert_time").alias("purged_at"))
    restored = log.where("operation = 'restore' AND command IS NOT NULL").select(F.col("command").alias(ARCHIVE_COL), F.col("partition_boundary").alias("boundary"), "insert_time")
    back = restored.join(purged, "boundary", "left").where("purged_at IS NULL OR purged_at < insert_time")
    return own_archives(store, spec).join(purged, "boundary", "left_semi").join(back, ARCHIVE_COL, "left_anti")


def read_history(store: LayoutStore, table: str, lo, hi) -> DataFrame:
    """Rows with lo <= key < hi from live ranges and archives together, each row once.

    ``source`` tells them apart. An archive counts once the log says that its range was
    purged; until then its rows are read from the table. Only ranges and archives that can
    overlap the window are read. Works for tables with time keys.
    """
    spec = store.table(table)
    if spec.integer:
        raise ValueError(f"{table} is not keyed by time")
    live = ST.read_window(store.spark, store.table_path(table), spec.schema, spec.key_column, store.ranges(), lo, hi)
    files = overlapping([(r[0], r[1]) for r in only_archived(store, spec).select("boundary", "archive_file").collect()], lo, hi)
    key = F.col(spec.key_column)
    old = read_archives(store.spark, files, spec.schema).drop(ARCHIVE_COL)
    old = old.where((key >= F.lit(lo).cast("timestamp_ntz")) & (key < F.lit(hi).cast("timestamp_ntz")))
    return live.withColumn("source", F.lit("live")).unionByName(old.withColumn("source", F.lit("archive")))
