"""Retention for tables and files that others laid out.

Whole periods expire, as in a maintained layout; rows without a key count as older than any.
Nothing is deleted. What expires is moved into a folder that readers skip, so that its owner
can check and delete it, or move it back. Each run is written down before it changes anything.
A stop at any point is made good by the next call, which finishes that run and logs it once.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.keys import decode_date_key
from tidemark.functions.periods import period_start
from tidemark.plans.store import LayoutStore
from tidemark.plans.switching import log_actions
from tidemark.sources import storage as ST

# A run that has begun is written down under this name in the table's folder.
PURGE = "_purge"
# Folders for what expired, and for the rows that stay of rewritten files until they move in.
EXPIRED, KEPT = "_expired-", "_kept-"
# Partitions dropped by one statement.
AT_ONCE = 500


def first_kept(spark: SparkSession, unit: str, as_of: dt.datetime, days_to_keep: int) -> dt.datetime:
    """Start of the oldest period that stays: the first that does not end before the cutoff."""
    if days_to_keep < 0:
        raise ValueError("days to keep must not be negative")
    cutoff = dt.datetime.combine(as_of.date(), dt.time()) - dt.timedelta(days=days_to_keep)
    return spark.range(1).select(period_start(F.lit(cutoff - dt.timedelta(microseconds=1)), unit)).first()[0]


def purge_plain_table(log: LayoutStore, path: str, key: str, unit: str, as_of: dt.datetime, days_to_keep: int, *, dry_run: bool = True) -> DataFrame:
    """Purge expired periods from a folder of Parquet files; ``file``, ``rows`` and ``expired`` of those concerned.

    Only the key column is read to choose them. Files with expired rows alone move out; those
    with both kinds are replaced by the rows that stay; all others are left alone. While files
    are exchanged, a reader can see the rows that stay twice. ``log`` takes the run's log rows.
    """
    spark, root = log.spark, path.rstrip("/")
    if not dry_run:
        _finish(log, root)
    start = F.lit(first_kept(spark, unit, as_of, days_to_keep)).cast("timestamp_ntz")
    expired = F.col(key).isNull() | (F.col(key) < start)
    table = spark.read.parquet(root)
    files = table.select(F.col("_metadata.file_name").alias("file"), expired.alias("expired")).groupBy("file").agg(F.count("*").alias("rows"), F.count_if("expired").alias("expired"))
    found = files.where("expired > 0").orderBy("file").collect()
    if found and not dry_run:
        run, added = uuid.uuid4().hex, []
        mixed = [r for r in found if r["expired"] < r["rows"]]
        if mixed:
            aside = root + "/" + KEPT + run
            spark.read.schema(table.schema).parquet(*(f"{root}/{r['file']}" for r in mixed)).where(~expired).write.parquet(aside)
            if spark.read.schema(table.schema).parquet(aside).count() != sum(r["rows"] - r["expired"] for r in mixed):
                raise RuntimeError(f"the rewritten files of {root} differ from their source; nothing was purged")
            added = ST.data_files(spark, aside)
        rows = sum(r["expired"] for r in found)
        _begin(log, root, run, [r["file"] for r in found], [(rows, EXPIRED + run)], added=added)
    return spark.createDataFrame([tuple(r) for r in found], "file string, rows bigint, expired bigint")


def purge_catalog_table(log: LayoutStore, table: str, column: str, unit: str, as_of: dt.datetime, days_to_keep: int, *, dry_run: bool = True) -> DataFrame:
    """Purge expired partitions from a managed table; ``column``, ``rows`` and ``purged`` of each partition.

    ``column`` is the table's only partition column, an integer date key such as 202402 whose
    width fits ``unit``. Keys that are no real date stay. Counting reads no data columns. Each
    purged partition is logged with its rows. ``log`` takes the run's log rows.
    """
    spark = log.spark
    described = {r[0]: r[1] for r in spark.sql(f"DESCRIBE FORMATTED {table}").collect()}
    if described.get("Type") != "MANAGED":
        raise ValueError(f"{table} is not a managed table")
    root = described["Location"]
    if not dry_run:
        _finish(log, root)
    start = F.lit(first_kept(spark, unit, as_of, days_to_keep)).cast("timestamp_ntz")
    expired = F.col(column).isNull() | F.coalesce(decode_date_key(column) < start, F.lit(False))
    counts = spark.table(table).groupBy(column).agg(F.count("*").alias("rows")).select(column, "rows", expired.alias("purged")).orderBy(column)
    found = counts.collect()
    gone = [r for r in found if r["purged"]]
    if gone and not dry_run:
        values = [r[0] for r in gone]
        folders = [f"{column}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for v in values]
        if missing := {f.partition("=")[2] for f in folders} - ST.list_values(spark, root, column):
            raise ValueError(f"partitions of {table} lie outside its folder: {', '.join(sorted(missing))}")
        _begin(log, root, uuid.uuid4().hex, folders, [(r["rows"], f) for r, f in zip(gone, folders, strict=True)], table=table, column=column, values=values)
    return spark.createDataFrame([tuple(r) for r in found], counts.schema)


def _begin(log: LayoutStore, root: str, run: str, gone: list[str], actions: list[tuple], **more) -> None:
    """Write a run down and carry it out: ``gone`` names what moves out, ``actions`` the rows to log."""
    ST.write_note(log.spark, f"{root}/{PURGE}", json.dumps({"run": run, "gone": gone, "actions": actions} | more))
    _finish(log, root)


def _finish(log: LayoutStore, root: str) -> None:
    """Carry out the run that is written down, if any; steps done before are skipped."""
    spark = log.spark
    note = ST.read_note(spark, f"{root}/{PURGE}")
    if note is None:
        return
    run = json.loads(note)
    if run.get("added"):
        ST.move_files(spark, root + "/" + KEPT + run["run"], root, run["added"])
        ST.drop_empty(spark, root, [KEPT + run["run"]])
    ST.move_files(spark, root, root + "/" + EXPIRED + run["run"], run["gone"])
    for i in range(0, len(run.get("values", [])), AT_ONCE):
        specs = ", ".join(f"PARTITION (`{run['column']}` = {'null' if v is None else v})" for v in run["values"][i : i + AT_ONCE])
        # Their folders have moved, so only the catalog's entries go.
        spark.sql(f"ALTER TABLE {run['table']} DROP IF EXISTS {specs}")
    if "table" in run:
        spark.catalog.refreshTable(run["table"])
    name = run.get("table", root.rpartition("/")[2])
    log_actions(log, "purge", [(name, None, None, rows, command) for rows, command in run["actions"]], run["run"])
    ST.remove_note(spark, f"{root}/{PURGE}")


def free_storage(log: LayoutStore, storage: str, removed: str, file_id: F.Column, listed: DataFrame, reclaimable: DataFrame, *, allow_read_only: bool = False, dry_run: bool = True) -> DataFrame:
    """Compare a storage folder with the catalog's list and move out files that only expired ranges used.

    ``file_id`` tells a file's id from its ``path``; ``listed`` has the ids that the catalog
    knows, ``reclaimable`` those of files without live ranges, and ``read_only``. The storage is
    listed by Spark without reading contents. Returns ``file_id`` and ``status`` per file:

    - ``missing``: listed, not stored; ``unlisted``: stored, not listed;
    - ``read_only``: reclaimable, but only once ``allow_read_only`` is set;
    - ``deleted``: reclaimable, and moved to a new folder in ``removed`` unless this is a dry run;
    - ``kept``: all others.

    Folders whose files all go move as a whole. The comparison is stored before anything moves,
    and a call after a stop finishes and returns that one. Each file has one log row.
    """
    spark, note = log.spark, f"{log.root}/_free"
    base = ST.qualified(spark, storage)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(storage)
    stored = files.select(file_id.alias("file_id"), F.expr(f"substring(path, {len(base) + 2})").alias("name"))
    free = reclaimable.select("file_id", "read_only").distinct()
    status = (
        F.when(F.col("name").isNull(), "missing")
        .when(F.col("known").isNull(), "unlisted")
        .when(F.col("read_only") & F.lit(not allow_read_only), "read_only")
        .when(F.col("read_only").isNotNull(), "deleted")
        .otherwise("kept")
    )
    known = listed.select("file_id", F.lit(True).alias("known")).distinct()
    report = stored.join(known, "file_id", "full").join(free, "file_id", "left").select("file_id", status.alias("status"), "name")
    if dry_run:
        return report.select("file_id", "status")
    run = ST.read_note(spark, note)
    if run is None:
        run = uuid.uuid4().hex
        report.write.parquet(f"{log.root}/freed/{run}")
        ST.write_note(spark, note, run)
    done = spark.read.schema(report.schema).parquet(f"{log.root}/freed/{run}")
    folder = F.regexp_extract("name", "^(.*)/[^/]*$", 1)
    whole = done.where("name IS NOT NULL").groupBy(folder.alias("folder")).agg(F.bool_and(F.col("status") == "deleted").alias("whole"))
    gone = done.where("status = 'deleted'").withColumn("folder", folder).join(whole, "folder")
    moves = gone.select(F.when(F.col("whole") & (F.col("folder") != ""), F.col("folder")).otherwise(F.col("name"))).distinct()
    ST.move_files(spark, base, f"{removed.rstrip('/')}/{run}", [r[0] for r in moves.collect()])
    log_actions(log, "release", [(None, None, None, None, r[0]) for r in done.where("status = 'deleted'").select("name").orderBy("name").collect()], run)
    ST.remove_note(spark, note)
    return done.select("file_id", "status")
