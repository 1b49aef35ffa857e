"""One maintenance run of a layout: archive, purge, merge, split and log.

The run follows the order that keeps data safe: every expired range of every table is
archived and verified before anything is purged; all tables are purged before
boundaries are merged, so a merge moves no rows except those of ranges kept back; new
boundaries are split in ahead of the data. A dry run (the default) plans and reports
the same actions and writes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.keys import decode_date_key, key_width
from tidemark.operators import lifecycle as LC
from tidemark.operators import upkeep as UP
from tidemark.operators.boundaries import find_boundary_gaps, future_boundaries
from tidemark.operators.policies import INTEGER_KEY_TYPES, maintained_tables
from tidemark.operators.ranges import classify_ranges
from tidemark.operators.storage import MB, reclaimable_files
from tidemark.plans.store import BOUNDARY_SCHEMA, LOG_SCHEMA, LayoutStore, RunLog, TableSpec
from tidemark.sources import storage as ST
from tidemark.sources.catalog import Catalog

STEPS = ("audit", "archive", "purge", "merge", "split")

# Spark types of the key column for tables whose rows are not given.
KEY_TYPES = {
    "datetime": T.TimestampNTZType(),
    "datetime2": T.TimestampNTZType(),
    "smalldatetime": T.TimestampNTZType(),
    "date": T.TimestampNTZType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
}


@dataclass
class Policy:
    """A validated retention policy."""

    id: int
    database_name: str
    layout: str
    unit: str
    days_to_keep: int
    future_partitions: int
    is_archive: bool
    archive_path: str | None
    is_merge: bool
    is_split: bool

    @classmethod
    def from_row(cls, r) -> "Policy":
        return cls(
            int(r["id"]), r["database_name"], r["layout"], r["unit_norm"], int(r["days_to_keep"]), int(r["future_partitions"]),
            bool(r["is_archive"]), r["archive_path"], bool(r["is_merge"]), bool(r["is_split"]),
        )

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.id, self.database_name, self.layout, self.unit, self.days_to_keep, self.future_partitions,
              self.is_archive, self.archive_path, self.is_merge, self.is_split)],
            "id int, database_name string, layout string, unit_norm string, days_to_keep int, future_partitions int, "
            "is_archive boolean, archive_path string, is_merge boolean, is_split boolean",
        )


class StepFailure(RuntimeError):
    """Raised to stop a run after a given step (used to rehearse restarts)."""


@dataclass
class RunResult:
    run_id: str
    gaps: list[dict] = field(default_factory=list)
    archive: list[dict] = field(default_factory=list)
    purge: list[dict] = field(default_factory=list)
    merged: list = field(default_factory=list)
    split: list = field(default_factory=list)
    errors: list[str] = field(default_factory=list)
    log: RunLog | None = None


def init_store(
    spark: SparkSession,
    root: str,
    catalog: Catalog,
    database: str,
    layout: str,
    data: dict[str, DataFrame],
    *,
    only: tuple[str, ...] | None = None,
    history: bool = True,
) -> LayoutStore:
    """Lay out a layout's tables, boundaries and manifest under ``root``.

    Tables in ``data`` are stored range-partitioned; registered tables without rows get an
    empty table with just their key column. Boundaries are copied, and so are manifest and
    log rows unless ``history`` is off. ``only`` names the tables to take, by default all.
    """
    lb = catalog.layout_boundaries.where((F.col("database_name") == database) & (F.col("layout") == layout))
    regs = (
        maintained_tables(catalog.layout_tables)
        .where((F.col("database_name") == database) & (F.col("layout") == layout))
        .orderBy("table_id")
        .collect()
    )
    regs = [r for r in regs if only is None or r["table_name"] in only]
    store = LayoutStore(spark, root, database, layout)
    store.publish_boundaries(lb.select(*[c for c in BOUNDARY_SCHEMA.names if c != "boundary_ordinal"]))
    ranges = store.ranges()
    for r in regs:
        kt = r["key_type"].lower()
        integer = kt in INTEGER_KEY_TYPES
        df = data.get(r["table_name"])
        if df is None:
            df = spark.createDataFrame([], T.StructType([T.StructField(r["key_column"], KEY_TYPES.get(kt, T.StringType()))]))
        spec = TableSpec(r["table_name"], r["key_column"], integer, r["compression"], df.schema.json())
        ST.write_partitioned(df, spec.key_column, ranges, store.table_path(spec.table_name), integer=integer, compression=spec.compression)
        store.tables.append(spec)
    store.mark_placed(store.version())
    if history:
        names = [t.table_name for t in store.tables]
        m = catalog.archive_manifest.where((F.col("database_name") == database) & F.col("table_name").isin(names))
        m.select(*LC.MANIFEST_SCHEMA.names).write.mode("append").parquet(store.manifest_path)
        _copy_log(catalog, store)
    store.save_registry()
    return store


def _copy_log(catalog: Catalog, store: LayoutStore) -> None:
    """Start the store's log from the layout's earlier log rows, unchanged."""
    if not ST.exists(store.spark, catalog.path("maintenance_log")):
        return
    log = catalog.maintenance_log.where((F.col("database_name") == store.database) & (F.col("layout") == store.layout))
    earlier_runs(log).write.mode("append").parquet(store.log_path)


def earlier_runs(log: DataFrame) -> DataFrame:
    """Rows of the catalog's maintenance log in the form of a store's log."""
    seq = F.row_number().over(Window.partitionBy("run_id").orderBy("insert_time", "log_id"))
    out = log.select(
        "run_id", seq.cast("int").alias("seq"), "insert_time", "operation", "database_name", "layout", "table_name",
        "partition_number", "partition_boundary", "rows", "size_mb", F.lit(None).cast("string").alias("status"), "error", "command",
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in LOG_SCHEMA.fields])


def archive_token(r, integer: bool) -> str:
    """The part of an archive's name that stands for its range: the upper boundary."""
    if integer and r["hi_key"] is not None:
        return str(r["hi_key"])
    return r["hi"].strftime("%Y%m%d_%H%M%S") + f"{r['hi'].microsecond // 1000:03d}"


def boundary_value(df: DataFrame):
    """The time of each boundary, also where it is an integer key."""
    w = key_width("boundary_key")
    return F.coalesce(F.col("boundary"), F.when(w.isin(6, 8, 10), decode_date_key(F.col("boundary_key"))))


def maintain(
    store: LayoutStore,
    policy: Policy,
    as_of: dt.datetime,
    *,
    dry_run: bool = True,
    steps: tuple[str, ...] = STEPS,
    stop_after: str | None = None,
) -> RunResult:
    """Run one maintenance of the store's layout under ``policy`` at clock ``as_of``."""
    spark = store.spark
    log = RunLog(store, dry_run)
    res = RunResult(log.run_id, log=log)
    log.add("start", command=f"as_of={as_of.isoformat()}")
    log.flush()
    try:
        _run(store, policy, as_of, dry_run, steps, stop_after, log, res)
    except Exception as e:  # logged, then raised: the run shows as failed and unfinished
        log.add("error", error=f"{type(e).__name__}: {e}")
        log.flush()
        raise
    log.add("end", command=f"as_of={as_of.isoformat()}")
    log.flush()
    return res


def settle(store: LayoutStore) -> None:
    """Finish moves that an earlier step began, so that every row lies in its range.

    Boundaries are published before rows move, and the version that rows were moved to is
    recorded after, so a stop in between shows and is made good here.
    """
    for spec in store.tables:
        ST.finish_swaps(store.spark, store.table_path(spec.table_name))
    placed, current = store.placed_version(), store.version()
    if placed == current:
        return
    old, new = store.ranges(placed), store.ranges(current)
    for spec in store.tables:
        LC.rebalance(store.spark, store.table_path(spec.table_name), spec.schema, spec.key_column, old, new, integer=spec.integer, compression=spec.compression)
    store.mark_placed(current)


def repair(store: LayoutStore) -> list[tuple[str, int, int, int]]:
    """Move rows that lie in a range that no longer holds their key, in every table.

    Each pair of stored and right range is logged before its rows move. Returns (table,
    stored part_id, right part_id, rows); a second repair finds nothing.
    """
    log, moved, ranges = RunLog(store, dry_run=False), [], store.ranges()
    log.add("start")
    for spec in store.tables:
        where = (store.spark, store.table_path(spec.table_name), spec.schema, spec.key_column, ranges)
        ST.finish_swaps(*where[:2])
        found = UP.find_misplaced(*where, integer=spec.integer)
        for (stored, right), rows in sorted(found.rows.items()):
            moved.append((spec.table_name, stored, right, rows))
            log.add("repair", spec.table_name, rows=rows, command=f"part_id {stored} to {right}")
        log.flush()
        UP.move_misplaced(*where, found, integer=spec.integer, compression=spec.compression)
    store.mark_placed(store.version())
    log.add("end")
    log.flush()
    return moved


def _audit(store: LayoutStore, pol: DataFrame, as_of: dt.datetime, log: RunLog) -> list[dict]:
    """Log the gaps between the layout's boundaries, past and ahead."""
    gaps = [r.asDict() for r in find_boundary_gaps(pol, store.boundaries(), as_of).orderBy("lo_boundary").collect()]
    for g in gaps:
        log.add("audit", boundary=g["lo_boundary"], status=g["region"], error=f"{g['step']} periods to the next boundary {g['hi_boundary']}")
    return gaps


def _run(store, policy, as_of, dry_run, steps, stop_after, log, res):
    spark = store.spark
    pol = policy.frame(spark)
    if not dry_run:
        settle(store)
    if "audit" in steps:
        res.gaps = _audit(store, pol, as_of, log)
    classified = classify_ranges(store.ranges(), pol, as_of).orderBy("partition_number").collect()
    expired = [r for r in classified if r["expired"]]
    ids = [int(r["part_id"]) for r in expired]
    conflicts: dict[str, set[int]] = {}
    integer = store.integer

    # Archive every expired range of every table, and verify, before any purge.
    # Only ranges that still have a folder hold rows; ranges purged earlier need no scan.
    summaries = {}
    for spec in store.tables:
        path = store.table_path(spec.table_name)
        present = set(ST.list_part_ids(spark, path))
        held = [p for p in ids if p in present]
        summaries[spec.table_name] = LC.range_summaries(spark, path, spec.schema, held, with_checksum=policy.is_archive)
    # Without the archive step, the manifest still decides which ranges may be purged.
    if policy.is_archive and {"archive", "purge"} & set(steps):
        wanted = [f"{spec.table_name}_{archive_token(r, integer)}" for spec in store.tables for r in expired]
        manifest = store.manifest().where((F.col("database_name") == store.database) & F.col("archive_name").isin(wanted))
        manifest = manifest.select("table_name", "archive_name", "rows").collect()
        known: dict[tuple[str, str], set[int]] = {}
        for m in manifest:
            known.setdefault((m["table_name"], m["archive_name"]), set()).add(int(m["rows"]))
        next_id = (store.manifest().agg(F.max("manifest_id")).first()[0] or 0) + 1
        for spec in store.tables:
            summ = summaries[spec.table_name]
            todo, plan = {}, []
            for r in expired:
                pid = int(r["part_id"])
                n = summ[pid].rows if pid in summ else 0
                name = f"{spec.table_name}_{archive_token(r, integer)}"
                counts = known.get((spec.table_name, name))
                if n == 0:
                    status = "empty"
                elif counts and n in counts:
                    status = "exists"
                elif counts:
                    status = "conflict"
                else:
                    status = "archived"
                    todo[pid] = name
                plan.append((r, pid, n, name, status))
            folder, written = "", {}
            if todo and not dry_run and "archive" in steps:
                folder, written = LC.archive_ranges(spark, store.table_path(spec.table_name), spec.schema, store.archive_root(spec.table_name), todo)
            new_manifest = []
            for r, pid, n, name, status in plan:
                err = None
                if status == "archived" and not dry_run:
                    got = written.get(name)
                    src = summ[pid]
                    if "archive" not in steps:
                        status, err = "conflict", "the range has no archive"
                    elif got is None or got.rows != src.rows or got.checksum != src.checksum:
                        status, err = "conflict", "archive read back differs from the range"
                    else:
                        new_manifest.append(
                            (next_id, store.database, spec.table_name, name, r["hi"], src.rows, src.checksum, dt.datetime.now(),
                             f"{folder}/{LC.ARCHIVE_COL}={name}")
                        )
                        next_id += 1
                if status == "conflict":
                    conflicts.setdefault(spec.table_name, set()).add(pid)
                res.archive.append(
                    {"table_name": spec.table_name, "partition_number": int(r["partition_number"]), "hi": r["hi"],
                     "archive_name": name, "rows": n, "status": status}
                )
                log.add("archive", spec.table_name, int(r["partition_number"]), r["hi"], n, status=status, error=err)
            if not dry_run:
                store.append_manifest(new_manifest)
        log.flush()
    # The log row of the archive states these conflicts already.
    refused = {t: set(p) for t, p in conflicts.items()}
    if stop_after == "archive":
        raise StepFailure("stopped after archive")

    # Purge every table of the layout; ranges whose archive conflicts keep their rows.
    if "purge" in steps:
        for spec in store.tables:
            path = store.table_path(spec.table_name)
            summ = summaries[spec.table_name]
            keep = conflicts.get(spec.table_name, set())
            if not dry_run:
                # Rows may have come since the ranges were counted; those ranges stay for the next run.
                now = LC.range_summaries(spark, path, spec.schema, ids, with_checksum=False)
                keep = keep | {p for p in ids if (now[p].rows if p in now else 0) != (summ[p].rows if p in summ else 0)}
                conflicts[spec.table_name] = keep
            drop = [p for p in ids if p not in keep]
            stored = ST.part_sizes(spark, path, spec.schema, drop) if not dry_run else {}
            sizes = {p: stored.get(p, 0) // 1_048_576 for p in drop}
            if not dry_run:
                ST.delete_parts(spark, path, drop)
            for r in expired:
                pid = int(r["part_id"])
                n = summ[pid].rows if pid in summ else 0
                purged = pid not in keep
                res.purge.append({"table_name": spec.table_name, "partition_number": int(r["partition_number"]), "hi": r["hi"], "rows": n, "purged": purged})
                if pid not in refused.get(spec.table_name, set()):
                    log.add("purge", spec.table_name, int(r["partition_number"]), r["hi"], n, sizes.get(pid),
                            status="purged" if purged else "kept", error=None if purged else "rows came since they were counted; range kept")
        log.flush()
    if stop_after == "purge":
        raise StepFailure("stopped after purge")

    kept_his = set()
    for spec in store.tables:
        for r in expired:
            if int(r["part_id"]) in conflicts.get(spec.table_name, set()):
                kept_his.add(r["hi"])

    # Merge: drop every expired boundary but the newest, and those closing a kept range.
    if "merge" in steps and policy.is_merge:
        remove = [r["hi"] for r in expired if not r["newest_expired"] and r["hi"] not in kept_his]
        if remove:
            try:
                b = store.boundaries()
                new_b = b.where(~boundary_value(b).isin(remove))
                if not dry_run:
                    store.publish_boundaries(new_b)
                    settle(store)
                res.merged = remove
                for v in remove:
                    log.add("merge", boundary=v)
            except Exception as e:
                res.errors.append(f"merge: {e}")
                log.add("merge", error=f"{type(e).__name__}: {e}", status="failed")
            log.flush()
    if stop_after == "merge":
        raise StepFailure("stopped after merge")

    # Split: add the boundaries needed ahead of the clock and move rows above them.
    if "split" in steps and policy.is_split:
        try:
            if not dry_run:
                settle(store)
            b = store.boundaries()
            fb = future_boundaries(pol, b, as_of).collect()
            if fb:
                add = spark.createDataFrame(
                    [(store.database, store.layout, r["boundary"] if not integer else None, r["new_key"] if integer else None) for r in fb],
                    "database_name string, layout string, boundary timestamp_ntz, boundary_key long",
                )
                new_b = b.select("database_name", "layout", "boundary", "boundary_key").unionByName(add)
                if not dry_run:
                    store.publish_boundaries(new_b)
                    settle(store)
                res.split = [r["boundary"] for r in fb]
                for r in fb:
                    log.add("split", boundary=r["boundary"])
        except Exception as e:
            res.errors.append(f"split: {e}")
            log.add("split", error=f"{type(e).__name__}: {e}", status="failed")
        log.flush()


def release_files(store: LayoutStore, run: RunResult, files: DataFrame, file_ranges: DataFrame, allow_read_only: bool = False) -> None:
    """Log the storage files that a purge left without rows, for their owner to delete.

    These are the files whose ranges the run purged in every table. Files named by a catalog
    are never deleted here. Each has one ``release`` row with its name as the command: status
    ``free``, or ``read-only`` where it may go only once that is allowed.
    """
    kept = {p["partition_number"] for p in run.purge if not p["purged"]}
    purged = sorted({p["partition_number"] for p in run.purge} - kept)
    ranges = store.spark.createDataFrame([(store.database, store.layout, n, True) for n in purged], "database_name string, layout string, partition_number int, expired boolean")
    free = reclaimable_files(files, file_ranges, ranges)
    held = F.col("read_only") & F.lit(not allow_read_only)
    values = {
        "run_id": F.lit(run.run_id), "seq": F.lit(run.log.seq + 1), "insert_time": F.lit(dt.datetime.now()), "operation": F.lit("release"),
        "database_name": F.lit(store.database), "layout": F.lit(store.layout), "table_name": F.col("table_name"),
        "size_mb": F.floor(F.col("bytes") / MB), "status": F.when(held, "read-only").otherwise("free"), "command": F.col("physical_name"),
    }
    rows = free.select(*(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA.fields))
    rows.write.mode("append").parquet(store.log_path)


def end_state(store: LayoutStore) -> DataFrame:
    """Rows per table and current range, empty ranges included."""
    ranges = store.ranges().select("partition_number", "lo", "hi", "part_id")
    out = None
    for spec in store.tables:
        counts = store.read(spec).groupBy(ST.PART_COL).agg(F.count("*").alias("rows"))
        s = ranges.join(counts, ST.PART_COL, "left").select(
            F.lit(spec.table_name).alias("table_name"),
            F.col("partition_number").cast("int"),
            "lo",
            "hi",
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        )
        out = s if out is None else out.unionByName(s)
    return out
