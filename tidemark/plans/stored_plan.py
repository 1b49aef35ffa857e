"""Maintenance from a plan that was stored for review.

The plan is one table of actions. Applying it starts with a comparison: ranges that changed
since the plan was made are stale and left alone. That comparison is stored too, so a run that
stopped goes on from it, at the first action that the log does not have yet.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import lifecycle as LC
from tidemark.operators.boundaries import future_boundaries
from tidemark.plans.dry_run import plan_actions
from tidemark.plans.maintenance import Policy, archive_token, boundary_value, end_state, settle
from tidemark.plans.store import LayoutStore, RunLog
from tidemark.sources import storage as ST

ACTIONS = ("archive", "purge", "merge", "split")
REPORT = ["action", "table_name", "boundary", "planned_rows", "found_rows", "status"]


def store_plan(store: LayoutStore, policy: Policy, as_of: dt.datetime) -> str:
    """Store the actions that the layout needs at ``as_of``, and return the plan's name."""
    spark, pol, name = store.spark, policy.frame(store.spark), uuid.uuid4().hex
    where = [F.lit(store.database).alias("database_name"), F.lit(store.layout).alias("layout")]
    tables = spark.createDataFrame([(t.table_name,) for t in store.tables], "table_name string").select(*where, "table_name")
    counts = end_state(store).select(where[0], "table_name", "partition_number", "rows")
    plan = plan_actions(pol, store.boundaries(), tables, counts, store.manifest(), as_of)
    keys = future_boundaries(pol, store.boundaries(), as_of).select(F.lit("split").alias("action"), "boundary", F.col("new_key").cast("long").alias("boundary_key"))
    plan.join(keys, ["action", "boundary"], "left").coalesce(1).write.parquet(f"{store.root}/plans/{name}/actions")
    return name


def read_plan(store: LayoutStore, name: str) -> DataFrame:
    """The stored actions, with ``rows`` as they were when the plan was made."""
    return store.spark.read.parquet(f"{store.root}/plans/{name}/actions")


def compared(store: LayoutStore, name: str) -> DataFrame:
    """The plan's actions with the rows found before the first of them, and whether they are stale.

    An archive or purge is stale if its range holds another number of rows than planned or is
    gone; a merge is stale if its boundary closes such a range of any table.
    """
    base = f"{store.root}/plans/{name}"
    folder = ST.read_note(store.spark, f"{base}/_compared")
    if folder is None:
        settle(store)
        now = end_state(store).where("hi IS NOT NULL").select("table_name", F.col("hi").alias("boundary"), F.col("rows").alias("found_rows"))
        plan = read_plan(store, name).withColumnRenamed("rows", "planned_rows").join(now, ["table_name", "boundary"], "left")
        plan = plan.withColumn("changed", F.col("action").isin("archive", "purge") & ~F.col("planned_rows").eqNullSafe(F.col("found_rows")))
        stale = plan.where("changed").select("boundary", F.lit(True).alias("blocked")).distinct()
        plan = plan.join(stale, "boundary", "left").withColumn("stale", F.col("changed") | ((F.col("action") == "merge") & F.col("blocked").isNotNull()))
        folder = f"{base}/compared-{uuid.uuid4().hex}"
        plan.select("action", "table_name", "boundary", "boundary_key", "planned_rows", "found_rows", "stale").coalesce(1).write.parquet(folder)
        ST.write_note(store.spark, f"{base}/_compared", folder)
    return store.spark.read.parquet(folder)


def apply_plan(store: LayoutStore, name: str) -> DataFrame:
    """Carry out a stored plan; one row per action with ``REPORT``, status ``done`` or ``stale``.

    Each kind of action is logged once it is done for all tables, under the plan's name, so that
    log and plan agree. Ranges are purged only with a verified archive, if the plan has one.
    Rows that reach a range while the run stands still keep it from being purged and merged.
    Applying a plan again changes nothing.
    """
    actions = compared(store, name).orderBy("boundary", "table_name").collect()
    log = RunLog(store, dry_run=False, run_id=name)
    logged = store.log().where(F.col("run_id") == name).select("seq", "operation", "table_name", "partition_boundary", "status").collect()
    log.seq = max((r["seq"] for r in logged), default=0)
    kept = {(r["table_name"], r["partition_boundary"]) for r in logged if r["status"] == "kept"}
    over = {r["operation"] for r in logged}
    if not over:
        log.add("start")
        log.flush()
    ranges = {r["hi"]: r for r in store.ranges().where("hi IS NOT NULL").collect()}
    for step in ACTIONS:
        todo = [a for a in actions if a["action"] == step and not a["stale"]]
        if step in over or not todo:
            continue
        if step in ("archive", "purge"):
            for spec in store.tables:
                own = [a for a in todo if a["table_name"] == spec.table_name]
                kept |= (_archive if step == "archive" else _purge)(store, spec, own, ranges, kept)
        else:
            _move_boundaries(store, step, [a for a in todo if step == "split" or a["boundary"] not in {b for _, b in kept}])
        for a in todo:
            held = (a["table_name"], a["boundary"]) in kept or (step == "merge" and a["boundary"] in {b for _, b in kept})
            log.add(step, a["table_name"], boundary=a["boundary"], rows=a["planned_rows"], status="kept" if held else "done")
        log.flush()
    if "end" not in over:
        log.add("end")
        log.flush()
    held = {b for _, b in kept}
    late = lambda a: a["boundary"] in held if a["action"] == "merge" else (a["table_name"], a["boundary"]) in kept
    rows = [(a["action"], a["table_name"], a["boundary"], a["planned_rows"], a["found_rows"] if a["action"] in ("archive", "purge") else None, "stale" if a["stale"] or late(a) else "done") for a in actions]
    return store.spark.createDataFrame(rows, "action string, table_name string, boundary timestamp_ntz, planned_rows bigint, found_rows bigint, status string")


def _archive(store, spec, actions, ranges, kept) -> set[tuple]:
    """Archive ranges that have no archive of as many rows yet; returns those that changed."""
    path, name = store.table_path(spec.table_name), lambda r: f"{spec.table_name}_{archive_token(r, store.integer)}"
    manifest = store.manifest().where(F.col("table_name") == spec.table_name)
    there = {(r["archive_name"], r["rows"]) for r in manifest.select("archive_name", "rows").collect()}
    todo = {int(ranges[a["boundary"]]["part_id"]): a for a in actions if a["found_rows"] and (name(ranges[a["boundary"]]), a["found_rows"]) not in there}
    if not todo:
        return set()
    source = LC.range_summaries(store.spark, path, spec.schema, list(todo))
    changed = {p for p, a in todo.items() if p not in source or source[p].rows != a["found_rows"]}
    names = {p: name(ranges[a["boundary"]]) for p, a in todo.items() if p not in changed}
    folder, written = LC.archive_ranges(store.spark, path, spec.schema, store.archive_root(spec.table_name), names) if names else ("", {})
    number, rows = (store.manifest().agg(F.max("manifest_id")).first()[0] or 0) + 1, []
    for p, archive in names.items():
        if archive not in written or (written[archive].rows, written[archive].checksum) != (source[p].rows, source[p].checksum):
            raise RuntimeError(f"archive {archive} differs from its range; nothing was purged")
        rows.append((number + len(rows), store.database, spec.table_name, archive, todo[p]["boundary"], source[p].rows, source[p].checksum, dt.datetime.now(), f"{folder}/{LC.ARCHIVE_COL}={archive}"))
    store.append_manifest(rows)
    return {(spec.table_name, todo[p]["boundary"]) for p in changed}


def _purge(store, spec, actions, ranges, kept) -> set[tuple]:
    """Delete ranges that hold the rows found, or none any more; returns those that changed."""
    path = store.table_path(spec.table_name)
    todo = {int(ranges[a["boundary"]]["part_id"]): a for a in actions if a["boundary"] in ranges and (spec.table_name, a["boundary"]) not in kept}
    now = LC.range_summaries(store.spark, path, spec.schema, list(todo), with_checksum=False)
    changed = {p for p, s in now.items() if s.rows != todo[p]["found_rows"]}
    ST.delete_parts(store.spark, path, set(todo) - changed)
    return {(spec.table_name, todo[p]["boundary"]) for p in changed}


def _move_boundaries(store, step, actions) -> None:
    """Publish the boundaries without those merged away, or with those split in, and move the rows."""
    columns = ["database_name", "layout", "boundary", "boundary_key"]
    settle(store)
    old = store.boundaries()
    if step == "merge":
        new = old.where(~boundary_value(old).isin([a["boundary"] for a in actions])).select(columns)
    else:
        add = [(store.database, store.layout, None if store.integer else a["boundary"], a["boundary_key"] if store.integer else None) for a in actions]
        new = old.select(columns).unionByName(store.spark.createDataFrame(add, "database_name string, layout string, boundary timestamp_ntz, boundary_key long"))
    if new.distinct().count() != old.count():
        store.publish_boundaries(new)
        settle(store)
