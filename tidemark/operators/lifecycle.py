"""Table lifecycle steps on range-partitioned storage: archive, purge, rebalance, switch, restore.

Every step works on whole range folders. Row work (counting, hashing, copying, moving
rows between ranges) runs as Spark jobs over pruned scans; the driver only sees one
summary row per range and performs metadata operations (list, delete) on range folders.
Each step can be repeated after a stop: an archive counts once the manifest names it,
deleting an absent folder is a no-op, and a rebalance finishes the swap it began.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.stats import multiset_checksum, row_checksum
from tidemark.sources import storage as ST

ARCHIVE_COL = "archive_name"

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("manifest_id", T.LongType()),
        T.StructField("database_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("archive_name", T.StringType()),
        T.StructField("boundary", T.TimestampNTZType()),
        T.StructField("rows", T.LongType()),
        T.StructField("checksum", T.DecimalType(38, 0)),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("archive_file", T.StringType()),
    ]
)


@dataclass
class RangeSummary:
    part_id: int
    rows: int
    checksum: object


def range_summaries(spark: SparkSession, path: str, schema: T.StructType, part_ids: list[int], with_checksum: bool = True) -> dict[int, RangeSummary]:
    """Rows (and multiset checksum) of the given range folders, one pruned scan."""
    if not part_ids:
        return {}
    t = ST.read_parts(spark, path, schema, part_ids)
    data = t.drop(ST.PART_COL)
    aggs = [F.count("*").alias("rows")]
    if with_checksum:
        t = t.withColumn("_h", row_checksum(data))
        aggs.append(multiset_checksum(F.col("_h")).alias("checksum"))
    out = {}
    for r in t.groupBy(ST.PART_COL).agg(*aggs).collect():
        out[int(r[ST.PART_COL])] = RangeSummary(int(r[ST.PART_COL]), int(r["rows"]), r["checksum"] if with_checksum else None)
    return out


def archive_ranges(spark: SparkSession, path: str, schema: T.StructType, archive_root: str, names: dict[int, str]) -> tuple[str, dict[str, RangeSummary]]:
    """Write the rows of range folders to archives and read them back.

    ``names`` maps part_id to archive name. Each call writes a folder of its own under
    ``archive_root``, so what a stopped call left is never read or written again. Returns
    that folder, and the count and checksum of each archive as stored.
    """
    folder = f"{archive_root}/{uuid.uuid4().hex}"
    mapping = spark.createDataFrame([(int(p), n) for p, n in names.items()], f"{ST.PART_COL} long, {ARCHIVE_COL} string")
    # Broadcast, so that rows go from their files straight to the archives: dealt out by range, all
    # rows of a large range, such as the open first one, would meet in one task.
    rows = ST.read_parts(spark, path, schema, list(names)).join(F.broadcast(mapping), ST.PART_COL).drop(ST.PART_COL)
    rows.write.partitionBy(ARCHIVE_COL).parquet(folder)
    data = [f for f in schema.fields if f.name != ST.PART_COL]
    stored = spark.read.schema(T.StructType([*data, T.StructField(ARCHIVE_COL, T.StringType())])).parquet(folder)
    hashed = stored.withColumn("_h", row_checksum(stored.drop(ARCHIVE_COL))).groupBy(ARCHIVE_COL)
    found = hashed.agg(F.count("*").alias("rows"), multiset_checksum(F.col("_h")).alias("checksum")).collect()
    return folder, {r[ARCHIVE_COL]: RangeSummary(-1, int(r["rows"]), r["checksum"]) for r in found}


def rebalance(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    key: str,
    old_ranges: DataFrame,
    new_ranges: DataFrame,
    *,
    integer: bool = False,
    compression: str | None = None,
) -> dict:
    """Move rows after boundaries change, rewriting only changed ranges that hold rows.

    A range whose bounds survive keeps its folder untouched. The files of other ranges are
    rewritten under the new ranges aside and then swapped in (see
    :func:`tidemark.sources.storage.swap_files`), so a stop at any point neither loses nor
    doubles rows once the step is repeated, and files that arrive meanwhile stay.
    """
    ST.finish_swaps(spark, path)
    lo_c, hi_c = ("lo_key", "hi_key") if integer else ("lo", "hi")
    # Ranges are control data: a changed one has other bounds, or is there only before or after.
    before, after = ({tuple(r) for r in x.select(ST.PART_COL, lo_c, hi_c).collect()} for x in (old_ranges, new_ranges))
    affected = sorted({int(r[0]) for r in before ^ after} & set(ST.list_part_ids(spark, path)))
    if not affected:
        return {"moved_rows": 0, "rewritten": [], "removed": []}
    files = ST.part_files(spark, path, affected)
    placed = ST.place(ST.read_files(spark, path, schema, files), key, new_ranges, integer=integer)
    written, moved = ST.swap_files(placed, key, path, files, compression=compression)
    present = set(ST.list_part_ids(spark, path))
    return {"moved_rows": moved, "rewritten": written, "removed": sorted(set(affected) - present)}


# A table's unfinished move to staging is written down under this name in its folder.
SWITCH = "_switch"
# The id of the move that filled a staging table.
MOVE = "_move"


def switch_out(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    staging_path: str,
    part_ids: list[int],
    log: Callable[[str, dict[int, int]], None] | None = None,
) -> dict[int, int]:
    """Move whole range folders into a staging table with identical columns; returns the rows of each.

    The move is written down before anything changes: the ranges with their rows and files, and
    the files that an earlier switch left in staging, which go. From then on, a repeated call
    finishes this move instead of starting another. Files are moved, not copied, so at any time
    each is in one of the tables. ``log`` gets the move's id and the rows of each range before
    the note of the move goes; after a stop right then it is called again.

    Folders that no switch wrote are refused as staging, and so is another switch while one is
    unfinished. If the ranges hold no rows, staging stays as it is: the call may repeat one whose
    end went unnoticed.
    """
    ids = sorted({int(p) for p in part_ids})
    note = f"{path.rstrip('/')}/{SWITCH}"
    known = ST.read_note(spark, note)
    if known:
        move = json.loads(known)
        if move["staging"] != staging_path or [p for p, _ in move["ranges"]] != ids:
            raise RuntimeError(f"an earlier switch of {path} to {move['staging']} is unfinished; repeat it first")
    else:
        ST.finish_swaps(spark, path)
        held = ST.list_part_ids(spark, staging_path)
        if ST.exists(spark, staging_path) and not ST.exists(spark, f"{staging_path.rstrip('/')}/{ST.MARKER}"):
            raise PermissionError(f"{staging_path} is not a staging table written by this library")
        counts = range_summaries(spark, path, schema, ids, with_checksum=False)
        if not counts and held:
            staged = range_summaries(spark, staging_path, schema, ids, with_checksum=False)
            return {p: staged[p].rows if p in staged else 0 for p in ids}
        move = {
            "id": uuid.uuid4().hex,
            "staging": staging_path,
            "ranges": [(p, counts[p].rows if p in counts else 0) for p in ids],
            "files": ST.part_files(spark, path, set(ids) & set(ST.list_part_ids(spark, path))),
            "cleared": ST.part_files(spark, staging_path, held),
        }
        ST.write_note(spark, note, json.dumps(move))
    ST.mark_table(spark, staging_path)
    ST.remove_files(spark, staging_path, move["cleared"])
    ST.remove_note(spark, f"{staging_path.rstrip('/')}/{MOVE}")
    ST.move_files(spark, path, staging_path, move["files"])
    rows = {int(p): int(n) for p, n in move["ranges"]}
    staged = range_summaries(spark, staging_path, schema, ids, with_checksum=False)
    if {p: s.rows for p, s in staged.items()} != {p: n for p, n in rows.items() if n}:
        raise RuntimeError(f"the rows staged in {staging_path} differ from those counted in {path}")
    ST.write_note(spark, f"{staging_path.rstrip('/')}/{MOVE}", move["id"])
    if log:
        log(move["id"], rows)
    ST.remove_note(spark, note)
    return rows


# Names of files that hold restored rows start with this.
RESTORED = "restored-"
# The batch that each row to restore belongs to: the range or archive it was taken from.
BATCH = "_batch"


def restore(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    key: str,
    ranges: DataFrame,
    batches: dict,
    *,
    integer: bool = False,
    compression: str | None = None,
) -> list[tuple[int, object, int, bool]]:
    """Put batches of rows into the table's current ranges, each batch once.

    ``source`` has the table's columns and ``_batch``; ``batches`` gives each of its values a
    name that stands for these rows for good. The table keeps the names of what it took, so
    restoring again adds nothing, whatever rows arrived or were purged in the meantime, and rows
    equal to restored ones stay. All batches come in with one swap (see
    :func:`tidemark.sources.storage.swap_files`), so a stop leaves all or nothing.

    Returns (part_id, batch, rows, whether they were added now).
    """
    ST.finish_swaps(spark, path)
    before = ST.applied(spark, path)
    new = [b for b, name in batches.items() if name not in before]
    placed = ST.place(source.where(F.col(BATCH).isin(list(batches))), key, ranges, integer=integer)
    counts = placed.groupBy(ST.PART_COL, BATCH).count().collect()
    if new:
        rows = placed.where(F.col(BATCH).isin(new)).drop(BATCH)
        ST.swap_files(rows, key, path, [], compression=compression, verify=True, once=[batches[b] for b in new], label=RESTORED)
    return sorted((int(r[0]), r[1], int(r[2]), r[1] in new) for r in counts)
