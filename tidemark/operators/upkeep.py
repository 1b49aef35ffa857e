"""Upkeep of range-partitioned storage: joining small files and moving misplaced rows.

Both steps write new files aside and swap them in (see
:func:`tidemark.sources.storage.swap_files`), so a stop at any point neither loses nor
doubles rows, and repeating a finished step changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.ranges import assign_ranges
from tidemark.sources import storage as ST

# Files below half of this many rows are small.
ROWS_PER_FILE = 4_000_000


def small_file_groups(files: list[tuple[str, int]], rows_per_file: int) -> list[list[str]]:
    """Groups of small files to join, from the names and rows of one range's files.

    A group is full at half of ``rows_per_file``, so what it becomes is not small any more
    and at most one small file is left: joining again finds nothing to do.
    """
    groups, group, held = [], [], 0
    for name, rows in sorted(files):
        if 2 * rows >= rows_per_file:
            continue
        group.append(name)
        held += rows
        if 2 * held >= rows_per_file:
            groups.append(group)
            group, held = [], 0
    return [g for g in [*groups, group] if len(g) > 1]


def _file() -> F.Column:
    """A row's data file as a path relative to the table root."""
    return F.concat(F.lit(f"{ST.PART_COL}="), F.col(ST.PART_COL), F.lit("/"), F.col("_metadata.file_name"))


def compact(
    spark: SparkSession, path: str, schema: T.StructType, key: str, *, rows_per_file: int = ROWS_PER_FILE, compression: str | None = None
) -> DataFrame:
    """Join the small files of each range; large files and ranges with one small file stay.

    Returns part_id, rows, files_before and files_after of each range that holds rows.
    """
    ST.finish_swaps(spark, path)
    table = ST.read_table(spark, path, schema)
    files: dict[int, list[tuple[str, int]]] = {}
    # File metadata: one row per data file, which Spark's own scan planning lists as well.
    for r in table.select(ST.PART_COL, _file().alias("file")).groupBy(ST.PART_COL, "file").count().collect():
        files.setdefault(int(r[0]), []).append((r[1], int(r[2])))
    groups = [g for held in files.values() for g in small_file_groups(held, rows_per_file)]
    if groups:
        chosen = [name for g in groups for name in g]
        of = spark.createDataFrame([(name, i) for i, g in enumerate(groups) for name in g], "_name string, _group long")
        rows = ST.read_files(spark, path, schema, chosen).withColumn("_name", _file()).join(F.broadcast(of), "_name").drop("_name")
        ST.swap_files(rows, key, path, chosen, compression=compression, by="_group", verify=True)
    present = [(p, sum(n for _, n in held), len(held), len(ST.part_files(spark, path, [p]))) for p, held in sorted(files.items())]
    return spark.createDataFrame(present, "part_id bigint, rows bigint, files_before bigint, files_after bigint")


@dataclass
class Misplaced:
    """Rows per (stored range, right range), and the data files that hold such rows."""

    rows: dict[tuple[int, int], int]
    files: list[str]


def find_misplaced(spark: SparkSession, path: str, schema: T.StructType, key: str, ranges: DataFrame, *, integer: bool = False) -> Misplaced:
    """Rows that lie in another range than the one that holds their key; reads only the key."""
    stored = ST.read_table(spark, path, schema).select(F.col(key), F.col(ST.PART_COL).alias("_lies_in"), _file().alias("_file"))
    wrong = assign_ranges(stored, key, ranges, integer=integer, keep=(ST.PART_COL,)).where(F.col("_lies_in") != F.col(ST.PART_COL))
    rows: dict[tuple[int, int], int] = {}
    files = set()
    for r in wrong.groupBy("_lies_in", ST.PART_COL, "_file").count().collect():
        pair = (int(r[0]), int(r[1]))
        rows[pair] = rows.get(pair, 0) + int(r[3])
        files.add(r[2])
    return Misplaced(rows, sorted(files))


def move_misplaced(
    spark: SparkSession, path: str, schema: T.StructType, key: str, ranges: DataFrame, found: Misplaced, *, integer: bool = False, compression: str | None = None
) -> None:
    """Rewrite the files that hold misplaced rows under the right ranges; other files stay."""
    if found.files:
        placed = ST.place(ST.read_files(spark, path, schema, found.files), key, ranges, integer=integer)
        ST.swap_files(placed, key, path, found.files, compression=compression, verify=True)
