"""Range-partitioned Parquet storage: one ``part_id=<id>`` folder per range.

A table written here carries a marker file at its root. Range folders are only ever
deleted under a marked root, so maintenance cannot remove anything it did not lay out.
File-system calls are metadata operations on the driver (list, exists, delete); all row
work runs on the executors.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.keys import KEY_WIDTHS, decode_date_key
from tidemark.operators.ranges import assign_ranges
from tidemark.operators.stats import multiset_checksum, row_checksum

PART_COL = "part_id"
MARKER = "_tidemark_table"

# Parquet codec used for each registered compression setting.
COMPRESSION_CODECS = {"PAGE": "zstd", "ROW": "snappy", "NONE": "uncompressed"}


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """A folder's path as Spark reports it for the files inside."""
    fs, p = _path(spark, path)
    return fs.makeQualified(p).toString().rstrip("/")


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files that lie directly in a folder."""
    fs, p = _path(spark, path)
    names = (st.getPath().getName() for st in fs.listStatus(p) if st.isFile())
    return sorted(n for n in names if not n.startswith(("_", ".")))


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern with ``*``, in order."""
    fs, p = _path(spark, pattern)
    return sorted(st.getPath().toString() for st in fs.globStatus(p) or [])


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS file exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def mark_table(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path.rstrip("/") + "/" + MARKER)
    if not fs.exists(p):
        fs.create(p, True).close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that is there as a whole or not at all."""
    fs, draft = _path(spark, f"{path}.draft")
    out = fs.create(draft, True)
    out.write(bytearray(text.encode()))
    out.close()
    fs.rename(draft, _path(spark, path)[1])


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text of a note, or None if it was not written."""
    fs, p = _path(spark, path)
    return "\n".join(_lines(spark, fs, p)) if fs.exists(p) else None


def remove_note(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.delete(p, False)


def move_files(spark: SparkSession, path: str, dest: str, names: list[str]) -> None:
    """Move files of one folder to the same places under another; those moved before are skipped.

    Both folders lie on one file system, so each file is in one of them at any time. Folders
    that are left without data files go.
    """
    fs, root = _path(spark, path)
    sub = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target = sub(dest)

    def move(name: str) -> None:
        old, new = sub(root, name), sub(target, name)
        if fs.exists(old):
            fs.mkdirs(new.getParent())
            if not fs.rename(old, new):
                raise OSError(f"could not move {old} to {new}")

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(move, names))
    drop_empty(spark, path, {name.rpartition("/")[0] for name in names} - {""})


def drop_empty(spark: SparkSession, path: str, folders) -> None:
    """Delete those of a table's folders that hold no data file any more."""
    fs, root = _path(spark, path)
    sub = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for folder in folders:
        if fs.exists(sub(root, folder)) and not [f for f in fs.listStatus(sub(root, folder)) if not f.getPath().getName().startswith(("_", "."))]:
            fs.delete(sub(root, folder), True)


def list_part_ids(spark: SparkSession, path: str) -> list[int]:
    """part_id values that have a folder under a table root."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(PART_COL + "="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def delete_parts(spark: SparkSession, path: str, part_ids) -> int:
    """Delete range folders under a table root this library laid out; returns folders removed."""
    if not exists(spark, path.rstrip("/") + "/" + MARKER):
        raise PermissionError(f"{path} is not a range-partitioned table written by this library")
    present = set(list_part_ids(spark, path))
    fs, root = _path(spark, path)
    jvm = spark.sparkContext._jvm
    n = 0
    for pid in part_ids:
        if int(pid) in present:
            fs.delete(jvm.org.apache.hadoop.fs.Path(root, f"{PART_COL}={int(pid)}"), True)
            n += 1
    return n


def remove_files(spark: SparkSession, path: str, names: list[str]) -> None:
    """Delete data files of a table that this library laid out; those gone before are skipped."""
    if not exists(spark, path.rstrip("/") + "/" + MARKER):
        raise PermissionError(f"{path} is not a range-partitioned table written by this library")
    fs, root = _path(spark, path)
    sub = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for name in names:
        fs.delete(sub(root, name), False)
    drop_empty(spark, path, {name.split("/")[0] for name in names})


def part_sizes(spark: SparkSession, path: str, schema: T.StructType, part_ids) -> dict[int, int]:
    """Bytes stored per range folder, from the scan's file metadata (no data columns read)."""
    ids = sorted({int(p) for p in part_ids} & set(list_part_ids(spark, path)))
    if not ids:
        return {}
    files = (
        read_parts(spark, path, schema, ids)
        .select(PART_COL, F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("b"))
        .distinct()
    )
    return {int(r[0]): int(r[1]) for r in files.groupBy(PART_COL).agg(F.sum("b")).collect()}


def list_values(spark: SparkSession, path: str, column: str) -> set[str]:
    """Values of a partition column that have a folder under ``path``."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return set()
    out = set()
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(column + "="):
            out.add(name.split("=", 1)[1])
    return out


def table_schema(schema: T.StructType) -> T.StructType:
    """A fact schema plus the long part_id column."""
    fields = [f for f in schema.fields if f.name != PART_COL]
    return T.StructType(fields + [T.StructField(PART_COL, T.LongType(), True)])


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a range-partitioned table with an explicit schema (part_id typed as long)."""
    return spark.read.schema(table_schema(schema)).parquet(path)


def read_parts(spark: SparkSession, path: str, schema: T.StructType, part_ids) -> DataFrame:
    """Read only the named range folders (those that exist)."""
    present = set(list_part_ids(spark, path))
    ids = sorted({int(p) for p in part_ids} & present)
    full = table_schema(schema)
    if not ids:
        return spark.createDataFrame([], full)
    return read_table(spark, path, schema).where(F.col(PART_COL).isin(ids))


def place(df: DataFrame, key: str, ranges: DataFrame, *, integer: bool = False) -> DataFrame:
    """Add part_id of each row's range; every row has one, NULL keys in range 1."""
    cols = [c for c in df.columns if c != PART_COL]
    return assign_ranges(df.select(*cols), key, ranges, integer=integer, keep=(PART_COL,))


def _clustered(df: DataFrame, key: str) -> DataFrame:
    # Range-partition on (part_id, key): a range larger than one task is split by key,
    # so a hot range never lands on a single task, and each file holds one key interval.
    return df.repartitionByRange(PART_COL, key).sortWithinPartitions(PART_COL, key)


def write_partitioned(
    df: DataFrame,
    key: str,
    ranges: DataFrame,
    path: str,
    *,
    integer: bool = False,
    compression: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Store ``df`` with one folder per range of ``ranges`` and mark the table root.

    Folders are named by the minute of a range's lower bound, so boundaries that lie less
    than a minute apart are refused.
    """
    spark = df.sparkSession
    ids = [r[0] for r in ranges.select(PART_COL).collect()]
    if len(ids) != len(set(ids)):
        raise ValueError("two boundaries lie within one minute, so their ranges would share a folder")
    placed = place(df, key, ranges, integer=integer)
    w = _clustered(placed, key).write.mode(mode).partitionBy(PART_COL)
    if compression:
        w = w.option("compression", COMPRESSION_CODECS.get(compression.upper(), compression))
    w.parquet(path)
    mark_table(spark, path)


def part_files(spark: SparkSession, path: str, part_ids) -> list[str]:
    """Data files of range folders, as paths relative to the table root."""
    fs, root = _path(spark, path)
    jvm = spark.sparkContext._jvm
    out = []
    for pid in part_ids:
        for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(root, f"{PART_COL}={int(pid)}")):
            name = st.getPath().getName()
            if not name.startswith(("_", ".")):
                out.append(f"{PART_COL}={int(pid)}/{name}")
    return out


def read_files(spark: SparkSession, path: str, schema: T.StructType, files: list[str]) -> DataFrame:
    """Rows of exactly the given data files of a table."""
    full = table_schema(schema)
    if not files:
        return spark.createDataFrame([], full)
    root = path.rstrip("/")
    return spark.read.schema(full).option("basePath", path).parquet(*(f"{root}/{f}" for f in files))


# A swap is written under this name in the table root, which readers skip.
SWAP = "_swap-"
# This file completes a swap's preparation; it lists the data files to be replaced.
REPLACES = "_replaces"


# Names of the swaps that may be applied once only, and the file that names one in a swap.
APPLIED, ONCE = "_applied", "_once-"


def contents(df: DataFrame) -> dict[int, tuple[int, object]]:
    """Rows and order-independent checksum per range of a table's rows (with part_id)."""
    hashed = df.withColumn("_h", row_checksum(df.drop(PART_COL))).groupBy(PART_COL)
    return {int(r[0]): (int(r[1]), r[2]) for r in hashed.agg(F.count("*"), multiset_checksum(F.col("_h"))).collect()}


def swap_files(
    df: DataFrame,
    key: str,
    path: str,
    files: list[str],
    *,
    compression: str | None = None,
    by: str | None = None,
    verify: bool = False,
    once: str | list[str] | None = None,
    label: str = "",
) -> tuple[list[int], int]:
    """Replace data files of a table by the rows of ``df`` (with part_id).

    The new files are written aside, then the list of files they replace; from then on the
    swap can be finished by anyone (:func:`finish_swaps`), and before that it has no effect.
    Returns the ranges written and the number of rows.

    Rows of one range with equal values in column ``by``, which is not stored, go into one
    file. ``verify`` compares the new files with ``df`` before any old file can go. A swap
    named ``once`` does nothing if a swap of that name, or of one of these names, was applied
    before. The names of the new files start with ``label``.
    """
    spark = df.sparkSession
    names = [once] if isinstance(once, str) else once or []
    if names:
        finish_swaps(spark, path)
        if applied(spark, path) & set(names):
            return [], 0
    aside = f"{path.rstrip('/')}/{SWAP}{uuid.uuid4().hex}"
    rows = df.drop(by) if by else df
    arranged = df.repartition(by).sortWithinPartitions(PART_COL, by, key).drop(by) if by else _clustered(df, key)
    w = arranged.write.partitionBy(PART_COL)
    if compression:
        w = w.option("compression", COMPRESSION_CODECS.get(compression.upper(), compression))
    w.parquet(aside)
    new = read_table(spark, aside, rows.schema) if list_part_ids(spark, aside) else None
    if verify:
        written = contents(new) if new else {}
        if written != contents(rows):
            raise RuntimeError(f"the new files of {path} differ from their source; the old ones stay")
        counts = {p: n for p, (n, _) in written.items()}
    else:
        counts = {int(r[0]): int(r[1]) for r in new.groupBy(PART_COL).count().collect()} if new else {}
    fs, folder = _path(spark, aside)
    sub = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for name in names:
        fs.create(sub(folder, ONCE + name), True).close()
    for name in part_files(spark, aside, counts) if label else []:
        fs.rename(sub(folder, name), sub(folder, name.replace("/", f"/{label}")))
    write_note(spark, f"{aside}/{REPLACES}", "\n".join(files))
    finish_swaps(spark, path)
    return sorted(counts), sum(counts.values())


def applied(spark: SparkSession, path: str) -> set[str]:
    """Names of the swaps of a table that are applied once only and were."""
    fs, root = _path(spark, f"{path.rstrip('/')}/{APPLIED}")
    return {st.getPath().getName() for st in fs.listStatus(root)} if fs.exists(root) else set()


def finish_swaps(spark: SparkSession, path: str) -> int:
    """Finish the prepared swaps of a table: move the new files in, then remove the old ones.

    Every action is skipped if it was done before, so this can stop and start anywhere.
    Returns the number of swaps finished.
    """
    fs, root = _path(spark, path)
    jvm = spark.sparkContext._jvm
    sub = jvm.org.apache.hadoop.fs.Path
    done = 0
    for st in fs.listStatus(root) if fs.exists(root) else []:
        aside = st.getPath()
        if not aside.getName().startswith(SWAP) or not fs.exists(sub(aside, REPLACES)):
            continue
        for part in fs.listStatus(aside):
            folder = part.getPath()
            if not folder.getName().startswith(PART_COL + "="):
                continue
            target = sub(root, folder.getName())
            fs.mkdirs(target)
            for f in fs.listStatus(folder):
                if not f.getPath().getName().startswith(("_", ".")) and not fs.rename(f.getPath(), sub(target, f.getPath().getName())):
                    raise OSError(f"could not move {f.getPath()} into {target}")
        old = _lines(spark, fs, sub(aside, REPLACES))
        for name in old:
            fs.delete(sub(root, name), False)
        drop_empty(spark, path, {name.split("/")[0] for name in old})
        for name in (f.getPath().getName() for f in fs.listStatus(aside)):
            if name.startswith(ONCE):
                fs.mkdirs(sub(root, f"{APPLIED}/{name.removeprefix(ONCE)}"))
        fs.delete(aside, True)
        done += 1
    return done


def _lines(spark: SparkSession, fs, file) -> list[str]:
    source = fs.open(file)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    source.close()
    return [line for line in text.split("\n") if line]


def part_bounds(ranges: DataFrame, lo, hi) -> tuple[int, int] | None:
    """Smallest and largest part_id of the ranges overlapping [lo, hi).

    part_id grows with a range's lower bound, so the overlapping ranges are exactly the
    part_ids between these two values.
    """
    lo_l, hi_l = F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz")
    over = ranges.where((F.col("lo").isNull() | (F.col("lo") < hi_l)) & (F.col("hi").isNull() | (F.col("hi") > lo_l)))
    row = over.agg(F.min(PART_COL).alias("a"), F.max(PART_COL).alias("b")).first()
    if row is None or row["a"] is None:
        return None
    return int(row["a"]), int(row["b"])


def read_window(spark: SparkSession, path: str, schema: T.StructType, key: str, ranges: DataFrame, lo, hi, **marks: str) -> DataFrame:
    """Rows with lo <= key < hi, reading only the range folders that overlap the window.

    Each of ``marks`` adds a boolean column: whether the row's file name starts with the given label.

    The part_id bounds prune folders at planning time (PartitionFilters); the key filter
    still applies inside the two edge ranges and is pushed into the Parquet scan.
    """
    bounds = part_bounds(ranges, lo, hi)
    t = read_table(spark, path, schema)
    for name, label in marks.items():
        t = t.withColumn(name, F.startswith(F.col("_metadata.file_name"), F.lit(label)))
    if bounds is None:
        return t.where(F.lit(False)).drop(PART_COL)
    a, b = bounds
    k = F.col(key)
    return (
        t.where((F.col(PART_COL) >= a) & (F.col(PART_COL) <= b))
        .where((k >= F.lit(lo).cast("timestamp_ntz")) & (k < F.lit(hi).cast("timestamp_ntz")))
        .drop(PART_COL)
    )


def key_intervals(lo, hi) -> list[tuple[int, int]]:
    """The integer date keys of each width that can lie in the time window [lo, hi)."""
    a, b = (t.strftime("%Y%m%d%H%M") for t in (lo, hi))
    return [(int(a[:w]), int(b[:w])) for w in KEY_WIDTHS]


def read_key_window(spark: SparkSession, path: str, schema: T.StructType, key: str, ranges: DataFrame, lo, hi) -> DataFrame:
    """Rows whose integer date key, of any width, is a time in [lo, hi); adds it as ``key_ts``.

    A key's place depends on its width: 202505 lies far below 20250401. So each width has an
    interval of keys, only ranges that overlap one are read, and the intervals are pushed
    into the Parquet scan.
    """
    spans = key_intervals(lo, hi)
    low, high = F.col("lo_key"), F.col("hi_key")
    holds = F.lit(False)
    inside = F.lit(False)
    for a, b in spans:
        holds |= (low.isNull() | (low <= b)) & (high.isNull() | (high > a))
        inside |= F.col(key).between(a, b)
    ids = [int(r[0]) for r in ranges.where(holds).select(PART_COL).collect()]
    rows = read_parts(spark, path, schema, ids).where(inside).drop(PART_COL).withColumn("key_ts", decode_date_key(key))
    return rows.where((F.col("key_ts") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("key_ts") < F.lit(hi).cast("timestamp_ntz")))


def write_decodable(df: DataFrame, key: str, ranges: DataFrame, path: str, quarantine: str, *, compression: str | None = None) -> None:
    """Store rows by their integer date key and refuse those whose key is no real time.

    Refused rows, NULL keys among them, are written whole to a table of their own.
    """
    placeable = decode_date_key(key).isNotNull()
    df.where(~placeable).write.parquet(quarantine)
    write_partitioned(df.where(placeable), key, ranges, path, integer=True, compression=compression)


def copy_like(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    key: str,
    dest: str,
    part_ids: list[int],
    *,
    compression: str | None = None,
    descending: bool = False,
) -> None:
    """Copy chosen range folders to a new table with the same columns and compression.

    The copy is clustered by the key (ascending unless ``descending``) within each range.
    With no ranges the result is an empty table with the same schema.
    """
    chosen = read_parts(spark, path, schema, part_ids or [])
    order = F.col(key).desc() if descending else F.col(key).asc()
    out = chosen.repartitionByRange(PART_COL, order).sortWithinPartitions(PART_COL, order)
    w = out.write.mode("errorifexists").partitionBy(PART_COL)
    if compression:
        w = w.option("compression", COMPRESSION_CODECS.get(compression.upper(), compression))
    w.parquet(dest)
    mark_table(spark, dest)
