"""The storage of one layout: its boundary versions, tables, archives, manifest and log.

Folder layout under ``root``::

    boundaries/v=<n>/     published boundary lists; the highest complete version is current
    tables/<table>/       range-partitioned tables (part_id=<id> folders)
    archive/<table>/      archives, one archive_name=<name> folder per archived range
    manifest/             archive manifest, append-only
    log/                  maintenance log, append-only
    placed/v=N            boundary versions that the tables' rows were moved to
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.lifecycle import MANIFEST_SCHEMA
from tidemark.operators.ranges import local_ranges
from tidemark.sources import storage as ST

BOUNDARY_SCHEMA = T.StructType(
    [
        T.StructField("database_name", T.StringType()),
        T.StructField("layout", T.StringType()),
        T.StructField("boundary_ordinal", T.IntegerType()),
        T.StructField("boundary", T.TimestampNTZType()),
        T.StructField("boundary_key", T.LongType()),
    ]
)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("insert_time", T.TimestampNTZType()),
        T.StructField("operation", T.StringType()),
        T.StructField("database_name", T.StringType()),
        T.StructField("layout", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("partition_number", T.IntegerType()),
        T.StructField("partition_boundary", T.TimestampNTZType()),
        T.StructField("rows", T.LongType()),
        T.StructField("size_mb", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("command", T.StringType()),
    ]
)


@dataclass
class TableSpec:
    """A maintained table of the layout."""

    table_name: str
    key_column: str
    integer: bool
    compression: str | None
    schema_json: str

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.schema_json))


@dataclass
class ControlStore:
    """Boundary versions, archive manifest and log, of one layout or of many."""

    spark: SparkSession
    root: str

    # ---- paths
    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifest"

    @property
    def log_path(self) -> str:
        return f"{self.root}/log"

    # ---- boundaries
    def _versions(self) -> list[int]:
        fs_path = f"{self.root}/boundaries"
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(fs_path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def version(self) -> int:
        v = self._versions()
        return v[-1] if v else 0

    def boundaries(self, version: int | None = None) -> DataFrame:
        v = self.version() if version is None else version
        if v == 0:
            return self.spark.createDataFrame([], BOUNDARY_SCHEMA)
        return self.spark.read.schema(BOUNDARY_SCHEMA).parquet(f"{self.root}/boundaries/v={v:06d}")

    def publish_boundaries(self, df: DataFrame) -> int:
        """Write a new boundary version (renumbered by value) and make it current."""
        v = self.version() + 1
        by_value = Window.partitionBy("database_name", "layout").orderBy("boundary", "boundary_key")
        out = (
            df.select("database_name", "layout", "boundary", "boundary_key")
            .distinct()
            .withColumn("boundary_ordinal", F.row_number().over(by_value))
        )
        out.select(*BOUNDARY_SCHEMA.names).write.mode("errorifexists").parquet(f"{self.root}/boundaries/v={v:06d}")
        return v

    # ---- manifest and log
    def manifest(self) -> DataFrame:
        if not ST.exists(self.spark, self.manifest_path):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)

    def append_manifest(self, rows: list[tuple]) -> None:
        if rows:
            self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self.manifest_path)

    def log(self) -> DataFrame:
        if not ST.exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)


@dataclass
class LayoutStore(ControlStore):
    """The storage of one layout with its tables."""

    database: str
    layout: str
    tables: list[TableSpec] = field(default_factory=list)
    _ranges: dict[int, DataFrame] = field(default_factory=dict, repr=False, compare=False)

    # ---- paths
    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def archive_root(self, name: str) -> str:
        return f"{self.root}/archive/{name}"

    # ---- ranges
    def ranges(self, version: int | None = None) -> DataFrame:
        """Ranges of a boundary version, read once and kept as a local relation."""
        v = self.version() if version is None else version
        if v not in self._ranges:
            self._ranges[v] = local_ranges(self.boundaries(v))
        return self._ranges[v]

    def placed_version(self) -> int:
        """The boundary version that the tables' rows were last moved to."""
        return max((int(v) for v in ST.list_values(self.spark, f"{self.root}/placed", "v")), default=0)

    def mark_placed(self, version: int) -> None:
        """Record that all rows lie in the ranges of a boundary version."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/placed/v={version:06d}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)

    @property
    def integer(self) -> bool:
        return any(t.integer for t in self.tables)

    # ---- tables
    def table(self, name: str) -> TableSpec:
        return next(t for t in self.tables if t.table_name == name)

    def read(self, spec: TableSpec) -> DataFrame:
        return ST.read_table(self.spark, self.table_path(spec.table_name), spec.schema)

    def save_registry(self) -> None:
        data = [asdict(t) for t in self.tables]
        self.spark.createDataFrame(
            [(json.dumps(data), self.database, self.layout)], "tables string, database_name string, layout string"
        ).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/registry")

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "LayoutStore":
        r = spark.read.parquet(f"{root}/registry").first()
        tables = [TableSpec(**d) for d in json.loads(r["tables"])]
        return cls(spark, root, r["database_name"], r["layout"], tables)


class RunLog:
    """Buffers one run's log rows and appends them at each step boundary.

    Rows are appended, never rewritten: a start row before the first change, each
    step's action rows once the step is done, and an end row after the last change.
    """

    def __init__(self, store: LayoutStore, dry_run: bool, run_id: str | None = None):
        self.store = store
        self.dry_run = dry_run
        self.run_id = run_id or uuid.uuid4().hex
        self.seq = 0
        self.pending: list[tuple] = []
        self.written: list[tuple] = []

    def add(self, operation: str, table_name=None, partition_number=None, boundary=None, rows=None, size_mb=None,
            status=None, error=None, command=None) -> None:
        self.seq += 1
        self.pending.append(
            (self.run_id, self.seq, dt.datetime.now(), operation, self.store.database, self.store.layout, table_name,
             partition_number, boundary, rows, size_mb, status, error, command)
        )

    def flush(self) -> None:
        if self.pending and not self.dry_run:
            self.store.spark.createDataFrame(self.pending, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.store.log_path)
        self.written += self.pending
        self.pending = []

    def frame(self) -> DataFrame:
        return self.store.spark.createDataFrame(self.written + self.pending, LOG_SCHEMA)
