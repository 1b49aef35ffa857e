"""Helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.catalog import workspace

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
WORD_SPACE = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_of(column: str) -> Column:
    """The text of a column; NULL counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def with_numbered_columns(df: DataFrame, *used: str) -> tuple[DataFrame, *tuple[str, ...]]:
    """The table with columns ``c0``, ``c1`` and so on, and the new names of the ``used`` ones.

    An operator that keeps all columns works on these, so no name can clash with its own
    working columns or needs quoting; :func:`with_names` gives the names back.
    """
    known = {name.lower(): f"c{i}" for i, name in enumerate(df.columns)}
    return df.toDF(*(f"c{i}" for i in range(len(df.columns)))), *(known[name.lower()] for name in used)


def with_names(df: DataFrame, names: list[str], added: list[str]) -> DataFrame:
    """The columns of :func:`with_numbered_columns` under their ``names``, then the ``added`` ones.

    Columns named like an added one are replaced by it, whatever the case of their letters.
    """
    taken = {name.lower() for name in added}
    return df.select(*(F.col(f"c{i}").alias(name) for i, name in enumerate(names) if name.lower() not in taken), *added)


def shared_folder(spark: SparkSession, job: str) -> str:
    """A new folder on shared storage, as a URI that tasks can open without Spark."""
    path = spark._jvm.org.apache.hadoop.fs.Path(workspace(spark, job))
    uri = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a step's result to shared storage and read it back, which cuts its lineage."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256, size: int = 32 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that what a task builds from one piece stays small.

    A piece holds at most ``rows`` rows and ``size`` bytes, but a larger row is one piece.
    """
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            piece = batch.slice(start, rows)
            while piece.num_rows > 1 and piece.nbytes > size:
                piece = piece.slice(0, piece.num_rows // 2)
            yield piece
            start += piece.num_rows
