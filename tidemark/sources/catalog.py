"""Access to the tables a maintenance job reads.

A :class:`Catalog` reads one Parquet table per name from a folder. The control tables
(policies, boundaries, registered tables, manifest, log) are small and fixed per fleet;
the fact and storage tables grow with the data.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class Catalog:
    """Tables stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


def workspace(spark: SparkSession, job: str) -> str:
    """A new, empty folder for a job's written tables.

    It lives under the shared folder named by ``spark.checkpoint.dir`` so that every
    executor can read and write it. A local session without that setting gets a fresh
    temporary folder, which also becomes its checkpoint folder; a cluster session without
    it is refused, because a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    path = os.path.join(root, "tidemark", f"{job}-{uuid.uuid4().hex[:12]}")
    return path
