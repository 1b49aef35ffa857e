"""Retention of tables that others laid out: what a plain filter keeps stays, wherever a run stops."""

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from tidemark.plans import foreign as FR
from tidemark.plans.store import LayoutStore

CLOCK = dt.datetime(2026, 6, 10, 12)


@pytest.fixture
def log(spark):
    return LayoutStore(spark, tempfile.mkdtemp(prefix="tidemark-foreign-") + "/log", "d", "t")


def days(spark, first, last, start=0):
    """Made-up rows, one every six hours of some days of June, with a text."""
    return spark.createDataFrame([(start + i, dt.datetime(2026, 6, first) + dt.timedelta(hours=6 * i), f"row {i}") for i in range(4 * (last - first + 1))], "id long, at timestamp_ntz, text string")


@pytest.fixture
def plain(spark):
    """Four files: all expired, both kinds with and without a key, none expired."""
    path = tempfile.mkdtemp(prefix="tidemark-plain-") + "/t"
    for i, part in enumerate([days(spark, 1, 3), days(spark, 3, 6, 100), days(spark, 7, 9, 200).withColumn("at", F.when(F.col("id") > 201, F.col("at"))), days(spark, 8, 9, 300)]):
        part.coalesce(1).write.mode("append" if i else "errorifexists").parquet(path)
    return path


def content(path):
    """Name and bytes of each data file."""
    return {n: open(f"{path}/{n}", "rb").read() for n in os.listdir(path) if n.endswith(".parquet") and not n.startswith(".")}


STEPS = [(None, False), ("write_note", False), ("write_note", True), ("move_files", False), ("move_files", True), ("drop_empty", True), ("remove_note", False)]


def test_other_tables_are_refused(spark, log):
    spark.range(3).createOrReplaceTempView("some_view")
    with pytest.raises(ValueError, match="not a managed table"):
        FR.purge_catalog_table(log, "some_view", "id", "MONTH", CLOCK, 5)
    with pytest.raises(ValueError, match="negative"):
        FR.first_kept(spark, "DAY", CLOCK, -1)
