"""Placement of rows into ranges, checked against a brute-force placement."""

import bisect
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.ranges import assign_ranges, layout_ranges, partition_ranges

D = dt.datetime


def _boundaries(spark, values, layout="l", db="d", keys=False):
    rows = [(db, layout, i + 1, None if keys else v, v if keys else None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "database_name string, layout string, boundary_ordinal int, boundary timestamp_ntz, boundary_key long")


def _brute(values, key):
    """Range number of ``key`` among sorted distinct ``values`` (NULL goes to range 1)."""
    if key is None:
        return 1
    return bisect.bisect_right(values, key) + 1


def test_ranges_number_values_not_ordinals(spark):
    # Ordinals out of order, a repeated value, and a far-future placeholder.
    vals = [D(2024, 1, 3), D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 2), D(2100, 1, 1)]
    r = partition_ranges(_boundaries(spark, vals)).orderBy("partition_number").collect()
    assert [x["partition_number"] for x in r] == [1, 2, 3, 4, 5]
    assert r[0]["lo"] is None and r[0]["hi"] == D(2024, 1, 1) and r[0]["part_id"] == 0
    assert r[1]["part_id"] == 202401010000
    assert r[-1]["lo"] == D(2100, 1, 1) and r[-1]["hi"] is None


def test_assign_matches_brute_force(spark):
    rnd = random.Random(7)
    vals = sorted({D(2024, 1, 1) + dt.timedelta(days=d) for d in range(0, 60, 1)} | {D(2024, 1, 10, 12), D(2099, 1, 1), D(9999, 12, 31)})
    keys = [None, D(2023, 1, 1), D(2024, 1, 1), D(2024, 1, 10, 12), D(2024, 1, 10, 11, 59, 59, 999999), D(2099, 1, 1), D(9999, 12, 31), D(9999, 12, 31, 23)]
    keys += [D(2023, 12, 1) + dt.timedelta(seconds=rnd.randrange(0, 120 * 86400)) for _ in range(500)]
    rows = [(i, k) for i, k in enumerate(keys)] + [(0, None)]  # a repeated row
    df = spark.createDataFrame(rows, "id long, k timestamp_ntz")
    ranges = partition_ranges(_boundaries(spark, vals)).select("partition_number", "part_id", "lo", "hi", "lo_key", "hi_key")
    got = assign_ranges(df, "k", ranges).select("id", "k", "partition_number").collect()
    assert len(got) == len(rows)
    for r in got:
        assert r["partition_number"] == _brute(vals, r["k"]), r


def test_assign_integer_keys_compares_as_integers(spark):
    vals = [20250101, 20250201, 20250301]
    ranges = partition_ranges(_boundaries(spark, vals, keys=True)).select("partition_number", "lo_key", "hi_key")
    keys = [None, 2025, 202507, 20250231, 20250301, 2025030113, 20250101]
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id long, k int")
    got = {r["id"]: r["partition_number"] for r in assign_ranges(df, "k", ranges, integer=True, keep=("partition_number",)).collect()}
    assert got == {i: _brute(vals, k) for i, k in enumerate(keys)}


def test_assign_without_boundaries_is_one_range(spark):
    ranges = partition_ranges(_boundaries(spark, [])).select("partition_number", "part_id", "lo", "hi")
    df = spark.createDataFrame([(1, D(2024, 1, 1)), (2, None)], "id long, k timestamp_ntz")
    out = assign_ranges(df, "k", ranges).collect()
    assert sorted(r["partition_number"] for r in out) == [1, 1]


def test_assign_plan_is_a_hash_join(spark):
    vals = [D(2024, 1, 1) + dt.timedelta(days=d) for d in range(30)]
    ranges = partition_ranges(_boundaries(spark, vals)).select("partition_number", "part_id", "lo", "hi")
    df = spark.range(1000).select(F.col("id"), (F.lit(D(2024, 1, 1)) + F.make_interval(hours=F.col("id").cast("int"))).cast("timestamp_ntz").alias("k"))
    plan = assign_ranges(df, "k", ranges)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "NestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    ("grain", "values"),
    [
        ("day", [dt.datetime(1900, 1, 1), dt.datetime(1969, 12, 30), dt.datetime(1970, 1, 1), dt.datetime(2024, 5, 3, 7, 30), dt.datetime(2024, 5, 3, 9), dt.datetime(9999, 12, 31)]),
        ("hour", [dt.datetime(2024, 2, 29, h) for h in range(0, 24, 3)] + [dt.datetime(2025, 1, 1), dt.datetime(2100, 1, 1)]),
    ],
)
def test_placement_against_brute_force(spark, grain, values):
    bounds = spark.createDataFrame([("d", "l", v, None) for v in values], "database_name string, layout string, boundary timestamp_ntz, boundary_key long")
    step = dt.timedelta(microseconds=1)
    keys = [v + d for v in values for d in (-step, dt.timedelta(0), step) if v.year < 9999 or d <= dt.timedelta(0)]
    keys += [dt.datetime(1969, 12, 29) + dt.timedelta(hours=7 * i) for i in range(12)] + [dt.datetime(y, 7, 1) for y in range(1850, 2200, 9)] + [None, None]
    df = spark.createDataFrame(list(enumerate(keys)), "id long, k timestamp_ntz")
    got = assign_ranges(df, "k", layout_ranges(bounds, "d", "l"), grain=grain).collect()
    assert sorted((r["id"], r["partition_number"]) for r in got) == [(i, 1 + sum(k is not None and v <= k for v in values)) for i, k in enumerate(keys)]


@pytest.mark.parametrize("values", [[20240101, 20240201, 20250101, 99991231], [2024010100, 2024010106, 2024020100], [202401, 202402, 209912]])
def test_integer_placement_against_brute_force(spark, values):
    bounds = spark.createDataFrame([("d", "l", None, v) for v in values], "database_name string, layout string, boundary timestamp_ntz, boundary_key long")
    keys = [v + d for v in values for d in (-1, 0, 1, 250, -12345)] + [0, -5, None, 10**12]
    df = spark.createDataFrame(list(enumerate(keys)), "id long, k long")
    got = assign_ranges(df, "k", layout_ranges(bounds, "d", "l"), integer=True, keep=("partition_number",)).collect()
    assert sorted((r["id"], r["partition_number"]) for r in got) == [(i, 1 + sum(k is not None and v <= k for v in values)) for i, k in enumerate(keys)]


def test_layout_ranges_are_a_literal_table_of_known_size(spark):
    a, b, c = (D(2025, 1, day) for day in (1, 2, 3))
    bounds = _boundaries(spark, [a, b, c])
    ranges = layout_ranges(bounds, "d", "l")
    found = ranges.orderBy("partition_number").collect()
    assert [(r.partition_number, r.lo, r.hi) for r in found] == [(1, None, a), (2, a, b), (3, b, c), (4, c, None)]
    rows = spark.range(10).select(F.expr("timestamp_ntz'2025-01-02' + make_dt_interval(0, cast(id as int))").alias("at"))
    placed = assign_ranges(rows, "at", ranges)
    assert {r.partition_number for r in placed.collect()} == {3}
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "ExistingRDD" not in plan
    nothing = layout_ranges(bounds, "d", "unknown")
    assert nothing.count() == 0 and nothing.columns == ranges.columns
    assert {r.partition_number for r in assign_ranges(rows, "at", nothing).collect()} == {1}
