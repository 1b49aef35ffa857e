"""Estimates checked against exact answers computed by brute force on the odd tables."""

import bisect
import os

import pytest
from pyspark.sql import functions as F

from tidemark.jobs import fact_jobs as FJ
from tidemark.operators.ranges import assign_ranges
from tidemark.sources.catalog import Catalog


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def test_distinct_devices_within_five_percent(spark, odd):
    c = Catalog(spark, odd)
    est = {r["partition_number"]: (r["rows"], r["devices_est"]) for r in FJ.approx_distinct_devices_per_partition(spark, odd).collect()}
    placed = assign_ranges(c.meter_readings, "read_at", FJ.meter_ranges(c), keep=("partition_number",))
    exact = {r["partition_number"]: (r["rows"], r["d"]) for r in placed.groupBy("partition_number").agg(
        F.count("*").alias("rows"), F.count_distinct("device_id").alias("d")).collect()}
    assert set(est) == set(exact)
    for p, (rows, d) in exact.items():
        got_rows, got = est[p]
        assert got_rows == rows
        assert got <= rows
        assert abs(got - d) <= 0.05 * d, (p, got, d)


def test_key_quantiles_within_half_a_percent(spark, odd):
    c = Catalog(spark, odd)
    keys = sorted(r[0] for r in c.meter_readings.where(F.col("read_at").isNotNull()).select("read_at").collect())
    n = len(keys)
    got = FJ.approx_key_quantiles(spark, odd).orderBy("q").collect()
    assert [round(r["q"], 2) for r in got] == [round(i / 100, 2) for i in range(1, 100)]
    prev = None
    for r in got:
        frac = bisect.bisect_right(keys, r["key_at"]) / n
        assert r["key_at"] in set(keys)
        assert r["q"] - 0.005 <= frac <= r["q"] + 0.005 or frac >= r["q"] >= bisect.bisect_left(keys, r["key_at"]) / n
        assert prev is None or r["key_at"] >= prev
        prev = r["key_at"]
