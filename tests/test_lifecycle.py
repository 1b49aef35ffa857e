"""Properties of maintenance runs on the smallest tables: safety, idempotence, restarts."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import lifecycle as LC
from tidemark.operators.ranges import layout_ranges
from tidemark.operators.stats import checksums
from tidemark.plans import maintenance as M
from tidemark.sources import storage as ST
from tidemark.sources.catalog import Catalog

AS_OF = dt.datetime(2026, 6, 20, 10, 30)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _fresh(spark, small):
    c = Catalog(spark, small)
    root = tempfile.mkdtemp(prefix="tidemark-store-")
    data = {"meter_readings": c.meter_readings, "meter_alerts": c.meter_alerts}
    return c, M.init_store(spark, root + "/s", c, "iot_core", "pf_meter_daily", data)


def _state(store):
    return sorted(tuple(r) for r in M.end_state(store).collect())


def _files(root):
    out = []
    for d, _, fs in os.walk(root):
        out += [os.path.join(d, f) for f in fs]
    return sorted(out)


def test_checksum_ignores_order_and_storage_but_not_content(spark, small):
    c = Catalog(spark, small)
    ranges = layout_ranges(c.layout_boundaries, "iot_core", "pf_meter_daily").select("partition_number", "lo", "hi")
    r = c.meter_readings
    a = {x["partition_number"]: x["checksum"] for x in checksums(r, "read_at", ranges).collect()}
    shuffled = r.repartition(7).orderBy(F.rand(3))
    b = {x["partition_number"]: x["checksum"] for x in checksums(shuffled, "read_at", ranges).collect()}
    assert a == b
    changed = r.withColumn("value", F.when(F.col("reading_id") == r.agg(F.min("reading_id")).first()[0], F.col("value") + 1).otherwise(F.col("value")))
    d = {x["partition_number"]: x["checksum"] for x in checksums(changed, "read_at", ranges).collect()}
    assert sum(1 for k in a if a[k] != d.get(k)) == 1
    # A repeated row counts each time.
    e = {x["partition_number"]: x["checksum"] for x in checksums(r.unionByName(r.limit(1)), "read_at", ranges).collect()}
    assert a != e


def _toy(spark, days=range(1, 7)):
    """A store of one made-up table with a boundary per day of June 2026."""
    root = tempfile.mkdtemp(prefix="tidemark-toy-")
    store = M.LayoutStore(spark, root + "/s", "d", "l")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("at", T.TimestampNTZType())])
    store.tables.append(M.TableSpec("t", "at", False, None, schema.json()))
    store.publish_boundaries(_june(spark, days))
    store.mark_placed(1)
    ST.write_partitioned(_rows(spark, schema, 0), "at", store.ranges(), store.table_path("t"))
    return store, schema


def _june(spark, days):
    return spark.createDataFrame([("d", "l", dt.datetime(2026, 6, d), None) for d in days], "database_name string, layout string, boundary timestamp_ntz, boundary_key long")


def _rows(spark, schema, first):
    return spark.createDataFrame([(first + i, dt.datetime(2026, 5, 31) + dt.timedelta(hours=5 * i)) for i in range(60)], schema)


@pytest.mark.parametrize("days", [[1, 6], [1, 2, 3, 4, 5, 6, 7, 8, 9], [3]])
@pytest.mark.parametrize("stop", ["swap_files", "_lines", "finish_swaps", "mark_placed"])
def test_no_row_is_lost_doubled_or_misplaced_by_a_stop(spark, monkeypatch, days, stop):
    store, schema = _toy(spark)
    store.publish_boundaries(_june(spark, days))
    owner = M.LayoutStore if stop == "mark_placed" else ST
    real, calls = getattr(owner, stop), []

    def failing(*args, **kwargs):
        calls.append(1)
        # The third call to finish swaps is the one after the new files were written.
        if stop != "finish_swaps" or len(calls) == 3:
            raise OSError("stopped")
        return real(*args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(owner, stop, failing)
        with pytest.raises(OSError):
            M.settle(store)
    # Rows arrive before the step is repeated.
    new = ST.place(_rows(spark, schema, 1000), "at", store.ranges())
    new.write.mode("append").partitionBy("part_id").parquet(store.table_path("t"))
    M.settle(store)
    table = store.read(store.tables[0])
    assert sorted(r["id"] for r in table.collect()) == [*range(60), *range(1000, 1060)]
    right = ST.place(table.withColumnRenamed("part_id", "lies_in"), "at", store.ranges())
    assert right.where("part_id <> lies_in").count() == 0
    assert not [f for f in os.listdir(store.table_path("t")) if f.startswith("_swap")] or stop == "swap_files"


def test_window_read_prunes_range_folders(spark, small):
    c = Catalog(spark, small)
    schema = c.meter_readings.schema
    ranges = layout_ranges(c.layout_boundaries, "iot_core", "pf_meter_daily")
    path = tempfile.mkdtemp(prefix="tidemark-window-") + "/t"
    ST.write_partitioned(c.meter_readings, "read_at", ranges, path)
    lo, hi = dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 8)
    df = ST.read_window(spark, path, schema, "read_at", ranges, lo, hi)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part_id" in plan
    assert "PushedFilters" in plan and "read_at" in plan
    plain = c.meter_readings.where((F.col("read_at") >= lo) & (F.col("read_at") < hi))
    assert df.exceptAll(plain).count() == 0 and plain.exceptAll(df).count() == 0


def test_boundaries_within_a_minute_are_refused(spark):
    values = [dt.datetime(2026, 1, 1, 0, 0, s) for s in (1, 2)]
    b = spark.createDataFrame([("d", "l", v, None) for v in values], "database_name string, layout string, boundary timestamp_ntz, boundary_key long")
    with pytest.raises(ValueError, match="within one minute"):
        ST.write_partitioned(spark.createDataFrame([(values[0],)], "k timestamp_ntz"), "k", layout_ranges(b, "d", "l"), tempfile.mkdtemp(prefix="tidemark-minute-") + "/t")


def test_a_large_range_is_archived_by_many_tasks(spark, tmp_path):
    path, ranges = f"{tmp_path}/t", layout_ranges(spark.createDataFrame([("db", "l", dt.datetime(2026, 6, 1), None)], "database_name string, layout string, boundary timestamp_ntz, boundary_key long"), "db", "l")
    for batch in range(4):
        rows = spark.range(50).select((F.col("id") + 50 * batch).alias("id"), F.lit(dt.datetime(2026, 5, 1)).cast("timestamp_ntz").alias("at"))
        ST.write_partitioned(rows.coalesce(1), "at", ranges, path, mode="append")
    # Each stored file is a task of its own, as the files of large tables are.
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        folder, archives = LC.archive_ranges(spark, path, rows.schema, f"{tmp_path}/archive", {0: "t_20260601"})
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert archives["t_20260601"].rows == 200
    assert len(ST.data_files(spark, f"{folder}/{LC.ARCHIVE_COL}=t_20260601")) >= 4
