"""Upkeep of stores: joining files, moving misplaced rows, archives, onboarding and streams."""

import datetime as dt
import tempfile
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tidemark.operators import upkeep as UP
from tidemark.operators.ranges import layout_ranges
from tidemark.plans import history as H
from tidemark.plans import maintenance as M
from tidemark.plans.onboarding import onboard
from tidemark.plans.store import LayoutStore, TableSpec
from tidemark.sources import storage as ST
from tidemark.streaming.maintained import feed

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("at", T.TimestampNTZType())])
POLICY = M.Policy(1, "d", "l", "DAY", 5, 2, True, None, True, True)


def june(spark, days):
    return spark.createDataFrame([("d", "l", dt.datetime(2026, 6, d), None) for d in days], "database_name string, layout string, boundary timestamp_ntz, boundary_key long")


def rows(spark, first=0, n=60):
    """Made-up rows from the end of May on, five hours apart, the first without a key."""
    return spark.createDataFrame([(first + i, dt.datetime(2026, 5, 31) + dt.timedelta(hours=5 * i) if i else None) for i in range(n)], SCHEMA)


@pytest.fixture
def store(spark):
    s = LayoutStore(spark, tempfile.mkdtemp(prefix="tidemark-upkeep-") + "/s", "d", "l")
    s.tables.append(TableSpec("t", "at", False, None, SCHEMA.json()))
    s.publish_boundaries(june(spark, range(1, 9)))
    s.mark_placed(1)
    ST.write_partitioned(rows(spark), "at", s.ranges(), s.table_path("t"))
    return s


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def files(store):
    path = store.table_path("t")
    return sorted(ST.part_files(store.spark, path, ST.list_part_ids(store.spark, path)))


@given(st.lists(st.integers(1, 30), max_size=40), st.integers(2, 25))
def test_joined_files_are_not_small_again(sizes, limit):
    held = {f"f{i:02}": n for i, n in enumerate(sizes)}
    groups = UP.small_file_groups(list(held.items()), limit)
    assert all(len(g) > 1 for g in groups)
    joined = [name for g in groups for name in g]
    assert len(joined) == len(set(joined))
    after = {k: n for k, n in held.items() if k not in joined} | {f"g{i:02}": sum(held[n] for n in g) for i, g in enumerate(groups)}
    assert UP.small_file_groups(list(after.items()), limit) == []


def test_compaction_keeps_rows_and_ends(spark, store):
    path = store.table_path("t")
    for i in range(3):
        ST.write_partitioned(rows(spark, 100 * i), "at", store.ranges(), path, mode="append")
    before, content = files(store), ST.contents(store.read(store.tables[0]))
    report = UP.compact(spark, path, SCHEMA, "at").collect()
    assert sum(r["files_before"] for r in report) == len(before) > len(files(store)) == sum(r["files_after"] for r in report)
    assert {r["part_id"]: r["rows"] for r in report} == {p: n for p, (n, _) in content.items()}
    assert ST.contents(store.read(store.tables[0])) == content
    after = files(store)
    UP.compact(spark, path, SCHEMA, "at")
    assert files(store) == after


def test_large_files_stay_when_small_ones_are_joined(spark, store):
    before = set(files(store))
    ST.write_partitioned(rows(spark, 100, 8), "at", store.ranges(), store.table_path("t"), mode="append")
    UP.compact(spark, store.table_path("t"), SCHEMA, "at", rows_per_file=6)
    assert before & set(files(store)) and ids(store.read(store.tables[0])) == [*range(60), *range(100, 108)]


@pytest.mark.parametrize("stop", [None, "contents", "_lines"])
def test_repair_moves_each_row_to_its_range(spark, store, monkeypatch, stop):
    untouched = {f for f in files(store) if f.startswith("part_id=202606030000")}
    store.publish_boundaries(june(spark, [1, 3, 4, 5, 6, 7, 8, 9, 10]))
    if stop:
        with monkeypatch.context() as m:
            m.setattr(ST, stop, lambda *a: (_ for _ in ()).throw(OSError("stopped")))
            with pytest.raises(OSError):
                M.repair(store)
    moved = M.repair(store)
    if stop is None:
        # 2 June now belongs to the range from 1 June; 9 and 10 June have ranges of their own.
        assert {(a, b) for _, a, b, _ in moved} == {(202606020000, 202606010000), (202606080000, 202606090000), (202606080000, 202606100000)}
        assert store.log().where("operation = 'repair'").count() == len(moved)
    table = store.read(store.tables[0])
    assert ids(table) == [*range(60)] and untouched <= set(files(store))
    assert UP.find_misplaced(spark, store.table_path("t"), SCHEMA, "at", store.ranges()).files == []
    assert M.repair(store) == []


def test_history_reads_each_row_once(spark, store):
    lo, hi = dt.datetime(2026, 6, 2, 3), dt.datetime(2026, 6, 7)
    wanted = ids(rows(spark).where((F.col("at") >= F.lit(lo)) & (F.col("at") < F.lit(hi))))
    clock = dt.datetime(2026, 6, 10, 12)
    M.maintain(store, POLICY, clock, dry_run=False, steps=("archive",))
    archived = H.read_history(store, "t", lo, hi)
    assert ids(archived) == wanted and archived.where("source = 'archive'").isEmpty()
    assert {r["status"] for r in H.check_archives(store).collect()} == {"match"}
    M.maintain(store, POLICY, clock, dry_run=False)
    purged = H.read_history(store, "t", lo, hi)
    assert ids(purged) == wanted
    assert ids(purged.where("source = 'archive'")) == [i for i in wanted if dt.datetime(2026, 5, 31) + dt.timedelta(hours=5 * i) < dt.datetime(2026, 6, 4)]


def test_purged_files_are_released_but_never_shared_or_read_only_ones(spark, store):
    run = M.maintain(store, POLICY, dt.datetime(2026, 6, 10, 12), dry_run=False, steps=("archive", "purge"))
    purged = sorted(p["partition_number"] for p in run.purge)
    assert purged == [1, 2, 3, 4]
    # The third file also serves a range that stays, and the last serves none.
    files = spark.createDataFrame([(i, "d", "t", "g", f"f{i}", 3 << 20, i == 2) for i in range(1, 5)], "file_id long, database_name string, table_name string, file_group string, physical_name string, bytes long, read_only boolean")
    uses = spark.createDataFrame([(1, "d", "l", 1), (1, "d", "l", 2), (2, "d", "l", 3), (3, "d", "l", 4), (3, "d", "l", 5)], "file_id long, database_name string, layout string, partition_number int")
    M.release_files(store, run, files, uses)
    logged = store.log().where("operation = 'release'").select("command", "status", "size_mb").collect()
    assert sorted(map(tuple, logged)) == [("f1", "free", 3), ("f2", "read-only", 3)]


def test_an_archive_differs_once_its_range_gains_a_row(spark, store):
    M.maintain(store, POLICY, dt.datetime(2026, 6, 10, 12), dry_run=False, steps=("archive",))
    late = spark.createDataFrame([(99, dt.datetime(2026, 6, 2, 1))], SCHEMA)
    ST.write_partitioned(late, "at", store.ranges(), store.table_path("t"), mode="append")
    checked = {r["partition_number"]: r["status"] for r in H.check_archives(store).collect()}
    assert checked.pop(3) == "differs" and set(checked.values()) == {"match"}


def test_only_archives_that_can_hold_the_window_are_read():
    archives = [(10, "a"), (20, "b"), (30, "c"), (50, "d"), (60, "e")]
    assert H.overlapping(archives, 10, 30) == ["b", "c"]
    assert H.overlapping(archives, 25, 35) == ["c", "d"]
    assert H.overlapping(archives, 60, 70) == []


def test_an_onboarded_table_can_be_maintained(spark):
    root = tempfile.mkdtemp(prefix="tidemark-onboard-")
    store = onboard(rows(spark), "at", "DAY", root + "/s", "d", "l", "t")
    ranges = store.ranges().orderBy("partition_number").collect()
    assert ranges[0]["hi"] == dt.datetime(2026, 5, 31) and ranges[-1]["lo"] == dt.datetime(2026, 6, 13)
    assert ST.contents(store.read(store.tables[0]))[0][0] == 1
    M.maintain(LayoutStore.open(spark, root + "/s"), POLICY, dt.datetime(2026, 6, 10, 12), dry_run=False)
    assert 0 < store.read(store.tables[0]).count() < 60
    with pytest.raises(ValueError, match="no key"):
        onboard(rows(spark, n=1), "at", "DAY", root + "/none", "d", "l", "t")


def test_a_stream_feeds_a_maintained_table_once(spark, store, monkeypatch):
    root = tempfile.mkdtemp(prefix="tidemark-feed-")

    def arrive(first):
        rows(spark, first).write.mode("append").parquet(root + "/in")

    def take_up():
        feed(spark.readStream.schema(SCHEMA).parquet(root + "/in"), store, "t", root + "/checkpoint", "meters").awaitTermination()

    arrive(1000)
    finish = ST.finish_swaps
    with monkeypatch.context() as m:
        # The batch is applied, but the stream stops before it can note so.
        m.setattr(ST, "finish_swaps", lambda *a: (_ for _ in ()).throw(OSError("stopped")) if finish(*a) else 0)
        with pytest.raises(Exception, match="stopped"):
            take_up()
    take_up()
    assert ids(store.read(store.tables[0])) == [*range(60), *range(1000, 1060)]
    M.maintain(store, POLICY, dt.datetime(2026, 6, 10, 12), dry_run=False)
    kept = ids(store.read(store.tables[0]))
    arrive(2000)
    take_up()
    assert ids(store.read(store.tables[0])) == sorted([*kept, *range(2000, 2060)])
    assert M.repair(store) == []


def test_integer_keys_of_any_width_are_found(spark):
    keys = [202505, 20250401, 20250630, 20250701, 2025051307, 20250431, None, 202507, 202503, 2025063023]
    df = spark.createDataFrame(list(enumerate(keys)), "id int, k int")
    values = spark.createDataFrame([("d", "l", None, k) for k in (20250101, 20250401, 20250501, 20250701, 20250801)], "database_name string, layout string, boundary timestamp_ntz, boundary_key long")
    ranges = layout_ranges(values, "d", "l")
    root = tempfile.mkdtemp(prefix="tidemark-keys-")
    ST.write_decodable(df, "k", ranges, root + "/t", root + "/refused")
    assert ids(spark.read.parquet(root + "/refused")) == [5, 6]
    found = ST.read_key_window(spark, root + "/t", df.schema, "k", ranges, dt.datetime(2025, 4, 1), dt.datetime(2025, 7, 1))
    assert ids(found) == [0, 1, 2, 4, 9]
