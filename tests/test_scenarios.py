"""Two end-to-end retention scenarios with known outcomes, on the shared events/orders tables.

Each builds a catalog around the table (policy, boundaries, registration), runs one full
maintenance and checks purged and kept rows, merged and added boundaries.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.plans import maintenance as M
from tidemark.sources.catalog import Catalog

D = dt.datetime

# (sf, purged, kept) per table, counted independently.
EXPECTED = {
    "events": {"sf0.001": (308, 692)},
    "orders": {"sf0.001": (1019, 481)},
    "lineitem": {"sf0.001": (3844, 2156)},
}


def _catalog(spark, root, data_dir, tables, bounds, unit, days, ahead):
    c = Catalog(spark, data_dir)
    spark.createDataFrame(
        [(1, D(2020, 1, 1), "db", "pf", days, ahead, False, None, unit, True, False, True, None, True, True)],
        "id int, insert_time timestamp_ntz, database_name string, layout string, days_to_keep int, future_partitions int, "
        "is_archive boolean, archive_path string, unit string, create_empty_table boolean, create_file_group boolean, "
        "is_active boolean, file_group_path string, is_split boolean, is_merge boolean",
    ).write.parquet(f"{root}/retention_policies.parquet")
    spark.createDataFrame(
        [("db", "pf", i + 1, b, None) for i, b in enumerate(bounds)],
        "database_name string, layout string, boundary_ordinal int, boundary timestamp_ntz, boundary_key long",
    ).write.parquet(f"{root}/layout_boundaries.parquet")
    spark.createDataFrame(
        [(i + 1, "db", "dbo", t, "pf", k, "datetime2", f"/{t}", "NONE") for i, (t, k) in enumerate(tables)],
        "table_id int, database_name string, schema_name string, table_name string, layout string, key_column string, "
        "key_type string, path string, compression string",
    ).write.parquet(f"{root}/layout_tables.parquet")
    c.table("archive_manifest").where(F.lit(False)).write.parquet(f"{root}/archive_manifest.parquet")
    return Catalog(spark, root), {t: c.table(t) for t, _ in tables}


def _months(a, n):
    out, y, m = [], a.year, a.month
    for _ in range(n):
        out.append(D(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


@pytest.mark.parametrize(
    "tables,bounds,unit,days,ahead,as_of,merged,added,after",
    [
        ([("events", "ts")], [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(27)], "DAY", 14, 5,
         D(2024, 1, 25, 10, 30), 9, [D(2024, 1, 28), D(2024, 1, 29), D(2024, 1, 30)], 21),
        ([("orders", "o_orderdate"), ("lineitem", "l_shipdate")], _months(D(1995, 1, 1), 81), "MONTH", 730, 6,
         D(2001, 6, 15), 53, [D(2001, 10, 1), D(2001, 11, 1), D(2001, 12, 1)], 31),
    ],
)
def test_scenario(spark, data_root, tables, bounds, unit, days, ahead, as_of, merged, added, after):
    sf = "sf0.001"
    root = tempfile.mkdtemp(prefix="tidemark-scenario-")
    cat, data = _catalog(spark, root + "/catalog", os.path.join(data_root, sf), tables, bounds, unit, days, ahead)
    store = M.init_store(spark, root + "/store", cat, "db", "pf", data)
    policy = M.Policy(1, "db", "pf", unit, days, ahead, False, None, True, True)
    res = M.maintain(store, policy, as_of, dry_run=False)
    assert len(res.merged) == merged
    assert sorted(res.split) == added
    assert store.boundaries().count() == after
    state = M.end_state(store).collect()
    for t, _ in tables:
        purged = sum(p["rows"] for p in res.purge if p["table_name"] == t and p["purged"])
        kept = sum(r["rows"] for r in state if r["table_name"] == t)
        assert (purged, kept) == EXPECTED[t][sf]
