"""Horizon, sentinels and size estimates on boundaries and storage rows built here."""

import datetime as dt

import pytest

from tidemark.operators.boundaries import find_boundary_gaps, future_boundaries

D = dt.datetime
CLOCK = D(2024, 1, 25, 10, 30)


def _policy(spark, unit="DAY", n=3, split=True, days=14):
    return spark.createDataFrame(
        [(1, "d", "l", unit, days, n, False, None, True, split)],
        "id int, database_name string, layout string, unit_norm string, days_to_keep int, future_partitions int, "
        "is_archive boolean, archive_path string, is_merge boolean, is_split boolean",
    )


def _bounds(spark, values):
    rows = [("d", "l", i + 1, v, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "database_name string, layout string, boundary_ordinal int, boundary timestamp_ntz, boundary_key long")


@pytest.mark.parametrize(
    "head,added",
    [
        ([D(2024, 1, 26)], [D(2024, 1, 27), D(2024, 1, 28)]),
        ([], [D(2024, 1, 27), D(2024, 1, 28)]),
        ([D(2024, 1, 26), D(2024, 1, 28)], []),
        ([D(2024, 1, 26), D(2100, 1, 1)], [D(2024, 1, 27), D(2024, 1, 28)]),
        ([D(2024, 1, 26), D(2024, 1, 27), D(2100, 1, 1)], [D(2024, 1, 28)]),
        ([D(2100, 1, 1)], [D(2024, 1, 27), D(2024, 1, 28)]),
    ],
)
def test_future_boundaries(spark, head, added):
    b = _bounds(spark, [D(2024, 1, 1), D(2024, 1, 20)] + head)
    got = sorted(r["boundary"] for r in future_boundaries(_policy(spark), b, CLOCK).collect())
    assert got == added


def test_future_boundaries_respect_split_flag(spark):
    b = _bounds(spark, [D(2024, 1, 1)])
    assert future_boundaries(_policy(spark, split=False), b, CLOCK).count() == 0


def test_gaps_by_unit(spark):
    b = _bounds(spark, [D(2024, 1, 1), D(2024, 1, 4), D(2024, 1, 5), D(2024, 1, 5, 12), D(2024, 1, 26), D(2024, 1, 29)])
    gaps = {(r["lo_boundary"], r["step"], r["region"]) for r in find_boundary_gaps(_policy(spark), b, CLOCK).collect()}
    assert gaps == {
        (D(2024, 1, 1), 3, "tail"),
        (D(2024, 1, 5), 0, "tail"),
        (D(2024, 1, 5, 12), 21, "live"),
        (D(2024, 1, 26), 3, "head"),
    }
