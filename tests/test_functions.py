"""Date keys and calendar periods, on small rows built here (including awkward ones)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions import decode_date_key, encode_date_key, key_width, period_add, period_index, period_label, period_start


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "key,expected",
    [
        (202402, dt.datetime(2024, 2, 1)),
        (20240229, dt.datetime(2024, 2, 29)),
        (2024022913, dt.datetime(2024, 2, 29, 13)),
        (202402291345, dt.datetime(2024, 2, 29, 13, 45)),
        (2024, None),
        (2024021, None),
        (None, None),
        (20230229, None),
        (20250431, None),
        (2024022924, None),
        (202400, None),
        (202413, None),
        (-20240101, None),
    ],
)
def test_decode_date_key(spark, key, expected):
    assert _one(spark, decode_date_key, key, "long") == expected


def test_key_width(spark):
    assert _one(spark, key_width, 20240229, "long") == 8
    assert _one(spark, key_width, None, "long") is None


def test_encode_then_decode_gives_period_start(spark):
    ts = dt.datetime(2024, 2, 29, 13, 45, 59, 900000)
    df = spark.createDataFrame([(ts,)], "t timestamp_ntz")
    row = df.select(*[decode_date_key(encode_date_key("t", w)).alias(f"w{w}") for w in (6, 8, 10, 12)]).first()
    assert row["w6"] == dt.datetime(2024, 2, 1)
    assert row["w8"] == dt.datetime(2024, 2, 29)
    assert row["w10"] == dt.datetime(2024, 2, 29, 13)
    assert row["w12"] == dt.datetime(2024, 2, 29, 13, 45)
    keys = df.select(*[encode_date_key("t", w).alias(f"k{w}") for w in (6, 8, 10, 12)]).first()
    assert tuple(keys) == (202402, 20240229, 2024022913, 202402291345)


@pytest.mark.parametrize(
    "day,start,label",
    [
        (dt.datetime(2024, 1, 6), dt.datetime(2023, 12, 31), "2024_W01"),
        (dt.datetime(2024, 1, 7), dt.datetime(2024, 1, 7), "2024_W02"),
        (dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 1), "2023_W01"),
        (dt.datetime(2000, 12, 31), dt.datetime(2000, 12, 31), "2000_W54"),
    ],
)
def test_weeks_start_on_sunday(spark, day, start, label):
    df = spark.createDataFrame([(day,)], "t timestamp_ntz")
    r = df.select(period_start("t", "WEEK").alias("s"), period_label("t", "WEEK").alias("l")).first()
    assert r["s"] == start
    assert r["l"] == label


def test_period_bounds_hold_for_every_unit(spark):
    rows = [(dt.datetime(2024, 2, 29, 23, 59, 59, 999999),), (dt.datetime(2023, 12, 31, 0, 0),), (dt.datetime(2026, 3, 8, 12, 0),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    for u in ("YEAR", "QUARTER", "MONTH", "WEEK", "DAY", "HOUR"):
        bad = df.where(~((period_start("t", u) <= F.col("t")) & (F.col("t") < period_add(period_start("t", u), u, 1)))).count()
        assert bad == 0, u


def test_unit_column_matches_literal_unit(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 5, 17, 9, 30), u) for u in ("YEAR", "QUARTER", "MONTH", "WEEK", "DAY", "HOUR")],
                               "t timestamp_ntz, u string")
    for r in df.select("u", period_start("t", F.col("u")).alias("a"), period_add("t", F.col("u"), 2).alias("b")).collect():
        lit = df.where(F.col("u") == r["u"]).select(period_start("t", r["u"]).alias("a"), period_add("t", r["u"], 2).alias("b")).first()
        assert (r["a"], r["b"]) == (lit["a"], lit["b"])


@pytest.mark.parametrize(
    "unit,a,b,step",
    [
        ("MONTH", dt.datetime(2024, 1, 31), dt.datetime(2024, 2, 1), 1),
        ("MONTH", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 15), 0),
        ("WEEK", dt.datetime(2024, 1, 6), dt.datetime(2024, 1, 7), 1),
        ("DAY", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 4), 3),
        ("HOUR", dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 13), 3),
    ],
)
def test_period_index_steps(spark, unit, a, b, step):
    df = spark.createDataFrame([(a, b)], "a timestamp_ntz, b timestamp_ntz")
    assert df.select((period_index("b", unit) - period_index("a", unit)).alias("s")).first()["s"] == step


def test_unknown_unit_is_refused():
    with pytest.raises(ValueError):
        period_start("t", "FORTNIGHT")
