"""Boundaries, ranges and the placement of rows into ranges.

A layout is a named, ordered set of boundary values. n distinct values b1 < ... < bn make
n + 1 ranges: range i holds keys with b(i-1) <= key < b(i), the first and last being open.
Ordinals shift whenever a boundary is added or removed, so every range also carries a
stable ``part_id``: its lower bound as the long yyyyMMddHHmm, and 0 for the first range.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.keys import decode_date_key, key_width
from tidemark.functions.periods import minute_stamp

# Key types of range bounds: (lower, upper) columns for times and for integer keys.
TIME_BOUNDS, KEY_BOUNDS = ("lo", "hi"), ("lo_key", "hi_key")


def boundary_values(boundaries: DataFrame) -> DataFrame:
    """Distinct boundary values per layout.

    ``boundary`` is used as given; when it is NULL, ``boundary_key`` is read as a date
    (6, 8 or 10 digits); other keys are dropped. Integer layouts keep the key as well.
    Output: database_name, layout, value (timestamp_ntz), value_key (long or NULL).
    """
    k = F.col("boundary_key")
    w = key_width(k)
    decoded = F.when(w.isin(6, 8, 10), decode_date_key(k))
    return (
        boundaries.select(
            "database_name",
            "layout",
            F.coalesce(F.col("boundary"), decoded).alias("value"),
            F.when(F.col("boundary").isNull() & decoded.isNotNull(), k.cast("long")).alias("value_key"),
        )
        .where(F.col("value").isNotNull())
        .groupBy("database_name", "layout", "value")
        .agg(F.max("value_key").alias("value_key"))
    )


def partition_ranges(boundaries: DataFrame) -> DataFrame:
    """Numbered ranges of every layout.

    Output: database_name, layout, partition_number, lo, hi, part_id, lo_key, hi_key.
    ``lo``/``hi`` are NULL at the open ends; the keys are set for integer layouts.
    """
    vals = boundary_values(boundaries)
    by_layout = Window.partitionBy("database_name", "layout").orderBy("value")
    numbered = vals.select(
        "database_name",
        "layout",
        F.row_number().over(by_layout).alias("partition_number"),
        F.lag("value").over(by_layout).alias("lo"),
        F.col("value").alias("hi"),
        F.lag("value_key").over(by_layout).alias("lo_key"),
        F.col("value_key").alias("hi_key"),
    )
    last = vals.groupBy("database_name", "layout").agg(
        (F.count("*") + 1).cast("int").alias("partition_number"),
        F.max("value").alias("lo"),
        F.lit(None).cast("timestamp_ntz").alias("hi"),
        F.max_by("value_key", "value").alias("lo_key"),
        F.lit(None).cast("long").alias("hi_key"),
    )
    ranges = numbered.unionByName(last)
    return ranges.select(
        "database_name",
        "layout",
        F.col("partition_number").cast("int"),
        "lo",
        "hi",
        F.when(F.col("lo").isNull(), F.lit(0).cast("long")).otherwise(minute_stamp("lo")).alias("part_id"),
        "lo_key",
        "hi_key",
    )


def local_ranges(boundaries: DataFrame) -> DataFrame:
    """The ranges of :func:`partition_ranges` as a local relation.

    Ranges are control data, one row each, so plans that use them scan a literal table
    instead of deriving it from the boundaries each time.
    """
    ranges = partition_ranges(boundaries)
    # From an Arrow table Spark makes a literal relation of known size, so that joins with it
    # are planned as broadcasts. From a list of rows it makes an RDD of unknown size.
    return boundaries.sparkSession.createDataFrame(ranges.toArrow(), ranges.schema)


def layout_ranges(boundaries: DataFrame, database: str, layout: str) -> DataFrame:
    """Ranges of one layout, as a local relation."""
    return local_ranges(boundaries.where((F.col("database_name") == database) & (F.col("layout") == layout)))


@dataclass(frozen=True)
class _Span:
    """The bounded part of a layout: its outer boundaries and the blocks with a boundary."""

    first: object
    last: object
    busy: tuple[int, ...]


def _block(key: Column, integer: bool) -> Column:
    """A wide stretch of keys: a calendar year, or 10,000 integer keys."""
    return F.floor(key / F.lit(10_000)).cast("long") if integer else F.year(key).cast("long")


def _cell(key: Column, integer: bool, grain: str) -> Column:
    """A narrow stretch of keys inside a block: a day or an hour, or 100 integer keys."""
    if integer:
        return F.floor(key / F.lit(100)).cast("long")
    day = F.unix_date(F.to_date(key)).cast("long")
    return day * 24 + F.hour(key) if grain == "hour" else day


def _span(ranges: DataFrame, integer: bool) -> _Span | None:
    hi = F.col(KEY_BOUNDS[1] if integer else TIME_BOUNDS[1])
    # A literal relation answers this without a job.
    rows = ranges.where(hi.isNotNull()).select(hi, _block(hi, integer)).collect()
    return _Span(min(r[0] for r in rows), max(r[0] for r in rows), tuple(sorted({r[1] for r in rows}))) if rows else None


def expand_ranges(ranges: DataFrame, span: _Span, *, integer: bool = False, grain: str = "day") -> DataFrame:
    """One row per (kind, bucket) that can hold keys of a range, as ``_kind`` and ``_bucket``.

    Kinds: ``low`` and ``high`` for the open ends, ``block`` for a block without a boundary
    and ``cell`` for the cells of other blocks. A range up to a far-future placeholder takes
    a row per year, not per day, so the calendar bounds the size of the result.
    """
    lo, hi = (F.col(c) for c in (KEY_BOUNDS if integer else TIME_BOUNDS))
    side = F.when(lo.isNull(), "low").when(hi.isNull(), "high")
    ends = ranges.where(side.isNotNull()).select("*", side.alias("_kind"), F.lit(0).cast("long").alias("_bucket"))
    inner = ranges.where(side.isNull()).select("*", F.explode(F.sequence(_block(lo, integer), _block(hi, integer))).alias("_b"))
    if integer:
        start, end = F.col("_b") * 10_000, F.col("_b") * 10_000 + 9_999
    else:
        start = F.make_date("_b", F.lit(1), F.lit(1)).cast("timestamp_ntz")
        end = F.make_date("_b", F.lit(12), F.lit(31)).cast("timestamp_ntz") + F.expr("INTERVAL 23 HOURS")
    busy = F.col("_b").isin(*span.busy)
    cells = F.sequence(_cell(F.greatest(lo, start), integer, grain), _cell(F.least(hi, end), integer, grain))
    inner = inner.withColumn("_kind", F.when(busy, "cell").otherwise("block")).withColumn("_bucket", F.explode(F.when(busy, cells).otherwise(F.array("_b"))))
    return ends.unionByName(inner.drop("_b"))


def assign_ranges(
    df: DataFrame,
    key: str,
    ranges: DataFrame,
    *,
    integer: bool = False,
    grain: str = "day",
    keep: tuple[str, ...] = ("partition_number", "part_id", "lo", "hi"),
) -> DataFrame:
    """Add the range of one layout that holds each row's ``key``.

    Every input row gets exactly one range, repeats included: lo <= key < hi with open
    ends, NULL keys in range 1. ``integer`` compares the key with the layout's integer
    boundary keys instead of its times.

    The plan is an equi-join on a bucket of the key with the bound comparison as a residual,
    so it never becomes a nested loop over rows and ranges. Spark picks the join from the
    size of the bucket table (see :func:`expand_ranges`).
    """
    span = _span(ranges, integer)
    if span is None:
        # No boundaries: the whole table is one open range.
        single = {
            "partition_number": F.lit(1).cast("int"),
            "part_id": F.lit(0).cast("long"),
            "lo": F.lit(None).cast("timestamp_ntz"),
            "hi": F.lit(None).cast("timestamp_ntz"),
            "lo_key": F.lit(None).cast("long"),
            "hi_key": F.lit(None).cast("long"),
        }
        return df.select("*", *[single[c].alias(c) for c in keep])
    bounds = KEY_BOUNDS if integer else TIME_BOUNDS
    k = F.col(key).cast("long") if integer else F.col(key)
    low, high = F.coalesce(k < F.lit(span.first), F.lit(True)), k >= F.lit(span.last)
    busy = _block(k, integer).isin(*span.busy)
    kind = F.when(low, "low").when(high, "high").when(busy, "cell").otherwise("block")
    bucket = F.when(low | high, F.lit(0).cast("long")).when(busy, _cell(k, integer, grain)).otherwise(_block(k, integer))
    columns = list(dict.fromkeys([*keep, *bounds]))
    side = expand_ranges(ranges.select(*columns), span, integer=integer, grain=grain)
    side = side.select(F.col("_kind").alias("_rk"), F.col("_bucket").alias("_rb"), *[F.col(c).alias(f"_r_{c}") for c in columns])
    lo, hi = (F.col(f"_r_{c}") for c in bounds)
    inside = (F.col("_kk") == "low") | ((k >= lo) & (hi.isNull() | (k < hi)))
    joined = df.withColumn("_kk", kind).withColumn("_kb", bucket).join(side, (F.col("_kk") == F.col("_rk")) & (F.col("_kb") == F.col("_rb")) & inside)
    return joined.select(*[F.col(c) for c in df.columns], *[F.col(f"_r_{c}").alias(c) for c in keep])


def retention_cutoff(as_of: Column, days_to_keep: Column) -> Column:
    """Midnight of the clock's day minus ``days_to_keep`` days, whatever the unit."""
    return F.date_sub(F.to_date(as_of), days_to_keep).cast("timestamp_ntz")


def classify_ranges(ranges: DataFrame, policies: DataFrame, as_of) -> DataFrame:
    """Mark each range expired or kept under its layout's policy.

    ``ranges`` from :func:`partition_ranges`; ``policies`` with database_name, layout and
    days_to_keep. A range expires when hi is set and hi < cutoff, strictly; the last range
    never expires. ``newest_expired`` marks the expired range with the largest hi.
    """
    clock = F.lit(as_of).cast("timestamp_ntz")
    p = policies.select("database_name", "layout", "days_to_keep")
    r = ranges.join(p, ["database_name", "layout"], "inner").withColumn(
        "cutoff", retention_cutoff(clock, F.col("days_to_keep"))
    )
    r = r.withColumn("expired", F.col("hi").isNotNull() & (F.col("hi") < F.col("cutoff")))
    w = Window.partitionBy("database_name", "layout")
    newest = F.max(F.when(F.col("expired"), F.col("hi"))).over(w)
    return r.withColumn("newest_expired", F.col("expired") & (F.col("hi") == newest)).drop("days_to_keep")
