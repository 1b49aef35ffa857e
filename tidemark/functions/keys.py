"""Integer date keys such as 202402, 20240229 or 2024022913.

Tables partitioned on an integer column spell a time with its digits. The width of the
number says how much of the time it carries: 6 digits are a month, 8 a day, 10 an hour
and 12 a minute. Every helper here is a plain Column expression, so it runs inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key widths and the calendar fields they carry.
KEY_WIDTHS = (6, 8, 10, 12)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_width(key: Column | str) -> Column:
    """Number of decimal digits of an integer key (sign ignored); NULL for NULL."""
    k = _col(key).cast("long")
    return F.length(F.abs(k).cast("string")).cast("int")


def decode_date_key(key: Column | str) -> Column:
    """Timestamp of an integer date key, or NULL when it is not a real time.

    6 digits read as yyyyMM, 8 as yyyyMMdd, 10 as yyyyMMddHH and 12 as yyyyMMddHHmm.
    Other widths, negative numbers and impossible dates or hours (20230229, 2024022924,
    month 13) give NULL instead of an error.
    """
    k = _col(key).cast("long")
    w = key_width(k)
    # Scale every width to yyyyMMddHHmm, then split the fields.
    full = (
        F.when(w == 6, k * 1000000 + 10000)
        .when(w == 8, k * 10000)
        .when(w == 10, k * 100)
        .when(w == 12, k)
    )
    year = (full / 100000000).cast("long")
    month = ((full / 1000000).cast("long") % 100)
    day = ((full / 10000).cast("long") % 100)
    hour = ((full / 100).cast("long") % 100)
    minute = full % 100
    ts = F.try_make_timestamp_ntz(
        year.cast("int"), month.cast("int"), day.cast("int"),
        hour.cast("int"), minute.cast("int"), F.lit(0).cast("decimal(8,6)"),
    )
    return F.when((k >= 0) & full.isNotNull(), ts)


def encode_date_key(ts: Column | str, width: int) -> Column:
    """Integer key of a timestamp at width 6, 8, 10 or 12; smaller parts are dropped."""
    t = _col(ts)
    ym = F.year(t).cast("long") * 100 + F.month(t)
    if width == 6:
        return ym
    ymd = ym * 100 + F.dayofmonth(t)
    if width == 8:
        return ymd
    ymdh = ymd * 100 + F.hour(t)
    if width == 10:
        return ymdh
    if width == 12:
        return ymdh * 100 + F.minute(t)
    return F.lit(None).cast("long")


def encode_date_key_at(ts: Column | str, width: Column) -> Column:
    """Like :func:`encode_date_key` with the width taken from a column."""
    return (
        F.when(width == 6, encode_date_key(ts, 6))
        .when(width == 8, encode_date_key(ts, 8))
        .when(width == 10, encode_date_key(ts, 10))
        .when(width == 12, encode_date_key(ts, 12))
    )
