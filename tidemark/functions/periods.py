"""Calendar periods of the six boundary units.

All expressions work on ``timestamp_ntz`` through dates and ``timestampadd`` and never
through ``date_trunc``, so their results do not depend on the session time zone. Weeks
start on Sunday, quarters on 1 January, April, July and October.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The boundary units a policy may name, coarsest first.
UNITS = ("YEAR", "QUARTER", "MONTH", "WEEK", "DAY", "HOUR")

NTZ = "timestamp_ntz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_unit(unit: Column | str) -> Column:
    """Unit text with outer white space removed, upper-cased."""
    return F.upper(F.trim(_col(unit)))


def _dispatch(unit: Column | str, build) -> Column:
    """Build one expression per unit; a literal unit gives a single branch."""
    if isinstance(unit, str):
        u = unit.strip().upper()
        if u not in UNITS:
            raise ValueError(f"unknown boundary unit: {unit!r}")
        return build(u)
    expr = None
    for u in UNITS:
        branch = build(u)
        expr = F.when(unit == u, branch) if expr is None else expr.when(unit == u, branch)
    return expr


def _start(ts: Column, u: str) -> Column:
    d = F.to_date(ts)
    if u == "YEAR":
        return F.trunc(d, "YEAR").cast(NTZ)
    if u == "QUARTER":
        return F.trunc(d, "QUARTER").cast(NTZ)
    if u == "MONTH":
        return F.trunc(d, "MM").cast(NTZ)
    if u == "WEEK":
        return F.date_sub(d, F.dayofweek(d) - 1).cast(NTZ)
    if u == "DAY":
        return d.cast(NTZ)
    return F.timestamp_add("HOUR", F.hour(ts), d.cast(NTZ))


def period_start(ts: Column | str, unit: Column | str) -> Column:
    """Start of the period of ``unit`` that holds ``ts``."""
    t = _col(ts).cast(NTZ)
    return _dispatch(unit, lambda u: _start(t, u))


# Length of each unit: calendar months for the coarse units, exact seconds for the rest
# (a timestamp without time zone has no daylight-saving jumps).
UNIT_MONTHS = {"YEAR": 12, "QUARTER": 3, "MONTH": 1}
UNIT_SECONDS = {"WEEK": 7 * 86400, "DAY": 86400, "HOUR": 3600}


def _add(ts: Column, u: str, n: Column) -> Column:
    if u in UNIT_MONTHS:
        return F.timestamp_add("MONTH", n * UNIT_MONTHS[u], ts)
    return F.timestamp_add("SECOND", n.cast("long") * UNIT_SECONDS[u], ts)


def period_add(ts: Column | str, unit: Column | str, n: Column | int) -> Column:
    """``ts`` moved by ``n`` units (weeks are seven days)."""
    t = _col(ts).cast(NTZ)
    k = F.lit(n) if isinstance(n, int) else n
    if isinstance(unit, str):
        return _dispatch(unit, lambda u: _add(t, u, k))
    months = F.lit(None).cast("int")
    for u, m in UNIT_MONTHS.items():
        months = F.when(unit == u, F.lit(m)).otherwise(months)
    secs = F.lit(None).cast("long")
    for u, sec in UNIT_SECONDS.items():
        secs = F.when(unit == u, F.lit(sec)).otherwise(secs)
    return F.when(months.isNotNull(), F.timestamp_add("MONTH", k * months, t)).otherwise(
        F.timestamp_add("SECOND", k.cast("long") * secs, t)
    )


def _index(ts: Column, u: str) -> Column:
    d = F.to_date(ts)
    days = F.datediff(d, F.lit("1899-12-31").cast("date")).cast("long")
    if u == "YEAR":
        return F.year(d).cast("long")
    if u == "QUARTER":
        return F.year(d).cast("long") * 4 + F.quarter(d)
    if u == "MONTH":
        return F.year(d).cast("long") * 12 + F.month(d)
    if u == "WEEK":
        # 1899-12-31 is a Sunday, so whole weeks since then run Sunday to Saturday.
        return F.floor(days / 7).cast("long")
    if u == "DAY":
        return days
    return days * 24 + F.hour(ts)


def period_index(ts: Column | str, unit: Column | str) -> Column:
    """Ordinal of the period holding ``ts``; consecutive periods differ by one."""
    t = _col(ts).cast(NTZ)
    return _dispatch(unit, lambda u: _index(t, u))


def week_of_year(d: Column) -> Column:
    """Week number where week 1 holds 1 January and weeks start on Sunday."""
    first = F.trunc(d, "YEAR")
    return ((F.dayofyear(d) + F.dayofweek(first) - 2) / 7).cast("int") + 1


def _label(ts: Column, u: str) -> Column:
    d = F.to_date(ts)
    if u == "YEAR":
        return F.date_format(d, "yyyy")
    if u == "QUARTER":
        return F.concat(F.date_format(d, "yyyy"), F.lit("_Q"), F.quarter(d).cast("string"))
    if u == "MONTH":
        return F.date_format(d, "yyyy_MM")
    if u == "WEEK":
        return F.concat(F.date_format(d, "yyyy"), F.lit("_W"), F.lpad(week_of_year(d).cast("string"), 2, "0"))
    if u == "DAY":
        return F.date_format(d, "yyyy_MM_dd")
    return F.date_format(ts, "yyyy_MM_dd_HH")


def period_label(ts: Column | str, unit: Column | str) -> Column:
    """Period name of ``ts``: 2024, 2024_Q1, 2024_01, 2024_W02, 2024_01_07 or 2024_01_07_13."""
    t = _col(ts).cast(NTZ)
    return _dispatch(unit, lambda u: _label(t, u))


def archive_token(ts: Column | str) -> Column:
    """Upper boundary as the archive name token yyyyMMdd_HHmmssfff."""
    return F.date_format(_col(ts).cast(NTZ), "yyyyMMdd_HHmmssSSS")


def minute_stamp(ts: Column | str) -> Column:
    """The long yyyyMMddHHmm of a timestamp, used as a stable range id."""
    t = _col(ts)
    return (
        F.year(t).cast("long") * 100000000
        + F.month(t) * 1000000
        + F.dayofmonth(t) * 10000
        + F.hour(t) * 100
        + F.minute(t)
    )
