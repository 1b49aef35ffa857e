"""Time series over fact tables: periods, day counts, gaps, quantiles, trend and anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.periods import UNITS, period_add, period_start
from tidemark.functions.times import micros_ntz, ntz_micros


def with_periods(df: DataFrame, key: str, keep: list[str]) -> DataFrame:
    """One row per input row and unit: unit, period_start, period_end (one scan)."""
    periods = F.array(
        *[
            F.struct(
                F.lit(u).alias("unit"),
                period_start(F.col(key), u).alias("period_start"),
                period_add(period_start(F.col(key), u), u, 1).alias("period_end"),
            )
            for u in UNITS
        ]
    )
    return df.select(*keep, F.inline(periods))


def period_row_counts(df: DataFrame, key: str, device: str = "device_id") -> DataFrame:
    """Rows, distinct devices, first and last key per unit and period (NULL key: own row).

    Every period of the six units is a union of whole hours, so rows are first reduced
    to one per (hour, device) (a map-side combined aggregate over the raw rows) and only
    that much smaller table is expanded to the six units and rolled up.
    """
    hourly = df.groupBy(period_start(F.col(key), "HOUR").alias("_hour"), F.col(device)).agg(
        F.count("*").alias("n"), F.min(key).alias("first_read"), F.max(key).alias("last_read")
    )
    periods = F.array(*[F.struct(F.lit(u).alias("unit"), period_start(F.col("_hour"), u).alias("period_start")) for u in UNITS])
    expanded = hourly.select(F.inline(periods), device, "n", "first_read", "last_read")
    per_dev = expanded.groupBy("unit", "period_start", device).agg(
        F.sum("n").alias("n"), F.min("first_read").alias("first_read"), F.max("last_read").alias("last_read")
    )
    return per_dev.groupBy("unit", "period_start").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(device).alias("devices"),
        F.min("first_read").alias("first_read"),
        F.max("last_read").alias("last_read"),
    )


def day_counts(df: DataFrame, key: str, start, end) -> DataFrame:
    """Rows per calendar day of ``key`` in [start, end), days without rows as 0."""
    s, e = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    counts = (
        df.where((F.col(key) >= s) & (F.col(key) < e))
        .groupBy(F.to_date(key).alias("day"))
        .agg(F.count("*").alias("rows"))
    )
    spark = df.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(s), F.date_sub(F.to_date(e), 1))).alias("day")
    )
    return days.join(counts, "day", "left").select("day", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def missing_day_runs(present: DataFrame, first_day, last_day) -> DataFrame:
    """Runs of missing days among ``present`` (column day) within [first_day, last_day].

    Interior runs between present days a < b give (a, b, b - a - 1). A missing edge gives
    (first_day, first present) or (last present, last_day), counting the edge day itself;
    no present day at all gives one row over the whole span.
    """
    f, l = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    p = present.select(F.col("day").cast("date").alias("day")).where((F.col("day") >= f) & (F.col("day") <= l)).distinct()
    # Add the two edges as sentinels flagged so that gaps touching them count the edge day.
    edges = present.sparkSession.range(1).select(
        F.explode(F.array(F.struct(F.date_sub(f, 1).alias("day"), F.lit(True).alias("edge")),
                          F.struct(F.date_add(l, 1).alias("day"), F.lit(True).alias("edge")))).alias("e")
    ).select("e.*")
    allp = p.withColumn("edge", F.lit(False)).unionByName(edges)
    w = Window.orderBy("day")
    g = allp.withColumn("next", F.lead("day").over(w)).withColumn("next_edge", F.lead("edge").over(w))
    g = g.where(F.col("next").isNotNull() & (F.datediff("next", "day") > 1))
    lo = F.when(F.col("edge"), F.date_add("day", 1)).otherwise(F.col("day"))
    hi = F.when(F.col("next_edge"), F.date_sub("next", 1)).otherwise(F.col("next"))
    return g.select(
        lo.cast("timestamp_ntz").alias("lo_day"),
        hi.cast("timestamp_ntz").alias("hi_day"),
        (F.datediff("next", "day") - 1).cast("int").alias("missing_days"),
    )


def key_quantiles(df: DataFrame, key: str, qs: list[float], accuracy: int = 100_000) -> DataFrame:
    """Approximate quantiles of a timestamp column; each value is one of the column's."""
    m = ntz_micros(F.col(key))
    sketch = df.where(F.col(key).isNotNull()).agg(F.percentile_approx(m, qs, accuracy).alias("v"))
    return sketch.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("v"))).alias("i", "z")
    ).select(F.col("z.q").cast("double").alias("q"), micros_ntz(F.col("z.v")).alias("key_at"))


def linear_forecast(history: DataFrame, horizon: int, z: float = 1.96) -> DataFrame:
    """Least-squares line through (t, y) and its forecast for t = n .. n + horizon - 1.

    ``history`` has columns t (0..n-1) and y. Output: t, predicted, lower, upper, with the
    band ± z times the residual standard deviation on n - 2 degrees of freedom.
    """
    fit = history.agg(
        F.count("*").alias("n"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
    )
    b = (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / (F.col("n") * F.col("stt") - F.col("st") * F.col("st"))
    fit = fit.withColumn("b", b).withColumn("a", (F.col("sy") - F.col("b") * F.col("st")) / F.col("n"))
    resid = history.crossJoin(fit.select("a", "b", "n")).agg(
        F.sqrt(F.sum(F.pow(F.col("y") - F.col("a") - F.col("b") * F.col("t"), 2)) / (F.first("n") - 2)).alias("s"),
        F.first("a").alias("a"),
        F.first("b").alias("b"),
        F.first("n").alias("n"),
    )
    out = resid.select("*", F.explode(F.sequence(F.col("n"), F.col("n") + horizon - 1)).alias("t"))
    pred = F.col("a") + F.col("b") * F.col("t")
    return out.select(
        "t", pred.alias("predicted"), (pred - z * F.col("s")).alias("lower"), (pred + z * F.col("s")).alias("upper")
    )


def _median(values: Column) -> Column:
    """The median of an array; an even number of values gives the mean of the middle two."""
    ordered, n = F.array_sort(values), F.size(values)
    middle = F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))
    return middle / F.lit(2.0)


def robust_scores(counts: DataFrame, window_days: int = 28, min_prior: int = 14) -> DataFrame:
    """Median/MAD score of each day range against the day ranges of the days before its start.

    ``counts`` has partition_number, lo and rows for one-day ranges (a small table, one
    row per range). Output: partition_number, lo, rows, median_prior, score.
    """
    before = Window.orderBy("_at").rangeBetween(-window_days * 86_400_000_000, -1)
    s = counts.withColumn("_at", ntz_micros(F.col("lo"))).withColumn("_prior", F.collect_list("rows").over(before)).where(F.size("_prior") >= min_prior)
    s = s.withColumn("median_prior", _median(F.col("_prior")))
    s = s.withColumn("_mad", _median(F.transform("_prior", lambda x: F.abs(x - F.col("median_prior")))))
    score = F.when(F.col("_mad") != 0, (F.col("rows") - F.col("median_prior")) / (F.lit(1.4826) * F.col("_mad")))
    return s.select("partition_number", "lo", F.col("rows").cast("long"), F.col("median_prior").cast("double"), score.alias("score"))
