"""Jobs over the fact tables of the meter and ledger layouts.

Each places rows into the ranges of its layout with one broadcast bucket join and
aggregates per range; only per-range summaries ever leave the executors.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.keys import decode_date_key, encode_date_key, key_width
from tidemark.jobs.defaults import AS_OF, LEDGER_DB, LEDGER_LAYOUT, METER_DB, METER_LAYOUT, METER_TABLES
from tidemark.operators import policies as P
from tidemark.operators import series as S
from tidemark.operators import stats as ST
from tidemark.operators.boundaries import policy_values
from tidemark.operators.ranges import assign_ranges, classify_ranges, layout_ranges, retention_cutoff
from tidemark.sources.catalog import Catalog, workspace


def meter_ranges(c: Catalog) -> DataFrame:
    return layout_ranges(c.layout_boundaries, METER_DB, METER_LAYOUT)


def ledger_ranges(c: Catalog) -> DataFrame:
    return layout_ranges(c.layout_boundaries, LEDGER_DB, LEDGER_LAYOUT)


def _policy(c: Catalog, database: str, layout: str) -> DataFrame:
    v = P.validate_policies(c.retention_policies, c.layout_boundaries, c.layout_tables)
    return v.where((F.col("database_name") == database) & (F.col("layout") == layout))


def _cutoff(as_of: datetime, days: int) -> datetime:
    return datetime(as_of.year, as_of.month, as_of.day) - timedelta(days=days)


def _days_to_keep(c: Catalog, database: str, layout: str) -> int:
    row = _policy(c, database, layout).select("days_to_keep").first()
    if row is None:
        raise ValueError(f"no retention policy for {database}.{layout}")
    return int(row["days_to_keep"])


def assign_partitions_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every meter reading with the range of the meter layout that holds its read_at."""
    c = Catalog(spark, data_dir)
    r = c.meter_readings.select("reading_id", "read_at")
    return assign_ranges(r, "read_at", meter_ranges(c), keep=("partition_number", "part_id", "lo", "hi"))


def assign_partitions_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger entry with the range of the ledger layout, by integer key comparison."""
    c = Catalog(spark, data_dir)
    e = c.ledger_entries.select("entry_id", "date_key")
    return assign_ranges(e, "date_key", ledger_ranges(c), integer=True, keep=("partition_number", "lo_key", "hi_key"))


def partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, emptiness and key span of every range, for both meter tables."""
    c = Catalog(spark, data_dir)
    ranges = meter_ranges(c).select("partition_number", "lo", "hi")
    parts = []
    for table, key in METER_TABLES:
        s = ST.partition_stats(c.table(table).select(key), key, ranges)
        parts.append(s.select(F.lit(table).alias("table_name"), "partition_number", "lo", "hi", "rows", "is_empty", "min_key", "max_key"))
    return parts[0].unionByName(parts[1])


def expired_rows_per_partition(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Readings a purge removes from each expired meter range, empty ranges included."""
    c = Catalog(spark, data_dir)
    ranges = meter_ranges(c)
    classified = classify_ranges(ranges, _policy(c, METER_DB, METER_LAYOUT), as_of).where("expired")
    counts = ST.range_counts(c.meter_readings.select("read_at"), "read_at", ranges.select("partition_number", "lo", "hi"))
    return classified.join(counts, "partition_number", "left").select(
        "partition_number", "lo", "hi", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def checksum_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and order-independent checksum of each non-empty meter range."""
    c = Catalog(spark, data_dir)
    ranges = meter_ranges(c).select("partition_number", "lo", "hi")
    parts = [
        ST.checksums(c.table(t), k, ranges).select(F.lit(t).alias("table_name"), "partition_number", "rows", "checksum")
        for t, k in METER_TABLES
    ]
    return parts[0].unionByName(parts[1])


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest device share and size against the median range, per non-empty range."""
    c = Catalog(spark, data_dir)
    top = ST.busiest_device(c.meter_readings, "read_at", meter_ranges(c).select("partition_number", "lo", "hi"))
    med = top.agg(F.median("rows").alias("m"))
    return top.crossJoin(med).select(
        "partition_number", "rows", "top_device", "top_share", (F.col("rows") / F.col("m")).alias("ratio_to_median")
    )


def approx_distinct_devices_per_partition(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct devices per non-empty range (1% standard error)."""
    c = Catalog(spark, data_dir)
    counts = ST.range_counts(
        c.meter_readings.select("read_at", "device_id"),
        "read_at",
        meter_ranges(c).select("partition_number", "lo", "hi"),
        extra=[F.approx_count_distinct("device_id", rsd).alias("est")],
    )
    return counts.select(
        "partition_number", "rows", F.least(F.col("est"), F.col("rows")).cast("double").alias("devices_est")
    )


def retention_what_if(spark: SparkSession, data_dir: str, as_of=AS_OF, days=(30, 60, 90, 120, 180, 365, 730)) -> DataFrame:
    """Ranges and readings a purge would remove for several retention lengths."""
    c = Catalog(spark, data_dir)
    ranges = meter_ranges(c).select("partition_number", "lo", "hi")
    stats = ST.partition_stats(c.meter_readings.select("read_at"), "read_at", ranges)
    clock = F.lit(as_of).cast("timestamp_ntz")
    opts = spark.createDataFrame([(int(d),) for d in days], "days_to_keep int").withColumn(
        "cutoff", retention_cutoff(clock, F.col("days_to_keep"))
    )
    joined = stats.crossJoin(opts).withColumn(
        "expired", F.col("hi").isNotNull() & (F.col("hi") < F.col("cutoff"))
    )
    return joined.groupBy("days_to_keep", "cutoff").agg(
        F.count_if("expired").alias("expired_ranges"),
        F.sum(F.when(F.col("expired"), F.col("rows")).otherwise(0)).cast("long").alias("rows_purged"),
        F.sum(F.when(~F.col("expired"), F.col("rows")).otherwise(0)).cast("long").alias("rows_kept"),
    )


def _fact_specs(c: Catalog):
    """(table, key expression column, placement key, ranges, integer, timestamp of key)."""
    mr = meter_ranges(c).select("partition_number", "lo", "hi", "lo_key", "hi_key")
    lr = ledger_ranges(c).select("partition_number", "lo", "hi", "lo_key", "hi_key")
    return [
        ("meter_readings", c.meter_readings.select(F.col("read_at").alias("k"), F.col("read_at").alias("ts")), mr, False, METER_DB, METER_LAYOUT),
        ("meter_alerts", c.meter_alerts.select(F.col("raised_at").alias("k"), F.col("raised_at").alias("ts")), mr, False, METER_DB, METER_LAYOUT),
        ("ledger_entries", c.ledger_entries.select(F.col("date_key").alias("k"), decode_date_key("date_key").alias("ts")), lr, True, LEDGER_DB, LEDGER_LAYOUT),
    ]


def retention_preview_by_table(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Per fact table: rows a purge removes and keeps, and the oldest key that stays."""
    c = Catalog(spark, data_dir)
    out = []
    for table, df, ranges, integer, db, layout in _fact_specs(c):
        classified = classify_ranges(
            ranges.withColumn("database_name", F.lit(db)).withColumn("layout", F.lit(layout)), _policy(c, db, layout), as_of
        ).select("partition_number", "expired")
        counts = ST.range_counts(df, "k", ranges, integer=integer, extra=[F.min("ts").alias("min_ts")])
        j = classified.join(counts, "partition_number", "left")
        out.append(
            j.agg(
                F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows_total"),
                F.coalesce(F.sum(F.when(F.col("expired"), F.col("rows"))), F.lit(0)).cast("long").alias("rows_purged"),
                F.coalesce(F.sum(F.when(~F.col("expired"), F.col("rows"))), F.lit(0)).cast("long").alias("rows_kept"),
                F.count_if("expired").alias("expired_ranges"),
                F.min(F.when(~F.col("expired"), F.col("min_ts"))).alias("oldest_kept"),
            ).select(F.lit(table).alias("table_name"), "*")
        )
    return out[0].unionByName(out[1]).unionByName(out[2])


def retention_compliance(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Rows older than their cutoff that a whole-range purge keeps, per table and day."""
    c = Catalog(spark, data_dir)
    out = []
    for table, df, ranges, integer, db, layout in _fact_specs(c):
        cutoff = _cutoff(as_of, _days_to_keep(c, db, layout))
        classified = classify_ranges(
            ranges.withColumn("database_name", F.lit(db)).withColumn("layout", F.lit(layout)), _policy(c, db, layout), as_of
        ).select("partition_number", "expired")
        stale_candidates = df.where(F.col("ts") < F.lit(cutoff))
        placed = assign_ranges(stale_candidates, "k", ranges, integer=integer, keep=("partition_number",))
        kept = placed.join(classified.where(~F.col("expired")), "partition_number", "left_semi")
        out.append(
            kept.groupBy(F.to_date("ts").cast("timestamp_ntz").alias("day"))
            .agg(F.count("*").alias("stale_rows"))
            .select(F.lit(table).alias("table_name"), "day", "stale_rows")
        )
    return out[0].unionByName(out[1]).unionByName(out[2])


def ledger_expired_partitions(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Entries, accounts and amounts a purge removes from each expired ledger range."""
    c = Catalog(spark, data_dir)
    ranges = ledger_ranges(c)
    classified = classify_ranges(ranges, _policy(c, LEDGER_DB, LEDGER_LAYOUT), as_of).where("expired")
    e = c.ledger_entries.select("date_key", "account_id", "amount")
    placed = assign_ranges(e, "date_key", ranges.select("partition_number", "lo_key", "hi_key"), integer=True, keep=("partition_number",))
    counts = placed.groupBy("partition_number").agg(
        F.count("*").alias("rows"),
        F.count_distinct("account_id").alias("accounts"),
        F.sum(F.col("amount").cast("decimal(38,4)")).alias("amount_total"),
    )
    return classified.join(counts, "partition_number", "left").select(
        "partition_number",
        "lo_key",
        "hi_key",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"),
        F.coalesce("amount_total", F.lit(0).cast("decimal(38,4)")).cast("decimal(38,4)").alias("amount_total"),
    )


def _meter_head(c: Catalog, as_of) -> DataFrame:
    """Boundary values of the meter layout with sentinel marks under its policy."""
    return policy_values(_policy(c, METER_DB, METER_LAYOUT), c.layout_boundaries, as_of)


def rows_beyond_head(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Readings per day at or after the last real boundary: the rows splits will move."""
    c = Catalog(spark, data_dir)
    marks = _meter_head(c, as_of).agg(
        F.max(F.when(~F.col("is_sentinel"), F.col("value"))).alias("last_real"),
        F.min(F.when(F.col("is_sentinel"), F.col("value"))).alias("first_sentinel"),
    ).first()
    last_real, first_sentinel = marks["last_real"], marks["first_sentinel"]
    r = c.meter_readings.where(F.col("read_at") >= F.lit(last_real))
    days = r.groupBy(F.to_date("read_at").cast("timestamp_ntz").alias("day")).agg(
        F.count("*").alias("rows"), F.count_distinct("device_id").alias("devices")
    )
    beyond = F.lit(False) if first_sentinel is None else F.col("day") >= F.lit(first_sentinel)
    return days.select("day", "rows", "devices", beyond.alias("beyond_sentinel"))


def find_data_gaps(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Runs of days without readings inside the span of the meter layout's real boundaries."""
    c = Catalog(spark, data_dir)
    span = _meter_head(c, as_of).where(~F.col("is_sentinel")).agg(
        F.min("value").alias("a"), F.max("value").alias("b")
    ).first()
    first, end = span["a"], span["b"]
    present = (
        c.meter_readings.where((F.col("read_at") >= F.lit(first)) & (F.col("read_at") < F.lit(end)))
        .select(F.to_date("read_at").alias("day"))
        .distinct()
    )
    last_day = (end - timedelta(microseconds=1)).date()
    return S.missing_day_runs(present, first.date(), last_day)


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings stored more than once, identical in every column, with their copy count."""
    c = Catalog(spark, data_dir)
    r = c.meter_readings
    g = r.groupBy(*r.columns).agg(F.count("*").alias("copies")).where(F.col("copies") > 1)
    return g.select("reading_id", "read_at", "copies")


def with_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the start and end of its period in each of the six units."""
    c = Catalog(spark, data_dir)
    r = c.meter_readings.where(F.col("read_at").isNotNull()).select("reading_id", "read_at")
    return S.with_periods(r, "read_at", ["reading_id", "read_at"])


def period_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and devices per period of each unit, to choose or check a layout's unit."""
    c = Catalog(spark, data_dir)
    return S.period_row_counts(c.meter_readings.select("read_at", "device_id"), "read_at")


def encode_date_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's read_at as integer keys of widths 6, 8, 10 and 12."""
    c = Catalog(spark, data_dir)
    return c.meter_readings.select(
        "reading_id", "read_at", *[encode_date_key("read_at", w).alias(f"key{w}") for w in (6, 8, 10, 12)]
    )


def decode_date_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ledger date_key decoded by its digit width; NULL when not a real time."""
    c = Catalog(spark, data_dir)
    return c.ledger_entries.select(
        "entry_id", "date_key", key_width("date_key").alias("width"), decode_date_key("date_key").alias("key_ts")
    )


def profile_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type family, widths, NULL and undecodable counts and key range of each fact key."""
    c = Catalog(spark, data_dir)
    parts = []
    for table, key in METER_TABLES:
        k = F.col(key)
        parts.append(
            c.table(table).agg(
                F.count("*").alias("rows"),
                F.count_if(k.isNull()).alias("nulls"),
                F.lit(0).cast("long").alias("undecodable"),
                F.min(k).alias("min_key"),
                F.max(k).alias("max_key"),
            ).select(F.lit(table).alias("table_name"), F.lit("temporal").alias("family"), F.lit(None).cast("int").alias("width"), "*")
        )
    dk = F.col("date_key")
    ts = decode_date_key(dk)
    ledger = c.ledger_entries.groupBy(key_width(dk).alias("width")).agg(
        F.count("*").alias("rows"),
        F.count_if(dk.isNull()).alias("nulls"),
        F.count_if(dk.isNotNull() & ts.isNull()).alias("undecodable"),
        F.min(ts).alias("min_key"),
        F.max(ts).alias("max_key"),
    )
    parts.append(ledger.select(F.lit("ledger_entries").alias("table_name"), F.lit("integer").alias("family"), "width", "rows", "nulls", "undecodable", "min_key", "max_key"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def key_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose partition key is NULL or cannot be decoded, written to a table of their own."""
    c = Catalog(spark, data_dir)
    nk = F.lit(None).cast("string")
    r = c.meter_readings.where(F.col("read_at").isNull()).select(
        F.lit("meter_readings").alias("table_name"), F.col("reading_id").alias("row_id"), nk.alias("raw_key"), F.lit("null_key").alias("reason")
    )
    a = c.meter_alerts.where(F.col("raised_at").isNull()).select(
        F.lit("meter_alerts").alias("table_name"), F.col("alert_id").alias("row_id"), nk.alias("raw_key"), F.lit("null_key").alias("reason")
    )
    dk = F.col("date_key")
    l_ = c.ledger_entries.where(dk.isNull() | decode_date_key(dk).isNull()).select(
        F.lit("ledger_entries").alias("table_name"),
        F.col("entry_id").alias("row_id"),
        dk.cast("string").alias("raw_key"),
        F.when(dk.isNull(), "null_key").otherwise("undecodable").alias("reason"),
    )
    found = r.unionByName(a).unionByName(l_)
    path = workspace(spark, "key_quarantine") + "/quarantine"
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def approx_key_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles 1..99 of read_at from a mergeable sketch, to propose even boundaries."""
    c = Catalog(spark, data_dir)
    qs = [round(i / 100, 2) for i in range(1, 100)]
    return S.key_quantiles(c.meter_readings.select("read_at"), "read_at", qs)


def forecast_partition_rows(
    spark: SparkSession, data_dir: str, history_start=datetime(2026, 4, 24), history_days: int = 56, horizon: int = 7
) -> DataFrame:
    """Daily reading counts for the next days from a least-squares trend on recent history."""
    c = Catalog(spark, data_dir)
    end = history_start + timedelta(days=history_days)
    counts = S.day_counts(c.meter_readings.select("read_at"), "read_at", history_start, end)
    hist = counts.select(
        F.datediff("day", F.lit(history_start.date())).alias("t"), F.col("rows").cast("double").alias("y")
    )
    f = S.linear_forecast(hist, horizon)
    return f.select(
        F.date_add(F.lit(history_start.date()), F.col("t").cast("int")).cast("timestamp_ntz").alias("day"),
        F.col("predicted").alias("predicted_rows"),
        "lower",
        "upper",
    )


def partition_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-day ranges whose count departs from the four weeks before (robust z > 3)."""
    c = Catalog(spark, data_dir)
    ranges = meter_ranges(c).select("partition_number", "lo", "hi")
    stats = ST.partition_stats(c.meter_readings.select("read_at"), "read_at", ranges)
    days = stats.where(
        F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("hi") == F.timestamp_add("DAY", F.lit(1), F.col("lo")))
    ).select("partition_number", "lo", "rows")
    scored = S.robust_scores(days)
    return scored.where(F.abs(F.col("score")) > 3)


def known_range_counts(c: Catalog) -> DataFrame:
    """Rows per range for the fact tables whose rows the catalog holds."""
    mr = meter_ranges(c).select("partition_number", "lo", "hi")
    parts = []
    for table, key in METER_TABLES:
        s = ST.range_counts(c.table(table).select(key), key, mr)
        parts.append(s.select(F.lit(METER_DB).alias("database_name"), F.lit(table).alias("table_name"), "partition_number", "rows"))
    lr = ledger_ranges(c).select("partition_number", "lo_key", "hi_key")
    s = ST.range_counts(c.ledger_entries.select("date_key"), "date_key", lr, integer=True)
    parts.append(s.select(F.lit(LEDGER_DB).alias("database_name"), F.lit("ledger_entries").alias("table_name"), "partition_number", "rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def slide_window_dry_run(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Every action the valid policies need at the clock, planned without writing anything."""
    from tidemark.plans.dry_run import plan_actions

    c = Catalog(spark, data_dir)
    valid = P.valid_policies(c.retention_policies, c.layout_boundaries, c.layout_tables)
    return plan_actions(valid, c.layout_boundaries, c.layout_tables, known_range_counts(c), c.archive_manifest, as_of)


def archive_manifest_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter archive in the manifest against the live range it names."""
    c = Catalog(spark, data_dir)
    ranges = meter_ranges(c).select("partition_number", "lo", "hi")
    live = None
    for table, key in METER_TABLES:
        s = ST.partition_stats(c.table(table).select(key), key, ranges).select(
            F.lit(table).alias("table_name"), F.col("hi").alias("boundary"), F.col("rows").alias("live_rows")
        )
        live = s if live is None else live.unionByName(s)
    live = live.where(F.col("boundary").isNotNull())
    m = c.archive_manifest.where(
        (F.col("database_name") == METER_DB) & F.col("table_name").isin(*[t for t, _ in METER_TABLES])
    )
    j = m.join(live, ["table_name", "boundary"], "left")
    status = (
        F.when(F.col("live_rows").isNull(), "gone")
        .when(F.col("live_rows") == F.col("rows"), "match")
        .otherwise("differs")
    )
    return j.select("manifest_id", "table_name", "archive_name", "boundary", "rows", "live_rows", status.alias("status"))


def archive_manifest_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive names recorded more than once, and whether their row counts agree."""
    c = Catalog(spark, data_dir)
    g = c.archive_manifest.groupBy("database_name", "table_name", "archive_name").agg(
        F.count("*").alias("entries"),
        F.count_distinct("rows").alias("distinct_counts"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
        F.array_sort(F.collect_list("manifest_id")).alias("manifest_ids"),
    )
    return g.where(F.col("entries") > 1).select(
        "database_name", "table_name", "archive_name", "entries", "distinct_counts",
        (F.col("distinct_counts") == 1).alias("agree"), "first_written", "last_written", "manifest_ids",
    )
