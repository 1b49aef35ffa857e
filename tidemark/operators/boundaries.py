"""Audits and plans over layout boundaries: horizon, gaps, sentinels, calendar, names.

All inputs here are control tables (policies, boundary values), which are small and
bounded per fleet; the joins stay cheap and need no tuning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.keys import encode_date_key_at, key_width
from tidemark.functions.periods import archive_token, period_add, period_index, period_label, period_start
from tidemark.operators.policies import maintained_tables
from tidemark.operators.ranges import boundary_values, retention_cutoff

# A head boundary further ahead than this is a placeholder, not a real range.
SENTINEL_DAYS = 1000


def _clock(as_of) -> Column:
    return F.lit(as_of).cast("timestamp_ntz")


def policy_values(policies: DataFrame, boundaries: DataFrame, as_of) -> DataFrame:
    """Boundary values of each policy's layout with the policy's clock marks.

    ``policies`` must carry unit_norm (see validate_policies). Adds today, cutoff,
    floor_clock (start of the clock's period), required (floor + future_partitions
    units) and is_sentinel (more than SENTINEL_DAYS after the clock and above required).
    """
    clock = _clock(as_of)
    u = F.col("unit_norm")
    p = policies.select(
        "id", "database_name", "layout", "unit_norm", "days_to_keep", "future_partitions", "is_split", "is_merge",
        "is_archive", "archive_path",
    )
    p = (
        p.withColumn("today", F.to_date(clock).cast("timestamp_ntz"))
        .withColumn("cutoff", retention_cutoff(clock, F.col("days_to_keep")))
        .withColumn("floor_clock", period_start(clock, u))
        .withColumn("required", period_add(F.col("floor_clock"), u, F.col("future_partitions")))
    )
    v = p.join(boundary_values(boundaries), ["database_name", "layout"], "inner")
    sentinel = (v["value"] > F.timestamp_add("DAY", F.lit(SENTINEL_DAYS), clock)) & (v["value"] > v["required"])
    return v.withColumn("is_sentinel", sentinel)


def future_boundaries(valid: DataFrame, boundaries: DataFrame, as_of) -> DataFrame:
    """Boundaries each layout must gain to reach future_partitions units ahead.

    From the seed (largest non-sentinel head value, or floor(clock) + 1 unit when there
    is none) one unit is added at a time while the current value is below ``required``;
    each new value is output, the seed is not. Only policies with is_split and
    future_partitions > 0 take part. Output: database_name, layout, boundary, new_key.
    """
    clock = _clock(as_of)
    pol = valid.where(F.col("is_split") & (F.col("future_partitions") > 0))
    v = policy_values(pol, boundaries, as_of)
    head = v.where((F.col("value") > F.col("today")) & ~F.col("is_sentinel"))
    seeds = head.groupBy("database_name", "layout").agg(F.max("value").alias("head_max"))
    widths = boundaries.groupBy("database_name", "layout").agg(F.max(key_width("boundary_key")).alias("key_width"))
    u = F.col("unit_norm")
    p = (
        pol.select("database_name", "layout", "unit_norm", "future_partitions")
        .withColumn("floor_clock", period_start(clock, u))
        .withColumn("required", period_add(F.col("floor_clock"), u, F.col("future_partitions")))
        .join(seeds, ["database_name", "layout"], "left")
        .join(widths, ["database_name", "layout"], "left")
        .withColumn("seed", F.coalesce(F.col("head_max"), period_add(F.col("floor_clock"), u, 1)))
    )
    steps = period_index(F.col("required"), u) - period_index(F.col("seed"), u) + 1
    p = p.withColumn("_k", F.explode(F.when(steps >= 1, F.sequence(F.lit(1).cast("long"), steps)).otherwise(F.array())))
    # Step while the current value is below required; each step emits the new value.
    p = p.withColumn("boundary", period_add(F.col("seed"), u, F.col("_k").cast("int"))).where(
        period_add(F.col("seed"), u, (F.col("_k") - 1).cast("int")) < F.col("required")
    )
    return p.select(
        "database_name",
        "layout",
        "boundary",
        F.when(F.col("key_width").isNotNull(), encode_date_key_at("boundary", F.col("key_width"))).alias("new_key"),
    )


def window_coverage(valid: DataFrame, boundaries: DataFrame, as_of) -> DataFrame:
    """Per valid policy: boundaries, expired, head and sentinel counts and the shortfall."""
    v = policy_values(valid, boundaries, as_of)
    counts = v.groupBy("database_name", "layout").agg(
        F.count("*").alias("boundaries"),
        F.count_if(F.col("value") < F.col("cutoff")).alias("expired_boundaries"),
        F.count_if((F.col("value") > F.col("today")) & ~F.col("is_sentinel")).alias("head_boundaries"),
        F.count_if(F.col("is_sentinel")).alias("sentinels"),
        F.min(F.when(~F.col("is_sentinel"), F.col("value"))).alias("oldest"),
        F.max(F.when(~F.col("is_sentinel"), F.col("value"))).alias("newest"),
    )
    short = future_boundaries(valid, boundaries, as_of).groupBy("database_name", "layout").agg(
        F.count("*").alias("shortfall")
    )
    out = (
        valid.select("database_name", "layout", F.col("future_partitions").alias("wanted"))
        .join(counts, ["database_name", "layout"], "left")
        .join(short, ["database_name", "layout"], "left")
    )
    return out.select(
        "database_name",
        "layout",
        F.coalesce("boundaries", F.lit(0)).cast("long").alias("boundaries"),
        F.coalesce("expired_boundaries", F.lit(0)).cast("long").alias("expired_boundaries"),
        F.coalesce("head_boundaries", F.lit(0)).cast("long").alias("head_boundaries"),
        F.coalesce("sentinels", F.lit(0)).cast("long").alias("sentinels"),
        F.col("wanted").cast("int"),
        F.coalesce("shortfall", F.lit(0)).cast("long").alias("shortfall"),
        "oldest",
        "newest",
    )


def find_boundary_gaps(valid: DataFrame, boundaries: DataFrame, as_of) -> DataFrame:
    """Adjacent non-sentinel boundaries that are not exactly one unit apart."""
    v = policy_values(valid, boundaries, as_of).where(~F.col("is_sentinel"))
    w = Window.partitionBy("database_name", "layout").orderBy("value")
    u = F.col("unit_norm")
    v = v.withColumn("_next", F.lead("value").over(w)).where(F.col("_next").isNotNull())
    v = v.withColumn("step", (period_index(F.col("_next"), u) - period_index(F.col("value"), u)).cast("long"))
    region = (
        F.when(F.col("_next") < F.col("cutoff"), "tail").when(F.col("value") > F.col("today"), "head").otherwise("live")
    )
    return v.where(F.col("step") != 1).select(
        "database_name",
        "layout",
        F.col("unit_norm").alias("unit"),
        F.col("value").alias("lo_boundary"),
        F.col("_next").alias("hi_boundary"),
        "step",
        region.alias("region"),
    )


def sentinel_boundaries(boundaries: DataFrame, as_of) -> DataFrame:
    """Boundary values more than SENTINEL_DAYS after the clock, for every layout."""
    clock = _clock(as_of)
    v = boundary_values(boundaries)
    secs = F.unix_micros(F.col("value").cast("timestamp")) - F.unix_micros(clock.cast("timestamp"))
    return v.where(F.col("value") > F.timestamp_add("DAY", F.lit(SENTINEL_DAYS), clock)).select(
        "database_name",
        "layout",
        F.col("value").alias("boundary"),
        F.floor(secs / F.lit(86_400_000_000)).cast("long").alias("days_ahead"),
    )


def boundary_alignment(valid: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Boundaries that do not sit at the start of a period of their policy's unit."""
    p = valid.select("database_name", "layout", "unit_norm")
    v = p.join(boundary_values(boundaries), ["database_name", "layout"], "inner")
    v = v.withColumn("period_start", period_start(F.col("value"), F.col("unit_norm")))
    diff = F.unix_micros(F.col("value").cast("timestamp")) - F.unix_micros(F.col("period_start").cast("timestamp"))
    return v.where(F.col("value") != F.col("period_start")).select(
        "database_name",
        "layout",
        F.col("value").alias("boundary"),
        "period_start",
        F.floor(diff / F.lit(1_000_000)).cast("long").alias("offset_seconds"),
    )


def period_calendar(valid: DataFrame, boundaries: DataFrame, as_of) -> DataFrame:
    """One row per unit period from the first boundary's period to the last real boundary."""
    v = policy_values(valid, boundaries, as_of)
    span = v.groupBy("database_name", "layout", "unit_norm").agg(
        F.min("value").alias("_first"),
        F.max(F.when(~F.col("is_sentinel"), F.col("value"))).alias("_end"),
    )
    u = F.col("unit_norm")
    span = span.withColumn("_start", period_start(F.col("_first"), u))
    n = F.greatest(F.coalesce(period_index(F.col("_end"), u) - period_index(F.col("_start"), u), F.lit(0)), F.lit(0))
    span = span.withColumn("_k", F.explode(F.sequence(F.lit(0).cast("long"), n.cast("long"))))
    span = span.withColumn("period_start", period_add(F.col("_start"), u, F.col("_k").cast("int")))
    span = span.where((F.col("_k") == 0) | (F.col("period_start") < F.col("_end")))
    return span.select(
        "database_name",
        "layout",
        (F.col("_k") + 1).cast("int").alias("period_index"),
        "period_start",
        period_add(F.col("period_start"), u, 1).alias("period_end"),
    )


def first_tables(tables: DataFrame) -> DataFrame:
    """The non-staging table with the smallest table_id per layout (names storage)."""
    return maintained_tables(tables).groupBy("database_name", "layout").agg(
        F.min_by("table_name", "table_id").alias("first_table")
    )


def storage_names(df: DataFrame, value: str, unit: str, tables: DataFrame) -> DataFrame:
    """Add label, file_group and data_file for the range each boundary value starts."""
    df = df.join(first_tables(tables), ["database_name", "layout"], "left")
    label = period_label(F.col(value), F.col(unit))
    fg = F.regexp_replace(F.concat(F.lit("FG_"), F.col("first_table"), F.lit("_"), label), " ", "")
    return (
        df.withColumn("label", label)
        .withColumn("file_group", fg)
        .withColumn("data_file", F.regexp_replace(F.col("file_group"), "^FG_", ""))
        .drop("first_table")
    )


def period_labels(valid: DataFrame, boundaries: DataFrame, tables: DataFrame) -> DataFrame:
    """Every boundary of each valid policy's layout with its period label and storage names."""
    p = valid.select("database_name", "layout", "unit_norm")
    v = p.join(boundary_values(boundaries), ["database_name", "layout"], "inner")
    return storage_names(v, "value", "unit_norm", tables).select(
        "database_name", "layout", F.col("value").alias("boundary"), "label", "file_group", "data_file"
    )


def future_storage_names(valid: DataFrame, boundaries: DataFrame, tables: DataFrame, as_of) -> DataFrame:
    """Labels and storage names of the boundaries a split will add."""
    fb = future_boundaries(valid, boundaries, as_of).join(
        valid.select("database_name", "layout", "unit_norm"), ["database_name", "layout"]
    )
    return storage_names(fb, "boundary", "unit_norm", tables).select(
        "database_name", "layout", "boundary", "label", "file_group", "data_file"
    )


def archive_names(classified: DataFrame, valid: DataFrame, tables: DataFrame) -> DataFrame:
    """Archive name and file of each expired range of each maintained table."""
    exp = classified.where("expired")
    t = maintained_tables(tables).select("database_name", "layout", "table_name")
    p = valid.select("database_name", "layout", "archive_path")
    token = F.when(F.col("hi_key").isNotNull(), F.col("hi_key").cast("string")).otherwise(archive_token("hi"))
    name = F.concat(F.col("table_name"), F.lit("_"), token)
    return (
        exp.join(t, ["database_name", "layout"], "inner")
        .join(p, ["database_name", "layout"], "inner")
        .select(
            "database_name",
            "layout",
            "table_name",
            "partition_number",
            "hi",
            name.alias("archive_name"),
            F.concat(F.col("archive_path"), name, F.lit(".bcp")).alias("archive_file"),
        )
    )
