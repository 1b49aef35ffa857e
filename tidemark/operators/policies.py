"""Checking retention policies against the catalog of layouts and registered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.periods import UNITS, normalize_unit

# Key column types a partitioned table may use.
TEMPORAL_KEY_TYPES = ("datetime", "datetime2", "smalldatetime", "date")
INTEGER_KEY_TYPES = ("int", "bigint")
SUPPORTED_KEY_TYPES = TEMPORAL_KEY_TYPES + INTEGER_KEY_TYPES

# Staging tables that receive switched-out rows end with this suffix, in any case.
STAGING_SUFFIX = "_empty"


def is_staging(table_name) -> F.Column:
    """True for staging tables: the literal suffix ``_empty``, case ignored."""
    return F.lower(F.col(table_name) if isinstance(table_name, str) else table_name).endswith(STAGING_SUFFIX)


def maintained_tables(tables: DataFrame) -> DataFrame:
    """Registered tables that maintenance works on (staging tables excluded)."""
    return tables.where(~is_staging("table_name"))


def validate_policies(policies: DataFrame, boundaries: DataFrame, tables: DataFrame) -> DataFrame:
    """One row per policy with its normalised unit and the first failing check.

    Checks, in order: inactive, bad_unit, negative_days, negative_future, no_boundaries,
    no_tables, bad_key_type, no_archive_path. ``valid`` is true when none fails.
    Output: id, database_name, layout, unit_norm, valid, reason, plus the policy columns.
    """
    has_b = boundaries.select("database_name", "layout").distinct().withColumn("_has_b", F.lit(True))
    t = maintained_tables(tables)
    tstat = t.groupBy("database_name", "layout").agg(
        F.count("*").alias("_n_tables"),
        F.count_if(~F.lower(F.col("key_type")).isin(*SUPPORTED_KEY_TYPES)).alias("_bad_keys"),
    )
    p = (
        policies.join(has_b, ["database_name", "layout"], "left")
        .join(tstat, ["database_name", "layout"], "left")
        .withColumn("unit_norm", normalize_unit("unit"))
    )
    reason = (
        F.when(~F.col("is_active"), "inactive")
        .when(~F.col("unit_norm").isin(*UNITS) | F.col("unit_norm").isNull(), "bad_unit")
        .when(F.col("days_to_keep") < 0, "negative_days")
        .when(F.col("future_partitions") < 0, "negative_future")
        .when(F.col("_has_b").isNull(), "no_boundaries")
        .when(F.coalesce(F.col("_n_tables"), F.lit(0)) == 0, "no_tables")
        .when(F.col("_bad_keys") > 0, "bad_key_type")
        .when(F.col("is_archive") & (F.col("archive_path").isNull() | (F.trim(F.col("archive_path")) == "")), "no_archive_path")
    )
    return (
        p.withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
        .drop("_has_b", "_n_tables", "_bad_keys")
    )


def valid_policies(policies: DataFrame, boundaries: DataFrame, tables: DataFrame) -> DataFrame:
    """Only the policies a maintenance run may apply."""
    return validate_policies(policies, boundaries, tables).where("valid")


def layout_kind(boundaries: DataFrame) -> DataFrame:
    """'integer' when a layout's boundaries use boundary_key, else 'temporal'."""
    return boundaries.groupBy("database_name", "layout").agg(
        F.when(F.count("boundary") > 0, "temporal").when(F.count("boundary_key") > 0, "integer").alias("layout_kind")
    )


def key_type_mismatch(tables: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Registered tables whose key type does not fit their layout's kind of boundaries."""
    kinds = layout_kind(boundaries)
    t = maintained_tables(tables).join(kinds, ["database_name", "layout"], "left")
    kt = F.lower("key_type")
    bad = (
        (kt.isin(*INTEGER_KEY_TYPES) & (F.col("layout_kind") == "temporal"))
        | (kt.isin(*TEMPORAL_KEY_TYPES) & (F.col("layout_kind") == "integer"))
        | ~kt.isin(*SUPPORTED_KEY_TYPES)
    )
    return t.where(bad).select("table_id", "database_name", "layout", "table_name", "key_type", "layout_kind")


def registry_check(policies: DataFrame, boundaries: DataFrame, tables: DataFrame) -> DataFrame:
    """Per layout named anywhere: whether it has a policy, boundaries and tables."""
    from tidemark.operators.ranges import boundary_values

    keys = (
        policies.select("database_name", "layout")
        .union(boundaries.select("database_name", "layout"))
        .union(tables.select("database_name", "layout"))
        .distinct()
    )
    pol = policies.select("database_name", "layout").distinct().withColumn("has_policy", F.lit(True))
    kinds = boundaries.groupBy("database_name", "layout").agg(
        (F.count("boundary_key") > 0).alias("integer_key")
    )
    nvals = boundary_values(boundaries).groupBy("database_name", "layout").agg(F.count("*").alias("boundaries"))
    kt = F.lower("key_type")
    staging = is_staging("table_name")
    tstat = tables.groupBy("database_name", "layout").agg(
        F.count_if(~staging).alias("tables"),
        F.count_if(staging).alias("staging_tables"),
        F.count_if(~staging & ~kt.isin(*SUPPORTED_KEY_TYPES)).alias("bad_key_tables"),
    )
    out = (
        keys.join(pol, ["database_name", "layout"], "left")
        .join(kinds, ["database_name", "layout"], "left")
        .join(nvals, ["database_name", "layout"], "left")
        .join(tstat, ["database_name", "layout"], "left")
    )
    return out.select(
        "database_name",
        "layout",
        F.coalesce("has_policy", F.lit(False)).alias("has_policy"),
        F.col("integer_key").isNotNull().alias("has_boundaries"),
        F.coalesce("tables", F.lit(0)).cast("long").alias("tables"),
        F.coalesce("staging_tables", F.lit(0)).cast("long").alias("staging_tables"),
        F.coalesce("bad_key_tables", F.lit(0)).cast("long").alias("bad_key_tables"),
        "integer_key",
        F.coalesce("boundaries", F.lit(0)).cast("long").alias("boundaries"),
    )
