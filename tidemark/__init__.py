"""tidemark: retention and time-range partition upkeep for large Parquet tables on Spark.

The library keeps tables that are split into time ranges inside a rolling retention
window. Policies say how many days to keep and how many ranges to keep ahead of the
clock; the jobs assign rows to ranges, audit boundaries and storage, archive and purge
expired ranges, merge old ranges, split new ones, and keep an append-only log.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
