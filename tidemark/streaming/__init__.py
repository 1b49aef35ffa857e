"""Structured Streaming ingestion into range-partitioned storage."""

from tidemark.streaming.ingest import expired_since, ingest_partitioned, ingest_with_quarantine, late_flag

__all__ = ["expired_since", "ingest_partitioned", "ingest_with_quarantine", "late_flag"]
