"""Reading the catalog tables and fact tables, and writing range-partitioned storage."""

from tidemark.sources.catalog import Catalog, workspace

__all__ = ["Catalog", "workspace"]
