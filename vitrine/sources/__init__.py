"""Sources and sinks: table loading, declared schemas, file readers and writers, ingest jobs."""

from vitrine.sources.tables import SHOP_TABLES, load, table_path

__all__ = ["SHOP_TABLES", "load", "table_path"]
