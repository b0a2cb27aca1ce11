"""Typed readers for the sales feeds and manifest, and reporting-table sinks."""

from shelfshare.sources.feeds import (
    OFFLINE,
    ONLINE,
    MissingColumnError,
    conform_offline,
    conform_online,
    load_weekly_sources,
    offline_table,
    online_table,
    quarantine_unreadable_weeks,
    read_load_batches,
    read_offline,
    read_online,
    split_unreadable_weeks,
    tag_source,
)
from shelfshare.sources.sink import JdbcReportingTable, ParquetReportingTable

__all__ = [
    "OFFLINE",
    "ONLINE",
    "JdbcReportingTable",
    "MissingColumnError",
    "ParquetReportingTable",
    "conform_offline",
    "conform_online",
    "load_weekly_sources",
    "offline_table",
    "online_table",
    "quarantine_unreadable_weeks",
    "read_load_batches",
    "read_offline",
    "read_online",
    "split_unreadable_weeks",
    "tag_source",
]
