"""Sources and sinks: declared-schema table reads, workbooks, snapshots."""

from crecer.sources.store import SnapshotStore
from crecer.sources.tables import Tables, conform, empty_snowflake

__all__ = ["SnapshotStore", "Tables", "conform", "empty_snowflake"]
