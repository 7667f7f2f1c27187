"""Sources and sinks."""

from corvid.sources.files import scan_csv, scan_json, scan_text
from corvid.sources.sinks import (
    conform,
    read_snapshot,
    sink_audit,
    sink_csv,
    sink_json,
    sink_parquet,
    sink_partitioned,
    sink_table,
)
from corvid.sources.tables import SCHEMAS, read_table, table_path

__all__ = [
    "SCHEMAS", "conform", "read_snapshot", "read_table", "scan_csv", "scan_json", "scan_text",
    "sink_audit", "sink_csv", "sink_json", "sink_parquet", "sink_partitioned", "sink_table",
    "table_path",
]
