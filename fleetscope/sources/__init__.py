"""Readers and writers: declared-schema table scans, CSV and JSON files, publication."""

from .tables import read_csv_lines, read_positions, read_raw_trace, read_report_requests, read_table, read_zones
from .files import (
    export_records,
    publish_table,
    read_cleaned_csv,
    read_published,
    read_raw_csv,
    read_records,
    write_cleaned_csv,
)
from .landed_csv import parse_landed_lines, quarantine_landed_lines

__all__ = [
    "export_records",
    "parse_landed_lines",
    "publish_table",
    "quarantine_landed_lines",
    "read_cleaned_csv",
    "read_csv_lines",
    "read_positions",
    "read_published",
    "read_raw_csv",
    "read_raw_trace",
    "read_records",
    "read_report_requests",
    "read_table",
    "read_zones",
    "write_cleaned_csv",
]
