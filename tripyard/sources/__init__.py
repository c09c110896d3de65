"""Inputs: table folders, the landing-file manifest, and raw CSV landing folders."""

from tripyard.sources.tables import TABLE_NAMES, read_table
from tripyard.sources.landing import (
    accepted_trip_rows, file_manifest, header_names, manifest_summary, missing_columns,
)

__all__ = [
    "TABLE_NAMES", "read_table", "accepted_trip_rows", "file_manifest", "header_names",
    "manifest_summary", "missing_columns",
]
