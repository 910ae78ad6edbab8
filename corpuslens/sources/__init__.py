"""Readers and writers: Parquet tables, delimited export lines, event lists, CSV."""

from corpuslens.sources.csv_io import read_csv_report, write_csv_report
from corpuslens.sources.events import read_event_file, read_events, validate_events
from corpuslens.sources.tables import read_table

__all__ = [
    "read_csv_report",
    "read_event_file",
    "read_events",
    "read_table",
    "validate_events",
    "write_csv_report",
]
