"""Source and sink connectors: declared schemas, Parquet/CSV readers, writers."""

from orderlens.sources.readers import (
    FrameSources,
    MissingSourceError,
    Sources,
    load_sources,
    read_csv,
    read_parquet,
    read_source,
)
from orderlens.sources.sinks import read_table, write_report, write_table

__all__ = [
    "FrameSources",
    "MissingSourceError",
    "Sources",
    "load_sources",
    "read_csv",
    "read_parquet",
    "read_source",
    "read_table",
    "write_report",
    "write_table",
]
