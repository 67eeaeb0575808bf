"""Writing curated tables: recent snapshots, dated archives and single-file reports."""

from feedloom.sinks.writers import (
    archive_path,
    backfill_archive,
    publish,
    read_archive,
    write_archive,
    write_report,
    write_table,
)

__all__ = [
    "archive_path",
    "backfill_archive",
    "publish",
    "read_archive",
    "write_archive",
    "write_report",
    "write_table",
]
