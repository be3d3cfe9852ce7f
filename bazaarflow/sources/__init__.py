"""Readers and writers: Parquet tables, text CSV, JSON envelopes, snapshots."""

from bazaarflow.sources.tables import read_table, table_path
from bazaarflow.sources.files import (
    read_csv_text, read_csv_typed, write_csv, write_csv_with_bom, write_parquet,
    write_json_object, read_back_counts, query_frames, read_json_pages,
)
from bazaarflow.sources.snapshots import run_stamp, write_snapshot

__all__ = [
    "read_table", "table_path", "read_csv_text", "read_csv_typed",
    "write_csv", "write_csv_with_bom", "write_parquet", "write_json_object",
    "read_back_counts", "query_frames", "read_json_pages", "run_stamp", "write_snapshot",
]
