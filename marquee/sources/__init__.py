"""Readers for the raw film sources and sinks for published tables."""

from marquee.sources.raw import (
    load_table,
    read_catalog,
    read_catalog_csv,
    read_ratings,
    read_ratings_csv,
    read_records,
    read_records_json_lines,
)
from marquee.sources.sinks import publish_table, read_published
from marquee.sources.storage import checkpoint_root, output_root

__all__ = [
    "load_table", "read_catalog", "read_catalog_csv", "read_ratings",
    "read_ratings_csv", "read_records", "read_records_json_lines",
    "publish_table", "read_published", "checkpoint_root", "output_root",
]
