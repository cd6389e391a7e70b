"""Readers and writers: text lines, quoted CSV fields, key/value text output, tables."""
from chartlex.sources.schemas import TABLE_SCHEMAS
from chartlex.sources.tables import read_table, scratch_path

__all__ = [
    "read_table",
    "scratch_path",
    "TABLE_SCHEMAS",
]
