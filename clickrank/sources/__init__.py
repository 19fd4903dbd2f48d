"""Table readers and writers."""

from clickrank.sources.tables import (
    null_missing_tokens,
    read_csv_table,
    read_lookup,
    read_table,
    read_users,
    require_schema,
    table_path,
)

__all__ = [
    "null_missing_tokens",
    "read_csv_table",
    "read_lookup",
    "read_table",
    "read_users",
    "require_schema",
    "table_path",
]
