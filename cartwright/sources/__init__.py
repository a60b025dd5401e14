"""Readers for the shop tables and logs, with their declared schemas."""

from cartwright.sources.tables import (
    SCHEMAS,
    SchemaMismatch,
    calls_to,
    check_files,
    conform,
    delivery_rows,
    hook_calls,
    hook_rows,
    read_table,
    table_path,
)

__all__ = ["SCHEMAS", "SchemaMismatch", "calls_to", "check_files", "conform", "delivery_rows",
           "hook_calls", "hook_rows", "read_table", "table_path"]
