"""Input tables: declared schemas and readers."""

from ledgerlens.sources.schemas import SCHEMAS
from ledgerlens.sources.tables import (
    SchemaMismatch,
    Tables,
    read_checked,
    read_stream,
    read_table,
    table_path,
)

__all__ = ["SCHEMAS", "SchemaMismatch", "Tables", "read_checked", "read_stream", "read_table", "table_path"]
