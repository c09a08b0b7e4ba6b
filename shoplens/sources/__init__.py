"""Table sources: declared schemas, checked reads and exact-repeat removal."""

from shoplens.sources.schemas import COPY_KEYS, ORDER_TABLES, SCHEMAS
from shoplens.sources.tables import (
    SchemaMismatch,
    Tables,
    column_report,
    distinct_rows,
    read_basket_sheet,
    read_csv_table,
    read_table,
    table_path,
)

__all__ = [
    "COPY_KEYS",
    "ORDER_TABLES",
    "SCHEMAS",
    "SchemaMismatch",
    "Tables",
    "column_report",
    "distinct_rows",
    "read_basket_sheet",
    "read_csv_table",
    "read_table",
    "table_path",
]
