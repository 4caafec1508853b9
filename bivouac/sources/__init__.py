"""Sources and sinks: stored tables, delivered export text and all-or-nothing writers."""
from bivouac.sources.tables import read_table, read_tables, table_path
from bivouac.sources.writers import name_layer, read_layer, write_layer, write_table

__all__ = [
    "name_layer",
    "read_layer",
    "read_table",
    "read_tables",
    "table_path",
    "write_layer",
    "write_table",
]
