"""Readers and writers: declared table schemas, the catalog, sinks."""

from orderlens.sources.schemas import SCHEMAS, RAW_TABLES, CLEANED_TABLES
from orderlens.sources.catalog import Catalog, load_catalog, read_table, bind_schema
from orderlens.sources.sinks import write_table, export_csv, save_model, load_model

__all__ = [
    "SCHEMAS", "RAW_TABLES", "CLEANED_TABLES", "Catalog", "load_catalog", "read_table",
    "bind_schema", "write_table", "export_csv", "save_model", "load_model",
]
