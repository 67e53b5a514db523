"""Readers and writers for the stored tables, always with declared schemas."""

from pricewatch.sources.tables import (
    read_catalog,
    read_csv_offers,
    read_landed,
    read_runs,
    read_table,
    read_url_list,
    save_offers_table,
    write_csv_offers,
    replace_runs,
    write_table,
)

__all__ = [
    "read_catalog",
    "read_csv_offers",
    "read_landed",
    "read_runs",
    "read_table",
    "read_url_list",
    "save_offers_table",
    "write_csv_offers",
    "replace_runs",
    "write_table",
]
