"""Declared schemas, table readers and storage locations."""

from storeledger.sources.schema import (
    DISTRIBUTION_CENTERS,
    INVENTORY_ITEMS,
    ORDER_ITEM_UPDATES,
    ORDER_ITEMS,
    PRODUCTS,
    TABLE_SCHEMAS,
)
from storeledger.sources.tables import read_table, stream_table

__all__ = [
    "DISTRIBUTION_CENTERS",
    "INVENTORY_ITEMS",
    "ORDER_ITEMS",
    "ORDER_ITEM_UPDATES",
    "PRODUCTS",
    "TABLE_SCHEMAS",
    "read_table",
    "stream_table",
]
