"""Declared schemas of the shop's tables.

Readers always pass these schemas, so no job infers types from data and a
file with a changed type fails fast instead of silently producing strings.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(),
    "STRING": T.StringType(),
    "TIMESTAMP": T.TimestampType(),
    "DOUBLE": T.DoubleType(),
}


def _struct(spec: str) -> T.StructType:
    """A nullable struct from ``"name TYPE, ..."`` (no session needed)."""
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


ORDER_ITEMS = _struct(
    "id BIGINT, order_id BIGINT, user_id BIGINT, product_id BIGINT, "
    "inventory_item_id BIGINT, status STRING, created_at TIMESTAMP, "
    "shipped_at TIMESTAMP, delivered_at TIMESTAMP, returned_at TIMESTAMP, "
    "sale_price DOUBLE"
)

INVENTORY_ITEMS = _struct(
    "id BIGINT, product_id BIGINT, created_at TIMESTAMP, sold_at TIMESTAMP, "
    "cost DOUBLE, product_category STRING, product_name STRING, "
    "product_brand STRING, product_retail_price DOUBLE, "
    "product_department STRING, product_sku STRING, "
    "product_distribution_center_id BIGINT"
)

PRODUCTS = _struct(
    "id BIGINT, cost DOUBLE, category STRING, name STRING, brand STRING, "
    "retail_price DOUBLE, department STRING, sku STRING, "
    "distribution_center_id BIGINT"
)

DISTRIBUTION_CENTERS = _struct(
    "id BIGINT, name STRING, latitude DOUBLE, longitude DOUBLE"
)

ORDER_ITEM_UPDATES = _struct(
    "change_id BIGINT, id BIGINT, order_id BIGINT, user_id BIGINT, "
    "product_id BIGINT, inventory_item_id BIGINT, status STRING, "
    "created_at TIMESTAMP, shipped_at TIMESTAMP, delivered_at TIMESTAMP, "
    "returned_at TIMESTAMP, sale_price DOUBLE, updated_at TIMESTAMP"
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "order_items": ORDER_ITEMS,
    "inventory_items": INVENTORY_ITEMS,
    "products": PRODUCTS,
    "distribution_centers": DISTRIBUTION_CENTERS,
    "order_item_updates": ORDER_ITEM_UPDATES,
}

ORDER_LINE_COLUMNS = [f.name for f in ORDER_ITEMS.fields]
