"""Data-quality views of the inputs: schema, duplicate keys, orphans, statuses.

The reports follow the raw data literally: a line whose stock unit is missing
drops out of every costed report, a stock row stored twice doubles its sale,
and any status spelling other than exactly ``Cancelled`` or ``Returned``
counts as a sale. These views make each of those effects visible.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.functions import sqltext as sq
from storeledger.operators.sales import KEPT_EXCLUDED, NET_EXCLUDED, RETURNED, sale_status_filter

KNOWN_STATUSES: tuple[str, ...] = ("Complete", "Shipped", "Processing", "Cancelled", "Returned")

# Columns the reports read, by table, with the kind of type each needs.
REQUIRED_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "order_items": (
        ("id", "integer"),
        ("order_id", "integer"),
        ("user_id", "integer"),
        ("inventory_item_id", "integer"),
        ("status", "text"),
        ("created_at", "timestamp"),
        ("shipped_at", "timestamp"),
        ("sale_price", "number"),
    ),
    "inventory_items": (
        ("id", "integer"),
        ("product_category", "text"),
        ("created_at", "timestamp"),
        ("sold_at", "timestamp"),
        ("cost", "number"),
    ),
}


class MissingColumnsError(ValueError):
    """A required input column is absent or has an incompatible type."""


def _compatible(kind: str, dtype: T.DataType) -> bool:
    if kind == "integer":
        return isinstance(dtype, T.IntegralType) or (
            isinstance(dtype, T.DecimalType) and dtype.scale == 0
        )
    if kind == "text":
        return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))
    if kind == "timestamp":
        return isinstance(dtype, (T.TimestampType, T.TimestampNTZType))
    if kind == "number":
        return isinstance(dtype, T.NumericType)
    raise ValueError(kind)


def input_schema_report(
    tables: Mapping[str, DataFrame],
    required: Mapping[str, Sequence[tuple[str, str]]] = REQUIRED_COLUMNS,
) -> DataFrame:
    """One row per required column: ``present`` and ``null_rows``.

    Types are checked from the schemas; NULLs are counted in one aggregation
    per table. An absent or mistyped column has ``present`` false and NULL
    ``null_rows``.
    """
    parts = []
    for table, columns in required.items():
        df = tables[table]
        fields = {f.name: f.dataType for f in df.schema.fields}
        ok = [c for c, kind in columns if c in fields and _compatible(kind, fields[c])]
        if ok:
            counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in ok])
            counted = counts.unpivot([], ok, "column_name", "null_rows")
        else:
            counted = None
        rows = df.sparkSession.createDataFrame(
            [(table, c, c in ok, i) for i, (c, _) in enumerate(columns)],
            "table_name string, column_name string, present boolean, position int",
        )
        if counted is not None:
            rows = rows.join(counted, "column_name", "left")
        else:
            rows = rows.withColumn("null_rows", F.lit(None).cast("long"))
        parts.append(rows.select("table_name", "column_name", "present", "null_rows", "position"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name", "position").drop("position")


def check_input_schema(
    tables: Mapping[str, DataFrame],
    required: Mapping[str, Sequence[tuple[str, str]]] = REQUIRED_COLUMNS,
) -> None:
    """Raises ``MissingColumnsError`` naming every absent or mistyped column."""
    missing = []
    for table, columns in required.items():
        fields = {f.name: f.dataType for f in tables[table].schema.fields}
        for c, kind in columns:
            if c not in fields or not _compatible(kind, fields[c]):
                missing.append(f"{table}.{c} ({kind})")
    if missing:
        raise MissingColumnsError("required columns missing or mistyped: " + ", ".join(missing))


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Total rows, distinct keys, keys on several rows and surplus rows."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return per_key.agg(
        F.sum("_rows").cast("long").alias("total_rows"),
        F.count(key).alias("distinct_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1)).alias("duplicated_keys"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("total_rows", F.lit(0)).alias("total_rows"),
        "distinct_keys",
        "duplicated_keys",
        (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_keys")).alias("surplus_rows"),
    )


def duplicate_keys_report(sales: DataFrame, stock: DataFrame, changes: DataFrame) -> DataFrame:
    """Repeated keys of the order-line, stock-unit and change-feed tables."""
    return (
        duplicate_keys(sales, "id", "order_items")
        .unionByName(duplicate_keys(stock, "id", "inventory_items"))
        .unionByName(duplicate_keys(changes, "change_id", "order_item_updates"))
        .orderBy("table_name")
    )


def stock_sales_reconciliation(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Units whose sale the stock table and the order lines tell differently.

    One row per unit and issue: ``sold_without_line`` (a sale date but no kept line),
    ``line_without_sale`` (net lines but no sale date), ``sold_twice`` (two or more net
    lines) and ``sold_before_received``. Lines and units count once per id.
    """
    lines = sales.where(sale_status_filter(KEPT_EXCLUDED) & F.col("inventory_item_id").isNotNull())
    lines = lines.select("id", "inventory_item_id", "status").distinct()
    per_unit = lines.groupBy(F.col("inventory_item_id").alias("_unit")).agg(
        F.count("*").alias("_kept"), F.count_if(F.col("status") != RETURNED).alias("_net")
    )
    units = stock.select("id", "product_category", "cost", "created_at", "sold_at").distinct()
    both = units.join(per_unit, F.col("id") == F.col("_unit"), "left")
    net, sold = F.coalesce("_net", F.lit(0)), F.col("sold_at").isNotNull()
    issues = F.array_compact(
        F.array(
            F.when(sold & F.col("_kept").isNull(), "sold_without_line"),
            F.when(~sold & (net >= 1), "line_without_sale"),
            F.when(net >= 2, "sold_twice"),
            F.when(F.col("sold_at") < F.col("created_at"), "sold_before_received"),
        )
    )
    return both.select(
        F.col("id").alias("inventory_item_id"),
        F.explode(issues).alias("issue"),
        "product_category",
        "cost",
        net.alias("net_lines"),
    )


def status_text_profile(
    sales: DataFrame,
    known: Sequence[str] = KNOWN_STATUSES,
    excluded: Sequence[str] = NET_EXCLUDED,
) -> DataFrame:
    """Each raw status text, its line count, and how the reports treat it."""
    status = F.col("status")
    return (
        sales.groupBy("status")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(
            "status",
            "lines",
            F.coalesce(status.isin(*known), F.lit(False)).alias("known"),
            F.coalesce(sale_status_filter(excluded), F.lit(False)).alias("counted_as_sale"),
        )
        .orderBy(F.desc("lines"), "status")
    )


def orphan_sales_lines(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Distinct order lines whose stock unit is NULL or unknown, with a reason.

    Lines with a unit id are anti-joined with the stock ids. Those without one
    need no join, which would send them all to one task.
    """
    units = stock.select(F.col("id").alias("_unit_id"))
    named = sales.where(F.col("inventory_item_id").isNotNull())
    orphans = named.join(units, named["inventory_item_id"] == units["_unit_id"], "left_anti")
    orphans = orphans.union(sales.where(F.col("inventory_item_id").isNull()))
    reason = F.when(F.col("inventory_item_id").isNull(), "no_unit_id").otherwise("unknown_unit")
    return (
        orphans.dropDuplicates(["id"])
        .select("id", "inventory_item_id", "status", "created_at", "sale_price", reason.alias("reason"))
        .orderBy("id")
    )


ORPHAN_SALES_LINES_SQL = """
SELECT DISTINCT ON (id) id, inventory_item_id, status, created_at, sale_price,
       CASE WHEN inventory_item_id IS NULL THEN 'no_unit_id' ELSE 'unknown_unit' END AS reason
FROM order_items oi
WHERE NOT EXISTS (SELECT 1 FROM inventory_items ii WHERE ii.id = oi.inventory_item_id)
"""

DUPLICATE_KEYS_REPORT_SQL = """
WITH k AS (
  SELECT 'order_items' AS table_name, id AS k, count(*) AS n FROM order_items GROUP BY id
  UNION ALL SELECT 'inventory_items', id, count(*) FROM inventory_items GROUP BY id
  UNION ALL SELECT 'order_item_updates', change_id, count(*) FROM order_item_updates
  GROUP BY change_id)
SELECT table_name, CAST(sum(n) AS BIGINT) AS total_rows, count(k) AS distinct_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS duplicated_keys,
       CAST(sum(n) - count(k) AS BIGINT) AS surplus_rows
FROM k GROUP BY table_name
"""

STATUS_TEXT_PROFILE_SQL = """
SELECT status, count(*) AS lines,
       coalesce(status IN ('Complete', 'Shipped', 'Processing', 'Cancelled', 'Returned'), false)
         AS known,
       coalesce(status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned'), false)
         AS counted_as_sale
FROM order_items GROUP BY status
"""


def _input_schema_sql() -> str:
    parts = []
    position = 0
    for table, columns in REQUIRED_COLUMNS.items():
        for column, _ in columns:
            parts.append(
                f"SELECT '{table}' AS table_name, '{column}' AS column_name, true AS present, "
                f"count(*) FILTER (WHERE {column} IS NULL) AS null_rows, {position} AS position "
                f"FROM {table}"
            )
            position += 1
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT table_name, column_name, present, null_rows FROM ({body}) ORDER BY position"


INPUT_SCHEMA_CHECK_SQL = _input_schema_sql()

STOCK_SALES_RECONCILIATION_SQL = f"""
WITH l AS (SELECT DISTINCT ON (id) * FROM order_items WHERE {sq.KEPT}),
u AS (SELECT DISTINCT ON (id) * FROM inventory_items),
j AS (SELECT u.*, (SELECT count(*) FROM l WHERE l.inventory_item_id = u.id) AS kept,
             (SELECT count(*) FROM l WHERE l.inventory_item_id = u.id AND status <> 'Returned') AS net
      FROM u),
i AS (SELECT *, 'sold_without_line' AS issue FROM j WHERE sold_at IS NOT NULL AND kept = 0
      UNION ALL SELECT *, 'line_without_sale' FROM j WHERE sold_at IS NULL AND net > 0
      UNION ALL SELECT *, 'sold_twice' FROM j WHERE net > 1
      UNION ALL SELECT *, 'sold_before_received' FROM j WHERE sold_at < created_at)
SELECT id AS inventory_item_id, issue, product_category, cost, net AS net_lines FROM i
"""
