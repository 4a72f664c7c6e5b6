"""Applying the order-line change feed: each line's current state.

A change is the full after-image of a line. It is *valid* when it has a
status and an ``updated_at``. Per line id the winning change has the greatest
``updated_at``, ties going to the greater ``change_id``; arrival order and
repeated copies do not matter. Lines without a valid change keep their
stored values.

Every row carries its version ``(_source, _updated_at, _change_id)``, where
``_source`` is 0 for an original line and 1 for a change, and the state per
id is the row of greatest version. Taking a maximum is associative,
commutative and idempotent, so applying a feed twice, in pieces or in any
order gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.sources.schema import ORDER_LINE_COLUMNS

VERSION_COLUMNS = ["_source", "_updated_at", "_change_id"]
HISTORY_COLUMNS = ["version", "valid_from", "valid_to", "is_current"]


def is_valid_change() -> F.Column:
    return F.col("status").isNotNull() & F.col("updated_at").isNotNull()


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Changes that cannot be applied, with the reason, for quarantine."""
    reason = (
        F.when(F.col("status").isNull() & F.col("updated_at").isNull(), "no_status_and_no_updated_at")
        .when(F.col("status").isNull(), "no_status")
        .otherwise("no_updated_at")
    )
    return changes.where(~F.coalesce(is_valid_change(), F.lit(False))).withColumn("reason", reason)


def versioned_lines(lines: DataFrame) -> DataFrame:
    """Stored lines with the lowest version."""
    return lines.select(
        *ORDER_LINE_COLUMNS,
        F.lit(0).alias("_source"),
        F.lit(None).cast("timestamp").alias("_updated_at"),
        F.lit(None).cast("long").alias("_change_id"),
    )


def versioned_changes(changes: DataFrame) -> DataFrame:
    """Valid changes as line rows with their version."""
    return changes.where(is_valid_change()).select(
        *ORDER_LINE_COLUMNS,
        F.lit(1).alias("_source"),
        F.col("updated_at").alias("_updated_at"),
        F.col("change_id").alias("_change_id"),
    )


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per id: the row of greatest version (one shuffle on id)."""
    payload = [c for c in rows.columns if c != "id"]
    version = F.struct(*[F.col(c) for c in VERSION_COLUMNS])
    best = rows.groupBy("id").agg(F.max_by(F.struct(*payload), version).alias("_row"))
    return best.select("id", "_row.*")


def newer_rows(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Versioned ``rows`` whose line ``stored`` lacks or has in an older version."""
    version = F.struct(*VERSION_COLUMNS)
    held = stored.select(F.col("id").alias("_held"), version.alias("_held_version"))
    both = rows.join(held, F.col("id") == F.col("_held"), "left")
    return both.where(F.col("_held").isNull() | (version > F.col("_held_version"))).select(*rows.columns)


def unseen_versions(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Versioned ``rows`` that ``stored`` lacks, or has with a smaller change id."""
    held = stored.select(*[F.col(c).alias(f"_held{c}") for c in ("id", *VERSION_COLUMNS)])
    seen = (
        (F.col("id") == F.col("_heldid"))
        & (F.col("_source") == F.col("_held_source"))
        & F.col("_updated_at").eqNullSafe(F.col("_held_updated_at"))
        & (F.coalesce("_change_id", F.lit(-1)) <= F.coalesce("_held_change_id", F.lit(-1)))
    )
    return rows.join(held, seen, "left_anti")


def merge_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Versioned lines ``current`` with the valid ``changes`` applied."""
    return latest_versions(current.unionByName(versioned_changes(changes)))


def apply_order_item_updates(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Current state of every line id in ``lines`` or among valid changes."""
    state = merge_changes(versioned_lines(lines), changes)
    return state.select(*ORDER_LINE_COLUMNS)


def numbered_versions(rows: DataFrame) -> DataFrame:
    """Versioned rows, possibly repeated, as each line's history.

    Of rows of one line with the same source and time the greatest change id counts.
    ``version`` runs from 1 in order of time, each valid until the next. Numbers and
    ends are worked out anew from the rows, so a late change takes its place between
    versions that are already there, and rows that were seen before change nothing.
    """
    payload = [c for c in rows.columns if c not in ("id", "_source", "_updated_at", *HISTORY_COLUMNS)]
    latest = F.max_by(F.struct(*payload), F.coalesce("_change_id", F.lit(-1)))
    kept = rows.groupBy("id", "_source", "_updated_at").agg(latest.alias("_row"))
    kept = kept.select("id", "_source", "_updated_at", "_row.*")
    in_time = Window.partitionBy("id").orderBy("_source", "_updated_at")
    return kept.withColumns(
        {
            "version": F.row_number().over(in_time).cast("long"),
            "valid_from": F.col("_updated_at"),
            "valid_to": F.lead("_updated_at").over(in_time),
            "is_current": F.lead("id").over(in_time).isNull(),
        }
    ).select(*rows.columns)


def unnumbered_versions(rows: DataFrame) -> DataFrame:
    """Versioned rows with the history's columns still empty."""
    return rows.selectExpr(
        "*",
        "cast(null as bigint) as version",
        "cast(null as timestamp) as valid_from",
        "cast(null as timestamp) as valid_to",
        "cast(null as boolean) as is_current",
    )


APPLY_ORDER_ITEM_UPDATES_SQL = """
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, change_id DESC) AS rn
  FROM order_item_updates WHERE status IS NOT NULL AND updated_at IS NOT NULL),
w AS (SELECT * EXCLUDE (rn, change_id, updated_at) FROM c WHERE rn = 1),
b AS (SELECT DISTINCT ON (id) * FROM order_items)
SELECT * FROM w
UNION ALL
SELECT * FROM b WHERE id NOT IN (SELECT id FROM w)
"""

ORDER_LINE_HISTORY_SQL = """
WITH v AS (
  SELECT DISTINCT ON (id) *, NULL::TIMESTAMPTZ AS valid_from, 0 AS source FROM order_items
  UNION ALL
  SELECT * EXCLUDE (change_id, updated_at, rn), updated_at, 1 FROM (
    SELECT *, row_number() OVER (PARTITION BY id, updated_at ORDER BY change_id DESC) AS rn
    FROM order_item_updates WHERE status IS NOT NULL AND updated_at IS NOT NULL) WHERE rn = 1)
SELECT id, row_number() OVER w AS version, * EXCLUDE (id, valid_from, source), valid_from,
       lead(valid_from) OVER w AS valid_to, lead(id) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY id ORDER BY source, valid_from)
"""
