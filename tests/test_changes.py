"""The change-feed merge: replays, pieces in any order, late changes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from storeledger.operators import changes
from storeledger.plans import runs, writes
from storeledger.sources import read_table
from storeledger.sources.schema import ORDER_LINE_COLUMNS, ORDER_ITEM_UPDATES


def state_rows(spark, target):
    df = writes.read_keyed(spark, target)
    return sorted(map(tuple, df.select(*ORDER_LINE_COLUMNS).collect()), key=repr)


def test_pieces_in_any_order_and_replays_agree(spark, sf001):
    lines = read_table(spark, sf001, "order_items")
    feed = read_table(spark, sf001, "order_item_updates")
    pieces = [feed.where(F.pmod(F.col("change_id"), F.lit(3)) == k) for k in range(3)]

    whole = os.path.join(tempfile.mkdtemp(prefix="merge-"), "t")
    runs.apply_changes_to_table(spark, whole, lines, feed, None)

    shuffled = os.path.join(tempfile.mkdtemp(prefix="merge-"), "t")
    for piece in [pieces[2], pieces[0], pieces[1], pieces[0]]:
        runs.apply_changes_to_table(spark, shuffled, lines, piece, None)

    expected = sorted(
        map(tuple, changes.apply_order_item_updates(lines, feed).collect()), key=repr
    )
    assert state_rows(spark, whole) == expected
    assert state_rows(spark, shuffled) == expected


def test_late_change_never_overwrites_a_newer_one(spark):
    # Made-up lines and changes for this test.
    def t(day):
        return dt.datetime(2025, 3, day, tzinfo=dt.timezone.utc)

    base = spark.createDataFrame(
        [(1, 10, 100, 5, 50, "Processing", t(1), None, None, None, 9.99)],
        "id bigint, order_id bigint, user_id bigint, product_id bigint, inventory_item_id bigint, "
        "status string, created_at timestamp, shipped_at timestamp, delivered_at timestamp, "
        "returned_at timestamp, sale_price double",
    )
    rows = [
        (2, 1, 10, 100, 5, 50, "Shipped", t(1), t(3), None, None, 9.99, t(3)),
        (1, 1, 10, 100, 5, 50, "Complete", t(1), t(3), t(5), None, 9.99, t(5)),
        (3, 1, 10, 100, 5, 50, None, t(1), None, None, None, 9.99, t(9)),
        (4, 2, 11, 101, 6, 51, "Processing", t(2), None, None, None, 5.0, None),
        (5, 1, 10, 100, 5, 50, "Returned", t(1), t(3), t(5), t(6), 9.99, t(5)),
    ]
    feed = spark.createDataFrame(rows, ORDER_ITEM_UPDATES)
    got = {r.id: r.status for r in changes.apply_order_item_updates(base, feed).collect()}
    # The tie on updated_at goes to the greater change id; invalid changes are ignored.
    assert got == {1: "Returned"}
    bad = {r.change_id: r.reason for r in changes.invalid_changes(feed).collect()}
    assert bad == {3: "no_status", 4: "no_updated_at"}


def change(number, line, status, day):
    """A made-up change of line ``line``."""
    when = day and dt.datetime(2025, 3, day, tzinfo=dt.timezone.utc)
    first = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    return (number, line, 10, 100, 5, 50, status, first, None, None, None, 9.99, when)


def versions(spark, target):
    found = writes.read_keyed(spark, target).collect()
    days = lambda t: t and t.day
    return sorted((r.id, r.version, r.status, days(r.valid_from), days(r.valid_to), r.is_current) for r in found)


def test_history_in_any_order_of_arrival(spark):
    line = change(0, 1, "Processing", None)[1:12]
    lines = spark.createDataFrame([line, line], ORDER_ITEM_UPDATES[1:12])
    feed = [
        change(1, 1, "Shipped", 3),
        change(2, 1, "Complete", 5),
        change(3, 1, "Returned", 5),
        change(4, 1, "Returned", 9),
        change(5, 2, "Shipped", 4),
        change(6, 1, None, 6),
        change(7, 1, "Complete", None),
    ]
    expected = [
        (1, 1, "Processing", None, 3, False),
        (1, 2, "Shipped", 3, 5, False),
        (1, 3, "Returned", 5, 9, False),
        (1, 4, "Returned", 9, None, True),
        (2, 1, "Shipped", 4, None, True),
    ]
    nothing = lines.limit(0)
    for order in ([feed], [feed[4:], feed[2:4], feed[:2], feed], [[row] for row in feed[::-1]]):
        base = tempfile.mkdtemp(prefix="history-")
        target, quarantine = os.path.join(base, "t"), os.path.join(base, "q")
        for i, piece in enumerate(order):
            # The lines themselves come with the last piece.
            own = lines if i == len(order) - 1 else nothing
            runs.extend_history(spark, target, own, spark.createDataFrame(piece, ORDER_ITEM_UPDATES), quarantine)
        assert versions(spark, target) == expected
        assert sorted(r.change_id for r in writes.read_keyed(spark, quarantine).collect()) == [6, 7]
        before = sorted(os.listdir(os.path.join(target, "manifests")))
        runs.extend_history(spark, target, lines, spark.createDataFrame(feed, ORDER_ITEM_UPDATES), quarantine)
        assert sorted(os.listdir(os.path.join(target, "manifests"))) == before


def test_current_versions_are_the_applied_changes(spark, sf001):
    history = runs.order_line_history(spark, sf001).where("is_current").select(*ORDER_LINE_COLUMNS)
    applied = runs.apply_order_item_updates(spark, sf001)
    assert history.exceptAll(applied).count() == 0 == applied.exceptAll(history).count()


def test_a_stop_at_any_point_keeps_every_row(spark, monkeypatch):
    from storeledger.sources import files

    path = os.path.join(tempfile.mkdtemp(prefix="stops-"), "t")
    newest = lambda df: df.groupBy("id").agg(F.max("v").alias("v"))
    read = lambda: {r.id: r.v for r in writes.read_keyed(spark, path).collect()}
    writes.upsert(spark, path, spark.range(100).withColumn("v", F.lit(1)), "id", newest, buckets=4)
    second = spark.range(50, 150).withColumn("v", F.lit(2))

    def stop(*_):
        raise RuntimeError("stopped")

    for module, step in ((writes, "with_bucket"), (files, "names"), (files, "publish_text")):
        with monkeypatch.context() as patch:
            own, calls = getattr(module, step), []
            # Let the first call pass where an upsert begins with it.
            patch.setattr(module, step, lambda *a: stop() if calls or step == "publish_text" else (calls.append(1), own(*a))[1])
            try:
                writes.upsert(spark, path, second, "id", newest)
            except RuntimeError:
                pass
            else:
                raise AssertionError(f"{step} was not reached")
        assert read() == dict.fromkeys(range(100), 1)
    # Another number of buckets than the table has would leave two rows per id.
    writes.upsert(spark, path, second, "id", newest, buckets=7)
    assert read() == dict.fromkeys(range(50), 1) | dict.fromkeys(range(50, 150), 2)
