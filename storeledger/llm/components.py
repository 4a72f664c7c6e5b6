"""Connected components of a link table, found by contracting stars.

Each pass points every node at the smallest neighbour it knows, first for its
larger and then for its smaller neighbours, until each component is one star
around its smallest node. All passes are joins and grouped minima, so neither
the links nor a component ever gather in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.tables import stored


def _contracted(links: DataFrame) -> DataFrame:
    """Links ``(high, low)`` after one pass over larger and smaller neighbours."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("next")).union(
        links.select(F.col("low").alias("node"), F.col("high").alias("next"))
    )
    least = both.groupBy("node").agg(F.least("node", F.min("next")).alias("root"))
    large = (
        both.filter("next > node")
        .join(least, "node")
        .select(F.col("next").alias("high"), F.col("root").alias("low"))
        .union(least.select(F.col("node").alias("high"), F.col("root").alias("low")))
        .filter("high <> low")
        .distinct()
    )
    least = large.groupBy("high").agg(F.min("low").alias("root"))
    return (
        large.join(least, "high")
        .select(F.col("low").alias("high"), F.col("root").alias("low"))
        .union(least.select("high", F.col("root").alias("low")))
        .filter("high <> low")
        .distinct()
    )


def component_roots(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node, root being the smallest of all
    nodes reachable from it.

    ``links`` holds pairs of ids in columns ``a`` and ``b``; pairs of equal ids
    and nulls are ignored, as are repeated pairs. Without links there are no rows.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .filter("a <> b")
        .distinct(),
        "links",
    )
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
    before = edges.agg(mark).first()
    while True:
        edges = stored(_contracted(edges), "links")
        after = edges.agg(mark).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    )
